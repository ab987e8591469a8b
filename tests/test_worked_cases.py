"""Tests that run jobs on small inputs and compare against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from rollcall.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from rollcall.jobs import JOBS
from rollcall.sinks import files
from rollcall.sinks.files import read_table
from tests.support import (
    MONDAY,
    MONDAY_MS,
    make_topic_records,
    assert_same_rows,
    detail,
    make_batch_log_row,
    make_message,
    write_tables,
)


def timestamp_at(ms: float) -> datetime:
    """Return the naive UTC timestamp `ms` milliseconds after `MONDAY`."""
    return (MONDAY + timedelta(milliseconds=ms)).replace(tzinfo=None)


def make_timed_records(
    *timed_messages: tuple[float, str | None], partition: int = 0
) -> list[dict]:
    """Build topic records from (milliseconds after `MONDAY`, message) pairs, with offsets starting at 0."""
    return [
        make_topic_records(
            [message], offset, partition=partition, timestamp=timestamp_at(ms)
        )[0]
        for offset, (ms, message) in enumerate(timed_messages)
    ]


def make_archive_row(offset: int, ms: float = 0, member: str | None = None) -> dict:
    return {
        "partition": 0,
        "offset": offset,
        "timestamp": timestamp_at(ms),
        "message": member and make_message(member_id=member),
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **rows_by_table: JOBS[job_name](
        spark, write_tables(tmp_path, **rows_by_table)
    )


def test_subscription_reads_from_first_new_offset_despite_out_of_order_timestamps(run):
    records = make_timed_records(
        (0, None), (DAY_MS - 1, None), (DAY_MS, None), (5, None)
    ) + make_timed_records((9, None), partition=1)
    assert_same_rows(
        run("subscribe_from_latest", topic_records=records)["partition", "offset"],
        [(0, 2), (0, 3)],
    )


def test_replay_creates_one_batch_per_non_empty_20_second_window(run):
    yes_message = make_message(response="yes")
    no_message = make_message(response="no")
    records = make_timed_records(
        (100_000, yes_message),
        (0, yes_message),
        (19_999.999, yes_message),
        (20_000, no_message),
        (39_999, None),
        (-0.001, no_message),
    )
    changelog_df = run("replay_count_changelog", topic_records=records)[
        "batch_id", "response", "response_count"
    ]
    assert_same_rows(
        changelog_df,
        [(0, "no", 1), (1, "yes", 2), (2, "no", 2), (2, None, 0), (3, "yes", 3)],
    )


def test_quick_cancellation_follows_yes_response_within_one_day(run):
    rsvps = [(member_id, "yes", 0) for member_id in "abcd"] + [
        ("d", "yes", 5),
        ("d", "yes", 9),
    ]
    rsvps += [
        ("a", "no", 0),
        ("b", "no", DAY_MS),
        ("c", "no", DAY_MS + 1),
        ("d", "no", 9),
        ("d", "no", 9),
    ]
    messages = [
        make_message(
            member_id=member_id, event_id="e", response=response, mtime=MONDAY_MS + ms
        )
        for member_id, response, ms in rsvps
    ]
    cancellations_df = run(
        "stream_quick_cancellations", topic_records=make_topic_records(messages)
    )
    assert_same_rows(
        cancellations_df,
        [
            ("b", "e", timestamp_at(DAY_MS), timestamp_at(0)),
            ("d", "e", timestamp_at(9), timestamp_at(5)),
        ],
    )


def test_record_is_on_time_from_one_minute_early_to_one_hour_late(run):
    delays = [-MINUTE_MS - 0.001, -MINUTE_MS, HOUR_MS + 0.999, HOUR_MS + 1]
    records = make_timed_records(
        *((delay, make_message(mtime=MONDAY_MS)) for delay in delays),
        (0, make_message(mtime="soon")),
    )
    expected = [
        (-60_001, "future"),
        (-60_000, "on_time"),
        (3_600_000, "on_time"),
        (3_600_001, "late"),
    ]
    routed_df = run("stream_late_records", topic_records=records)
    assert_same_rows(routed_df["delay_ms", "route"], [*expected, (None, "undated")])


def test_transition_delay_uses_lower_median_for_even_count(run):
    rsvps = [
        (1, "yes", 0),
        (1, "yes", 10),
        (1, "no", 11),
        (1, "yes", 20),
        (1, "no", 25),
    ]
    rsvps += [
        (2, "no", 107),
        (2, "yes", 100),
        (3, "yes", 0),
        (3, None, 1),
        (3, "no", 90),
    ]
    messages = [
        make_message(rsvp_id=rsvp_id, response=response, mtime=ms)
        for rsvp_id, response, ms in rsvps
    ]
    transitions_df = run(
        "response_transitions", topic_records=make_topic_records(messages)
    )
    assert_same_rows(transitions_df, [("yes", "no", 4, 3, 5), ("no", "yes", 1, 1, 9)])


def test_redeliveries_are_attributed_to_first_delivery_date(run):
    records = make_timed_records(
        (DAY_MS + 7, "a"),
        (5, "a"),
        (6, "a"),
        (9, "b"),
        (DAY_MS, "c"),
        (1, None),
        (2, None),
    )
    expected = [
        (timestamp_at(0).date(), 2, 1, 2, DAY_MS + 2),
        (timestamp_at(DAY_MS).date(), 1, 0, 0, 0),
    ]
    assert_same_rows(run("redelivery_report", topic_records=records), expected)


def test_state_keys_count_as_new_once_and_never_expire(run):
    yes_message = make_message(response="yes")
    no_message = make_message(response="no")
    records = make_timed_records(
        (0, yes_message),
        (1, yes_message),
        (DAY_MS - 1, None),
        (2 * DAY_MS, yes_message),
        (2 * DAY_MS, no_message),
    )
    expected = [
        (timestamp_at(0).date(), 2, 2, 2),
        (timestamp_at(2 * DAY_MS).date(), 2, 1, 3),
    ]
    assert_same_rows(run("count_state_growth", topic_records=records), expected)


def test_audit_distinguishes_write_retries_from_duplicate_messages(run):
    archive_rows = [
        make_archive_row(offset, member=member)
        for offset, member in enumerate(["a", "a", "b", "c", None, "z"])
    ]
    detail_rows = [
        detail(member_id=member) for member in ["a", "a", "b", "b", "b", "x", None]
    ] + [detail(batch_id=2)]
    batch_log = [
        make_batch_log_row(0, 0, 5, committed_at=None),
        make_batch_log_row(1, 5, 5),
    ]
    audit_df = run(
        "audit_details_against_archive",
        raw_archive=archive_rows,
        rsvp_details=detail_rows,
        detail_batch_log=batch_log,
    )
    assert_same_rows(
        audit_df,
        [
            (1, 0, True, 5, 7, 1, 2, 1),
            (1, 1, True, 0, 0, 0, 0, 0),
            (1, 2, False, 0, 1, 0, 0, 1),
        ],
    )


def test_compaction_deduplicates_null_rows_and_distinguishes_countries_in_same_partition(
    run,
):
    detail_rows = [
        detail(group_country=code)
        for code in ("xa", "xa", "XA", "", "x/a", None, None, None)
    ]
    detail_rows += [
        detail(batch_id=1),
        *map(detail, ([], ["a", "b"], ["a", "b"], ["b", "a"])),
    ]
    expected = [
        ("xa", None, 0, 2),
        ("XA", None, 0, 1),
        ("", None, 0, 1),
        ("x/a", None, 0, 1),
        (None, None, 0, 3),
    ]
    expected += [
        (None, None, 1, 1),
        (None, "", 0, 1),
        (None, "a=a|b=b", 0, 2),
        (None, "b=b|a=a", 0, 1),
    ]
    compacted_df = run("compact_detail_store", rsvp_details=detail_rows)
    assert_same_rows(
        compacted_df["group_country", "group_topics", "batch_id", "copies"], expected
    )


@pytest.mark.parametrize("n_countries", [0, 150])
def test_compaction_handles_any_number_of_countries(run, n_countries):
    country_codes = [f"x{i}" for i in range(n_countries)]
    compacted_df = run(
        "compact_detail_store",
        rsvp_details=[detail(group_country=code) for code in country_codes * 2],
    )
    assert_same_rows(
        compacted_df["group_country", "copies"], [(code, 2) for code in country_codes]
    )


def test_lag_counts_records_available_at_commit_time_not_offsets(run):
    archive_rows = [
        make_archive_row(10, 100),
        make_archive_row(20, 300),
        make_archive_row(21, 200),
        make_archive_row(30, 400),
    ]
    batch_log = [
        make_batch_log_row(0, 0, 10, timestamp_at(99)),
        make_batch_log_row(1, 0, 11, timestamp_at(250)),
        make_batch_log_row(2, 0, 11, timestamp_at(302.9)),
        make_batch_log_row(3, 9, 99, timestamp_at(400)),
    ]
    report_df = run(
        "consumer_lag_report",
        raw_archive=archive_rows,
        count_batch_log=[*batch_log, make_batch_log_row(4, 0, 1, None)],
    )
    expected = [(0, None, 0, 0), (1, 11, 0, 0), (2, 22, 2, 2), (3, 31, 0, 0)]
    assert_same_rows(
        report_df["batch_id", "topic_end", "lag_records", "lag_ms"], expected
    )


def test_lag_counts_duplicate_and_null_timestamp_records_across_large_offset_gaps(run):
    null_timestamp_rows = [
        make_archive_row(offset) | {"timestamp": None} for offset in (0, 2 * 10**6)
    ]
    archive_rows = [
        *null_timestamp_rows,
        make_archive_row(10**6, 300),
        make_archive_row(3 * 10**6, 200),
        make_archive_row(3 * 10**6, 200),
    ]
    batch_log = [
        make_batch_log_row(0, 0, 0, timestamp_at(301)),
        make_batch_log_row(1, 0, 10**6 + 1, timestamp_at(302)),
        make_batch_log_row(2, 0, 1, timestamp_at(303), partition=1),
    ]
    report_df = run(
        "consumer_lag_report",
        raw_archive=archive_rows,
        detail_batch_log=[*batch_log, batch_log[1]],
    )
    end_offset = 3 * 10**6 + 1
    expected = [
        (0, end_offset, 5, None),
        (1, end_offset, 3, 2),
        (1, end_offset, 3, 2),
        (2, None, 0, 0),
    ]
    assert_same_rows(
        report_df["batch_id", "topic_end", "lag_records", "lag_ms"], expected
    )


def test_offset_gaps_do_not_split_coverage_ranges(run):
    archive_rows = [
        make_archive_row(offset, -offset) for offset in (1, 2, 5, 9, 10, 11)
    ]
    batch_log = [
        make_batch_log_row(0, 2, 4),
        make_batch_log_row(1, 5, 11),
        make_batch_log_row(2, 6, 8),
        make_batch_log_row(3, 10, 11),
    ]
    batch_log += [
        make_batch_log_row(4, 12, 0),
        make_batch_log_row(5, 0, 9, committed_at=None),
    ]
    report_df = run(
        "offset_coverage_report", raw_archive=archive_rows, detail_batch_log=batch_log
    )
    offset_ranges = [(1, 1, 0, 1), (2, 9, 1, 3), (10, 10, 2, 1), (11, 11, 0, 1)]
    expected = [
        (
            "details",
            0,
            *offset_range,
            timestamp_at(-offset_range[1]),
            timestamp_at(-offset_range[0]),
        )
        for offset_range in offset_ranges
    ]
    assert_same_rows(
        report_df,
        [*expected, ("counts", 0, 1, 11, 0, 6, timestamp_at(-11), timestamp_at(-1))],
    )


def test_reload_recovers_from_failure_and_backfills_store_once(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        raw_archive=[
            make_archive_row(offset, member=member)
            for offset, member in enumerate(["a", "b", "c", "c", None])
        ],
        detail_batch_log=[
            make_batch_log_row(0, 0, 2),
            make_batch_log_row(1, 2, 4),
            make_batch_log_row(4, 50, 60),
            make_batch_log_row(5, 4, 9, committed_at=None),
        ],
        rsvp_details=[detail(member_id="a")],
    )

    def run_reload():
        return JOBS["reload_missing_batches"](
            spark, data_dir, f"{tmp_path}/output", store_dir=data_dir
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        run_reload()
    assert_same_rows(
        run_reload()["batch_id", "offset", "member_id"],
        [(1, 2, "c"), (1, 3, "c"), (5, 4, None)],
    )
    assert run_reload().count() == 0
    assert_same_rows(
        read_table(spark, f"{tmp_path}/output/unfilled_batches"),
        [(1, 2, 3, False), (1, 4, 4, True)],
    )
    assert_same_rows(JOBS["detail_batch_gaps"](spark, data_dir), [(1, 2, 4, 3)])
