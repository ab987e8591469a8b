"""Tests for streaming jobs across multiple micro-batches, restarts and replays."""

from __future__ import annotations

import os
import random
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.duckdb_sql import get_job_sql
from rollcall.functions.clock import MINUTE_MS
from rollcall.jobs import JOBS
from rollcall.schema import COUNT_DDL, RECORD_DDL
from rollcall.sinks.documents import FileDetailStore
from rollcall.sinks.files import BatchFolders
from rollcall.sinks.keyed import KeyedTable
from rollcall.sinks.relational import JdbcTable, create_default_count_table
from rollcall.sources import tables
from rollcall.streaming.attendance import EventHeadcount
from rollcall.streaming.audience import NewGroupMembers
from rollcall.streaming.relay import rejected_lines
from rollcall.streaming.runtime import AVAILABLE_NOW, STATE_SETTINGS, supervise_queries
from rollcall.streaming.stores import stream_to_stores, start_detail_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    MONDAY,
    MONDAY_MS,
    make_topic_records,
    assert_same_rows,
    detail,
    make_message,
    query_duckdb,
    collect_sorted_rows,
    run_ahead,
    write_tables,
)

RESUMABLE_JOBS = [
    name
    for name in JOBS
    if re.match(
        "stream_|upsert_|relay_|archive_|store_rsvp|log_response|run_details|feed_to_",
        name,
    )
    and get_job_sql(JOBS[name])
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoint/**/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restarts(spark, tmp_path, job_name):
    """Run a job on three random splits of the edge-case data, restarting between them and replaying the second."""
    edge_case_tables = generate_edge_case_tables()
    output_dir = tmp_path / "output"
    streaming_tables = {
        table: edge_case_tables.pop(table) for table in ("topic_records", "feed_lines")
    }
    for rows in streaming_tables.values():
        random.Random(job_name).shuffle(rows)
    for split_index in range(3):
        split_tables = {
            table: rows[split_index::3] for table, rows in streaming_tables.items()
        }
        data_dir = write_tables(
            tmp_path / "data",
            **split_tables,
            **(edge_case_tables if split_index == 0 else {}),
        )
        result_df = JOBS[job_name](spark, data_dir, str(output_dir))
        if split_index == 1:
            delete_last_commit(output_dir)
    return result_df, data_dir


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("resumed")

    def run_job(job_name: str):
        result_df, data_dir = run_with_restarts(
            spark.newSession(), base_dir / job_name, job_name
        )
        return result_df.toArrow(), data_dir

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_result_matches_duckdb_after_splits_restarts_and_replay(resumed, name):
    result, data_dir = resumed[name].result()
    expected = query_duckdb(data_dir, get_job_sql(JOBS[name]), complete=True)
    if "batch_id" in result.column_names:
        assert set(result["batch_id"].to_pylist()) == {0, 1, 2}
        result = result.drop_columns("batch_id")
        expected = expected.drop_columns("batch_id")
    assert_same_rows(result, expected)


def test_view_is_correct_after_compaction(spark, tmp_path):
    records = generate_edge_case_tables()["topic_records"]
    for split_index in range(10):
        data_dir = write_tables(
            tmp_path / "data", topic_records=records[split_index::10]
        )
    stream_reader = spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", 1)
    view = EventHeadcount(spark, f"{tmp_path}/view")
    result_df = view.catch_up(
        stream_reader.parquet(f"{data_dir}/topic_records.parquet")
    )
    assert len(view.events.superseded()) == view.events.fan_in
    assert_same_rows(
        result_df,
        query_duckdb(
            data_dir, get_job_sql(JOBS["stream_event_headcount"]), complete=True
        ),
    )


@pytest.mark.parametrize("name", ["stream_event_headcount", "stream_new_group_members"])
def test_small_batch_updates_only_its_own_keys(spark, tmp_path, monkeypatch, name):
    """Process ten batches of 20 new members each, plus one event and one member that recur in every batch."""
    history = [
        detail(group_id="g", member_id=str(member_id))
        for member_id in range(0, 4000, 3)
    ]
    write_tables(
        tmp_path / "data",
        rsvp_details=history,
        topic_records=make_topic_records([None], 10**6),
    )
    for batch_id in range(1, 11):
        event_by_member = {0: "lasting"} | {
            100 * batch_id + i: f"event-{batch_id}" for i in range(20)
        }
        rsvp_fields = {
            "group_id": "g",
            "mtime": batch_id,
            "response": ["yes", "no"][batch_id % 2],
        }
        messages = [
            make_message(member_id=member_id, event_id=event_id, **rsvp_fields)
            for member_id, event_id in event_by_member.items()
        ]
        data_dir = write_tables(
            tmp_path / "data",
            topic_records=make_topic_records(messages, 100 * batch_id),
        )

    scanned_ranges = []
    original_scan = KeyedTable._scan
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda table, batch_ranges: scanned_ranges.extend(batch_ranges)
        or original_scan(table, batch_ranges),
    )
    history_args = (
        [tables.rsvp_details(spark, data_dir)]
        if name == "stream_new_group_members"
        else []
    )
    view = (NewGroupMembers if history_args else EventHeadcount)(
        spark, *history_args, f"{tmp_path}/view"
    )
    stream_reader = spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", 1)
    supervise_queries(
        query := view.start(
            stream_reader.parquet(f"{data_dir}/topic_records.parquet"), AVAILABLE_NOW
        )
    )

    incremental_progress = query.recentProgress[1:]
    assert len(incremental_progress) == 10
    assert all(
        progress.numInputRows <= 21
        and progress.stateOperators[0].numRowsUpdated <= 2 * 21
        for progress in incremental_progress
    )
    # Only the single compaction rescans the output.
    assert scanned_ranges == [(batch_id, batch_id) for batch_id in range(8)]
    assert_same_rows(
        view.read(), query_duckdb(data_dir, get_job_sql(JOBS[name]), complete=True)
    )


def test_deduplication_emits_one_record_per_distinct_message(spark, tmp_path):
    result_df, data_dir = run_with_restarts(spark, tmp_path, "stream_drop_repeats")
    all_records_sql = """
        SELECT rsvp_id, mtime, member_id, event_id, group_id, response, partition, "offset", raw_text
        FROM topic_messages WHERE raw_text IS NOT NULL"""
    raw_text_by_record = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(query_duckdb(data_dir, all_records_sql))
    }
    assert sorted(
        raw_text_by_record[row] for row in collect_sorted_rows(result_df)
    ) == sorted(set(raw_text_by_record.values()))


def test_sketch_state_persists_across_restarts(spark, tmp_path):
    result_df, data_dir = run_with_restarts(spark, tmp_path, "approx_members_by_place")
    # The sketch is still exact at this low cardinality.
    exact_counts_sql = """
        SELECT group_country, group_state, group_city, count(*), count(DISTINCT member_id)
        FROM topic_messages WHERE member_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        result_df, collect_sorted_rows(query_duckdb(data_dir, exact_counts_sql))
    )


def test_every_feed_line_is_either_published_or_rejected(spark, tmp_path):
    published_df, data_dir = run_with_restarts(spark, tmp_path, "relay_feed_to_topic")
    rejected_df = rejected_lines(spark, f"{tmp_path}/output/rejected_lines").read()
    assert_same_rows(
        published_df.select("line_id", "message").union(
            rejected_df.select("line_id", "line_text")
        ),
        collect_sorted_rows(
            query_duckdb(data_dir, "SELECT line_id, line_text FROM feed_lines")
        ),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends messages to the topic as one micro-batch and returns the named job's result."""
    offsets = iter(range(0, 10**6, 1000))

    def run_micro_batch(job_name: str, messages: list[str], **record_metadata):
        data_dir = write_tables(
            tmp_path / "data",
            topic_records=make_topic_records(
                messages, next(offsets), **record_metadata
            ),
        )
        return JOBS[job_name](spark, data_dir, str(tmp_path / "output"))

    return run_micro_batch


def test_count_table_logs_updated_keys_per_batch(spark, tmp_path, deliver):
    for batch in (
        [("A", "yes"), ("A", "yes"), ("B", "no")],
        [("A", "yes"), ("A", None)],
        [("B", "no"), ("A", None)],
    ):
        deliver(
            "log_response_counts",
            [
                make_message(group_name=group, response=response)
                for group, response in batch
            ],
        )
        delete_last_commit(tmp_path / "output")
    table = create_default_count_table(spark, str(tmp_path / "output"))
    assert isinstance(table, JdbcTable)
    assert_same_rows(
        table.read().select("batch_id", "group_name", "response", "response_count"),
        [
            (0, "A", "yes", 2),
            (0, "B", "no", 1),
            (1, "A", "yes", 3),
            (1, "A", None, 0),
            (2, "B", "no", 2),
            (2, "A", None, 0),
        ],
    )


def test_archives_file_with_old_mtime_and_invalid_utf8(tmp_path, deliver):
    deliver("archive_raw_messages", ["first"])
    # The invalid UTF-8 bytes are synthetic test data.
    write_tables(
        tmp_path / "data", topic_records=make_topic_records([b"old \xff"], 500)
    )
    os.utime(tmp_path / "data/topic_records.parquet/part-0001.parquet", (1, 1))
    archive_df = deliver("archive_raw_messages", ["last"])
    assert collect_sorted_rows(archive_df.select("message")) == [
        ("first",),
        ("last",),
        ("old \ufffd",),
    ]


def test_late_messages_merge_sessions_and_extend_them_backwards(deliver):
    def get_sessions_after(*minutes: int) -> list[tuple]:
        messages = [
            make_message(member_id=1, mtime=MONDAY_MS + minute * MINUTE_MS)
            for minute in minutes
        ]
        sessions = collect_sorted_rows(deliver("stream_member_sessions", messages))
        return [
            ((end - start) // timedelta(minutes=1), n_messages)
            for _, start, end, n_messages, _ in sessions
        ]

    assert get_sessions_after(100, 160, 300) == [(0, 1), (0, 1), (0, 1)]
    assert get_sessions_after(130) == [(60, 3), (0, 1)]
    assert get_sessions_after(70, 160, 331) == [(90, 5), (0, 1), (0, 1)]
    assert get_sessions_after(70) == [(90, 6), (0, 1), (0, 1)]


def test_headcount_retracts_superseded_response_and_ignores_stale_update(deliver):
    def get_headcount_after(**rsvp_fields) -> list[tuple]:
        return collect_sorted_rows(
            deliver(
                "stream_event_headcount", [make_message(event_id="e", **rsvp_fields)]
            ).drop("event_id")
        )

    assert get_headcount_after(member_id=1, mtime=10, response="yes", guests=2) == [
        (1, 0, 0, 2, 3)
    ]
    assert get_headcount_after(member_id=1, mtime=30, response="no") == [
        (0, 1, 0, 0, 0)
    ]
    assert get_headcount_after(member_id=1, mtime=20, response="yes") == [
        (0, 1, 0, 0, 0)
    ]


def test_backlog_is_aggregated_without_per_key_python_calls(spark, tmp_path):
    distinct_key_messages = [
        make_message(event_id="e", member_id=member_id, response="no")
        for member_id in range(1, 501)
    ]
    hot_key_messages = [
        make_message(
            event_id="e", member_id=0, mtime=mtime, response="yes", guests=mtime % 7
        )
        for mtime in range(5000)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        topic_records=make_topic_records(distinct_key_messages + hot_key_messages),
    )
    view = EventHeadcount(spark, f"{tmp_path}/view")
    supervise_queries(
        query := view.start(
            tables.topic_records(spark, data_dir, streaming=True), AVAILABLE_NOW
        )
    )

    assert collect_sorted_rows(view.read()) == [("e", 1, 500, 0, 1, 2)]
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]
    # Each task emits only one response for the hot key.
    state_rows = (
        spark.read.load(view.checkpoint, "statestore").select("value.*").collect()
    )
    assert max(len(state_value) for (state_value,) in state_rows) < 1000


def test_replayed_batch_retracts_previous_response_once(
    spark, tmp_path, monkeypatch, deliver
):
    def get_headcount_after(*rsvps: tuple) -> list[tuple]:
        messages = [
            make_message(
                event_id="e", member_id=1, mtime=mtime, response=response, guests=2
            )
            for mtime, response in rsvps
        ]
        return collect_sorted_rows(
            deliver("stream_event_headcount", messages).drop("event_id")
        )

    def fail_before_write(table, changes_df, batch_id):
        changes_df.collect()
        raise OSError("this attempt is lost")

    assert get_headcount_after((10, "no"), (20, "yes")) == [(1, 0, 0, 2, 3)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="this attempt is lost"
    ):
        patch.setattr(KeyedTable, "merge", fail_before_write)
        get_headcount_after((15, "yes"), (30, "maybe"), (40, "no"))
    assert get_headcount_after((35, "yes")) == [(0, 1, 0, 0, 0)]
    events_table = EventHeadcount(spark, f"{tmp_path}/output").events
    assert [
        collect_sorted_rows(events_table.changes_of(batch_id)) for batch_id in (1, 2)
    ] == [[("e", -1, 1, 0, -2)], []]


def test_late_records_retract_burst_alert(deliver):
    def get_alerts_after(n_messages: int, hour: int) -> list[tuple]:
        messages = [make_message(group_id=1)] * n_messages
        alerts_df = deliver(
            "stream_group_bursts", messages, timestamp=MONDAY + timedelta(hours=hour)
        )
        return collect_sorted_rows(alerts_df.select("messages", "previous_messages"))

    assert get_alerts_after(10, hour=24) == [(10, 0)]
    assert get_alerts_after(47, hour=0) == [(10, 47), (47, 0)]
    assert get_alerts_after(1, hour=0) == [(48, 0)]


class UnreachableSink(BatchFolders):
    def append(self, batch_df, batch_id):
        raise ConnectionError("the target is down")


@pytest.mark.parametrize("failing", ["details", "counts"])
def test_sink_failure_stops_both_queries_and_propagates(
    spark, tmp_path, awkward_dir, failing
):
    sinks = {
        "details": FileDetailStore(spark, f"{tmp_path}/details"),
        "counts": BatchFolders(spark, f"{tmp_path}/counts", COUNT_DDL),
        failing: UnreachableSink(spark, f"{tmp_path}/down", COUNT_DDL),
    }
    records_df = tables.topic_records(spark, awkward_dir, streaming=True)
    with pytest.raises(StreamingQueryException, match="the target is down"):
        stream_to_stores(records_df, checkpoint=f"{tmp_path}/checkpoint", **sinks)
    assert spark.streams.active == []


def test_rejects_new_checkpoint_for_store_with_existing_batches(
    spark, tmp_path, awkward_dir
):
    records_df = tables.topic_records(spark, awkward_dir, streaming=True)
    store = FileDetailStore(spark, f"{tmp_path}/details")
    supervise_queries(
        start_detail_stream(records_df, store, f"{tmp_path}/first", AVAILABLE_NOW)
    )
    with pytest.raises(ValueError, match="own checkpoint"):
        start_detail_stream(records_df, store, f"{tmp_path}/second", AVAILABLE_NOW)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, deliver
):
    deliver("stream_hourly_counts", [make_message(mtime=1)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/checkpoint/offsets/0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
