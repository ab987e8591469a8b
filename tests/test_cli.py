"""End-to-end CLI tests, from ingesting text files to generating a batch report."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from rollcall import cli
from rollcall.jobs import JOBS
from rollcall.sinks.documents import MongoCollection
from rollcall.sinks.files import read_table
from rollcall.sources.topics import KafkaTopic
from rollcall.streaming.attendance import EventHeadcount
from rollcall.streaming.upserts import TotalCounts
from tests.support import detail, make_message, collect_sorted_rows, write_tables


def test_pipeline_runs_end_to_end_from_feed_to_report(spark, tmp_path):
    def run_cli(command: str) -> None:
        cli.main(command.replace("~", str(tmp_path)).split())

    def ingest_feed_file(filename: str, *lines: str) -> None:
        (tmp_path / "feed").mkdir(exist_ok=True)
        (tmp_path / "feed" / filename).write_text("\n".join(lines))
        run_cli(
            f"relay --feed ~/feed --rejected ~/rejected --checkpoint ~/relay {topic_args}"
        )
        run_cli(
            f"consume --checkpoint ~/consume --starting earliest {topic_args} {store_args}"
        )

    def make_rsvp(member_id: int, response: str) -> str:
        return make_message(
            group_id=7, event_id="e", member_id=member_id, response=response
        )

    topic_args = "--topic-folder ~/topic --trigger available-now"
    store_args = "--details ~/details --counts ~/counts"
    # The truncated JSON line is synthetic test data.
    ingest_feed_file("first.txt", make_rsvp(1, "yes"), '{"cut', make_rsvp(2, "yes"))
    ingest_feed_file("second.txt", "", make_rsvp(1, "no"))
    run_cli(f"follow event_headcount --output ~/views --starting earliest {topic_args}")
    run_cli(f"export --data ~/data --run-id 4 {store_args}")
    run_cli("run audit_details_against_counts --data ~/data --output ~/reports")

    report_df = read_table(
        spark, f"{tmp_path}/reports/audit_details_against_counts/result"
    )
    audit_df = report_df.select("run_id", "response", "logged_count", "status")
    assert collect_sorted_rows(audit_df) == [
        (4, "no", 1, "match"),
        (4, "yes", 2, "match"),
    ]
    assert collect_sorted_rows(
        EventHeadcount(spark, f"{tmp_path}/views/event_headcount").read()
    ) == [("e", 1, 1, 0, 0, 1)]


def test_total_counts_include_earlier_runs(spark, tmp_path):
    earlier_count_row = {
        "response": "yes",
        "response_count": 4,
        "batch_id": 0,
        "run_id": 1,
    }
    data_dir = write_tables(
        tmp_path / "data",
        count_log=[earlier_count_row],
        rsvp_details=[detail(response="yes")],
    )
    cli.main(
        f"run republish_details --data {data_dir} --topic-folder {tmp_path}/topic".split()
    )
    follow_command = f"follow total_counts --topic-folder {tmp_path}/topic --output {tmp_path} --starting earliest"
    with pytest.raises(SystemExit, match="--data"):
        cli.main(follow_command.split())
    cli.main(f"{follow_command} --data {data_dir} --trigger available-now".split())
    totals_df = TotalCounts(spark, f"{tmp_path}/total_counts").read()
    assert collect_sorted_rows(
        totals_df.select("response", "earlier_count", "new_count")
    ) == [("yes", 4, 1)]


def test_rejects_topic_for_non_publishing_job(spark):
    with pytest.raises(SystemExit, match="response_counts takes no topic"):
        cli.main("run response_counts --data unused --topic-folder unused".split())


def test_parses_endpoints_and_options_from_arguments_and_files(spark, tmp_path):
    # The addresses and password are dummy test values.
    (tmp_path / "secrets").write_text(
        "--jdbc-option=password=made=up\n--kafka-option=minPartitions=9\n"
    )
    command = "consume --brokers broker.invalid:9092 --details mongodb://db.invalid --counts jdbc:mysql://db.invalid/x"
    args = cli.build_parser().parse_args(
        [*command.split(), "--checkpoint", "unused", f"@{tmp_path}/secrets"]
    )

    assert (args.starting, args.trigger, args.jdbc_option) == (
        "latest",
        "20 seconds",
        [("password", "made=up")],
    )
    assert cli.create_topic(spark, args) == KafkaTopic(
        spark, "broker.invalid:9092", "rsvps", {"minPartitions": "9"}
    )
    assert isinstance(cli.create_detail_store(spark, args), MongoCollection)


def test_start_time_without_timezone_defaults_to_utc():
    command = "follow raw_archive --topic-folder topic --output views --starting 2024-03-04T05:00"
    assert cli.build_parser().parse_args(command.split()).starting == datetime(
        2024, 3, 4, 5, tzinfo=UTC
    )


def test_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(JOBS)
