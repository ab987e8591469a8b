"""Tests for jobs that republish messages to a topic. The malformed lines are synthetic test data."""

from __future__ import annotations

from pyspark.sql.functions import col

from rollcall.jobs import JOBS
from rollcall.plans.publishing import extract_complete_messages
from rollcall.sinks.files import read_table
from rollcall.sources.topics import FolderTopic
from tests.support import (
    make_feed_lines,
    assert_same_rows,
    detail,
    make_message,
    collect_sorted_rows,
    write_tables,
)

FIRST_MESSAGE = make_message(rsvp_id=1, mtime=1, event_name='a"}{b', venue_name="{")
SECOND_MESSAGE = (
    make_message(group_topics=[{}, {"urlkey": "a"}], rsvp_id=2, mtime=2)[:-1]
    + ', "was": {"response": "no"}, "n": 1}'
)
ERROR_PAGE = '<html><style>p{margin:0}</style><a href="/">Bad gateway</html>'


def collect_extracted_messages(spark, lines: list[str]) -> list[list[str]]:
    lines_df = spark.createDataFrame(list(enumerate(lines)), "number int, line string")
    return [
        messages
        for _, messages in sorted(
            lines_df.select("number", extract_complete_messages(col("line"))).collect()
        )
    ]


def test_extracts_complete_messages_from_malformed_lines(spark):
    cases = {
        f"{FIRST_MESSAGE}{SECOND_MESSAGE} {FIRST_MESSAGE}": [
            FIRST_MESSAGE,
            SECOND_MESSAGE,
            FIRST_MESSAGE,
        ],
        FIRST_MESSAGE + ERROR_PAGE + SECOND_MESSAGE: [FIRST_MESSAGE, SECOND_MESSAGE],
        f"null{FIRST_MESSAGE}": [FIRST_MESSAGE],
        f"{SECOND_MESSAGE}[1, {FIRST_MESSAGE}]": [SECOND_MESSAGE],
        SECOND_MESSAGE[:20]
        + FIRST_MESSAGE
        + SECOND_MESSAGE: [FIRST_MESSAGE, SECOND_MESSAGE],
        f'{{}}{{"notice": "slow down"}}{make_message(response="yes")}': [
            make_message(response="yes")
        ],
        f'{{"group": {{"a": 1{FIRST_MESSAGE}2}}}}': [FIRST_MESSAGE],
        f'{{"replaces": {FIRST_MESSAGE}, "cut': [],
        ERROR_PAGE: [],
        "": [],
    }
    assert dict(zip(cases, collect_extracted_messages(spark, list(cases)))) == cases


def test_truncation_at_any_position_keeps_complete_messages_and_ignores_nested_objects(
    spark,
):
    fragments = [
        fragment
        for index in range(1, len(SECOND_MESSAGE))
        for fragment in (SECOND_MESSAGE[:index], SECOND_MESSAGE[index:])
    ]
    lines = [
        line
        for fragment in fragments
        for line in (fragment + FIRST_MESSAGE, FIRST_MESSAGE + fragment)
    ]
    assert collect_extracted_messages(spark, lines + fragments) == [
        [FIRST_MESSAGE]
    ] * len(lines) + [[]] * len(fragments)


def test_salvage_publishes_messages_once_and_stores_remainders(spark, tmp_path):
    feed_lines = make_feed_lines(
        [FIRST_MESSAGE, FIRST_MESSAGE + FIRST_MESSAGE, f"{SECOND_MESSAGE} x"]
    )
    rejected_lines = make_feed_lines([SECOND_MESSAGE, f"null{FIRST_MESSAGE}"])
    data_dir = write_tables(
        tmp_path / "data", feed_lines=feed_lines, rejected_lines=rejected_lines
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    expected = [
        *(
            (1, 0, FIRST_MESSAGE, "feed_lines"),
            (1, 1, FIRST_MESSAGE, "feed_lines"),
            (2, 0, SECOND_MESSAGE, "feed_lines"),
        ),
        *(
            (0, 0, SECOND_MESSAGE, "rejected_lines"),
            (1, 0, FIRST_MESSAGE, "rejected_lines"),
        ),
    ]
    assert_same_rows(
        JOBS["salvage_glued_lines"](spark, data_dir, str(tmp_path), topic), expected
    )
    assert (
        JOBS["salvage_glued_lines"](spark, data_dir, str(tmp_path), topic).count() == 0
    )
    assert_same_rows(
        topic.read().selectExpr("string(value)"), [row[2:3] for row in expected]
    )
    remainders_df = read_table(spark, f"{tmp_path}/remainders")
    assert collect_sorted_rows(remainders_df) == [
        ("feed_lines", 2, " x"),
        ("rejected_lines", 1, "null"),
    ]


def test_incremental_republish_to_shared_topic_is_exactly_once(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    expected = []
    data_dir = write_tables(
        tmp_path / "data", feed_lines=make_feed_lines([FIRST_MESSAGE])
    )
    JOBS["publish_feed_backlog"](spark, data_dir, topic=topic)
    for new_rows in (
        [detail(member_id="a"), detail(member_id="b")],
        [
            detail(member_id="a", run_id=2),
            detail(member_id="c", run_id=2),
            detail(member_id="c", run_id=2),
        ],
        [
            detail(member_id="a"),
            detail(member_id="d"),
            detail(member_id="e", batch_id=1),
        ],
        [],
    ):
        write_tables(tmp_path / "data", rsvp_details=new_rows)
        expected += [(row["member_id"],) for row in new_rows]
        assert_same_rows(
            JOBS["republish_details"](spark, data_dir, topic=topic).select("member_id"),
            expected,
        )
    assert topic.read().count() == len(expected) + 1
