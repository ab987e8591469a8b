"""Tests for how sinks and topics handle replays, partial writes and reruns."""

from __future__ import annotations

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from rollcall import storage
from rollcall.jobs import JOBS
from rollcall.operators.counts import count_responses
from rollcall.operators.messages import extract_leaf_fields, with_batch_id
from rollcall.schema import COUNT_DDL, DETAIL_COLUMNS, POSITION_COLUMNS
from rollcall.sinks import relational
from rollcall.sinks.documents import FileDetailStore, MongoCollection
from rollcall.sinks.files import BatchFolders, read_table, replace_table
from rollcall.sinks.keyed import KeyedTable
from rollcall.sources import tables
from rollcall.sources.topics import FolderTopic, KafkaTopic
from rollcall.streaming.records import ConsumedAnswers, RawArchive
from tests.support import assert_same_rows, make_message, collect_sorted_rows


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchFolders(spark, f"{tmp_path}/table", "id bigint, batch_id bigint")
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), 0)
    assert collect_sorted_rows(table.read()) == [] and not table.holds_batches()
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_replace_table_overwrites_only_on_success(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(spark.range(5), path)
    assert collect_sorted_rows(replace_table(spark.range(2), path)) == [(0,), (1,)]
    with pytest.raises(PySparkException):
        replace_table(make_failing_df(spark), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,), (1,)]


def test_keyed_table_counts_each_batch_once_across_compactions_and_replays(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    def make_unit_counts(n_keys: int):
        return spark.range(n_keys).selectExpr("nullif(id, 0) AS key", "1L AS total")

    table = KeyedTable(
        spark, f"{tmp_path}/table", "key bigint, total bigint", sum_by_key, fan_in=2
    )
    table.load_once(make_unit_counts(1))
    table.load_once(make_unit_counts(9))
    for batch_id in (0, 1, 2, 2, 4, 4, 5, 6):
        table.merge(make_unit_counts(batch_id % 3 + 1), batch_id)

    assert collect_sorted_rows(table.read(before=6)) == [(None, 6), (1, 4), (2, 2)]
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert collect_sorted_rows(table.read()) == [(None, 7), (1, 4), (2, 2)]
    assert collect_sorted_rows(table.read(matching=spark.range(2, 9).toDF("key"))) == [
        (2, 2)
    ]
    assert len(list((tmp_path / "table").iterdir())) == 4


def counts(spark, batch_id: int, group_names: list[str | None]):
    return spark.createDataFrame(
        [(name, *[None] * 5, "yes", 1, batch_id) for name in group_names], COUNT_DDL
    )


def read_logged_rows(table) -> list[tuple]:
    return collect_sorted_rows(table.read().select("batch_id", "group_name"))


def test_jdbc_preserves_arbitrary_text_and_completes_partial_batch(spark, tmp_path):
    group_names = [None, "", " ", "A", "a", "it's\n😀" + "x" * 40_000]
    table = relational.create_default_count_table(spark, str(tmp_path))
    assert not table.holds_batches()
    table.append(counts(spark, 0, group_names), 0)
    table.append(counts(spark, 1, ["a"]), 1)

    reopened_table = relational.create_default_count_table(spark, str(tmp_path))
    reopened_table.append(counts(spark, 1, ["a", "b"]), 1)
    assert read_logged_rows(reopened_table) == [
        *((0, name) for name in group_names),
        (1, "a"),
        (1, "b"),
    ]
    assert reopened_table.read().filter("group_name = 'a'").count() == 2


def test_jdbc_removes_duplicates_from_task_retry(spark, tmp_path, monkeypatch):
    table = relational.create_default_count_table(spark, str(tmp_path))
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def write_with_simulated_retry(*args):
        for _ in range(next(write_counts)):
            original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    table.append(counts(spark, 0, ["a", "b"]), 0)
    assert read_logged_rows(table) == [(0, "a"), (0, "b")]


def test_jdbc_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="table name"):
        relational.JdbcTable(
            spark, "jdbc:derby:memory:unused", "counts; DROP TABLE counts"
        )


def test_default_count_table_is_file_based_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert isinstance(
        relational.create_default_count_table(spark, str(tmp_path)), BatchFolders
    )


def test_output_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.resolve_output_folder(spark)


def test_materialize_does_not_unpersist_cached_input(spark):
    cached_df = spark.range(10).persist()
    assert storage.materialize(cached_df).count() == 10
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


@pytest.fixture
def detail_batch(spark, awkward_dir):
    details_df = extract_leaf_fields(
        tables.topic_records(spark, awkward_dir),
        *DETAIL_COLUMNS,
        keep=("topic", *POSITION_COLUMNS),
    )
    return with_batch_id(details_df, 3)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_file_detail_store_round_trips_documents(
    spark, tmp_path, detail_batch, file_format
):
    store = FileDetailStore(spark, f"{tmp_path}/details", file_format)
    store.append(detail_batch, 3)
    assert_same_rows(
        store.read(), collect_sorted_rows(detail_batch.drop("topic", *POSITION_COLUMNS))
    )


@pytest.fixture
def sent(monkeypatch) -> dict:
    """Capture a write's format, options and DataFrame, since the connectors are not installed for tests."""
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: captured.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options=options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: captured.update(rows=writer._df)
    )
    return captured


def test_mongodb_replaces_documents_by_topic_position(spark, detail_batch, sent):
    # The host and password are dummy values.
    store = MongoCollection(
        spark,
        "mongodb://user:made-up@db.invalid",
        "events",
        "details",
        {"maxBatchSize": "9"},
    )
    store.append(detail_batch, 3)
    assert sent["format"] == "mongodb"
    assert (
        sent["options"].items()
        >= {
            "collection": "details",
            "operationType": "replace",
            "maxBatchSize": "9",
        }.items()
    )
    assert sent["rows"].columns == ["_id", *DETAIL_COLUMNS, "batch_id"]
    assert sent["rows"].select("_id").distinct().count() == detail_batch.count()
    assert "made-up" not in repr(store)


def test_kafka_publishes_utf8_records_with_null_keys(spark, sent):
    KafkaTopic(spark, "broker.invalid:9092", "answers").publish(
        spark.sql("SELECT '\"é\"' AS value")
    )
    assert sent["format"] == "kafka"
    assert sent["options"] == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "answers",
    }
    assert collect_sorted_rows(sent["rows"]) == [(None, '"é"'.encode(), None)]


def test_kafka_consumer_options_include_start_position_and_custom_options(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", options={"maxOffsetsPerTrigger": "9"}
    )
    expected = {
        "subscribe": "rsvps",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.consumer_options("latest").items() >= expected.items()
    assert (
        topic.consumer_options(datetime.fromtimestamp(5, UTC))["startingTimestamp"]
        == "5000"
    )


def test_kafka_subscription_reuses_starting_timestamp_per_checkpoint(
    spark, tmp_path, monkeypatch
):
    captured_options = []
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: None)
    test_start_ms = int(datetime.now(UTC).timestamp() * 1000)
    for checkpoint in ("first", "first", "second"):
        KafkaTopic(spark, "broker.invalid:9092").subscribe(f"{tmp_path}/{checkpoint}")
    first_ms, restarted_ms, second_ms = (
        int(options["startingTimestamp"]) for options in captured_options
    )
    assert test_start_ms <= first_ms == restarted_ms < second_ms
    assert not any("startingOffsets" in options for options in captured_options)


@pytest.mark.parametrize(
    ("starting", "expected"), [("latest", "bcdefg"), ("earliest", "abcdefg")]
)
def test_subscription_resumes_from_checkpoint_without_skipping_records(
    spark, tmp_path, starting, expected
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    view = ConsumedAnswers(spark, f"{tmp_path}/view")
    for rsvp_ids in ("a", "bc", "defg"):
        messages_df = spark.createDataFrame(
            [(make_message(rsvp_id=rsvp_id),) for rsvp_id in rsvp_ids], "value string"
        )
        topic.publish(messages_df.repartition(len(rsvp_ids)))
        consumed_df = view.catch_up(topic.subscribe(view.checkpoint, starting))
    assert collect_sorted_rows(consumed_df.select("rsvp_id")) == [
        (rsvp_id,) for rsvp_id in expected
    ]
    assert consumed_df.select(*POSITION_COLUMNS).distinct().count() == len(expected)


def test_publish_feed_backlog_is_idempotent(spark, tmp_path, awkward_dir):
    published_df = JOBS["publish_feed_backlog"](spark, awkward_dir, str(tmp_path))
    assert JOBS["publish_feed_backlog"](spark, awkward_dir, str(tmp_path)).count() == 0

    expected_df = published_df.join(
        tables.feed_lines(spark, awkward_dir), "line_id"
    ).selectExpr("binary(null)", "line_text")
    records_df = FolderTopic(spark, f"{tmp_path}/backlog_topic").read()
    assert_same_rows(
        records_df.selectExpr("key", "string(value)"), collect_sorted_rows(expected_df)
    )
    reasons_df = (
        read_table(spark, f"{tmp_path}/unmatched_lines").select("reason").distinct()
    )
    assert collect_sorted_rows(reasons_df) == [("invalid",), ("no_identity",)]


def test_archive_and_topic_produce_same_response_counts(spark, awkward_dir):
    archive = RawArchive(spark)
    archive.catch_up(tables.topic_records(spark, awkward_dir, streaming=True))
    assert_same_rows(
        count_responses(archive.records()),
        collect_sorted_rows(JOBS["response_counts"](spark, awkward_dir)),
    )


def test_republished_records_round_trip_to_stored_rows(spark, awkward_dir):
    republished_df = JOBS["republish_details"](spark, awkward_dir)
    parsed_df = extract_leaf_fields(
        republished_df.selectExpr("has_key", "message AS value"),
        *DETAIL_COLUMNS,
        keep=["has_key"],
    )
    assert_same_rows(
        parsed_df,
        collect_sorted_rows(
            tables.rsvp_details(spark, awkward_dir).select(lit(False), *DETAIL_COLUMNS)
        ),
    )


@pytest.mark.parametrize(
    ("name", "folders"),
    [
        ("compact_detail_store", "compacted_details/version=2/country=xa"),
        ("validate_typed_rsvps", "typed_rsvps/version=2/day=2024-03-04"),
        ("archive_raw_messages", "rows/day=2024-03-04"),
    ],
)
def test_rerun_returns_same_rows_and_output_is_partitioned(
    spark, tmp_path, awkward_dir, name, folders
):
    first_run_rows = collect_sorted_rows(JOBS[name](spark, awkward_dir, str(tmp_path)))
    assert (
        collect_sorted_rows(JOBS[name](spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )
    assert Path(tmp_path, folders).is_dir()
