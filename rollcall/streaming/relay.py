"""Relay landed feed lines to the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rollcall.schema import FEED_DDL
from rollcall.sinks.files import BatchFolders
from rollcall.sources import tables
from rollcall.sources.feed import validate_json_lines
from rollcall.sources.topics import (
    FolderTopic,
    Topic,
    get_header_text,
    build_single_header,
)
from rollcall.storage import cached, resolve_output_folder
from rollcall.streaming.runtime import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    validate_checkpoint,
    start_foreach_batch,
    supervise_queries,
)

LINE_HEADER = "line_id"


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert feed lines to messages, with the text unchanged and the line id in a header for tracing."""
    return lines.select(
        col("line_text").alias("value"),
        build_single_header(LINE_HEADER, col("line_id")),
    )


def get_source_line_id() -> Column:
    """Return the source feed line id from a relayed record's headers."""
    return get_header_text(LINE_HEADER).cast("bigint")


def rejected_lines(spark: SparkSession, path: str) -> BatchFolders:
    """Return the relay's dead-letter table for invalid lines."""
    return BatchFolders(spark, path, f"{FEED_DDL}, batch_id bigint")


def start_relay(
    lines: DataFrame,
    topic: Topic,
    rejected: BatchFolders,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish valid JSON lines to ``topic`` and write invalid ones to ``rejected`` without failing the query."""

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected.append(batch.filter("NOT valid").drop("valid"), batch_id)
            topic.publish(lines_to_messages(batch.filter("valid")), batch_id)

    validate_checkpoint(lines.sparkSession, checkpoint, topic, rejected)
    return start_foreach_batch(
        validate_json_lines(lines), route_batch, checkpoint, trigger
    )


def relay_landed_feed(spark: SparkSession, data_dir: str, folder: str) -> FolderTopic:
    """Relay all available lines in ``feed_lines`` to a topic in ``folder``."""
    topic = FolderTopic(spark, f"{folder}/topic")
    lines = tables.feed_lines(spark, data_dir, streaming=True)
    rejected = rejected_lines(spark, f"{folder}/rejected_lines")
    supervise_queries(
        start_relay(lines, topic, rejected, f"{folder}/checkpoint/relay", AVAILABLE_NOW)
    )
    return topic


def relay_feed_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed feed to a topic, skipping malformed lines; return each record with its source line id."""
    topic = relay_landed_feed(spark, data_dir, resolve_output_folder(spark, output_dir))
    return topic.read().select(
        get_source_line_id().alias("line_id"),
        "topic",
        col("key").isNotNull().alias("has_key"),
        col("value").cast("string").alias("message"),
    )
