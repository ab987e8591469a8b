"""Batch jobs that republish stored history and lines that the relay lost or rejected.

Each job takes a target ``topic``, which defaults to one in its output folder. Records carry their origin in a
header, and jobs skip messages the topic still retains, so repeated or resumed runs publish no duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrays_overlap,
    col,
    concat_ws,
    count,
    json_object_keys,
    lit,
    posexplode,
    replace,
    size,
    struct,
    when,
)

from rollcall.functions.json_text import (
    extract_embedded_objects,
    is_json,
    sanitize_oversized_tokens,
)
from rollcall.operators.joins import lookup_join
from rollcall.operators.messages import encode_message, extract_leaf_fields
from rollcall.schema import BATCH_KEY, MESSAGE_SCHEMA
from rollcall.sinks.files import replace_table
from rollcall.sources import tables
from rollcall.sources.feed import validate_json_lines
from rollcall.sources.topics import (
    FolderTopic,
    Topic,
    get_header_text,
    build_single_header,
)
from rollcall.storage import materialize, materialize_with_stats, resolve_output_folder
from rollcall.streaming.relay import lines_to_messages

REPLAY_TOPIC = "rsvps-replay"
REPLAY_HEADER = "stored_batch"
SALVAGE_HEADER = "salvaged_from"

# Identifies one version of an RSVP. Redeliveries share the key; an updated RSVP has a new mtime.
MESSAGE_KEY = ("rsvp_id", "mtime")


def publish_details(details: DataFrame, topic: Topic) -> None:
    """Publish stored rows that are not yet on the topic as nested messages.

    Batches are compared by row count; only partially published batches are compared row by row.
    """
    origin = concat_ws(":", *BATCH_KEY).alias("origin")
    messages = encode_message(details.select("*", origin), keep=["origin"])
    sent = topic.read().select(
        col("value").cast("string"), get_header_text(REPLAY_HEADER).alias("origin")
    )
    sent_counts = materialize_with_stats(
        sent.groupBy("origin").agg(count("*").alias("n_sent"))
    )
    partial_batches = sent_counts.join(
        details.groupBy(origin).count(), "origin"
    ).filter("n_sent < count")
    partial_batches = materialize_with_stats(partial_batches.select("origin"))

    remaining = messages.join(partial_batches, "origin").exceptAll(
        sent.join(partial_batches, "origin")
    )
    unsent = messages.join(sent_counts, "origin", "left_anti").unionByName(remaining)
    topic.publish(
        unsent.select("value", build_single_header(REPLAY_HEADER, col("origin")))
    )


def republish_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish stored history to a replay topic as nested messages, and return all replayed messages on the topic."""
    topic = topic or FolderTopic(
        spark, f"{resolve_output_folder(spark, output_dir)}/replay_topic", REPLAY_TOPIC
    )
    publish_details(tables.rsvp_details(spark, data_dir, on_all_cores=True), topic)
    replayed = topic.read().filter(get_header_text(REPLAY_HEADER).isNotNull())
    records = replayed.withColumns(
        {"has_key": col("key").isNotNull(), "message": col("value").cast("string")}
    )
    leaf_fields = (
        "group_id",
        "group_lat",
        "member_id",
        "event_id",
        "event_name",
        "response",
    )
    return extract_leaf_fields(records, *leaf_fields, keep=("has_key", "message"))


def publish_missing(
    lines: DataFrame, records: DataFrame, topic: Topic, quarantine_path: str
) -> DataFrame:
    """Publish the first line of each message that is in ``lines`` but missing from ``records``.

    Returns the published lines with their occurrence count in ``copies``. Lines that cannot be matched
    because they are invalid or lack a message key overwrite the table at ``quarantine_path``.
    """
    validated = validate_json_lines(lines).withColumn("value", col("line_text"))
    # Materialize without the line text; it is fetched only for the few lines that are published or quarantined.
    parsed = materialize(
        extract_leaf_fields(
            validated,
            *MESSAGE_KEY,
            "response",
            keep=("line_id", "received_at", "valid"),
        )
    )
    is_matchable = col("valid") & col("rsvp_id").isNotNull() & col("mtime").isNotNull()

    reason = when(col("valid"), "no_identity").otherwise("invalid").alias("reason")
    replace_table(
        lookup_join(
            lines, parsed.filter(~is_matchable).select("line_id", reason), ["line_id"]
        ),
        quarantine_path,
    )

    missing = materialize_with_stats(
        parsed.filter(is_matchable)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min(struct("line_id", "received_at", "response")).alias("first"),
            count("*").alias("copies"),
        )
        .join(
            extract_leaf_fields(records, *MESSAGE_KEY, keep=()).distinct(),
            list(MESSAGE_KEY),
            "left_anti",
        )
        .select(*MESSAGE_KEY, "first.*", "copies")
    )
    topic.publish(lines_to_messages(lines.join(missing, "line_id", "left_semi")))
    return missing


def publish_feed_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Backfill feed messages that are missing from the topic, publishing one line per message.

    Both ``topic_records`` and the records of ``topic`` count as already relayed.
    """
    folder = resolve_output_folder(spark, output_dir)
    topic = topic or FolderTopic(spark, f"{folder}/backlog_topic")
    relayed = (
        tables.topic_records(spark, data_dir)
        .select("value")
        .union(topic.read().select("value"))
    )
    return publish_missing(
        tables.feed_lines(spark, data_dir), relayed, topic, f"{folder}/unmatched_lines"
    )


def extract_complete_messages(line: Column, max_depth: int = 64) -> Column:
    """Extract, in order, the complete messages in a malformed line that nest at most ``max_depth`` objects.

    A message is a JSON object with a top-level field of the schema. An object is skipped if the text on both
    sides suggests it is nested in a larger value. If only one side does, for example next to a truncation, the
    object must also contain the `MESSAGE_KEY` fields.
    """

    def is_message(
        candidate: Column, nested_on_left: Column, nested_on_right: Column
    ) -> Column:
        keys = json_object_keys(sanitize_oversized_tokens(candidate))
        return (
            when(nested_on_left & nested_on_right, False)
            .when(
                nested_on_left | nested_on_right,
                size(array_intersect(keys, lit(list(MESSAGE_KEY)))) == len(MESSAGE_KEY),
            )
            .otherwise(arrays_overlap(keys, lit(MESSAGE_SCHEMA.names)))
        )

    return extract_embedded_objects(line, is_message, max_depth)


def publish_salvaged_messages(
    lines: DataFrame, topic: Topic, quarantine_path: str
) -> DataFrame:
    """Publish and return the complete messages in rejected ``lines``, each with a zero-based ``piece`` index.

    Lines are keyed by ``source`` and ``line_id``. The text that remains after extracting the messages
    overwrites the table at ``quarantine_path``.
    """
    parsed = materialize(
        lines.withColumn("messages", extract_complete_messages(col("line_text")))
    )
    remainder = aggregate(
        array_distinct("messages"),
        "line_text",
        lambda acc, message: replace(acc, message),
    )
    remainders = parsed.select("source", "line_id", remainder.alias("remainder"))
    replace_table(remainders.filter(col("remainder").rlike(r"\S")), quarantine_path)

    salvaged = materialize(
        parsed.select(
            "source", "line_id", posexplode("messages").alias("piece", "value")
        )
        .withColumn("origin", concat_ws(":", "source", "line_id", "piece"))
        .join(
            topic.read().select(get_header_text(SALVAGE_HEADER).alias("origin")),
            "origin",
            "left_anti",
        )
    )
    topic.publish(
        salvaged.select("value", build_single_header(SALVAGE_HEADER, col("origin")))
    )
    return salvaged.select("line_id", "piece", col("value").alias("message"), "source")


def salvage_glued_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the messages that the relay rejects only because a line break before or after them was lost.

    Scans previously rejected lines and landed feed lines that are not valid JSON.
    """
    folder = resolve_output_folder(spark, output_dir)
    invalid = tables.feed_lines(spark, data_dir).filter(~is_json(col("line_text")))
    rejected, landed = (
        df.select(lit(source).alias("source"), "line_id", "line_text")
        for source, df in (
            ("rejected_lines", tables.rejected_lines(spark, data_dir)),
            ("feed_lines", invalid),
        )
    )
    topic = topic or FolderTopic(spark, f"{folder}/salvage_topic")
    return publish_salvaged_messages(
        rejected.union(landed), topic, f"{folder}/remainders"
    )
