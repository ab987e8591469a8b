"""Jobs that parse the topic's messages into a flattened string table and a typed table for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif, timestamp_millis, trim, when

from rollcall.functions.clock import utc_day
from rollcall.functions.topics import topics_as_text
from rollcall.functions.values import (
    ascii_lower,
    parse_epoch_millis,
    guest_count,
    parse_id,
)
from rollcall.operators.messages import extract_leaf_fields
from rollcall.schema import LEAF_PATHS, POSITION_COLUMNS
from rollcall.sinks.files import replace_table
from rollcall.sources import tables
from rollcall.storage import cached, resolve_output_folder

TYPED_COLUMNS = (
    "rsvp_id",
    "member_id",
    "group_id",
    "event_id",
    "response",
    "guests",
    "responded_at",
    "event_at",
)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's messages into string columns, including the leaf fields that the detail store omits."""
    flattened = extract_leaf_fields(tables.topic_records(spark, data_dir), *LEAF_PATHS)
    return flattened.withColumn("group_topics", topics_as_text())


def cast_and_validate_rsvps(records: DataFrame) -> DataFrame:
    """Cast each record's leaf fields independently and set ``reason`` to its first validation failure.

    Valid records have the reason ``ok``. Only invalid records keep their ``raw_value``.
    """
    fields = (
        "rsvp_id",
        "member_id",
        "group_id",
        "event_id",
        "response",
        "guests",
        "mtime",
        "time",
    )
    messages = extract_leaf_fields(
        records.withColumn("raw_value", col("value")),
        *fields,
        keep=(*POSITION_COLUMNS, "raw_value"),
    )
    typed_rsvps = messages.withColumns(
        {
            **{name: parse_id(name) for name in ("rsvp_id", "member_id", "group_id")},
            "event_id": nullif("event_id", lit("")),
            "response": nullif(ascii_lower(trim("response")), lit("")),
            "guests": guest_count().cast("int"),
            "responded_at": timestamp_millis(parse_epoch_millis("mtime")),
            "event_at": timestamp_millis(parse_epoch_millis("time")),
        }
    )
    reason = (
        when(
            isnull("rsvp_id")
            | isnull("member_id")
            | isnull("group_id")
            | isnull("event_id"),
            "bad_id",
        )
        .when(isnull("responded_at"), "bad_time")
        .when(isnull("response"), "no_response")
        .otherwise("ok")
    )
    raw_value = when(col("reason") != "ok", col("raw_value")).alias("raw_value")
    return typed_rsvps.withColumn("reason", reason).select(
        *POSITION_COLUMNS, *TYPED_COLUMNS, "reason", raw_value
    )


def validate_typed_rsvps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid RSVPs to a typed table, quarantine the invalid ones, and return the union of both."""
    output_folder = resolve_output_folder(spark, output_dir)
    with cached(
        cast_and_validate_rsvps(tables.topic_records(spark, data_dir))
    ) as rsvps:
        valid_rsvps = rsvps.filter("reason = 'ok'").select(
            *POSITION_COLUMNS, *TYPED_COLUMNS, utc_day("responded_at").alias("day")
        )
        accepted = replace_table(valid_rsvps, f"{output_folder}/typed_rsvps", ["day"])
        quarantined = replace_table(
            rsvps.filter("reason != 'ok'").hint("rebalance"),
            f"{output_folder}/quarantine",
        )
    return (
        accepted.drop("day")
        .withColumn("reason", lit("ok"))
        .unionByName(quarantined.drop("raw_value"))
    )
