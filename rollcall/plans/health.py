"""Data quality reports for the feed and the topic. Parsing is permissive, so a broken feed fails silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    is_valid_utf8,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from rollcall.functions.clock import MICROS_PER_MS, MINUTE_MS, floor_div, utc_day
from rollcall.functions.json_text import (
    is_json,
    parse_json_object,
    restore_field_names,
    sanitize_oversized_tokens,
)
from rollcall.functions.values import value_digest
from rollcall.operators.messages import decode_envelope, extract_leaf_fields
from rollcall.operators.ordered import aggregate_preceding, slice_by_width
from rollcall.schema import LEAF_PATHS, MESSAGE_SCHEMA
from rollcall.sources import tables
from rollcall.sources.feed import validate_json_lines


def report_connections(lines: DataFrame) -> DataFrame:
    """Report each feed connection's line counts by kind, longest idle gap, and whether its last line was malformed."""
    is_blank = col("line_text").rlike(r"\A[ \t]*\z")
    line_kinds = ("valid", "blank", "bad")
    counts_by_timestamp = (
        validate_json_lines(lines)
        .withColumn(
            "kind", when(col("valid"), "valid").when(is_blank, "blank").otherwise("bad")
        )
        .groupBy("connection_id", unix_micros("received_at").alias("at"))
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in line_kinds),
            F.max("line_id").alias("last_line"),
            F.max(when(col("kind") == "bad", col("line_id"))).alias("last_bad_line"),
        )
    )
    sliced_counts = slice_by_width(counts_by_timestamp, "at", MINUTE_MS * MICROS_PER_MS)
    max_gap_micros = coalesce(F.max(col("at") - col("previous_at")), lit(0))
    return (
        aggregate_preceding(
            sliced_counts, ["connection_id"], ["at"], F.max, col("at"), "previous_at"
        )
        .groupBy("connection_id")
        .agg(
            timestamp_micros(F.min("at")).alias("first_at"),
            timestamp_micros(F.max("at")).alias("last_at"),
            *(F.sum(kind).alias(f"{kind}_lines") for kind in line_kinds),
            floor_div(max_gap_micros, MICROS_PER_MS).alias("longest_silence_ms"),
            F.max("last_bad_line").eqNullSafe(F.max("last_line")).alias("ended_badly"),
        )
    )


def feed_connection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of each feed connection: valid and malformed lines, stalls, and last-line status."""
    return report_connections(tables.feed_lines(spark, data_dir))


def report_partitions(records: DataFrame) -> DataFrame:
    """Report each partition's size, offset range, missing offsets and out-of-order records."""
    record_sizes = records.select(
        "partition", "offset", "timestamp", octet_length("value").alias("bytes")
    )
    sliced_records = slice_by_width(record_sizes, "offset")
    return (
        aggregate_preceding(
            sliced_records,
            ["partition"],
            ["offset"],
            F.max,
            col("timestamp"),
            "newest_before",
        )
        .groupBy("partition")
        .agg(
            count("*").alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            (F.max("offset") - F.min("offset") - (count("*") - 1)).alias(
                "missing_offsets"
            ),
            count_if(col("timestamp") < col("newest_before")).alias("out_of_order"),
            count_if(isnull("bytes")).alias("null_values"),
            coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        )
    )


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and out-of-order timestamps per partition to check that the topic is safe to replay."""
    return report_partitions(tables.topic_records(spark, data_dir, on_all_cores=False))


def report_redeliveries(records: DataFrame) -> DataFrame:
    """Report distinct messages, redeliveries and the longest redelivery delay per UTC day of first delivery."""
    return (
        records.filter("value IS NOT NULL")
        .groupBy(value_digest())
        .agg(
            count("*").alias("copies"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .groupBy(utc_day("first_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            count_if(col("copies") > 1).alias("redelivered"),
            F.sum(col("copies") - 1).alias("extra_records"),
            F.max(unix_millis("last_at") - unix_millis("first_at")).alias(
                "longest_span_ms"
            ),
        )
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages are redelivered and how long a deduplication window must be."""
    return report_redeliveries(
        tables.topic_records(spark, data_dir, on_all_cores=False)
    )


def report_field_fill(records: DataFrame) -> DataFrame:
    """Report the null count, empty count and fill rate per UTC day and leaf field."""

    def build_field_stats(field_name: str) -> Column:
        is_empty = (
            array_size(field_name) == 0
            if field_name == "group_topics"
            else col(field_name) == ""
        )
        return struct(
            lit(field_name).alias("field"),
            count("*").alias("records"),
            (count("*") - count(field_name)).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    return (
        extract_leaf_fields(records, *LEAF_PATHS)
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(array(*map(build_field_stats, LEAF_PATHS)).alias("tallies"))
        .select("day", inline("tallies"))
        .withColumn("fill_rate", expr("(records - null_count - empty_count) / records"))
    )


def field_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each leaf field's daily fill rate to detect fields that silently go missing."""
    return report_field_fill(tables.topic_records(spark, data_dir))


def report_schema_drift(records: DataFrame) -> DataFrame:
    """Report message fields that are not in the schema, at the top level or nested one level deep.

    ``parent`` is an empty string for top-level fields. Only well-formed JSON objects are counted.
    """
    nested_fields = {
        field.name: field.dataType.names
        for field in MESSAGE_SCHEMA
        if isinstance(field.dataType, StructType)
    }
    map_schema = StructType(
        [
            StructField(parent, MapType(StringType(), StringType()))
            for parent in nested_fields
        ]
    )

    def find_unknown_fields(
        parent: str, names: Column, known_names: list[str]
    ) -> Column:
        unknown_names = restore_field_names(
            array_except(names, lit(known_names)), col("value")
        )
        return struct(lit(parent).alias("parent"), unknown_names.alias("names"))

    unknown_fields_by_parent = array(
        find_unknown_fields(
            "",
            json_object_keys(sanitize_oversized_tokens(col("value"))),
            MESSAGE_SCHEMA.names,
        ),
        *(
            find_unknown_fields(parent, map_keys(f"rsvp.{parent}"), known_names)
            for parent, known_names in nested_fields.items()
        ),
    )
    has_drift = exists("places.names", lambda names: array_size(names) > 0)
    # Strict JSON validation parses the value again, so evaluate it last.
    should_report = has_drift & is_valid_utf8("value") & is_json(col("value"))
    return (
        decode_envelope(records)
        .withColumn("rsvp", parse_json_object(col("value"), map_schema))
        .withColumn("places", unknown_fields_by_parent)
        .select("timestamp", inline(when(should_report, col("places"))))
        .select("timestamp", "parent", explode("names").alias("field"))
        .groupBy("parent", "field")
        .agg(
            count("*").alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that were added to the feed but are not in the schema."""
    return report_schema_drift(tables.topic_records(spark, data_dir))
