"""Approximate metrics that are too expensive to compute exactly, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
)

from rollcall.functions.clock import utc_day, week_start
from rollcall.functions.topics import topic_keys
from rollcall.functions.values import delay_ms, hll_sketch
from rollcall.operators.messages import extract_leaf_fields
from rollcall.sinks.files import replace_table
from rollcall.sources import tables
from rollcall.storage import materialize, resolve_output_folder

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def build_daily_audience_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct members per topic and UTC day."""
    return (
        extract_leaf_fields(records, "member_id", "group_topics")
        .filter("member_id IS NOT NULL")
        .select(
            explode(topic_keys()).alias("urlkey"),
            utc_day("timestamp").alias("day"),
            "member_id",
        )
        .groupBy("urlkey", "day")
        .agg(hll_sketch("member_id").alias("audience"))
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly distinct-member estimates; a member seen on several days counts once."""
    return daily_sketches.groupBy(
        "urlkey", week_start(col("day")).alias("week_start")
    ).agg(
        count("*").cast("int").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("approx_members"),
    )


def approx_weekly_topic_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct members per topic and week by merging stored daily sketches."""
    daily_sketches = build_daily_audience_sketches(
        tables.topic_records(spark, data_dir)
    )
    return estimate_weekly_reach(
        replace_table(
            daily_sketches,
            f"{resolve_output_folder(spark, output_dir)}/daily_audiences",
        )
    )


def estimate_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delay quantiles per UTC day, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("delay_ms", list(DELAY_QUANTILES.values()), accuracy)
    return (
        extract_leaf_fields(records, "mtime")
        .select(utc_day("timestamp").alias("day"), delay_ms().alias("delay_ms"))
        .groupBy("day")
        .agg(count("delay_ms").alias("messages"), quantiles.alias("quantiles"))
        .filter("messages > 0")
        .select(
            "day",
            "messages",
            *(
                col("quantiles")[i].alias(name)
                for i, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily quantiles of feed latency, from RSVP time to record timestamp."""
    return estimate_delay_quantiles(tables.topic_records(spark, data_dir))


def find_heavy_hitter_events(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the events that account for at least ``min_share`` of all messages with an event id.

    A Misra-Gries summary with ``2 / min_share`` counters selects candidates with no false negatives.
    Only candidates are then counted, which gives exact counts without shuffling a count for every event.
    """
    events = materialize(extract_leaf_fields(records, "event_id", keep=()).dropna())
    total = events.count()
    # Limit to one summary per core, since a single task merges them.
    cores = records.sparkSession.sparkContext.defaultParallelism
    summary = events.coalesce(cores).freqItems(["event_id"], min_share / 2)
    candidates = summary.select(explode("event_id_freqItems").alias("event_id"))
    return (
        events.join(broadcast(candidates), "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            count("*").alias("approx_messages"),
            lit(total).cast("bigint").alias("total_messages"),
        )
        .filter(try_divide("approx_messages", "total_messages") >= min_share)
    )


def approx_heavy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter events, with memory use independent of event cardinality."""
    return find_heavy_hitter_events(tables.topic_records(spark, data_dir))
