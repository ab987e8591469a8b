"""RSVP response analytics: net counts, transitions, lead times and hour-of-week activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from rollcall.functions.clock import (
    DAY_MS,
    HOUR_MS,
    HOURS_PER_WEEK,
    floor_div,
    hour_of_week,
)
from rollcall.functions.values import parse_epoch_millis, is_yes, recency
from rollcall.operators.joins import lookup_join
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import (
    aggregate_preceding,
    latest_per_key,
    slice_by_width,
    with_previous,
)
from rollcall.schema import MEMBER_EVENT_KEY
from rollcall.sources import tables
from rollcall.storage import materialize

TRANSITION_KEY = ("from_response", "to_response")


def net_counts(records: DataFrame) -> DataFrame:
    """Count messages per group and response, split into current (``standing``), superseded and unattributed."""
    message_counts = materialize(
        extract_leaf_fields(records, *MEMBER_EVENT_KEY, "group_id", "response", "mtime")
        .groupBy(*MEMBER_EVENT_KEY, "group_id", "response")
        .agg(count("*").alias("messages"), F.max(recency()).alias("recency"))
        .withColumn(
            "attributed", col("member_id").isNotNull() & col("event_id").isNotNull()
        )
    )
    latest_responses = latest_per_key(
        message_counts.filter("attributed"), MEMBER_EVENT_KEY, col("recency")
    )
    return (
        message_counts.selectExpr(
            "group_id",
            "response",
            "messages",
            "0 AS standing",
            "if(attributed, 0, messages) AS lost",
        )
        .union(latest_responses.selectExpr("group_id", "response", "0", "1", "0"))
        .groupBy("group_id", "response")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("standing").alias("standing"),
            expr("sum(messages - standing - lost)").alias("superseded"),
            F.sum("lost").alias("unattributed"),
        )
    )


def net_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's raw message count with its current response count."""
    return net_counts(tables.topic_records(spark, data_dir))


def answer_changes(records: DataFrame) -> DataFrame:
    """Return one row per RSVP response change, with the time elapsed since the previous response."""
    responses = (
        extract_leaf_fields(records, "rsvp_id", "response", "mtime")
        .select("rsvp_id", recency().alias("recency"), "response")
        .filter(
            "rsvp_id IS NOT NULL AND response IS NOT NULL AND recency.answered_ms >= 0"
        )
    )
    return (
        with_previous(responses, ["rsvp_id"], ["recency"])
        .filter("previous.response != response")
        .selectExpr(
            "rsvp_id",
            "previous.response AS from_response",
            "response AS to_response",
            "recency.answered_ms - previous.recency.answered_ms AS wait_ms",
        )
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Compute the change count, distinct RSVP count and exact lower median wait time per transition.

    The data is skewed towards one transition, so the median is derived from a cumulative histogram
    of wait times to avoid sorting all of that transition's rows in one task.
    """
    changes = materialize(changes)
    totals = changes.groupBy(*TRANSITION_KEY).agg(
        count("*").alias("changes"), count_distinct("rsvp_id").alias("rsvps")
    )
    histogram = slice_by_width(
        changes.groupBy(*TRANSITION_KEY, "wait_ms").count(), "wait_ms", HOUR_MS
    )
    cumulative_counts = aggregate_preceding(
        histogram, TRANSITION_KEY, ["wait_ms"], F.sum, col("count"), "shorter"
    )
    return (
        lookup_join(cumulative_counts, totals, TRANSITION_KEY)
        .filter("2 * coalesce(shorter, 0) < changes")
        .groupBy(*TRANSITION_KEY, "changes", "rsvps")
        .agg(F.max("wait_ms").alias("median_wait_ms"))
    )


def response_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response transition matrix, with the median wait time for each transition."""
    return summarize_changes(answer_changes(tables.topic_records(spark, data_dir)))


def lead_times(records: DataFrame, max_days: int = 60) -> DataFrame:
    """Count messages by country, response and lead time in whole days; -1 means after the event started."""
    lead_days = floor_div(col("lead_ms"), DAY_MS)
    window = Window.partitionBy("group_country", "response")
    cumulative_share = F.sum("messages").over(
        window.orderBy(desc("lead_days"))
    ) / F.sum("messages").over(window)
    return (
        extract_leaf_fields(records, "group_country", "response", "mtime", "time")
        .withColumn("lead_ms", parse_epoch_millis("time") - parse_epoch_millis("mtime"))
        .dropna(subset=["response", "lead_ms"])
        .withColumn(
            "lead_days", least(greatest(lead_days, lit(-1)), lit(max_days)).cast("int")
        )
        .groupBy("group_country", "response", "lead_days")
        .agg(count("*").alias("messages"))
        .withColumn("share_by_then", cumulative_share)
    )


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of lead times in days, showing organisers when to expect responses."""
    return lead_times(tables.topic_records(spark, data_dir))


def weekly_rhythm(records: DataFrame) -> DataFrame:
    """Count responses per country for all 168 UTC hours of the week, filling empty hours with zero."""
    per_country = (
        extract_leaf_fields(records, "group_country", "response", "mtime")
        .withColumn(
            "slot", hour_of_week(floor_div(parse_epoch_millis("mtime"), HOUR_MS))
        )
        .filter("slot IS NOT NULL")
        .groupBy("group_country", "slot")
        .agg(
            struct(
                count("*").alias("messages"), count_if(is_yes()).alias("yes_count")
            ).alias("counts")
        )
        .groupBy("group_country")
        .agg(
            map_from_entries(collect_list(struct("slot", "counts"))).alias("week"),
            F.sum("counts.messages").alias("total"),
        )
    )
    return per_country.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).selectExpr(
        "group_country",
        "int(slot DIV 24) + 1 AS weekday",
        "slot % 24 AS hour",
        "coalesce(week[slot].messages, 0) AS messages",
        "coalesce(week[slot].yes_count, 0) AS yes_count",
        "coalesce(week[slot].messages, 0) / total AS share",
    )


def hour_of_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's traffic by hour of the week, to identify peak and off-peak hours."""
    return weekly_rhythm(tables.topic_records(spark, data_dir))
