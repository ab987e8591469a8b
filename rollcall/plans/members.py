"""Member analytics: profiles, retention, active member counts and schedule conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from rollcall.functions.clock import HOUR_MS, floor_div, utc_day, week_start
from rollcall.functions.topics import topic_keys
from rollcall.functions.values import parse_epoch_millis, is_no, is_yes, recency
from rollcall.operators.joins import suffix_columns, tiled_join
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import latest_per_key
from rollcall.schema import MEMBER_EVENT_KEY
from rollcall.sources import tables
from rollcall.storage import materialize


def profile_members(details: DataFrame) -> DataFrame:
    """Return each member's response counts, distinct group and event counts, and top topic by yes responses."""
    member_details = details.filter("member_id IS NOT NULL")
    top_topics = (
        member_details.filter(is_yes())
        .select("member_id", explode(topic_keys()).alias("urlkey"))
        .groupBy("member_id", "urlkey")
        .count()
        .groupBy("member_id")
        .agg(F.min(struct(-col("count"), "urlkey"))["urlkey"].alias("top_topic"))
    )
    activity = member_details.groupBy("member_id").agg(
        count("*").alias("detail_rows"),
        count_if(is_yes()).alias("yes_count"),
        count_if(is_no()).alias("no_count"),
        count_distinct("group_id").alias("group_count"),
        count_distinct("event_id").alias("event_count"),
    )
    return activity.join(top_topics, "member_id", "left")


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's stored history in one row for segmentation and personalization."""
    return profile_members(tables.rsvp_details(spark, data_dir))


def compute_weekly_retention(records: DataFrame) -> DataFrame:
    """Compute weekly active members and retention for each cohort of members first seen in the same week."""
    return (
        extract_leaf_fields(records, "member_id")
        .filter("member_id IS NOT NULL")
        .select("member_id", week_start(utc_day("timestamp")).alias("week"))
        .distinct()
        # In both windows, each partition has at most one row per week.
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("member_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_members"))
        .withColumn(
            "cohort_size",
            F.max("active_members").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_members") / col("cohort_size"))
    )


def member_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each week's new members who are active in later weeks."""
    return compute_weekly_retention(tables.topic_records(spark, data_dir))


def count_active_members(records: DataFrame) -> DataFrame:
    """Compute exact daily and trailing seven-day distinct member counts per country and day.

    Each active day starts a span that lasts until the member's next active day, capped at seven days. The spans
    never overlap, so distinct counts reduce to sums without replicating each member into seven windows.
    """
    next_active_day = lead("day").over(
        Window.partitionBy("group_country", "member_id").orderBy("day")
    )
    return (
        extract_leaf_fields(records, "group_country", "member_id")
        .filter("member_id IS NOT NULL")
        .select("group_country", "member_id", utc_day("timestamp").alias("day"))
        .distinct()
        .withColumn("span", least(datediff(next_active_day, "day"), lit(7)))
        .groupBy("group_country", "day", "span")
        .agg(count("*").alias("members"))
        .withColumn("days_later", explode(sequence(lit(0), col("span") - 1)))
        .groupBy("group_country", date_add("day", "days_later").alias("day"))
        .agg(
            F.sum(when(col("days_later") == 0, col("members"))).alias("daily_members"),
            F.sum("members").alias("weekly_members"),
        )
        .filter("daily_members IS NOT NULL")
    )


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily and weekly active users for every country and day."""
    return count_active_members(tables.topic_records(spark, data_dir))


def find_schedule_conflicts(
    records: DataFrame, within_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Find event pairs that start less than ``within_ms`` apart where a member's latest response to both is yes.

    Start times are bucketed by ``within_ms``. Each event is joined only to the member's events in the same
    or the next bucket, so the cost is proportional to the number of conflicts.
    """
    responses = (
        extract_leaf_fields(records, *MEMBER_EVENT_KEY, "mtime", "response", "time")
        .dropna(subset=MEMBER_EVENT_KEY)
        .select(
            *MEMBER_EVENT_KEY,
            when(is_yes(), parse_epoch_millis("time")).alias("start_ms"),
            recency().alias("recency"),
        )
    )
    bookings = materialize(
        latest_per_key(responses, MEMBER_EVENT_KEY, col("recency"))
        .filter("start_ms IS NOT NULL")
        .select(
            *MEMBER_EVENT_KEY,
            "start_ms",
            floor_div(col("start_ms"), within_ms).alias("period"),
        )
    )
    join_keys = ["member_id", "period"]
    exploded_bookings = bookings.withColumn(
        "period", explode(array("period", col("period") + 1))
    )
    return (
        tiled_join(
            suffix_columns(exploded_bookings, "a", join_keys),
            suffix_columns(bookings, "b", join_keys),
            join_keys,
        )
        .withColumn("gap_ms", col("start_ms_b") - col("start_ms_a"))
        .filter("gap_ms > 0 OR (gap_ms = 0 AND event_id_a < event_id_b)")
        .filter(col("gap_ms") < within_ms)
        .select(
            "member_id",
            least("event_id_a", "event_id_b").alias("event_a"),
            greatest("event_id_a", "event_id_b").alias("event_b"),
            "gap_ms",
        )
    )


def member_schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List double bookings, where a member has accepted two events starting less than two hours apart."""
    return find_schedule_conflicts(tables.topic_records(spark, data_dir))
