"""Batch jobs that backfill, rebuild and query the response count changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    max_by,
    struct,
    when,
)

from rollcall.functions.clock import DAY_MS, SECOND_MS, period_number
from rollcall.functions.geo import parse_point
from rollcall.functions.values import is_no, is_yes
from rollcall.operators.counts import all_time_counts, count_responses, final_counts
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import aggregate_preceding, slice_by_width, top_per_key
from rollcall.schema import COUNT_KEY, DESCRIPTION_COLUMNS
from rollcall.sinks.files import replace_table
from rollcall.sources import tables
from rollcall.storage import resolve_output_folder

RUN_KEY = ("run_id", *COUNT_KEY)


def response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's final counts in a single batch from the retained topic records."""
    return count_responses(tables.topic_records(spark, data_dir))


def rebuild_changelog(
    records: DataFrame, trigger_ms: int = 20 * SECOND_MS
) -> DataFrame:
    """Rebuild the count changelog, treating each non-empty trigger interval as one micro-batch."""
    trigger_slot = period_number("timestamp", trigger_ms).alias("slot")
    trigger_slots = slice_by_width(records.select(trigger_slot).distinct(), "slot")
    batch_ids = aggregate_preceding(
        trigger_slots, [], ["slot"], F.sum, lit(1), "batch_id"
    ).fillna({"batch_id": 0})
    deltas = (
        extract_leaf_fields(records, *COUNT_KEY)
        .groupBy(*COUNT_KEY, trigger_slot)
        .agg(count("response").alias("added"))
    )
    return (
        aggregate_preceding(
            slice_by_width(deltas, "slot"),
            COUNT_KEY,
            ["slot"],
            F.sum,
            col("added"),
            "before",
        )
        .join(batch_ids, "slot", "left")
        .selectExpr(
            *COUNT_KEY, "coalesce(before, 0) + added AS response_count", "batch_id"
        )
    )


def replay_count_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct a lost count table, batch by batch, from the timestamps of the retained records."""
    changelog = rebuild_changelog(tables.topic_records(spark, data_dir))
    return replace_table(
        changelog, f"{resolve_output_folder(spark, output_dir)}/rebuilt_count_log"
    )


def key_growth(records: DataFrame) -> DataFrame:
    """Return the number of active, new and cumulative count keys for each UTC day with records."""
    daily_counts = (
        extract_leaf_fields(records, *COUNT_KEY)
        .select(*COUNT_KEY, period_number("timestamp", DAY_MS).alias("day"))
        .distinct()
        # The window input has one row per key and day, regardless of message volume.
        .withColumn(
            "is_new", col("day") == F.min("day").over(Window.partitionBy(*COUNT_KEY))
        )
        .groupBy("day")
        .agg(count("*").alias("active_keys"), count_if("is_new").alias("new_keys"))
    )
    return aggregate_preceding(
        slice_by_width(daily_counts, "day"),
        [],
        ["day"],
        F.sum,
        col("new_keys"),
        "before",
    ).selectExpr(
        "date_from_unix_date(day) AS day",
        "active_keys",
        "new_keys",
        "coalesce(before, 0) + new_keys AS total_keys",
    )


def count_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count job's state growth for executor sizing, since its keys never expire."""
    return key_growth(tables.topic_records(spark, data_dir))


def _deduplicate_count_log(count_log: DataFrame) -> DataFrame:
    """Deduplicate by run, key and batch, keeping the highest count if a batch was written twice."""
    return count_log.groupBy(*RUN_KEY, "batch_id").agg(
        F.max("response_count").alias("response_count")
    )


def get_latest_counts(count_log: DataFrame) -> DataFrame:
    """Return the latest batch's count and the number of logged batches for each run and key."""
    return (
        _deduplicate_count_log(count_log)
        .groupBy(*RUN_KEY)
        .agg(
            max_by("response_count", "batch_id").alias("response_count"),
            F.max("batch_id").alias("batch_id"),
            count("*").alias("logged_batches"),
        )
    )


def latest_logged_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the latest count per run and key, so readers need not scan the changelog."""
    latest_counts = get_latest_counts(tables.count_log(spark, data_dir))
    return replace_table(
        latest_counts, f"{resolve_output_folder(spark, output_dir)}/current_counts"
    )


def compute_count_deltas(count_log: DataFrame) -> DataFrame:
    """Compute each batch's delta (``added``) per run and key. Unlike cumulative counts, deltas are additive."""
    sliced_log = slice_by_width(_deduplicate_count_log(count_log), "batch_id")
    log_entry = struct("batch_id", "response_count")
    return aggregate_preceding(
        sliced_log, RUN_KEY, ["batch_id"], F.max, log_entry, "previous"
    ).selectExpr(
        *RUN_KEY,
        "batch_id",
        "response_count",
        "response_count - coalesce(previous.response_count, 0) AS added",
    )


def changelog_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counts to deltas that can be summed over any range of batches."""
    return compute_count_deltas(tables.count_log(spark, data_dir))


def rank_groups(count_log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's ``top_n`` group descriptions by yes responses across all runs."""
    tiebreak_columns = [name for name in DESCRIPTION_COLUMNS if name != "group_country"]
    totals = all_time_counts(count_log.filter(is_yes())).withColumnRenamed(
        "response_count", "yes_count"
    )
    ranked = top_per_key(
        totals,
        ["group_country"],
        [desc("yes_count"), *map(asc_nulls_last, tiebreak_columns)],
        top_n,
    )
    return ranked.select("group_country", "rank", *tiebreak_columns, "yes_count")


def top_groups_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten groups per country by yes responses, using only the count table."""
    return rank_groups(tables.count_log(spark, data_dir))


def count_responses_by_grid_cell(count_log: DataFrame) -> DataFrame:
    """Count responses across all runs per one-degree grid cell of the group coordinates."""
    location = parse_point("group_lat", "group_lon")
    response_count = col("response_count")
    return (
        final_counts(count_log, "run_id")
        .filter(location.isNotNull())
        .groupBy(
            *(
                floor(location[axis]).cast("int").alias(f"cell_{axis}")
                for axis in ("lat", "lon")
            )
        )
        .agg(
            F.sum(response_count).alias("response_count"),
            F.sum(when(is_yes(), response_count).otherwise(0)).alias("yes_count"),
            F.sum(when(is_no(), response_count).otherwise(0)).alias("no_count"),
        )
    )


def response_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the logged responses into one-degree grid cells for map visualization."""
    return count_responses_by_grid_cell(tables.count_log(spark, data_dir))
