"""Store maintenance: deduplicating retried writes, detecting lost writes, and reconciling the two stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rollcall.functions.topics import topics_as_text
from rollcall.functions.values import ascii_lower
from rollcall.operators.counts import latest_logged_count
from rollcall.operators.ordered import aggregate_preceding, slice_by_width
from rollcall.schema import COUNT_KEY
from rollcall.session import temporary_settings
from rollcall.sinks.files import replace_table
from rollcall.sources import tables
from rollcall.storage import resolve_output_folder

# One open writer per country avoids a sort. Each writer uses buffer memory, so tasks fall back to sorting above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def compact_details(details: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with deduplicated rows, recording each row's occurrences in ``copies``.

    Partition directory names cannot distinguish null from an empty string, and may be case-insensitive. The table
    is therefore partitioned by a derived ``country`` column, and ``group_country`` stays unchanged in the files.

    The aggregation tasks also write the output, so the wide rows are shuffled only once and large countries
    cause no skew. The trade-off is that each partition gets a file from every task with rows for that country.
    """
    country_code = col("group_country")
    partition_value = when(
        country_code.rlike(r"\A[A-Za-z0-9_-]{1,32}\z"), ascii_lower(country_code)
    ).otherwise("unknown")
    deduplicated = details.groupBy(*details.columns).agg(count("*").alias("copies"))
    with temporary_settings(details.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        return replace_table(
            deduplicated.withColumn("country", partition_value),
            path,
            ["country"],
            rebalance=False,
        ).drop("country")


def compact_detail_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the detail store, partitioned by country."""
    path = f"{resolve_output_folder(spark, output_dir)}/compacted_details"
    return compact_details(tables.rsvp_details(spark, data_dir), path).withColumn(
        "group_topics", topics_as_text()
    )


def audit_stores(details: DataFrame, count_log: DataFrame) -> DataFrame:
    """Compare the number of stored responses with the latest logged count for each run and key."""
    detail_count = col("detail_count")
    logged_count = col("logged_count")
    status = (
        when(logged_count.isNull(), "details_only")
        .when(detail_count.isNull(), "log_only")
        .when(detail_count > logged_count, "details_ahead")
        .when(detail_count < logged_count, "log_ahead")
        .otherwise("match")
    )
    # Union and aggregate both stores to avoid a full outer join on eight nullable columns.
    return (
        details.select(
            "run_id",
            *COUNT_KEY,
            col("response").isNotNull().cast("int").alias("answered"),
        )
        .unionByName(count_log, allowMissingColumns=True)
        .groupBy("run_id", *COUNT_KEY)
        .agg(
            F.sum("answered").alias("detail_count"),
            latest_logged_count()["response_count"].alias("logged_count"),
        )
        .withColumn("status", status)
    )


def audit_details_against_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the detail store with the count table, since the two can diverge."""
    return audit_stores(
        tables.rsvp_details(spark, data_dir), tables.count_log(spark, data_dir)
    )


def find_batch_gaps(df: DataFrame) -> DataFrame:
    """Find the ranges of missing batch ids between 0 and each run's highest batch id."""
    batch_ids = slice_by_width(
        df.filter("batch_id >= 0").select("run_id", "batch_id").distinct(), "batch_id"
    )
    return (
        aggregate_preceding(
            batch_ids, ["run_id"], ["batch_id"], F.max, col("batch_id"), "previous"
        )
        .selectExpr(
            "run_id",
            "coalesce(previous + 1, 0) AS first_missing",
            "batch_id - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
        .withColumn("missing_batches", col("last_missing") - col("first_missing") + 1)
    )


def detail_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's batch id gaps in the detail store to help locate lost writes."""
    return find_batch_gaps(tables.rsvp_details(spark, data_dir))
