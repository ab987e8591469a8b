"""Audit earlier runs and recover lost data, using their batch logs and the topic's raw archive.

Each log row records that a micro-batch read one partition from ``start_offset`` up to ``end_offset``.
Offsets are not contiguous, so the archive is needed to identify and count the records in a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from rollcall.functions.clock import MICROS_PER_MS, floor_div
from rollcall.functions.topics import topics_as_text
from rollcall.operators.joins import range_join
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import aggregate_preceding, as_of_join, slice_by_width
from rollcall.plans.maintenance import find_batch_gaps
from rollcall.schema import BATCH_KEY, DETAIL_COLUMNS, POSITION_COLUMNS
from rollcall.sinks.files import (
    list_partition_values,
    replace_table,
    write_folder_atomically,
)
from rollcall.sources import tables
from rollcall.storage import materialize, materialize_with_stats, resolve_output_folder

_BATCH_LOG_READERS = {
    "details": tables.detail_batch_log,
    "counts": tables.count_batch_log,
}


def join_records_to_batches(batch_log: DataFrame, records: DataFrame) -> DataFrame:
    """Join each record to every batch whose offset range contains it, adding ``run_id`` and ``batch_id``."""
    ranges = batch_log.select(*BATCH_KEY, "partition", "start_offset", "end_offset")
    return range_join(
        records, ranges, ["partition"], "offset", "start_offset", "end_offset"
    )


def audit_batches(
    details: DataFrame, batch_log: DataFrame, archive: DataFrame
) -> DataFrame:
    """Reconcile expected and stored rows for each batch in the log or the store.

    A row stored more often than its message was read is a retried write; one that was never read is unexplained.
    """
    row_hash = unhex(sha2(to_json(struct(*DETAIL_COLUMNS)), 256)).alias("content")
    consumed = join_records_to_batches(
        batch_log,
        materialize(_flatten_archive(archive).select(*POSITION_COLUMNS, row_hash)),
    )
    expected = col("expected")
    stored = col("stored")
    return (
        consumed.select(*BATCH_KEY, "content", lit("archive").alias("source"))
        .union(details.select(*BATCH_KEY, row_hash, lit("store")))
        .union(batch_log.select(*BATCH_KEY, lit(None), lit("log")))
        .groupBy(*BATCH_KEY, "content")
        .agg(
            F.expr("count_if(source = 'archive') AS expected"),
            F.expr("count_if(source = 'store') AS stored"),
        )
        .groupBy(*BATCH_KEY)
        .agg(
            bool_or(col("content").isNull()).alias("logged"),
            F.sum(expected).alias("expected_rows"),
            F.sum(stored).alias("stored_rows"),
            F.sum(greatest(expected - stored, lit(0))).alias("missing_rows"),
            F.sum(
                when((stored > expected) & (expected > 0), stored - expected).otherwise(
                    0
                )
            ).alias("retried_rows"),
            F.sum(when(expected == 0, stored).otherwise(0)).alias("unexplained_rows"),
        )
    )


def audit_details_against_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored micro-batches with the archive to distinguish lost and duplicate writes from redeliveries."""
    details = tables.rsvp_details(spark, data_dir, on_all_cores=True)
    batch_log = tables.detail_batch_log(spark, data_dir)
    return audit_batches(
        details, batch_log, tables.raw_archive(spark, data_dir, on_all_cores=True)
    )


def compute_consumer_lag(commits: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the partition's end offset and the consumer lag, in records and milliseconds, at each commit.

    Timestamps can be out of order, so a record's arrival time is the maximum timestamp up to its own offset.
    """
    records = slice_by_width(archive.select(*POSITION_COLUMNS, "timestamp"), "offset")
    records = aggregate_preceding(
        records,
        ["partition"],
        ["offset"],
        F.max,
        col("timestamp"),
        "arrival",
        before=(F.sum, lit(1)),
    )
    records = materialize(
        records.selectExpr(
            *POSITION_COLUMNS,
            "coalesce(before, 0) AS before",
            "greatest(arrival, timestamp) AS arrival",
        )
    )
    record = struct("before", "offset", "arrival")
    # Negate offsets so the backward as-of join finds the first offset at or above a commit's end offset.
    unread = records.select(
        "partition", (-col("offset")).alias("at"), record.alias("next")
    )
    arrived = records.select(
        "partition", col("arrival").alias("at"), record.alias("last")
    )
    commits = as_of_join(
        commits.withColumn("at", -col("end_offset")),
        unread,
        ["partition"],
        "at",
        "next",
    )
    commits = as_of_join(
        commits.withColumn("at", col("committed_at")),
        arrived,
        ["partition"],
        "at",
        "last",
    )

    lag_records = greatest(col("last.before") - col("next.before") + 1, lit(0))
    lag_ms = floor_div(
        unix_micros("committed_at") - unix_micros("next.arrival"), MICROS_PER_MS
    )
    return commits.select(
        "output",
        *BATCH_KEY,
        "partition",
        "committed_at",
        "end_offset",
        (col("last.offset") + 1).alias("topic_end"),
        lag_records.alias("lag_records"),
        when(lag_records > 0, lag_ms).otherwise(0).alias("lag_ms"),
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's consumer lag, in records and in time, at every commit."""
    return compute_consumer_lag(
        _read_commits(spark, data_dir), tables.raw_archive(spark, data_dir)
    )


def compute_offset_coverage(commits: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the maximal ranges of records read by the same number of commits, per output and partition."""
    keys = ["output", "partition"]
    # Deltas cancel where one range ends and the next begins, so a contiguous run leaves only two.
    deltas = materialize(
        commits.filter("start_offset < end_offset")
        .selectExpr(
            *keys, "stack(2, start_offset, 1, end_offset, -1) AS (offset, step)"
        )
        .groupBy(*keys, "offset")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    read_counts = aggregate_preceding(
        slice_by_width(deltas, "offset"), keys, ["offset"], F.sum, col("step"), "below"
    )
    read_counts = read_counts.selectExpr(
        *keys,
        "offset",
        "struct(offset, coalesce(below, 0) + step AS times_read) AS level",
    )
    records = archive.select(
        explode(lit(list(_BATCH_LOG_READERS))).alias("output"),
        *POSITION_COLUMNS,
        "timestamp",
    )
    segments = materialize(
        as_of_join(records, read_counts, keys, "offset", "level")
        .groupBy(*keys, "level")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count("*").alias("records"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .withColumn("times_read", coalesce("level.times_read", lit(0)))
    )

    def with_preceding_max(df: DataFrame, expr: str, output_col: str) -> DataFrame:
        return aggregate_preceding(
            slice_by_width(df, "first_offset"),
            keys,
            ["first_offset"],
            F.max,
            F.expr(expr),
            output_col,
        )

    # Merge consecutive segments with the same read count, so an interval without records does not split a range.
    range_start = "if(times_read <=> previous.times_read, null, first_offset)"
    return (
        with_preceding_max(
            materialize(
                with_preceding_max(
                    segments, "struct(first_offset, times_read)", "previous"
                )
            ),
            range_start,
            "opened",
        )
        .groupBy(
            *keys,
            "times_read",
            coalesce(F.expr(range_start), "opened").alias("first_offset"),
        )
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum("records").alias("records"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .select(
            *keys,
            "first_offset",
            "last_offset",
            "times_read",
            "records",
            "first_at",
            "last_at",
        )
    )


def offset_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges that each store skipped between runs, read once, or reprocessed."""
    return compute_offset_coverage(
        _read_commits(spark, data_dir), tables.raw_archive(spark, data_dir)
    )


def rebuild_missing_rows(
    details: DataFrame, batch_log: DataFrame, archive: DataFrame
) -> DataFrame:
    """Rebuild the flattened rows, with partition and offset, of logged batches that have no rows in ``details``."""
    missing = materialize_with_stats(
        batch_log.join(
            details.select(*BATCH_KEY).distinct(), list(BATCH_KEY), "left_anti"
        )
    )
    return _flatten_archive(join_records_to_batches(missing, archive), *BATCH_KEY)


def find_missing_batches(details: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return the ranges of batch ids with no stored rows; ``logged`` flags those that appear in the batch log."""
    stored = details.select(*BATCH_KEY).distinct()
    logged = batch_log.select(*BATCH_KEY).distinct()
    never_logged = (
        find_batch_gaps(stored.union(logged))
        .drop("missing_batches")
        .withColumn("logged", lit(False))
    )
    return never_logged.union(
        logged.subtract(stored).selectExpr(
            "run_id", "batch_id", "batch_id AS last", "true"
        )
    )


def reload_missing_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the detail store's missing micro-batches from the archive, and return the added rows.

    Rows are appended atomically to ``reloaded_details`` in ``store_dir``, which defaults to the output folder.
    Set it to the data folder to expose them to every job as part of ``rsvp_details``. Batches that remain empty
    overwrite the ``unfilled_batches`` table in the output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    store_dir, batch_log = store_dir or folder, tables.detail_batch_log(spark, data_dir)

    def read_stored_batch_keys() -> DataFrame:
        reloaded = tables.read_reloaded_details(spark, store_dir)
        return (
            tables.rsvp_details(spark, data_dir)
            .select(*BATCH_KEY)
            .union(reloaded.select(*BATCH_KEY))
        )

    rebuilt_rows = rebuild_missing_rows(
        read_stored_batch_keys(), batch_log, tables.raw_archive(spark, data_dir)
    )
    table_path = f"{store_dir}/{tables.RELOADED_DETAILS_TABLE}.parquet"
    partition_path = f"{table_path}/reload={max(list_partition_values(spark, table_path, 'reload'), default=0) + 1}"
    write_folder_atomically(rebuilt_rows, partition_path)
    replace_table(
        find_missing_batches(read_stored_batch_keys(), batch_log),
        f"{folder}/unfilled_batches",
    )
    return (
        spark.read.schema(rebuilt_rows.schema)
        .parquet(partition_path)
        .withColumn("group_topics", topics_as_text())
    )


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    details, counts = (
        reader(spark, data_dir).withColumn("output", lit(name))
        for name, reader in _BATCH_LOG_READERS.items()
    )
    return details.union(counts).filter("committed_at IS NOT NULL")


def _flatten_archive(archive: DataFrame, *keep: str) -> DataFrame:
    return extract_leaf_fields(
        archive.withColumnRenamed("message", "value"),
        *DETAIL_COLUMNS,
        keep=(*keep, *POSITION_COLUMNS),
    )
