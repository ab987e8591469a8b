"""Readers for the tables in a data folder. Each is stored as ``<name>.parquet``, either a file or a folder.

``on_all_cores`` is for jobs dominated by JSON parsing or serialization. It repartitions a table whose
scan would use fewer than half of the cores, and leaves larger tables unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from rollcall.schema import (
    ARCHIVE_DDL,
    BATCH_LOG_DDL,
    COUNT_DDL,
    DETAIL_DDL,
    FEED_DDL,
    POSITION_COLUMNS,
    RECORD_DDL,
    REJECTED_DDL,
)
from rollcall.sinks.files import create_empty_df
from rollcall.storage import exists, iter_parquet_file_stats

RELOADED_DETAILS_TABLE = "reloaded_details"
_RUN_DETAIL_DDL = f"{DETAIL_DDL}, run_id bigint"
_BATCH_BYTES_PER_CORE = 256 * 2**20
# Spark's minimum file split size. Row groups are never split across tasks.
_MIN_SPLIT_BYTES = 4 * 2**20
# A table with this many files is treated as large without inspecting the rest.
_MAX_FILES_TO_INSPECT = 16


def feed_lines(
    spark: SparkSession,
    data_dir: str,
    streaming: bool = False,
    on_all_cores: bool = True,
) -> DataFrame:
    """Read the raw, unvalidated feed lines."""
    return _read_table(
        spark, data_dir, "feed_lines", FEED_DDL, streaming, on_all_cores, ["line_id"]
    )


def topic_records(
    spark: SparkSession,
    data_dir: str,
    streaming: bool = False,
    on_all_cores: bool = True,
) -> DataFrame:
    """Read the topic's retained records, in the Kafka record schema."""
    return _read_table(
        spark,
        data_dir,
        "topic_records",
        RECORD_DDL,
        streaming,
        on_all_cores,
        POSITION_COLUMNS,
    )


def rsvp_details(
    spark: SparkSession, data_dir: str, on_all_cores: bool = False
) -> DataFrame:
    """Read the detail rows of earlier runs with their ``run_id``, including any reloaded into this folder."""
    details_df = _read_table(
        spark, data_dir, "rsvp_details", _RUN_DETAIL_DDL, on_all_cores=on_all_cores
    )
    if exists(spark, f"{data_dir}/{RELOADED_DETAILS_TABLE}.parquet"):
        return details_df.union(
            read_reloaded_details(spark, data_dir).select(details_df.columns)
        )
    return details_df


def read_reloaded_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of lost micro-batches backfilled from the archive. Empty until a reload has run."""
    return _read_optional_table(
        spark, data_dir, RELOADED_DETAILS_TABLE, _RUN_DETAIL_DDL
    )


def count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the count changelogs of earlier runs, each row with its ``run_id``."""
    return _read_table(spark, data_dir, "count_log", f"{COUNT_DDL}, run_id bigint")


def raw_archive(
    spark: SparkSession, data_dir: str, on_all_cores: bool = False
) -> DataFrame:
    """Read the records consumed by earlier runs, archived as text beyond the topic's retention period."""
    return _read_table(
        spark,
        data_dir,
        "raw_archive",
        ARCHIVE_DDL,
        on_all_cores=on_all_cores,
        row_key=POSITION_COLUMNS,
    )


def detail_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-partition offsets consumed by each micro-batch of the detail store."""
    return _read_table(spark, data_dir, "detail_batch_log", BATCH_LOG_DDL)


def count_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-partition offsets consumed by each micro-batch of the count table."""
    return _read_table(spark, data_dir, "count_batch_log", BATCH_LOG_DDL)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines the relay rejected before the start of ``feed_lines``. Empty if the table is missing."""
    return _read_optional_table(spark, data_dir, "rejected_lines", REJECTED_DDL)


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files that arrive under ``path``, splitting any backlog into batches sized to the cluster."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    # The default ``maxFileAge`` would silently skip a file moved in with a modification time over a week old.
    return spark.readStream.load(
        path, file_format, schema, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def _read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    table_exists = exists(spark, f"{data_dir}/{table_name}.parquet")
    return (
        _read_table(spark, data_dir, table_name, schema)
        if table_exists
        else create_empty_df(spark, schema)
    )


def _read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    streaming: bool = False,
    on_all_cores: bool = False,
    row_key: Sequence[str] = (),
) -> DataFrame:
    path = f"{data_dir}/{table_name}.parquet"
    if streaming:
        # The streaming file source accepts a folder or a glob pattern, but not a single file path.
        df = stream_files(spark, f"{data_dir}/{{{table_name}.parquet}}", schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    return repartition_if_small(df, path, row_key) if on_all_cores else df


def repartition_if_small(
    df: DataFrame, path: str, row_key: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``df`` if scanning its files at ``path`` would use fewer than half of the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * _estimate_scan_tasks(df.sparkSession, path, up_to=num_cores) < num_cores:
        return df.repartition(num_cores, *row_key)
    return df


def _estimate_scan_tasks(spark: SparkSession, path: str, up_to: int) -> int:
    file_stats = islice(
        iter_parquet_file_stats(spark, path), min(up_to, _MAX_FILES_TO_INSPECT)
    )
    tasks_per_file = [
        min(row_groups, math.ceil(size / _MIN_SPLIT_BYTES))
        for size, row_groups in file_stats
    ]
    return sum(tasks_per_file) if len(tasks_per_file) < _MAX_FILES_TO_INSPECT else up_to
