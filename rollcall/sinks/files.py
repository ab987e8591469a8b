"""File-based tables with atomic writes.

Every write goes to a hidden staging folder that is then renamed into place, so readers never see partial output.
This requires a file system with atomic folder renames. This module never deletes files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.storage import list_child_names, exists, rename


def write_folder_atomically(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Atomically write ``rows`` to the new folder ``folder``.

    Without ``rebalance`` the rows are not shuffled, and each task writes a file for every partition value it has.
    """
    if partition_by and rebalance:
        # Rebalance to limit small files and split skewed partitions across several tasks.
        rows = rows.hint("rebalance", *partition_by)
    staging_path = f"{folder.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    rows.write.save(staging_path, file_format, partitionBy=list(partition_by))
    rename(rows.sparkSession, staging_path, folder)


def write_if_absent(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to ``folder`` unless it already exists."""
    if not exists(rows.sparkSession, folder):
        write_folder_atomically(rows, folder)


def write_batch_if_absent(
    batch: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Write a micro-batch to ``folder`` unless an earlier attempt already wrote it."""
    if exists(batch.sparkSession, folder):
        # Force evaluation: a stateful stream advances its state only when the batch is computed.
        batch.write.format("noop").mode("append").save()
    else:
        write_folder_atomically(batch, folder, file_format=file_format)


def list_partition_values(spark: SparkSession, path: str, label: str) -> list[int]:
    """Return the values of the ``<label>=<number>`` partition folders in ``path``, in ascending order."""
    matches = (
        re.fullmatch(rf"{label}=(\d+)", name) for name in list_child_names(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


@dataclass(frozen=True)
class BatchFolders:
    """An append-only table partitioned by ``batch_id``, with one folder per micro-batch."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"

    def append(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_if_absent(
            batch.drop("batch_id"), f"{self.path}/batch_id={batch_id}", self.file_format
        )

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(self.path, self.file_format, self.schema)

    def batch_ids(self) -> list[int]:
        return list_partition_values(self.spark, self.path, "batch_id")

    def holds_batches(self) -> bool:
        return bool(self.batch_ids())


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows``, then read back and return the table.

    The rows are written to the table's next ``version=<n>`` folder. A failed run leaves the previous
    version current, and queries still reading that version are unaffected.
    """
    spark = rows.sparkSession
    version = max(list_partition_values(spark, path, "version"), default=0) + 1
    write_folder_atomically(
        rows, f"{path}/version={version}", partition_by, rebalance=rebalance
    )
    return read_table(spark, path, rows.schema).select(*rows.columns)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest version of a table written by `replace_table`."""
    versions = list_partition_values(spark, path, "version")
    if not versions:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.load(f"{path}/version={versions[-1]}", "parquet", schema)
