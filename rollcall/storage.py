"""Utilities for accessing the cluster's shared file system and checkpointing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rollcall.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rollcall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path inside the shared folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_shared_folder(spark)}/rollcall-{uuid.uuid4().hex}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Let AQE coalesce small partitions in the final shuffle, as it does for uncached DataFrames.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a checkpoint in the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but with accurate size statistics, for iterative state and join inputs.

    A checkpoint inherits the size estimate of its plan, which multiplies with every join. Caching
    first replaces the estimate with the measured size, so Spark later broadcasts the
    result if and only if its actual size is below the session's broadcast threshold.
    """
    with cached(rows):
        return materialize(rows.select("*"))


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet, for large results that benefit from column pruning or predicate pushdown."""
    folder = resolve_output_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def get_java_class(spark: SparkSession, name: str):
    """Look up a JVM class by its fully qualified name, in one Py4J call rather than one per name segment."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_parquet_file_stats(
    spark: SparkSession, path: str
) -> Iterator[tuple[int, int]]:
    """Lazily yield the size in bytes and the row group count of each file at or below ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from iter_parquet_file_stats(spark, status.getPath().toString())
        elif size := status.getLen():
            reader_class = get_java_class(
                spark, "org.apache.parquet.hadoop.ParquetFileReader"
            )
            with closing(reader_class.open(fs.getConf(), status.getPath())) as reader:
                yield size, reader.getRowGroups().size()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
