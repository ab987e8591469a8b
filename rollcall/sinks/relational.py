"""The count table: an append-only changelog of cumulative counts in a relational database."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rollcall.schema import COUNT_DDL
from rollcall.sinks.files import BatchFolders, create_empty_df
from rollcall.storage import cached, is_single_process

logger = logging.getLogger(__name__)

# ``numPartitions`` caps the number of concurrent JDBC connections from the executors.
DEFAULT_PROPERTIES = {"batchsize": "10000", "numPartitions": "16"}
WRITE_ATTEMPTS = 3


class CountTable(Protocol):
    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch containing the count key, ``response_count`` and ``batch_id``."""

    def read(self) -> DataFrame:
        """Read the full changelog."""

    def holds_batches(self) -> bool:
        """Return whether the table has rows, in which case a new stream's batches would be treated as replays."""


class JdbcTable:
    """A JDBC-backed changelog. The table and its ``batch_id`` index are created if missing.

    ``properties`` are passed through to Spark's JDBC source, e.g. ``user``, ``password`` and ``batchsize``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
    ):
        if not re.fullmatch(r"\w+(\.\w+)*", table):
            raise ValueError(f"not a plain table name: {table!r}")
        self.spark = spark
        self.table = table
        self._url = url
        self._properties = {**DEFAULT_PROPERTIES, **(properties or {})}
        self._insert(create_empty_df(spark, COUNT_DDL))
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            self._batch_column = f"{quote}batch_id{quote}"
            self._count_column = f"{quote}response_count{quote}"
            self._index_batches(connection)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Insert the batch exactly once, without modifying other batches.

        Each task commits independently, so an interrupted write can leave a partial batch, which is deleted
        first. A task retried after its commit inserts duplicates, which the final row count check detects.
        """
        batch_clause = f"FROM {self.table} WHERE {self._batch_column} = {batch_id:d}"
        with cached(df):
            for _ in range(WRITE_ATTEMPTS):
                self._execute(f"DELETE {batch_clause}")
                expected_count = df.count()
                self._insert(df)
                if self._number(f"SELECT COUNT(*) {batch_clause}") == expected_count:
                    return
        raise RuntimeError(
            f"batch {batch_id} of {self.table} is still wrong after {WRITE_ATTEMPTS} writes"
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by batch ID range and, with few batches, by ``response_count``."""
        parallelism = min(
            int(self._properties["numPartitions"]),
            self.spark.sparkContext.defaultParallelism,
        )
        num_batches = (self._last_batch() or 0) + 1
        stride = math.ceil(num_batches / parallelism)
        num_buckets = max(parallelism // num_batches, 1)
        predicates = [
            f"{self._batch_column} BETWEEN {first_id} AND {first_id + stride - 1}"
            f" AND MOD({self._count_column}, {num_buckets}) = {bucket}"
            for first_id in range(0, num_batches, stride)
            for bucket in range(num_buckets)
        ]
        # Disable predicate pushdown: databases use their own collation, and some cannot compare long text at all.
        properties = self._properties | {"pushDownPredicate": "false"}
        return self.spark.read.jdbc(
            self._url, self.table, predicates=predicates, properties=properties
        )

    def holds_batches(self) -> bool:
        return self._last_batch() is not None

    def _insert(self, df: DataFrame) -> None:
        df.write.jdbc(self._url, self.table, "append", self._properties)

    def _last_batch(self) -> int | None:
        return self._number(f"SELECT MAX({self._batch_column}) FROM {self.table}")

    def _index_batches(self, connection) -> None:
        with closing(connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.table} WHERE 1 = 0"
            ).getMetaData()
            table_ref = (
                metadata.getCatalogName(1) or None,
                metadata.getSchemaName(1) or None,
                metadata.getTableName(1),
            )
            with closing(
                connection.getMetaData().getIndexInfo(*table_ref, False, True)
            ) as indexes:
                while indexes.next():
                    if indexes.getString("COLUMN_NAME") == "batch_id":
                        return
            index_name = f"{self.table.rpartition('.')[2]}_by_batch"
            statement.executeUpdate(
                f"CREATE INDEX {index_name} ON {self.table} ({self._batch_column})"
            )

    def _execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _number(self, sql: str) -> int | None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            value = result_set.getLong(1)
            return None if result_set.wasNull() else value

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection


def create_default_count_table(spark: SparkSession, folder: str) -> CountTable:
    """Create the count table for a run with no database server configured.

    A single-process session on a local disk uses an embedded Derby database in ``folder``. Other
    processes cannot access that database, so a cluster falls back to Parquet folders with the same rows.
    """
    local_path_match = re.fullmatch(r"(?:file:(?://)?)?([^:;]+)", folder)
    if not (local_path_match and is_single_process(spark)):
        logger.warning(
            "No database was named; the count changelog goes to Parquet files in %s",
            folder,
        )
        return BatchFolders(spark, f"{folder}/count_log", COUNT_DDL)
    # Stop Derby from writing a log file to the working directory; errors still propagate to the caller.
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcTable(
        spark,
        f"jdbc:derby:{local_path_match[1]}/count_database;create=true",
        "count_log",
    )
