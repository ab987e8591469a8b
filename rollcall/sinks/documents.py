"""The detail store: flattened RSVP rows stored as documents, with their topics still nested."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from rollcall.schema import DETAIL_COLUMNS, DETAIL_DDL, POSITION_COLUMNS, POSITION_DDL
from rollcall.sinks.files import BatchFolders


class DetailStore(Protocol):
    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch: topic, partition and offset, the detail columns, and ``batch_id``."""

    def read(self) -> DataFrame:
        """Return all stored rows."""

    def holds_batches(self) -> bool:
        """Return whether the store has recorded batch ids and would treat a new stream's batches as replays."""


class FileDetailStore:
    """A detail store backed by Parquet or JSON files, with one folder per micro-batch.

    With ``keep_position``, each document also includes the partition and offset of its source record.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep_position: bool = False,
    ):
        self._columns = (
            (*POSITION_COLUMNS, *DETAIL_COLUMNS) if keep_position else DETAIL_COLUMNS
        )
        schema = f"{POSITION_DDL}, {DETAIL_DDL}" if keep_position else DETAIL_DDL
        self._batches = BatchFolders(spark, path, schema, file_format)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._batches.append(rows.select(*self._columns), batch_id)

    def read(self) -> DataFrame:
        return self._batches.read()

    def holds_batches(self) -> bool:
        return self._batches.holds_batches()


@dataclass(frozen=True)
class MongoCollection:
    """A detail store backed by MongoDB; requires version 10 of the MongoDB Spark connector on the classpath.

    Documents are upserted by topic, partition and offset, so replayed batches and retried tasks
    do not create duplicates.
    """

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        documents = rows.select(
            concat_ws(":", "topic", *POSITION_COLUMNS).alias("_id"),
            *DETAIL_COLUMNS,
            "batch_id",
        )
        upsert_options = {
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
        }
        documents.write.format("mongodb").mode("append").options(
            **self._target() | upsert_options
        ).save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("mongodb")
            .schema(DETAIL_DDL)
            .options(**self._target())
            .load()
        )

    def holds_batches(self) -> bool:
        return False

    def _target(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            **self.options,
        }
