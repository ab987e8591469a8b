"""Publish/subscribe topics, backed by Kafka or by a folder when no broker is available."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rollcall.schema import HEADERS_TYPE, RECORD_DDL
from rollcall.sinks.files import BatchFolders, write_if_absent
from rollcall.sources.tables import stream_files

DEFAULT_TOPIC = "rsvps"

# Where a new subscription starts. A datetime resolves to the latest offsets as of that time.
StartPosition = Literal["earliest", "latest"] | datetime

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Publish each row's ``value`` as a keyless UTF-8 record, with its ``headers`` if present."""

    def read(self) -> DataFrame:
        """Read all retained records as a bounded batch."""

    def subscribe(
        self, checkpoint: str, starting: StartPosition = "latest"
    ) -> DataFrame:
        """Read the records as a stream. ``starting`` applies only the first time a checkpoint is used."""

    def holds_batches(self) -> bool:
        """Return whether the topic has stored batch IDs, so a new stream's batches would be treated as replays."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. credentials, ``maxOffsetsPerTrigger``, ``minPartitions``.
    Delivery is at-least-once, so a replayed batch is sent again.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        to_keyless_records(messages_df).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.consumer_options("earliest"))
            .load()
        )

    def subscribe(
        self, checkpoint: str, starting: StartPosition = "latest"
    ) -> DataFrame:
        # Each query would resolve the latest offsets independently; a timestamp gives them all the same start.
        starting = (
            get_or_create_subscription_time(self.spark, checkpoint)
            if starting == "latest"
            else starting
        )
        return (
            self.spark.readStream.format("kafka")
            .options(**self.consumer_options(starting))
            .load()
        )

    def holds_batches(self) -> bool:
        return False

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def consumer_options(self, starting: StartPosition) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            # Lets Spark split a hot partition's offsets over several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if isinstance(starting, datetime):
            options["startingTimestamp"] = str(int(starting.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = starting
        return {**options, **self.options}


class FolderTopic:
    """A topic stored as Parquet in a shared folder, in the Kafka record schema. Supports one publisher at a time.

    Each task writes its own partition, so publishing needs no shuffle. Offsets increase across
    batches but are not contiguous. A replayed batch is not published again.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = DEFAULT_TOPIC):
        self.spark = spark
        self.name = name
        self._schema = f"{RECORD_DDL}, headers {HEADERS_TYPE}"
        self._batches = BatchFolders(spark, path, f"{self._schema}, batch_id bigint")

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None:
            batch_id = max(self._batches.batch_ids(), default=-1) + 1
        records_df = to_keyless_records(messages_df).select(
            "key",
            "value",
            lit(self.name).alias("topic"),
            spark_partition_id().alias("partition"),
            (
                batch_id * _ROWS_PER_TASK
                + monotonically_increasing_id() % _ROWS_PER_TASK
            ).alias("offset"),
            current_timestamp().alias("timestamp"),
            lit(0).alias("timestampType"),
            "headers",
        )
        self._batches.append(records_df, batch_id)

    def read(self) -> DataFrame:
        return self._batches.read().drop("batch_id")

    def subscribe(
        self, checkpoint: str, starting: StartPosition = "latest"
    ) -> DataFrame:
        stream_df = stream_files(
            self.spark, f"{self._batches.path}/batch_id=*", self._schema
        )
        return apply_starting_offsets(stream_df, self.read(), checkpoint, starting)

    def holds_batches(self) -> bool:
        return self._batches.holds_batches()


def get_or_create_subscription_time(spark: SparkSession, checkpoint: str) -> datetime:
    """Return the subscription time stored under ``checkpoint``, saving the current time on the first call."""
    start_time_path = f"{checkpoint}/start_time"
    write_if_absent(
        spark.sql("SELECT unix_millis(current_timestamp()) AS at_ms"), start_time_path
    )
    return datetime.fromtimestamp(
        spark.read.parquet(start_time_path).first().at_ms / 1000, UTC
    )


def to_keyless_records(messages_df: DataFrame) -> DataFrame:
    """Convert text messages to producer records with a null ``key``, a binary ``value`` and ``headers``."""
    headers = col("headers") if "headers" in messages_df.columns else lit(None)
    return messages_df.select(
        lit(None).cast("binary").alias("key"),
        col("value").cast("binary"),
        headers.cast(HEADERS_TYPE).alias("headers"),
    )


def build_single_header(name: str, value: Column) -> Column:
    """Build a ``headers`` column with one header that stores ``value`` as text under ``name``."""
    header = struct(
        lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )
    return array(header).alias("headers")


def get_header_text(name: str) -> Column:
    """Return the value of the first header with key ``name`` as a string, or null if there is none."""
    return get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


def apply_starting_offsets(
    stream_df: DataFrame,
    retained_df: DataFrame,
    checkpoint: str,
    starting: StartPosition = "latest",
) -> DataFrame:
    """Filter out the records of a file stream that precede the subscription's starting offsets.

    Each partition's starting offset is resolved once from ``retained_df`` and saved under ``checkpoint``,
    so a restart skips no additional records. Partitions that appear later are read from the beginning.
    """
    if starting == "earliest":
        return stream_df
    spark = stream_df.sparkSession
    offsets_path = f"{checkpoint}/start_offsets"
    write_if_absent(_resolve_starting_offsets(retained_df, starting), offsets_path)
    # Safe to collect: one row per partition, the same amount of state that a Kafka consumer keeps.
    start_offsets = dict(
        spark.read.schema("partition int, first_offset bigint")
        .parquet(offsets_path)
        .collect()
    )
    if not start_offsets:
        return stream_df
    partition = col("partition")
    offset = col("offset")
    start_offset = map_from_arrays(
        lit(list(start_offsets)), lit(list(start_offsets.values()))
    )[partition]
    # The comparison with the minimum starting offset is pushed down, so the scan skips the oldest files.
    return stream_df.filter(
        ~partition.isin(*start_offsets)
        | ((offset >= min(start_offsets.values())) & (offset >= start_offset))
    )


def _resolve_starting_offsets(
    retained_df: DataFrame, starting: StartPosition
) -> DataFrame:
    first_offset = F.max("offset") + 1
    if isinstance(starting, datetime):
        first_offset = coalesce(
            F.min(when(col("timestamp") >= starting, col("offset"))), first_offset
        )
    elif starting != "latest":
        raise ValueError(
            f"a subscription starts at 'earliest', 'latest' or a datetime, not {starting!r}"
        )
    return retained_df.groupBy("partition").agg(first_offset.alias("first_offset"))
