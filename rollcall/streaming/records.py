"""Record-level streaming jobs: archiving, deduplication and routing to a side output."""

from __future__ import annotations

from abc import abstractmethod
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.clock import HOUR_MS, MINUTE_MS, utc_day
from rollcall.functions.values import delay_ms, value_digest
from rollcall.operators.messages import decode_envelope, extract_leaf_fields
from rollcall.schema import POSITION_COLUMNS, POSITION_DDL, build_leaf_ddl
from rollcall.sinks.files import BatchFolders
from rollcall.sources import tables
from rollcall.sources.topics import apply_starting_offsets
from rollcall.storage import cached
from rollcall.streaming.runtime import (
    DEFAULT_TRIGGER,
    LiveView,
    start_foreach_batch,
    start_query,
)

LATE_AFTER_MS = HOUR_MS
CLOCK_TOLERANCE_MS = MINUTE_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class AppendOnlyView(LiveView):
    """Base class for append-only views. Spark's file sink writes each row exactly once."""

    schema: str
    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def rows(self, records: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        writer = (
            self.rows(records)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/rows")
        )
        return start_query(
            records.sparkSession,
            writer.partitionBy(*self.partition_by),
            self.checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")


class RawArchive(AppendOnlyView):
    """The raw text of every record, partitioned by UTC day, for reprocessing after topic retention expires."""

    schema = f"{POSITION_DDL}, timestamp timestamp, message string, day date"
    partition_by = ("day",)

    def rows(self, records: DataFrame) -> DataFrame:
        decoded = decode_envelope(records, (*POSITION_COLUMNS, "timestamp"))
        # Other Parquet readers reject files with invalid UTF-8 in string columns.
        text = make_valid_utf8("value").alias("message")
        return decoded.select(
            *POSITION_COLUMNS, "timestamp", text, utc_day("timestamp").alias("day")
        )

    def records(self) -> DataFrame:
        """Read the archive as input for any transform of topic records. A filter on ``day`` prunes partitions."""
        return self.read().select(
            col("message").cast("binary").alias("value"),
            *POSITION_COLUMNS,
            "timestamp",
            "day",
        )


def archive_raw_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every record's raw text in daily partitions, to keep it beyond the topic's retention period."""
    records = tables.topic_records(spark, data_dir, streaming=True, on_all_cores=False)
    return (
        RawArchive(spark, output_dir)
        .catch_up(records)
        .select(*POSITION_COLUMNS, "timestamp", "day", "message")
    )


class ConsumedAnswers(AppendOnlyView):
    """Partition, offset, timestamp, RSVP id and response of every consumed record."""

    schema = f"{POSITION_DDL}, timestamp timestamp, rsvp_id string, response string"

    def rows(self, records: DataFrame) -> DataFrame:
        return extract_leaf_fields(records, "rsvp_id", "response")


def subscribe_from_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Simulate a consumer that subscribes at the topic's earliest timestamp plus ``after``, skipping the backlog."""
    view = ConsumedAnswers(spark, output_dir)
    retained = tables.topic_records(spark, data_dir)
    earliest_micros = retained.agg(unix_micros(F.min("timestamp"))).first()[0]
    start_position = (
        "latest"
        if earliest_micros is None
        else _EPOCH + timedelta(microseconds=earliest_micros) + after
    )
    stream = tables.topic_records(spark, data_dir, streaming=True)
    return view.catch_up(
        apply_starting_offsets(stream, retained, view.checkpoint, start_position)
    )


class FirstDeliveries(AppendOnlyView):
    """Records deduplicated on the exact bytes of their value, however far apart the duplicates arrive.

    The state holds a SHA-256 digest per value. Duplicates are first dropped within salt buckets to limit
    skew, so a hot key reaches its final state partition only once per bucket.
    """

    leaves = ("rsvp_id", "mtime", "member_id", "event_id", "group_id", "response")
    schema = f"{build_leaf_ddl(leaves)}, {POSITION_DDL}"
    shares = 1024

    def rows(self, records: DataFrame) -> DataFrame:
        hashed_records = records.filter("value IS NOT NULL").withColumn(
            "digest", value_digest()
        )
        return (
            extract_leaf_fields(
                hashed_records, *self.leaves, keep=(*POSITION_COLUMNS, "digest")
            )
            .withColumn("share", pmod(F.hash(*POSITION_COLUMNS), lit(self.shares)))
            .dropDuplicates(["digest", "share"])
            .dropDuplicates(["digest"])
            .select(*self.leaves, *POSITION_COLUMNS)
        )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate records by value so that redeliveries do not inflate downstream counts."""
    return FirstDeliveries(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


class FreshnessRoutes(LiveView):
    """Route on-time records to ``main``, and late, future-dated and undated records to ``side``.

    Routing compares a record's event time with its topic timestamp rather than a watermark, so it never
    depends on other records.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{POSITION_DDL}, rsvp_id string, delay_ms bigint, route string, batch_id bigint"
        self.main = BatchFolders(spark, f"{self.folder}/main", schema)
        self.side = BatchFolders(spark, f"{self.folder}/side", schema)

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        delay = col("delay_ms")
        route = (
            when(delay.isNull(), "undated")
            .when(delay > LATE_AFTER_MS, "late")
            .when(delay < -CLOCK_TOLERANCE_MS, "future")
            .otherwise("on_time")
        )
        delays = extract_leaf_fields(records, "rsvp_id", "mtime").select(
            *POSITION_COLUMNS, "rsvp_id", delay_ms().alias("delay_ms")
        )
        return start_foreach_batch(
            delays.withColumn("route", route), self._write, self.checkpoint, trigger
        )

    def _write(self, routed: DataFrame, batch_id: int) -> None:
        with cached(routed):
            self.main.append(routed.filter("route = 'on_time'"), batch_id)
            self.side.append(routed.filter("route != 'on_time'"), batch_id)

    def read(self) -> DataFrame:
        return self.main.read().unionByName(self.side.read()).drop("batch_id")


def stream_late_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route late, future-dated and undated records to a side output; return the union of both outputs."""
    return FreshnessRoutes(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )
