"""Views that upsert each micro-batch into a table with one current row per RSVP, event or count key."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.values import RECENCY_TYPE, recency
from rollcall.operators.counts import all_time_counts
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import latest_per_key
from rollcall.schema import COUNT_KEY, build_leaf_ddl
from rollcall.sinks.keyed import KeyedTable
from rollcall.sources import tables
from rollcall.streaming.runtime import DEFAULT_TRIGGER, LiveView, start_foreach_batch


class UpsertView(LiveView):
    """A view whose keyed table is its only state: records are mapped to rows, then reduced by key."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{self.folder}/table", self.schema, self.combine
        )

    @abstractmethod
    def rows(self, records: DataFrame) -> DataFrame:
        """Map records to rows of the table's schema, before aggregation."""

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce rows of the table's schema to one per key."""

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch(
            self.rows(records), self._merge, self.checkpoint, trigger
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(self.combine(batch), batch_id)


class CurrentRsvps(UpsertView):
    """The latest message for each RSVP. A late-arriving older message does not overwrite it."""

    leaves = (
        "rsvp_id",
        "mtime",
        "member_id",
        "event_id",
        "group_id",
        "response",
        "guests",
    )
    schema = f"{build_leaf_ddl(leaves)}, recency {RECENCY_TYPE}"

    def rows(self, records: DataFrame) -> DataFrame:
        messages = extract_leaf_fields(records, *self.leaves).filter(
            "rsvp_id IS NOT NULL"
        )
        return messages.select(*self.leaves, recency().alias("recency"))

    def combine(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, ["rsvp_id"], col("recency"))

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.leaves, "recency.partition", "recency.offset"
        )


def upsert_current_rsvps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per RSVP with its latest response, regardless of message arrival order."""
    return CurrentRsvps(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


class EventCatalog(UpsertView):
    """The latest non-null value of each event field; nulls never overwrite existing values.

    Each field is stored with the recency of its source message.
    """

    facts = ("event_name", "time", "event_url", "group_id", "venue_id")
    schema = ", ".join(
        [
            "event_id string",
            *(
                f"{field} struct<recency: {RECENCY_TYPE}, value: string>"
                for field in facts
            ),
            "first_seen timestamp, last_seen timestamp",
        ]
    )

    def rows(self, records: DataFrame) -> DataFrame:
        messages = extract_leaf_fields(
            records, "event_id", "mtime", *self.facts
        ).filter("event_id IS NOT NULL")
        return messages.withColumn("recency", recency()).select(
            "event_id",
            *(
                when(
                    col(field).isNotNull(), struct("recency", col(field).alias("value"))
                ).alias(field)
                for field in self.facts
            ),
            col("timestamp").alias("first_seen"),
            col("timestamp").alias("last_seen"),
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("event_id").agg(
            *(F.max(field).alias(field) for field in self.facts),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def read(self) -> DataFrame:
        values = (col(f"{field}.value").alias(field) for field in self.facts)
        return self.table.read().select("event_id", *values, "first_seen", "last_seen")


def upsert_event_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per event with its latest known name, start time, URL, group and venue."""
    return EventCatalog(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


class TotalCounts(UpsertView):
    """One all-time count per key: the totals logged by previous runs plus new counts from the stream."""

    schema = f"{build_leaf_ddl(COUNT_KEY)}, earlier_count bigint, new_count bigint"

    def load_history(self, count_log: DataFrame) -> None:
        """Seed the table with the totals from previous runs. Once loaded, they are not read again."""
        historical_counts = all_time_counts(count_log).withColumnRenamed(
            "response_count", "earlier_count"
        )
        self.table.load_once(
            historical_counts.withColumn("new_count", lit(0).cast("bigint"))
        )

    def rows(self, records: DataFrame) -> DataFrame:
        return extract_leaf_fields(records, *COUNT_KEY).select(
            *COUNT_KEY,
            lit(0).cast("bigint").alias("earlier_count"),
            col("response").isNotNull().cast("bigint").alias("new_count"),
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*COUNT_KEY).agg(
            *(F.sum(name).alias(name) for name in ("earlier_count", "new_count"))
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "response_count", col("earlier_count") + col("new_count")
        )


def upsert_total_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals across restarts: the final counts of previous runs plus new counts from the topic."""
    totals = TotalCounts(spark, output_dir)
    totals.load_history(tables.count_log(spark, data_dir))
    return totals.catch_up(tables.topic_records(spark, data_dir, streaming=True))
