"""Counts over hourly and sliding windows. There is no watermark, so late records update past windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.clock import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    hour_start,
    period_number,
)
from rollcall.functions.topics import topic_keys
from rollcall.functions.values import parse_epoch_millis, is_yes
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import top_per_key
from rollcall.sinks.keyed import UpsertTable, build_time_range_filter
from rollcall.sources import tables
from rollcall.streaming.runtime import DEFAULT_TRIGGER, LiveView, start_foreach_batch


class HourlyCounts(LiveView):
    """Response counts per country and UTC hour of event time (``mtime``)."""

    keys = ("hour_start", "group_country", "response")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "hour_start timestamp, group_country string, response string, response_count bigint"
        self.counts = UpsertTable(spark, f"{self.folder}/counts", schema, self.keys)

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        counts = (
            extract_leaf_fields(records, "mtime", "group_country", "response")
            .withColumn(
                "hour_start",
                hour_start(floor_div(parse_epoch_millis("mtime"), HOUR_MS)),
            )
            .filter("hour_start IS NOT NULL")
            .groupBy(*self.keys)
            .agg(count("response").alias("response_count"))
        )
        return start_foreach_batch(counts, self.counts.upsert, self.checkpoint, trigger)

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly response counts per country, by event time rather than arrival time."""
    return HourlyCounts(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


class TrendingTopics(LiveView):
    """Topics with the largest day-over-day gain in yes responses, per 24-hour window sliding every 6 hours."""

    keys = ("window_start", "urlkey")

    def __init__(self, spark: SparkSession, folder: str | None = None, top_n: int = 10):
        super().__init__(spark, folder)
        self.top = top_n
        schema = "window_start timestamp, urlkey string, yes_count bigint"
        self.counts = UpsertTable(spark, f"{self.folder}/counts", schema, self.keys)

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        counts = (
            extract_leaf_fields(records, "response", "group_topics")
            .filter(is_yes())
            .select("timestamp", explode(topic_keys()).alias("urlkey"))
            .select(
                window("timestamp", "24 hours", "6 hours")["start"].alias(
                    "window_start"
                ),
                "urlkey",
            )
            .groupBy(*self.keys)
            .agg(count("*").alias("yes_count"))
        )
        return start_foreach_batch(counts, self.counts.upsert, self.checkpoint, trigger)

    def read(self) -> DataFrame:
        # Popular topics do not skew this window: each has at most four rows a day, regardless of message volume.
        prior_day = (
            Window.partitionBy("urlkey")
            .orderBy(unix_millis("window_start"))
            .rangeBetween(-DAY_MS, -DAY_MS)
        )
        gains = (
            self.counts.read()
            .withColumn(
                "previous_count", coalesce(F.max("yes_count").over(prior_day), lit(0))
            )
            .withColumn("gain", col("yes_count") - col("previous_count"))
        )
        ranked = top_per_key(
            gains, ["window_start"], [desc("gain"), "urlkey"], self.top
        )
        return ranked.select(
            "window_start", "rank", "urlkey", "yes_count", "previous_count", "gain"
        )


def stream_trending_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the top ten trending topics for each sliding 24-hour window."""
    return TrendingTopics(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


class GroupBursts(LiveView):
    """Hours in which a group gets at least ``min_messages``, and over ``factor`` times its trailing hourly mean.

    A late record can raise an alert for its own hour and retract alerts in the next 24 hours. Each batch
    therefore re-evaluates the affected hours that reach ``min_messages`` and upserts the results into ``alerts``.
    """

    keys = ("group_id", "hour")
    lookback_hours = 24

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_messages: int = 10,
        factor: int = 5,
    ):
        super().__init__(spark, folder)
        self.min_messages = min_messages
        self.factor = factor
        counts_schema = "group_id string, hour bigint, messages bigint"
        self.counts = UpsertTable(
            spark, f"{self.folder}/counts", counts_schema, self.keys, sort_by="hour"
        )
        alerts_schema = f"{counts_schema}, previous_messages bigint, raised boolean"
        self.alerts = UpsertTable(
            spark, f"{self.folder}/alerts", alerts_schema, self.keys
        )

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        counts = (
            extract_leaf_fields(records, "group_id")
            .filter("group_id IS NOT NULL")
            .groupBy("group_id", period_number("timestamp", HOUR_MS).alias("hour"))
            .agg(count("*").alias("messages"))
        )
        return start_foreach_batch(counts, self._judge, self.checkpoint, trigger)

    def _judge(self, changed_counts: DataFrame, batch_id: int) -> None:
        self.counts.upsert(changed_counts, batch_id)
        batch_changes = self.counts.changes_of(batch_id)
        time_filter = build_time_range_filter(
            batch_changes, "hour", "hour", self.lookback_hours
        )
        # High-traffic groups do not skew this window: each has at most one row per hour.
        group_window = Window.partitionBy("group_id").orderBy("hour")
        lookback_total = F.sum("messages").over(
            group_window.rangeBetween(-self.lookback_hours, -1)
        )
        latest_batch_id = F.max("batch_id").over(
            group_window.rangeBetween(-self.lookback_hours, 0)
        )
        alert_updates = (
            self.counts.table.read(
                where=time_filter, matching=batch_changes.select("group_id")
            )
            .withColumns(
                {
                    "previous_messages": coalesce(lookback_total, lit(0)),
                    "batch_id": latest_batch_id,
                }
            )
            .filter(
                (col("batch_id") == batch_id) & (col("messages") >= self.min_messages)
            )
            .withColumn(
                "raised",
                self.lookback_hours * col("messages")
                > self.factor * col("previous_messages"),
            )
        )
        self.alerts.upsert(alert_updates, batch_id)

    def read(self) -> DataFrame:
        alerts = self.alerts.read().filter("raised")
        return alerts.select(
            "group_id",
            hour_start(col("hour")).alias("hour_start"),
            "messages",
            "previous_messages",
        )


def stream_group_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for the hours in which a group's traffic spikes above its trailing 24-hour mean."""
    return GroupBursts(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )
