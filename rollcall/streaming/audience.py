"""Streaming views of members: sessions, new members per group, and distinct members per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.clock import DAY_MS, MINUTE_MS, floor_div
from rollcall.functions.values import hll_sketch, parse_epoch_millis, is_yes
from rollcall.operators.messages import extract_leaf_fields
from rollcall.schema import GROUP_MEMBER_KEY, LOCATION_COLUMNS, build_leaf_ddl
from rollcall.sinks.files import write_if_absent
from rollcall.sinks.keyed import UpsertTable, build_time_range_filter
from rollcall.sources import tables
from rollcall.storage import materialize, materialize_with_stats
from rollcall.streaming.runtime import DEFAULT_TRIGGER, LiveView, start_foreach_batch


class MemberSessions(LiveView):
    """Each member's responses, grouped into sessions that end after more than ``gap_ms`` of inactivity.

    Each batch is merged with its members' stored sessions. A late message can extend a session backwards
    or merge two; the superseded sessions are overwritten with zero-count tombstones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap_ms: int = 30 * MINUTE_MS,
    ):
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        schema = "member_id string, first_ms bigint, last_ms bigint, messages bigint, yes_count bigint"
        self.sessions = UpsertTable(
            spark,
            f"{self.folder}/sessions",
            schema,
            ["member_id", "first_ms"],
            "first_ms",
        )

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        responses = (
            extract_leaf_fields(records, "member_id", "mtime", "response")
            .select(
                "member_id",
                parse_epoch_millis("mtime").alias("at_ms"),
                is_yes().alias("accepted"),
            )
            .dropna()
        )
        return start_foreach_batch(responses, self._extend, self.checkpoint, trigger)

    def _extend(self, responses: DataFrame, batch_id: int) -> None:
        # Responses in the same gap-sized time bucket always share a session, so pre-aggregate them.
        # This limits skew: even the most active member has only one row per bucket.
        new_sessions = materialize_with_stats(
            responses.groupBy(
                "member_id", floor_div(col("at_ms"), self.gap_ms).alias("period")
            )
            .agg(
                F.min("at_ms").alias("first_ms"),
                F.max("at_ms").alias("last_ms"),
                count("*").alias("messages"),
                count_if("accepted").alias("yes_count"),
            )
            .drop("period")
        )
        time_filter = build_time_range_filter(
            new_sessions, "first_ms", "last_ms", max(DAY_MS, 2 * self.gap_ms)
        )
        stored = self.sessions.read(
            before=batch_id,
            where=time_filter,
            matching=new_sessions.select("member_id"),
        )
        existing_sessions = stored.filter("messages > 0").withColumn(
            "is_new", lit(False)
        )
        partial_sessions = new_sessions.withColumn("is_new", lit(True)).unionByName(
            existing_sessions
        )
        self.sessions.upsert(self._changed_sessions(partial_sessions), batch_id)

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions within the gap. Return changed sessions and tombstones for superseded ones."""
        member_window = Window.partitionBy("member_id").orderBy("first_ms", "is_new")
        previous_end_ms = F.max("last_ms").over(
            member_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("first_ms") - previous_end_ms > self.gap_ms, lit(True)
        )
        session_start_ms = F.max(when(col("opens"), col("first_ms"))).over(
            member_window
        )
        session_window = Window.partitionBy("member_id", "opened_ms")

        def sum_over_session(name: str) -> Column:
            return when(col("opens"), F.sum(name).over(session_window)).otherwise(0)

        is_superseded = ~col("is_new") & (col("first_ms") != col("opened_ms"))
        return (
            partial_sessions.withColumn("opens", is_session_start)
            .withColumn("opened_ms", session_start_ms)
            .withColumns(
                {
                    "changed": F.max("is_new").over(session_window),
                    "last_ms": F.max("last_ms").over(session_window),
                    "messages": sum_over_session("messages"),
                    "yes_count": sum_over_session("yes_count"),
                }
            )
            .filter(col("changed") & (col("opens") | is_superseded))
            .select("member_id", "first_ms", "last_ms", "messages", "yes_count")
        )

    def read(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter("messages > 0")
            .select(
                "member_id",
                timestamp_millis("first_ms").alias("first_at"),
                timestamp_millis("last_ms").alias("last_at"),
                "messages",
                "yes_count",
            )
        )


def stream_member_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each member's responses with a 30-minute inactivity gap."""
    return MemberSessions(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


class NewGroupMembers(LiveView):
    """Group-member pairs that appear in the stream but not in the stored ``history``.

    The history's distinct pairs are loaded into streaming state in the first micro-batch. Later batches
    look up only their own keys and never rescan the history.
    """

    def __init__(
        self, spark: SparkSession, history: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.history = history
        schema = f"{build_leaf_ddl(GROUP_MEMBER_KEY)}, first_seen timestamp, messages bigint, known_member boolean"
        self.pairs = UpsertTable(
            spark, f"{self.folder}/pairs", schema, GROUP_MEMBER_KEY
        )

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        seed_path = f"{self.folder}/known_pairs"
        write_if_absent(
            self.history.select(*GROUP_MEMBER_KEY)
            .filter("member_id IS NOT NULL")
            .distinct(),
            seed_path,
        )
        incoming = extract_leaf_fields(
            records, *GROUP_MEMBER_KEY, keep=["timestamp"]
        ).dropna(subset=GROUP_MEMBER_KEY)
        # History rows have a null timestamp. Each row is also counted under a null group_id as a per-member rollup.
        counts = (
            self.spark.readStream.schema(build_leaf_ddl(GROUP_MEMBER_KEY))
            .parquet(seed_path)
            .unionByName(incoming, allowMissingColumns=True)
            .withColumn("group_id", explode(array("group_id", lit(None))))
            .groupBy(*GROUP_MEMBER_KEY)
            .agg(
                F.min("timestamp").alias("first_seen"),
                count("timestamp").alias("messages"),
                bool_or(col("timestamp").isNull()).alias("known"),
            )
            .filter("messages > 0")
        )
        return start_foreach_batch(counts, self._keep_unknown, self.checkpoint, trigger)

    def _keep_unknown(self, counts: DataFrame, batch_id: int) -> None:
        counts = materialize(counts)
        members = counts.filter("group_id IS NULL").selectExpr(
            "member_id", "known AS known_member"
        )
        new_pairs = counts.filter("group_id IS NOT NULL AND NOT known").drop("known")
        self.pairs.upsert(new_pairs.join(members, "member_id"), batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()


def stream_new_group_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each group's new members: those with no record for that group in the stored history."""
    view = NewGroupMembers(spark, tables.rsvp_details(spark, data_dir), output_dir)
    return view.catch_up(tables.topic_records(spark, data_dir, streaming=True))


class MembersByPlace(LiveView):
    """Approximate distinct member count per city. The state is one HLL sketch of a few kilobytes per city."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{build_leaf_ddl(LOCATION_COLUMNS)}, messages bigint, approx_members bigint"
        self.estimates = UpsertTable(
            spark, f"{self.folder}/estimates", schema, LOCATION_COLUMNS
        )

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        estimates = (
            extract_leaf_fields(records, *LOCATION_COLUMNS, "member_id")
            .filter("member_id IS NOT NULL")
            .groupBy(*LOCATION_COLUMNS)
            .agg(
                count("*").alias("messages"),
                hll_sketch_estimate(hll_sketch("member_id")).alias("approx_members"),
            )
        )
        return start_foreach_batch(
            estimates, self.estimates.upsert, self.checkpoint, trigger
        )

    def read(self) -> DataFrame:
        return self.estimates.read()


def approx_members_by_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain approximate distinct member counts by city, with bounded state per city."""
    return MembersByPlace(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )
