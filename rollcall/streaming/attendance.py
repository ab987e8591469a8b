"""Streaming views of event headcounts and RSVP cancellations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    current_timestamp,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.clock import DAY_MS, HOUR_MS, floor_div
from rollcall.functions.values import (
    announced_guests,
    parse_epoch_millis,
    is_no,
    is_yes,
    sortable_recency,
)
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import aggregate_preceding, slice_by_width
from rollcall.schema import MEMBER_EVENT_KEY
from rollcall.sinks.keyed import UpsertTable, KeyedTable, build_time_range_filter
from rollcall.sources import tables
from rollcall.streaming.runtime import DEFAULT_TRIGGER, LiveView, start_foreach_batch

# An answer is encoded as one integer: the guest count for a "yes", otherwise one of these sentinel values.
_DECLINED, _OTHER = -1, -2


class EventHeadcount(LiveView):
    """Member and guest counts per event, based on each member's latest answer.

    Spark's state store holds the answers for each (member, event) key. Each batch retracts the superseded
    answers, adds the new ones, and merges the resulting deltas into the headcounts.
    A batch therefore touches only its own keys, regardless of the size or age of their events.
    """

    tallies = ("going", "declined", "other_members", "guest_total")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = ", ".join(
            ["event_id string", *(f"{name} bigint" for name in self.tallies)]
        )
        self.events = KeyedTable(
            spark, f"{self.folder}/headcounts", schema, self._add_up
        )

    def start(
        self, records_df: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        encoded_answer = (
            when(is_yes(), announced_guests())
            .when(is_no(), _DECLINED)
            .otherwise(_OTHER)
        )
        answers_df = (
            extract_leaf_fields(
                records_df, *MEMBER_EVENT_KEY, "mtime", "response", "guests"
            )
            .dropna(subset=MEMBER_EVENT_KEY)
            .select(
                *MEMBER_EVENT_KEY,
                sortable_recency().alias("recency"),
                encoded_answer.alias("answer"),
            )
        )
        deltas_df = build_answer_changelog(answers_df, MEMBER_EVENT_KEY).selectExpr(
            "event_id",
            "if(answer >= 0, sign, 0) AS going",
            f"if(answer = {_DECLINED}, sign, 0) AS declined",
            f"if(answer = {_OTHER}, sign, 0) AS other_members",
            "sign * greatest(answer, 0) AS guest_total",
        )
        return start_foreach_batch(deltas_df, self._merge, self.checkpoint, trigger)

    def _merge(self, deltas_df: DataFrame, batch_id: int) -> None:
        self.events.merge(self._add_up(deltas_df), batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("event_id").agg(
            *(F.sum(name).alias(name) for name in self.tallies)
        )

    def read(self) -> DataFrame:
        return self.events.read().selectExpr(
            "event_id", *self.tallies, "going + guest_total AS headcount"
        )


def build_answer_changelog(answers_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """When a key gets a newer ``answer``, emit it with ``sign`` 1 and retract the previous one with ``sign`` -1.

    ``answers_df`` has the string ``keys``, a lexicographically sortable ``recency``, and an integer ``answer``.
    Each task first deduplicates to the latest row per key in each Arrow batch, so a hot key does not
    overload a single task or the state store.

    A running maximum would lose the answer to retract, so each key's state keeps its candidates with their
    micro-batch timestamps. The latest overall is the current answer; the latest from earlier batches is the previous.
    """
    # In a stream, this is constant within a micro-batch and unchanged when that batch is replayed.
    batch_time = current_timestamp()

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values("recency").drop_duplicates(list(keys), keep="last")

    def build_change(candidate_col: str, sign: int) -> Column:
        return struct(col(candidate_col)["answer"], lit(sign)).cast(
            "struct<answer: bigint, sign: bigint>"
        )

    prior_candidates = F.filter(
        "candidates", lambda candidate: candidate["arrived"] != batch_time
    )
    return (
        answers_df.mapInPandas(deduplicate_batches, answers_df.schema)
        .withColumn("arrived", batch_time)
        .groupBy(*keys)
        .agg(collect_list(struct("recency", "answer", "arrived")).alias("candidates"))
        .select(
            *keys,
            array_max("candidates").alias("latest"),
            array_max(prior_candidates).alias("ousted"),
        )
        .where("ousted IS NULL OR latest.recency > ousted.recency")
        .select(
            *keys, inline(array(build_change("latest", 1), build_change("ousted", -1)))
        )
        .where("answer IS NOT NULL")
    )


def stream_event_headcount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the expected headcount per event, including guests and net of cancellations."""
    return EventHeadcount(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )


def match_cancellations(answers_df: DataFrame, within_ms: int) -> DataFrame:
    """Match each "no" to the latest "yes" strictly before it, if that is at most ``within_ms`` earlier.

    ``answers_df`` has member, event, ``at_ms`` and ``accepted``, with heavily repeated rows already deduplicated.
    """
    # A "no" sorts before a "yes" in the same millisecond, so that "yes" does not count as preceding it.
    with_last_yes_df = aggregate_preceding(
        slice_by_width(answers_df, "at_ms", HOUR_MS),
        MEMBER_EVENT_KEY,
        ["at_ms", "accepted"],
        F.max,
        when(col("accepted"), col("at_ms")),
        "accepted_ms",
    )
    return with_last_yes_df.where(
        ~col("accepted") & (col("at_ms") - col("accepted_ms") <= within_ms)
    ).select(
        *MEMBER_EVENT_KEY,
        timestamp_millis("at_ms").alias("cancelled_at"),
        timestamp_millis("accepted_ms").alias("accepted_at"),
    )


class QuickCancellations(LiveView):
    """Members who cancel a "yes" within a day, even if the two messages arrive out of order.

    Each batch rematches the stored answers within one period of its own answers. A late-arriving "yes" can
    add a match or move an existing match's ``accepted_at`` later, but never removes a match.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, within_ms: int = DAY_MS
    ):
        super().__init__(spark, folder)
        self.within_ms = within_ms
        self.answers = KeyedTable(
            spark,
            f"{self.folder}/answers",
            "member_id string, event_id string, at_ms bigint, accepted boolean, period bigint",
            lambda df: df.distinct(),
            sort_by="at_ms",
        )
        self.matches = UpsertTable(
            spark,
            f"{self.folder}/matches",
            "member_id string, event_id string, cancelled_at timestamp, accepted_at timestamp",
            [*MEMBER_EVENT_KEY, "cancelled_at"],
        )

    def start(
        self, records_df: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        answers_df = (
            extract_leaf_fields(records_df, *MEMBER_EVENT_KEY, "mtime", "response")
            .where(is_yes() | is_no())
            .select(
                *MEMBER_EVENT_KEY,
                parse_epoch_millis("mtime").alias("at_ms"),
                is_yes().alias("accepted"),
            )
            .dropna()
            .withColumn("period", floor_div(col("at_ms"), self.within_ms))
        )
        return start_foreach_batch(answers_df, self._match, self.checkpoint, trigger)

    def _match(self, answers_df: DataFrame, batch_id: int) -> None:
        self.answers.merge(answers_df.distinct(), batch_id)
        batch_df = self.answers.changes_of(batch_id)
        nearby_periods = explode(sequence(col("period") - 1, col("period") + 1)).alias(
            "period"
        )
        time_filter = build_time_range_filter(
            batch_df, "at_ms", "at_ms", self.within_ms
        )
        history_df = self.answers.read(
            before=batch_id,
            where=time_filter,
            matching=batch_df.select(*MEMBER_EVENT_KEY, nearby_periods),
        )
        self.matches.upsert(
            match_cancellations(
                batch_df.unionByName(history_df), self.within_ms
            ).distinct(),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the list of "no" answers that follow the same member's "yes" by at most a day."""
    return QuickCancellations(spark, output_dir).catch_up(
        tables.topic_records(spark, data_dir, streaming=True)
    )
