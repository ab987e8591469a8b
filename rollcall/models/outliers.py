"""Bot detection based on members' RSVP volume, peak rate, group and city counts, and responses per event."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from rollcall.functions.clock import HOUR_MS, period_number
from rollcall.operators.messages import extract_leaf_fields
from rollcall.schema import MEMBER_EVENT_KEY
from rollcall.sources import tables
from rollcall.storage import materialize

SIGNALS = ("answers", "groups", "cities", "busiest_hour", "answers_per_event")

# Each signal's spread is estimated from this quantile, which tolerates up to 10% of members being bots.
UPPER_QUANTILE = 0.9
# Nearly every member has one city; without a floor on the spread, a second city would look like an outlier.
MIN_LOG_SPREAD = 0.5


def compute_member_signals(records: DataFrame) -> DataFrame:
    """Compute `SIGNALS` per member. Redelivered messages are deduplicated, since they are not member activity."""
    responses = materialize(
        extract_leaf_fields(
            records, *MEMBER_EVENT_KEY, "mtime", "response", "group_id", "group_city"
        )
        .filter("member_id IS NOT NULL")
        .groupBy(*MEMBER_EVENT_KEY, "mtime", "response", "group_id", "group_city")
        .agg(F.min(period_number("timestamp", HOUR_MS)).alias("hour"))
        .drop("mtime", "response")
    )
    activity = (
        responses.groupBy("member_id", "hour")
        .count()
        .groupBy("member_id")
        .agg(F.sum("count").alias("answers"), F.max("count").alias("busiest_hour"))
    )
    distinct_counts = responses.groupBy("member_id").agg(
        count_distinct("event_id").alias("events"),
        count_distinct("group_id").alias("groups"),
        count_distinct("group_city").alias("cities"),
    )
    per_event = F.col("answers") / greatest("events", lit(1))
    return (
        activity.join(distinct_counts, "member_id")
        .withColumn("answers_per_event", per_event)
        .select("member_id", *SIGNALS)
    )


def score_members(member_signals: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Add ``score``, ``main_signal`` and ``flagged`` columns.

    The score is the member's highest robust z-score across signals, measured from the median and floored
    at zero. Signals are log-transformed because legitimate activity is also long-tailed.
    """
    member_signals = materialize(member_signals)
    log_signals = {signal: log(greatest(signal, lit(1))) for signal in SIGNALS}
    quantile_exprs = (
        percentile_approx(col, [0.5, UPPER_QUANTILE]).alias(name)
        for name, col in log_signals.items()
    )
    quantiles = member_signals.agg(*quantile_exprs).first()

    def score_signal(signal: str) -> Column:
        median, upper = quantiles[signal] or (0.0, 0.0)
        spread = max(
            (upper - median) / NormalDist().inv_cdf(UPPER_QUANTILE), MIN_LOG_SPREAD
        )
        score = greatest((log_signals[signal] - median) / spread, lit(0.0))
        return struct(
            score.alias("score"), when(score > 0, signal).alias("main_signal")
        )

    return (
        member_signals.withColumn("worst", greatest(*map(score_signal, SIGNALS)))
        .select(*member_signals.columns, "worst.*")
        .withColumn("flagged", F.col("score") >= threshold)
    )


def flag_unusual_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely bots, whose RSVPs would otherwise be counted as real interest."""
    return score_members(compute_member_signals(tables.topic_records(spark, data_dir)))
