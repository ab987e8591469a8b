"""Forecast a week of hourly message volume per country as its hour-of-day profile times a weekday factor."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from rollcall.functions.clock import (
    HOUR_MS,
    HOURS_PER_WEEK,
    MICROS_PER_MS,
    floor_div,
    hour_start,
    period_number,
)
from rollcall.models.holdout import time_span_micros
from rollcall.operators.messages import extract_leaf_fields
from rollcall.sources import tables
from rollcall.storage import materialize

# Smooth each hour of the profile with its adjacent hours to reduce noise for low-volume countries.
SMOOTHING_KERNEL = {-1: 1, 0: 4, 1: 1}
# Prior weight, in hours of mean traffic, that shrinks each weekday factor towards 1.
PRIOR_HOURS = 8


def forecast_volume(records: DataFrame) -> DataFrame:
    """Return ``predicted`` and ``actual`` counts for the topic's last 168 hours, training on earlier hours."""
    first_hour, last_hour = (
        micros // (HOUR_MS * MICROS_PER_MS) for micros in time_span_micros(records)
    )
    training_hours = range(first_hour, last_hour - HOURS_PER_WEEK + 1)
    counts = materialize(
        extract_leaf_fields(records, "group_country")
        .filter("group_country IS NOT NULL")
        .groupBy("group_country", period_number("timestamp", HOUR_MS).alias("hour"))
        .agg(count("*").alias("actual"))
    )
    training = counts.filter(col("hour") < training_hours.stop)
    predicted = (
        col("curve")[_hour_of_day()]
        * lit(_compute_weekday_factors(training, training_hours))[_day_of_week()]
    )
    return (
        _compute_hourly_profiles(training, training_hours)
        .withColumn(
            "hour",
            explode(sequence(lit(training_hours.stop).cast("bigint"), lit(last_hour))),
        )
        .join(counts, ["group_country", "hour"], "left")
        .select(
            "group_country",
            hour_start(col("hour")).alias("hour_start"),
            coalesce("actual", lit(0)).alias("actual"),
            predicted.alias("predicted"),
        )
    )


def _hour_of_day() -> Column:
    return pmod("hour", lit(24)).cast("int")


def _day_of_week() -> Column:
    return pmod(floor_div(col("hour"), 24), lit(7)).cast("int")


def _compute_hourly_profiles(training: DataFrame, hours: range) -> DataFrame:
    """Compute each country's smoothed mean count per hour of day. Hours without records count as 0."""
    occurrences = Counter(hour % 24 for hour in hours)

    def smoothed_mean(hour: int) -> Column:
        weights = {
            (hour + offset) % 24: weight for offset, weight in SMOOTHING_KERNEL.items()
        }
        exposure = sum(
            weight * occurrences[neighbour] for neighbour, weight in weights.items()
        )
        return sum(
            weight * col("totals")[neighbour] for neighbour, weight in weights.items()
        ) / max(exposure, 1)

    hour_of_day = _hour_of_day()
    totals = array(
        *(
            F.sum(when(hour_of_day == hour, col("actual")).otherwise(0))
            for hour in range(24)
        )
    )
    return (
        training.groupBy("group_country")
        .agg(totals.alias("totals"))
        .select("group_country", array(*map(smoothed_mean, range(24))).alias("curve"))
    )


def _compute_weekday_factors(training: DataFrame, hours: range) -> list[float]:
    """Compute each weekday's volume relative to the mean, over all countries. Days with little data stay near 1."""
    totals = Counter(dict(training.groupBy(_day_of_week()).sum("actual").collect()))
    occurrences = Counter(hour // 24 % 7 for hour in hours)
    hours_per_record = len(hours) / max(totals.total(), 1)
    return [
        (totals[day] * hours_per_record + PRIOR_HOURS)
        / (occurrences[day] + PRIOR_HOURS)
        for day in range(7)
    ]


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's hourly load a week ahead, for capacity planning."""
    return forecast_volume(tables.topic_records(spark, data_dir))
