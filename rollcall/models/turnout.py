"""Predict an event's final number of yes RSVPs two days before it starts."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
    when,
)

from rollcall.functions.clock import DAY_MS, MICROS_PER_MS
from rollcall.functions.values import parse_epoch_millis, is_yes
from rollcall.models.holdout import HELD_OUT_MICROS, time_span_micros
from rollcall.operators.joins import with_totals
from rollcall.operators.messages import extract_leaf_fields
from rollcall.schema import MEMBER_EVENT_KEY
from rollcall.sources import tables
from rollcall.storage import materialize

# Each feature is the cumulative yes count this many days before the start; together they capture level and trend.
DAYS_BEFORE_START = {
    "early_yes": 2,
    "yes_a_day_earlier": 3,
    "yes_three_days_earlier": 5,
    "yes_a_week_earlier": 9,
}


def build_sign_up_curves(records: DataFrame) -> DataFrame:
    """Return each event's start time and distinct members with a yes, in total and at each `DAYS_BEFORE_START`."""
    member_rsvps = materialize(
        extract_leaf_fields(records, *MEMBER_EVENT_KEY, "response", "time")
        .dropna(subset=MEMBER_EVENT_KEY)
        .groupBy(*MEMBER_EVENT_KEY)
        .agg(
            F.max(parse_epoch_millis("time") * MICROS_PER_MS).alias("stated_start"),
            F.min(when(is_yes(), unix_micros("timestamp"))).alias("yes_micros"),
        )
        .drop("member_id")
    )
    lead_micros = col("start_micros") - col("yes_micros")
    return (
        with_totals(member_rsvps, ["event_id"], start_micros=F.max("stated_start"))
        .filter("yes_micros IS NOT NULL")
        .groupBy("event_id", "start_micros")
        .agg(
            count("*").alias("turnout"),
            *(
                count_if(lead_micros >= days * DAY_MS * MICROS_PER_MS).alias(name)
                for name, days in DAYS_BEFORE_START.items()
            ),
        )
    )


def estimate_turnout(records: DataFrame) -> DataFrame:
    """Return ``predicted`` and actual turnout for events in the topic's last seven days.

    Only events with an early yes are included, and the model is trained only on those before the holdout week.
    """
    end = time_span_micros(records)[1]
    events = materialize(
        build_sign_up_curves(records).filter(
            (col("early_yes") > 0) & (col("start_micros") <= end)
        )
    )
    is_training = col("start_micros") <= end - HELD_OUT_MICROS
    predicted = col("early_yes") + greatest(
        _fit_late_sign_up_model(events.filter(is_training)), lit(0.0)
    )
    return events.filter(~is_training).select(
        "event_id", "early_yes", "turnout", predicted.alias("predicted")
    )


def _fit_late_sign_up_model(training: DataFrame) -> Column:
    """Fit a linear model of the remaining sign-ups and return it as a column expression.

    The variance of a count grows with its size, so large events are down-weighted to avoid dominating the fit.
    """
    if training.isEmpty():
        return lit(0.0)
    examples = training.select(
        array_to_vector(array(*DAYS_BEFORE_START)).alias("features"),
        (col("turnout") - col("early_yes")).alias("label"),
        (1 / col("early_yes")).alias("weight"),
    )
    model = LinearRegression(weightCol="weight", regParam=0.01, solver="normal").fit(
        examples
    )
    terms = (
        float(weight) * col(name)
        for name, weight in zip(DAYS_BEFORE_START, model.coefficients.toArray())
    )
    return sum(terms) + model.intercept


def predict_event_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's final yes count for its organisers, two days before it starts."""
    return estimate_turnout(tables.topic_records(spark, data_dir))
