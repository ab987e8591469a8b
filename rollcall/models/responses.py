"""Predict the probability of a yes RSVP with logistic regression on historical yes rates and timing features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    unix_micros,
    when,
)

from rollcall.functions.clock import DAY_MS
from rollcall.functions.values import parse_epoch_millis, is_no, is_yes
from rollcall.models.holdout import HELD_OUT_MICROS, time_span_micros
from rollcall.operators.joins import lookup_join
from rollcall.operators.messages import extract_leaf_fields
from rollcall.schema import POSITION_COLUMNS
from rollcall.sources import tables
from rollcall.storage import materialize, materialize_as_parquet

PARTIES = ("member_id", "group_id", "event_id")
FEATURES = (
    *(f"{entity}_odds" for entity in PARTIES),
    "log_lead_days",
    "lead_unknown",
    "follows_up",
)

# Each entity's yes rate is smoothed towards the global rate, with a pseudocount of this many invitations.
PRIOR_WEIGHT = 5.0
MAX_LEAD_DAYS = 90
MIN_PROBABILITY = 1e-4


def score_responses(records: DataFrame, details: DataFrame) -> DataFrame:
    """Return ``p_yes`` and the actual response for each yes or no in the topic's last seven days.

    The model is trained only on the stored history and the responses up to the holdout cutoff.
    """
    cutoff = time_span_micros(records)[1] - HELD_OUT_MICROS
    outcome = when(is_yes() | is_no(), is_yes())
    # Keep messages with other responses; dropping them would leak information about held-out labels.
    responses = materialize_as_parquet(
        extract_leaf_fields(records, *PARTIES, "response", "mtime", "time").select(
            *POSITION_COLUMNS,
            struct(*PARTIES).alias("invitation"),
            parse_epoch_millis("mtime").alias("answered_ms"),
            parse_epoch_millis("time").alias("start_ms"),
            outcome.alias("is_yes"),
            when(unix_micros("timestamp") <= cutoff, outcome.cast("double")).alias(
                "label"
            ),
        )
    )
    n_labelled, n_positive = responses.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    prior = (n_positive + 1) / (n_labelled + 2)
    log_odds = _compute_invitation_log_odds(responses, details, prior)
    examples = materialize_as_parquet(
        _with_timing_features(
            responses.filter("is_yes IS NOT NULL").join(log_odds, "invitation")
        )
    )

    p_yes = (
        _fit_response_model(examples.filter("label IS NOT NULL"))
        if 0 < n_positive < n_labelled
        else lit(prior)
    )
    clipped = least(greatest(p_yes, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
    return examples.filter("label IS NULL").select(
        *POSITION_COLUMNS, "is_yes", clipped.alias("p_yes")
    )


def _compute_invitation_log_odds(
    responses: DataFrame, details: DataFrame, prior: float
) -> DataFrame:
    """Return each invitation's first response time and the log odds of a yes for its member, group and event.

    The odds are leave-one-out: the invitation's own responses are excluded to prevent target leakage.
    """
    history = details.filter(is_yes() | is_no()).select(
        struct(*PARTIES).alias("invitation"), is_yes().cast("double").alias("label")
    )
    invitations = materialize(
        responses.unionByName(history, allowMissingColumns=True)
        .groupBy("invitation")
        .agg(
            avg("label").alias("own_share"),
            F.min("answered_ms").alias("first_ms"),
            count("offset").alias("live"),
        )
        .select("*", "invitation.*")
    )
    features = invitations.filter("live > 0")
    for entity in PARTIES:
        totals = invitations.groupBy(entity).agg(
            F.sum("own_share").alias("yes"), count("own_share").alias("asked")
        )
        n_yes = coalesce(col("yes") - coalesce("own_share", lit(0)), lit(0))
        n_invitations = coalesce(
            col("asked") - col("own_share").isNotNull().cast("int"), lit(0)
        )
        log_odds = log(
            (n_yes + PRIOR_WEIGHT * prior)
            / (n_invitations - n_yes + PRIOR_WEIGHT * (1 - prior))
        )
        features = (
            lookup_join(features, totals, [entity], "left")
            .withColumn(f"{entity}_odds", log_odds)
            .drop("yes", "asked")
        )
    return features.drop(*PARTIES, "own_share", "live")


def _with_timing_features(responses: DataFrame) -> DataFrame:
    lead_days = (col("start_ms") - col("answered_ms")) / DAY_MS
    timing_features = {
        "log_lead_days": log1p(least(greatest(lead_days, lit(0)), lit(MAX_LEAD_DAYS))),
        "lead_unknown": lead_days.isNull().cast("double"),
        "follows_up": when(col("answered_ms") > col("first_ms"), 1.0).otherwise(0.0),
    }
    return responses.withColumns(timing_features).select(
        *POSITION_COLUMNS, "is_yes", "label", *FEATURES
    )


def _fit_response_model(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so that scoring stays in generated code."""
    vectors = training.select(
        "label", array_to_vector(array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(vectors)
    margin = (
        sum(
            float(weight) * col(name)
            for name, weight in zip(FEATURES, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + exp(-margin))


def predict_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a yes for each response in the last week, training on earlier data."""
    return score_responses(
        tables.topic_records(spark, data_dir), tables.rsvp_details(spark, data_dir)
    )
