"""Response counts per group description, and helpers for reading their cumulative changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from rollcall.operators.messages import extract_leaf_fields
from rollcall.schema import COUNT_KEY


def count_responses(records: DataFrame) -> DataFrame:
    """Count messages per group description and response. Streaming input yields a running count.

    Messages are not deduplicated by member. A null response forms its own group with a count of 0.
    """
    messages = extract_leaf_fields(records, *COUNT_KEY)
    return messages.groupBy(*COUNT_KEY).agg(count("response").alias("response_count"))


def latest_logged_count() -> Column:
    """Return an aggregate of the latest ``batch_id`` and its ``response_count``, using the highest count on ties."""
    return F.max(struct("batch_id", "response_count"))


def final_counts(changelog: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest logged count for each key within each combination of ``group_cols``."""
    latest = changelog.groupBy(*group_cols, *COUNT_KEY).agg(
        latest_logged_count().alias("last")
    )
    return latest.select(
        *group_cols, *COUNT_KEY, "last.response_count", "last.batch_id"
    )


def all_time_counts(count_log: DataFrame) -> DataFrame:
    """Sum each key's final counts across runs, since every run restarts from zero."""
    per_run = final_counts(count_log, "run_id")
    return per_run.groupBy(*COUNT_KEY).agg(
        F.sum("response_count").alias("response_count")
    )
