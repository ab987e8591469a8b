"""Time-based train/test split: models train on earlier data and are evaluated on the topic's last week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from rollcall.functions.clock import MICROS_PER_MS, WEEK_MS

HELD_OUT_MICROS = WEEK_MS * MICROS_PER_MS


def time_span_micros(records: DataFrame) -> tuple[int, int]:
    """Return the earliest and latest record timestamps in epoch microseconds, or zeros for an empty topic."""
    min_micros, max_micros = records.agg(
        unix_micros(F.min("timestamp")), unix_micros(F.max("timestamp"))
    ).first()
    return min_micros or 0, max_micros or 0
