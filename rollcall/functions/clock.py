"""UTC calendar arithmetic on epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    weekday,
)

MICROS_PER_MS = 1000
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
HOURS_PER_WEEK = 7 * 24

# The Unix epoch began on a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for any bigint."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("int")


def period_number(timestamp_col: str, period_ms: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    return floor_div(unix_millis(timestamp_col), period_ms)


def utc_day(timestamp_col: str) -> Column:
    return date_from_unix_date(period_number(timestamp_col, DAY_MS).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def hour_start(epoch_hour: Column) -> Column:
    return timestamp_millis(epoch_hour * HOUR_MS)


def hour_of_week(epoch_hour: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return pmod(epoch_hour + 24 * _EPOCH_DAYS_AFTER_MONDAY, lit(HOURS_PER_WEEK)).cast(
        "int"
    )
