"""Ordered per-key operations that stay parallel when keys are heavily skewed.

A standard window sorts all rows of a key in one task. These operators range-partition each key into
slices, run windows within each slice, and exchange only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from rollcall.functions.clock import floor_div
from rollcall.storage import cached, materialize

SLICE_COLUMN = "slice"
SLICE_ROWS = 2**16


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using map-side aggregation before the shuffle."""
    other_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*other_cols), order_by).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``.

    Spark also applies the limit in each map task, so no single task receives all rows of a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def slice_by_width(df: DataFrame, order_col: str, width: int = SLICE_ROWS) -> DataFrame:
    """Assign slices of at most ``width`` rows by binning an integer column that is unique within each key."""
    return df.withColumn(SLICE_COLUMN, floor_div(col(order_col), width))


def slice_evenly(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slices of at most `SLICE_ROWS` rows for any sort order and value distribution.

    Slice boundaries depend on the sort's range-partition sampling, so the result is materialized.
    """
    with cached(df):
        numbered = df.orderBy(*keys, *order_by).withColumn(
            "_number", monotonically_increasing_id()
        )
        return materialize(slice_by_width(numbered, "_number").drop("_number"))


def aggregate_preceding(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
    **extra_aggs: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add a running aggregate of ``value`` over each key's preceding rows, or null for its first row.

    ``agg_func`` is ``F.sum``, ``F.max`` or ``F.min``. To get the previous row, use ``F.max`` on a struct that
    starts with the sort columns. ``sliced`` comes from `slice_by_width` or `slice_evenly`, and is read twice.
    Additional aggregates, passed as ``name=(agg_func, value)``, share the same scans and sort.
    """
    agg_specs = {output_col: (agg_func, value), **extra_aggs}
    value_cols = {f"_value_{name}": column for name, (_, column) in agg_specs.items()}
    agg_exprs = {
        f"_value_{name}": func(f"_value_{name}")
        for name, (func, _) in agg_specs.items()
    }
    data_rows = sliced.withColumns({**value_cols, "_is_row": lit(True)})
    frame = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    row_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy("_is_row", *order_by)
        .rowsBetween(*frame)
    )

    # Seed each slice with an extra first row holding the aggregate of all preceding slices.
    seed_rows = (
        data_rows.groupBy(*keys, SLICE_COLUMN)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(slice_window) for name, expr in agg_exprs.items()}
            | {"_is_row": lit(False)}
        )
        .filter(reduce(or_, map(isnotnull, value_cols)))
    )
    return (
        data_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: expr.over(row_window)
                for name, expr in zip(agg_specs, agg_exprs.values())
            }
        )
        .filter("_is_row")
        .drop(*value_cols, "_is_row", SLICE_COLUMN)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row of the same key as a ``previous`` struct, or null for the key's first row.

    All keys share one global sort order, so each slice needs one summary row however many keys it contains.
    """
    sort_cols = [*keys, *order_by]
    row_struct = struct(
        *sort_cols, *(name for name in df.columns if name not in sort_cols)
    )
    lagged = aggregate_preceding(
        slice_evenly(df, keys, order_by), [], sort_cols, F.max, row_struct, "previous"
    )
    same_key = struct(*keys) == struct(
        *(col("previous")[key].alias(key) for key in keys)
    )
    return lagged.withColumn("previous", when(same_key, col("previous")))


def as_of_join(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest fact at or before each row's ``time_col``, or null if none exists.

    ``facts`` must contain only ``keys``, ``time_col`` and ``value_col``. Ties on time use the greatest value.
    """
    combined = df.withColumn("_asks", lit(True)).unionByName(
        facts, allowMissingColumns=True
    )
    order_by = [time_col, asc_nulls_first("_asks")]
    fact = when(col("_asks").isNull(), struct(time_col, value_col))
    forward_filled = aggregate_preceding(
        slice_evenly(combined, keys, order_by), keys, order_by, F.max, fact, "_fact"
    )
    return forward_filled.filter("_asks").select(
        *df.columns, col("_fact")[value_col].alias(value_col)
    )
