"""Joins that stay parallel when join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from rollcall.storage import materialize_with_stats

TILE_ROWS = 1024
BROADCAST_ROWS = 1_000_000
# Range join bins: a block spans 16 positions, and cell width grows by a factor of 16 per level.
_LEVEL_BITS = 4


def suffix_columns(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``_<suffix>`` to every column name not in ``exclude``, to disambiguate one side of a join."""
    return rows.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in rows.columns)
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    rows = materialize_with_stats(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregated lookup table with one or a few rows per key.

    Spark would reuse the aggregate's partitioning for this join, which prevents adaptive execution
    from splitting skewed partitions. Checkpointing ``lookup`` allows the split. If its measured size
    is small enough to broadcast, ``rows`` is not shuffled at all.
    """
    return rows.join(materialize_with_stats(lookup), list(on), how)


def with_totals(rows: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Add aggregates for each non-null key, avoiding a window that would send a hot key to one task.

    ``rows`` is read twice and should be materialized.
    """
    return lookup_join(
        rows,
        rows.groupBy(*keys).agg(*(total.alias(name) for name, total in totals.items())),
        keys,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute them across tasks.

    Spark detects skew by input size, so it misses keys with small input but high fan-out. Each side of
    a hot key is hashed into salt buckets of about ``tile_rows`` rows, and each pair of buckets (a tile)
    becomes a separate join key. Both inputs are read twice and should be materialized.
    """
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    hot_keys = materialize_with_stats(
        tagged_keys.groupBy(*on)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_strips"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_strips"),
        )
        .filter(greatest("_left_strips", "_right_strips") > 1)
    )
    salted_keys = [*on, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_salts, num_other_salts = (
            greatest(f"{side}_strips", lit(1)) for side in (salt_col, other_salt_col)
        )
        return (
            rows.join(hot_keys, list(on), "left")
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), num_salts))
            .select(
                *rows.columns,
                salt_col,
                explode(sequence(lit(0), num_other_salts - 1)).alias(other_salt_col),
            )
            .repartition(num_partitions, *salted_keys)
        )

    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), salted_keys)
        .drop("_left", "_right")
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join points to ranges with the same key where the integer ``point_col`` is in ``[start_col, end_col)``.

    Each range is binned into at most two cells, at a level chosen from its length. Cells are joined to
    non-empty blocks of positions, and blocks to points. Ranges of any length therefore need only equi-joins
    on small keys, and the points' other columns are shuffled once. Both inputs are read twice.
    """
    first_block = shiftright(start_col, _LEVEL_BITS)
    last_block = shiftright(col(end_col) - 1, _LEVEL_BITS)
    shift = when(first_block == last_block, 0).otherwise(
        _LEVEL_BITS * length(F.hex(last_block - first_block))
    )
    ranges = ranges.filter(col(start_col) < col(end_col)).withColumns(
        {"_first": first_block, "_last": last_block, "_shift": shift}
    )
    shifts = [row[0] for row in ranges.select("_shift").distinct().collect()] or [0]

    points = points.withColumn("_block", shiftright(point_col, _LEVEL_BITS))
    blocks = (
        points.select(*on, "_block")
        .distinct()
        .withColumn("_shift", explode(lit(shifts)))
    )
    cells = expr(
        "explode(sequence(shiftright(_first, _shift), shiftright(_last, _shift)))"
    )
    return (
        ranges.withColumn("_cell", cells)
        .join(
            blocks.withColumn("_cell", expr("shiftright(_block, _shift)")),
            [*on, "_shift", "_cell"],
        )
        .filter("_block BETWEEN _first AND _last")
        .join(points, [*on, "_block"])
        .filter((col(start_col) <= col(point_col)) & (col(point_col) < col(end_col)))
        .drop("_block", "_first", "_last", "_shift", "_cell")
    )
