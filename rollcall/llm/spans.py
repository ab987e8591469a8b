"""Helpers for document spans: half-open intervals with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

from rollcall.llm.corpus import KEY


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, and return one row per document with a sorted ``spans`` array."""
    window = Window.partitionBy(*KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def spans_or_empty(spans_col: str) -> Column:
    """Return the spans column, replacing null with an empty array."""
    return coalesce(spans_col, array())


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def complement(spans: Column, length: Column) -> Column:
    """Return the non-empty gaps in ``[0, length)`` not covered by ``spans``, which must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    gaps = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["end"] > gap["start"])
