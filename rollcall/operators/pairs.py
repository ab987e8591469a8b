"""Find pairs of overlapping sets without an all-pairs comparison.

Sets are represented as a DataFrame of distinct ``owner`` and ``element`` rows and are never collected.
The input is read several times and should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    size,
)

from rollcall.operators.joins import lookup_join, suffix_columns, tiled_join
from rollcall.operators.ordered import top_per_key
from rollcall.storage import materialize, materialize_with_stats

PAIR_KEY = ("owner_a", "owner_b")


def find_overlapping_pairs(
    sets: DataFrame, min_overlap: int, frequency_threshold: int = 64
) -> DataFrame:
    """Find all pairs of owners that share at least ``min_overlap`` elements. The result is exact.

    Returns ``owner_a`` < ``owner_b``, ``shared``, ``size_a`` and ``size_b``.

    A high-frequency element, such as a bot in every audience, would pair all of its owners. Each owner's
    ``min_overlap - 1`` most frequent elements are therefore excluded from the self-join. A qualifying pair
    still matches on another element, and excluded elements are checked only for candidate pairs. This is
    the prefix filter of Chaudhuri, Ganti and Kaushik (2006). ``frequency_threshold`` only affects performance.
    """
    frequent_elements = (
        sets.groupBy("element")
        .agg(count("*").alias("owners"))
        .filter(col("owners") > frequency_threshold)
    )
    frequent_rows = materialize_with_stats(
        lookup_join(sets, frequent_elements, ["element"])
    )
    excluded_by_owner = (
        top_per_key(
            frequent_rows, ["owner"], [desc("owners"), "element"], min_overlap - 1
        )
        .groupBy("owner")
        .agg(collect_list("element").alias("held"))
    )
    sizes = (
        sets.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_overlap)
    )
    owners = sizes.join(excluded_by_owner, "owner", "left").withColumn(
        "held", coalesce("held", array())
    )
    prefixes = materialize(
        lookup_join(sets, owners, ["owner"]).filter("NOT array_contains(held, element)")
    )

    excluded_elements = array_union("held_a", "held_b")
    return (
        tiled_join(
            suffix_columns(prefixes, "a", ["element"]),
            suffix_columns(prefixes, "b", ["element"]),
            ["element"],
        )
        .filter("owner_a < owner_b")
        .groupBy(*PAIR_KEY, "size_a", "size_b", "held_a", "held_b")
        .agg(count("*").alias("met"))
        .filter(col("met") + size(excluded_elements) >= min_overlap)
        # Look up each excluded element in the other owner's set.
        .withColumn("element", explode_outer(excluded_elements))
        .withColumn(
            "owner", expr("if(array_contains(held_a, element), owner_b, owner_a)")
        )
        .join(frequent_rows, ["owner", "element"], "left")
        .groupBy(*PAIR_KEY, "size_a", "size_b")
        .agg((F.max("met") + count("owners")).alias("shared"))
        .filter(col("shared") >= min_overlap)
        .select(*PAIR_KEY, "shared", "size_a", "size_b")
    )
