"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each step labels every node with the minimum of itself and its neighbours, then contracts the graph. The first
steps compare ids, which quickly collapses stars and other shallow graphs. Later steps compare hashes, which
removes a constant fraction of the nodes regardless of topology, so even a long chain takes a logarithmic
number of steps, each on a smaller graph. A hub's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from rollcall.operators.joins import suffix_columns, with_totals
from rollcall.storage import materialize, materialize_with_stats

_STEPS_BY_ID = 4


def build_star_edges(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Connect each node to the smallest node with the same ``key_col`` value, avoiding all-pairs edges."""
    return with_totals(df, [key_col], node_b=F.min(node_col)).select(
        col(node_col).alias("node_a"), "node_b"
    )


def with_component_totals(
    nodes: DataFrame, node_col: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each node with ``aggregates`` computed over all rows of its connected component.

    ``nodes`` has one row per value of ``node_col``; ``edges`` has ``node_a`` and ``node_b``.
    """
    labels = label_components(edges).withColumnRenamed("node", node_col)
    labelled = materialize(
        nodes.join(labels, node_col, "left").withColumn(
            "label", coalesce("label", node_col)
        )
    )
    return with_totals(labelled, ["label"], **aggregates).select(node_col, *aggregates)


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for every node with an edge; the label is its component's representative node."""
    edges = materialize_with_stats(_deduplicate_edges(edges))
    label_maps = []
    while not edges.isEmpty():
        label_map = materialize(_lowest_neighbours(edges, step=len(label_maps)))
        contracted = edges.join(suffix_columns(label_map, "a"), "node_a").join(
            suffix_columns(label_map, "b"), "node_b"
        )
        edges = materialize_with_stats(
            _deduplicate_edges(
                contracted.selectExpr("label_a AS node_a", "label_b AS node_b")
            )
        )
        label_maps.append(label_map)

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        propagated = label_map.join(labels.toDF("label", "later"), "label", "left")
        labels = propagated.select("node", coalesce("later", "label").alias("label"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node_a, node_b) AS node_a", "greatest(node_a, node_b) AS node_b"
    )
    return canonical_edges.filter("node_a != node_b").distinct()


def _lowest_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        node_hash = lit(0) if step < _STEPS_BY_ID else xxhash64(lit(step), node_col)
        return struct(node_hash.alias("hash"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("node_a", "node_b")).alias("node"),
        least(build_sort_key("node_a"), build_sort_key("node_b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("label"))
