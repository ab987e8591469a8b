"""Community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

Nodes move in parallel, each to the neighbouring community with the highest modularity gain. Once the gain is
small relative to the gain so far, communities are collapsed into the nodes of a coarser graph and the process
repeats. It terminates only when merging any two communities would not increase modularity.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rollcall.operators.joins import lookup_join, with_totals
from rollcall.session import temporary_settings
from rollcall.storage import materialize, materialize_with_stats

LINKS_PER_PART = 2**16


class _ClusteringEvaluation(NamedTuple):
    """A clustering with each node's next ``choice`` and its gain (``promise``), and modularity up to a constant."""

    division: DataFrame
    modularity: float
    promised_gain: float
    movers: int
    best_mover: object


def find_communities(
    edges: DataFrame, tolerance: float = 0.05, links_per_part: int = LINKS_PER_PART
) -> DataFrame:
    """Return each ``node`` of an undirected graph with its weighted ``degree`` and ``community`` label.

    ``edges`` lists each edge once, as ``node_a``, ``node_b`` and ``weight``. The graph is coarsened once the
    estimated gain of further moves is at most ``tolerance`` times the gain so far at the current level.
    """
    directed_edges = edges.selectExpr(
        "stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)", "weight"
    )
    links, singletons = _initialize_graph(directed_edges, links_per_part)
    total_degree = singletons.agg(F.sum("degree")).first()[0]
    membership = singletons.select("node", "degree", "community")
    while (
        total_degree
        and (
            clustering := _optimize_modularity(
                links, singletons, float(total_degree), tolerance
            )
        )
        is not None
    ):
        label_map = clustering.selectExpr("node AS community", "community AS merged")
        membership = membership.join(label_map, "community").selectExpr(
            "node", "degree", "merged AS community"
        )
        coarsened_links = (
            links.join(label_map.toDF("node", "from_community"), "node")
            .join(label_map.toDF("neighbour", "to_community"), "neighbour")
            .groupBy(
                col("from_community").alias("node"),
                col("to_community").alias("neighbour"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        links, singletons = _initialize_graph(coarsened_links, links_per_part)
    return materialize_with_stats(membership)


def _initialize_graph(
    links: DataFrame, links_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links, partitioned once for all iterations, and singleton communities. Links to hubs are salted."""
    links, spark = materialize_with_stats(links), links.sparkSession
    nodes = materialize_with_stats(
        links.groupBy("node")
        .agg(
            F.sum("weight").alias("degree"),
            ceil(F.count("*") / links_per_part).alias("parts"),
        )
        .withColumn("community", col("node"))
    )
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    hubs = nodes.filter("parts > 1").selectExpr("node AS neighbour", "parts")
    salted = materialize(
        lookup_join(links, hubs, ["neighbour"], "left").select(
            *links.columns, salt.alias("part")
        )
    )
    n_partitions = min(
        1 + links.count() // links_per_part,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Disable AQE: a checkpoint only preserves its partitioning when the plan is non-adaptive.
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(salted.repartition(n_partitions, "neighbour", "part")), nodes


def _optimize_modularity(
    links: DataFrame, clustering: DataFrame, total_degree: float, tolerance: float
) -> DataFrame | None:
    """Run the local moving phase and return the best clustering, or ``None`` if no move improves the input.

    Moves that increase modularity individually can decrease it when applied together. They are then retried with
    half as many nodes, down to the single highest-gain move, which is guaranteed to improve it.
    """
    initial = best = _evaluate_clustering(
        links, clustering, total_degree, towards_larger=True
    )
    sample_divisor = 1
    for iteration in count(1):
        min_gain = tolerance * (best.modularity - initial.modularity)
        if (
            best.promised_gain / sample_divisor <= min_gain
            or sample_divisor > 2 * best.movers
        ):
            return None if best is initial else best.division
        should_move = col("node") == lit(best.best_mover)
        if sample_divisor <= best.movers:
            should_move |= (
                pmod(xxhash64("node", lit(iteration)), lit(sample_divisor)) == 0
            )
        reassigned = best.division.withColumn(
            "community", when(should_move, col("choice")).otherwise(col("community"))
        )
        candidate = _evaluate_clustering(
            links, reassigned, total_degree, towards_larger=iteration % 2 == 0
        )
        if candidate.modularity - best.modularity <= min_gain:
            sample_divisor *= 2
        if candidate.modularity > best.modularity:
            best = candidate


def _evaluate_clustering(
    links: DataFrame, clustering: DataFrame, total_degree: float, towards_larger: bool
) -> _ClusteringEvaluation:
    """Score the clustering and find the best community for each node.

    Two neighbours that chose each other's communities would only swap. To prevent this, a node moves only in
    the direction set by ``towards_larger`` (to a larger or a smaller community) and otherwise stays.
    """
    nodes = with_totals(
        clustering.select("node", "degree", "parts", "community"),
        ["community"],
        volume=F.sum("degree"),
    )
    assignments = nodes.select(
        "node", "degree", "parts", struct("volume", "community").alias("home")
    )
    candidates = assignments.selectExpr(
        "node AS neighbour", "explode(sequence(0, parts - 1)) AS part", "home AS option"
    )
    is_current = col("option") == col("home")
    # The score is a node's edge weight to the community's other nodes, minus its expectation under the null model.
    other_volume = col("option.volume") - when(is_current, col("degree")).otherwise(0)
    score = col("tie") - col("degree") * (other_volume / total_degree)
    scored_candidate = struct(score.alias("fit"), is_current.alias("stays"), "option")
    is_allowed_direction = (col("best.option") > col("own.option")) == towards_larger

    evaluated = materialize_with_stats(
        links.filter("node != neighbour")
        .join(candidates, ["neighbour", "part"])
        .select("node", "option", "weight")
        .union(assignments.selectExpr("node", "home", "0"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("tie"))
        .join(assignments, "node")
        .groupBy("node", "degree", "parts")
        .agg(
            F.max(when(is_current, scored_candidate)).alias("own"),
            F.max(scored_candidate).alias("best"),
        )
        .withColumn(
            "chosen", when(is_allowed_direction, col("best")).otherwise(col("own"))
        )
        .selectExpr(
            "node",
            "degree",
            "parts",
            "own.option.community",
            "chosen.option.community AS choice",
            "own.fit",
            "2 * (chosen.fit - own.fit) AS promise",
        )
    )
    metrics = (
        F.sum("fit") / total_degree,
        F.sum("promise") / total_degree,
        count_if(col("promise") > 0),
    )
    return _ClusteringEvaluation(
        evaluated,
        *evaluated.agg(*metrics, F.max(struct("promise", "node"))["node"]).first(),
    )
