"""Weighted PageRank.

Scores solve ``x = 1 + damping * (sum of incoming contributions)`` and are normalized to sum to 1, which
is equivalent to redistributing the scores of dangling nodes uniformly. No iteration needs a global
sum, so a full cycle of iterations runs as one Spark job. The edges are shuffled only once.

Each cycle ends with the linear combination of its iterates that minimizes the residual (reduced rank
extrapolation; Sidi, 2008). On graphs with community structure this saves more than half of the iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from rollcall.session import temporary_settings
from rollcall.storage import materialize

STEPS_PER_CYCLE = 12
MAX_CYCLES = 200


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_part: int = 50_000,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from distinct nodes and edges with ``source``, ``target`` and ``weight``.

    Converges when another iteration would change no score by more than the relative ``tolerance``.
    Sources with more than ``edges_per_part`` outgoing edges are salted across several tasks.
    """
    source_stats = materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("total"),
            ceil(count("*") / edges_per_part).alias("parts"),
        )
    )
    normalized_edges = edges.join(source_stats, "source").select(
        "source",
        pmod(xxhash64("target"), "parts").alias("part"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    # A self-loop with a null share carries each node's earlier iterates through the aggregation.
    links = materialize(
        normalized_edges.union(nodes.selectExpr("node", "0", "node AS target", "null"))
    )
    state = nodes.withColumn("x0", lit(1.0))
    hubs = source_stats.filter("parts > 1").selectExpr("source AS node", "parts")
    if not hubs.isEmpty():
        state = state.join(hubs, "node", "left").fillna({"parts": 1})

    spark = nodes.sparkSession
    num_partitions = min(
        1 + links.count() // edges_per_part,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Disable AQE: every iteration has the same plan, and checkpoints only retain partitioning for non-adaptive plans.
    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    ):
        links = materialize(links.repartition(*_source_join_keys(state)))
        for _ in range(MAX_CYCLES):
            iterates = state
            for step in range(STEPS_PER_CYCLE):
                iterates = _add_iterate(iterates, links, step)
            iterates = materialize(iterates)
            estimate, max_residual, total = _extrapolate(iterates)
            if max_residual <= tolerance:
                return iterates.select("node", (estimate / total).alias("score"))
            state = iterates.withColumn("x0", estimate).select(*state.columns)
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _source_join_keys(state: DataFrame) -> list[str]:
    return ["source", "part"] if "parts" in state.columns else ["source"]


def _add_iterate(iterates: DataFrame, links: DataFrame, step: int) -> DataFrame:
    passthrough_aggs = [
        expr(f"max(if(share IS NULL, {name}, null)) AS {name}")
        for name in iterates.columns[1:]
    ]
    sources = iterates.withColumnRenamed("node", "source")
    if "parts" in iterates.columns:
        sources = sources.withColumn("part", expr("explode(sequence(0, parts - 1))"))
    return (
        links.join(sources.hint("shuffle_hash"), _source_join_keys(iterates))
        .groupBy(col("target").alias("node"))
        .agg(
            *passthrough_aggs,
            expr(f"1 + coalesce(sum(share * x{step}), 0) AS x{step + 1}"),
        )
    )


def _extrapolate(iterates: DataFrame) -> tuple[Column, float, float]:
    """Return the best score estimate from the iterates, its maximum relative residual, and its sum."""
    iterate_cols = [f"x{step + 1}" for step in range(STEPS_PER_CYCLE)]
    residuals = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_CYCLE)]
    # Plain iteration is guaranteed to reduce the L1 residual, so keep the last iterate as a fallback.
    candidate_weights = [
        _least_squares_weights(iterates, residuals),
        np.eye(STEPS_PER_CYCLE)[-1],
    ]

    def build_metrics(weights: np.ndarray) -> Column:
        residual = F.abs(_weighted_sum(weights, residuals))
        relative_residual = residual / greatest(iterate_cols[-1], lit(1))
        return array(
            F.sum(residual),
            F.max(relative_residual),
            F.sum(_weighted_sum(weights, iterate_cols)),
        )

    metrics = np.nan_to_num(
        np.array(
            iterates.agg(*map(build_metrics, candidate_weights)).first(), dtype=float
        )
    )
    best = metrics[:, 0].argmin()
    return (
        _weighted_sum(candidate_weights[best], iterate_cols),
        float(metrics[best, 1]),
        float(metrics[best, 2]),
    )


def _least_squares_weights(iterates: DataFrame, residuals: Sequence[str]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the L2 norm of the weighted sum of residuals."""
    size = len(residuals)
    rows, columns = np.triu_indices(size)
    dot_products = iterates.selectExpr(
        *(f"sum({residuals[i]} * {residuals[j]})" for i, j in zip(rows, columns))
    ).first()
    gram = np.zeros((size, size))
    gram[rows, columns] = gram[columns, rows] = [
        product or 0.0 for product in dot_products
    ]
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(size)[norms.argmin()]
    scaled_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(size)
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"{weight:.17e} * {term}" for weight, term in zip(weights, terms) if weight
        )
    )
