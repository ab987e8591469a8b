"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into shards. Each shard splits every dimension into equal-frequency cells and
quantizes a vector to its cell indices. Scanning the cells gives lower and upper bounds on every score; exact
vectors are then scored in descending upper-bound order until no remaining candidate can enter the top k.

A higher inner product is a smaller distance, so the upper bound of a score is the lower bound of a distance.
Queries are grouped into blocks, and each (shard, block) pair is searched as a tile, so nothing is broadcast.
Both are shuffled once per tile, so they are as large as a task can comfortably hold and use the narrowest
integer type that fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from rollcall.llm.batches import RowSchema, iter_rows
from rollcall.storage import materialize

_QUERY_BATCH_SIZE = 32
# To use all cores, a small table is split into partitions with as few as this many vector components.
_SMALL_PARTITION_SIZE = 2**18
# Bounds are computed in floating point. This relative tolerance covers the rounding error of one term.
_ROUNDING_TOLERANCE = 2.0**-50


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component; null if any is null or non-finite, or a score could overflow int64."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    score_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return when(score_bound < 2.0**63, transform(scaled, lambda x: floor(x)))


@dataclass(frozen=True)
class ApproximationFiles:
    """VA-file index with one row per shard: ``ids``, cell boundaries (``marks``), ``cells`` and ``exact`` vectors."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, shard_components: int = 2**21
    ) -> ApproximationFiles:
        """Build the index, quantizing the integer ``vector`` of each ``vec_id`` to ``bits`` bits per component.

        Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
        lexicographically greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")
        partitioned, n_shards = _partition_vectors(vectors, "shard", shard_components)
        schema = RowSchema(
            "shard long, ids binary, marks binary, cells binary, exact binary"
        )

        def quantize_shard(shard: pa.Table) -> pa.Table:
            ids, exact = _to_matrix(shard)
            boundaries = np.sort(exact, axis=0)[
                np.linspace(0, len(ids) - 1, 2**bits + 1).round().astype(int)
            ]
            dimensions = zip(boundaries[1:-1].T, exact.T)
            cells = np.column_stack(
                [np.searchsorted(splits, values) for splits, values in dimensions]
            ).astype(np.uint8)
            arrays = (ids, boundaries.astype(np.int64), cells, exact)
            return schema.table(
                [(shard["shard"][0].as_py(), *(array.tobytes() for array in arrays))]
            )

        return cls(
            materialize(
                partitioned.groupBy("shard").applyInArrow(quantize_shard, schema.ddl)
            ),
            n_shards,
        )

    def search(
        self, queries: DataFrame, k: int, block_components: int = 2**21
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

        Queries have ``vec_id`` and ``vector``; nulls, duplicates and short vectors are handled as in `build`.
        Self-matches are excluded and ties go to the smaller id. A query with fewer than ``k`` candidates
        returns fewer rows, or none.
        """
        partitioned, n_blocks = _partition_vectors(queries, "block", block_components)
        block_schema = RowSchema("block long, ids binary, width int, components binary")
        result_schema = RowSchema("query_id long, vec_id long, score long")

        def pack_block(block: pa.Table) -> pa.Table:
            ids, matrix = _to_matrix(block)
            return block_schema.table(
                [
                    (
                        block["block"][0].as_py(),
                        ids.tobytes(),
                        matrix.shape[1],
                        matrix.tobytes(),
                    )
                ]
            )

        def search_tile(shard_table: pa.Table, block_table: pa.Table) -> pa.Table:
            if not (shard_table.num_rows and block_table.num_rows):
                return result_schema.table([])
            shard = Shard.read(
                *next(
                    iter_rows([shard_table.select(["ids", "marks", "cells", "exact"])])
                )
            )
            ids, n_dims, components = next(
                iter_rows([block_table.select(["ids", "width", "components"])])
            )
            query_ids = np.frombuffer(ids, np.int64)
            return result_schema.table(
                shard.search(
                    query_ids, _unpack_matrix(components, len(query_ids), n_dims), k
                )
            )

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        grouped_shards = self.shards.withColumn(
            "block", explode_range(n_blocks)
        ).groupBy("shard", "block")
        blocks = partitioned.groupBy("block").applyInArrow(pack_block, block_schema.ddl)
        blocks = blocks.withColumn("shard", explode_range(self.n_shards)).groupBy(
            "shard", "block"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            grouped_shards.cogroup(blocks)
            .applyInArrow(search_tile, result_schema.ddl)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


@dataclass(frozen=True)
class Shard:
    """One shard's vectors, sorted by id. In each dimension, cell ``c`` spans ``marks[c]`` to ``marks[c + 1]``."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def read(cls, ids: bytes, marks: bytes, cells: bytes, exact: bytes) -> Shard:
        vec_ids = np.frombuffer(ids, np.int64)
        shape = len(vec_ids), len(cells) // len(vec_ids)
        arrays = (np.frombuffer(marks, np.int64), np.frombuffer(cells, np.uint8))
        return cls(
            vec_ids,
            *(array.reshape(-1, shape[1]) for array in arrays),
            _unpack_matrix(exact, *shape),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the query id, vector id and score of each query's top ``k`` matches in this shard."""
        n_dims = self.cells.shape[1]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
        )
        lows = np.take_along_axis(self.marks[:-1], self.cells, axis=0)
        highs = np.take_along_axis(self.marks[1:], self.cells, axis=0)
        centres = (highs + lows) / 2
        radii = (highs - lows) / 2
        radii += (np.abs(centres) + radii) * n_dims * _ROUNDING_TOLERANCE
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE].astype(np.int64)
            estimates = batch.astype(float) @ centres.T
            errors = np.abs(batch).astype(float) @ radii.T
            for query_id, query, estimate, error in zip(
                query_ids[start:].tolist(), batch, estimates, errors
            ):
                rows, scores = self._refine(
                    query, self.ids != query_id, estimate - error, estimate + error, k
                )
                yield from (
                    (query_id, *hit)
                    for hit in zip(self.ids[rows].tolist(), scores.tolist())
                )

    def _refine(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple:
        """Compute exact scores by descending upper bound, doubling the batch size until the top ``k`` is final."""
        threshold = (
            np.partition(lower[eligible], -k)[-k]
            if np.count_nonzero(eligible) > k
            else -np.inf
        )
        candidates = np.flatnonzero(eligible & (upper >= threshold))
        candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
        rows = candidates[:0]
        scores = np.empty(0, np.int64)
        batch_size = k
        while len(candidates) and (len(rows) < k or upper[candidates[0]] >= scores[-1]):
            rows = np.concatenate([rows, candidates[:batch_size]])
            scores = np.concatenate(
                [scores, self.exact[candidates[:batch_size]] @ query]
            )
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
        return rows, scores


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_components: int
) -> tuple[DataFrame, int]:
    """Hash valid vectors by id into partitions of about ``target_components``; return them and the partition count."""
    valid = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    valid = valid.filter(~exists("vector", lambda component: component.isNull()))
    count, n_dims = valid.agg(F.count("*"), F.max(size("vector"))).first()
    total = count * (n_dims or 1)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        math.ceil(total / target_components),
        min(math.ceil(total / _SMALL_PARTITION_SIZE), 2 * cores),
    )
    return (
        valid.withColumn(partition_col, pmod(xxhash64("vec_id"), lit(n_partitions))),
        n_partitions,
    )


def _to_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of each id's greatest vector, in the narrowest integer type."""
    ids = vectors["vec_id"].to_numpy()
    sizes = pc.list_value_length(vectors["vector"]).to_numpy()
    value_mask = np.arange(max(1, sizes.max())) < sizes[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors["vector"]).to_numpy()
    unique_ids, rows, counts = np.unique(ids, return_index=True, return_counts=True)
    duplicate_rows = np.flatnonzero(np.isin(ids, unique_ids[counts > 1]))
    for row in sorted(
        duplicate_rows, key=lambda row: matrix[row, : sizes[row]].tolist()
    ):
        rows[np.searchsorted(unique_ids, ids[row])] = row
    return unique_ids, matrix[rows].astype(
        np.min_scalar_type(min(matrix.min(), -1 - matrix.max()))
    )


def _unpack_matrix(components: bytes, n_rows: int, n_dims: int) -> np.ndarray:
    return np.frombuffer(
        components, f"i{len(components) // (n_rows * n_dims)}"
    ).reshape(n_rows, n_dims)
