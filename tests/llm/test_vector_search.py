from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollcall.llm.vector_search import ApproximationFiles, Shard, quantize_embedding
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["shard", "block", "score", "rank"], lit("extra"))
    )


def brute_force_top_k(rows, queries, k: int) -> list[tuple]:
    def index_valid_vectors(vectors) -> dict:
        return dict(sorted(row for row in vectors if None not in row))

    results = []
    for query_id, query in index_valid_vectors(queries).items():
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in index_valid_vectors(rows).items()
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("bits, reach", [(1, 3), (6, 200), (8, 10**9)])
def test_matches_brute_force_with_ties_duplicate_vectors_and_edge_cases(
    spark, bits, reach
):
    rng = random.Random(bits)
    rows = [
        (vec_id, [rng.randint(-reach, reach) for _ in range(8)])
        for vec_id in range(-20, 600)
    ]
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    edge_case_rows = [
        (700, None),
        (None, [1] * 8),
        (701, []),
        (702, [0] * 8),
        (703, [reach] * 9),
        (704, [reach]),
        (5, [9] * 8),
    ]
    rows, queries = rows + edge_case_rows + rows[:5], rows[::17] + edge_case_rows
    index = ApproximationFiles.build(
        make_vectors_df(spark, rows), bits, shard_components=1500
    )
    result_df = index.search(make_vectors_df(spark, queries), 5, block_components=150)
    assert_same_rows(result_df, brute_force_top_k(rows, queries, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2]), (2, [-2])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(
        ApproximationFiles.build(vectors_df).search(vectors_df, 5),
        brute_force_top_k(rows, rows, 5),
    )


@pytest.mark.parametrize("edge", [127, 128, 32_767, 32_768])
def test_search_avoids_score_overflow_and_skips_vectors_with_null_components(
    spark, edge
):
    rows = [
        (0, [edge, edge]),
        (1, [-edge - 1, edge]),
        (2, [-edge - 1, -edge - 1]),
        (3, [1]),
        (3, [1, -1]),
        (3, [0, 5]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (4, [edge, None])])
    assert_same_rows(
        ApproximationFiles.build(vectors_df).search(vectors_df, 2),
        brute_force_top_k(rows, rows, 2),
    )


def test_search_reads_few_exact_vectors(spark):
    matrix = np.random.default_rng(0).normal(0, 32, (3000, 64)).astype(np.int64)
    shard_row = ApproximationFiles.build(
        make_vectors_df(spark, list(enumerate(matrix.tolist())))
    ).shards.first()
    accessed_indices = []

    class MatrixSpy:
        def __getitem__(self, indices):
            accessed_indices.extend(indices)
            return matrix[indices]

    shard = replace(
        Shard.read(shard_row.ids, shard_row.marks, shard_row.cells, shard_row.exact),
        exact=MatrixSpy(),
    )
    assert len(list(shard.search(np.arange(20), matrix[:20], 5))) == 100
    assert len(shard_row.exact) == 2 * matrix.size
    assert len(accessed_indices) < 0.03 * 20 * len(matrix)


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    embeddings_df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    vectors = [
        row[0]
        for row in embeddings_df.select(
            quantize_embedding(col("embedding"), 256)
        ).collect()
    ]
    assert vectors == [[128, -1, 0], [], None, None, None, None, None]
