from __future__ import annotations

import random
from itertools import combinations

import pytest

from rollcall.llm import jaccard_join
from rollcall.llm.jaccard_join import LshBanding, join_similar
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def brute_force_jaccard_join(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    tokenized_texts = [tuple((text or "").lower().split()) for _, text in rows]
    shingles = [
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    n_links, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingles[a] & shingles[b])
        if 5 * intersection_size >= 4 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((labels[a], labels[b]))
            if low != high:
                labels = [low if label == high else label for label in labels]
    return [
        (row[0], rows[labels[i]][0], n_links[i], labels[i] == i)
        for i, row in enumerate(rows)
    ]


def run_jaccard_join(documents_df, **options):
    return join_similar(documents_df, **options).select(
        "doc_id", "class_id", "n_links", "is_representative"
    )


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999, max_hashes=128)
    assert banding == LshBanding(bands=24, rows=5)
    assert LshBanding(23, 5).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="more than 4 hashes"):
        LshBanding.for_recall(0.8, 0.9999, max_hashes=4)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_prefix(n_shingles: int) -> str:
        return " ".join(f"word{i}" for i in range(n_shingles + 4))

    rows = [
        (4, make_prefix(100)),
        (3, make_prefix(80).upper()),
        (2, make_prefix(64)),
        (5, make_prefix(64).replace(" ", "\n")),
        (1, make_prefix(51)),
    ]
    expected = [
        (4, 2, 1, False),
        (3, 2, 3, False),
        (2, 2, 2, True),
        (5, 2, 2, False),
        (1, 1, 0, True),
    ]
    assert_same_rows(run_jaccard_join(make_corpus_df(spark, rows)), expected)


def test_matches_brute_force_when_large_cluster_spans_many_blocks(spark):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(i % 20, 110), rng, rng.randrange(4))
        for i in range(160)
    ]
    texts += [
        apply_random_edits(generate_text(77, 110), rng, rng.randrange(1, 3))
        for _ in range(120)
    ]
    texts += [texts[-1]] * 30 + ["a b", "A  b", "a b c", "b a"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + make_edge_case_rows()
    assert_same_rows(
        run_jaccard_join(make_corpus_df(spark, rows), block_texts=16),
        brute_force_jaccard_join(rows),
    )


def test_counts_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(1)
    assignment_dfs = []
    assign_blocks = jaccard_join._seats
    monkeypatch.setattr(
        jaccard_join,
        "_seats",
        lambda *args: assignment_dfs.append(assign_blocks(*args)) or assignment_dfs[-1],
    )
    original = generate_text(0, 300)
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 20)
                if doc_id % 3
                else apply_random_edits(original, rng, 2)
            ),
        )
        for doc_id in range(6000)
    ]
    expected = [
        (doc_id, doc_id, 0, True) if doc_id % 3 else (doc_id, 0, 1999, doc_id == 0)
        for doc_id, _ in rows
    ]
    assert_same_rows(
        run_jaccard_join(make_corpus_df(spark, rows), block_texts=50), expected
    )
    # Comparing all pairs of the 40 blocks would replicate every text 40 times.
    assert assignment_dfs[0].count() < 2 * 2000


@pytest.mark.sample
def test_matches_brute_force_on_sample_data(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        run_jaccard_join(documents_df),
        brute_force_jaccard_join(documents_df.select("doc_id", "text").collect()),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_same_rows(run_jaccard_join(make_corpus_df(spark, [])), [])
