from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import substring_dedup
from rollcall.llm.count_min import CountMinSketch
from rollcall.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_overlapping_texts,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, window_size: int) -> list[tuple]:
    texts = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in rows
    ]
    counts = Counter(
        words[i : i + window_size]
        for _, words in texts
        for i in range(len(words) - window_size + 1)
    )
    results = []
    for doc_id, words in texts:
        removal_mask = bytearray(len(words))
        for i in range(len(words) - window_size + 1):
            if counts[words[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(words),
                spans,
                " ".join(
                    word
                    for word, is_removed in zip(words, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@pytest.mark.parametrize("slice_size", [70_000, 100])
def test_merged_sketches_have_no_false_negatives_and_few_false_positives(slice_size):
    items = np.random.default_rng(0).integers(2**63, size=30_000).astype(np.uint64)
    chunks = [np.append(items[:10_000], items[5]), items[9_900:20_000], items[20_000:]]
    count_min = CountMinSketch(2, 240_000, slice_size)
    slices = defaultdict(dict)
    responses = defaultdict(list)
    for chunk_id, chunk in enumerate(chunks):
        for owner, counters in zip(*count_min.sketch(chunk)):
            slices[owner][chunk_id] = counters
    for _, sketches in sorted(slices.items()):
        repeat_flags, n_counters = count_min.merge(pa.array(sketches.values()))
        for chunk_id, bits in zip(
            sketches, np.split(repeat_flags, np.cumsum(n_counters))
        ):
            responses[chunk_id].append(bits)
    candidate_masks = [
        count_min.may_repeat(chunk, np.concatenate(responses[chunk_id]))
        for chunk_id, chunk in enumerate(chunks)
    ]
    assert (
        candidate_masks[0][5]
        and candidate_masks[0][9_900:].all()
        and candidate_masks[1][:100].all()
    )
    assert 0 < candidate_masks[2].mean() < 0.03


@pytest.mark.parametrize("n_items", [2, 40, 4000])
def test_merge_preserves_sparse_counter_positions(n_items):
    count_min = CountMinSketch(depth=2, width=2**23, slice_size=2**24)
    items = np.arange(n_items, dtype=np.uint64) * 2
    sketches = pa.concat_arrays(
        [count_min.sketch(chunk)[1] for chunk in (items, items[:0], items[::2])]
    )
    repeat_flags, n_counters = count_min.merge(sketches)
    candidate_mask = count_min.may_repeat(items, repeat_flags[: n_counters[0]])
    assert candidate_mask.tolist() == [True, False] * (n_items // 2)


@pytest.mark.parametrize("size, piece_words", [(35, 40), (3, 6), (1, 2)])
def test_matches_brute_force_with_overlaps_and_edge_cases(spark, size, piece_words):
    overlapping_rows = [
        (900, "la " * size),
        (901, "lu " * (size + 1)),
        (902, "a b c d"),
        (903, "c b a d"),
    ]
    rows = (
        generate_overlapping_texts(size, 200, piece_words)
        + overlapping_rows
        + make_edge_case_rows()
    )
    assert_same_rows(
        remove_repeated_windows(make_corpus_df(spark, rows), size, chunk_bytes=20_000),
        brute_force_substring_dedup(rows, size),
    )


@pytest.mark.parametrize("fan_out", [3, 6])
def test_matches_brute_force_with_multi_hop_routing(spark, fan_out):
    rows = generate_overlapping_texts(2, 200, piece_words=40) + make_edge_case_rows()
    n_bytes = sum(len((text or "").encode()) for _, text in rows)
    result_df = remove_repeated_windows(
        make_corpus_df(spark, rows), chunk_bytes=n_bytes // 22, fan_out=fan_out
    )
    assert_same_rows(result_df, brute_force_substring_dedup(rows, 35))


def test_matches_brute_force_with_saturated_sketch(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_COUNTERS_PER_BYTE", 0.001)
    rows = generate_overlapping_texts(1, 100, piece_words=40)
    assert_same_rows(
        remove_repeated_windows(make_corpus_df(spark, rows)),
        brute_force_substring_dedup(rows, 35),
    )


@pytest.mark.parametrize("options", [{}, {"fan_out": 2}])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows, options):
    assert_same_rows(
        remove_repeated_windows(make_corpus_df(spark, rows), **options),
        brute_force_substring_dedup(rows, 35),
    )
