from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollcall.llm import string_runs
from rollcall.llm.string_runs import front_code, merge_runs, decode_run
from rollcall.llm.suffix_dedup import WindowBundler, plan_layout, remove_repeated_bytes
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_suffix_dedup(rows, min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + min_length]
        for _, data in texts
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_length: int, **options) -> None:
    result_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), min_length, **options
    )
    assert_same_rows(
        result_df.select("doc_id", "kept_bytes", "removed_spans"),
        brute_force_suffix_dedup(rows, min_length),
    )


@given(st.lists(st.lists(st.text("ab\0", max_size=40).map(str.encode))))
def test_loser_tree_merges_front_coded_runs_in_order_with_correct_lcps(runs):
    encoded_runs = [front_code((key, key[::-1]) for key in sorted(run)) for run in runs]
    keys = sorted(key for run in runs for key in run)
    expected = [
        (len(os.path.commonprefix(pair)), pair[1], pair[1][::-1])
        for pair in zip([b"", *keys], keys)
    ]
    assert list(merge_runs([decode_run(run) for run in encoded_runs])) == expected


def test_merge_skips_known_common_prefix(monkeypatch):
    prefix, n_runs = b"p" * 1000, 7
    runs = [
        front_code(
            (prefix + bytes([last_byte]), b"")
            for last_byte in range(run_index, 210, n_runs)
        )
        for run_index in range(n_runs)
    ]
    original_common_prefix = string_runs.common_prefix
    skipped_lengths = []
    monkeypatch.setattr(
        string_runs,
        "common_prefix",
        lambda a, b, known_lcp: skipped_lengths.append(known_lcp)
        or original_common_prefix(a, b, known_lcp),
    )
    assert len(list(merge_runs([decode_run(run) for run in runs]))) == 210
    # Only the comparisons that initialize the loser tree need to scan the prefix.
    assert sum(known_lcp < len(prefix) for known_lcp in skipped_lengths) == n_runs - 1


def test_min_length_is_exact_and_removal_may_split_multibyte_character(spark):
    at_threshold = generate_text(1, 200).encode("ascii", "ignore")[:399].decode()
    below_threshold = generate_text(2, 200, 9)[:300]
    below_threshold += "x" * (399 - len(below_threshold.encode()))
    rows = [
        (1, f"a{at_threshold}é"),
        (2, f"b{at_threshold}è"),
        (3, f"a{below_threshold}a"),
        (4, f"b{below_threshold}b"),
    ]
    kept_bytes_by_doc = dict(
        remove_repeated_bytes(make_corpus_df(spark, rows))
        .select("doc_id", "kept_bytes")
        .collect()
    )
    assert kept_bytes_by_doc == {
        1: b"a\xa9",
        2: b"b\xa8",
        3: rows[2][1].encode(),
        4: rows[3][1].encode(),
    }


def test_matches_brute_force_with_periodic_texts_and_edge_cases(spark):
    periodic_rows = [
        (900, "a" * 400),
        (901, "b" * 401),
        (902, "start " + "tick tock " * 300),
        (903, generate_text(5, 90) * 2),
    ]
    assert_matches_brute_force(
        spark,
        generate_overlapping_texts(0, 150, piece_words=70)
        + periodic_rows
        + make_edge_case_rows(),
        400,
    )


@pytest.mark.parametrize("length", [8, 21, 50])
def test_matches_brute_force_with_many_runs_and_small_alphabet(spark, length):
    rng = random.Random(length)
    noise_rows = [
        (1000 + i, "".join(rng.choices("ab", [1, length // 5], k=150)))
        for i in range(40)
    ]
    assert_matches_brute_force(
        spark,
        generate_overlapping_texts(length, 150, piece_words=12, vocabulary=3)
        + noise_rows,
        length,
        task_bytes=20_000,
    )


def test_detects_skew_and_removes_passage_repeated_in_distinct_contexts(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {generate_text(-7777, 11)} {generate_text(doc_id + 10**6, 9)}",
        )
        for doc_id in range(1500)
    ]
    texts_df = make_corpus_df(spark, rows).withColumn(
        "text", col("text").cast("binary")
    )
    assert plan_layout(texts_df, WindowBundler(60), task_bytes=20_000).crowded
    assert_matches_brute_force(spark, rows, 60, task_bytes=20_000)


def test_handles_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 400)
