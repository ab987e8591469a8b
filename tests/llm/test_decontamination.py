from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rollcall.llm.corpus import to_doc_id
from rollcall.llm.decontamination import mark_contamination
from rollcall.llm.inverted_index import PositionalIndex
from rollcall.session import temporary_settings
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import assert_same_rows


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return results


def run_decontamination(spark, rows, items):
    result_df = mark_contamination(
        make_corpus_df(spark, rows), make_corpus_df(spark, items, ("item_id", "text"))
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve é"
    rows = [
        (1, f"{generate_text(1, 247)} {passage}"),
        (2, f"{generate_text(2, 248)} {passage}"),
        (3, passage.replace("two ", "TWO,\n_")),
        (4, passage.upper()),
        (5, passage.removeprefix("one")),
    ]
    expected = [
        (1, 260, 13, [7], True),
        (2, 261, 13, [7], False),
        (3, 13, 13, [7], True),
    ]
    assert_same_rows(
        run_decontamination(spark, rows, [(7, passage)]),
        [*expected, (4, 13, 0, [], False), (5, 12, 0, [], False)],
    )


def test_matches_brute_force_with_short_items_and_edge_case_rows(spark):
    rows = (
        generate_overlapping_texts(0, 120, piece_words=20, vocabulary=12)
        + make_edge_case_rows()
        + [(500, "la " * 40)]
    )
    items = [
        *((i, rows[i][1]) for i in (0, 4, 10)),
        *(
            (100, rows[0][1]),
            (100, "w1 w2"),
            (101, "w3"),
            (102, "la " * 14),
            (103, "nowhere to be found"),
        ),
        *(
            (104, None),
            (105, "?!"),
            (None, "w4 w5"),
            (106, generate_text(-1, 20)),
            (107, generate_text(10**7 + 1, 15)),
        ),
    ]
    assert_same_rows(
        run_decontamination(spark, rows, items + items[:1]),
        brute_force_contamination(rows, items),
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_same_rows(
        run_decontamination(spark, rows, items), brute_force_contamination(rows, items)
    )


def test_postings_are_written_in_input_order_without_sorting(spark, tmp_path):
    rows = [(i, generate_text(i, 60)) for i in (2, 0, 1)]
    PositionalIndex.build(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
        f"{tmp_path}/index",
    )
    postings = pq.read_table(tmp_path / "index").to_pydict()
    expected = [
        (doc_id, *word)
        for doc_id, text in rows
        for word in enumerate(tokenize_words(text))
    ]
    assert list(zip(postings["id"], postings["position"], postings["term"])) == expected


def test_index_contains_every_word_of_edge_case_rows(spark):
    rows = [
        (1, "A b a"),
        (1, "A b a"),
        (1, "c"),
        (None, "b"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    postings_df = PositionalIndex.build(make_corpus_df(spark, rows)).postings
    duplicate_postings = [(1, 0, "a"), (1, 1, "b"), (1, 2, "a")] * 2
    null_postings = [(doc_id, None, None) for doc_id in (2, 3, 4)]
    expected = [*duplicate_postings, (1, 0, "c"), (None, 0, "b"), *null_postings]
    assert_same_rows(postings_df.select(to_doc_id("id"), "position", "term"), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_stored_index_supports_phrase_and_proximity_search_without_broadcast(
    spark, tmp_path, slop
):
    rows = [(i, generate_text(i, 60, vocabulary=3)) for i in range(30)]
    phrases = [
        (i, tokenize_words(generate_text(i + 100, 1 + i % 4, vocabulary=3)))
        for i in range(12)
    ]
    expected = []
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        for phrase_id, terms in phrases:
            for start in range(len(words)):
                windows = [
                    words[start + offset : start + offset + 1 + slop * (offset > 0)]
                    for offset in range(len(terms))
                ]
                if all(term in window for term, window in zip(terms, windows)):
                    last_offset = max(
                        offset + window.index(term)
                        for offset, (term, window) in enumerate(zip(terms, windows))
                    )
                    expected.append((phrase_id, doc_id, start, start + last_offset + 1))

    PositionalIndex.build(make_corpus_df(spark, rows), f"{tmp_path}/index")
    index = replace(PositionalIndex.open(spark, f"{tmp_path}/index"), broadcast_rows=0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = index.search(
            spark.createDataFrame(
                [*phrases, (99, ())], "phrase_id int, terms array<string>"
            ),
            slop,
        )
        assert_same_rows(matches_df.select("phrase_id", "id", "start", "end"), expected)
