"""Tests for toxicity scoring. All insults and threats in this file are synthetic test data."""

from __future__ import annotations

import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from rollcall.llm.abuse_grammar import Lexicon, compose_grammar, match_clauses
from rollcall.llm.queries import toxicity_scores
from rollcall.llm.toxicity import ToxicityModel, fit_toxicity, is_held_out
from rollcall.llm.transducers import Transducer
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

GRAMMAR = compose_grammar()
_ARC = st.tuples(st.integers(0, 2), st.integers(0, 1), st.integers(1, 5))
TRANSDUCERS = st.lists(
    st.lists(_ARC, min_size=2, max_size=2), min_size=3, max_size=3
).map(Transducer)


@given(TRANSDUCERS, TRANSDUCERS, st.lists(st.integers(0, 1)))
def test_composition_matches_running_transducers_sequentially(first, second, symbols):
    first_outputs = list(first.run(symbols))
    steps = zip(first_outputs, second.run(symbol for symbol, _ in first_outputs))
    assert list(first.compose(second).run(symbols)) == [
        (output, a * b) for (_, a), (output, b) in steps
    ]


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What an idiot", [1]),
        ("What an utter idiot", [1.5]),
        ("You are an IDIOT.", [3]),
        ("Idiots, all of you", [1]),
        ("Idiots like you", [3]),
        ("You left. An idiot came.", [1]),
        ("He is not an idiot", [0.25]),
        ("I don’t think you are an idiot", [0.75]),
        ("Not a moron but an idiot", [1.25]),
        ("She said you are an idiot; what a moron", [0.9, 1]),
        ('The sign read "Go. Idiot." Moron.', [0.3, 1]),
        ("I will kill you", [4]),
        ("Ich werde dich töten", [4]),
        ("I will never hurt you", [1]),
        ("I will kill the process", []),
        ("Smoking can kill you", []),
    ],
)
def test_scores_clauses_rather_than_words(text, weights):
    _, clauses = match_clauses(text, Lexicon(), GRAMMAR)
    assert [weight for _, _, weight in clauses] == pytest.approx(weights)


def test_scores_edge_cases_low_and_detects_abuse_at_end_of_long_text(spark):
    abusive_clause = "İ think you are an idiot"
    rows = [
        (1, f"{generate_text(1, 50_000)}. {abusive_clause}! I will hurt you"),
        (2, "You are not an idiot."),
        *make_edge_case_rows(),
    ]
    scored_rows = ToxicityModel().score(make_corpus_df(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id == 1)
        for row in scored_rows
    )
    (toxic_row,) = (row for row in scored_rows if row.doc_id == 1)
    assert [toxic_row.text[start:end] for start, end, _ in toxic_row.clauses] == [
        abusive_clause,
        "I will hurt you",
    ]


def test_fit_learns_toxic_stem_but_not_words_from_duplicated_text(spark):
    rng = random.Random(0)

    def make_text(seed: int, is_toxic: bool) -> str:
        insults = (
            f"grobl{rng.choice('aeiou')}{rng.randrange(99)}"
            for _ in range(3 * is_toxic)
        )
        return " ".join([generate_text(seed, 80), *insults])

    rows = [(doc_id, make_text(doc_id, doc_id % 8 == 0)) for doc_id in range(200)]
    rows += [
        (doc_id, rows[0][1]) for doc_id in range(200, 600, 8)
    ] + make_edge_case_rows()
    labels = [
        (doc_id, int(doc_id is not None and 0 <= doc_id < 600 and doc_id % 8 == 0))
        for doc_id, _ in rows
    ]
    labels = spark.createDataFrame(
        [*labels, (1, None), (8, 0), (10**6, 1)], "doc_id long, toxic int"
    )
    model = fit_toxicity(
        make_corpus_df(spark, rows), labels.withColumn("text", lit("extra"))
    )
    assert (model.insults, model.stems) == ((), ("grobl",))
    unseen_df = make_corpus_df(
        spark,
        [
            (1, f"{generate_text(999, 80)} groblish Groblest grobls"),
            (2, generate_text(0, 80)),
        ],
    )
    assert collect_sorted_rows(
        model.score(unseen_df).selectExpr("doc_id", "score >= 0.5")
    ) == [(1, True), (2, False)]


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 1)]), ([(1, "a")], []), ([(1, None), (2, "-")], [(1, 1), (2, 0)])],
)
def test_fit_handles_no_usable_training_data(spark, rows, labels):
    model = fit_toxicity(
        make_corpus_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert model.insults == model.stems == ()
    assert len(model.score(make_corpus_df(spark, rows)).collect()) == len(rows)


@pytest.mark.sample
@pytest.mark.parametrize(
    "folder, least", [("sample_dir", 0.85), ("large_sample_dir", 0.9)]
)
def test_held_out_accuracy(request, spark, folder, least):
    data_dir = request.getfixturevalue(folder)
    scored_rows = (
        toxicity_scores(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.toxic == row.predicted for row in held_out_rows) >= 0.97 * len(
        held_out_rows
    )
    # Some documents are labelled toxic even though they no longer contain any abusive words.
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives >= least * max(
        sum(row.toxic for row in held_out_rows),
        sum(row.predicted for row in held_out_rows),
    )


@pytest.mark.sample
def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(toxicity_scores(spark, sample_dir))
