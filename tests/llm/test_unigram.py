from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.double_array import DoubleArrayTrie
from rollcall.llm.unigram import (
    DEFAULT_MODEL,
    Vocabulary,
    decode,
    encode,
    load_vocabulary,
)
from tests.llm.corpora import make_corpus_df, make_edge_case_rows
from tests.support import assert_same_rows

PIECES = ["the", "ing", "tion", " ", "  ", "\n", "é", "▁", "<s>", "<0x41>"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=3))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def reference_viterbi_encode(model, text: str) -> list[int]:
    text = text and f" {text}"
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        paths = []
        for start in range(max(end - 16, 0), end):
            piece_id = model.piece_to_id(text[start:end].replace(" ", "▁"))
            is_special = (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_byte(piece_id)
            )
            if not is_special and "▁" not in text[start:end]:
                paths.append(
                    (
                        best_paths[start][0] + model.get_score(piece_id),
                        [*best_paths[start][1], piece_id],
                    )
                )
            elif start == end - 1:
                byte_fallback_ids = [
                    model.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[start].encode()
                ]
                paths.append(
                    (
                        best_paths[start][0] - 1e9 - 10,
                        best_paths[start][1] + byte_fallback_ids,
                    )
                )
        best_paths.append(max(paths, key=lambda path: path[0]))
    return best_paths[-1][1]


@given(
    st.sets(
        st.binary(min_size=1, max_size=4) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.data(),
)
def test_trie_prefix_search_matches_brute_force(keys, data):
    entries = {key: key_id for key_id, key in enumerate(keys)}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([*sorted(keys), b"a", b"\0", b"\xff"])))
    )
    starts = np.arange(len(text))
    matches = DoubleArrayTrie.build(entries).prefix_matches(
        np.frombuffer(text, np.uint8), starts, starts * 0 + len(text)
    )
    expected = [
        (start, start + len(key), entries[key])
        for start in starts
        for key in keys
        if text.startswith(key, start)
    ]
    assert sorted(zip(*matches)) == sorted(expected)


@settings(deadline=None)
@given(st.lists(TEXTS.map("".join), min_size=1, max_size=4))
def test_batch_encoding_matches_reference_viterbi_and_round_trips(
    vocabulary, model, texts
):
    tokens = vocabulary.encode(pa.array(texts, pa.large_binary()))
    assert tokens.to_pylist() == [
        reference_viterbi_encode(model, text) for text in texts
    ]
    assert vocabulary.decode(tokens).to_pylist() == [text.encode() for text in texts]


def test_encode_maximizes_score_and_uses_unknown_token_without_byte_fallback():
    scores = {b"?": 0.0, b"a": -1.0, b"b": -1.0, b"ab": -3.0, b"b a": -0.5, b" ": -1.0}
    trie = DoubleArrayTrie.build(
        {piece: piece_id for piece_id, piece in enumerate(scores) if piece_id}
    )
    surfaces = pa.array(scores, pa.large_binary())
    empty_byte_ids = np.empty(0, np.int32)
    small_vocabulary = Vocabulary(
        trie,
        np.array([*scores.values()]),
        surfaces,
        empty_byte_ids,
        0,
        False,
        pieces_span_words=True,
    )
    assert small_vocabulary.encode(
        pa.array(["ab", "ab a", "aé"], pa.large_binary())
    ).to_pylist() == [[1, 2], [1, 4], [1, 0]]


def test_edge_cases_round_trip_through_spark_and_sentencepiece_decoders(
    spark, vocabulary, model
):
    rows = [
        *make_edge_case_rows(),
        (1, "  two  spaces "),
        (2, "漢字" * 10_000),
        (3, "𒀀"),
    ]
    encoded_df = encode(make_corpus_df(spark, rows), vocabulary).cache()
    for row in encoded_df.collect():
        assert model.decode(row.token_ids) == (row.text or "")
        assert row.round_trips and row.n_tokens == len(row.token_ids)
        assert row.n_byte_tokens == sum(map(model.is_byte, row.token_ids))
    decoded_df = decode(encoded_df.drop("text"), vocabulary).select("doc_id", "text")
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    encoded_df.unpersist()


def test_decode_handles_null_special_and_invalid_token_ids(spark, vocabulary, model):
    word_id = model.piece_to_id("▁the")
    lead_byte_id = model.piece_to_id("<0xC3>")
    rows = [
        (None, ""),
        ([1, word_id, word_id, 2], "the the"),
        ([word_id, None, -1, 10**9], "the ⁇  ⁇  ⁇ "),
    ]
    rows += [([lead_byte_id], "\ufffd")]
    decoded_df = decode(
        spark.createDataFrame(rows, "token_ids array<int>, expected string"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [
        expected for _, expected in rows
    ]


def test_handles_empty_corpus(spark, vocabulary):
    assert (
        decode(encode(make_corpus_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
