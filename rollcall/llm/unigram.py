"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the sequence of pieces with the highest total log score. A double-array trie finds the
pieces that start at each character, and Viterbi selects the best path through them. Out-of-vocabulary characters
fall back to byte pieces. The ``sentencepiece`` package is only used to read the model file.

Scores are read from the file unchanged. A BPE model's scores are its negated merge ranks, so the resulting ids
decode correctly but differ from those BPE merging would produce. Text is not normalised, and a literal
"▁" is encoded as bytes rather than as the space marker, so with byte fallback every text round-trips exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from rollcall.llm.batches import iter_runs
from rollcall.llm.corpus import string_or_empty
from rollcall.llm.double_array import DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_BYTE_FALLBACK = -1
_TEXT_BYTES_AT_ONCE = 2**21
_WORD_BYTES_AT_ONCE = 2**17
_TOKENS_AT_ONCE = 2**20


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Each row is encoded independently, without truncation or BOS/EOS tokens. Null or empty text produces no tokens.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_slices(
                batch.cast(pa.large_binary()), _TEXT_BYTES_AT_ONCE
            ):
                tokens = vocabulary.encode(texts)
                byte_cumsum = np.cumulative_sum(
                    vocabulary.is_byte[tokens.values.to_numpy()], include_initial=True
                )
                n_byte_tokens = np.diff(byte_cumsum[tokens.offsets.to_numpy()])
                columns = [
                    tokens.cast(pa.list_(pa.int32())),
                    n_byte_tokens,
                    pc.equal(vocabulary.decode(tokens), texts),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["ids", "n_bytes", "round_trips"]
                )

    encode_udf = arrow_udf(
        encode_batches, "ids array<int>, n_bytes long, round_trips boolean"
    )
    return documents.withColumn(
        "token_ids", encode_udf(string_or_empty("text").cast("binary"))
    ).withColumns(
        {
            "token_ids": col("token_ids.ids"),
            "n_tokens": F.size("token_ids.ids").cast("long"),
            "n_byte_tokens": col("token_ids.n_bytes"),
            "round_trips": col("token_ids.round_trips"),
        }
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null list decodes to an empty string. Control tokens are skipped, null or invalid ids map to the unknown
    piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for tokens in _iter_slices(
                batch.cast(pa.large_list(pa.int64())), _TOKENS_AT_ONCE
            ):
                texts = vocabulary.decode(tokens).to_pylist()
                yield pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )

    tokens = coalesce(col("token_ids").cast("array<long>"), array())
    return encoded.withColumn("text", arrow_udf(decode_batches, "string")(tokens))


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model from a local file, by default `DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    surfaces, pieces, byte_ids = [], {}, {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece.removeprefix("<0x").removesuffix(">")))
            byte_ids[surfaces[-1]] = piece_id
        elif model.is_unknown(piece_id):
            surfaces.append(_UNKNOWN_SURFACE.encode())
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
            pieces[surfaces[-1]] = piece_id
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(surfaces))])
    return Vocabulary(
        trie=DoubleArrayTrie.build(pieces),
        scores=scores,
        surfaces=pa.array(surfaces, pa.large_binary()),
        byte_ids=np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        ),
        unknown_id=model.unk_id(),
        leading_space=model.normalize("a").startswith(_SPACE_MARKER),
        pieces_span_words=any(b" " in piece.lstrip(b" ") for piece in pieces),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Model pieces as UTF-8, with space markers replaced by spaces. ``byte_ids`` is empty without byte fallback."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    leading_space: bool
    pieces_span_words: bool

    @property
    def is_byte(self) -> np.ndarray:
        return np.isin(np.arange(len(self.scores)), self.byte_ids)

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Encode each text as token ids. If no piece spans two words, each distinct word is segmented only once."""
        if self.leading_space:
            texts = pa.array(
                [text and b" " + text for text in texts.to_pylist()], pa.large_binary()
            )
        offsets, data = _to_buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _from_buffers(word_offsets, data).dictionary_encode()
        segmented = [
            self._viterbi(batch)
            for batch in _iter_slices(words.dictionary, _WORD_BYTES_AT_ONCE)
        ]
        word_tokens = (
            pa.chunked_array(segmented, pa.large_list(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        first_word_indices = np.searchsorted(word_offsets, offsets)
        return pa.LargeListArray.from_arrays(
            word_tokens.offsets.take(first_word_indices), word_tokens.values
        )

    def decode(self, tokens: pa.LargeListArray) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        ids = tokens.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        offsets, data = _to_buffers(self.surfaces.take(ids))
        token_offsets = tokens.offsets.to_numpy()
        texts = _from_buffers(offsets[token_offsets - token_offsets[0]], data)
        if self.leading_space:
            return pa.array(
                [text.removeprefix(b" ") for text in texts.to_pylist()],
                pa.large_binary(),
            )
        return texts

    def _viterbi(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Find the best segmentation of each word, vectorised across words. Ties prefer the longer final piece."""
        offsets, data = _to_buffers(words)
        start, end, piece, score = self._lattice(offsets, data)
        depth = start - np.repeat(offsets[:-1], np.diff(offsets))[start]
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        best_score = np.full(len(data) + 1, -np.inf)
        backpointer = np.zeros(len(data) + 1, int)
        for current_depth, run_start, run_end in iter_runs(depth[depth_order]):
            edges = depth_order[run_start:run_end]
            path_score = score[edges] + (
                best_score[start[edges]] if current_depth else 0.0
            )
            improved = path_score > best_score[end[edges]]
            best_score[end[edges[improved]]], backpointer[end[edges[improved]]] = (
                path_score[improved],
                edges[improved],
            )

        on_path = np.zeros(len(data) + 1, bool)
        ends = offsets[1:]
        while len(ends):
            on_path[ends] = True
            edges = backpointer[ends]
            ends = start[edges[depth[edges] > 0]]
        path = backpointer[on_path]

        token_at = np.repeat(piece[path], end[path] - start[path]).astype(np.int32)
        emit_mask = token_at == _BYTE_FALLBACK
        token_at[emit_mask] = self.byte_ids[data[emit_mask]]
        emit_mask[start[path]] = True
        token_cumsum = np.cumulative_sum(emit_mask, include_initial=True)
        return pa.LargeListArray.from_arrays(token_cumsum[offsets], token_at[emit_mask])

    def _lattice(self, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
        """Return start, end, id and score arrays for all matching pieces and out-of-vocabulary characters."""
        is_char_start = data & 0xC0 != 0x80
        is_char_start[offsets[:-1]] = True
        char_starts = np.flatnonzero(is_char_start)
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        start, end, piece = self.trie.prefix_matches(
            data, char_starts, word_end[char_starts]
        )
        unknown_end = np.zeros(len(data), int)
        unknown_end[char_starts] = np.append(char_starts[1:], len(data))
        unknown_end[start[end == unknown_end[start]]] = 0
        unknown = np.flatnonzero(unknown_end)
        fallback_ids = np.full(
            len(unknown), _BYTE_FALLBACK if len(self.byte_ids) else self.unknown_id
        )
        penalty = np.full(len(unknown), self.scores.min() - _UNKNOWN_PENALTY)
        edges = zip(
            (start, end, piece, self.scores[piece]),
            (unknown, unknown_end[unknown], fallback_ids, penalty),
        )
        return [np.concatenate(column) for column in edges]


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _to_buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets, including the final end offset, and the concatenated bytes of ``strings``."""
    offsets = _get_offsets(strings)
    return (
        offsets - offsets[0],
        np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices totalling about ``size`` bytes or list elements each, to bound memory usage."""
    return (
        values[start:end]
        for _, start, end in iter_runs(_get_offsets(values)[:-1] // size)
    )
