"""Deduplication of repeated word sequences, with a count-min sketch to filter out most windows before exact grouping.

Documents are hash-partitioned into chunks by id and text, which also spreads copies of a text across chunks.

1. Each chunk sketches its windows. The sketches are merged slice by slice, and each chunk receives one bit
   per counter it updated. The sketch grows with the corpus and is never collected in one place.
2. Each chunk computes 128-bit digests of its candidate duplicate windows, and sends each distinct digest to be
   counted exactly. It receives one bit per digest.
3. Each chunk removes the confirmed duplicate windows from its texts.

All three steps reuse a single shuffle of the texts. A chunk sends each distinct window only once, and
`rollcall.llm.tally` handles both exchanges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rollcall.llm.batches import (
    RowSchema,
    split_bytes,
    iter_rows,
    join_bytes,
    hash_words,
)
from rollcall.llm.corpus import (
    string_or_empty,
    get_shuffle_partitions,
    total_text_bytes,
)
from rollcall.llm.count_min import CountMinSketch
from rollcall.llm.tally import (
    REQUEST_DDL,
    KeyCounter,
    route_requests,
    resolve_requests,
    responses_to_mask,
    plan_hop_spans,
)

# With words of about six bytes, these give a false positive rate of about 1% for unique windows.
_SKETCH_DEPTH = 2
_COUNTERS_PER_BYTE = 1.25
_DIGEST = np.dtype([("value", "S16"), ("repeated", bool)])
_ESTIMATED, _CONFIRMED = 1, 2


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 35,
    chunk_bytes: int = 4 * 2**20,
    fan_out: int = 2**14,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``removed_spans`` (word offsets) and ``kept_text`` for every row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it falls in a
    window of ``window_words`` words that also occurs elsewhere, in the same document or another; no copy is kept.
    The remaining words are joined by single spaces. A task holds about ``chunk_bytes`` of text at a time, or one
    whole text if that is longer, and sends at most ``fan_out`` messages per chunk. Neither affects the result.

    A null text has no words. Every row is a separate document, even if its id is null or not unique, so a
    repeated row counts as a duplicate. Other columns are ignored, and an empty corpus returns no rows.
    """
    n_bytes = total_text_bytes(documents)
    n_chunks = max(get_shuffle_partitions(documents), math.ceil(n_bytes / chunk_bytes))
    width = 1 + int(n_bytes * _COUNTERS_PER_BYTE)
    count_min = CountMinSketch(
        _SKETCH_DEPTH, width, math.ceil(_SKETCH_DEPTH * width / n_chunks)
    )
    digest_counter = _DigestCounter(n_chunks)
    hop_spans = plan_hop_spans(n_chunks, fan_out)
    result_schema = RowSchema(
        "doc_id long, n_words long, removed_spans array<struct<start: int, end: int>>, kept_text string"
    )

    def build_sketch_requests(texts: pa.Table) -> pa.Table:
        chunk = _Chunk(texts, window_words)
        return route_requests(
            chunk.number,
            hop_spans[0],
            *count_min.sketch(chunk.window_hashes, hop_spans[0]),
        )

    def build_digest_requests(texts: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _Chunk(texts, window_words)
        is_candidate = count_min.may_repeat(
            chunk.window_hashes, _mask_for_step(responses, _ESTIMATED)
        )
        return route_requests(
            chunk.number,
            hop_spans[0],
            *digest_counter.deal(chunk.digests(is_candidate), hop_spans[0]),
        )

    def remove_duplicates(texts: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _Chunk(texts, window_words)
        repeated = count_min.may_repeat(
            chunk.window_hashes, _mask_for_step(responses, _ESTIMATED)
        )
        _, digest_indices = np.unique(chunk.digests(repeated), return_inverse=True)
        repeated[np.flatnonzero(repeated)] = _mask_for_step(responses, _CONFIRMED)[
            digest_indices
        ]
        return result_schema.table(chunk.without(repeated))

    def group_by_chunk():
        texts = documents.select(
            col("doc_id").cast("long"),
            string_or_empty("text").cast("binary").alias("text"),
        )
        return texts.withColumn(
            "chunk", pmod(xxhash64("doc_id", "text"), lit(n_chunks))
        ).groupBy("chunk")

    estimates = resolve_requests(
        group_by_chunk().applyInArrow(build_sketch_requests, REQUEST_DDL),
        count_min,
        hop_spans,
    ).withColumn("step", lit(_ESTIMATED))
    digest_requests = (
        group_by_chunk()
        .cogroup(estimates.groupBy("sender"))
        .applyInArrow(build_digest_requests, REQUEST_DDL)
    )
    responses = estimates.union(
        resolve_requests(digest_requests, digest_counter, hop_spans).withColumn(
            "step", lit(_CONFIRMED)
        )
    )
    return (
        group_by_chunk()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(remove_duplicates, result_schema.ddl)
    )


class _Chunk:
    """The documents in one chunk. Window masks are concatenated in document order."""

    def __init__(self, texts: pa.Table, window_words: int):
        self.number = texts["chunk"][0].as_py()
        self._size = window_words
        self._documents = []
        hashes, offset = [], 0
        for doc_id, text in iter_rows([texts.select(["doc_id", "text"])]):
            words = text.split()
            prefix_sums = np.cumulative_sum(hash_words(words), include_initial=True)
            hashes.append(prefix_sums[window_words:] - prefix_sums[:-window_words])
            self._documents.append(
                (
                    doc_id,
                    b" ".join(words),
                    len(words),
                    slice(offset, offset + len(hashes[-1])),
                )
            )
            offset += len(hashes[-1])
        # Summing a window's word hashes ignores word order, which can only overestimate a count.
        self.window_hashes = np.concatenate(hashes)

    def digests(self, mask: np.ndarray) -> np.ndarray:
        """Return the text digest of each window selected by ``mask``."""
        digests = bytearray()
        for _, text, _, window_slice in self._documents:
            if len(window_starts := np.flatnonzero(mask[window_slice])):
                word_offsets = _word_starts(text)
                bounds = zip(
                    word_offsets[window_starts].tolist(),
                    (word_offsets[window_starts + self._size] - 1).tolist(),
                )
                digests += b"".join(
                    [xxhash.xxh3_128_digest(text[start:end]) for start, end in bounds]
                )
        return np.frombuffer(digests, _DIGEST["value"])

    def without(self, mask: np.ndarray) -> Iterator[tuple]:
        """Yield each document's result row after removing the windows selected by ``mask``."""
        for doc_id, text, n_words, window_slice in self._documents:
            removed_spans = []
            if len(window_starts := np.flatnonzero(mask[window_slice])):
                runs = np.split(
                    window_starts,
                    np.flatnonzero(np.diff(window_starts) > self._size) + 1,
                )
                removed_spans = [(run[0], run[-1] + self._size) for run in runs]
                kept_byte_ranges = _word_starts(text)[
                    [0, *np.ravel(removed_spans), n_words]
                ].reshape(-1, 2)
                text = b" ".join(
                    text[start : end - 1]
                    for start, end in kept_byte_ranges
                    if start < end
                )
            yield doc_id, n_words, removed_spans, text


def _word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset of each word in a single-spaced text, plus the offset where a next word would start."""
    return np.flatnonzero(np.frombuffer(b" " + text + b" ", np.uint8) == ord(" "))


@dataclass(frozen=True)
class _DigestCounter(KeyCounter):
    """Exact counter for window digests, partitioned across ``n_owners`` by their leading bits."""

    n_owners: int

    def owners(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(">u4")[::4].astype(np.int64) * self.n_owners >> 32

    def pack(
        self, keys: np.ndarray, repeated: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        records = np.rec.fromarrays([keys, repeated], dtype=_DIGEST)
        return split_bytes(
            np.frombuffer(records.tobytes(), np.uint8), starts * _DIGEST.itemsize
        )

    def unpack(
        self, messages: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, starts = join_bytes(messages)
        records = data.view(_DIGEST)
        return (
            records["value"],
            records["repeated"],
            np.diff(starts, append=len(data)) // _DIGEST.itemsize,
        )


def _mask_for_step(responses: pa.Table, step: int) -> np.ndarray:
    """Combine a chunk's responses for one step into a single mask, in request order."""
    return responses_to_mask(responses.filter(pc.equal(responses["step"], step)))
