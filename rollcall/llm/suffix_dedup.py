"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

A window is a substring of the minimum match length. Each window is anchored at its minimiser, which depends only
on its content, so equal windows have the same anchor. Sorting just the anchored suffixes is therefore enough to
group all duplicates. Adjacent windows usually share an anchor and are shuffled as one bundle, made up of the suffix
(from the anchor to the end of the last window) and the left context (from the first window to the anchor).

1. Sample a bounded number of bundles to choose range partition boundaries over the suffix order.
2. Sort the suffixes in each task and shuffle a front-coded run to every range partition.
3. Merge each partition's runs with an LCP loser tree to get its slice of the suffix and LCP arrays.
4. Match two bundles if their suffixes' common prefix plus their left contexts' common suffix covers a window.

Matching compares the raw bytes, so the result is exact; sampling only affects load balancing.
"""

from __future__ import annotations

import math
import random
import struct
import zlib
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, octet_length, substring, transform

from rollcall.llm.batches import RowSchema, iter_rows, iter_runs, mix64
from rollcall.llm.corpus import (
    KEY,
    KEY_DDL,
    evaluate_once,
    select_keyed_text,
    get_shuffle_partitions,
    total_text_bytes,
    join_findings,
)
from rollcall.llm.spans import complement, merge_spans, spans_or_empty
from rollcall.llm.string_runs import (
    Entry,
    common_prefix,
    front_code,
    merge_runs,
    decode_run,
)

MAX_SAMPLE = 100_000
_SAMPLES_PER_RANGE = 64
_GRAM_BYTES = 8
_WINDOW_BATCH_SIZE = 2**16
_ENTRY_OVERHEAD_BYTES = 250
# Struct formats for (document key, anchor position) and (document key, span start, span end).
_PLACE, _SPAN = "<qqi", "<qqii"
_PLACE_BYTES = struct.calcsize(_PLACE)
_SPAN_BYTES = struct.calcsize(_SPAN)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, task_bytes: int = 48 * 2**20
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the remaining UTF-8 bytes, which may be cut mid-character.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs at another position, in
    the same or another document. All occurrences are removed. ``task_bytes`` is the approximate amount of data
    a task sorts or merges at once.

    Null text is treated as empty. Duplicate rows count as repeats, so both lose their text if it is long
    enough. See `rollcall.llm.corpus` for other edge cases.
    """

    def remove_spans(data: Column) -> Column:
        kept_spans = complement(spans_or_empty("spans"), octet_length(data))
        slices = transform(
            kept_spans,
            lambda span: substring(
                data, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return array_join(slices.cast("array<string>"), "").cast("binary")

    return join_findings(
        documents,
        find_repeated_spans(documents, min_bytes, task_bytes),
        removed_spans=spans_or_empty("spans"),
        kept_bytes=evaluate_once(col("text").cast("binary"), remove_spans),
    )


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, task_bytes: int = 48 * 2**20
) -> DataFrame:
    """Return the maximal duplicated byte ``spans`` for each document that has any."""
    if min_bytes < _GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_GRAM_BYTES}")
    bundler = WindowBundler(min_bytes)
    texts = select_keyed_text(documents).withColumn("text", col("text").cast("binary"))
    layout = plan_layout(texts, bundler, task_bytes)
    run_schema = RowSchema("part int, run binary, settled binary")
    span_schema = RowSchema(f"{KEY_DDL}, start int, end int")

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bundles = _iter_bundles(iter_rows(batches), bundler, layout)
        while rows := _build_next_runs(bundles, layout, task_bytes):
            yield run_schema.batch(rows)

    def merge_partition(partition: pa.Table) -> pa.Table:
        suffixes = merge_runs(
            [decode_run(run.as_py()) for run in partition["run"].drop_null()]
        )
        resolved_spans = struct.iter_unpack(
            _SPAN, b"".join(partition["settled"].drop_null().to_pylist())
        )
        return span_schema.table([*resolved_spans, *_find_repeats(suffixes, bundler)])

    # Sort so a retried task produces identical runs: some reducers may already have read its first attempt.
    runs = (
        texts.sortWithinPartitions(*KEY)
        .mapInArrow(build_sorted_runs, run_schema.ddl)
        .repartitionById(layout.n_parts, "part")
    )
    return merge_spans(
        runs.groupBy("part").applyInArrow(merge_partition, span_schema.ddl)
    )


class WindowBundle(NamedTuple):
    """The ``text`` of consecutive windows that start at ``anchor`` or fewer than ``width`` bytes before it."""

    text: bytes
    anchor: int
    width: int


class WindowBundler:
    """Groups sliding windows of ``length`` bytes into bundles by minimiser."""

    def __init__(self, length: int):
        self.length = length
        self.shortest_core = max(_GRAM_BYTES, length // 5)
        self.width = length - self.shortest_core + 1

    def bundles(self, data: bytes) -> Iterator[tuple[int, WindowBundle]]:
        """Yield (start offset, bundle) pairs that cover each window of ``data`` exactly once."""
        n_windows = len(data) - self.length + 1
        for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
            n_grams = min(_WINDOW_BATCH_SIZE, n_windows - base) + self.width - 1
            grams = np.ndarray(n_grams, "<u8", data, offset=base, strides=1)
            minimisers = mix64(grams) << 32 | np.arange(n_grams, dtype=np.uint64)
            covered = 1
            while covered < self.width:
                step = min(covered, self.width - covered)
                minimisers = np.minimum(minimisers[:-step], minimisers[step:])
                covered = covered + step
            for anchor, start, end in iter_runs(minimisers.astype(np.uint32)):
                text = data[base + start : base + end - 1 + self.length]
                yield base + start, WindowBundle(text, anchor - start, self.width)

    def core(self, bundle: WindowBundle) -> bytes:
        """Return the partition key: the leading suffix bytes that any bundle with an equal window must share."""
        return bundle.text[
            bundle.anchor : bundle.anchor + self.length - bundle.width + 1
        ]

    def halves(self, bundle: WindowBundle) -> Iterator[tuple[int, WindowBundle]]:
        """Split a bundle into narrower ones with longer partition keys, yielding (text offset, bundle) pairs."""
        text, anchor, width = bundle
        half_width = width // 2
        split_at = max(anchor - half_width + 1, 0)
        if split_at > 0:
            yield 0, WindowBundle(
                text[: split_at - 1 + self.length],
                anchor - half_width,
                width - half_width,
            )
        if split_at + self.length <= len(text):
            yield split_at, WindowBundle(text[split_at:], anchor - split_at, half_width)


@dataclass(frozen=True)
class PartitionLayout:
    """Assigns suffixes to merge partitions.

    Bundles with the same partition key (`WindowBundler.core`) must be co-located. A passage that appears in many
    documents with different surrounding text would cause skew, so bundles with a hot key (``crowded``) are split
    until they either fall inside the passage, where they are identical and get deduplicated, or have a key that
    extends beyond it. If the corpus needs more ranges than the sample can resolve, each range is further
    hash-partitioned into ``shares`` buckets.
    """

    splitters: list[bytes]
    crowded: frozenset[bytes]
    shares: int

    @property
    def n_parts(self) -> int:
        return (len(self.splitters) + 1) * self.shares

    def part(self, partition_key: bytes) -> int:
        return (
            bisect(self.splitters, partition_key) * self.shares
            + zlib.crc32(partition_key) % self.shares
        )


def plan_layout(
    texts: DataFrame, bundler: WindowBundler, task_bytes: int
) -> PartitionLayout:
    """Choose range boundaries and detect hot keys from a sample of at most `MAX_SAMPLE` bundles."""
    n_bundles = 1 + 2 * total_text_bytes(texts) // (bundler.width + 1)
    bundle_bytes = bundler.length + bundler.width // 2
    n_partitions = max(
        get_shuffle_partitions(texts), math.ceil(n_bundles * bundle_bytes / task_bytes)
    )
    n_ranges = min(n_partitions, MAX_SAMPLE // (2 * _SAMPLES_PER_RANGE))
    sample_fraction = n_ranges * _SAMPLES_PER_RANGE / n_bundles
    sample_schema = RowSchema("lot double, text binary, anchor int, width int")

    def sample_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = random.Random(TaskContext.get().partitionId())
        for batch in batches:
            bundles = (
                bundle
                for (data,) in iter_rows([batch])
                for _, bundle in bundler.bundles(data)
            )
            sampled = {
                bundle: sort_key
                for bundle in bundles
                if (sort_key := rng.random()) < sample_fraction
            }
            yield sample_schema.batch(
                (sort_key, *bundle) for bundle, sort_key in sampled.items()
            )

    rows = (
        texts.select("text")
        .mapInArrow(sample_bundles, sample_schema.ddl)
        .orderBy("lot")
        .take(MAX_SAMPLE)
    )
    sample = {WindowBundle(bytes(row.text), row.anchor, row.width) for row in rows}
    partition_keys, hot_keys = [], set()
    while sample:
        key_counts = Counter(map(bundler.core, sample))
        hot_keys |= {
            key for key, count in key_counts.items() if count > _SAMPLES_PER_RANGE // 2
        }
        partition_keys += (key for key in key_counts.elements() if key not in hot_keys)
        sample = {
            half
            for bundle in sample
            if bundler.core(bundle) in hot_keys
            for _, half in bundler.halves(bundle)
        }
    step = max(1, len(partition_keys) // n_ranges)
    return PartitionLayout(
        sorted(partition_keys)[step::step],
        frozenset(hot_keys),
        math.ceil(n_partitions / n_ranges),
    )


def _iter_bundles(
    texts: Iterable[tuple], bundler: WindowBundler, layout: PartitionLayout
) -> Iterator[tuple]:
    """Yield (document key, start offset, bundle, partition key) tuples, splitting bundles with hot keys."""
    for *doc_key, data in texts:
        for start_and_bundle in bundler.bundles(data):
            pending = [start_and_bundle]
            while pending:
                start, bundle = pending.pop()
                if (partition_key := bundler.core(bundle)) in layout.crowded:
                    pending += (
                        (start + offset, half)
                        for offset, half in bundler.halves(bundle)
                    )
                else:
                    yield doc_key, start, bundle, partition_key


def _build_next_runs(
    bundles: Iterator[tuple], layout: PartitionLayout, task_bytes: int
) -> list[tuple]:
    """Sort the next ``task_bytes`` of bundles into one front-coded run per partition.

    Identical bundles are complete duplicates, so their spans are resolved map-side and only the first is added to
    the run. Those spans are partitioned by document key, so a heavily duplicated text does not cause skew.
    """
    runs = defaultdict(dict)
    resolved_spans = defaultdict(bytearray)
    emitted_originals = set()
    for doc_key, start, (text, anchor, _), partition_key in bundles:
        run, entry = runs[layout.part(partition_key)], (text[anchor:], text[:anchor])
        loc = struct.pack(_PLACE, *doc_key, start + anchor)
        if entry in run:
            original = (run[entry], anchor, len(text))
            for *span_doc_key, pos in struct.iter_unpack(
                _PLACE, loc if original in emitted_originals else loc + run[entry]
            ):
                span = struct.pack(
                    _SPAN, *span_doc_key, pos - anchor, pos - anchor + len(text)
                )
                resolved_spans[hash(tuple(span_doc_key)) % layout.n_parts] += span
            task_bytes -= (
                _SPAN_BYTES if original in emitted_originals else _ENTRY_OVERHEAD_BYTES
            )
            emitted_originals.add(original)
        else:
            run[entry] = loc
            task_bytes -= len(text) + _ENTRY_OVERHEAD_BYTES
        if task_bytes <= 0:
            break
    rows = [(part, None, bytes(spans)) for part, spans in resolved_spans.items()]
    for part, run in runs.items():
        rows.append(
            (
                part,
                front_code(
                    (suffix, loc + context)
                    for (suffix, context), loc in sorted(run.items())
                ),
                None,
            )
        )
    return rows


def _find_repeats(suffixes: Iterator[Entry], bundler: WindowBundler) -> Iterator[tuple]:
    """Yield duplicate spans from sorted suffixes. Only neighbours that share a full partition key can match."""
    group: list[Entry] = []
    for entry in suffixes:
        if entry[0] < bundler.shortest_core:
            if len(group) > 1:
                yield from _find_repeats_in_group(group, bundler.length)
            group = []
        group.append(entry)
    yield from _find_repeats_in_group(group, bundler.length)


def _find_repeats_in_group(group: list[Entry], min_bytes: int) -> Iterator[tuple]:
    """Yield the span around each suffix's anchor that is covered by matches of at least ``min_bytes`` bytes.

    Suffix array intervals are merged in descending LCP order and kept sorted by reversed left context. A suffix's
    best match at that LCP is then adjacent to it, so no other pairs need comparing. Small-to-large merging
    moves each suffix O(log n) times.
    """
    intervals = [
        [(payload[_PLACE_BYTES:][::-1], idx)]
        for idx, (_, _, payload) in enumerate(group)
    ]
    other_end = list(range(len(group)))
    left_lens = [0] * len(group)
    right_lens = [0] * len(group)
    for boundary in sorted(range(1, len(group)), key=lambda idx: -group[idx][0]):
        lcp = group[boundary][0]
        first = other_end[boundary - 1]
        last = other_end[boundary]
        smaller, larger = sorted((intervals[first], intervals[boundary]), key=len)
        for context, idx in smaller:
            insert_at = bisect(larger, (context, idx))
            for neighbour_context, neighbour_idx in larger[
                max(insert_at - 1, 0) : insert_at + 1
            ]:
                if (
                    left_len := common_prefix(context, neighbour_context)
                ) + lcp >= min_bytes:
                    for i in (idx, neighbour_idx):
                        left_lens[i], right_lens[i] = max(left_lens[i], left_len), max(
                            right_lens[i], lcp
                        )
            larger.insert(insert_at, (context, idx))
        intervals[boundary], intervals[first] = [], larger
        other_end[first], other_end[last] = last, first

    for (_, _, payload), left_len, right_len in zip(group, left_lens, right_lens):
        if right_len:
            *doc_key, anchor = struct.unpack_from(_PLACE, payload)
            yield *doc_key, anchor - left_len, anchor + right_len
