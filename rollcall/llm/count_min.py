"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005), too large for a single machine.

The sketch only needs to detect duplicates, so its counters saturate at 2. They are indexed in row-major order
and partitioned into slices. Each data chunk's sketch is sparse, so only its non-zero counters are sent;
the owner of a slice sums that slice across all chunks. There are many small messages, so encoding and
decoding are vectorized over the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollcall.llm.batches import split_bytes, join_bytes, mix64
from rollcall.llm.tally import KeyCounter

# Varints store seven bits per byte, least significant first. The high bit marks a value's first byte.
_VARINT_PAYLOAD_BITS = 7
_FIRST_BYTE_FLAG = 1 << _VARINT_PAYLOAD_BITS


@dataclass(frozen=True)
class CountMinSketch(KeyCounter):
    """Sketch dimensions shared by all chunks: ``depth`` rows of ``width`` counters, partitioned into slices."""

    depth: int
    width: int
    slice_size: int

    def sketch(self, items: np.ndarray, span: int = 1) -> tuple[np.ndarray, pa.Array]:
        """Count 64-bit ``items``. Return the non-empty ranges of ``span`` slices and each range's encoded counters."""
        return self.deal(self._cells(items), span)

    def owners(self, keys: np.ndarray) -> np.ndarray:
        return keys // self.slice_size

    def pack(
        self, keys: np.ndarray, repeated: np.ndarray, first_indices: np.ndarray
    ) -> pa.Array:
        """Delta-encode the counter indices within each message, storing the count in one extra bit."""
        deltas = np.diff(keys, prepend=0)
        deltas[first_indices] = keys[first_indices]
        data, offsets = _encode_varints(deltas << 1 | repeated)
        return split_bytes(data, offsets[first_indices])

    def unpack(
        self, messages: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, message_offsets = join_bytes(messages)
        codes, offsets = _decode_varints(data)
        first_indices = np.searchsorted(offsets, message_offsets)
        n_counters = np.diff(first_indices, append=len(codes))
        prefix_sums = np.cumulative_sum(codes >> 1, include_initial=True)
        return (
            prefix_sums[1:] - np.repeat(prefix_sums[first_indices], n_counters),
            (codes & 1).astype(bool),
            n_counters,
        )

    def merge(
        self, messages: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum one slice across several sketches.

        Return a mask of the counters whose total is at least 2, in input order, and the number of counters per sketch.
        """
        cells, repeated, n_counters = self.unpack(messages)
        cells %= self.slice_size
        totals = np.zeros(self.slice_size, np.uint32)
        np.add.at(totals, cells, 1 + repeated.astype(np.uint32))
        return totals[cells] >= 2, n_counters

    def may_repeat(self, items: np.ndarray, is_saturated: np.ndarray) -> np.ndarray:
        """Return a mask of the sketched ``items`` whose minimum counter is 2, given the `merge` results in order.

        Hash collisions can only increase a counter, so there are no false negatives.
        """
        _, counter_indices = np.unique(self._cells(items), return_inverse=True)
        return is_saturated[counter_indices].reshape(self.depth, len(items)).all(axis=0)

    def _cells(self, items: np.ndarray) -> np.ndarray:
        rows = [
            mix64(items + np.uint64(row)) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(rows).view(np.int64)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative ``values`` as varints. Return the bytes and each value's byte offset."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(
        _VARINT_PAYLOAD_BITS,
        int(values.max(initial=0)).bit_length(),
        _VARINT_PAYLOAD_BITS,
    ):
        sizes += values >= 1 << shift
    offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    data = np.zeros(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    data[offsets] = values % _FIRST_BYTE_FLAG | _FIRST_BYTE_FLAG
    for byte_index in range(1, int(sizes.max(initial=0))):
        has_byte = sizes > byte_index
        data[offsets[has_byte] + byte_index] = (
            values[has_byte] >> _VARINT_PAYLOAD_BITS * byte_index
        ) % _FIRST_BYTE_FLAG
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints`. Return the values and their byte offsets."""
    offsets = np.flatnonzero(data >= _FIRST_BYTE_FLAG)
    sizes = np.diff(offsets, append=len(data))
    values = (data[offsets] - _FIRST_BYTE_FLAG).astype(np.int64)
    for byte_index in range(1, int(sizes.max(initial=0))):
        has_byte = sizes > byte_index
        values[has_byte] |= (
            data[offsets[has_byte] + byte_index].astype(np.int64)
            << _VARINT_PAYLOAD_BITS * byte_index
        )
    return values, offsets
