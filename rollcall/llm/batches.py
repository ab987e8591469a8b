"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType


class RowSchema:
    """A Spark ``ddl`` schema with helpers that build matching Arrow batches and tables from tuples."""

    def __init__(self, ddl: str):
        self.ddl = ddl
        self._schema = to_arrow_schema(DataType.fromDDL(ddl))

    def batch(self, rows: Iterable[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            _to_arrow_array(rows, pa.struct(self._schema))
        )

    def table(self, rows: Iterable[tuple]) -> pa.Table:
        return pa.Table.from_batches([self.batch(rows)])


def iter_rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Lazily yield each row as a tuple of Python values."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def make_elementwise_udf(func: Callable, ddl: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value in a column."""
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply(values: pa.Array) -> pa.Array:
        return _to_arrow_array((func(value.as_py()) for value in values), result_type)

    return arrow_udf(apply, ddl)


def _to_arrow_array(results: Iterable, result_type: pa.DataType) -> pa.Array:
    array = pa.array(list(results), result_type)
    # Release unused Arrow buffers so idle workers don't hold memory that later stages need.
    pa.default_memory_pool().release_unused()
    return array


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Iterate over runs of equal values as ``(value, start, end)`` tuples."""
    starts = find_run_starts(values)
    return zip(
        values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)]
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array at the given start offsets."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def join_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's concatenated bytes and start offsets. Inverse of `split_bytes`."""
    sizes = pc.binary_length(column).to_numpy()
    return (
        np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8),
        np.cumsum(sizes) - sizes,
    )
