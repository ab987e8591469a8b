"""Keyed Parquet tables for streaming merges, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.functions.clock import floor_div
from rollcall.operators.messages import with_batch_id
from rollcall.operators.ordered import latest_per_key
from rollcall.sinks.files import create_empty_df, write_batch_if_absent, write_if_absent
from rollcall.storage import list_child_names

_INITIAL_LOAD_BATCH_ID = -1
_MAX_RANGES = 8


def build_time_range_filter(
    batch_df: DataFrame, start_col: str, end_col: str, period: int
) -> Column:
    """Build a filter that keeps every row whose ``start_col`` to ``end_col`` interval is near the batch.

    Near means within one ``period`` of a ``start_col`` value in the batch. The filter is a few simple ranges,
    so it is pushed down to the scan; an outlier date gets its own range. Only the batch's distinct periods
    are collected to the driver.
    """
    periods = sorted(
        row[0]
        for row in batch_df.select(floor_div(col(start_col), period))
        .distinct()
        .collect()
    )
    split_indices = sorted(
        range(1, len(periods)), key=lambda i: periods[i - 1] - periods[i]
    )[: _MAX_RANGES - 1]
    predicate = lit(False)
    for start, stop in pairwise(sorted({0, *split_indices, len(periods)})):
        predicate |= (col(end_col) >= (periods[start] - 1) * period) & (
            col(start_col) < (periods[stop - 1] + 2) * period
        )
    return predicate


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, using ``combine`` as the merge function.

    ``combine`` reduces any rows of ``schema`` to one per key. It must give the same result however
    the rows are split into partial aggregates, as a sum or a latest-row selection does.

    A merge writes only the keys in the batch, and reads combine them with existing rows. Every
    ``fan_in`` folders are compacted into one, so each row is rewritten a logarithmic number of times
    and a read opens a logarithmic number of folders. Compacted files are sorted by ``sort_by``, so
    a read that filters on that column can skip older data.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    sort_by: str | None = None
    fan_in: int = 8

    def load_once(self, df: DataFrame) -> None:
        """Write the initial load, one row per key, before the first batch. Later calls are no-ops."""
        write_if_absent(
            df, self._folder(_INITIAL_LOAD_BATCH_ID, _INITIAL_LOAD_BATCH_ID)
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update existing keys and insert new ones, given one row per key. Idempotent on batch replay."""
        self._compact_before(batch_id)
        write_batch_if_absent(changes_df, self._folder(batch_id, batch_id))

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the rows merged by the given batch."""
        return self._scan([(batch_id, batch_id)])

    def read(
        self,
        before: float = math.inf,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the batches with IDs below ``before``; by default, the current table.

        ``where`` and the keys in ``matching`` filter rows before they are combined, so ``where``
        must not keep a stale row for a key while dropping the row that replaced it.
        """
        return self._combined(self._spans(before), where, matching)

    def superseded(self) -> list[str]:
        """List the folders that reads no longer use, for a retention job to delete."""
        active_ranges = self._spans(math.inf)
        return [
            self._folder(*bounds)
            for bounds in self._all_spans()
            if bounds not in active_ranges
        ]

    def _compact_before(self, batch_id: int) -> None:
        """Compact earlier batches when due. They are final, since a stream only replays its last batch."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        first_id = batch_id - num_batches
        last_id = batch_id - 1
        if num_batches > 1:
            batch_ranges = [
                bounds for bounds in self._spans(batch_id) if bounds[0] >= first_id
            ]
            df = self._combined(batch_ranges)
            write_if_absent(
                df.sortWithinPartitions(self.sort_by) if self.sort_by else df,
                self._folder(first_id, last_id),
            )

    def _combined(
        self,
        batch_ranges: list[tuple[int, int]],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        if not batch_ranges:
            return create_empty_df(self.spark, self.schema).limit(0)
        df = self._scan(batch_ranges)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        return self.combine(df) if len(batch_ranges) > 1 else df

    def _scan(self, batch_ranges: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self._folder(*bounds) for bounds in batch_ranges)
        )

    def _spans(self, before: float) -> list[tuple[int, int]]:
        """Return the fewest stored batch ranges that cover each batch below ``before`` exactly once."""
        selected: list[tuple[int, int]] = []
        for first_id, last_id in self._all_spans():
            if last_id < before and (not selected or first_id > selected[-1][1]):
                selected.append((first_id, last_id))
        return selected

    def _all_spans(self) -> list[tuple[int, int]]:
        """Return each folder's first and last batch ID, sorted by first ID and then widest range first."""
        names = list_child_names(self.spark, self.path)
        matches = (re.fullmatch(r"batches_(-?\d+)_to_(-?\d+)", name) for name in names)
        batch_ranges = [(int(match[1]), int(match[2])) for match in matches if match]
        return sorted(batch_ranges, key=lambda bounds: (bounds[0], -bounds[1]))

    def _folder(self, first_id: int, last_id: int) -> str:
        return f"{self.path}/batches_{first_id}_to_{last_id}"


class UpsertTable:
    """A keyed table in which each batch's rows replace earlier rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: str | None = None,
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest_per_key(df, keys, col("batch_id"))

        self.table = KeyedTable(
            spark, path, f"{schema}, batch_id bigint", get_latest_records, sort_by
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.merge(with_batch_id(changes_df, batch_id), batch_id)

    def changes_of(self, batch_id: int) -> DataFrame:
        return self.table.changes_of(batch_id).drop("batch_id")

    def read(
        self,
        before: float = math.inf,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        return self.table.read(before, where, matching).drop("batch_id")
