"""Test helpers for building small datasets and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from rollcall.duckdb_sql import with_shared_views
from rollcall.schema import COUNT_KEY, DETAIL_COLUMNS, LEAF_PATHS

MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
MONDAY_MS = int(MONDAY.timestamp() * 1000)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TOPIC_LIST_TYPE = pa.list_(
    pa.struct({"urlkey": pa.string(), "topic_name": pa.string()})
)
_BATCH_FIELDS = {"batch_id": pa.int64(), "run_id": pa.int64()}
_BATCH_LOG_SCHEMA = pa.schema(
    {"run_id": pa.int64(), "batch_id": pa.int64(), "partition": pa.int32()}
    | {
        "start_offset": pa.int64(),
        "end_offset": pa.int64(),
        "committed_at": _TIMESTAMP_TYPE,
    }
)
TABLE_SCHEMAS = {
    "feed_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "connection_id": pa.int64(),
            "received_at": _TIMESTAMP_TYPE,
            "line_text": pa.string(),
        }
    ),
    "topic_records": pa.schema(
        {
            "key": pa.binary(),
            "value": pa.binary(),
            "topic": pa.string(),
            "partition": pa.int32(),
            "offset": pa.int64(),
            "timestamp": _TIMESTAMP_TYPE,
            "timestampType": pa.int32(),
        }
    ),
    "rsvp_details": pa.schema(
        {name: pa.string() for name in DETAIL_COLUMNS}
        | {"group_topics": _TOPIC_LIST_TYPE}
        | _BATCH_FIELDS
    ),
    "count_log": pa.schema(
        {name: pa.string() for name in COUNT_KEY}
        | {"response_count": pa.int64()}
        | _BATCH_FIELDS
    ),
    "raw_archive": pa.schema(
        {
            "partition": pa.int32(),
            "offset": pa.int64(),
            "timestamp": _TIMESTAMP_TYPE,
            "message": pa.string(),
        }
    ),
    "detail_batch_log": _BATCH_LOG_SCHEMA,
    "count_batch_log": _BATCH_LOG_SCHEMA,
    "rejected_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "received_at": _TIMESTAMP_TYPE,
            "line_text": pa.string(),
        }
    ),
}


def nest_leaves(**leaves) -> dict:
    """Build a nested message dict, placing each leaf field under its parent from ``LEAF_PATHS``."""
    nested: dict = {}
    for leaf, value in leaves.items():
        parent = LEAF_PATHS[leaf].rpartition(".")[0]
        (nested.setdefault(parent, {}) if parent else nested)[leaf] = value
    return nested


def make_message(**leaves) -> str:
    return json.dumps(nest_leaves(**leaves))


def make_topic_records(
    values: Iterable[str | bytes | None], first_offset: int = 0, **overrides
) -> list[dict]:
    """Build topic records at consecutive offsets, one second apart. ``overrides`` replaces default field values."""
    return [
        {
            "value": value.encode() if isinstance(value, str) else value,
            "topic": "rsvps",
            "partition": 0,
            "offset": offset,
            "timestamp": MONDAY + timedelta(seconds=offset % 86400),
            "timestampType": 0,
            **overrides,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def make_feed_lines(texts: Iterable[str], first_id: int = 0) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "connection_id": 1,
            "received_at": MONDAY + timedelta(seconds=line_id),
            "line_text": text,
        }
        for line_id, text in enumerate(texts, first_id)
    ]


def detail(topics: Iterable[str] | None = None, **leaves) -> dict:
    group_topics = (
        None
        if topics is None
        else [{"urlkey": urlkey, "topic_name": urlkey} for urlkey in topics]
    )
    return {"group_topics": group_topics, "batch_id": 0, "run_id": 1, **leaves}


def make_batch_log_row(
    batch_id: int,
    start: int,
    end: int,
    committed_at: datetime | None = MONDAY,
    **overrides,
) -> dict:
    """Build a batch log row for the given offset range."""
    offsets = {"start_offset": start, "end_offset": end}
    return (
        {
            "run_id": 1,
            "batch_id": batch_id,
            "partition": 0,
            "committed_at": committed_at,
        }
        | offsets
        | overrides
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Any other missing tables are created empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
            pq.write_table(pa.Table.from_pylist(rows.get(name, []), schema), part_file)
    return str(data_dir)


def query_duckdb(data_dir: str, statement: str, complete: bool = False) -> pa.Table:
    """Run a SQL statement against the tables in ``data_dir``, adding the shared views unless ``complete`` is set."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(
            statement if complete else with_shared_views(statement)
        ).to_arrow_table()


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in _to_arrow_table(result).columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                repr(value) if isinstance(value, list | dict) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert rows are equal as multisets, within float tolerance. If ``expected`` is a table, also compare column names and types."""
    actual_table = _to_arrow_table(actual)
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual_table) == _get_column_types(expected)
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-10)
    return found == wanted


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool with the job ``name`` of each selected test that uses the requesting fixture.

    Jobs on small tables spend most of their time in single-threaded query planning, so several can run concurrently.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run, name)
            for name in (item.callspec.params["name"] for item in dependent_tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)
