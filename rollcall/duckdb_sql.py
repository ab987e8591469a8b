"""DuckDB SQL reference implementations of the jobs, run against the same input tables.

Each job's query lives in ``sql/<job name>.sql`` next to its module. The queries favor obvious correctness
over scalability, and the tests compare job output against them.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def load_shared_views() -> dict[str, str]:
    """Load the shared subqueries, keyed by name and in dependency order."""

    def read_sql(name: str) -> str:
        return (_SHARED_SQL_DIR / f"{name}.sql").read_text()

    return {
        "record_texts": read_sql("record_texts"),
        "checked_lines": read_sql("checked_lines"),
        "record_leaves": read_sql("message_leaves").replace("$texts", "record_texts"),
        "topic_messages": read_sql("topic_messages"),
        "feed_messages": read_sql("message_leaves").replace("$texts", "checked_lines"),
        "standing_answers": read_sql("standing_answers"),
        "final_counts": read_sql("final_counts"),
        "located_details": read_sql("located_details"),
        "topic_sets": read_sql("topic_sets"),
        "audiences": read_sql("audiences"),
        "archived_records": read_sql("archived_records"),
        "archived_texts": read_sql("record_texts").replace(
            "topic_records", "archived_records"
        ),
        "archived_leaves": read_sql("message_leaves").replace(
            "$texts", "archived_texts"
        ),
        "rows_read": read_sql("rows_read"),
        "commits": read_sql("commits"),
    }


def with_shared_views(statement: str) -> str:
    """Return the statement with the shared views it depends on prepended as CTEs."""
    ctes: list[str] = []
    for name, view_sql in reversed(load_shared_views().items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{view_sql})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's full reference query, or ``None`` if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_views(sql_path.read_text()) if sql_path.exists() else None
