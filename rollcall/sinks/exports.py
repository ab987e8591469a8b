"""Export the live stores to the tables that the batch jobs read."""

from __future__ import annotations

from rollcall.sinks.documents import DetailStore
from rollcall.sinks.files import write_if_absent
from rollcall.sinks.relational import CountTable


def export_run(
    detail_store: DetailStore, count_table: CountTable, data_dir: str, run_id: int
) -> None:
    """Export a finished run's stores to ``rsvp_details`` and ``count_log``, skipping existing run partitions."""
    for table, rows in (
        ("rsvp_details", detail_store.read()),
        ("count_log", count_table.read()),
    ):
        write_if_absent(rows, f"{data_dir}/{table}.parquet/run_id={run_id}")
