"""The main pipeline: writes flattened rows to the detail store and running counts to the count table.

The job entry points accept stores as arguments and default to creating them in the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.topics import topics_as_text
from rollcall.operators.counts import count_responses, final_counts
from rollcall.operators.messages import extract_leaf_fields, with_batch_id
from rollcall.schema import COUNT_KEY, DETAIL_COLUMNS, POSITION_COLUMNS
from rollcall.sinks.documents import DetailStore, FileDetailStore
from rollcall.sinks.relational import CountTable, create_default_count_table
from rollcall.sources import tables
from rollcall.storage import resolve_output_folder
from rollcall.streaming.relay import relay_landed_feed
from rollcall.streaming.runtime import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    validate_checkpoint,
    start_foreach_batch,
    supervise_queries,
)


def start_detail_stream(
    records: DataFrame,
    store: DetailStore,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append one flattened row per record to the store, without filtering or deduplication."""
    rows = extract_leaf_fields(
        records, *DETAIL_COLUMNS, keep=("topic", *POSITION_COLUMNS)
    )
    return _start_append_query(rows, store, checkpoint, trigger)


def start_count_changelog(
    records: DataFrame,
    table: CountTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """After each micro-batch, append the cumulative count of every key that occurred in it."""
    return _start_append_query(count_responses(records), table, checkpoint, trigger)


def _start_append_query(
    rows: DataFrame, target: DetailStore | CountTable, checkpoint: str, trigger: str
) -> StreamingQuery:
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        target.append(with_batch_id(batch, batch_id), batch_id)

    validate_checkpoint(rows.sparkSession, checkpoint, target)
    return start_foreach_batch(rows, append_batch, checkpoint, trigger)


def stream_to_stores(
    records: DataFrame,
    details: DetailStore,
    counts: CountTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Write one stream to both stores until it terminates; raise as soon as either query fails.

    Each store has its own query and checkpoint. The queries recover independently and number their
    batches separately, so ``batch_id`` is not a valid join key between the stores.
    """
    detail_query = start_detail_stream(
        records, details, f"{checkpoint}/details", trigger
    )
    try:
        supervise_queries(
            detail_query,
            start_count_changelog(records, counts, f"{checkpoint}/counts", trigger),
        )
    finally:
        detail_query.stop()


def compare_stores(details: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return the detail row count and the latest logged count for each count key in either store."""
    detail_counts = details.groupBy(*COUNT_KEY).agg(count("*").alias("detail_rows"))
    combined = detail_counts.unionByName(
        final_counts(changelog), allowMissingColumns=True
    )
    return combined.groupBy(*COUNT_KEY).agg(
        *(F.max(name).alias(name) for name in ("detail_rows", "response_count"))
    )


def store_rsvp_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    details: DetailStore | None = None,
) -> DataFrame:
    """Load the detail store from the topic, one flattened document per record, and return its contents."""
    folder = resolve_output_folder(spark, output_dir)
    details = details or FileDetailStore(spark, f"{folder}/details")
    records = tables.topic_records(spark, data_dir, streaming=True)
    supervise_queries(
        start_detail_stream(
            records, details, f"{folder}/checkpoint/details", AVAILABLE_NOW
        )
    )
    return details.read().withColumn("group_topics", topics_as_text())


def log_response_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counts: CountTable | None = None,
) -> DataFrame:
    """Load the count table from the topic and return the latest running count for each key."""
    folder = resolve_output_folder(spark, output_dir)
    counts = counts or create_default_count_table(spark, folder)
    records = tables.topic_records(spark, data_dir, streaming=True)
    supervise_queries(
        start_count_changelog(
            records, counts, f"{folder}/checkpoint/counts", AVAILABLE_NOW
        )
    )
    return final_counts(counts.read())


def run_details_and_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    details: DetailStore | None = None,
    counts: CountTable | None = None,
) -> DataFrame:
    """Load both stores concurrently, as the main pipeline does, and compare their totals."""
    records = tables.topic_records(spark, data_dir, streaming=True)
    return _load_and_compare_stores(
        records, resolve_output_folder(spark, output_dir), details, counts
    )


def feed_to_both_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    details: DetailStore | None = None,
    counts: CountTable | None = None,
) -> DataFrame:
    """Relay the landed feed to a topic, load both stores from it, and compare their totals."""
    folder = resolve_output_folder(spark, output_dir)
    records = relay_landed_feed(spark, data_dir, folder).subscribe(
        f"{folder}/checkpoint", "earliest"
    )
    return _load_and_compare_stores(records, folder, details, counts)


def _load_and_compare_stores(
    records: DataFrame,
    folder: str,
    details: DetailStore | None,
    counts: CountTable | None,
) -> DataFrame:
    details = details or FileDetailStore(records.sparkSession, f"{folder}/details")
    counts = counts or create_default_count_table(records.sparkSession, folder)
    stream_to_stores(records, details, counts, f"{folder}/checkpoint", AVAILABLE_NOW)
    return compare_stores(details.read(), counts.read())
