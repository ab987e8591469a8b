"""Starting and supervising streaming queries."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollcall.session import temporary_settings
from rollcall.storage import list_child_names, is_single_process, resolve_output_folder

logger = logging.getLogger(__name__)

DEFAULT_TRIGGER = "20 seconds"
# Trigger that processes all available data, then stops.
AVAILABLE_NOW = "available-now"

# These jobs never evict state, so store it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.5


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start ``writer`` with a checkpoint. ``trigger`` is an interval or `AVAILABLE_NOW`."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    defaults = dict(STATE_SETTINGS)
    if is_single_process(spark):
        # Spark's default would open 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent on replay."""

    def write_and_log(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        write_batch(batch, batch_id)
        logger.info(
            "Wrote batch %d of %s in %.1f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(write_and_log)
    return start_query(stream.sparkSession, writer, checkpoint, trigger)


def validate_checkpoint(spark: SparkSession, checkpoint: str, *targets) -> None:
    """Reject a new checkpoint if any target already has batches: the new batch 0 would be treated as a replay."""
    if not list_child_names(spark, f"{checkpoint}/offsets") and any(
        target.holds_batches() for target in targets
    ):
        raise ValueError(
            f"the target holds batches that {checkpoint} does not know; use the target's own checkpoint"
        )


def supervise_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


class LiveView(ABC):
    """A materialized view maintained incrementally from a stream of topic records.

    Its tables and checkpoint share one folder; reusing the folder resumes the view.
    Late records are never dropped, so the result does not depend on how records are split into batches.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query over ``records``, resuming from the checkpoint if one exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last micro-batch."""

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Process all available records, then return the result."""
        supervise_queries(self.start(records, AVAILABLE_NOW))
        return self.read()
