"""The raw feed: one JSON value per line, mixed with any non-JSON lines received over the connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.functions.json_text import is_json
from rollcall.sources.tables import stream_files


def read_text_feed(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read text files as feed lines, with null IDs and the file modification time as ``received_at``."""
    lines_df = (
        stream_files(spark, path, "value string", "text")
        if streaming
        else spark.read.text(path)
    )
    null_id = lit(None).cast("bigint")
    return lines_df.select(
        null_id.alias("line_id"),
        null_id.alias("connection_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line_text"),
    )


def validate_json_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``valid`` column that is true if the line is exactly one JSON value, regardless of its schema."""
    return lines_df.withColumn("valid", is_json(col("line_text")))
