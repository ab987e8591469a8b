"""Convert between topic records and flat RSVP rows. All transforms support batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import StructType

from rollcall.functions.json_text import parse_json_object
from rollcall.schema import (
    DETAIL_COLUMNS,
    LEAF_PATHS,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    prune_message_schema,
)


def decode_envelope(
    records: DataFrame, keep: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """Select ``value`` decoded as UTF-8, followed by the envelope columns in ``keep``."""
    return records.select(col("value").cast("string"), *keep)


def parse_message(decoded: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Replace the JSON in ``value`` with a parsed ``rsvp`` struct, preserving the row count.

    Field names are case-sensitive and unknown fields are ignored. Numbers become their shortest string, so
    ``40.70`` yields ``40.7`` while ``"40.70"`` is unchanged. Anything but a JSON object yields null leaf fields.
    """
    other_cols = [name for name in decoded.columns if name != "value"]
    return decoded.select(
        parse_json_object(col("value"), schema).alias("rsvp"), *other_cols
    )


def expand_message(parsed: DataFrame) -> DataFrame:
    """Expand the top-level fields of ``rsvp`` into columns, placed before the other columns."""
    return parsed.select("rsvp.*", *(name for name in parsed.columns if name != "rsvp"))


def flatten_rsvp(
    expanded: DataFrame,
    leaf_fields: Sequence[str] = DETAIL_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, then one column per leaf field. Fields of a null parent are null."""
    return expanded.selectExpr(
        *keep, *(f"{LEAF_PATHS[leaf]} AS {leaf}" for leaf in leaf_fields)
    )


def extract_leaf_fields(
    records: DataFrame,
    *leaf_fields: str,
    keep: Sequence[str] = (*POSITION_COLUMNS, "timestamp"),
) -> DataFrame:
    """Decode, parse and flatten records, pruning the schema to the requested ``leaf_fields``."""
    parsed = parse_message(
        decode_envelope(records, keep), prune_message_schema(leaf_fields)
    )
    return flatten_rsvp(expand_message(parsed), leaf_fields, keep)


def encode_message(flattened: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize the leaf columns as nested JSON in ``value``, followed by the ``keep`` columns."""
    fields = [
        (
            struct(*field.dataType.names).alias(field.name)
            if isinstance(field.dataType, StructType)
            else col(field.name)
        )
        for field in prune_message_schema(LEAF_PATHS.keys() & flattened.columns)
    ]
    return flattened.select(to_json(struct(*fields)).alias("value"), *keep)


def with_batch_id(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as the last column."""
    return batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
