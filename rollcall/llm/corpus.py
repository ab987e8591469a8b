"""Input contract for the corpus operators, and helpers to join their findings back to the input rows.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- documents are keyed by both id and text, so rows with a null or non-unique id each get the
  result for their own text, and duplicate rows get the same result;
- other columns are never read, but are overwritten if they share a name with a result column;
- an empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from rollcall.sources.tables import repartition_if_small

KEY = ["id", "text_hash"]
KEY_DDL = "id long, text_hash long"
_MISSING_ID = -(2**63)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``. If ``spread_by`` is set, repartition a small table by that column to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_if_small(df, path, [spread_by]) if spread_by else df


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select the `KEY` columns and ``text``, replacing nulls with defaults."""
    return documents.select(*_key_columns(), string_or_empty("text").alias("text"))


def to_doc_id(id_column: str) -> Column:
    """Convert a `KEY` id back to a ``doc_id``, mapping the missing-id sentinel to null."""
    return nullif(col(id_column), lit(_MISSING_ID))


def join_findings(
    documents: DataFrame, findings: DataFrame, /, **result_columns: Column
) -> DataFrame:
    """Left join ``findings`` to ``documents`` and return every document row with ``result_columns`` added.

    ``findings`` must have at most one row per `KEY`. The result expressions may reference ``text`` and
    the columns of ``findings``, which are null for unmatched documents.
    """
    aliases = {f"_{i}": name for i, name in enumerate(documents.columns)}
    text_alias = next(
        alias for alias, name in aliases.items() if name.lower() == "text"
    )
    keyed_documents = documents.select("*", *_key_columns()).toDF(*aliases, *KEY)
    passthrough = {
        alias: name
        for alias, name in aliases.items()
        if name.lower() not in result_columns
    }
    joined = keyed_documents.join(findings, KEY, "left").withColumn(
        "text", string_or_empty(text_alias)
    )
    # Restore the original names last, so result expressions cannot confuse input columns with findings columns.
    return joined.select(*passthrough, *result_columns.values()).toDF(
        *passthrough.values(), *result_columns
    )


def alias_passthrough_columns(documents: DataFrame) -> DataFrame:
    """Alias the columns that no operator reads, so result columns of the same name cannot overwrite them."""
    input_columns = ("doc_id", "text", "n_chars")
    return documents.toDF(
        *(
            name if name in input_columns else f"_extra{i}"
            for i, name in enumerate(documents.columns)
        )
    )


def restore_names(result: DataFrame, documents: DataFrame) -> DataFrame:
    """Undo `alias_passthrough_columns` on an operator's result and drop the columns the operator added."""
    return result.select(alias_passthrough_columns(documents).columns).toDF(
        *documents.columns
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(octet_length(string_or_empty("text")))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, key: str, target_rows: int) -> DataFrame:
    """Sample about ``target_rows`` rows, or all rows if there are fewer. Deterministic across runs and retries."""
    hash_fraction = shiftrightunsigned(xxhash64(key), 11) / 2**53
    return df.filter(hash_fraction * df.count() < target_rows)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each element of an array."""
    return transform(array(value), func)[0]


def _key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_MISSING_ID)).alias("id"),
        xxhash64(string_or_empty("text")).alias("text_hash"),
    ]
