"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory containing ``labels``
and ``benchmark``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rollcall.llm.corpus import read_table, restore_names, alias_passthrough_columns
from rollcall.llm.decontamination import mark_contamination
from rollcall.llm.jaccard_join import join_similar
from rollcall.llm.line_dedup import drop_common_lines
from rollcall.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, is_held_out
from rollcall.llm.unigram import encode, load_vocabulary
from rollcall.storage import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop the documents it classifies as toxic."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        model.score(alias_passthrough_columns(docs))
        .filter(col("score") < TOXICITY_THRESHOLD)
        .transform(restore_names, docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from all but one document and recompute ``n_chars`` for modified documents."""
    has_dropped_lines = col("n_dropped") > 0
    columns = {"text": when(has_dropped_lines, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = when(has_dropped_lines, length("kept_text")).otherwise(
            col("n_chars")
        )
    return (
        drop_common_lines(alias_passthrough_columns(docs))
        .withColumns(columns)
        .transform(restore_names, docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return (
        join_similar(alias_passthrough_columns(docs))
        .filter("is_representative")
        .transform(restore_names, docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    flagged_df = mark_contamination(
        alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).transform(restore_names, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, then decode it to check that the round trip is lossless."""
    return encode(docs, load_vocabulary()).select(
        "doc_id", "token_ids", "n_tokens", "n_byte_tokens", "round_trips"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes a new ``<stage>.parquet``, which the next stage reads."""
    output_path = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents", spread_by="doc_id")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}.parquet")
        docs = read_table(spark, output_path, name)
    return docs
