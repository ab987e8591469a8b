"""Queries that run each operator with its production parameters on the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. For operators that
rewrite text, the query reports counts and a SHA-256 of the output so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollcall.llm.corpus import string_or_empty, read_table
from rollcall.llm.credentials import DETECTORS, scan_secrets
from rollcall.llm.decontamination import mark_contamination
from rollcall.llm.html_extraction import extract_main_text, fit_shape_weights
from rollcall.llm.jaccard_join import join_similar
from rollcall.llm.line_dedup import drop_common_lines
from rollcall.llm.spans import total_length
from rollcall.llm.substring_dedup import remove_repeated_windows
from rollcall.llm.suffix_dedup import remove_repeated_bytes
from rollcall.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, is_held_out
from rollcall.llm.unigram import encode, load_vocabulary
from rollcall.llm.vector_search import ApproximationFiles, quantize_embedding


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the labels of the 20% holdout set."""
    documents = _documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, quantized with a scale of 256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(col("embedding"), scale=256).alias("vector")
    )
    return ApproximationFiles.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document as ``kind:start:end``, and count the standalone ones.

    Standalone spans cover the full match, so an assignment starts at its name. Weak matches cover only the value.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_sortable_span(secret: Column) -> Column:
        start = when(secret["weak"], secret["start"]).otherwise(secret["match_start"])
        label = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(
            start, array_position(kinds, secret["kind"]), label.alias("label")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            sort_array(transform(secrets, to_sortable_span))["label"], ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda secret: ~secret["weak"])), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, and summarize the matching items."""
    marked = mark_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 400-byte substrings."""
    return remove_repeated_bytes(_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(string_or_empty("text")).cast("long").alias("n_bytes"),
        total_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 35-word sequences."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        total_length(col("removed_spans")).alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids, and decode them to check that the round trip is lossless."""
    encoded = encode(_documents(spark, data_dir), load_vocabulary(model_path))
    return encoded.select(
        "doc_id", "token_ids", "n_tokens", "n_byte_tokens", "round_trips"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping lines shared by three or more documents from all but one of them."""
    return drop_common_lines(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, and count its matches with word 5-gram Jaccard similarity >= 0.8."""
    return join_similar(_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, ads and other boilerplate."""
    weights = fit_shape_weights(read_table(spark, data_dir, "pages"))
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages", spread_by="page_id"), weights
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")
