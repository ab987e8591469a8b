"""Detect benchmark contamination by searching a positional index of the documents for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    unhex,
)

from rollcall.llm.corpus import KEY, evaluate_once, join_findings
from rollcall.llm.inverted_index import PositionalIndex, extract_terms
from rollcall.llm.spans import merge_spans, spans_or_empty, total_length
from rollcall.storage import materialize_with_stats


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each sliding window of ``window_words`` words is a search
    phrase, and shorter items are used whole; ``slop`` is the number of inserted words allowed. Words inside a
    match count as hits, and a document is contaminated if hits make up at least ``min_percent`` of its words.
    Pass a prebuilt ``index`` of the documents to reuse it across benchmarks.

    Documents and items with null text or no words match nothing. Item ids are deduplicated; an item with a
    null id produces hits but is omitted from ``item_ids``. See `rollcall.llm.corpus` for other edge cases.
    """
    index = index or PositionalIndex.build(documents)
    windows = materialize_with_stats(_build_benchmark_windows(benchmark, window_words))
    matches = materialize_with_stats(
        index.search(windows.select("phrase_id", "terms").distinct(), slop)
    )
    matched_items = (
        matches.join(windows.select("phrase_id", "item_id"), "phrase_id")
        .groupBy(*KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = total_length(spans_or_empty("spans"))
    return join_findings(
        documents,
        index.lengths()
        .join(merge_spans(matches), KEY, "left")
        .join(matched_items, KEY, "left"),
        n_words=col("n_words"),
        hit_spans=spans_or_empty("spans"),
        n_hit=n_hit,
        item_ids=spans_or_empty("item_ids"),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``terms`` of each item's windows. Identical windows share a ``phrase_id`` and are searched once."""

    def build_windows(terms):
        starts = sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, window_words))

    terms = extract_terms(col("text").cast("string"))
    return (
        benchmark.select(
            "item_id", explode(evaluate_once(terms, build_windows)).alias("terms")
        )
        .filter(size("terms") > 0)
        .distinct()
        .withColumn(
            "phrase_id", unhex(substring(sha2(array_join("terms", " "), 256), 1, 32))
        )
    )
