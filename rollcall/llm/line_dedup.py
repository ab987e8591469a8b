"""Cross-document line deduplication, computed on sorted line hashes and returned as keep bitmaps.

Line hashes are range-partitioned and sorted by document and position, so the first document for each hash
keeps the line and the rest can be streamed. Ranking runs in two stages. The first salts each hash by document
id (the ``stripe`` column) to spread very frequent lines across all tasks. Only the top few documents per salt
reach the second stage, which ranks each hash globally. The text itself is never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from rollcall.functions.values import ascii_lower
from rollcall.llm.corpus import (
    KEY,
    evaluate_once,
    select_keyed_text,
    get_shuffle_partitions,
    join_findings,
)
from rollcall.llm.spans import complement, total_length
from rollcall.storage import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16


def drop_common_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped``. See `build_keep_bitmaps` for which lines are dropped.

    A null or empty text counts as one empty line, which is kept. A document that loses every line keeps its
    row, with an empty text. See `rollcall.llm.corpus` for other edge cases.
    """
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``keep``, a run-length encoded bitmap of the lines to keep, for each document with dropped lines.

    Lines are compared by 128 bits of their SHA-256, after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_chars`` code points that occurs under at least ``min_documents`` distinct ids
    is kept only under the largest id, which retains all its occurrences. A null id counts as the smallest.
    """
    # Materialize because range partitioning reads its input twice, first to sample it.
    lines = materialize(_hash_lines(documents, min_chars))
    salt = pmod(F.hash("id"), lit(get_shuffle_partitions(lines)))
    salted_ranks = _rank_documents(lines.withColumn("stripe", salt), "hash", "stripe")
    is_top_ranked = col("rank") <= min_documents
    global_ranks = _rank_documents(salted_ranks.filter(is_top_ranked), "hash")
    global_ranks = global_ranks.withColumn(
        "n_documents", F.max("rank").over(Window.partitionBy("hash"))
    )

    line_cols = [*KEY, "n_lines", "position"]
    dropped = global_ranks.filter(
        (col("rank") > 1) & (col("n_documents") >= min_documents)
    ).select(line_cols)
    dropped = dropped.union(salted_ranks.filter(~is_top_ranked).select(line_cols))
    line_span = struct(
        col("position").alias("start"), (col("position") + 1).alias("end")
    )
    return (
        dropped.groupBy(*KEY, "n_lines")
        .agg(sort_array(collect_list(line_span)).alias("dropped"))
        .select(*KEY, complement(col("dropped"), col("n_lines")).alias("keep"))
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text's lines by its keep bitmap. Texts without a bitmap are left unchanged."""

    def join_kept_lines(lines: Column) -> Column:
        runs = transform(
            "keep",
            lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]),
        )
        return array_join(flatten(runs), "\n")

    lines = split("text", "\n")
    keep_all = col("keep").isNull()
    n_lines = size(lines).cast("long")
    return join_findings(
        documents,
        bitmaps,
        kept_text=when(keep_all, col("text")).otherwise(
            evaluate_once(lines, join_kept_lines)
        ),
        n_lines=n_lines,
        n_dropped=when(keep_all, 0).otherwise(n_lines - total_length(col("keep"))),
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    digest = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 2 * _HASH_BYTES))
    return (
        select_keyed_text(documents)
        .select(*KEY, trimmed.alias("lines"))
        .select(*KEY, size("lines").alias("n_lines"), "lines")
        .select(*KEY, "n_lines", posexplode_outer("lines").alias("position", "line"))
        .filter(length("line") >= min_chars)
        .select(digest.alias("hash"), *KEY, "n_lines", "position")
    )


def _rank_documents(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Dense-rank the documents in each group by descending id, in one pass over sorted range partitions."""
    sorted_lines = lines.repartitionByRange(*group_cols).sortWithinPartitions(
        *group_cols, desc("id"), "position"
    )
    return sorted_lines.withColumn(
        "rank", dense_rank().over(Window.partitionBy(*group_cols).orderBy(desc("id")))
    )
