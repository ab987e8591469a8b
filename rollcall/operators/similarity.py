"""Find near-duplicate sets with MinHash LSH (Broder, 1997), then verify their exact similarity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from rollcall.operators.joins import suffix_columns, tiled_join
from rollcall.storage import materialize

HASHES_PER_BAND = 6


def find_similar_pairs(
    sets: DataFrame,
    threshold: float,
    min_size: int = 1,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``sets`` holds distinct ``owner`` and ``element`` rows and should be materialized. Returns ``owner_a`` < ``owner_b``
    with exact ``shared`` and ``jaccard`` values. Identical sets are deduplicated for the search and always found.
    A pair exactly at the threshold is missed with a probability of at most ``false_negative_rate``.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"threshold must lie strictly between 0 and 1, not {threshold}"
        )
    bands = math.ceil(
        math.log(false_negative_rate) / math.log(1 - threshold**HASHES_PER_BAND)
    )
    signatures = materialize(
        _compute_signatures(sets, bands).filter(col("size") >= min_size)
    )
    distinct_signatures = materialize(
        signatures.groupBy("kind", "size", "bitmap", "buckets").agg(
            F.min("owner").alias("owner")
        )
    )

    self_pairs = distinct_signatures.selectExpr(
        "kind AS kind_a", "kind AS kind_b", "size AS shared", "1D AS jaccard"
    )
    similar_pairs = _compute_overlap(
        _find_candidate_pairs(distinct_signatures, threshold), sets
    ).filter(col("jaccard") >= threshold)
    owner_lookup = signatures.select("kind", "owner")
    with_owner_a = materialize(
        tiled_join(
            materialize(similar_pairs.unionByName(self_pairs)),
            suffix_columns(owner_lookup, "a"),
            ["kind_a"],
        )
    )
    return (
        tiled_join(with_owner_a, suffix_columns(owner_lookup, "b"), ["kind_b"])
        .filter("kind_a != kind_b OR owner_a < owner_b")
        .selectExpr(
            "least(owner_a, owner_b) AS owner_a",
            "greatest(owner_a, owner_b) AS owner_b",
            "shared",
            "jaccard",
        )
    )


def _compute_signatures(sets: DataFrame, bands: int) -> DataFrame:
    """Compute each owner's set size, 128-bit fingerprint (``kind``), bitmap, and one LSH bucket per band."""

    def build_bucket_sql(band: int) -> str:
        min_hashes = (
            f"min(xxhash64({band}, {row}, element_hash))"
            for row in range(HASHES_PER_BAND)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    fingerprint = (
        bit_xor(xxhash64(lit(half), "element")).alias(half) for half in ("high", "low")
    )
    return (
        sets.withColumn("element_hash", xxhash64("element"))
        .groupBy("owner")
        .agg(
            count("*").alias("size"),
            struct(*fingerprint).alias("kind"),
            expr("bit_xor(shiftleft(1L, int(pmod(element_hash, 64))))").alias("bitmap"),
            array(*(expr(build_bucket_sql(band)) for band in range(bands))).alias(
                "buckets"
            ),
        )
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct sets that share an LSH bucket and could meet the threshold.

    Each differing bitmap bit implies an element in the symmetric difference. This bound prunes nearly
    all false positives inside the join, before they are shuffled, and never drops a true match.
    """
    bucketed = signatures.select(
        "kind", "size", "bitmap", "owner", explode("buckets").alias("bucket")
    )
    min_symmetric_diff = expr(
        "greatest(bit_count(bitmap_a ^ bitmap_b), abs(size_a - size_b))"
    )
    total_size = col("size_a") + col("size_b")
    return (
        tiled_join(
            suffix_columns(bucketed, "a", ["bucket"]),
            suffix_columns(bucketed, "b", ["bucket"]),
            ["bucket"],
        )
        .filter(
            (total_size - min_symmetric_diff) / (total_size + min_symmetric_diff)
            >= threshold
        )
        .filter("owner_a < owner_b")
        .drop("bucket", "bitmap_a", "bitmap_b")
        .distinct()
    )


def _compute_overlap(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        candidates.join(suffix_columns(sets, "a", ["element"]), "owner_a")
        .join(suffix_columns(sets, "b", ["element"]), ["owner_b", "element"])
        .groupBy("kind_a", "kind_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "kind_a",
            "kind_b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
    )
