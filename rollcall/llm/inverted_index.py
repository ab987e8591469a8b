"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table of (term, document, position) postings. It is partitioned by document, so building
it requires no shuffle and frequent terms are spread across all files. Postings are looked up with a join, which
needs no ordering, so they are written unsorted and no task has to buffer its whole partition.

A search subtracts each term's offset in the phrase from its postings to get candidate start positions, then
intersects these lists. Only the postings of a phrase's two rarest terms are expanded.
The other terms are probed only at the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from rollcall.functions.values import ascii_lower
from rollcall.llm.corpus import KEY, KEY_DDL, select_keyed_text
from rollcall.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from rollcall.storage import materialize, materialize_with_stats, resolve_output_folder

# A word is a run of ASCII letters, digits or non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCH_KEY = ["phrase_id", *KEY, "start"]
_LEADING_TERMS = 2


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing only A-Z."""
    return transform(_tokenize(text), ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An index over stored postings. A document without words has one posting with a null term and position.

    Phrases and matching documents are broadcast if they have at most ``broadcast_rows`` rows. Larger inputs
    use shuffle joins, where adaptive query execution handles the skew from frequent terms.
    """

    postings: DataFrame
    broadcast_rows: int = BROADCAST_ROWS

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word and write the postings to the new folder ``path``, by default under the shared folder."""
        path = resolve_output_folder(documents.sparkSession, path)
        words = select_keyed_text(documents).select(
            *KEY, posexplode_outer(_tokenize(col("text"))).alias("position", "word")
        )
        postings = words.select(
            ascii_lower(col("word")).alias("term"), *KEY, "position"
        )
        postings.write.parquet(path, compression="zstd")
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(
            spark.read.schema(f"term string, {KEY_DDL}, position int").parquet(path)
        )

    def lengths(self) -> DataFrame:
        """Return each document's word count as ``n_words``."""
        n_words = coalesce(F.max("position") + 1, lit(0))
        return self.postings.groupBy(*KEY).agg(n_words.cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, which must have a unique ``phrase_id`` and a ``terms`` array.

        Each match has the phrase id, the document key, and the ``start`` and ``end`` word positions.
        The first term must occur at ``start``. Every other term must occur at its offset in the phrase or up
        to ``slop`` words later, so 0 requires an exact match. A phrase without terms matches nothing.
        """
        slots = self._slots(phrases, slop)
        candidates = materialize_with_stats(self._intersect_rarest(slots))
        probes = candidates.join(self._few(slots), "phrase_id").withColumn(
            "position", col("start") + col("offset")
        )
        postings = self._postings_of(slots).join(
            self._few(candidates.select(*KEY).distinct()), KEY, "left_semi"
        )
        return (
            probes.join(postings, [*KEY, "position", "term"])
            .groupBy(*_MATCH_KEY, "n_terms", "slot")
            .agg(F.min("position").alias("position"))
            .groupBy(*_MATCH_KEY, "n_terms")
            .agg(count("*").alias("n_found"), (F.max("position") + 1).alias("end"))
            .filter("n_found = n_terms")
            .select(*_MATCH_KEY, "end")
        )

    def _slots(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Return one row per phrase term and allowed offset, with the term's ``rarity`` rank within the phrase."""
        slots = materialize(
            phrases.select(
                "phrase_id",
                size("terms").alias("n_terms"),
                posexplode("terms").alias("slot", "term"),
            )
        )
        frequencies = (
            self._postings_of(slots).groupBy("term").agg(count("*").alias("frequency"))
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("frequency"), "slot"
        )
        offsets = sequence(
            "slot", when(col("slot") > 0, col("slot") + slop).otherwise(0)
        )
        return materialize(
            lookup_join(slots, frequencies, ["term"], "left")
            .withColumn("rarity", row_number().over(rarity_window))
            .withColumn(
                "all_terms_occur", first("frequency").over(rarity_window).isNotNull()
            )
            .filter("all_terms_occur")
            .select(
                "phrase_id",
                "n_terms",
                "slot",
                "term",
                "rarity",
                explode(offsets).alias("offset"),
            )
        )

    def _intersect_rarest(self, slots: DataFrame) -> DataFrame:
        """Find candidate start positions by intersecting the offset-adjusted postings of each phrase's rarest terms."""
        required_mask = expr(f"shiftleft(1, least(n_terms, {_LEADING_TERMS})) - 1")
        return (
            self.postings.join(
                self._few(slots.filter(col("rarity") <= _LEADING_TERMS)), "term"
            )
            .withColumn("start", col("position") - col("offset"))
            .filter("start >= 0")
            .groupBy(*_MATCH_KEY, "n_terms")
            .agg(bit_or(expr("shiftleft(1, rarity - 1)")).alias("present"))
            .filter(col("present") == required_mask)
            .select(_MATCH_KEY)
        )

    def _postings_of(self, slots: DataFrame) -> DataFrame:
        return self.postings.join(
            self._few(slots.select("term").distinct()), "term", "left_semi"
        )

    def _few(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.broadcast_rows)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)
