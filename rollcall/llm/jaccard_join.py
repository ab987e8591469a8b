"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding with exact verification.

1. Deduplicate texts with the same words into a single node, regardless of the number of copies.
2. Shuffle nodes by the hash of each band of their MinHash signature. Nodes in the same bucket are candidates.
3. Group nodes that share buckets (the ``crowd`` column) and split each group into blocks. In a large group, the
   texts closest to its consensus n-gram set form its core: their full n-gram sets prove that they are all
   similar, without pairwise comparisons.
4. For all other candidates, send each text once to every tile (pair of blocks) in which it has a candidate, rather
   than once per band or per pair. Each tile verifies its candidates on their full n-gram sets and returns link
   counts and a spanning forest, so the row count stays linear even when the number of links is quadratic.
5. Compute the connected components of the forests and cores to get the near-duplicate classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rollcall.llm.batches import (
    RowSchema,
    iter_rows,
    make_elementwise_udf,
    mix64,
    hash_words,
)
from rollcall.llm.corpus import (
    KEY,
    to_doc_id,
    select_keyed_text,
    get_shuffle_partitions,
    join_findings,
)
from rollcall.operators.components import label_components
from rollcall.operators.joins import broadcast_if_small, lookup_join, with_totals
from rollcall.operators.ordered import top_per_key
from rollcall.storage import materialize, materialize_with_stats

_NGRAM_BATCH_SIZE = 1024
# Texts sampled from a group's first block to pick its consensus n-grams by majority. Any sample gives exact results.
_CONSENSUS_SAMPLE_SIZE = 7


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values. Texts that match on a whole band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs exactly at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"a recall of {recall} at similarity {threshold} takes more than {max_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def join_similar(
    documents: DataFrame,
    gram_words: int = 5,
    threshold: float = 0.8,
    recall: float = 1 - 1e-7,
    max_hashes: int = 256,
    block_texts: int = 256,
    block_words: int = 2**18,
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``is_representative`` to each document.

    Two rows are linked if their sets of ``gram_words``-word n-grams (lowercased and split on whitespace) have
    a Jaccard similarity of at least ``threshold``. There are no false positives. A pair exactly at the threshold
    is found with probability ``recall``, and more similar pairs with higher probability. ``n_links`` counts a
    row's matches, including exact duplicates. A class is a connected component of the links; its id is its
    smallest ``doc_id``, and one row with that id is its representative. A block holds about ``block_texts``
    texts or ``block_words`` words, whichever limit is reached first.

    A text shorter than ``gram_words`` is a single n-gram, so null, empty and blank texts are duplicates of each
    other, as are repeated rows. Null ids sort first. See `rollcall.llm.corpus` for other edge cases.
    """
    hasher = _MinHasher(
        gram_words, LshBanding.for_recall(threshold, recall, max_hashes)
    )
    minhash_udf = make_elementwise_udf(
        hasher, "struct<digest: binary, n_words: long, buckets: array<long>>"
    )
    signatures = materialize(
        select_keyed_text(documents)
        .select(*KEY, minhash_udf(col("text")).alias("signed"))
        .select(*KEY, "signed.*")
    )
    nodes = materialize(
        signatures.groupBy("digest", "n_words", "buckets")
        .agg(F.min(struct(*KEY)).alias("first"), count("*").alias("n_copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    block_fraction = greatest(col("n_words") / block_words, lit(1 / block_texts))
    verified = materialize_with_stats(
        _verify_candidates(documents, nodes, block_fraction, gram_words, threshold)
    )

    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_similar"))
    labels = label_components(verified.selectExpr("node AS node_a", "root AS node_b"))
    labelled = materialize(
        nodes.join(link_counts.join(labels, "node"), "node", "left").select(
            "digest",
            "first",
            coalesce("label", "node").alias("label"),
            (coalesce("n_similar", lit(0)) + col("n_copies") - 1).alias("n_links"),
        )
    )
    classes = with_totals(labelled, ["label"], leader=F.min("first")).select(
        "digest", "leader", "n_links"
    )
    findings = (
        lookup_join(signatures.select("digest", *KEY), classes, ["digest"])
        .drop("digest")
        .distinct()
    )
    duplicate_rank = row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return join_findings(
        documents,
        findings,
        n_links=col("n_links"),
        class_id=to_doc_id("leader.id"),
        is_representative=(col("leader") == struct(*KEY)) & (duplicate_rank == 1),
    )


class _MinHasher:
    """Compute a text's normalized digest, its word count and the hash of each band of its MinHash signature."""

    def __init__(self, gram_words: int, banding: LshBanding):
        self._gram_words = gram_words
        self._bands = banding.bands
        self._salts = mix64(
            np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        )
        self._factors = (self._salts >> 32 | 1).astype(np.uint32)[:, None]

    def __call__(self, text: str) -> tuple[bytes, int, list[int]]:
        words = _tokenize_padded(text, self._gram_words)
        hashes = hash_words(words)
        ngrams = hashes[: len(words) - self._gram_words + 1]
        for offset in range(1, self._gram_words):
            ngrams = (
                ngrams * np.uint64(0x9E3779B97F4A7C15)
                + hashes[offset : offset + len(ngrams)]
            )
        # Multiplying by an odd number permutes 32-bit values.
        ngrams = (mix64(ngrams) >> 32).astype(np.uint32)
        batch_starts = range(0, len(ngrams), _NGRAM_BATCH_SIZE)
        signature = np.minimum.reduce(
            [
                (self._factors * ngrams[start : start + _NGRAM_BATCH_SIZE]).min(axis=1)
                for start in batch_starts
            ]
        )
        buckets = mix64(signature + self._salts).reshape(self._bands, -1).sum(axis=1)
        return (
            xxhash.xxh3_128_digest(b" ".join(words)),
            len(words),
            buckets.view(np.int64).tolist(),
        )


def _tokenize_padded(text: str, min_words: int) -> list[bytes]:
    words = " ".join(text.lower().split()).encode().split(b" ")
    return words + [b""] * (min_words - len(words))


def _verify_candidates(
    documents: DataFrame,
    nodes: DataFrame,
    block_fraction: Column,
    gram_words: int,
    threshold: float,
) -> DataFrame:
    """Return one row per linked ``node`` and core or tile, with its link count and component ``root`` there."""
    members = _bucket_members(nodes)
    groups = members.groupBy("node").agg(
        F.max(struct("support", "leader"))["leader"].alias("crowd")
    )
    candidates = _assign_blocks(
        groups.join(nodes, "node").select(
            "node", "crowd", "n_words", "n_copies", "first"
        ),
        block_fraction,
    )
    candidate_docs = select_keyed_text(documents).join(
        broadcast_if_small(candidates.select("node", "first.*")), KEY
    )
    texts = materialize(candidate_docs.select("node", "text").distinct())

    cores = _find_core_nodes(
        candidates.filter("n_blocks > 1"), texts, gram_words, threshold
    )
    core_totals = with_totals(
        cores, ["crowd"], n_rows=F.sum("n_copies"), root=F.min("node")
    )
    # Move each core into its own group, identified by a negative id.
    core_groups = cores.selectExpr("node", "-1 - crowd AS core")
    regrouped = candidates.join(core_groups, "node", "left").withColumn(
        "crowd", coalesce("core", "crowd")
    )
    tile_assignments = _seats(
        members, _assign_blocks(regrouped.drop("n_blocks"), block_fraction)
    )

    tile_key = {"low": least("block", "other"), "high": greatest("block", "other")}
    result_schema = RowSchema("node long, n_links long, root long")
    return (
        tile_assignments.join(nodes.select("node", "n_copies", "buckets"), "node")
        .join(texts, "node")
        .withColumns(tile_key)
        # Range partitioning balances rows. Tile cost grows faster than size, so small partitions must not be coalesced.
        .repartitionByRange(get_shuffle_partitions(documents), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: result_schema.table(_link_tile(tile, gram_words, threshold)),
            result_schema.ddl,
        )
        .union(
            core_totals.filter("n_rows > n_copies").selectExpr(
                "node", "n_rows - n_copies", "root"
            )
        )
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each shared bucket's nodes, its smallest node (``leader``) and the total size of that leader's buckets."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    # Window partitions stay small: a node is the leader of at most one bucket per band.
    bucket_support = shared_buckets.select(
        "bucket",
        "leader",
        F.sum("size").over(Window.partitionBy("leader")).alias("support"),
    )
    return materialize(lookup_join(entries, bucket_support, ["bucket"]))


def _assign_blocks(candidates: DataFrame, block_fraction: Column) -> DataFrame:
    """Add each group's block count (``n_blocks``) and each node's block index within its group (``part``)."""
    with_block_counts = with_totals(
        materialize(candidates), ["crowd"], n_blocks=ceil(F.sum(block_fraction))
    )
    return materialize_with_stats(
        with_block_counts.withColumn("part", pmod(xxhash64("node"), "n_blocks"))
    )


def _find_core_nodes(
    candidates: DataFrame, texts: DataFrame, gram_words: int, threshold: float
) -> DataFrame:
    """Return the nodes that are close enough to their group's consensus to guarantee pairwise similarity.

    Two texts that lack r and s of the c consensus n-grams, and add a and b others, have a similarity of at least
    (c - r - s) / (c + a + b). This bound meets the threshold if it does for each text alone (s = r and b = a).
    """
    candidate_texts = candidates.join(texts, "node").select(
        "crowd", "n_blocks", "part", "node", "n_copies", "text"
    )
    samples = top_per_key(
        candidate_texts.filter("part = 0"),
        ["crowd"],
        [xxhash64("text"), "node"],
        _CONSENSUS_SAMPLE_SIZE,
    )
    samples = samples.selectExpr(
        "crowd", "explode(sequence(0, n_blocks - 1)) AS part", "text"
    )

    def filter_core_nodes(block: pa.Table) -> pa.Table:
        ngram_sets = _build_ngram_sets(block, gram_words)
        is_sample = block["node"].is_null().to_numpy()
        counts = np.zeros(max(ngrams[-1] for ngrams in ngram_sets) + 1, int)
        for ngrams in compress(ngram_sets, is_sample):
            counts[ngrams] += 1
        consensus = 2 * counts > is_sample.sum()
        overlaps, sizes = np.array(
            [
                (np.count_nonzero(consensus[ngrams]), len(ngrams))
                for ngrams in ngram_sets
            ]
        ).T
        lower_bound = (2 * overlaps - consensus.sum()) / (
            consensus.sum() + 2 * (sizes - overlaps)
        )
        return block.select(["crowd", "node", "n_copies"]).filter(
            ~is_sample & (lower_bound >= threshold)
        )

    blocks = candidate_texts.unionByName(samples, allowMissingColumns=True).groupBy(
        "crowd", "part"
    )
    return materialize_with_stats(
        blocks.applyInArrow(filter_core_nodes, "crowd long, node long, n_copies long")
    )


def _seats(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign nodes to tiles: return each ``node`` and its ``block`` once per ``other`` block to compare against."""
    member_blocks = materialize(
        members.join(candidates, "node").select(
            "bucket", "node", "crowd", "n_blocks", "part"
        )
    )
    bucket_groups = member_blocks.selectExpr(
        "bucket", "crowd AS other_crowd", "n_blocks"
    ).distinct()
    return (
        lookup_join(member_blocks.drop("n_blocks"), bucket_groups, ["bucket"])
        .filter("crowd >= 0 OR crowd != other_crowd")
        .drop("bucket")
        .distinct()
        .withColumn("other_part", expr("explode(sequence(0, n_blocks - 1))"))
        .selectExpr(
            "node",
            "xxhash64(crowd, part) AS block",
            "xxhash64(other_crowd, other_part) AS other",
        )
    )


def _link_tile(
    tile: pa.Table, gram_words: int, threshold: float
) -> Iterator[tuple[int, int, int]]:
    node, block, other_block, n_copies = (
        tile[name].to_numpy() for name in ("node", "block", "other", "n_copies")
    )
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    )
    ngram_sets = _build_ngram_sets(tile, gram_words)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    ngram_mask = np.zeros(max(ngrams[-1] for ngrams in ngram_sets) + 1, bool)
    n_links = np.zeros(len(node), np.int64)
    root = node.copy()
    for row, ngrams in enumerate(ngram_sets):
        candidates = np.flatnonzero(
            (block[:row] == other_block[row])
            & (buckets[:row] == buckets[row]).any(axis=1)
        )
        if not len(candidates):
            continue
        ngram_mask[ngrams] = True
        is_shared = ngram_mask[
            np.concatenate([ngram_sets[candidate] for candidate in candidates.tolist()])
        ]
        ngram_mask[ngrams] = False
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            overlaps / (sizes[candidates] + len(ngrams) - overlaps) >= threshold
        ]
        n_links[matches] += n_copies[row]
        n_links[row] += n_copies[matches].sum()
        merged_roots = np.unique(np.append(root[matches], root[row]))
        root[np.isin(root, merged_roots)] = merged_roots[0]
    return zip(*(column[n_links > 0].tolist() for column in (node, n_links, root)))


def _build_ngram_sets(tile: pa.Table, gram_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram ids, dictionary-encoded within the tile rather than hashed."""

    def dictionary_encode(values) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

    tokenized = [
        pa.array(_tokenize_padded(text, gram_words), pa.large_binary())
        for (text,) in iter_rows([tile.select(["text"])])
    ]
    ngram_ids = word_ids = dictionary_encode(pa.concat_arrays(tokenized))
    for offset in range(1, gram_words):
        ngram_ids = dictionary_encode(
            ngram_ids[:-1] * len(word_ids) + word_ids[offset:]
        )
    ends = np.cumsum([len(words) for words in tokenized])
    return [
        np.unique(ngram_ids[end - len(words) : end - gram_words + 1])
        for words, end in zip(tokenized, ends)
    ]
