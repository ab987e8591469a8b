"""Toxicity scoring based on the clauses matched by `rollcall.llm.abuse_grammar`.

Training learns two things from labels: additional insults, as whole words or as stems matched by prefix, and
logistic regression weights that map clause scores and document length to a probability. Scores depend only on
the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    desc,
    exp,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from rollcall.llm.abuse_grammar import Lexicon, compose_grammar, match_clauses, tokenize
from rollcall.llm.batches import (
    RowSchema,
    iter_rows,
    make_elementwise_udf,
    mix64,
    hash_words,
)
from rollcall.llm.corpus import string_or_empty, sample_by_hash
from rollcall.llm.logistic import fit_logistic
from rollcall.storage import materialize

TOXICITY_THRESHOLD = 0.5
_STEM_LENGTHS = range(3, 9)
# End-of-word marker that distinguishes whole words from stems; it never appears in a token.
_WORD_END = "$"
# Minimum log-likelihood ratio for a term to count as overrepresented in toxic documents.
_MIN_EVIDENCE = 14.0
# More than this fraction of a term's occurrences must be in toxic documents.
_MIN_PRECISION = 0.75
_DEDUP_HASH_COUNT = 4
# Approximate token count at which document length starts to lower the score.
_SHORT_TEXT_TOKENS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults``, ``stems`` and ``weights`` (intercept, log abuse, log length). Usable without training."""

    insults: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = (-4.5, 5.5, -1.0)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``clauses`` (``start`` and ``end`` in code points, plus ``weight``) and a ``score`` from 0 to 1.

        Each row is scored independently on its full text. Null or empty text gets no clauses and a low score.
        """
        matched = documents.withColumn("clauses", self._match())
        logit = sum(
            weight * feature
            for weight, feature in zip(self.weights, _build_features(col("clauses")))
        )
        return matched.withColumns(
            {"clauses": col("clauses.clauses"), "score": 1 / (1 + exp(-logit))}
        )

    def _match(self) -> Column:
        lexicon = Lexicon(self.insults, self.stems)
        grammar = compose_grammar()
        return_type = "struct<n_tokens: long, clauses: array<struct<start: int, end: int, weight: double>>>"
        return make_elementwise_udf(
            lambda text: match_clauses(text, lexicon, grammar), return_type
        )(string_or_empty("text"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a row is in the evaluation holdout: 20% of ids, selected by hash, plus null ids."""
    return coalesce(crc32(col(doc_id).cast("string")) % 5 == 0, lit(True))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model with at most ``max_terms`` insults on a hash sample of at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null labels and labels with no matching document are ignored,
    and conflicting labels resolve to toxic. Returns an untrained model unless both classes are present.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    sampled_labels = sample_by_hash(
        doc_labels.join(documents, "doc_id", "left_semi"), "doc_id", max_examples
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = documents.select("doc_id", string_or_empty("text").alias("text"))
    examples = _deduplicate_examples(texts.join(broadcast(sampled_labels), "doc_id"))
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    terms = _learn_terms(examples, max_terms)
    model = ToxicityModel(
        insults=tuple(
            term.removesuffix(_WORD_END) for term in terms if term.endswith(_WORD_END)
        ),
        stems=tuple(term for term in terms if not term.endswith(_WORD_END)),
    )
    matched = examples.select("toxic", model._match().alias("matched"))
    features, targets = zip(
        *matched.select(array(*_build_features(col("matched"))), "toxic").collect()
    )
    return replace(
        model, weights=fit_logistic(features, targets, model.weights, stiffness=1.0)
    )


def _build_features(match_result: Column) -> list[Column]:
    abuse_score = aggregate(
        match_result["clauses"], lit(0.0), lambda acc, clause: acc + clause["weight"]
    )
    return [
        lit(1.0),
        log1p(abuse_score),
        log1p(match_result["n_tokens"] / _SHORT_TEXT_TOKENS),
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by id and MinHash. Near-duplicates of a toxic text would make all its words look toxic."""

    def compute_minhashes(text: bytes) -> list[int]:
        word_hashes = hash_words([b"", b"", *text.split(), b""])
        trigram_hashes = (
            mix64(mix64(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
        )
        return [
            int(mix64(trigram_hashes + np.uint64(seed)).min() >> 1)
            for seed in range(_DEDUP_HASH_COUNT)
        ]

    dedup_keys = array_append(
        make_elementwise_udf(compute_minhashes, "array<long>")(
            col("text").cast("binary")
        ),
        col("doc_id"),
    )
    keyed_examples = materialize(
        examples.withColumns(
            {"marks": dedup_keys, "row": monotonically_increasing_id()}
        )
    )
    canonical_rows = (
        keyed_examples.select(explode("marks").alias("mark"), "doc_id", "row")
        .groupBy("mark")
        .agg(F.min(struct("doc_id", "row"))["row"].alias("row"))
        .groupBy("row")
        .count()
        .filter(col("count") > _DEDUP_HASH_COUNT)
    )
    return keyed_examples.join(broadcast(canonical_rows), "row", "left_semi").select(
        "text", "toxic"
    )


def _learn_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, counting each word once per document."""
    count_schema = RowSchema("word string, in_toxic long, in_all long")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic_counts, total_counts = Counter(), Counter()
            for text, is_toxic in iter_rows([batch]):
                words = set(tokenize(text))
                total_counts.update(words)
                toxic_counts.update(words if is_toxic else ())
            yield count_schema.batch(
                (word, toxic_counts[word], count)
                for word, count in total_counts.items()
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("in_toxic", "in_all")]
    word_counts = materialize(
        examples.mapInArrow(count_words, count_schema.ddl)
        .groupBy("word")
        .agg(*sum_exprs)
    )
    corpus_toxic, corpus_total = word_counts.agg(*sum_exprs).first()
    base_rate = ((corpus_toxic or 0) + 1) / ((corpus_total or 0) + 2)
    stems = (
        when(F.length("word") > length, substring("word", 1, length))
        for length in _STEM_LENGTHS
    )
    terms = array_compact(array(concat("word", lit(_WORD_END)), *stems))
    candidates = (
        word_counts.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(*sum_exprs)
        .filter(col("in_toxic") > _MIN_PRECISION * col("in_all"))
        .filter(col("in_toxic") * -math.log(base_rate) >= _MIN_EVIDENCE)
        .orderBy(desc("in_toxic"), "term")
        .take(max_terms)
    )
    return _select_top_terms(
        {term: (n_toxic, n_total) for term, n_toxic, n_total in candidates}, base_rate
    )


def _select_top_terms(
    candidates: dict[str, tuple[int, int]], base_rate: float
) -> list[str]:
    """Greedily select terms by descending log-likelihood ratio, excluding occurrences that selected terms cover."""

    def log_likelihood_ratio(n_toxic: int, n_total: int) -> float:
        if n_toxic <= max(_MIN_PRECISION, base_rate) * n_total:
            return 0.0
        class_stats = ((n_toxic, base_rate), (n_total - n_toxic, 1 - base_rate))
        return sum(
            count * math.log(count / (prior * n_total))
            for count, prior in class_stats
            if count
        )

    selected = set()
    covered_toxic = Counter()
    covered_total = Counter()
    for term in sorted(
        candidates,
        key=lambda term: (-log_likelihood_ratio(*candidates[term]), -len(term), term),
    ):
        n_toxic, n_total = (
            candidates[term][0] - covered_toxic[term],
            candidates[term][1] - covered_total[term],
        )
        prefixes = [
            term[:length] for length in range(len(term.removesuffix(_WORD_END)))
        ]
        if (
            selected.isdisjoint(prefixes)
            and log_likelihood_ratio(n_toxic, n_total) >= _MIN_EVIDENCE
        ):
            selected.add(term)
            covered_toxic.update(dict.fromkeys(prefixes, n_toxic))
            covered_total.update(dict.fromkeys(prefixes, n_total))
    return sorted(selected)
