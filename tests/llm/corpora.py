"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "id text_hash row hash spans keep rank chunk node label leader score clauses n_words secrets _0 a.b".split()


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[Row],
    column_names: tuple[str, str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' columns."""
    rows = list(rows)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    df = spark.createDataFrame(pa.table(columns, names=column_names)).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(['', '', 'é', 'X'])}"
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_text = generate_text(-1, 120)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-4, "😀 ß\x00İ ▁"),
        (-5, "\n".join(generate_text(line + 10**6, 15) for line in range(2000))),
        (None, generate_text(10**7, 100)),
        (None, None),
        (2**62, generate_text(10**7 + 1, 100)),
        (2**62, generate_text(10**7 + 2, 100)),
        (-6, duplicate_text),
        (-6, duplicate_text),
    ]


def generate_overlapping_texts(
    seed: int, n_texts: int, piece_words: int, vocabulary: int = 5000
) -> list[Row]:
    """Generate texts from random words and slices of shared passages, with one slice in every third text."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng.getrandbits(40), 3 * piece_words, vocabulary).split()
        for _ in range(6)
    ]

    def generate_fragment() -> str:
        if rng.random() < 0.5:
            return generate_text(
                rng.getrandbits(40), rng.randrange(1, piece_words), vocabulary
            )
        start = rng.randrange(2 * piece_words)
        return " ".join(
            rng.choice(passages)[start : start + rng.randrange(2 * piece_words)]
        )

    def generate_document(index: int) -> str:
        fragments = [generate_fragment() for _ in range(rng.randrange(1, 5))]
        if index % 3 == 0:
            fragments.insert(1, " ".join(passages[0][:piece_words]))
        return rng.choice([" ", " ", "\n", " \t"]).join(fragments)

    texts = [generate_document(index) for index in range(n_texts)]
    return list(enumerate(texts + texts[:3] + texts[:1] * 20))
