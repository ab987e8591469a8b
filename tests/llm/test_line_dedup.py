from __future__ import annotations

import random
from collections import defaultdict

from rollcall.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

BOILERPLATE_LINE = "Share this page with your friends"


def brute_force_line_dedup(rows) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    ranks_by_line = defaultdict(set)
    split_docs = [
        (doc_id, -(2**63) if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    for _, rank, lines in split_docs:
        for line in lines:
            ranks_by_line[normalize_line(line)].add(rank)
    max_rank_by_line = {
        key: max(ranks)
        for key, ranks in ranks_by_line.items()
        if len(key) >= 20 and len(ranks) >= 3
    }
    results = []
    for doc_id, rank, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize_line(line), rank) == rank
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def run_line_dedup(spark, rows):
    return drop_common_lines(make_corpus_df(spark, rows)).select(
        "doc_id", "kept_text", "n_lines", "n_dropped"
    )


def test_common_line_is_retained_only_in_document_with_max_id(spark):
    short, accented = "x" * 19, "É" * 20
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{short}\n{accented}\n{BOILERPLATE_LINE}"),
        (2, f" {BOILERPLATE_LINE.upper()}\r"),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{short}\n{accented}"),
        (0, f"{short}\n{accented.lower()}\n"),
    ]
    expected = [
        (1, f"{short}\n{accented}", 4, 2),
        (2, "", 1, 1),
        (3, rows[2][1], 4, 0),
        (0, rows[3][1], 3, 0),
    ]
    assert_same_rows(run_line_dedup(spark, rows), expected)


def test_matches_brute_force_with_hot_key_and_edge_case_rows(spark):
    rng = random.Random(0)
    lines = (
        [generate_text(seed, rng.randrange(1, 7)) for seed in range(700)]
        + [BOILERPLATE_LINE] * 150
        + ["", " "]
    )
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([line, line.upper(), f"\x0b{line} "])
                for line in rng.choices(lines, k=6)
            ),
        )
        for doc_id in [*range(300), None, 7]
    ] + make_edge_case_rows()
    rows += rows[:2]
    assert_same_rows(run_line_dedup(spark, rows), brute_force_line_dedup(rows))


def test_bitmaps_are_encoded_as_runs_and_omit_unchanged_documents(spark):
    rows = [
        (1, f"a\nb\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\nc"),
        (2, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
    ]
    bitmaps = {
        row.id: [tuple(run) for run in row.keep]
        for row in build_keep_bitmaps(make_corpus_df(spark, rows)).collect()
    }
    assert bitmaps == {1: [(0, 2), (4, 5)], 2: []}


def test_empty_corpus_returns_no_rows(spark):
    assert_same_rows(run_line_dedup(spark, []), [])
