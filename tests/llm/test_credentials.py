"""All keys, passwords and addresses in this file are synthetic test data."""

from __future__ import annotations

import random
import re

import pytest

from rollcall.llm.credentials import scan_secrets
from tests.llm.corpora import make_corpus_df, make_edge_case_rows
from tests.support import sort_rows

ACCESS_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "MadeUp0/" * 5
HEX_TOKEN = "0123abcd" * 3

CASES = {
    "weak parts alone": ("user = ada, see https://docs.invalid/a", []),
    "a weak secret alone": (f"pwd=abc and {OPAQUE_TOKEN}", []),
    "an identifier vouches for a secret": (
        f"{ACCESS_ID} {OPAQUE_TOKEN}",
        [("access", ACCESS_ID), ("opaque", OPAQUE_TOKEN)],
    ),
    "three weak parts": (
        "😀 host: db.invalid:5432\nusername: ada\npassword: a!c",
        [("host", "db.invalid:5432"), ("account", "ada"), ("passphrase", "a!c")],
    ),
    "a strong secret and its endpoint": (
        f'curl https://api.invalid/v1 token="{HEX_TOKEN}"',
        [("url", "https://api.invalid/v1"), ("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
    ),
    "inside a URL": (
        "db://ada:abc@db.invalid/x",
        [("url", "db://ada:abc@db.invalid/x"), ("url_password", "abc")],
    ),
    "across a blank line": ("user=ada\n \npwd=abc", []),
    "across a section": (
        "user=ada\n[other]\npwd=abc\nuser=bo",
        [("passphrase", "abc"), ("account", "bo")],
    ),
    "just within reach": (
        f"user=ada{' ' * 252}pwd=abc",
        [("account", "ada"), ("passphrase", "abc")],
    ),
    "just out of reach": (f"user=ada{' ' * 253}pwd=abc", []),
    "a short value hides the match that starts in it": ("token=token: abcdefg", []),
}


def brute_force_strong_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(2))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def found(spark) -> dict[str, list]:
    documents_df = make_corpus_df(spark, enumerate(text for text, _ in CASES.values()))
    return dict(scan_secrets(documents_df).select("text", "secrets").collect())


@pytest.mark.parametrize("case", CASES)
def test_weak_matches_require_a_linked_match(found, case):
    text, expected = CASES[case]
    assert [
        (match.kind, text[match.start : match.end]) for match in found[text]
    ] == expected


def test_linked_to_lists_roles_of_linked_matches(found):
    matches = found[CASES["three weak parts"][0]]
    assert [match.linked_to for match in matches] == [
        ["secret"],
        ["secret"],
        ["endpoint", "identifier"],
    ]


def test_strong_spans_match_brute_force_on_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "paſſword",
        "toKen",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        "abc",
        "ZZZZZZ",
        "😀",
        "é",
        "\n",
    ]
    fragments += [
        " ",
        "\n\n",
        "user=",
        "AKIA",
        ACCESS_ID[:-1],
        ACCESS_ID,
        HEX_TOKEN[:-1],
        HEX_TOKEN,
        "passwd=",
        "token='",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40)))
        for doc_id in [*range(400), None, 7]
    ]
    rows += [
        *rows[:2],
        *make_edge_case_rows(),
        (900, f"user=ada token={HEX_TOKEN} " * 5000),
        (901, "aB3" * 100_000),
    ]
    result = [
        (
            doc_id,
            [
                (match.kind, match.start, match.end)
                for match in secrets
                if not match.weak
            ],
        )
        for doc_id, secrets in scan_secrets(make_corpus_df(spark, rows))
        .select("doc_id", "secrets")
        .collect()
    ]
    assert sort_rows(result) == sort_rows(
        (doc_id, brute_force_strong_spans(text or "")) for doc_id, text in rows
    )


def test_empty_corpus_returns_no_rows(spark):
    assert scan_secrets(make_corpus_df(spark, [])).select("secrets").collect() == []
