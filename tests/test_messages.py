"""Tests for message parsing, flattening and encoding. The malformed messages are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp

from rollcall.functions.json_text import is_json
from rollcall.functions.topics import topics_as_text
from rollcall.operators.messages import (
    decode_envelope,
    encode_message,
    expand_message,
    flatten_rsvp,
    parse_message,
    extract_leaf_fields,
    with_batch_id,
)
from rollcall.plans.health import report_schema_drift
from rollcall.schema import COUNT_KEY, DETAIL_COLUMNS, LEAF_PATHS, prune_message_schema
from rollcall.sources import tables
from tests.support import assert_same_rows, make_message, collect_sorted_rows

COMPLETE_MESSAGE = make_message(
    **{leaf: f"{leaf}-value" for leaf in LEAF_PATHS}
    | {
        "group_topics": [{"urlkey": "chess", "topic_name": "Chess"}, None],
        "guests": 2,
        "lat": -1.5e-3,
        "photo": None,
    }
)

PARSE_CASES = [
    ('{"guests": 2, "response": true}', {"guests": "2", "response": "true"}),
    ('{"visibility": {"a": [1, 2]}}', {"visibility": '{"a":[1,2]}'}),
    ('{"venue": {"lat": 40.70, "lon": "40.70"}}', {"lat": "40.7", "lon": "40.70"}),
    ('{"venue": {"lat": 1e2, "lon": 0.0001}}', {"lat": "100.0", "lon": "1.0E-4"}),
    ('{"rsvp_id": 123456789012345678901234}', {"rsvp_id": "123456789012345678901234"}),
    ('{"response": " Yes\\n\\u00e9"}', {"response": " Yes\né"}),
    ('{"Response": "yes", "extra": 1}', {}),
    ('{"response": "yes", "response": "no"}', {"response": "no"}),
    ('{"response": "yes", "response": null}', {}),
    (
        '{"group": {"group_id": 1}, "group": {"group_city": "Alba"}}',
        {"group_city": "Alba"},
    ),
    ('{"group": {"group_id": 1}, "group": "gone", "guests": 1}', {"guests": "1"}),
    ('{"group": "gone", "group": {"group_id": 1}}', {"group_id": "1"}),
    (
        '{"group": {"group_topics": [], "group_topics": "[]", "group_id": 1}}',
        {"group_id": "1"},
    ),
    ("{'response': 'yes'}", {"response": "yes"}),
    (
        "{'venue': 'a\"b', 'group': {'group_id': 1, 'group_topics': []}}",
        {"group_id": "1", "group_topics": ""},
    ),
    ('{"group": "{\\"group_id\\": 1}", "response": "yes"}', {"response": "yes"}),
    ('{"venue": [{"venue_id": 1}], "response": "yes"}', {"response": "yes"}),
    (
        '{"group": {"group_topics": "chess", "group_id": 1}, "guests": 0}',
        {"group_id": "1", "guests": "0"},
    ),
    ('{"group": {"group_topics": ["chess"], "group_id": 1}}', {"group_id": "1"}),
    ('{"group": {"group_topics": []}}', {"group_topics": ""}),
    (
        '{"group": {"group_topics": [null, {"urlkey": "a"}, {"topic_name": 1}]}}',
        {"group_topics": "=|a=|=1"},
    ),
    ('{"response": "yes", "group": {"group_id": 1,}, "guests": 0}', {}),
    ('{"response": "yes", "group": {"group_id": 01}}', {}),
    *(
        (text, {})
        for text in (None, "", " ", "{}", "null", "42", '[{"response": "yes"}]', "{bad")
    ),
]


def values(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, value string")


def parse_non_null_leaves(spark, texts) -> list[dict]:
    parsed_df = extract_leaf_fields(values(spark, texts), *LEAF_PATHS, keep=["number"])
    rows = (
        parsed_df.withColumn("group_topics", topics_as_text())
        .orderBy("number")
        .drop("number")
        .collect()
    )
    return [
        {leaf: value for leaf, value in row.asDict().items() if value is not None}
        for row in rows
    ]


def test_parsing_rules(spark):
    texts = [text for text, _ in PARSE_CASES]
    assert dict(zip(texts, parse_non_null_leaves(spark, texts))) == dict(PARSE_CASES)


def test_truncated_messages_parse_to_nulls(spark):
    prefixes = [COMPLETE_MESSAGE[:length] for length in range(len(COMPLETE_MESSAGE))]
    assert parse_non_null_leaves(spark, prefixes) == [{}] * len(prefixes)
    assert (
        len(parse_non_null_leaves(spark, [COMPLETE_MESSAGE])[0]) == len(LEAF_PATHS) - 1
    )


def test_invalid_utf8_does_not_raise(spark):
    records_df = spark.createDataFrame(
        [(b'{"response": "\xff", "guests": 1}',), (b"\xff\xfe\x00",)], "value binary"
    )
    assert collect_sorted_rows(extract_leaf_fields(records_df, "guests", keep=())) == [
        (None,),
        ("1",),
    ]


@pytest.mark.parametrize("streaming", [False, True])
def test_schema_after_each_step(spark, awkward_dir, streaming):
    decoded_df = decode_envelope(tables.topic_records(spark, awkward_dir, streaming))
    expanded_df = expand_message(parse_message(decoded_df))
    details_df = with_batch_id(flatten_rsvp(expanded_df), 7)

    assert decoded_df.dtypes == [("value", "string"), ("timestamp", "timestamp")]
    assert (
        " ".join(expanded_df.columns)
        == "venue visibility response guests member rsvp_id mtime event group timestamp"
    )
    assert " ".join(details_df.columns) == (
        "group_name group_country group_state group_city group_lat group_lon group_id group_topics member_name "
        "response guests venue_name lon lat venue_id visibility member_id event_name event_id time event_url batch_id"
    )
    assert details_df.dtypes[-1] == ("batch_id", "bigint")
    assert details_df.isStreaming == streaming


@pytest.mark.parametrize(
    "leaves", [COUNT_KEY, ("mtime",), ("group_topics", "venue_id")]
)
def test_schema_pruning_preserves_leaf_values(spark, awkward_dir, leaves):
    lines_df = tables.feed_lines(spark, awkward_dir).selectExpr(
        "line_id", "line_text AS value"
    )
    expected_df = extract_leaf_fields(lines_df, *LEAF_PATHS, keep=["line_id"]).select(
        "line_id", *leaves
    )
    assert_same_rows(
        extract_leaf_fields(lines_df, *leaves, keep=["line_id"]),
        collect_sorted_rows(expected_df),
    )


def test_unknown_leaf_field_raises():
    with pytest.raises(ValueError, match="colour"):
        prune_message_schema(["response", "colour"])


def test_encode_parse_round_trip_preserves_detail_columns(spark, awkward_dir):
    details_df = tables.rsvp_details(spark, awkward_dir)
    parsed_df = extract_leaf_fields(
        encode_message(details_df), *DETAIL_COLUMNS, keep=()
    )
    assert_same_rows(parsed_df, collect_sorted_rows(details_df.select(*DETAIL_COLUMNS)))


def python_accepts(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def assert_validity_matches_python(spark, texts):
    validity_by_text = dict(
        values(spark, texts).select("value", is_json(col("value"))).collect()
    )
    assert validity_by_text == {text: python_accepts(text) for text in texts}


def test_validity_of_edge_cases(spark):
    valid = [
        "{}",
        "null",
        "-0",
        "1e999",
        '"x"',
        " [1]\t\r\n",
        '{"a":1,"a":2}',
        '"\\ud800"',
        f'{{"{"n" * 60_000}":1}}',
    ]
    invalid = [
        "",
        " ",
        "{}{}",
        "{} x",
        "1,2",
        "1],[2",
        '1,"x"] y',
        "{'a':1}",
        "[1,]",
        "01",
        '"\t"',
        "﻿{}",
        "NaN",
    ]
    assert all(map(python_accepts, valid)) and not any(map(python_accepts, invalid))
    assert_validity_matches_python(spark, valid + invalid)


def test_very_long_strings_are_not_truncated(spark):
    long_text = '"\\' * 100_000
    message = make_message(event_name=long_text, group_topics="none", response="yes")
    assert_validity_matches_python(spark, [message, message[:-50], message + "x"])
    assert parse_non_null_leaves(spark, [message, message[:-50]]) == [
        {"event_name": long_text, "response": "yes"},
        {},
    ]


def test_oversized_names_and_numbers_do_not_affect_sibling_fields(spark):
    name, digits = "é" * 60_000, "7" * 1100
    cases = {
        f'{{"{name}": 1, "response": "yes"}}': {"response": "yes"},
        f'{{"extra": [-{digits}], "response": "yes", "group": {{"{name}" : 1, "group_id": 2}}}}': {
            "response": "yes",
            "group_id": "2",
        },
        f'{{"guests": {digits}, "rsvp_id": "{digits}", "venue": {{"lat": 0.5{"0" * 1100}}}, "event": 1}}': {
            "guests": digits,
            "rsvp_id": digits,
            "lat": "0.5",
        },
        f'{{"response": "yes", "extra": 0{digits}}}': {},
        f'{{"response": "yes", {digits}: 1}}': {},
        f'{{"response": "yes", "{name}": 1': {},
    }
    assert parse_non_null_leaves(spark, cases) == list(cases.values())
    assert_validity_matches_python(spark, list(cases))
    drift_df = report_schema_drift(
        values(spark, cases).withColumn("timestamp", current_timestamp())
    )
    assert collect_sorted_rows(drift_df.select("parent", "field", "records")) == [
        ("", "extra", 1),
        ("", name, 1),
        ("group", name, 1),
    ]


def test_max_nesting_depth_is_about_1000(spark):
    texts = [
        f'{{"extra": {"[" * depth}{"]" * depth}, "response": "yes"}}'
        for depth in (990, 1010)
    ]
    assert parse_non_null_leaves(spark, texts) == [{"response": "yes"}, {}]
    assert collect_sorted_rows(
        values(spark, texts).select("number", is_json(col("value")))
    ) == [(0, True), (1, False)]


@pytest.mark.parametrize(("padding", "count"), [(0, 1500), (50_001, 100)])
def test_validity_of_mutated_messages(spark, padding, count):
    rng = random.Random(1)
    fragments = [
        "",
        *"{}[]\",:\\ \t\n\x00\x0c\xa0'/+-.0eE",
        "null",
        "tru",
        "\\u12",
        "//",
        "/**/",
    ]

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        return text[:start] + rng.choice(fragments) + text[start + rng.randrange(3) :]

    seeds = [
        COMPLETE_MESSAGE,
        '[1.5e3,-0,true,null,"\\u00e9\\n",{"a":[]}]',
        "12",
        "true",
    ]
    assert_validity_matches_python(
        spark, [" " * padding + mutate(seed) for seed in seeds for _ in range(count)]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('{}[]",:\\ 01.e-tn', max_size=8), min_size=50, max_size=100))
def test_validity_of_arbitrary_text(spark, texts):
    assert_validity_matches_python(spark, texts)
