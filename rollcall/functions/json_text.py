"""JSON parsing and validation using Spark's built-in JVM parser."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    explode,
    format_string,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_misfit"

# Matches the longest valid prefix of a string. Group 1 captures the closing quote if it comes next.
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+("?)'
_ANY_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
# Group 1 is a field name with its colon; group 2 is the opening quote of a string value.
_NAME_OR_STRING_VALUE = rf"""({_ANY_STRING}\s*+:)|(?=(["'])){_ANY_STRING}"""

# The parser rejects field names and numbers over these limits, even though they are valid JSON.
_MAX_NAME_BYTES = 50_000
_MAX_NUMBER_LENGTH = 1_000
# Matches a string or number with an optional trailing colon, or any other run of characters.
_TOKEN = rf"""(?s)(?:{_ANY_STRING}|[-0-9][-+.eE0-9]*+)(?:\s*+:)?|[^"'0-9-]++|."""
_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Duplicate keys are allowed.

    Spark's JSON functions ignore anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by a sentinel, and must parse as the only other element. The sentinel is
    a hash of the text, so the text is very unlikely to contain it. Long input that fails is retried with
    strings emptied and digit runs truncated, which does not change its validity.
    """
    sentinel = xxhash64(text).cast("string")

    def is_single_value(candidate: Column) -> Column:
        items = from_json(
            concat(lit("["), candidate, lit(","), sentinel, lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        return F.slice(items, 2, 2).eqNullSafe(array(sentinel))

    shortened_text = regexp_replace(
        regexp_replace(text, _VALID_STRING, '"$1'), "([0-9]{4})[0-9]++", "$1"
    )
    return is_single_value(text) | when(
        octet_length(text) > _MAX_NUMBER_LENGTH, is_single_value(shortened_text)
    ).otherwise(False)


def sanitize_oversized_tokens(text: Column) -> Column:
    """Quote oversized JSON numbers and replace oversized field names with placeholders."""

    def sanitize_token(token: Column) -> Column:
        number_text = when(
            token.rlike("[.eE]"), token.try_cast("double").cast("string")
        ).otherwise(token)
        return (
            when(
                _is_overlong_name(token),
                format_string('"%s":', _name_placeholder(token)),
            )
            .when(
                (octet_length(token) > _MAX_NUMBER_LENGTH) & token.rlike(_NUMBER),
                format_string('"%s"', number_text),
            )
            .otherwise(token)
        )

    sanitized_text = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), sanitize_token), ""
    )
    return when(_may_exceed_limits(text), sanitized_text).otherwise(text)


def restore_field_names(names: Column, text: Column) -> Column:
    """Replace `sanitize_oversized_tokens` placeholders in ``names`` with the original field names from ``text``."""

    def restore_name(name: Column) -> Column:
        tokens = regexp_extract_all(text, lit(_TOKEN), 0)
        token = get(
            F.filter(
                tokens,
                lambda token: _is_overlong_name(token)
                & (_name_placeholder(token) == name),
            ),
            0,
        )
        json_array = concat(lit("["), btrim(token, lit(":")), lit("]"))
        return coalesce(get(from_json(json_array, "array<string>"), 0), name)

    return when(
        octet_length(text) > _MAX_NAME_BYTES,
        array_distinct(transform(names, restore_name)),
    ).otherwise(names)


def extract_embedded_objects(
    text: Column, predicate: Callable[[Column, Column, Column], Column], max_depth: int
) -> Column:
    """Extract non-overlapping JSON objects that satisfy ``predicate``, scanning the text left to right.

    ``predicate`` takes an object and two flags: whether the text before and after it is consistent with a nested value.
    Objects may nest up to ``max_depth`` levels. String tracking restarts at each opening brace to tolerate truncated strings.
    """
    object_pattern = "(?!)"
    for _ in range(max_depth):
        object_pattern = (
            rf'\{{(?:[^{{}}"]++|"(?:[^"\\]++|\\.)*+"|{object_pattern})*+\}}'
        )
    pattern = lit(rf"([:,\[]\s*+)?(?=({object_pattern})(\s*+[,}}\]])?)\{{")
    group_names = ("before", "object", "after")
    groups = (
        regexp_extract_all(text, pattern, index).alias(name)
        for index, name in enumerate(group_names, 1)
    )

    def accumulate_match(acc: Column, match: Column) -> Column:
        # Characters remaining in the last accepted object, measured from this match's opening brace.
        remaining_chars = (
            acc["ahead"] - length(match["gap"]) - length(match["before"]) - 1
        )
        candidate = match["object"]
        is_accepted = (
            (remaining_chars <= 0)
            & predicate(candidate, match["before"] != "", match["after"] != "")
            & is_json(candidate)
        )
        updated_acc = struct(
            length(candidate).alias("ahead"),
            array_append(acc["objects"], candidate).alias("objects"),
        )
        return when(is_accepted, updated_acc).otherwise(
            acc.withField("ahead", remaining_chars)
        )

    initial_acc = struct(
        lit(0).alias("ahead"), array().cast("array<string>").alias("objects")
    )
    return aggregate(
        arrays_zip(split(text, pattern).alias("gap"), *groups),
        initial_acc,
        accumulate_match,
    )["objects"]


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Return a generator expression yielding one struct per row, null unless the text starts with a well-formed object.

    All leaf fields in ``schema`` must be strings. A field with a type mismatch becomes null without affecting its siblings.
    For duplicate keys, the last value is used.

    On its own, ``from_json`` returns partial results for input truncated inside a nested object, and keeps the
    earlier value of a duplicate key whose last value has the wrong type. It marks these records as corrupt, along
    with those containing an oversized name or number, and only those are reparsed. The generator blocks
    predicate pushdown; with a plain projection, each pushed-down filter would parse the JSON again.
    """

    def reparse_oversized(parsed: Column) -> Column:
        corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
        reparsed = _parse_with_corrupt_record(
            sanitize_oversized_tokens(corrupt_record), schema
        )
        return when(_may_exceed_limits(corrupt_record), reparsed).otherwise(parsed)

    def handle_corrupt_record(parsed: Column) -> Column:
        corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
        fields = parsed.dropFields(_CORRUPT_RECORD_COLUMN)
        is_well_formed = _parse_with_corrupt_record(corrupt_record, [])[
            _CORRUPT_RECORD_COLUMN
        ].isNull()
        corrected = _evaluate_once(
            _blank_string_values(corrupt_record),
            lambda blanked_json: _nullify_type_mismatches(fields, blanked_json, schema),
        )
        return when(corrupt_record.isNull(), fields).when(is_well_formed, corrected[0])

    return explode(
        transform(
            _evaluate_once(_parse_with_corrupt_record(text, schema), reparse_oversized),
            handle_corrupt_record,
        )
    )


def _may_exceed_limits(text: Column) -> Column:
    # A number has at most three digit runs: integer, fraction and exponent.
    has_long_digit_run = (octet_length(text) > _MAX_NUMBER_LENGTH) & text.rlike(
        f"[0-9]{{{_MAX_NUMBER_LENGTH // 4}}}"
    )
    return (octet_length(text) > _MAX_NAME_BYTES) | has_long_digit_run


def _is_overlong_name(token: Column) -> Column:
    return (
        (octet_length(token) > _MAX_NAME_BYTES)
        & token.endswith(":")
        & token.rlike("\\A[\"']")
    )


def _name_placeholder(token: Column) -> Column:
    return sha2(token, 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``[func(value)]``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)


def _parse_with_corrupt_record(text: Column, fields: Iterable[StructField]) -> Column:
    schema = StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    return from_json(
        text, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def _blank_string_values(text: Column) -> Column:
    """Empty all string values so they cannot be mistaken for objects or arrays."""
    return regexp_replace(text, _NAME_OR_STRING_VALUE, "$1$2$2")


def _nullify_type_mismatches(
    parsed: Column, blanked_json: Column, schema: StructType
) -> Column:
    """Set each struct or array field to null if its last value in the JSON has a different type."""
    result = parsed
    for field in schema:
        if not isinstance(field.dataType, StringType):
            last_raw_value = from_json(blanked_json, f"`{field.name}` string")[
                field.name
            ]
            value = parsed[field.name]
            if isinstance(field.dataType, StructType):
                value = _nullify_type_mismatches(value, last_raw_value, field.dataType)
            expected_prefix = "[" if isinstance(field.dataType, ArrayType) else "{"
            result = result.withField(
                field.name, when(last_raw_value.startswith(expected_prefix), value)
            )
    return result
