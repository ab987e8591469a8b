"""Parse numbers and RSVP responses from string fields. Invalid values yield null instead of raising an error."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    hll_sketch_agg,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

RECENCY_TYPE = (
    "struct<answered_ms: bigint, timestamp: timestamp, partition: int, offset: bigint>"
)


def parse_unsigned_int(col_name: str, max_digits: int) -> Column:
    """Parse the column as a bigint, or return null unless it consists solely of 1 to ``max_digits`` ASCII digits."""
    text = col(col_name)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_id(col_name: str) -> Column:
    return parse_unsigned_int(col_name, 18)


def parse_epoch_millis(col_name: str) -> Column:
    return parse_unsigned_int(col_name, 13)


def guest_count() -> Column:
    return parse_unsigned_int("guests", 3)


def is_yes() -> Column:
    """Check whether the response is exactly ``yes``. Returns false for null."""
    return col("response").eqNullSafe("yes")


def is_no() -> Column:
    """Check whether the response is exactly ``no``. Returns false for null."""
    return col("response").eqNullSafe("no")


def announced_guests() -> Column:
    """Return the guest count for a ``yes`` response, or 0 for any other response or an invalid count."""
    return coalesce(when(is_yes(), guest_count()), lit(0))


def recency() -> Column:
    """Return a sort key that orders messages from oldest to latest with no ties.

    Sorts by response time (invalid values first), then by record timestamp, partition and offset.
    """
    answered_ms = coalesce(parse_epoch_millis("mtime"), lit(-1))
    return struct(answered_ms.alias("answered_ms"), "timestamp", "partition", "offset")


def sortable_recency() -> Column:
    """Encode `recency` as an order-preserving string: each field in hexadecimal with its sign bit flipped."""
    parts = (
        recency()["answered_ms"],
        unix_micros("timestamp"),
        col("partition"),
        col("offset"),
    )
    return concat(
        *(
            lpad(F.hex(part.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")
            for part in parts
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # F.lower is much faster, but is only equivalent for ASCII input.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def delay_ms() -> Column:
    """Return the delay from the response time to the record timestamp, or null if the response time is invalid."""
    return unix_millis("timestamp") - parse_epoch_millis("mtime")


def hll_sketch(col_name: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch (about 4 KB, with 1% typical error).

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(xxhash64(col_name), 13)


def value_digest() -> Column:
    """Return the record value's 32-byte SHA-256 digest. Duplicates share a digest, and collisions are negligible."""
    return unhex(sha2("value", 256))
