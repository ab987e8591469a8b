"""Explicit schemas for feed lines, topic records, messages and the two stores. No schema is inferred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


TOPIC_LIST_TYPE = ArrayType(StructType(_string_fields("urlkey", "topic_name")))

# Wire schema of an RSVP message. Every leaf field is read as a string and may be missing.
MESSAGE_SCHEMA = StructType(
    [
        StructField(
            "venue", StructType(_string_fields("venue_name", "lon", "lat", "venue_id"))
        ),
        *_string_fields("visibility", "response", "guests"),
        StructField(
            "member", StructType(_string_fields("member_id", "photo", "member_name"))
        ),
        *_string_fields("rsvp_id", "mtime"),
        StructField(
            "event",
            StructType(_string_fields("event_name", "event_id", "time", "event_url")),
        ),
        StructField(
            "group",
            StructType(
                [
                    StructField("group_topics", TOPIC_LIST_TYPE),
                    *_string_fields(
                        "group_city", "group_country", "group_id", "group_name"
                    ),
                    *_string_fields(
                        "group_lon", "group_urlname", "group_state", "group_lat"
                    ),
                ]
            ),
        ),
    ]
)

# Counts identify a group by these six string columns, not by its id.
DESCRIPTION_COLUMNS = (
    "group_name",
    "group_country",
    "group_state",
    "group_city",
    "group_lat",
    "group_lon",
)
COUNT_KEY = (*DESCRIPTION_COLUMNS, "response")
LOCATION_COLUMNS = ("group_country", "group_state", "group_city")

# The leaf fields persisted in the detail store, in column order.
DETAIL_COLUMNS = (
    *DESCRIPTION_COLUMNS,
    "group_id",
    "group_topics",
    "member_name",
    "response",
    "guests",
    "venue_name",
    "lon",
    "lat",
    "venue_id",
    "visibility",
    "member_id",
    "event_name",
    "event_id",
    "time",
    "event_url",
)

# Identifies a member's RSVP to an event; a member may respond more than once.
MEMBER_EVENT_KEY = ("member_id", "event_id")
GROUP_MEMBER_KEY = ("group_id", "member_id")

# Identifies a record within its topic.
POSITION_COLUMNS = ("partition", "offset")
# Identifies a micro-batch of one output; each run numbers its batches from 0.
BATCH_KEY = ("run_id", "batch_id")


def _build_leaf_paths() -> dict[str, str]:
    paths = {}
    for field in MESSAGE_SCHEMA:
        if isinstance(field.dataType, StructType):
            paths.update(
                {leaf: f"{field.name}.{leaf}" for leaf in field.dataType.names}
            )
        else:
            paths[field.name] = field.name
    return paths


# Maps each leaf field name to its dotted path in a message. The topic list counts as one leaf.
LEAF_PATHS = _build_leaf_paths()


def prune_message_schema(leaf_fields: Iterable[str]) -> StructType:
    """Prune the message schema to ``leaf_fields``, so the parser skips all other fields."""
    requested = set(leaf_fields)
    if unknown := requested - LEAF_PATHS.keys():
        raise ValueError(f"not leaves of a message: {sorted(unknown)}")
    fields = []
    for field in MESSAGE_SCHEMA:
        if isinstance(field.dataType, StructType):
            if selected := [leaf for leaf in field.dataType if leaf.name in requested]:
                fields.append(StructField(field.name, StructType(selected)))
        elif field.name in requested:
            fields.append(field)
    return StructType(fields)


def build_leaf_ddl(leaf_fields: Iterable[str]) -> str:
    """Build DDL column definitions for a table that stores ``leaf_fields`` unchanged."""
    types = {"group_topics": TOPIC_LIST_TYPE.simpleString()}
    return ", ".join(f"{leaf} {types.get(leaf, 'string')}" for leaf in leaf_fields)


FEED_DDL = (
    "line_id bigint, connection_id bigint, received_at timestamp, line_text string"
)
POSITION_DDL = "partition int, offset bigint"
RECORD_DDL = f"key binary, value binary, topic string, {POSITION_DDL}, timestamp timestamp, timestampType int"
HEADERS_TYPE = "array<struct<key: string, value: binary>>"
DETAIL_DDL = f"{build_leaf_ddl(DETAIL_COLUMNS)}, batch_id bigint"
COUNT_DDL = f"{build_leaf_ddl(COUNT_KEY)}, response_count bigint, batch_id bigint"
BATCH_DDL = "run_id bigint, batch_id bigint"
BATCH_LOG_DDL = f"{BATCH_DDL}, partition int, start_offset bigint, end_offset bigint, committed_at timestamp"
ARCHIVE_DDL = f"{POSITION_DDL}, timestamp timestamp, message string"
REJECTED_DDL = "line_id bigint, received_at timestamp, line_text string"
