"""Column expressions for ``group_topics``, the nested array of a group's interests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, array_join, col, lit, transform


def topic_keys() -> Column:
    """Return the distinct non-null ``urlkey`` values in ``group_topics``."""
    return array_except(col("group_topics.urlkey"), array(lit(None).cast("string")))


def topics_as_text() -> Column:
    """Serialize topics as ``|``-delimited ``urlkey=topic_name`` entries, for sinks without nested types.

    Nulls within the array become empty strings; a null array stays null.
    """

    def format_topic(topic: Column) -> Column:
        return array_join(array(topic["urlkey"], topic["topic_name"]), "=", "")

    return array_join(transform("group_topics", format_topic), "|")
