"""Group topic analysis: topic popularity, topic co-occurrence and group similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
)

from rollcall.functions.topics import topic_keys
from rollcall.functions.values import is_no, is_yes
from rollcall.operators.pairs import find_overlapping_pairs
from rollcall.operators.similarity import find_similar_pairs
from rollcall.sources import tables
from rollcall.storage import materialize


def topic_sets(details: DataFrame) -> DataFrame:
    """Return the distinct (``group_id``, ``urlkey``) pairs, deduplicating topic lists before exploding them."""
    topic_lists = (
        details.filter("group_id IS NOT NULL")
        .select("group_id", "group_topics.urlkey")
        .distinct()
    )
    return (
        topic_lists.withColumn("urlkey", explode_outer("urlkey"))
        .filter("urlkey IS NOT NULL")
        .distinct()
    )


def summarize_topics(details: DataFrame) -> DataFrame:
    """Return each topic's name, row and response counts, and distinct group and member counts."""
    count_exprs = {
        "detail_rows": count("*"),
        "yes_count": count_if(is_yes()),
        "no_count": count_if(is_no()),
    }
    # A group's topic list repeats on every response, so pre-aggregate per list for all metrics except members.
    topic_lists = materialize(
        details.groupBy("group_id", "group_topics").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    topic_names = (
        topic_lists.select(inline("group_topics"))
        .groupBy("urlkey")
        .agg(F.min("topic_name").alias("topic_name"))
    )
    response_counts = (
        topic_lists.withColumn("urlkey", explode(topic_keys()))
        .groupBy("urlkey")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            count_distinct("group_id").alias("group_count"),
        )
    )
    member_counts = (
        details.select("member_id", explode(topic_keys()).alias("urlkey"))
        .groupBy("urlkey")
        .agg(count_distinct("member_id").alias("members"))
    )
    return topic_names.join(response_counts, "urlkey").join(member_counts, "urlkey")


def topic_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's popularity by its group, member and response counts."""
    return summarize_topics(tables.rsvp_details(spark, data_dir))


def find_related_topics(details: DataFrame, min_groups: int = 3) -> DataFrame:
    """Find topic pairs that co-occur in at least ``min_groups`` groups, and compute their lift."""
    group_topics = materialize(
        topic_sets(details).selectExpr("urlkey AS owner", "group_id AS element")
    )
    group_count = group_topics.select("element").distinct().count()
    return find_overlapping_pairs(group_topics, min_groups).select(
        col("owner_a").alias("topic_a"),
        col("owner_b").alias("topic_b"),
        col("shared").alias("groups_both"),
        col("size_a").alias("groups_a"),
        col("size_b").alias("groups_b"),
        (
            col("shared")
            * float(group_count)
            / (col("size_a").cast("double") * col("size_b"))
        ).alias("lift"),
    )


def topic_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring topics for "see also" recommendations."""
    return find_related_topics(tables.rsvp_details(spark, data_dir))


def find_similar_groups(
    details: DataFrame, threshold: float = 0.8, min_topics: int = 5
) -> DataFrame:
    """Find group pairs with topic Jaccard similarity >= ``threshold`` (no false positives, rare false negatives)."""
    group_topics = materialize(topic_sets(details).toDF("owner", "element"))
    return find_similar_pairs(group_topics, threshold, min_topics).selectExpr(
        "owner_a AS group_a",
        "owner_b AS group_b",
        "int(shared) AS shared_topics",
        "jaccard",
    )


def approx_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups with similar topics without an all-pairs comparison."""
    return find_similar_groups(tables.rsvp_details(spark, data_dir))
