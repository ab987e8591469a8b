"""Graph analysis of groups, which are linked by members who respond yes to more than one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rollcall.functions.values import is_yes
from rollcall.operators.communities import find_communities
from rollcall.operators.components import build_star_edges, with_component_totals
from rollcall.operators.joins import with_totals
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import with_previous
from rollcall.operators.pagerank import pagerank
from rollcall.operators.pairs import find_overlapping_pairs
from rollcall.schema import GROUP_MEMBER_KEY
from rollcall.sources import tables
from rollcall.storage import materialize


def get_group_audiences(responses: DataFrame) -> DataFrame:
    """Return the distinct (``group_id``, ``member_id``) pairs with a yes response."""
    return responses.filter(is_yes()).select(*GROUP_MEMBER_KEY).dropna().distinct()


def compute_audience_overlap(details: DataFrame, min_members: int = 2) -> DataFrame:
    """Return group pairs that share at least ``min_members`` audience members, with their Jaccard similarity."""
    return find_overlapping_pairs(
        materialize(get_group_audiences(details).toDF("owner", "element")), min_members
    ).selectExpr(
        "owner_a AS group_a",
        "owner_b AS group_b",
        "shared AS shared_members",
        "size_a AS members_a",
        "size_b AS members_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def group_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups with overlapping audiences as candidates for cross-promotion."""
    return compute_audience_overlap(tables.rsvp_details(spark, data_dir))


def detect_audience_communities(details: DataFrame) -> DataFrame:
    """Detect communities in the `compute_audience_overlap` graph, labeling each with its smallest group id."""
    edges = compute_audience_overlap(details).selectExpr(
        "group_a AS node_a", "group_b AS node_b", "shared_members AS weight"
    )
    communities = with_totals(
        find_communities(edges), ["community"], community_id=F.min("node")
    )
    return communities.selectExpr(
        "node AS group_id", "degree AS weighted_degree", "community_id"
    )


def group_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of groups from shared members only, without using location."""
    return detect_audience_communities(tables.rsvp_details(spark, data_dir))


def find_audience_components(details: DataFrame) -> DataFrame:
    """Find the connected components of the bipartite group-member graph, with each component's size.

    Each member is counted under their smallest group id and links that group to their other groups. This
    produces a group-only graph that is much smaller than the bipartite one.
    """
    edges = materialize(
        build_star_edges(
            materialize(get_group_audiences(details)), "group_id", "member_id"
        )
        .groupBy("node_a", "node_b")
        .count()
    )
    self_loop_count = when(col("node_a") == col("node_b"), col("count"))
    return with_component_totals(
        edges.groupBy(col("node_a").alias("group_id")).agg(
            F.sum(self_loop_count).alias("members")
        ),
        "group_id",
        edges,
        component_id=F.min("group_id"),
        component_groups=count("*"),
        component_members=F.sum("members"),
    )


def member_group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of groups linked by shared members."""
    return find_audience_components(tables.rsvp_details(spark, data_dir))


def compute_group_pagerank(records: DataFrame) -> DataFrame:
    """Compute PageRank over member transitions between groups, ordered by each member's first yes per group."""
    first_yes_times = (
        extract_leaf_fields(records, *GROUP_MEMBER_KEY, "response")
        .filter(is_yes())
        .dropna(subset=GROUP_MEMBER_KEY)
        .groupBy(*GROUP_MEMBER_KEY)
        .agg(F.min("timestamp").alias("joined_at"))
    )
    # A member's first group has a null source; those rows keep groups without edges in the node set.
    transitions = materialize(
        with_previous(first_yes_times, ["member_id"], ["joined_at", "group_id"])
        .groupBy(
            col("previous.group_id").alias("source"), col("group_id").alias("target")
        )
        .agg(count("previous").alias("weight"))
    )
    nodes = materialize(
        transitions.groupBy(col("target").alias("node")).agg(
            F.sum("weight").alias("in_weight")
        )
    )
    scores = pagerank(nodes.select("node"), transitions.filter("source IS NOT NULL"))
    return nodes.join(scores, "node").withColumnRenamed("node", "group_id")


def group_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each group's influence by its incoming member transitions from other highly ranked groups."""
    return compute_group_pagerank(tables.topic_records(spark, data_dir))
