"""Group recommendations for each member, based on yes RSVPs and location.

Every group belongs to two areas: its city and the global area. Within an area, a group's score is its share
of the area's audience times the number of groups the member has responded to there; the higher of its two
scores is used. Scores therefore preserve each area's ranking, so the search depth is at most the member's
known groups plus the number requested. This gives an exact top k per member without scoring every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from rollcall.functions.clock import floor_div
from rollcall.functions.values import is_yes
from rollcall.operators.joins import lookup_join, tiled_join
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import aggregate_preceding, slice_evenly, top_per_key
from rollcall.plans.networks import get_group_audiences
from rollcall.schema import GROUP_MEMBER_KEY, LOCATION_COLUMNS
from rollcall.sources import tables
from rollcall.storage import materialize, materialize_with_stats

# Id of the area that contains every group; a city's area id is a hash of its location columns.
_GLOBAL_AREA = 0
_PAGE_SIZE = 16


def recommend(details: DataFrame, top_k: int = 5) -> DataFrame:
    """For each member with a yes RSVP, rank the ``top_k`` best groups they have never responded to."""
    interactions = materialize(
        details.dropna(subset=GROUP_MEMBER_KEY)
        .groupBy(*GROUP_MEMBER_KEY)
        .agg(F.max(is_yes()).alias("liked"))
    )
    rankings = _rank_groups_by_area(details, interactions)
    member_areas = (
        lookup_join(
            interactions,
            interactions.filter("liked").select("member_id").distinct(),
            ["member_id"],
        )
        .join(rankings, "group_id")
        .groupBy("member_id", "area")
        .agg(count("*").alias("groups_known"))
    )
    scores = (
        join_top_rankings(
            member_areas.withColumn("depth", col("groups_known") + top_k), rankings
        )
        .groupBy(*GROUP_MEMBER_KEY)
        .agg(F.max(col("groups_known") * col("share")).alias("score"))
        .join(interactions, list(GROUP_MEMBER_KEY), "left_anti")
    )
    top_groups = top_per_key(scores, ["member_id"], [desc("score"), "group_id"], top_k)
    return top_groups.select("member_id", "rank", "group_id")


def join_top_rankings(member_areas: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each row to the ``group_id`` and ``share`` of the top ``depth`` groups in its area.

    Rankings are paginated to limit skew: a member with many known groups needs many pages, each with its own
    join key. An area's first page is a hot key shared by all its members, so the join is tiled.
    """
    entry = struct("position", "group_id", "share")
    pages = rankings.groupBy(
        "area", floor_div(col("position"), _PAGE_SIZE).alias("page")
    )
    required_pages = explode(sequence(lit(0), floor_div(col("depth") - 1, _PAGE_SIZE)))
    return (
        tiled_join(
            materialize(member_areas.withColumn("page", required_pages)),
            pages.agg(sort_array(collect_list(entry)).alias("entries")),
            ["area", "page"],
        )
        .select(*member_areas.columns, inline("entries"))
        .filter("position < depth")
    )


def _rank_groups_by_area(details: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the audience ``share`` and zero-based ``position`` per area of each group with a yes RSVP."""
    group_cities = (
        details.groupBy("group_id", *LOCATION_COLUMNS)
        .count()
        .withColumn("city", xxhash64(to_json(struct(*LOCATION_COLUMNS))))
        .groupBy("group_id")
        .agg(F.max(struct("count", "city"))["city"].alias("city"))
    )
    areas = array("city", lit(_GLOBAL_AREA))
    audience_sizes = (
        interactions.filter("liked")
        .groupBy("group_id")
        .agg(count("*").alias("members"))
    )
    sort_order = [desc("members"), asc("group_id")]
    area_groups = slice_evenly(
        audience_sizes.join(group_cities, "group_id").select(
            "group_id", "members", explode(areas).alias("area")
        ),
        ["area"],
        sort_order,
    )
    positions = aggregate_preceding(
        area_groups, ["area"], sort_order, F.sum, lit(1), "position"
    ).fillna({"position": 0})
    ranked = lookup_join(
        positions,
        area_groups.groupBy("area").agg(F.sum("members").alias("area_members")),
        ["area"],
    )
    return materialize_with_stats(
        ranked.selectExpr(
            "area", "position", "group_id", "members / area_members AS share"
        )
    )


def with_hits(recommendations: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``hit``: whether the member has a yes RSVP for the group in the later ``records``."""
    positives = get_group_audiences(
        extract_leaf_fields(records, *GROUP_MEMBER_KEY, "response")
    ).withColumn("hit", lit(True))
    labelled = recommendations.join(positives, list(GROUP_MEMBER_KEY), "left").fillna(
        {"hit": False}
    )
    return labelled.select(*recommendations.columns, "hit")


def recommend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new groups to each member and flag those the member later said yes to."""
    return with_hits(
        recommend(tables.rsvp_details(spark, data_dir)),
        tables.topic_records(spark, data_dir),
    )
