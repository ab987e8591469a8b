"""Venue usage metrics, geospatial analysis and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    replace,
    struct,
    when,
)

from rollcall.functions.geo import distance_km, parse_point
from rollcall.functions.values import ascii_lower, is_yes
from rollcall.operators.components import with_component_totals
from rollcall.operators.spatial import nearest_neighbours, build_proximity_edges
from rollcall.sources import tables
from rollcall.storage import materialize


def summarize_venues(details: DataFrame) -> DataFrame:
    """Count distinct events, groups and visitors per venue, and find its event with the most visitors."""
    visits = details.filter("venue_id IS NOT NULL").select(
        "venue_id",
        "event_id",
        "group_id",
        when(is_yes(), col("member_id")).alias("visitor"),
    )
    top_events = (
        visits.dropna(subset=["event_id", "visitor"])
        .groupBy("venue_id", "event_id")
        .agg(count_distinct("visitor").alias("visitors"))
        .groupBy("venue_id")
        .agg(
            F.min(struct(-col("visitors"), "event_id"))["event_id"].alias(
                "top_event_id"
            ),
            F.max("visitors").alias("top_event_visitors"),
        )
    )
    totals = visits.groupBy("venue_id").agg(
        count_distinct("event_id").alias("event_count"),
        count_distinct("group_id").alias("group_count"),
        count_distinct("visitor").alias("visitors"),
    )
    return totals.join(top_events, "venue_id", "left").fillna({"top_event_visitors": 0})


def venue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each venue's event, group and visitor counts, and its best-attended event."""
    return summarize_venues(tables.rsvp_details(spark, data_dir))


def compute_venue_distances(
    details: DataFrame, far_threshold_km: float = 50.0
) -> DataFrame:
    """Aggregate group-to-venue distances per group, over rows where both have valid coordinates."""
    return (
        details.filter("group_id IS NOT NULL")
        .select(
            "group_id",
            parse_point("group_lat", "group_lon").alias("home"),
            parse_point("lat", "lon").alias("venue"),
        )
        .select("group_id", distance_km(col("home"), col("venue")).alias("km"))
        .groupBy("group_id")
        .agg(
            count("km").alias("located_rows"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
            count_if(col("km") > far_threshold_km).alias("far_rows"),
        )
        .filter("located_rows > 0")
    )


def venue_distance_from_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's distance to its venues, to check whether its coordinates reflect where it meets."""
    return compute_venue_distances(tables.rsvp_details(spark, data_dir))


def get_venue_coordinates(details: DataFrame) -> DataFrame:
    """Return each venue's most frequent valid coordinates, as ``venue_id`` and ``place``."""
    return (
        details.filter(
            col("venue_id").isNotNull() & parse_point("lat", "lon").isNotNull()
        )
        .groupBy("venue_id", "lat", "lon")
        .count()
        .groupBy("venue_id")
        .agg(F.min(struct(-col("count"), "lat", "lon")).alias("usual"))
        .select("venue_id", parse_point("usual.lat", "usual.lon").alias("place"))
    )


def find_nearest_venues(
    details: DataFrame, k: int = 3, radius_km: float = 2.0
) -> DataFrame:
    """Find up to ``k`` nearest neighbours within ``radius_km`` of each venue."""
    points = get_venue_coordinates(details).withColumnRenamed("venue_id", "id")
    return nearest_neighbours(points, k, radius_km).withColumnRenamed("id", "venue_id")


def nearest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three alternatives within walking distance (2 km) of each venue."""
    return find_nearest_venues(tables.rsvp_details(spark, data_dir))


def merge_venues(details: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Merge venue ids into connected components, linking records with the same name within ``radius_km``.

    Name matching ignores spaces and ASCII case.
    """
    venues = (
        details.filter("venue_id IS NOT NULL")
        .select("venue_id", "venue_name", "lat", "lon")
        .distinct()
    )
    normalized_name = nullif(ascii_lower(replace("venue_name", lit(" "))), lit(""))
    points = materialize(
        venues.select(
            "venue_id",
            normalized_name.alias("key"),
            parse_point("lat", "lon").alias("place"),
        )
    )
    return with_component_totals(
        points.select("venue_id").distinct(),
        "venue_id",
        build_proximity_edges(
            points.dropna().withColumnRenamed("venue_id", "id"), radius_km
        ),
        merged_id=F.min("venue_id"),
        merged_size=count("*"),
    )


def merge_duplicate_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate ids of the same venue to one canonical id."""
    return merge_venues(tables.rsvp_details(spark, data_dir))
