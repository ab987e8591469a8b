"""Group summaries, location rollups, and analysis of key conflicts caused by counting by description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from rollcall.functions.values import announced_guests, is_no, is_yes
from rollcall.operators.components import build_star_edges, with_component_totals
from rollcall.operators.joins import lookup_join, with_totals
from rollcall.operators.messages import extract_leaf_fields
from rollcall.operators.ordered import SLICE_COLUMN, slice_evenly
from rollcall.schema import DESCRIPTION_COLUMNS, LOCATION_COLUMNS, POSITION_COLUMNS
from rollcall.sinks.files import replace_table
from rollcall.sources import tables
from rollcall.storage import materialize, resolve_output_folder


def summarize_groups(details: DataFrame) -> DataFrame:
    """Aggregate response counts by type, yes share, distinct members and events, and guests per group id."""
    yes_count = count_if(is_yes())
    no_count = count_if(is_no())
    return (
        details.filter("group_id IS NOT NULL")
        .groupBy("group_id")
        .agg(
            yes_count.alias("yes_count"),
            no_count.alias("no_count"),
            (count("*") - yes_count - no_count).alias("other_count"),
            try_divide(yes_count, yes_count + no_count).alias("yes_share"),
            count_distinct("member_id").alias("members"),
            count_distinct("event_id").alias("events"),
            F.sum(announced_guests()).alias("guest_total"),
        )
    )


def group_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses per group id. Unlike the running counts, these totals are not split by renames."""
    return summarize_groups(tables.rsvp_details(spark, data_dir))


def roll_up_by_location(details: DataFrame) -> DataFrame:
    """Roll up response and group counts by city, state, country and world; ``level`` identifies the grain."""
    count_exprs = {
        "response_count": count("response"),
        "yes_count": count_if(is_yes()),
        "no_count": count_if(is_no()),
    }
    level = (
        when(grouping("group_country") == 1, "world")
        .when(grouping("group_state") == 1, "country")
        .when(grouping("group_city") == 1, "state")
        .otherwise("city")
    )
    # Pre-aggregate by group, because the rollup replicates its input once per level.
    group_counts = details.groupBy(*LOCATION_COLUMNS, "group_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        group_counts.rollup(*LOCATION_COLUMNS)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_exprs),
            count_distinct("group_id").alias("group_count"),
        )
        .select("level", *LOCATION_COLUMNS, *count_exprs, "group_count")
    )


def responses_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals of the stored responses at every location level for drill-down analysis."""
    return roll_up_by_location(tables.rsvp_details(spark, data_dir))


def _get_id_description_pairs(details: DataFrame) -> DataFrame:
    """Return the distinct (group id, description) pairs. The description is a struct, so joins on it are null-safe."""
    pairs = (
        details.filter("group_id IS NOT NULL")
        .groupBy("group_id", *DESCRIPTION_COLUMNS)
        .agg(count("*").alias("detail_rows"), count("response").alias("responses"))
    )
    return materialize(
        pairs.withColumn("description", struct(*DESCRIPTION_COLUMNS)).drop(
            *DESCRIPTION_COLUMNS
        )
    )


def find_key_conflicts(details: DataFrame) -> DataFrame:
    """Find pairs where the group id has multiple descriptions or the description has multiple ids."""
    pairs = _get_id_description_pairs(details)
    id_counts = pairs.groupBy("description").agg(count("*").alias("ids_of_description"))
    return (
        lookup_join(
            with_totals(pairs, ["group_id"], descriptions_of_id=count("*")),
            id_counts,
            ["description"],
        )
        .filter("descriptions_of_id > 1 OR ids_of_description > 1")
        .select(
            "group_id",
            "description.*",
            "detail_rows",
            "descriptions_of_id",
            "ids_of_description",
        )
    )


def count_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report group ids and descriptions that do not map one-to-one and therefore distort the counts."""
    return find_key_conflicts(tables.rsvp_details(spark, data_dir))


def cluster_group_ids(details: DataFrame) -> DataFrame:
    """Cluster group ids transitively by shared description. Descriptions with a null name create no edges."""
    pairs = _get_id_description_pairs(details)
    return with_component_totals(
        pairs.groupBy("group_id").agg(F.sum("responses").alias("responses")),
        "group_id",
        build_star_edges(
            pairs.filter("description.group_name IS NOT NULL"),
            "group_id",
            "description",
        ),
        cluster_id=F.min("group_id"),
        cluster_size=count("*"),
        cluster_responses=F.sum("responses"),
    )


def group_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve group identities across name and id changes, and total the responses per cluster."""
    return cluster_group_ids(tables.rsvp_details(spark, data_dir))


def build_description_history(records: DataFrame) -> DataFrame:
    """Build one version for each run of a group's consecutive records with the same description."""
    description_runs = materialize(_find_description_runs_per_slice(records))

    # A run that spans a slice boundary gets the same version in both slices.
    group_window = Window.partitionBy("group_id").orderBy(SLICE_COLUMN)
    is_continuation = (
        col("opening").eqNullSafe(lag("closing").over(group_window)).cast("int")
    )
    version_offsets = (
        description_runs.groupBy("group_id", SLICE_COLUMN)
        .agg(
            min_by("description", "stretch").alias("opening"),
            max_by("description", "stretch").alias("closing"),
            count("*").alias("stretches"),
        )
        .withColumn("begun", col("stretches") - is_continuation)
        .select(
            "group_id",
            SLICE_COLUMN,
            (F.sum("begun").over(group_window) - col("stretches")).alias(
                "versions_before"
            ),
        )
    )

    # Emit each run twice: once for its own version, and once to set the previous version's valid_to.
    is_own_version = col("steps_back") == 0
    return (
        description_runs.join(version_offsets, ["group_id", SLICE_COLUMN])
        .withColumn("steps_back", explode(lit([0, 1])))
        .groupBy(
            "group_id",
            F.expr("int(versions_before + stretch - steps_back)").alias("version"),
        )
        .agg(
            F.max(when(is_own_version, col("description"))).alias("description"),
            F.min(when(is_own_version, col("first_seen"))).alias("valid_from"),
            F.min(when(~is_own_version, col("first_seen"))).alias("valid_to"),
            F.sum(when(is_own_version, col("messages"))).alias("messages"),
        )
        .filter("version > 0")
        .select(
            "group_id", "version", "description.*", "valid_from", "valid_to", "messages"
        )
    )


def _find_description_runs_per_slice(records: DataFrame) -> DataFrame:
    arrival_order = ("timestamp", *POSITION_COLUMNS)
    descriptions = (
        extract_leaf_fields(records, "group_id", *DESCRIPTION_COLUMNS)
        .filter("group_id IS NOT NULL")
        .select(
            "group_id",
            *arrival_order,
            struct(*DESCRIPTION_COLUMNS).alias("description"),
        )
    )
    slice_window = Window.partitionBy("group_id", SLICE_COLUMN).orderBy(*arrival_order)
    return (
        slice_evenly(descriptions, ["group_id"], arrival_order)
        .withColumn(
            "changed",
            ~col("description").eqNullSafe(lag("description").over(slice_window)),
        )
        .withColumn("stretch", count_if("changed").over(slice_window))
        .groupBy("group_id", SLICE_COLUMN, "stretch", "description")
        .agg(F.min("timestamp").alias("first_seen"), count("*").alias("messages"))
    )


def group_description_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Type 2 slowly changing dimension that tracks when each group's count keys changed."""
    versions = build_description_history(tables.topic_records(spark, data_dir))
    return replace_table(
        versions, f"{resolve_output_folder(spark, output_dir)}/group_history"
    )
