"""Exact spherical distance joins that avoid quadratic cost in dense areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
)

from rollcall.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    to_cartesian,
    z_order,
)
from rollcall.operators.joins import lookup_join, suffix_columns, tiled_join
from rollcall.operators.ordered import SLICE_COLUMN, slice_evenly, top_per_key
from rollcall.storage import materialize, materialize_with_stats

MILLIMETRE_KM = 1e-6

_LEVEL_FACTOR = 4
_FINEST_LEVEL = 10
_MAX_SPLITS = 20


def _grid_cell(location_col: str, cell_size_km: Column | float) -> Column:
    """Return the 3D grid cell that contains the location."""
    return struct(
        *(
            floor(km / cell_size_km).alias(axis)
            for axis, km in to_cartesian(col(location_col)).items()
        )
    )


def _explode_grid_cells(
    df: DataFrame,
    low: dict[str, Column],
    high: dict[str, Column],
    cell_size_km: Column | float,
    output_col: str,
) -> DataFrame:
    """Explode each row into one row per grid cell intersecting the bounding box from ``low`` to ``high``."""
    exploded = df
    for axis in AXES:
        cell_indices = sequence(
            floor(low[axis] / cell_size_km), floor(high[axis] / cell_size_km)
        )
        exploded = exploded.withColumn(axis, explode(cell_indices))
    return exploded.select(*df.columns, struct(*AXES).alias(output_col))


def nearest_neighbours(points: DataFrame, k: int, within_km: float) -> DataFrame:
    """Find up to ``k`` nearest neighbours within ``within_km`` for each row of ``id`` and ``place``.

    Returns ``id``, ``rank``, ``neighbour_id`` and ``distance_km``, ranked by distance rounded to millimetres
    and then by ID. Co-located points share one search. Each location uses an adaptive search radius and a
    matching grid resolution, so dense areas cost no more per point than sparse ones.
    """
    points = materialize(points)
    # Only the k + 1 lowest IDs at a location can be selected as neighbours.
    lowest_ids = top_per_key(points, ["place"], ["id"], k + 1)
    locations = lowest_ids.groupBy("place").agg(collect_list("id").alias("ids"))
    locations = materialize(_with_search_radius(locations, k, within_km))

    cell_size_km = within_km / F.pow(lit(_LEVEL_FACTOR), "level")
    centre = to_cartesian(col("place"))
    low, high = (
        {axis: centre[axis] + sign * col("radius_km") for axis in AXES}
        for sign in (-1, 1)
    )
    search_cells = materialize(
        _explode_grid_cells(locations.drop("ids"), low, high, cell_size_km, "cell")
    )
    levels = [row.level for row in locations.select("level").distinct().collect()]
    targets = locations.select(
        col("place").alias("other_place"),
        "ids",
        explode(lit(levels).cast("array<int>")).alias("level"),
    ).withColumn("cell", _grid_cell("other_place", cell_size_km))
    targets = materialize(
        targets.join(
            search_cells.select("level", "cell").distinct(),
            ["level", "cell"],
            "left_semi",
        )
    )

    nearest_first = [F.round(col("distance_km") * 1e6), "neighbour_id"]
    candidates = (
        tiled_join(search_cells, targets, ["level", "cell"])
        .withColumn("distance_km", distance_km(col("place"), col("other_place")))
        .filter(col("distance_km") <= least("radius_km", lit(within_km)))
        .select("place", explode("ids").alias("neighbour_id"), "distance_km")
    )
    # Keep k + 1 candidates to allow for the self-match, which is removed below.
    nearest_per_location = top_per_key(
        candidates, ["place"], nearest_first, k + 1
    ).drop("rank")
    neighbours = lookup_join(points, nearest_per_location, ["place"]).filter(
        "id != neighbour_id"
    )
    return top_per_key(neighbours, ["id"], nearest_first, k).select(
        "id", "rank", "neighbour_id", "distance_km"
    )


def _with_search_radius(locations: DataFrame, k: int, within_km: float) -> DataFrame:
    """Add a search radius covering the ``k`` nearest locations within ``within_km``, and a matching grid level.

    Any ``k`` other locations give an upper bound on the radius; neighbours on a Z-order curve give a tight one.
    """
    z_order_window = Window.partitionBy(SLICE_COLUMN).orderBy("curve")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    curve_neighbours = array(
        *(lag("place", offset).over(z_order_window) for offset in offsets)
    )
    distances = array_sort(
        transform("beside", lambda neighbour: distance_km(col("place"), neighbour))
    )
    level = floor(log(float(_LEVEL_FACTOR), within_km / col("radius_km")))
    return (
        slice_evenly(
            locations.withColumn("curve", z_order(col("place"))), [], ["curve"]
        )
        .withColumn("beside", curve_neighbours)
        .withColumn(
            "radius_km",
            least(get(distances, k - 1), lit(within_km)) + 2 * MILLIMETRE_KM,
        )
        .withColumn(
            "level", least(greatest(level, lit(0)), lit(_FINEST_LEVEL)).cast("int")
        )
        .select("place", "ids", "radius_km", "level")
    )


def build_proximity_edges(
    points: DataFrame, within_km: float, max_comparisons: int = 1024
) -> DataFrame:
    """Build edges with the same connected components as linking all same-key points within ``within_km``.

    ``points`` has ``id``, ``key`` and ``place``; the result has ``node_a`` and ``node_b``. Grid cells are small
    enough that all points in a cell are connected, so two nearby cells need only one pair of points in
    range. Bounding boxes or sample points usually resolve this. Otherwise, points are compared pairwise
    if that takes at most ``max_comparisons`` checks, and both cells are subdivided if it takes more.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(within_km / (2 * EARTH_RADIUS_KM))
    cell_size_km = 0.999 * chord_km / math.sqrt(len(AXES))
    indexed_points, cells = _assign_grid_cells(points, cell_size_km)
    edges = indexed_points.join(cells, ["key", "cube"]).select("id", "sample.id")
    pairs = _find_nearby_cell_pairs(cells, within_km, cell_size_km)

    for depth in range(_MAX_SPLITS + 1):
        pairs = _judge(
            pairs, within_km, max_comparisons if depth < _MAX_SPLITS else math.inf
        )
        edges = edges.union(_link_cell_pairs(pairs, indexed_points, within_km))
        # One edge connects two top-level cells, so their remaining descendant pairs can be skipped.
        root_pair = struct(
            "key", _ancestor_cell("cube_a", depth), _ancestor_cell("cube_b", depth)
        ).alias("whole")
        linked_roots = pairs.filter("verdict = 'linked'").select(root_pair)
        unresolved = (
            pairs.filter("verdict = 'split'")
            .select("*", root_pair)
            .join(linked_roots, "whole", "left_anti")
        )
        if unresolved.isEmpty():
            break
        cell_size_km /= 2
        indexed_points, cells = _assign_grid_cells(points, cell_size_km)
        pairs = _expand_cell_pairs(
            unresolved, cells.withColumn("parent", _ancestor_cell("cube", 1)), "parent"
        )
    return edges.toDF("node_a", "node_b")


def _judge(pairs: DataFrame, within_km: float, max_comparisons: float) -> DataFrame:
    """Drop out-of-range cell pairs and classify the rest in ``verdict`` as linked, compare or split."""
    samples_in_range = (
        distance_km(col("sample_a.place"), col("sample_b.place")) <= within_km
    )
    within_comparison_limit = (
        col("points_a").cast("double") * col("points_b") <= max_comparisons
    )
    classification = (
        when(samples_in_range, "linked")
        .when(within_comparison_limit, "compare")
        .otherwise("split")
    )
    return materialize_with_stats(
        pairs.filter(
            _bounding_box_distance_km() <= within_km + MILLIMETRE_KM
        ).withColumn("verdict", classification)
    )


def _link_cell_pairs(
    pairs: DataFrame, indexed_points: DataFrame, within_km: float
) -> DataFrame:
    """Return one edge per cell pair found to be connected by its sample points or by pairwise comparison."""
    pairwise_edges = (
        _expand_cell_pairs(pairs.filter("verdict = 'compare'"), indexed_points, "cube")
        .filter(distance_km(col("place_a"), col("place_b")) <= within_km)
        .groupBy("key", "cube_a", "cube_b")
        .agg(F.min("id_a").alias("id_a"), F.min("id_b").alias("id_b"))
    )
    return pairwise_edges.select("id_a", "id_b").union(
        pairs.filter("verdict = 'linked'").select("sample_a.id", "sample_b.id")
    )


def _ancestor_cell(cell_col: str, levels: int) -> Column:
    """Return the cell's ancestor ``levels`` levels up the octree."""
    return struct(
        *(shiftright(f"{cell_col}.{axis}", levels).alias(axis) for axis in AXES)
    )


def _assign_grid_cells(
    points: DataFrame, cell_size_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their grid cell, and a count, sample point and bounding box per key and cell."""
    indexed_points = points.withColumn("cube", _grid_cell("place", cell_size_km))
    position = to_cartesian(col("place"))
    cells = indexed_points.groupBy("key", "cube").agg(
        count("*").alias("points"),
        F.min(struct("id", "place")).alias("sample"),
        struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    return indexed_points, materialize(cells)


def _find_nearby_cell_pairs(
    cells: DataFrame, within_km: float, cell_size_km: float
) -> DataFrame:
    """Find unique pairs of same-key cells that may be in range, by joining on blocks four cells wide."""
    buffer_km = within_km + MILLIMETRE_KM
    low = {axis: col("low_a")[axis] - buffer_km for axis in AXES}
    high = {axis: col("high_a")[axis] + buffer_km for axis in AXES}
    left = _explode_grid_cells(
        suffix_columns(cells, "a", ["key"]), low, high, 4 * cell_size_km, "block"
    )
    right = suffix_columns(cells, "b", ["key"]).withColumn(
        "block", _ancestor_cell("cube_b", 2)
    )
    return left.join(right, ["key", "block"]).filter("cube_a < cube_b")


def _bounding_box_distance_km() -> Column:
    """Return the minimum Euclidean distance between two bounding boxes, a lower bound on great-circle distance."""
    low_a, high_a, low_b, high_b = (
        col(name) for name in ("low_a", "high_a", "low_b", "high_b")
    )
    gaps = (
        greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], lit(0.0))
        for axis in AXES
    )
    return sqrt(sum(gap**2 for gap in gaps))


def _expand_cell_pairs(
    pairs: DataFrame, children: DataFrame, parent_col: str
) -> DataFrame:
    """Expand each cell pair into all pairs of its ``children`` (points or subcells), joined on ``parent_col``."""
    return (
        pairs.selectExpr(
            "key", f"cube_a AS {parent_col}_a", f"cube_b AS {parent_col}_b"
        )
        .join(suffix_columns(children, "a", ["key"]), ["key", f"{parent_col}_a"])
        .join(suffix_columns(children, "b", ["key"]), ["key", f"{parent_col}_b"])
    )
