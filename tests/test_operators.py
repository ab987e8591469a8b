"""Compare the shared operators with brute-force results, using thresholds low enough to exercise hot-key handling."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from rollcall.functions.clock import floor_div
from rollcall.operators.communities import find_communities
from rollcall.operators.components import label_components
from rollcall.operators.joins import tiled_join
from rollcall.operators.ordered import (
    SLICE_COLUMN,
    aggregate_preceding,
    slice_by_width,
    slice_evenly,
)
from rollcall.operators.pagerank import pagerank
from rollcall.operators.pairs import find_overlapping_pairs
from rollcall.operators.similarity import find_similar_pairs
from rollcall.operators.spatial import nearest_neighbours, build_proximity_edges
from tests.brute_force import (
    exact_pagerank,
    great_circle_km,
    modularity,
    exact_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows

SETS_DDL = "owner int, element int"
POINTS_DDL = "id int, key string, place struct<lat: double, lon: double>"


def test_floor_division_is_exact_for_positive_and_negative_values(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in numbers], "n bigint")
    assert collect_sorted_rows(df.select("n", floor_div(col("n"), 7))) == [
        (number, number // 7) for number in numbers
    ]


@pytest.mark.parametrize("fold", [F.sum, F.max, F.min])
@pytest.mark.parametrize("evenly", [False, True])
def test_sliced_aggregation_matches_single_window(spark, fold, evenly):
    df = spark.range(-2000, 2000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 != 0 THEN string(id % 50) END AS key",
        "id",
        "IF(id % 5 = 0 OR id BETWEEN 0 AND 400, null, hash(id) % 100) AS value",
    )
    sliced_df = (
        slice_evenly(df, ["key"], ["id"]) if evenly else slice_by_width(df, "id", 100)
    )
    assert sliced_df.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 1
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        aggregate_preceding(sliced_df, ["key"], ["id"], fold, col("value"), "folded"),
        collect_sorted_rows(df.withColumn("folded", fold("value").over(window))),
    )


def test_multiple_aggregations_match_windows_with_all_null_slices(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) AS key", "id", "IF(id < 350, null, hash(id)) AS value"
    )
    sliced_df = slice_by_width(df, "id", 100)
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        aggregate_preceding(
            sliced_df,
            ["key"],
            ["id"],
            F.max,
            col("value"),
            "highest",
            before=(F.sum, lit(1)),
        ),
        collect_sorted_rows(
            df.select("*", F.max("value").over(window), F.sum(lit(1)).over(window))
        ),
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).selectExpr(
        "IF(id < 200, 0, nullif(id % 20, 19)) AS key", "id DIV 2 AS a"
    )
    right_df = spark.range(300).selectExpr(
        "IF(id < 100, 0, IF(id < 200, -1, id % 30)) AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=16)
    assert_same_rows(joined_df, collect_sorted_rows(left_df.join(right_df, "key")))
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def make_sets_df(spark, sets: dict[int, set[int]]):
    return spark.createDataFrame(
        [(owner, element) for owner in sets for element in sets[owner]], SETS_DDL
    )


@pytest.mark.parametrize(
    ("min_shared", "widespread_above"), [(1, 0), (2, 0), (2, 10), (3, 10), (3, 1000)]
)
def test_overlapping_pairs_are_exact(spark, min_shared, widespread_above):
    rng = random.Random(2)
    hot_elements = [100, 101, 102, 103]
    sets = {
        owner: {
            *rng.sample(range(40), rng.randrange(6)),
            *rng.sample(hot_elements, rng.randrange(5)),
        }
        for owner in range(60)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    assert_same_rows(
        find_overlapping_pairs(make_sets_df(spark, sets), min_shared, widespread_above),
        expected,
    )


def test_element_in_every_set_does_not_cause_join_explosion(spark):
    # Generating all pairs of these owners would produce 20 billion rows.
    num_owners = 200_000
    sets_df = spark.range(num_owners).selectExpr(
        "id AS owner", "explode(array(-1, id DIV 2)) AS element"
    )
    summary_df = find_overlapping_pairs(sets_df, 2).selectExpr(
        "count(*)", "max(owner_b - owner_a)", "min(shared)"
    )
    assert collect_sorted_rows(summary_df) == [(num_owners // 2, 1, 2)]


def test_similar_pairs_have_perfect_precision_and_high_recall(spark):
    rng = random.Random(3)
    sets = {
        owner: {
            owner % 4 * 100 + n for n in rng.sample(range(11), rng.randrange(3, 12))
        }
        for owner in range(200)
    }
    expected = {
        (a, b, len(sets[a] & sets[b]), jaccard)
        for a, b in itertools.combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 5
        and (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
    }
    results = collect_sorted_rows(
        find_similar_pairs(make_sets_df(spark, sets), 0.8, min_size=5)
    )
    assert len(results) == len(set(results)) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} < set(results) <= expected


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1400)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges = chain + star + random_edges + chain[:5] + [(7, 7)]
    components = defaultdict(set)
    for node, label in label_components(
        spark.createDataFrame(edges, "node_a int, node_b int")
    ).collect():
        components[label].add(node)
    assert set(map(frozenset, components.values())) == exact_connected_components(edges)


@pytest.mark.parametrize("edges_per_part", [8, 10**6])
def test_pagerank_matches_exact_solution(spark, edges_per_part):
    rng = random.Random(5)
    weights = Counter(
        (rng.choice([0, rng.randrange(40)]), rng.randrange(50)) for _ in range(150)
    )
    weights.update([(60, 61), (61, 60), *((node, node + 1) for node in range(62, 75))])
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    scores_df = pagerank(
        spark.range(80).selectExpr("int(id) AS node"),
        spark.createDataFrame(edges, "source int, target int, weight bigint"),
        edges_per_part=edges_per_part,
    )
    assert_same_rows(scores_df, exact_pagerank(range(80), edges).items())


def test_communities_recover_planted_partition(spark):
    rng = random.Random(6)
    edges = [
        (a, b, rng.randrange(1, 4))
        for a, b in itertools.combinations(range(90), 2)
        if rng.random() < (0.6 if a // 15 == b // 15 else 0.02)
    ]
    edges_df = spark.createDataFrame(edges, "node_a int, node_b int, weight bigint")
    results = find_communities(edges_df, links_per_part=8).collect()
    planted_modularity = modularity(edges, {node: node // 15 for node in range(90)})
    assert (
        modularity(edges, {row.node: row.community for row in results})
        >= 0.95 * planted_modularity
    )
    assert sum(row.degree for row in results) == 2 * sum(weight for *_, weight in edges)


def test_node_pairs_merge_instead_of_swapping_labels(spark):
    edges_df = spark.createDataFrame(
        [(1, 2, 5), (3, 4, 5)], "node_a int, node_b int, weight bigint"
    )
    community = dict(find_communities(edges_df).select("node", "community").collect())
    assert community[1] == community[2] != community[3] == community[4]


def test_hub_node_does_not_merge_adjacent_communities(spark):
    clique_edges = [
        (a, b, 4) for a, b in itertools.combinations(range(15), 2) if a // 3 == b // 3
    ]
    hub_edges = [(node, 99, 3) for node in range(15)]
    edges_df = spark.createDataFrame(
        clique_edges + hub_edges, "node_a int, node_b int, weight bigint"
    )
    community = dict(find_communities(edges_df).select("node", "community").collect())
    assert all(community[a] == community[b] for a, b, _ in clique_edges)
    assert len({community[node] for node in range(15)}) == 5


def generate_nearby_points(
    rng: random.Random, centre: tuple[float, float], max_offset: float, count: int
) -> list[tuple[float, float]]:
    def sample_point() -> tuple[float, float]:
        lat, lon = (
            degrees + rng.uniform(-max_offset, max_offset) for degrees in centre
        )
        return min(lat, 90.0), (lon + 180) % 360 - 180

    return [sample_point() for _ in range(count)]


def test_nearest_neighbours_at_every_density(spark):
    rng = random.Random(7)
    centres = [(48.0, 16.0), (0.0, 180.0), (89.999, 0.0), (0.0, 0.0)]
    max_offsets = [0, 1e-8, 1e-4, 0.01, 0.1]
    coords = [
        coord
        for centre in centres
        for max_offset in max_offsets
        for coord in generate_nearby_points(rng, centre, max_offset, 25)
    ]
    rng.shuffle(coords)
    expected = []
    for point_id, coord in enumerate(coords):
        distances = (
            (great_circle_km(coord, other), other_id)
            for other_id, other in enumerate(coords)
            if other_id != point_id
        )
        nearest = sorted(
            (math.floor(km * 1e6 + 0.5), other_id, km)
            for km, other_id in distances
            if km <= 2
        )[:3]
        expected += [
            (point_id, rank, other_id, km)
            for rank, (_, other_id, km) in enumerate(nearest, 1)
        ]
    points_df = spark.createDataFrame(
        [(i, None, coord) for i, coord in enumerate(coords)], POINTS_DDL
    ).drop("key")
    assert_same_rows(nearest_neighbours(points_df, 3, 2.0), expected)


def test_nearest_neighbours_in_dense_cluster_do_not_compare_all_pairs(spark):
    # 90,000 points within a kilometre of each other, plus 90,000 more that duplicate one of those locations.
    grid_size = 300
    ids_df = spark.range(2 * grid_size**2).selectExpr(
        "id", f"IF(id < {grid_size**2}, id, 0) AS n"
    )
    lat = f"10 + n DIV {grid_size} * 1e-5"
    lon = f"10 + n % {grid_size} * 1e-5"
    points_df = ids_df.selectExpr("id", f"struct({lat} AS lat, {lon} AS lon) AS place")
    count, max_distance_km = (
        nearest_neighbours(points_df, 3, 2.0)
        .selectExpr("count(*)", "max(distance_km)")
        .first()
    )
    assert count == 3 * 2 * grid_size**2
    assert max_distance_km < 0.002


@pytest.mark.parametrize("compare_up_to", [1, 1024])
def test_proximity_edges_match_brute_force_components(spark, compare_up_to):
    rng = random.Random(8)
    coords = generate_nearby_points(
        rng, (48.0, 16.0), 0.008, 300
    ) + generate_nearby_points(rng, (0.0, 180.0), 0.005, 150)
    # Dense clusters whose nearest points are just under or over 100 metres apart.
    for lat_offset in np.cumsum([0.00106, 0.00107, 0.00108, 0.00109, 0.0011, 0.00111]):
        coords += generate_nearby_points(
            rng, (20 + float(lat_offset), 20.0), 0.0001, 40
        )
    points = [
        (point_id, rng.choice("aab"), coord) for point_id, coord in enumerate(coords)
    ]
    expected_edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if a[1] == b[1] and great_circle_km(a[2], b[2]) <= 0.1
    ]
    edges = collect_sorted_rows(
        build_proximity_edges(
            spark.createDataFrame(points, POINTS_DDL), 0.1, compare_up_to
        )
    )
    self_loops = [(point_id, point_id) for point_id in range(len(points))]
    assert exact_connected_components(edges + self_loops) == exact_connected_components(
        expected_edges + self_loops
    )


def test_dense_clusters_with_one_key_need_about_one_edge_per_point(spark):
    # Two square grids of 62,500 points each, 101 metres apart.
    grid_size = 250
    lat = f"10 + id DIV {grid_size} * 4e-6 + id DIV {grid_size**2} * 9.05e-4"
    lon = f"10 + id % {grid_size} * 4e-6"
    points_df = spark.range(2 * grid_size**2).selectExpr(
        "id", "'hall' AS key", f"struct({lat} AS lat, {lon} AS lon) AS place"
    )
    edges = collect_sorted_rows(build_proximity_edges(points_df, 0.1))
    assert len(edges) < 1.1 * 2 * grid_size**2
    assert exact_connected_components(edges) == {
        frozenset(range(grid_size**2)),
        frozenset(range(grid_size**2, 2 * grid_size**2)),
    }
