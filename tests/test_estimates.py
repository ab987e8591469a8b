"""Approximate and ML jobs, evaluated against exact results or held-out data."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from rollcall.duckdb_sql import get_job_sql
from rollcall.functions.clock import DAY_MS
from rollcall.jobs import JOBS
from rollcall.models.topics import build_topic_vectors
from tests.awkward import generate_edge_case_tables
from tests.brute_force import exact_pagerank, modularity
from tests.support import (
    MONDAY,
    MONDAY_MS,
    make_topic_records,
    assert_same_rows,
    detail,
    make_message,
    query_duckdb,
    collect_sorted_rows,
    write_tables,
)

sample = pytest.mark.sample


@pytest.fixture(params=["awkward_dir", pytest.param("large_sample_dir", marks=sample)])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(request) -> bool:
    """Whether ``data_dir`` has learnable patterns; the edge-case tables are random noise."""
    return request.node.get_closest_marker("sample") is not None


def exact(data_dir: str, query: str) -> list[tuple]:
    return collect_sorted_rows(query_duckdb(data_dir, query))


def group_into_sets(rows: list[tuple]) -> dict[str, set]:
    sets = defaultdict(set)
    for key, element in rows:
        sets[key].add(element)
    return sets


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def assert_close_counts(estimated: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in expected]
    counts = np.array([row[-1] for row in expected])
    errors = np.abs(np.array([row[-1] for row in estimated]) - counts)
    assert np.all(errors <= np.maximum(0.05 * counts, 2))


def test_members_by_place(spark, data_dir):
    expected_sql = """
        SELECT group_country, group_state, group_city, count(*), count(DISTINCT member_id)
        FROM topic_messages WHERE member_id IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_rows(JOBS["approx_members_by_place"](spark, data_dir)),
        exact(data_dir, expected_sql),
    )


def test_weekly_topic_reach(spark, data_dir):
    expected_sql = """
        SELECT urlkey, date_trunc('week', timestamp)::DATE, count(DISTINCT timestamp::DATE), count(DISTINCT member_id)
        FROM (SELECT *, unnest(urlkeys) AS urlkey FROM topic_messages) WHERE member_id IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_rows(JOBS["approx_weekly_topic_reach"](spark, data_dir)),
        exact(data_dir, expected_sql),
    )


def test_delay_quantiles(spark, data_dir):
    expected_sql = """
        SELECT timestamp::DATE, list_sort(list(epoch_us(timestamp) // 1000 - answered_ms))
        FROM topic_messages WHERE answered_ms IS NOT NULL GROUP BY ALL"""
    results = collect_sorted_rows(JOBS["approx_delay_quantiles"](spark, data_dir))
    for (day, message_count, *estimates), (expected_day, delays) in zip(
        results, exact(data_dir, expected_sql), strict=True
    ):
        assert (day, message_count) == (expected_day, len(delays))
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            ranks = (rank for rank, delay in enumerate(delays, 1) if delay == estimate)
            assert any(
                abs(rank - quantile * message_count) <= 0.002 * message_count + 1
                for rank in ranks
            )


def test_similar_groups(spark, data_dir):
    expected_sql = """
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS size FROM topic_sets QUALIFY size >= 5)
        SELECT a.group_id, b.group_id, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM sized a JOIN sized b ON a.urlkey = b.urlkey AND a.group_id < b.group_id
        GROUP BY a.group_id, b.group_id, a.size, b.size HAVING jaccard >= 0.8"""
    expected = set(exact(data_dir, expected_sql))
    results = collect_sorted_rows(JOBS["approx_similar_groups"](spark, data_dir))
    assert len(results) == len(set(results)) >= 0.9 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(results) <= expected


def test_influence_rank(spark, data_dir):
    transitions_sql = """
        SELECT lag(group_id) OVER (PARTITION BY member_id ORDER BY min(timestamp), group_id), group_id, 1
        FROM topic_messages WHERE response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL
        GROUP BY member_id, group_id"""
    transitions = exact(data_dir, transitions_sql)
    edges = [edge for edge in transitions if edge[0] is not None]
    in_degrees = Counter(target for _, target, _ in edges)
    scores = exact_pagerank({target for _, target, _ in transitions}, edges)
    expected = [(group, in_degrees[group], score) for group, score in scores.items()]
    assert_same_rows(JOBS["group_influence_rank"](spark, data_dir), expected)


def test_communities(spark, data_dir):
    overlaps = query_duckdb(
        data_dir, get_job_sql(JOBS["group_audience_overlap"]), complete=True
    )
    edges = [row[:3] for row in collect_sorted_rows(overlaps)]
    results = collect_sorted_rows(JOBS["group_communities"](spark, data_dir))

    degrees = Counter()
    for a, b, weight in edges:
        degrees.update({a: weight, b: weight})
    assert [row[:2] for row in results] == sorted(degrees.items())
    assert all(
        label == min(groups)
        for label, groups in group_into_sets(
            [(row[2], row[0]) for row in results]
        ).items()
    )
    cities = dict(
        exact(
            data_dir, "SELECT group_id, min(group_city) FROM rsvp_details GROUP BY ALL"
        )
    )
    assert modularity(
        edges, {group: label for group, _, label in results}
    ) >= 0.95 * modularity(edges, cities)


def make_city_audiences(
    num_cities: int,
    num_groups: int,
    groups_per_heavy_member: int,
    num_casual_members: int,
) -> list[dict]:
    """Generate "yes" RSVPs per city: two heavy members RSVP to many groups, and casual members to three each."""
    rng, rows = random.Random(0), []
    for city in range(num_cities):
        for member, rsvp_count in enumerate(
            [groups_per_heavy_member] * 2 + [3] * num_casual_members
        ):
            rows += [
                detail(
                    group_id=f"{group}-{city}",
                    group_city=str(city),
                    member_id=f"{member}-{city}",
                    response="yes",
                )
                for group in (
                    range(rsvp_count)
                    if member < 2
                    else rng.sample(range(num_groups), rsvp_count)
                )
            ]
    return rows


@pytest.mark.parametrize(
    "shape", [(2, 100, 100, 0), (2, 300, 300, 0), (3, 500, 430, 3000)]
)
def test_communities_of_dense_graphs(spark, tmp_path, shape):
    data_dir = write_tables(tmp_path, rsvp_details=make_city_audiences(*shape))
    overlaps = query_duckdb(
        data_dir, get_job_sql(JOBS["group_audience_overlap"]), complete=True
    )
    edges = list(zip(*(column.to_pylist() for column in overlaps.columns[:3])))
    communities = {
        group: label
        for group, _, label in collect_sorted_rows(
            JOBS["group_communities"](spark, data_dir)
        )
    }
    assert modularity(edges, communities) >= 0.99 * modularity(
        edges, {group: group[-1] for group in communities}
    )


def test_response_probabilities(spark, data_dir, is_realistic):
    labels_sql = """
        SELECT partition, "offset", response = 'yes', timestamp > max(timestamp) OVER () - INTERVAL 7 DAY
        FROM topic_messages QUALIFY response IN ('yes', 'no')"""
    labelled_rows = exact(data_dir, labels_sql)
    results = collect_sorted_rows(JOBS["predict_response"](spark, data_dir))
    assert [row[:3] for row in results] == [row[:3] for row in labelled_rows if row[3]]
    is_yes = np.array([row[2] for row in results])
    p_yes = np.array([row[3] for row in results])
    assert np.all((p_yes > 0) & (p_yes < 1))
    if is_realistic:
        roc_auc = (pd.Series(p_yes).rank()[is_yes].mean() - (is_yes.sum() + 1) / 2) / (
            ~is_yes
        ).sum()
        base_rate = np.mean([row[2] for row in labelled_rows if not row[3]])
        assert roc_auc >= 0.65
        assert (
            np.log(np.where(is_yes, p_yes, 1 - p_yes)).mean()
            > np.log(np.where(is_yes, base_rate, 1 - base_rate)).mean()
        )


def test_held_out_labels_do_not_leak_into_probabilities(spark, tmp_path):
    tables = generate_edge_case_tables()
    cutoff = max(record["timestamp"] for record in tables["topic_records"]) - timedelta(
        days=7
    )

    def relabel_held_out(record: dict) -> dict:
        if not record["value"] or record["timestamp"] <= cutoff:
            return record
        return record | {
            "value": record["value"]
            .replace(b'"no"', b'"waitlist"')
            .replace(b'"yes"', b'"no"')
        }

    original_df = JOBS["predict_response"](
        spark, write_tables(tmp_path / "original", **tables)
    )
    tables["topic_records"] = [
        relabel_held_out(record) for record in tables["topic_records"]
    ]
    relabelled_df = JOBS["predict_response"](
        spark, write_tables(tmp_path / "changed", **tables)
    )
    assert relabelled_df.where("is_yes").count() < original_df.where("is_yes").count()
    assert_same_rows(
        relabelled_df.drop("is_yes"),
        collect_sorted_rows(original_df.where("is_yes").drop("is_yes")),
    )


def test_turnout(spark, data_dir, is_realistic):
    expected_sql = """
        WITH dated AS (
            SELECT *, epoch_ms(max(start_ms) OVER (PARTITION BY event_id)) AS start
            FROM (SELECT *, max(timestamp) OVER () AS latest FROM topic_messages)
            WHERE event_id IS NOT NULL AND member_id IS NOT NULL
        )
        SELECT
            event_id,
            count(DISTINCT member_id) FILTER (timestamp <= start - INTERVAL 48 HOUR) AS early,
            count(DISTINCT member_id)
        FROM dated WHERE response = 'yes' AND start <= latest AND start > latest - INTERVAL 7 DAY
        GROUP BY event_id HAVING early > 0"""
    results = collect_sorted_rows(JOBS["predict_event_turnout"](spark, data_dir))
    assert [row[:3] for row in results] == exact(data_dir, expected_sql)
    early_counts, turnout, predicted = (
        np.array([row[1:] for row in results]).reshape(-1, 3).T
    )
    assert np.all(np.isfinite(predicted) & (predicted >= early_counts))
    if is_realistic:
        assert rmse(predicted, turnout) < 0.9 * rmse(early_counts, turnout)


def test_turnout_prediction_ignores_last_two_days(spark, tmp_path):
    def make_event_rsvps(
        event_id: str, day: int, early_count: int, late_count: int
    ) -> list[tuple]:
        fields = {
            "event_id": event_id,
            "response": "yes",
            "time": MONDAY_MS + day * DAY_MS,
        }
        rsvp_days = [day - 2] * early_count + [day - 1] * late_count
        return [
            (rsvp_day, make_message(member_id=member, **fields))
            for member, rsvp_day in enumerate(rsvp_days)
        ]

    training_rsvps = [
        rsvp
        for size in range(1, 6)
        for rsvp in make_event_rsvps(f"past-{size}", 5, size, size)
    ]
    rsvps = [
        *training_rsvps,
        *make_event_rsvps("calm", 19, 3, 0),
        *make_event_rsvps("rushed", 19, 3, 40),
        (20, "{}"),
    ]
    records = [
        make_topic_records([text], offset, timestamp=MONDAY + timedelta(days=day))[0]
        for offset, (day, text) in enumerate(rsvps)
    ]
    early_only, late_surge = collect_sorted_rows(
        JOBS["predict_event_turnout"](
            spark, write_tables(tmp_path, topic_records=records)
        )
    )
    assert (early_only[:3], late_surge[:3]) == (("calm", 3, 3), ("rushed", 3, 43))
    assert early_only[3] == late_surge[3] == pytest.approx(6, abs=0.1)


def test_recommendations(spark, data_dir, is_realistic):
    audiences = group_into_sets(
        exact(data_dir, "SELECT group_id, member_id FROM audiences")
    )
    seen_groups = group_into_sets(
        exact(data_dir, "SELECT DISTINCT member_id, group_id FROM rsvp_details")
    )
    held_out = group_into_sets(
        exact(
            data_dir,
            "SELECT member_id, group_id FROM topic_messages WHERE response = 'yes'",
        )
    )
    groups_by_popularity = sorted(
        audiences, key=lambda group: (-len(audiences[group]), group)
    )
    results = collect_sorted_rows(JOBS["recommend_groups"](spark, data_dir))
    recommendations = group_into_sets([(row[0], row[1:]) for row in results])

    members = set().union(*audiences.values())
    baseline_hits = 0
    assert recommendations.keys() <= members
    for member in members:
        candidates = [
            group for group in groups_by_popularity if group not in seen_groups[member]
        ]
        ranks = sorted(rank for rank, _, _ in recommendations[member])
        groups = {group for _, group, _ in recommendations[member]}
        assert ranks == [1, 2, 3, 4, 5][: len(candidates)]
        assert len(groups.intersection(candidates)) == len(ranks)
        assert {
            group for _, group, hit in recommendations[member] if hit
        } == groups & held_out[member]
        baseline_hits += len(held_out[member].intersection(candidates[:5]))
    if is_realistic:
        assert sum(row[3] for row in results) >= 1.5 * baseline_hits


def test_topic_clusters(spark, data_dir, is_realistic):
    group_topics = query_duckdb(data_dir, "SELECT * FROM topic_sets").to_pandas()
    topic_matrix = pd.crosstab(group_topics.group_id, group_topics.urlkey)
    results = collect_sorted_rows(JOBS["cluster_groups_by_topics"](spark, data_dir))
    assert [row[:2] for row in results] == list(topic_matrix.sum(axis=1).items())

    clusters = np.array([row[2] for row in results])
    vectors = topic_matrix.to_numpy() / np.sqrt(
        topic_matrix.to_numpy().sum(axis=1, keepdims=True)
    )
    assert set(clusters) <= set(range(20))
    assert len(
        {(*vector, cluster) for vector, cluster in zip(vectors, clusters)}
    ) == len(set(map(tuple, vectors)))
    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    distances = {
        cluster: ((vectors - centroid) ** 2).sum(axis=1)
        for cluster, centroid in centroids.items()
    }
    assigned_distances = np.array(
        [distances[cluster][group] for group, cluster in enumerate(clusters)]
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12)
        >= 0.98
    )
    if is_realistic:
        assert (
            assigned_distances.sum()
            <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def test_large_topic_vocabulary_has_no_feature_index_collisions(spark):
    group_topics_df = spark.range(6000).selectExpr(
        "string(id div 4) AS group_id", "concat('topic-', id) AS urlkey"
    )
    vectors = [row.features for row in build_topic_vectors(group_topics_df).collect()]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(6000)
    )
    assert {(vector.size, *vector.values) for vector in vectors} == {
        (6000, 0.5, 0.5, 0.5, 0.5)
    }


@sample
@pytest.mark.parametrize("stray_share", [0, 0.1])
def test_suggestions_on_small_sample_are_robust_to_noisy_names(
    spark, tmp_path, sample_dir, stray_share
):
    rows = query_duckdb(sample_dir, "SELECT * FROM rsvp_details").to_pylist()
    rng = random.Random(0)
    for row in rng.sample(rows, int(stray_share * len(rows))):
        row.update(
            {
                column: rng.choice(rows)[column]
                for column in ("group_name", "event_name")
            }
        )
    suggestions_df = JOBS["suggest_group_topics"](
        spark, write_tables(tmp_path, rsvp_details=rows)
    )
    top_topics = Counter(
        exact(sample_dir, "SELECT urlkey FROM topic_sets")
    ).most_common(3)
    assert suggestions_df.where("listed").count() >= 1.4 * sum(
        count for _, count in top_topics
    )


def test_suggested_topics(spark, data_dir, is_realistic):
    group_topics = set(exact(data_dir, "SELECT group_id, urlkey FROM topic_sets"))
    groups = exact(
        data_dir,
        "SELECT DISTINCT group_id FROM rsvp_details WHERE group_id IS NOT NULL",
    )
    results = collect_sorted_rows(JOBS["suggest_group_topics"](spark, data_dir))
    assert [row[:2] for row in results] == [
        (group, rank) for (group,) in groups for rank in (1, 2, 3)
    ]
    assert len({(group, urlkey) for group, _, urlkey, _ in results}) == len(results)
    assert all(
        is_listed == ((group, urlkey) in group_topics)
        for group, _, urlkey, is_listed in results
    )
    if is_realistic:
        top_topics = Counter(urlkey for _, urlkey in group_topics).most_common(3)
        assert sum(row[3] for row in results) >= 2 * sum(
            count for _, count in top_topics
        )


def test_group_topics_do_not_leak_into_own_suggestions(spark, tmp_path):
    clubs = [
        detail(
            [f"{theme}-{number}" for number in range(3)],
            group_id=f"{theme}{club}",
            group_name=f"{theme} club",
        )
        for theme in ("chess", "choir")
        for club in range(15)
    ]
    outlier = detail(
        ["a", "b", "c"],
        group_id="odd",
        group_name="Peculiar Chess",
        event_name="Singular evening",
    )
    suggestions_df = JOBS["suggest_group_topics"](
        spark, write_tables(tmp_path, rsvp_details=[*clubs, outlier])
    )
    assert collect_sorted_rows(suggestions_df.where("group_id = 'odd'")) == [
        ("odd", n + 1, f"chess-{n}", False) for n in range(3)
    ]


def test_volume_forecast(spark, data_dir, is_realistic):
    hours_sql = (
        "SELECT group_country, date_trunc('hour', timestamp) FROM topic_messages"
    )
    counts = Counter(exact(data_dir, hours_sql))
    first_hour = min(hour for _, hour in counts)
    last_hour = max(hour for _, hour in counts)
    held_out = [last_hour - timedelta(hours=offset) for offset in reversed(range(168))]
    training_counts = Counter(
        country
        for country, hour in counts.elements()
        if country is not None and hour < held_out[0]
    )
    results = collect_sorted_rows(JOBS["forecast_hourly_volume"](spark, data_dir))

    assert [row[:3] for row in results] == [
        (c, hour, counts[c, hour]) for c in sorted(training_counts) for hour in held_out
    ]
    actual, predicted = np.array([row[2:] for row in results]).T
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    if is_realistic:
        baseline = np.array([training_counts[row[0]] for row in results]) / (
            (held_out[0] - first_hour) / timedelta(hours=1)
        )
        assert rmse(predicted, actual) <= 0.8 * rmse(baseline, actual)


def test_flags_bot_but_not_member_with_duplicate_messages(spark, tmp_path):
    def make_rsvps(member: str, count: int, num_groups: int) -> list[str]:
        return [
            make_message(
                member_id=member,
                event_id=n,
                group_id=n % num_groups,
                group_city=n % num_groups // 3,
                response="yes",
            )
            for n in range(count)
        ]

    normal_rsvps = [
        text
        for number in range(60)
        for text in make_rsvps(f"person-{number}", 1 + number % 5, 2)
    ]
    texts = (
        normal_rsvps
        + make_rsvps("robot", 200, 150)
        + make_rsvps("redelivered", 1, 1) * 200
        + [json.dumps({"member": "x"})]
    )
    scores_df = JOBS["flag_unusual_members"](
        spark, write_tables(tmp_path, topic_records=make_topic_records(texts))
    )
    assert scores_df.count() == 62
    assert collect_sorted_rows(scores_df.where("flagged").select("member_id")) == [
        ("robot",)
    ]


@sample
def test_flag_rate_on_sample_data_is_low(spark, large_sample_dir):
    scores = JOBS["flag_unusual_members"](spark, large_sample_dir).toArrow().to_pandas()
    assert 0 < scores.flagged.mean() < 0.005
    assert scores.score.idxmax() == scores.groups.idxmax()
