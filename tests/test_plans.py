"""Tests for physical plan properties that matter at scale but do not show up in results on small inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, udf

from rollcall.jobs import JOBS
from rollcall.models.recommendations import join_top_rankings
from rollcall.operators import similarity
from rollcall.operators.joins import tiled_join, with_totals
from rollcall.plans.recovery import compute_consumer_lag
from rollcall.schema import BATCH_LOG_DDL
from rollcall.session import temporary_settings
from rollcall.sinks.keyed import UpsertTable, build_time_range_filter
from rollcall.sources import tables
from tests.support import (
    make_topic_records,
    assert_same_rows,
    detail,
    make_batch_log_row,
    make_message,
    collect_sorted_rows,
    write_tables,
)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        with temporary_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory) -> str:
    """A data directory whose tables have one file per core."""
    data_dir = tmp_path_factory.mktemp("split")
    for part in range(4):
        rsvp_fields = {"group_id": str(part), "member_id": "1", "response": "yes"}
        write_tables(
            data_dir,
            topic_records=make_topic_records(
                [make_message(mtime=1, time=2, **rsvp_fields)], 100 * part
            ),
            rsvp_details=[detail(["chess"], **rsvp_fields)],
            count_log=[
                {"response": "yes", "response_count": 1, "batch_id": part, "run_id": 1}
            ],
        )
    return str(data_dir)


def test_counts_read_one_column_parse_seven_leaves_and_shuffle_once(spark, split_dir):
    plan = get_executed_plan(JOBS["response_counts"](spark, split_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<value:binary>"]
    assert "group_topics" not in plan and "venue" not in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "name",
    [
        "lead_time_histogram",
        "hour_of_week_activity",
        "member_weekly_retention",
        "rolling_active_members",
    ],
)
def test_filters_do_not_reparse_json(spark, split_dir, name):
    plan = get_executed_plan(JOBS[name](spark, split_dir))
    assert (
        sum("from_json" in line for line in plan.splitlines())
        == plan.count("FileScan")
        == 1
    )


def test_predicate_pushdown_and_nested_column_pruning(spark, split_dir):
    plan = get_executed_plan(JOBS["member_profiles"](spark, split_dir))
    assert "EqualNullSafe(response,yes)" in plan
    assert "group_topics:array<struct<urlkey:string>>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, split_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(JOBS["top_groups_per_country"](spark, split_dir)),
    )


def test_table_is_repartitioned_only_when_too_small_to_use_all_cores(
    spark, split_dir, awkward_dir
):
    assert "Exchange" not in get_executed_plan(tables.topic_records(spark, split_dir))
    assert "Exchange" in get_executed_plan(tables.topic_records(spark, awkward_dir))


def test_compaction_shuffles_once_after_partial_aggregation_and_writes_without_sort(
    spark, split_dir, monkeypatch
):
    writes, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **options):
        writes.append(
            (
                get_executed_plan(writer._df),
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )
        )
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    JOBS["compact_detail_store"](spark, split_dir)
    ((plan, max_concurrent_writers),) = writes
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan.partition("Exchange")[2]
    )
    assert max_concurrent_writers > 1


def test_consumer_lag_scans_archive_once_for_slice_totals_and_once_for_records(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_read(offset):
        rows_read.add(1)
        return offset

    offsets_df = spark.range(0, 300_000, 1000).select(count_read("id").alias("offset"))
    archive_df = offsets_df.selectExpr(
        "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp"
    )
    commits_df = spark.createDataFrame(
        [make_batch_log_row(0, 0, 100_000)], BATCH_LOG_DDL
    ).withColumn("output", lit("details"))
    assert collect_sorted_rows(
        compute_consumer_lag(commits_df, archive_df).select("topic_end", "lag_records")
    ) == [(299_001, 200)]
    assert rows_read.value == 2 * 300


def test_with_totals_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with temporary_settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            with_totals(df, ["key"], count=F.count("*"))
        )


def get_max_partition_share(df: DataFrame) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_ranking_join_distributes_hot_member_across_partitions(spark):
    rankings_df = spark.range(9000).selectExpr(
        "0 AS area", "id AS position", "string(id) AS group_id", "1D AS share"
    )
    interests_df = spark.range(100).selectExpr(
        "id AS member_id", "0 AS area", "if(id = 0, 3005, 7) AS depth"
    )
    candidates_df = join_top_rankings(interests_df, rankings_df)
    expected = [
        (member, str(position))
        for member in range(100)
        for position in range(7 if member else 3005)
    ]
    assert_same_rows(candidates_df.select("member_id", "group_id"), expected)
    assert get_max_partition_share(candidates_df.filter("member_id = 0")) < 0.5


def test_similarity_joins_distribute_hot_set_across_partitions(spark, monkeypatch):
    joins = []

    def join_with_small_tiles(left, right, on):
        joins.append(tiled_join(left, right, on, tile_rows=8))
        return joins[-1]

    monkeypatch.setattr(similarity, "tiled_join", join_with_small_tiles)
    shared_rows = [(owner, element) for owner in range(90) for element in range(40)]
    unique_rows = [(owner, 1000 + owner) for owner in range(30, 90)]
    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(shared_rows + unique_rows, "owner int, element int"),
        0.96,
        1,
        1e-6,
    )
    assert collect_sorted_rows(pairs_df.select("owner_a", "owner_b")) == [
        (a, b) for a in range(30) for b in range(a + 1, 90)
    ]
    assert len(joins) == 3 and all(
        get_max_partition_share(joined_df) < 0.5 for joined_df in joins
    )


def test_time_range_filter_is_pushed_down_and_skips_gaps_between_ranges(
    spark, tmp_path
):
    table = UpsertTable(spark, f"{tmp_path}/table", "at bigint", ["at"], sort_by="at")
    table.upsert(spark.range(10_000).toDF("at"), 0)
    batch_df = spark.range(9000, 9500, 7).union(spark.range(15, 16)).toDF("at")
    filtered_df = table.read(
        where=build_time_range_filter(batch_df, "at", "at", period=10)
    )
    assert "PushedFilters: [Or(" in get_executed_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [
        (at,) for at in (*range(30), *range(8990, 9510))
    ]
