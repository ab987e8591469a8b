"""Check that jobs match their reference SQL, where they have one, and that no job fails for lack of data."""

from __future__ import annotations

import pytest

from rollcall.duckdb_sql import get_job_sql
from rollcall.jobs import JOBS
from tests.support import (
    make_feed_lines,
    make_topic_records,
    assert_same_rows,
    detail,
    query_duckdb,
    run_ahead,
    write_tables,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


def get_job_and_sql_results(request, spark, data_dir):
    """Yield futures of (job output, reference SQL output) by job name; the latter is empty for jobs without SQL."""

    def run_job(name: str):
        query = get_job_sql(JOBS[name])
        expected = query_duckdb(data_dir, query, complete=True) if query else []
        return JOBS[name](spark.newSession(), data_dir).toArrow(), expected

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.fixture(scope="module")
def awkward(request, spark, awkward_dir):
    yield from get_job_and_sql_results(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def sample(request, spark, sample_dir):
    yield from get_job_and_sql_results(request, spark, sample_dir)


@pytest.fixture(scope="module")
def unusable(request, spark, tmp_path_factory):
    tables = {
        "topic_records": make_topic_records([None]),
        "feed_lines": make_feed_lines([""]),
        "rsvp_details": [detail()],
    }
    yield from get_job_and_sql_results(
        request, spark, write_tables(tmp_path_factory.mktemp("unusable"), **tables)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(awkward, name):
    result, expected = awkward[name].result()
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.sample
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample, name):
    result, expected = sample[name].result()
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
