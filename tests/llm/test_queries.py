"""End-to-end tests for the queries and the pipeline. The abusive text here is synthetic test data."""

from __future__ import annotations

import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from rollcall.duckdb_sql import get_job_sql
from rollcall.llm import queries
from rollcall.llm.cli import QUERIES, main
from rollcall.llm.corpus import read_table
from rollcall.llm.unigram import decode, load_vocabulary
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import assert_same_rows, query_duckdb, collect_sorted_rows, run_ahead

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def write_test_tables(data_dir: Path, texts=(), **rows_by_table: list[tuple]) -> str:
    rows_by_table["documents"] = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in texts
    ]
    for name, columns in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows_by_table.get(name, [])],
            pa.schema(columns),
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_test_tables(tmp_path_factory.mktemp("empty"))
    jobs = QUERIES | {"pipeline": corpus_pipeline.run}
    with run_ahead(
        request, lambda name: jobs[name](spark.newSession(), data_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", ["pipeline", *QUERIES])
def test_empty_tables_return_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.sample
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_job_sql(query)]
)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir),
        query_duckdb(sample_dir, get_job_sql(QUERIES[name]), complete=True),
    )


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path,
        [(1, "a b c"), (2, None)],
        benchmark=[(9, "A"), (10, "b, c"), (11, "c b")],
    )
    expected = query_duckdb(
        data_dir, get_job_sql(queries.benchmark_contamination), complete=True
    )
    main(
        [
            "benchmark_contamination",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_reported_and_hashed_assignment_spans_start_at_key_name(spark, tmp_path):
    # These keys, passwords and addresses are synthetic test data.
    hex_key = "0123abcd" * 3
    access_id = "AKIA" + "MADEUP00" * 2
    cases = [
        (
            f'😀 Token = "{hex_key}"',
            (1, 0, 1),
            "assign:2:35,hex:11:35",
            "assign:2:35,hex:11:35",
        ),
        (
            f"api_key={access_id}",
            (1, 1, 0),
            "assign:0:28,access:8:28",
            "assign:0:28,access:8:28",
        ),
        ("user=ada passwd=abcdef", (1, 0, 0), "assign:9:22", "account:5:8,assign:9:22"),
        (
            f"{hex_key}apikey=xxxxxx",
            (1, 0, 1),
            "hex:0:25,assign:24:37",
            "hex:0:25,assign:24:37",
        ),
        ("secret=short", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    data_dir = write_test_tables(tmp_path, enumerate(text for text, *_ in cases))
    expected = [
        (doc_id, *counts, sha256(strong_spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, strong_spans, spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.secret_scan, queries.benchmark_contamination, queries.line_dedup]
)
def test_query_plans_avoid_python_udfs_and_cross_joins(
    spark, tmp_path, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )
    captured_dfs.append(
        query(spark, write_test_tables(tmp_path, [(1, "a b")], benchmark=[(1, "a")]))
    )
    for captured_df in captured_dfs:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            captured_df._jdf.queryExecution().toString(),
        )


@pytest.mark.parametrize(
    "query", [queries.suffix_dedup, queries.substring_dedup, queries.line_dedup]
)
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, query):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost")

    def read_with_injected_failure(*args, **kwargs):
        df = read_table(*args, **kwargs)
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    data_dir = write_test_tables(
        tmp_path, generate_overlapping_texts(0, 60, piece_words=80)
    )
    expected = query(spark, data_dir).toArrow()
    monkeypatch.setattr(queries, "read_table", read_with_injected_failure)
    assert_same_rows(query(spark, data_dir), expected)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    boilerplate = "Subscribe to read the whole of this story"
    benchmark_text = generate_text(50, 20)
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(1, 5)}
    texts = [(doc_id, f"{text}\n{boilerplate}") for doc_id, text in clean_texts.items()]
    texts += [
        (0, f"{generate_text(0, 99)} {benchmark_text}"),
        (6, f"{clean_texts[1]} and more"),
        (7, clean_texts[2]),
    ]
    texts += [
        (9, f"You idiot, I will kill you.\n{boilerplate}"),
        *make_edge_case_rows(),
    ]
    data_dir = write_test_tables(
        tmp_path,
        texts,
        benchmark=[(1, benchmark_text)],
        labels=[(9, 1), (1, 0), (2, 0), (3, None)],
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/stages")

    # Deduplication retains one of the texts without words and one copy of the duplicate row.
    expected = {
        (doc_id, text or "")
        for doc_id, text in make_edge_case_rows()
        if doc_id not in (-1, -2, -3)
    }
    expected |= (clean_texts | {4: f"{clean_texts[4]}\n{boilerplate}"}).items()
    assert_same_rows(
        decode(tokens_df, load_vocabulary()).select("doc_id", "text"), expected
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = read_table(spark, f"{tmp_path}/stages", name)
        assert stage_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        assert collect_sorted_rows(
            stage_df.selectExpr("n_chars <=> length(text)", "score").distinct()
        ) == [(True, "extra")]
