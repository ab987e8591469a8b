"""Run one corpus query on a data directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollcall.llm import queries
from rollcall.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.toxicity_scores,
        queries.secret_scan,
        queries.line_dedup,
        queries.substring_dedup,
        queries.suffix_dedup,
        queries.jaccard_join,
        queries.benchmark_contamination,
        queries.sentencepiece_tokens,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("rollcall.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](
        SparkSession.getActiveSession() or build_session("rollcall.llm"), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
