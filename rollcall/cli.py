"""Relay a feed of RSVPs to a topic, keep the stores and live views fed, and run the analyses.

Any argument can come from a file, one per line, as @FILE. That keeps passwords out of the process list.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rollcall.jobs import JOBS, LIVE_VIEWS
from rollcall.schema import COUNT_DDL, FEED_DDL
from rollcall.session import build_session
from rollcall.sinks.documents import DetailStore, FileDetailStore, MongoCollection
from rollcall.sinks.exports import export_run
from rollcall.sinks.files import BatchFolders, replace_table
from rollcall.sinks.relational import CountTable, JdbcTable
from rollcall.sources.feed import read_text_feed
from rollcall.sources.tables import count_log, stream_files
from rollcall.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from rollcall.streaming.relay import rejected_lines, start_relay
from rollcall.streaming.runtime import AVAILABLE_NOW, DEFAULT_TRIGGER, supervise_queries
from rollcall.streaming.stores import stream_to_stores
from rollcall.streaming.upserts import TotalCounts


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    args.command(args)


def relay(args: argparse.Namespace) -> None:
    """Publish each landed feed line that is valid JSON to the topic."""
    spark = _get_spark_session()
    if args.feed_format == "text":
        lines = read_text_feed(spark, args.feed, streaming=True)
    else:
        lines = stream_files(spark, args.feed, FEED_DDL)
    rejected = rejected_lines(spark, args.rejected)
    supervise_queries(
        start_relay(
            lines, create_topic(spark, args), rejected, args.checkpoint, args.trigger
        )
    )


def consume(args: argparse.Namespace) -> None:
    """Feed the detail store and the count table from the topic."""
    spark = _get_spark_session()
    records = create_topic(spark, args).subscribe(args.checkpoint, args.starting)
    stream_to_stores(
        records,
        create_detail_store(spark, args),
        create_count_table(spark, args),
        args.checkpoint,
        args.trigger,
    )


def follow(args: argparse.Namespace) -> None:
    """Keep live views up to date from the topic."""
    spark = _get_spark_session()
    topic = create_topic(spark, args)
    views = [LIVE_VIEWS[name](spark, f"{args.output}/{name}") for name in args.views]
    for view in views:
        if isinstance(view, TotalCounts):
            if not args.data:
                raise SystemExit(
                    "total_counts starts from the counts of earlier runs; name their folder with --data"
                )
            view.load_history(count_log(spark, args.data))
    supervise_queries(
        *(
            view.start(topic.subscribe(view.checkpoint, args.starting), args.trigger)
            for view in views
        )
    )


def export(args: argparse.Namespace) -> None:
    """Copy both stores into a data folder as one run, for the batch jobs."""
    spark = _get_spark_session()
    export_run(
        create_detail_store(spark, args),
        create_count_table(spark, args),
        args.data,
        args.run_id,
    )


def run(args: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    job = JOBS[args.job]
    folder = args.output and f"{args.output}/{args.job}"
    spark = _get_spark_session()
    accepted = inspect.signature(job).parameters
    targets = (
        {"topic": create_topic(spark, args)}
        if args.brokers or args.topic_folder
        else {}
    )
    targets |= {"store_dir": args.store} if args.store else {}
    if refused := targets.keys() - accepted.keys():
        raise SystemExit(f"{args.job} takes no {' and no '.join(sorted(refused))}")
    result = job(
        spark,
        args.data,
        **targets,
        **({"output_dir": folder} if "output_dir" in accepted else {}),
    )
    if folder:
        replace_table(result, f"{folder}/result")
    else:
        result.show()


def jobs(args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("rollcall")


def create_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic, dict(args.kafka_option))
    return FolderTopic(spark, args.topic_folder, args.topic)


def create_detail_store(spark: SparkSession, args: argparse.Namespace) -> DetailStore:
    if args.details.startswith(("mongodb://", "mongodb+srv://")):
        return MongoCollection(
            spark, args.details, args.database, args.collection, dict(args.mongo_option)
        )
    return FileDetailStore(spark, args.details)


def create_count_table(spark: SparkSession, args: argparse.Namespace) -> CountTable:
    if args.counts.startswith("jdbc:"):
        return JdbcTable(spark, args.counts, args.table, dict(args.jdbc_option))
    return BatchFolders(spark, args.counts, COUNT_DDL)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rollcall", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    def add(command, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=shared,
        )
        added.set_defaults(command=command)
        return added

    topic = _build_topic_parser(required=True)
    stores = _build_store_parser()
    topic.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"an interval, or {AVAILABLE_NOW}"
    )
    subscription = argparse.ArgumentParser(add_help=False, parents=[topic])
    subscription.add_argument(
        "--starting",
        type=_start,
        default="latest",
        help="latest, earliest or an ISO time",
    )

    arguments = add(relay, topic)
    arguments.add_argument(
        "--feed", required=True, help="folder in which feed files land"
    )
    arguments.add_argument("--feed-format", choices=["text", "parquet"], default="text")
    arguments.add_argument(
        "--rejected", required=True, help="folder for the invalid lines"
    )
    arguments.add_argument("--checkpoint", required=True)

    add(consume, subscription, stores).add_argument("--checkpoint", required=True)

    arguments = add(follow, subscription)
    arguments.add_argument("views", nargs="+", choices=LIVE_VIEWS)
    arguments.add_argument(
        "--output",
        required=True,
        help="keep each view's tables and checkpoint in OUTPUT/<view>",
    )
    arguments.add_argument(
        "--data", help="the data folder whose count_log total_counts starts from"
    )

    arguments = add(export, stores)
    arguments.add_argument("--data", required=True, help="the data folder")
    arguments.add_argument("--run-id", type=int, required=True)

    arguments = add(run, _build_topic_parser(required=False))
    arguments.add_argument("job", choices=JOBS, metavar="job")
    arguments.add_argument("--data", required=True, help="the data folder")
    arguments.add_argument(
        "--output",
        help="keep tables and result in OUTPUT/<job>; without it, show the first rows",
    )
    arguments.add_argument(
        "--store", help="the data folder that reload_missing_batches refills"
    )

    add(jobs)
    return parser


def _build_topic_parser(required: bool) -> argparse.ArgumentParser:
    arguments = argparse.ArgumentParser(add_help=False)
    where = arguments.add_mutually_exclusive_group(required=required)
    where.add_argument("--brokers", help="Kafka bootstrap servers")
    where.add_argument("--topic-folder", help="a shared folder in place of a broker")
    arguments.add_argument("--topic", default=DEFAULT_TOPIC)
    _add_options(arguments, "--kafka-option")
    return arguments


def _build_store_parser() -> argparse.ArgumentParser:
    arguments = argparse.ArgumentParser(add_help=False)
    arguments.add_argument("--details", required=True, help="a MongoDB URI or a folder")
    arguments.add_argument("--database", default="rollcall")
    arguments.add_argument("--collection", default="rsvp_details")
    _add_options(arguments, "--mongo-option")
    arguments.add_argument("--counts", required=True, help="a JDBC URL or a folder")
    arguments.add_argument("--table", default="count_log")
    _add_options(arguments, "--jdbc-option")
    return arguments


def _add_options(arguments: argparse.ArgumentParser, flag: str) -> None:
    arguments.add_argument(
        flag, type=_option, action="append", default=[], metavar="NAME=VALUE"
    )


def _option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _start(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
