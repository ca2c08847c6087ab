"""Command-line interface for running jobs and queries and inspecting job tables."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens import catalog
from eventlens.functions.time import HOUR
from eventlens.job import Job
from eventlens.session import build_session
from eventlens.sinks import console
from eventlens.sinks.changelog import read_since
from eventlens.sinks.store import Store
from eventlens.sources import kafka, text
from eventlens.sources.feeds import FEEDS
from eventlens.sources.logs import BEHAVIOR_TOPIC, LOG_LINES, Log
from eventlens.streaming.live import LiveJob
from eventlens.streaming.text import TextInputAdapter, run_on_text
from eventlens.streaming.watermarks import WatermarkedJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventlens").setLevel(logging.INFO)
    args.command(build_session("eventlens"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, with one ``run`` subcommand per job that exposes its fields as options."""
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__)
    commands = parser.add_subparsers(required=True)

    jobs = commands.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job_class in sorted(catalog.jobs().items()):
        job_doc = inspect.getdoc(job_class)
        job_parser = jobs.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _add_job_options(job_parser, job_class)

    query_parser = commands.add_parser(
        "query", help="answer a query over a folder that holds the logs"
    )
    query_parser.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with one <log>.parquet per log"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are printed"
    )
    query_parser.set_defaults(command=_run_query)

    show_parser = commands.add_parser(
        "show", help="print a job's tables, also while it runs"
    )
    show_parser.add_argument("folder", help="the job's output folder")
    show_parser.add_argument(
        "tables", nargs="*", help="the tables to print; by default all"
    )
    show_parser.set_defaults(command=_show_tables)

    news_parser = commands.add_parser(
        "news", help="read what a job has added to a log since last time"
    )
    news_parser.add_argument("folder", help="the job's output folder")
    news_parser.add_argument("table", help="a table with a version column")
    news_parser.add_argument(
        "--since", type=int, default=0, help="the version that the last call printed"
    )
    news_parser.add_argument(
        "--output", help="a new folder for the rows; without it, they are printed"
    )
    news_parser.set_defaults(command=_read_changes)

    unused_parser = commands.add_parser(
        "unused", help="list the folders that a job no longer needs"
    )
    unused_parser.add_argument("folder", help="the job's output folder")
    unused_parser.set_defaults(command=_list_unused_folders)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job_class: type[Job]) -> None:
    parser.set_defaults(command=_run_job, job_class=job_class)
    parser.set_defaults(text=None, trigger_s=None, final=False, files_per_batch=None)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input",
        nargs=len(job_class.inputs),
        metavar=tuple(log.name.upper() for log in job_class.inputs),
        help=f"a Parquet file or folder per log; for messages also {kafka.SCHEME}host:port/topic",
    )
    text_logs = {LOG_LINES, *(feed.log for feed in FEEDS.values())}
    if text_logs.issuperset(job_class.inputs) and not issubclass(
        job_class, WatermarkedJob
    ):
        source_group.add_argument(
            "--text",
            nargs="+",
            type=_parse_feed_argument,
            metavar="FEED=PATH",
            help=f"raw text files or folders, each file taken once; feeds: {', '.join(FEEDS)}",
        )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    parser.add_argument(
        "--period-s", type=int, default=HOUR, help="the width of their partitions"
    )
    parser.add_argument(
        "--export", help="a new folder for a plain Parquet copy of the result"
    )
    if issubclass(job_class, LiveJob):
        mode_group = parser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--trigger-s", type=int, help="run and print a batch this often"
        )
        mode_group.add_argument(
            "--final", action="store_true", help="no more input will ever come"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
    if BEHAVIOR_TOPIC in job_class.inputs:
        help_text = "the most Kafka messages in one batch"
        default = kafka.MESSAGES_PER_BATCH
        parser.add_argument(
            "--messages-per-batch", type=int, default=default, help=help_text
        )
    for field in dataclasses.fields(job_class):
        kwargs = (
            {"action": "store_true"} if field.type is bool else {"type": field.type}
        )
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, default=field.default, help="default: %(default)r", **kwargs
        )


def _parse_feed_argument(argument: str) -> tuple[str, str]:
    feed, _, path = argument.partition("=")
    if feed not in FEEDS or not path:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PATH with a feed of {', '.join(FEEDS)}"
        )
    return feed, path


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    fields = dataclasses.fields(args.job_class)
    job = args.job_class(**{field.name: getattr(args, field.name) for field in fields})
    watcher = (
        partial(console.show_changes, tables=job.shown_tables)
        if args.trigger_s
        else None
    )
    store = Store(spark, args.output, args.period_s, watcher)
    if isinstance(job, LiveJob):
        runner = TextInputAdapter(job) if args.text else job
        if args.trigger_s:
            runner.keep_up(store, _open_input_streams(spark, job, args), args.trigger_s)
        else:
            runner.catch_up(store, _open_input_streams(spark, job, args), args.final)
    elif args.text:
        run_on_text(job, store, _open_input_streams(spark, job, args))
    else:
        job.run(
            store, *(log.read(spark, path) for log, path in zip(job.inputs, args.input))
        )
    if store.table_names:
        _write_or_show(job.result(store), type(job).__name__, args.export)


def _open_input_streams(
    spark: SparkSession, job: Job, args: argparse.Namespace
) -> list[DataFrame]:
    def open_stream(log: Log, path: str) -> DataFrame:
        if log == BEHAVIOR_TOPIC and path.startswith(kafka.SCHEME):
            return kafka.Topic.from_address(path).stream(spark, args.messages_per_batch)
        return log.stream(spark, path, args.files_per_batch)

    if args.text:
        return [
            text.stream_lines(spark, path, feed, args.files_per_batch)
            for feed, path in args.text
        ]
    return list(map(open_stream, job.inputs, args.input))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        catalog.queries()[args.name](spark, args.data), args.name, args.output
    )


def _show_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.folder)
    for name in args.tables or store.table_names:
        _write_or_show(store.read(name), name)


def _read_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    changes_df, version = read_since(Store(spark, args.folder), args.table, args.since)
    _write_or_show(changes_df, args.table, args.output)
    print(f"go on with --since {version}")


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Store(spark, args.folder).unused_folders():
        print(folder)


def _write_or_show(df: DataFrame, label: str, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    elif "report" in df.columns:
        console.show_leaderboards(df, label)
    else:
        console.show(df, label)
