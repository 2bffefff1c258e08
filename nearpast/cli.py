"""Load, join and maintain topics that are stored under one folder."""

from __future__ import annotations

import argparse
import dataclasses
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from nearpast import queries
from nearpast.functions.times import parse_duration
from nearpast.jobs import sql
from nearpast.jobs.feeds import FeedLoader
from nearpast.jobs.join import JoinJob
from nearpast.jobs.upkeep import expire_keys, purge_topic
from nearpast.jobs.wire import WireJoin, get_schemas_in_use
from nearpast.reports.keys import get_end_offsets
from nearpast.session import CHECKPOINT_DIR, build_session
from nearpast.sources.registry import Registry
from nearpast.sources.text import dump_topic
from nearpast.sources.topics import Topics
from nearpast.streaming.retention import Retention

Command = Callable[[Topics, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save the rows that it returns."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = {CHECKPOINT_DIR: args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"nearpast {args.name}", args.master, settings)
    limits = (
        {"maxBytesPerTrigger": args.batch_bytes}
        if getattr(args, "batch_bytes", None)
        else {}
    )
    try:
        rows = args.command(Topics(spark, args.root, **limits), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog} {args.name}: {error}\n")
    if rows is not None and args.save:
        rows.write.parquet(args.save)
    elif rows is not None and args.show:
        rows.show(args.show, truncate=40)


def _join(topics: Topics, args: argparse.Namespace) -> DataFrame:
    """Join each left record to the nearest past right record, into a keyed output."""
    job = JoinJob(
        **{each.name: getattr(args, each.name) for each in dataclasses.fields(JoinJob)}
    )
    if args.binary:
        return _run_binary_join(job, topics, args)
    if args.backfill:
        return job.backfill(topics)
    return (job.publish_updates if args.all_updates else job.follow)(topics, args.every)


def _run_binary_join(
    job: JoinJob, topics: Topics, args: argparse.Namespace
) -> DataFrame:
    if args.all_updates:
        raise ValueError("--all-updates is not available for binary topics")
    records, schemas = args.binary
    registry = Registry.read(topics.read(schemas))
    times = {job.left_topic: job.left_time, job.right_topic: job.right_time}
    join = WireJoin(
        job, registry, topics, get_schemas_in_use(topics.read(records), registry, times)
    )
    if args.backfill:
        join.backfill(topics.read(records))
    else:
        join.follow(topics.source(records), args.every)
    return join.read()


def _sql(topics: Topics, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over topics, once or persistently into a stream or table."""
    if not args.into:
        return sql.select(topics, args.statement, dict(args.declare))
    retention = Retention(args.retention) if args.retention else None
    options = {"key": args.key, "retention": retention, "every": args.every}
    return sql.persist(topics, args.statement, dict(args.declare), args.into, **options)


def _load(topics: Topics, args: argparse.Namespace) -> None:
    """Append the valid lines of a keyed text file, or of a folder or pattern, to a topic."""
    FeedLoader(topics, {args.topic: args.files}).load()


def _watch(topics: Topics, args: argparse.Namespace) -> None:
    """Load each keyed text file that lands in a folder, once."""
    FeedLoader(topics, {args.topic: args.folder}).follow(args.every)


def _dump(topics: Topics, args: argparse.Namespace) -> None:
    """Write a topic to a new folder as keyed text lines."""
    dump_topic(topics.read(args.topic), args.folder)


def _offsets(topics: Topics, args: argparse.Namespace) -> DataFrame:
    """Report how far the partitions of topics reach."""
    return get_end_offsets({name: topics.read(name) for name in args.topics})


def _purge(topics: Topics, args: argparse.Namespace) -> DataFrame:
    """Delete the records of a topic that were ingested more than an age before its newest."""
    return purge_topic(topics.table(args.topic), args.age)


def _leftovers(topics: Topics, args: argparse.Namespace) -> None:
    """List the paths that a topic or table no longer needs, for its owner to remove."""
    for path in topics.table(args.topic).leftovers():
        print(path)


def _expire(topics: Topics, args: argparse.Namespace) -> DataFrame:
    """Append to a changelog a tombstone for each key that is older than an age."""
    return expire_keys(topics.table(args.topic), args.age)


def _query(topics: Topics, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over the topics of a fleet of gateways."""
    return queries.get_queries_by_name()[args.query](topics.spark, args.root)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nearpast", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        about = command.__doc__
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=about, description=about
        )
        sub.set_defaults(command=command)
        sub.add_argument("root", help="the folder that holds the topics")
        for name in positional:
            sub.add_argument(name)
        sub.add_argument("--master", help="by default, spark-submit decides")
        sub.add_argument(
            "--checkpoint-dir", help="a working folder that all executors share"
        )
        sub.add_argument(
            "--save", metavar="FOLDER", help="write the resulting rows as Parquet"
        )
        sub.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="print this many"
        )
        return sub

    join = add(_join)
    statement = add(_sql, "statement")
    watch = add(_watch, "topic", "folder")
    for sub in (join, statement, watch):
        sub.add_argument(
            "--every", type=parse_duration, help="keep running, as in PT30S"
        )
    for sub in (join, statement):
        sub.add_argument(
            "--batch-bytes", type=int, help="the most to read of a topic at a time"
        )

    mode = join.add_mutually_exclusive_group()
    mode.add_argument(
        "--backfill", action="store_true", help="recalculate from all records"
    )
    mode.add_argument(
        "--all-updates", action="store_true", help="append every revision"
    )
    join.add_argument(
        "--binary", nargs=2, metavar=("RECORDS", "SCHEMAS"), help="Avro in and out"
    )
    for setting in dataclasses.fields(JoinJob):
        nargs = "+" if isinstance(setting.default, tuple) else None
        flag = f"--{setting.name.replace('_', '-')}"
        join.add_argument(
            flag, nargs=nargs, default=setting.default, help="default: %(default)s"
        )

    statement.add_argument(
        "--declare",
        nargs=2,
        action="append",
        required=True,
        metavar=("TOPIC", "TIME_FIELD"),
    )
    statement.add_argument(
        "--into", metavar="OUTPUT", help="run on streams, and store the result"
    )
    statement.add_argument(
        "--key", nargs="+", default=(), help="upsert by these grouping columns"
    )
    statement.add_argument("--retention", help="bound lateness and state, as in PT1H")

    add(_load, "topic", "files")
    add(_dump, "topic", "folder")
    add(_offsets).add_argument("topics", nargs="+")
    add(_purge, "topic", "age")
    add(_leftovers, "topic")
    add(_expire, "topic", "age")

    query = add(_query)
    known = dict(sorted(queries.get_queries_by_name().items()))
    query.add_argument(
        "query", choices=known, metavar="query", help="one of those below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in known.items()
    )
    query.epilog = "\n".join(summaries)
    return parser
