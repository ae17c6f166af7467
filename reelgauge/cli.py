"""CLI entry point: ``python -m reelgauge COMMAND``, or ``spark-submit reelgauge/__main__.py COMMAND`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reelgauge import queries
from reelgauge.operators.prepare import sql_query
from reelgauge.plans.database_load import load_dumps_into_database
from reelgauge.plans.dump_import import ResumableImport, replay_inserts
from reelgauge.plans.fetch import WHOLE_TABLE, fetch_videos
from reelgauge.plans.full_run import run_from_dumps
from reelgauge.plans.loads import VideoStore
from reelgauge.plans.report import write_video_report
from reelgauge.plans.restore import restore_as_declared
from reelgauge.queries.inputs import prepared_videos, stored_videos
from reelgauge.schema import VIDEOS
from reelgauge.session import build_session
from reelgauge.sources import files
from reelgauge.sources.database import Database
from reelgauge.sources.dump_files import (
    read_dump_files,
    scan_dump_files,
    stream_dump_files,
    write_dump,
)
from reelgauge.sources.tables import read_table, stream_table
from reelgauge.streaming import totals
from reelgauge.streaming.job import StreamJob
from reelgauge.streaming.landing import DumpIngest, VideoUpserts
from reelgauge.streaming.monitor import LoadMonitor
from reelgauge.streaming.trending import TrendingVideos

DEFAULT_SHOW_ROWS = 30
FORMATS = ("parquet", "orc", "csv", "json")
SEEDABLE_STREAMS = {
    "videos": VideoUpserts,
    "daily": totals.DailyStats,
    "categories": totals.CategoryStats,
    "creators": totals.TopCreators,
    "forecast": totals.ViewForecast,
}
STREAMS = {**SEEDABLE_STREAMS, "trending": TrendingVideos, "monitor": LoadMonitor}

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder that holds weekly_videos.parquet and the other input tables",
    },
    "--dumps": {"required": True, "help": "a dump file, or a folder of them"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--database": {"required": True, "help": "catalog database for the loaded tables"},
    "--tz": {
        "default": "UTC",
        "help": "time zone of the publication days (default: UTC)",
    },
    "--format": {
        "default": "parquet",
        "choices": FORMATS,
        "help": "file format of the results (default: parquet)",
    },
    "--interval": {
        "help": "keep running with a batch this often, e.g. '5 minutes'; default: catch up and stop"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files to take in one batch (default: all that have arrived)",
    },
    "--all-inserts": {
        "action": "store_true",
        "help": "also read column lists, INSERT IGNORE and REPLACE",
    },
    "--url": {"required": True, "help": "JDBC address"},
    "--user": {"help": "database user"},
    "--password-variable": {"help": "environment variable that holds the password"},
    "--connections": {
        "type": int,
        "help": "number of parallel connections (default: one per core)",
    },
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`reelgauge.queries`, keyed by name."""
    named_queries = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name not in ("definitions", "inputs"):
            module = import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    named_queries[name] = function
    return named_queries


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reset the database, import the dumps, save the report and show the forecast."""
    return run_from_dumps(
        spark,
        args.dumps,
        args.database,
        args.output,
        args.tz,
        args.format,
        args.all_inserts,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the report for the stored videos."""
    return write_video_report(
        stored_videos(spark, args.data), args.output, args.tz, args.format
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import videos from the dumps, skipping dumps completed by an earlier run."""
    job = ResumableImport(spark, args.output)
    job.run_files(args.dumps, args.steps)
    return job.ledger().orderBy("dump_id", ascending=False)


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the video table from all INSERT variants and show rejected tuples and statements by reason."""
    return (
        replay_inserts(scan_dump_files(spark, args.dumps), VIDEOS, args.output)
        .rejected.groupBy("reason")
        .count()
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore every table in the dumps using the schema declared in the dump."""
    return restore_as_declared(
        read_dump_files(spark, args.dumps), args.database, args.output
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored videos as dump files."""
    print(write_dump(stored_videos(spark, args.data), VIDEOS, args.output))


def _get_credentials(args: argparse.Namespace) -> dict[str, str]:
    password = (
        {"password": os.environ[args.password_variable]}
        if args.password_variable
        else {}
    )
    return ({"user": args.user} if args.user else {}) | password


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dumps into the video and category tables of a relational database."""
    lines = scan_dump_files(spark, args.dumps)
    database = Database(spark, args.url, args.connections, **_get_credentials(args))
    for table, result in load_dumps_into_database(
        lines, database, args.output, args.replace, args.all_inserts
    ).items():
        print(
            f"{table.name}: {result.admitted.count()} rows, {result.rejected.count()} rejects"
        )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the video table from a relational database into a data folder."""
    result = fetch_videos(
        spark,
        args.url,
        args.output,
        args.table,
        args.connections,
        **_get_credentials(args),
    )
    print(result.row_count, "videos")


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the incoming videos into a store seeded with the stored videos."""
    store = VideoStore(spark, args.output)
    store.seed(stored_videos(spark, args.data))
    store.upsert(read_table(spark, args.data, "incoming_videos"))
    return store.read().groupBy("outcome").count()


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, interval: str | None
) -> DataFrame:
    job.start(stream_df, interval).awaitTermination()
    return job.result()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest videos from dump files as they arrive in a folder."""
    stream_df = stream_dump_files(spark, args.dumps, args.files_per_batch)
    return _run_streaming_job(DumpIngest(spark, args.output), stream_df, args.interval)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from new files in incoming_videos.parquet."""
    seed_kwargs = (
        {"stored": stored_videos(spark, args.data)} if args.from_stored else {}
    )
    job = STREAMS[args.job](spark, args.output, **seed_kwargs)
    return _run_streaming_job(
        job,
        stream_table(spark, args.data, "incoming_videos", args.files_per_batch),
        args.interval,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query; use 'list' to see the available queries."""
    result = get_named_queries()[args.name](spark, args.data)
    return (
        files.save(result, args.save_in, args.name, args.format)
        if args.save_in
        else result
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement against the 'videos' view."""
    return sql_query(prepared_videos(spark, args.data), args.statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelgauge", description="Load, analyse and forecast a video catalogue."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    add_command(
        "run",
        _run,
        "--dumps",
        "--database",
        "--output",
        "--tz",
        "--format",
        "--all-inserts",
    )
    add_command("report", _report, "--data", "--output", "--tz", "--format")
    import_parser = add_command("import", _import, "--dumps", "--output")
    import_parser.add_argument(
        "--steps", type=int, default=8, help="how often progress is saved (default: 8)"
    )
    add_command("replay", _replay, "--dumps", "--output")
    add_command("restore", _restore, "--dumps", "--database", "--output")
    add_command("export", _export, "--data", "--output")

    jdbc_options = ("--url", "--user", "--password-variable", "--connections")
    fetch_parser = add_command("fetch", _fetch, "--output", *jdbc_options)
    fetch_parser.add_argument(
        "--table", default=WHOLE_TABLE, help="table name or '(SELECT ...) AS name'"
    )
    load_parser = add_command(
        "load", _load, "--dumps", "--output", "--all-inserts", *jdbc_options
    )
    load_parser.add_argument(
        "--replace", action="store_true", help="drop the two tables first if they exist"
    )

    add_command("upsert", _upsert, "--data", "--output")
    add_command(
        "watch", _watch, "--dumps", "--output", "--interval", "--files-per-batch"
    )
    stream_parser = add_command(
        "stream", _stream, "--data", "--output", "--interval", "--files-per-batch"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--from-stored",
        action="store_true",
        help="start from the stored videos, not from nothing",
    )

    query_parser = add_command("query", _query, "--data", "--format")
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--save-in", help="folder in which to save the whole result"
    )
    add_command("sql", _sql, "--data").add_argument("statement")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one, and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return
    if (
        args.command == "stream"
        and args.from_stored
        and args.job not in SEEDABLE_STREAMS
    ):
        parser.error(f"--from-stored applies to {', '.join(SEEDABLE_STREAMS)} only")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelgauge").setLevel(logging.INFO)
    # Spark's default in-memory catalog loses table metadata on exit, so a rerun would fail on the orphaned table files.
    settings = {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
    result = args.action(spark or build_session(settings=settings), args)
    if result is not None:
        result.show(DEFAULT_SHOW_ROWS, truncate=40)
