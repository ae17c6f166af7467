"""End-to-end pipeline from a folder of SQL dumps to the saved report and forecast."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.operators.quality import ValidationResult
from reelgauge.plans.dump_import import load_parsed, parse_both_tables
from reelgauge.plans.report import run_report, write_report
from reelgauge.schema import CATEGORIES, VIDEOS, TableSpec
from reelgauge.session import run_concurrently, create_small_dataframe
from reelgauge.sources import files
from reelgauge.sources.catalog import create_tables
from reelgauge.sources.dump_files import scan_dump_files
from reelgauge.sources.dump_tuples import UNREAD

log = logging.getLogger(__name__)

FORECAST_SCHEMA = "forecast_date date, predicted_views double, predicted_label string, videos_loaded bigint"


def run_from_dumps(
    spark: SparkSession,
    dump_folder: str,
    database: str,
    output_folder: str,
    tz: str = "UTC",
    format: str = "parquet",
    all_forms: bool = False,
) -> DataFrame:
    """Reset the database, import the dumps, run the analyses and save the report; return the three-day forecast.

    Report tables are written to ``output_folder``, and rejected tuples and unparsed statements to its ``rejected``
    subfolder. ``all_forms`` also parses column lists, ``INSERT IGNORE`` and ``REPLACE``. The dumps are read before
    anything is dropped, so an invalid path fails with the previous run's tables intact. Every run starts from empty
    tables, so the job is idempotent, even after an interrupted run.
    """
    parsers = parse_both_tables(scan_dump_files(spark, dump_folder), all_forms)
    create_tables(spark, database, replace=True)

    def load(table: TableSpec) -> ValidationResult:
        return load_parsed(
            parsers[table](),
            table,
            database,
            files.join_path(output_folder, "rejected"),
        )

    def report_and_forecast(videos: DataFrame) -> DataFrame:
        report = write_report(run_report(videos, tz), output_folder, format)
        if not report:
            return create_small_dataframe(spark, [], FORECAST_SCHEMA)
        return report["view_forecast"].withColumn(
            "videos_loaded", videos.agg(F.count("*")).scalar()
        )

    def load_and_report() -> DataFrame:
        videos, rejected = load(VIDEOS)
        return run_concurrently(
            spark,
            [
                partial(report_and_forecast, videos),
                partial(_log_rejects, VIDEOS, rejected),
            ],
        )[0]

    # No analysis depends on the categories table, so load it concurrently with the report.
    return run_concurrently(
        spark,
        [load_and_report, lambda: _log_rejects(CATEGORIES, load(CATEGORIES).rejected)],
    )[0]


def _log_rejects(table: TableSpec, rejected: DataFrame) -> None:
    tuple_count, unparsed_count = rejected.agg(
        F.count("tuple_no"), F.count_if(F.col("reason") == UNREAD)
    ).first()
    log.info("%s: %d tuples rejected", table.name, tuple_count)
    if unparsed_count:
        log.warning(
            "%d insert statements were not read; see the reason %r among the rejects",
            unparsed_count,
            UNREAD,
        )
