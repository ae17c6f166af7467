"""The standard report: six analyses and a three-day forecast, saved as chart-ready tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators import (
    categories,
    creators,
    daily,
    durations,
    interactions,
    trend,
)
from reelgauge.operators.prepare import prepare_videos
from reelgauge.session import run_concurrently, create_small_dataframe
from reelgauge.sizing import spread
from reelgauge.sources import files
from reelgauge.workspace import checkpoint

log = logging.getLogger(__name__)

# Maps each report table to the column summed for its control total.
CONTROL_COLUMNS = {
    "category_distribution": "video_count",
    "category_avg_views": "avg_view_count",
    "view_interaction_pairs": "metric_count",
    "duration_histogram": "video_count",
    "duration_kde": "density",
    "daily_series": "view_count",
    "top_creators": "total_views",
    "trend_fit": "r2",
    "trend_series": "value",
    "view_forecast": "predicted_views",
}

_VIDEO_ANALYSES = {
    "category_distribution": categories.categories_by_count,
    "category_avg_views": categories.categories_by_avg_views,
    "view_interaction_pairs": lambda videos: interactions.view_interaction_pairs(
        spread(videos, "aid")
    ),
    "duration_histogram": durations.duration_histogram,
    "duration_kde": durations.duration_kde,
    "top_creators": creators.top_creators,
}
_DAILY_ANALYSES = {
    "daily_series": daily.in_date_order,
    "trend_fit": trend.trend_fit,
    "trend_series": trend.trend_series,
    "view_forecast": trend.view_forecast,
}


def run_report(stored: DataFrame, tz: str = "UTC") -> dict[str, DataFrame]:
    """Return the report tables keyed by name, or an empty dict if there are no videos.

    The videos are not cached: each analysis scans only two or three columns, which is cheaper than caching them all.
    The daily totals are computed once and shared by the four tables that depend on them.
    """
    video_count = stored.count()
    log.info("%d videos to analyse", video_count)
    if video_count == 0:
        return {}

    videos = prepare_videos(stored)

    def run_daily() -> dict[str, DataFrame]:
        daily_totals = checkpoint(daily.daily_stats(videos, tz))
        return _run_analyses(daily_totals, _DAILY_ANALYSES)

    video_tables, daily_tables = run_concurrently(
        stored.sparkSession,
        [partial(_run_analyses, videos, _VIDEO_ANALYSES), run_daily],
    )
    return {name: (video_tables | daily_tables)[name] for name in CONTROL_COLUMNS}


def _run_analyses(
    rows: DataFrame, analyses: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> dict[str, DataFrame]:
    """Run the analyses concurrently so that query planning overlaps with job execution."""
    tables = run_concurrently(
        rows.sparkSession, [partial(analysis, rows) for analysis in analyses.values()]
    )
    return dict(zip(analyses, tables, strict=True))


def write_report(
    tables: Mapping[str, DataFrame], folder: str, format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>``, overwriting previous output, and return the tables read back from there."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(files.save, table, folder, name, format, replace=True)
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def control_totals(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report table's ``row_count`` and ``control_total`` for quick reconciliation between runs."""
    if not tables:
        return create_small_dataframe(
            spark, [], "table_name string, row_count bigint, control_total double"
        )
    totals = [
        table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"sum(double({CONTROL_COLUMNS[name]})) AS control_total",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def write_video_report(
    stored: DataFrame, folder: str, tz: str = "UTC", format: str = "parquet"
) -> DataFrame:
    """Run the report over the stored videos, save it under ``folder`` and return the saved tables' control totals."""
    return control_totals(
        stored.sparkSession, write_report(run_report(stored, tz), folder, format)
    )
