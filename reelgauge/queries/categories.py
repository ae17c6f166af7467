"""Queries by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators import categories, sketches
from reelgauge.queries.inputs import prepared_videos
from reelgauge.schema import CATEGORIES
from reelgauge.sources import files
from reelgauge.sources.tables import read_table
from reelgauge.workspace import scratch_folder


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count per category."""
    return categories.category_counts(prepared_videos(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's video count and percentage of all videos."""
    return categories.category_share(prepared_videos(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, shares and labels for the category pie chart, in descending order of count."""
    return categories.categories_by_count(prepared_videos(spark, data_dir))


def category_avg_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean views per video."""
    return categories.categories_by_avg_views(prepared_videos(spark, data_dir))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the videos' category names with the categories table: listed, variant, unknown, missing or unused."""
    return categories.category_coverage(
        prepared_videos(spark, data_dir), read_table(spark, data_dir, CATEGORIES.name)
    )


def category_engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall and median interactions per view, by category and interaction type."""
    return categories.category_engagement_rates(prepared_videos(spark, data_dir))


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rollup by category and UTC month, with subtotals and a grand total."""
    return categories.category_month_rollup(prepared_videos(spark, data_dir))


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and 90th and 99th percentiles of views and duration per category."""
    return sketches.approx_category_quantiles(prepared_videos(spark, data_dir))


def approx_distinct_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist creator sketches, then use them to estimate distinct creators by category and month, with all subtotals."""
    creator_sketches = sketches.creator_sketches(prepared_videos(spark, data_dir))
    return sketches.approx_distinct_creators(
        files.save(creator_sketches, scratch_folder(spark, "sketches"), "creators")
    )
