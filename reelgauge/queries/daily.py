"""Queries by publication time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators import daily
from reelgauge.queries.inputs import prepared_videos

REPORTING_ZONES = ("UTC", "Asia/Shanghai", "America/New_York")
AUDIENCE_OFFSET = "+08:00"


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, like and video totals per UTC publication date, unordered."""
    return daily.daily_stats(prepared_videos(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, like and video totals per UTC publication date, numbered in date order."""
    return daily.daily_series(prepared_videos(spark, data_dir))


def daily_stats_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals in the UTC, Shanghai and New York time zones."""
    return daily.daily_stats_by_zone(prepared_videos(spark, data_dir), REPORTING_ZONES)


def category_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily views per category, with seven-day moving averages and running totals."""
    return daily.category_moving_totals(prepared_videos(spark, data_dir))


def publish_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video counts and views by weekday and hour of publication at UTC+8."""
    return daily.publish_time_grid(prepared_videos(spark, data_dir), AUDIENCE_OFFSET)
