"""Queries on video duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.models import mixture
from reelgauge.operators import durations
from reelgauge.queries.inputs import prepared_videos


def duration_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's duration in minutes."""
    return durations.duration_values(prepared_videos(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos in 20 equal-width duration bins."""
    return durations.duration_histogram(prepared_videos(spark, data_dir))


def duration_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of duration at 200 points, scaled to overlay the histogram."""
    return durations.duration_kde(prepared_videos(spark, data_dir))


def duration_views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of videos and their views across duration bins for each category."""
    return durations.duration_views_by_category(prepared_videos(spark, data_dir))


def duration_kde_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of duration for each category."""
    return durations.duration_kde_by_category(prepared_videos(spark, data_dir))


def duration_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture of short, medium and long formats and return each component's weight and typical duration."""
    return mixture.duration_mixture(prepared_videos(spark, data_dir))
