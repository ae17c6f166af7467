"""Video-level and table-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.functions import labels, numbers, times
from reelgauge.operators import prepare, profile, sketches, topics, views
from reelgauge.queries.inputs import prepared_videos, stored_videos

VIEWS_AND_LIKES = "SELECT view_count, like_count, tname FROM videos WHERE view_count > 0 AND like_count > 0"


def prepare_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all videos with the fourteen typed columns used for analysis."""
    return prepared_videos(spark, data_dir)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of videos."""
    return prepare.row_count(prepared_videos(spark, data_dir))


def sql_over_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example ad hoc query on the ``videos`` view, selecting scatter plot points for likes against views."""
    return prepare.sql_query(prepared_videos(spark, data_dir), VIEWS_AND_LIKES)


def topic_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count, creator count, views and main category for each topic tag in the feed posts."""
    return topics.topic_tag_stats(stored_videos(spark, data_dir))


def profile_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and sizes for each of the 24 stored columns."""
    return profile.profile_columns(stored_videos(spark, data_dir))


def video_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's exact rank and percentile by views, overall and within its category."""
    return views.video_view_percentiles(prepared_videos(spark, data_dir))


def weekly_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos per UTC week and their share of that week's views."""
    return views.weekly_top_videos(prepared_videos(spark, data_dir))


def approx_view_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of log10 views at 200 points."""
    return sketches.approx_view_density(prepared_videos(spark, data_dir))


def publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's publication time in epoch seconds and as a timestamp (null if out of range)."""
    published_at = times.epoch_to_timestamp(F.col("pubdate")).alias("published_at")
    return stored_videos(spark, data_dir).select("aid", "pubdate", published_at)


def publication_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's publication date in UTC."""
    return prepared_videos(spark, data_dir).select(
        "aid", times.publish_day(F.col("pubdate")).alias("pubdate_day")
    )


def video_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's duration in seconds and in minutes."""
    return prepared_videos(spark, data_dir).select("aid", "duration", "duration_min")


def log_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's log10 view count, or null if it has no views."""
    return prepared_videos(spark, data_dir).select(
        "aid", numbers.log_scale(F.col("view_count")).alias("log_views")
    )


def view_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each video's view count as a label in units of 10,000 (wan)."""
    view_label = labels.format_label(F.col("view_count"), "wan").alias("view_label")
    return prepared_videos(spark, data_dir).select("aid", "view_count", view_label)
