"""Queries on how interactions relate to views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.models import robust
from reelgauge.operators import interactions
from reelgauge.queries.inputs import prepared_videos


def view_like_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for likes against views."""
    return interactions.view_metric_pairs(prepared_videos(spark, data_dir), "like")


def view_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for comments against views."""
    return interactions.view_metric_pairs(prepared_videos(spark, data_dir), "reply")


def view_danmaku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for danmaku (on-screen comments) against views."""
    return interactions.view_metric_pairs(prepared_videos(spark, data_dir), "danmaku")


def view_share_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for shares against views."""
    return interactions.view_metric_pairs(prepared_videos(spark, data_dir), "share")


def view_interaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of all four scatter plots in one table, with their log-log coordinates."""
    return interactions.view_interaction_pairs(prepared_videos(spark, data_dir))


def interaction_loglog_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-log regression and correlation of each interaction against views, overall and per category."""
    return interactions.interaction_loglog_fit(prepared_videos(spark, data_dir))


def robust_interaction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust log-log regression for each interaction, limiting the influence of inflated counters."""
    return robust.robust_interaction_fit(prepared_videos(spark, data_dir))


def interaction_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between each interaction and views, overall and per category."""
    return interactions.interaction_rank_correlation(prepared_videos(spark, data_dir))


def interaction_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the four scatter plots into grid cells so they can be rendered for any number of videos."""
    return interactions.interaction_density_grid(prepared_videos(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with far more or far fewer interactions than expected for their views and category."""
    return interactions.engagement_outliers(prepared_videos(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 200 points per scatter plot and category."""
    return interactions.scatter_sample(prepared_videos(spark, data_dir))
