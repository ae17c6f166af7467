"""Queries by creator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.models import effects
from reelgauge.operators import cohorts, creators, identity, sketches
from reelgauge.queries.inputs import prepared_videos, stored_videos


def creator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total views and video count per creator."""
    return creators.creator_totals(prepared_videos(spark, data_dir))


def top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten creators with the most total views."""
    return creators.top_creators(prepared_videos(spark, data_dir))


def top_creators_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's ten creators with the most total views."""
    return creators.top_creators_by_category(prepared_videos(spark, data_dir))


def monthly_creator_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten creators per UTC month with their rank in the previous month."""
    return creators.monthly_creator_leaderboard(prepared_videos(spark, data_dir))


def creator_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of views among creators, overall and per category."""
    return creators.creator_concentration(prepared_videos(spark, data_dir))


def creator_upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's active UTC days, longest streak and longest gap."""
    return creators.creator_upload_cadence(prepared_videos(spark, data_dir))


def creator_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and views for creator cohorts, grouped by the UTC month of their first upload."""
    return cohorts.creator_cohort_retention(prepared_videos(spark, data_dir))


def approx_heavy_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: creators with at least 0.5% of the videos that have a creator name."""
    return sketches.approx_heavy_creators(prepared_videos(spark, data_dir))


def creator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts linked by shared or reused names."""
    return identity.creator_identity_groups(stored_videos(spark, data_dir))


def creator_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each creator and each category on views, controlling for the other."""
    return effects.creator_category_effects(prepared_videos(spark, data_dir))
