"""Shared query inputs: the stored video table, the prepared videos and their daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.daily import daily_stats
from reelgauge.operators.prepare import prepare_videos
from reelgauge.schema import VIDEOS
from reelgauge.sources.tables import read_table


def stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VIDEOS.name)


def prepared_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_videos(stored_videos(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stats(prepared_videos(spark, data_dir))
