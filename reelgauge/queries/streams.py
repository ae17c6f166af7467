"""Queries that run a streaming job over all available input and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.queries.inputs import stored_videos
from reelgauge.sources.tables import stream_table
from reelgauge.streaming.landing import DumpIngest, VideoUpserts
from reelgauge.streaming.monitor import LoadMonitor
from reelgauge.streaming.totals import (
    CategoryStats,
    DailyStats,
    TopCreators,
    ViewForecast,
)
from reelgauge.streaming.trending import TrendingVideos
from reelgauge.workspace import scratch_folder


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid video tuple from the incoming dumps exactly once and return the landing table."""
    job = DumpIngest(spark, scratch_folder(spark, "dump-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "dump_lines"))


def stream_upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of incoming records into a copy of the video table."""
    job = VideoUpserts(
        spark, scratch_folder(spark, "video-upserts"), stored_videos(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per UTC publication day from the latest incoming record for each video."""
    job = DailyStats(spark, scratch_folder(spark, "daily-stats"))
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category counts, shares and mean views from the latest incoming record for each video."""
    job = CategoryStats(spark, scratch_folder(spark, "category-stats"))
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))


def stream_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten creators based on the latest incoming record for each video."""
    job = TopCreators(spark, scratch_folder(spark, "top-creators"))
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))


def stream_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the three-day view forecast as incoming records update and extend the stored videos."""
    job = ViewForecast(
        spark, scratch_folder(spark, "view-forecast"), stored_videos(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten videos that gained the most views in each seven-day sliding window."""
    job = TrendingVideos(spark, scratch_folder(spark, "trending"))
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct records received per arrival hour, and how many were invalid, late or undated."""
    job = LoadMonitor(spark, scratch_folder(spark, "load-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "incoming_videos"))
