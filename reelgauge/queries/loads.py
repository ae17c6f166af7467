"""Queries that validate incoming records or load them into a copy of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.quality import valid_rows, validate_rows
from reelgauge.plans.live_totals import LiveTotals, by_day
from reelgauge.plans.loads import InsertOnlyTable, VideoStore, write_counter_history
from reelgauge.queries.inputs import stored_videos
from reelgauge.schema import CATEGORIES, VIDEOS
from reelgauge.sources.tables import read_table
from reelgauge.workspace import scratch_folder


def validate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all key, not-null and length constraint violations in the incoming videos."""
    return validate_rows(read_table(spark, data_dir, "incoming_videos"), VIDEOS)


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all id, unique-name, not-null and length constraint violations in the incoming categories."""
    return validate_rows(read_table(spark, data_dir, "incoming_categories"), CATEGORIES)


def append_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first valid incoming record for each new video id and return the resulting table."""
    video_table = InsertOnlyTable(spark, scratch_folder(spark, "videos"), VIDEOS)
    video_table.seed(stored_videos(spark, data_dir))
    video_table.insert(read_table(spark, data_dir, "incoming_videos"))
    return video_table.rows.read()


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming categories that do not conflict with an earlier id or name and return the resulting table."""
    category_table = InsertOnlyTable(
        spark, scratch_folder(spark, "categories"), CATEGORIES
    )
    category_table.seed(read_table(spark, data_dir, CATEGORIES.name))
    category_table.insert(read_table(spark, data_dir, "incoming_categories"))
    return category_table.rows.read()


def upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new videos and newer snapshots, then return the video table with each row's merge outcome."""
    store = VideoStore(spark, scratch_folder(spark, "videos"))
    store.seed(stored_videos(spark, data_dir))
    store.upsert(read_table(spark, data_dir, "incoming_videos"))
    return store.read()


def refresh_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply valid incoming records to the stored daily totals and return the totals with changed days flagged."""
    totals = LiveTotals(spark, scratch_folder(spark, "daily"), by_day())
    totals.seed(stored_videos(spark, data_dir))
    totals.apply(valid_rows(read_table(spark, data_dir, "incoming_videos"), VIDEOS))
    return totals.read_with_changes()


def video_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each video's counters, with validity periods and views gained."""
    incoming_df = read_table(spark, data_dir, "incoming_videos")
    return write_counter_history(
        stored_videos(spark, data_dir), incoming_df, scratch_folder(spark, "history")
    )
