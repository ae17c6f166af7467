"""Queries on SQL dumps."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.operators.reconcile import reconcile
from reelgauge.plans.dump_import import import_table, replay_inserts
from reelgauge.plans.restore import restore_as_declared
from reelgauge.queries.inputs import stored_videos
from reelgauge.schema import CATEGORIES, VIDEOS
from reelgauge.sources import dump_files, dump_layouts, dump_tuples
from reelgauge.sources.catalog import scratch_database
from reelgauge.sources.tables import read_table
from reelgauge.workspace import scratch_folder

# Use a fixed load time so that replays are reproducible.
REPLAY_TIME = datetime(2025, 2, 3, tzinfo=UTC)


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each video tuple in the dumps into a typed row, reporting an error for malformed tuples."""
    return dump_tuples.read_dump(read_table(spark, data_dir, "dump_lines"), VIDEOS)


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table schemas declared in the dumps, to detect schema drift before importing."""
    return dump_layouts.dump_schema_drift(read_table(spark, data_dir, "dump_lines"))


def import_dump_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import categories from the dumps, enforcing unique ids and names, and return the resulting table."""
    lines_df = read_table(spark, data_dir, "dump_lines")
    return import_table(
        lines_df, CATEGORIES, scratch_database(spark), scratch_folder(spark, "rejected")
    ).admitted


def restore_dump_as_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore every table in every dump using its declared schema and return the restore summary."""
    lines_df = read_table(spark, data_dir, "dump_lines")
    return restore_as_declared(
        lines_df, scratch_database(spark), scratch_folder(spark, "restore")
    )


def restore_backups_as_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore backups from other export tools and return the restore summary.

    Each backup's collations, value ranges and INSERT variants are respected.
    """
    lines_df = read_table(spark, data_dir, "backup_lines")
    return restore_as_declared(
        lines_df, scratch_database(spark), scratch_folder(spark, "restore")
    )


def replay_video_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all INSERT variants in the backups and return the video table with each row's source position."""
    lines_df = read_table(spark, data_dir, "backup_lines")
    return replay_inserts(
        lines_df, VIDEOS, scratch_folder(spark, "replay"), REPLAY_TIME
    ).admitted


def reconcile_dump_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the videos in the dumps with the stored table.

    Each video is classified as present on one side only, unchanged or changed, with any differing columns listed.
    """
    tuples_df = dump_tuples.checked_tuples(
        read_table(spark, data_dir, "dump_lines"), VIDEOS
    )
    valid_df = tuples_df.filter(F.col("reason").isNull())
    return reconcile(
        valid_df, stored_videos(spark, data_dir), VIDEOS, dump_tuples.POSITION
    )


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the video table to dump files and read back each tuple with its ``aid``."""
    path = dump_files.write_dump(
        stored_videos(spark, data_dir), VIDEOS, scratch_folder(spark, "export")
    )
    tuples_df = dump_tuples.split_tuples(
        dump_files.scan_dump_files(spark, path), VIDEOS.name
    )
    aid = F.substr(F.substring_index("tuple_text", ",", 1), F.lit(2)).cast("long")
    return tuples_df.select(aid.alias("aid"), "tuple_text")
