"""Batch and streaming readers for the Parquet input tables, always using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.schema import (
    CATEGORIES,
    CATEGORY_OFFERS,
    DUMP_LINES,
    VIDEOS,
    VIDEO_OFFERS,
)
from reelgauge.sources import files

SCHEMAS = {
    VIDEOS.name: VIDEOS.schema,
    CATEGORIES.name: CATEGORIES.schema,
    "incoming_videos": VIDEO_OFFERS,
    "incoming_categories": CATEGORY_OFFERS,
    "dump_lines": DUMP_LINES,
    "backup_lines": DUMP_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Fails if the table is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(files.join_path(data_dir, f"{{{name}.parquet}}"))


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Return file stream options that never skip old files. By default, Spark ignores files older than a week."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
