"""Convert stored rows to the typed columns that the analyses use."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import select_columns
from reelgauge.functions.times import duration_minutes, epoch_to_timestamp
from reelgauge.schema import COUNTERS

ANALYSED_COLUMNS = (
    "aid",
    "title",
    "tname",
    "owner_name",
    "pubdate",
    "duration",
    *COUNTERS,
)

_VIEW_LOCK = threading.Lock()


def with_derived_columns(stored: DataFrame) -> DataFrame:
    """Convert ``pubdate`` from epoch seconds to a timestamp and add ``duration_min``. Other columns are unchanged."""
    return stored.withColumns(
        {
            "pubdate": epoch_to_timestamp(F.col("pubdate")),
            "duration_min": duration_minutes(F.col("duration")),
        }
    )


def prepare_videos(stored: DataFrame) -> DataFrame:
    """Return the fourteen columns that operators expect in a ``videos`` argument. No rows are dropped."""
    return with_derived_columns(select_columns(stored, ANALYSED_COLUMNS))


def row_count(videos: DataFrame) -> DataFrame:
    """Return a single row with the ``video_count`` of the whole table."""
    return videos.agg(F.count("*").alias("video_count"))


def sql_query(videos: DataFrame, sql: str, view: str = "videos") -> DataFrame:
    """Register ``videos`` as a temporary view and run a Spark SQL statement against it."""
    # Spark resolves the view eagerly, so the lock is enough to keep concurrent callers from reading each other's data.
    with _VIEW_LOCK:
        videos.createOrReplaceTempView(view)
        return videos.sparkSession.sql(sql)
