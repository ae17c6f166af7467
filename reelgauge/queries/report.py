"""The query that writes the standard report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans import report
from reelgauge.queries.inputs import stored_videos
from reelgauge.workspace import scratch_folder


def write_video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten report tables, then read them back and return each table's row count and control total."""
    return report.write_video_report(
        stored_videos(spark, data_dir), scratch_folder(spark, "report")
    )
