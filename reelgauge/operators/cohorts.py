"""Cohort analysis of creators by the month of their first video."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.times import publish_month
from reelgauge.operators.creators import creator_totals
from reelgauge.workspace import checkpoint


def creator_cohort_retention(videos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Compute active creators, retention, videos and views for each ``cohort_month`` and ``pub_month``.

    From its first month onward, a cohort has a row for every month in which any named creator published, with zero
    counts if none of its own members did. Videos with a null creator name or date are excluded. Each creator's window
    partition has one row per month, and the collected set of months is bounded by the date range.
    """
    valid_videos = videos.filter(
        F.col("owner_name").isNotNull() & F.col("pubdate").isNotNull()
    )
    activity = checkpoint(
        creator_totals(
            valid_videos.withColumn("pub_month", publish_month(F.col("pubdate"), tz)),
            ["pub_month"],
        )
        .withColumn(
            "cohort_month", F.min("pub_month").over(Window.partitionBy("owner_name"))
        )
        .groupBy("cohort_month", "pub_month")
        .agg(
            F.count("*").alias("active"),
            F.sum("video_count").alias("videos"),
            F.sum("total_views").alias("views"),
        )
    )
    month_spine = (
        activity.filter("pub_month = cohort_month")
        .select("cohort_month", F.col("active").alias("cohort_size"))
        .withColumn("months", activity.agg(F.collect_set("pub_month")).scalar())
        .select("cohort_month", "cohort_size", F.explode("months").alias("pub_month"))
        .filter("pub_month >= cohort_month")
    )
    return month_spine.join(activity, ["cohort_month", "pub_month"], "left").selectExpr(
        "cohort_month",
        "pub_month",
        "12 * (year(pub_month) - year(cohort_month)) + month(pub_month) - month(cohort_month) AS months_since",
        "cohort_size",
        "coalesce(active, 0) AS active_creators",
        "100 * coalesce(active, 0) / cohort_size AS retention_pct",
        "coalesce(videos, 0) AS video_count",
        "views AS total_views",
    )
