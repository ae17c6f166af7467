"""Analyses by publication time.

Video counters are cumulative, so a day's views are the total views of the videos published on that day, not the views
that occurred on it. Windows in this module run over one row per day, so their size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.numbers import integer_divide
from reelgauge.functions.times import iso_weekday, publish_day, publish_hour
from reelgauge.operators.ordering import exact_median


def _aggregate_by_day(dated_videos: DataFrame, by: Sequence[str]) -> DataFrame:
    return dated_videos.groupBy(*by, "pubdate_day").agg(
        F.sum("view_count").alias("view_count"),
        F.sum("like_count").alias("like_count"),
        F.count("*").alias("video_count"),
    )


def daily_stats(
    videos: DataFrame, tz: str = "UTC", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``view_count``, ``like_count`` and ``video_count`` per ``pubdate_day`` and any ``by`` columns.

    Days without videos are omitted, and undated videos are aggregated into one row with a null day.
    """
    return _aggregate_by_day(
        videos.withColumn("pubdate_day", publish_day(F.col("pubdate"), tz)), by
    )


def in_date_order(daily: DataFrame) -> DataFrame:
    """Sort the output of :func:`daily_stats` by date, nulls last, and add the row number as ``place``."""
    date_window = Window.orderBy(F.asc_nulls_last("pubdate_day"))
    return daily.withColumn("place", F.row_number().over(date_window)).orderBy("place")


def daily_series(videos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return daily totals in date order, for the upload and view trends."""
    return in_date_order(daily_stats(videos, tz))


def daily_stats_by_zone(videos: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute :func:`daily_stats` for several time zones in a single scan, keyed by ``tz``."""
    local_days = [
        F.struct(
            F.lit(zone).alias("tz"),
            publish_day(F.col("pubdate"), zone).alias("pubdate_day"),
        )
        for zone in dict.fromkeys(zones)
    ]
    return _aggregate_by_day(
        videos.select(F.inline(F.array(*local_days)), "view_count", "like_count"),
        ["tz"],
    )


def category_moving_totals(videos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return each category's gap-filled daily videos and views, with a 7-day moving average and running total of views."""
    observed = daily_stats(
        videos.filter(F.col("pubdate").isNotNull()), tz, by=["tname"]
    )
    day_window = Window.partitionBy("tname").orderBy("pubdate_day")
    gap_days = F.coalesce(
        F.datediff(F.lead("pubdate_day").over(day_window), "pubdate_day") - 1, F.lit(0)
    )
    is_observed = F.col("offset") == 0
    gap_filled = (
        observed.withColumn("gap", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "tname",
            F.date_add("pubdate_day", "offset").alias("pubdate_day"),
            F.when(is_observed, F.col("video_count")).otherwise(0).alias("video_count"),
            F.coalesce(F.when(is_observed, F.col("view_count")), F.lit(0)).alias(
                "view_count"
            ),
        )
    )
    return gap_filled.withColumns(
        {
            "views_7d_avg": F.avg("view_count").over(day_window.rowsBetween(-6, 0)),
            "running_views": F.sum("view_count").over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def publish_time_grid(videos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return the video count and the mean and exact median views for each of the 168 hours of the week."""
    slot_keys = ["iso_weekday", "local_hour"]
    pubdate = F.col("pubdate")
    videos_with_slot = videos.filter(pubdate.isNotNull()).withColumns(
        {
            "iso_weekday": iso_weekday(publish_day(pubdate, tz)),
            "local_hour": publish_hour(pubdate, tz),
        }
    )
    totals = {"videos": F.lit(1), "views": F.col("view_count").cast("double")}
    slot_stats = exact_median(
        videos_with_slot, "view_count", by=slot_keys, spread_by="aid", totals=totals
    )
    all_slots = videos.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (integer_divide(F.col("id"), F.lit(24)) + 1).cast("int").alias("iso_weekday"),
        (F.col("id") % 24).cast("int").alias("local_hour"),
    )
    return all_slots.join(F.broadcast(slot_stats), slot_keys, "left").select(
        *slot_keys,
        F.coalesce("videos", F.lit(0)).alias("video_count"),
        F.try_divide("views", "value_count").alias("avg_view_count"),
        F.col("median").alias("median_view_count"),
    )
