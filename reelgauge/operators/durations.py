"""Analyses of the video duration distribution.

Durations are whole seconds, so pre-aggregating by duration is lossless and reduces any number of videos to a few
thousand rows. Binning and smoothing run on those counts. Zero and negative durations are included; nulls are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.numbers import equal_width_bin
from reelgauge.functions.times import duration_minutes
from reelgauge.operators.density import density_curves, scott_bandwidth
from reelgauge.operators.joins import skew_aware_join, with_summary_columns
from reelgauge.workspace import checkpoint


def duration_values(videos: DataFrame) -> DataFrame:
    """Return every video's ``duration_min``, for callers that do their own binning."""
    return videos.select("duration_min")


def duration_counts(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count videos, as ``weight``, per distinct ``duration`` and any ``by`` columns."""
    return (
        videos.filter(F.col("duration").isNotNull())
        .groupBy(*by, "duration")
        .agg(F.count("*").alias("weight"))
    )


def _with_duration_bins(counts: DataFrame, bins: int) -> DataFrame:
    """Add the overall ``shortest`` and ``longest`` duration and each row's equal-width ``bin`` in that range."""
    if bins < 1:
        raise ValueError(f"bins must be at least 1, got {bins}")
    counts = checkpoint(counts)
    bounds = counts.agg(
        F.min("duration").alias("shortest"), F.max("duration").alias("longest")
    )
    bin_index = equal_width_bin(
        F.col("duration"), F.col("shortest"), F.col("longest"), bins
    )
    return with_summary_columns(counts, bounds).withColumn("bin", bin_index)


def duration_histogram(videos: DataFrame, bins: int = 20) -> DataFrame:
    """Count videos in equal-width bins spanning the duration range in minutes, including empty bins.

    If all durations are equal, the range is padded by half a minute on each side.
    """
    padding = F.when(F.col("shortest") == F.col("longest"), 0.5).otherwise(0.0)
    start = duration_minutes(F.col("shortest")) - padding
    width = (duration_minutes(F.col("longest")) + padding - start) / bins
    return (
        _with_duration_bins(duration_counts(videos), bins)
        .groupBy("shortest", "longest", "bin")
        .agg(F.sum("weight").alias("videos"))
        .groupBy("shortest", "longest")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "videos"))).alias(
                "filled"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "bin",
            (start + F.col("bin") * width).alias("bin_start"),
            (start + (F.col("bin") + 1) * width).alias("bin_end"),
            F.coalesce(F.col("filled")[F.col("bin")], F.lit(0)).alias("video_count"),
        )
    )


def duration_views_by_category(videos: DataFrame, bins: int = 20) -> DataFrame:
    """Return the video count, share of category and mean views per category and :func:`duration_histogram` bin."""
    counts = (
        videos.filter(F.col("duration").isNotNull())
        .groupBy("tname", "duration")
        .agg(
            F.count("*").alias("videos"),
            F.count("view_count").alias("videos_with_views"),
            F.sum(F.col("view_count").cast("double")).alias("views"),
        )
    )
    bin_stats = (
        _with_duration_bins(counts, bins)
        .groupBy("tname", "bin")
        .agg(
            F.sum("videos").alias("video_count"),
            F.try_divide(F.sum("views"), F.sum("videos_with_views")).alias(
                "avg_view_count"
            ),
        )
    )
    share = (
        F.col("video_count")
        * 100
        / F.sum("video_count").over(Window.partitionBy("tname"))
    )
    return bin_stats.select(
        "tname", "bin", "video_count", share.alias("share_pct"), "avg_view_count"
    )


def _kde_parameters(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the range and bandwidth in minutes. Exact integer sums avoid catastrophic cancellation in the variance."""
    seconds = F.col("duration").cast("decimal(10,0)")
    n = F.sum("weight")
    total = F.sum(seconds * F.col("weight"))
    sum_sq = F.sum(seconds * seconds * F.col("weight"))
    variance = F.try_divide((sum_sq * n - total * total).cast("double") / n, n - 1)
    return counts.groupBy(*by).agg(
        n.alias("n"),
        duration_minutes(F.min("duration")).alias("low"),
        duration_minutes(F.max("duration")).alias("high"),
        scott_bandwidth(duration_minutes(F.sqrt(variance)), n).alias("bandwidth"),
    )


def duration_kde(videos: DataFrame, num_points: int = 200, bins: int = 20) -> DataFrame:
    """Compute the KDE of duration in minutes; ``scaled_count`` is scaled to overlay a histogram with ``bins`` bins."""
    counts = duration_counts(videos)
    kernels = with_summary_columns(counts, _kde_parameters(counts, [])).withColumn(
        "value", duration_minutes(F.col("duration"))
    )
    scaled_count = F.col("density") * F.col("n") * (F.col("high") - F.col("low")) / bins
    return density_curves(kernels, num_points).select(
        "point",
        F.col("position").alias("duration_min"),
        "density",
        scaled_count.alias("scaled_count"),
    )


def duration_kde_by_category(videos: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute the KDE of duration for each category, using the category's own range and bandwidth."""
    counts = checkpoint(duration_counts(videos, ["tname"]))
    kde_params = checkpoint(_kde_parameters(counts, ["tname"]))
    kernels = skew_aware_join(counts, kde_params, ["tname"], spread_by="duration")
    curves = density_curves(
        kernels.withColumn("value", duration_minutes(F.col("duration"))),
        num_points,
        ["tname"],
    )
    return curves.select(
        "tname",
        "point",
        F.col("position").alias("duration_min"),
        "bandwidth",
        "density",
    )
