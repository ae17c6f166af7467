"""Approximate aggregations with stated error bounds, using sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.numbers import log_scale
from reelgauge.functions.times import publish_month
from reelgauge.operators.density import CURVE_COLUMNS, density_curves, scott_bandwidth
from reelgauge.operators.grouping import by_category_and_month
from reelgauge.operators.joins import with_summary_columns

# At this bin width, replacing values with their bin mean changes a kernel by about 0.15% even seven bandwidths out.
BINS_PER_BANDWIDTH = 64

MAX_SKETCHING_TASKS = 4_096


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, so that each task reads several input splits of a very large table.

    Every task emits one sketch per group, and a single task merges all sketches for a group. That merge stays cheap
    only if the number of tasks is bounded.
    """
    return df.coalesce(
        max(MAX_SKETCHING_TASKS, df.sparkSession.sparkContext.defaultParallelism)
    )


def approx_category_quantiles(
    videos: DataFrame,
    measures: Sequence[str] = ("view_count", "duration"),
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate percentiles of each measure per category.

    Each estimate is an observed value with a rank error of at most ``n / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(F.col(measure).cast("long"), fractions, accuracy).alias(
                "estimates"
            ),
        )
        for measure in measures
    ]
    return (
        _limit_partitions(videos)
        .groupBy("tname")
        .agg(F.array(*summaries).alias("summaries"))
        .select("tname", F.inline("summaries"))
        .select(
            "tname",
            "measure",
            "value_count",
            F.posexplode("estimates").alias("index", "estimate"),
        )
        .select(
            "tname",
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "value_count",
            "estimate",
        )
    )


def creator_sketches(
    videos: DataFrame, tz: str = "UTC", log2_buckets: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of creator names per category and month: 8 KB and about 0.8% error by default.

    Names are hashed first because the sketch would skip the empty string.
    """
    return (
        _limit_partitions(videos.filter(F.col("owner_name").isNotNull()))
        .groupBy("tname", publish_month(F.col("pubdate"), tz).alias("pub_month"))
        .agg(
            F.count("*").alias("video_count"),
            F.hll_sketch_agg(F.xxhash64("owner_name"), log2_buckets).alias(
                "creator_sketch"
            ),
        )
    )


def approx_distinct_creators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct creators by category and month, with all subtotals, by merging :func:`creator_sketches`."""
    return by_category_and_month(
        sketches,
        F.sum("video_count").alias("video_count"),
        F.hll_sketch_estimate(F.hll_union_agg("creator_sketch")).alias(
            "creator_estimate"
        ),
    )


def approx_heavy_creators(videos: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: creators with at least ``min_share`` of the videos that have a non-null ``owner_name``.

    This avoids aggregating every creator. A frequent-items summary with ``2 / min_share`` counters (Karp, Shenker and
    Papadimitriou, 2003) has no false negatives. A second pass counts only its candidates to remove false positives.
    """
    owner_names = videos.filter(F.col("owner_name").isNotNull()).select("owner_name")
    frequent_items = _limit_partitions(owner_names).stat.freqItems(
        ["owner_name"], support=min_share / 2
    )
    candidates = frequent_items.select(
        F.explode("owner_name_freqItems").alias("candidate")
    )
    counts = (
        owner_names.join(
            F.broadcast(candidates), F.col("owner_name") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("owner_name"))
        .agg(F.count("*").alias("video_estimate"))
    )
    return counts.withColumn(
        "total_videos", F.sum("video_estimate").over(Window.partitionBy())
    ).filter(
        F.col("owner_name").isNotNull()
        & (F.col("video_estimate") / F.col("total_videos") >= min_share)
    )


def approx_view_density(videos: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a binned kernel density estimate of log10 views, with an error well under 1% of the peak density.

    Nearly all view counts are distinct, so they are grouped into bins far narrower than the bandwidth before smoothing.
    """
    log_views = videos.filter(F.col("view_count") > 0).select(
        log_scale(F.col("view_count")).alias("value")
    )
    kde_params = log_views.agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        scott_bandwidth(F.stddev_samp("value"), F.count("*")).alias("bandwidth"),
    )
    bin_index = F.floor(
        F.try_divide(F.col("value") - F.col("low"), F.col("bandwidth"))
        * BINS_PER_BANDWIDTH
    )
    kernels = (
        with_summary_columns(log_views, kde_params)
        .groupBy(*CURVE_COLUMNS, bin_index.alias("bin"))
        .agg(F.avg("value").alias("value"), F.count("*").alias("weight"))
    )
    return density_curves(kernels, num_points).select(
        "point", F.col("position").alias("log_views"), "density"
    )
