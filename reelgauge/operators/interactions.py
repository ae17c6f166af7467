"""How likes, comments, overlaid comments and shares relate to views.

A *pair* is a video and a metric whose count and view count are both above zero, which makes it a point on that
metric's log-log scatter plot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.numbers import log_cell, log_scale, hash_uniform
from reelgauge.operators.grouping import overall_and_by_category
from reelgauge.operators.joins import skew_aware_join
from reelgauge.operators.ordering import top_per_group, value_rank_stats
from reelgauge.schema import INTERACTIONS
from reelgauge.session import run_concurrently
from reelgauge.workspace import checkpoint

PLOTTED_METRICS = ("like", "reply", "danmaku", "share")

# A residual standard deviation below this is floating-point noise around a perfect fit.
MIN_RESIDUAL_STDDEV = 1e-6


def _count_column_name(metric: str) -> str:
    if metric not in INTERACTIONS:
        raise ValueError(f"unknown metric {metric!r}; choose from {INTERACTIONS}")
    return f"{metric}_count"


def view_metric_pairs(videos: DataFrame, metric: str) -> DataFrame:
    """Return one scatter plot's points: ``view_count``, the metric's count and ``tname``. Duplicates are kept."""
    count_col = _count_column_name(metric)
    return videos.filter((F.col("view_count") > 0) & (F.col(count_col) > 0)).select(
        "view_count", count_col, "tname"
    )


def interaction_counts(
    videos: DataFrame, metrics: Sequence[str], at_least: int
) -> DataFrame:
    """Unpivot to one row per viewed video and ``metric`` with ``metric_count >= at_least``, in a single scan."""
    count_cols = [F.col(_count_column_name(metric)).alias(metric) for metric in metrics]
    return (
        videos.filter(F.col("view_count") > 0)
        .unpivot(["aid", "tname", "view_count"], count_cols, "metric", "metric_count")
        .filter(F.col("metric_count") >= at_least)
    )


def view_interaction_pairs(
    videos: DataFrame, metrics: Sequence[str] = PLOTTED_METRICS
) -> DataFrame:
    """Return the pairs of all ``metrics`` in long format, with coordinates ``log_views`` and ``log_metric``."""
    return interaction_counts(videos, metrics, at_least=1).select(
        "aid",
        "metric",
        "tname",
        "view_count",
        "metric_count",
        log_scale(F.col("view_count")).alias("log_views"),
        log_scale(F.col("metric_count")).alias("log_metric"),
    )


def _is_non_constant(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null instead of an error if either column is constant."""
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )


def least_squares_line() -> list[Column]:
    """Return the aggregates ``pair_count``, ``slope`` and ``intercept`` of the log-log regression.

    The slope and intercept are null if the view count is constant.
    """
    slope = F.when(
        _is_non_constant("log_views"),
        F.try_divide(F.covar_pop("log_views", "log_metric"), F.var_pop("log_views")),
    )
    intercept = F.avg("log_metric") - slope * F.avg("log_views")
    return [
        F.count("*").alias("pair_count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    ]


def interaction_loglog_fit(videos: DataFrame) -> DataFrame:
    """Compute each metric's log-log regression and correlation, overall and per category.

    A slope of 1 means the metric is proportional to views.
    """
    correlation = _correlation("log_views", "log_metric").alias("correlation")
    return overall_and_by_category(
        view_interaction_pairs(videos), ["metric"], *least_squares_line(), correlation
    )


def _mean_ranks(
    rows: DataFrame, value: str, counts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Build a lookup of each ``value``'s mean rank: ``group_<name>`` overall and ``subgroup_<name>`` per category."""
    rank_stats = value_rank_stats(
        rows, value, {**counts, "load": F.count("*")}, by=by, within="tname"
    )
    rank_cols = [
        f"{level}_{name}" for name in counts for level in ("group", "subgroup")
    ]
    rank_exprs = [
        f"{col_name} - ({col_name}_tied - 1) / 2 AS {col_name}"
        for col_name in rank_cols
    ]
    return checkpoint(rank_stats.selectExpr(value, *by, "tname", "load", *rank_exprs))


def interaction_rank_correlation(videos: DataFrame) -> DataFrame:
    """Compute Spearman's ``rho`` between views and each metric, overall and per category. Ties get their mean rank.

    Pairs are never sorted. Exact ranks are computed on the distinct counts and joined back: view ranks once per video
    for all four metrics together, and metric ranks once per pair.
    """
    viewed_videos = videos.filter(F.col("view_count") > 0)
    pairs_per_metric = {
        metric: F.count_if(F.col(_count_column_name(metric)) > 0)
        for metric in PLOTTED_METRICS
    }
    view_ranks, metric_ranks = run_concurrently(
        videos.sparkSession,
        [
            partial(_mean_ranks, viewed_videos, "view_count", pairs_per_metric),
            partial(
                _mean_ranks,
                view_interaction_pairs(videos),
                "metric_count",
                {"y": F.count("*")},
                by=["metric"],
            ),
        ],
    )

    stack_args = ", ".join(
        f"'{name}', {_count_column_name(name)}, group_{name}, subgroup_{name}"
        for name in PLOTTED_METRICS
    )
    unpivot_metrics = f"stack({len(PLOTTED_METRICS)}, {stack_args}) AS (metric, metric_count, group_x, subgroup_x)"
    pairs = (
        skew_aware_join(
            viewed_videos,
            view_ranks,
            ["view_count", "tname"],
            load="load",
            spread_by="aid",
        )
        .selectExpr("aid", "tname", unpivot_metrics)
        .filter(F.col("metric_count") > 0)
    )
    ranked = skew_aware_join(
        pairs,
        metric_ranks,
        ["metric_count", "metric", "tname"],
        load="load",
        spread_by="aid",
    )

    unpivot_scopes = "stack(2, 'all', NULL, group_x, group_y, 'category', tname, subgroup_x, subgroup_y)"
    return (
        ranked.selectExpr("metric", f"{unpivot_scopes} AS (scope, tname, x, y)")
        .groupBy("scope", "tname", "metric")
        .agg(F.count("*").alias("pair_count"), _correlation("x", "y").alias("rho"))
    )


def interaction_density_grid(videos: DataFrame) -> DataFrame:
    """Bin each scatter plot into cells 0.1 wide in log10 units, with the pair count and top category per cell."""
    cell_keys = ["metric", "view_cell", "metric_cell"]
    category_counts = (
        view_interaction_pairs(videos)
        .withColumns(
            {
                "view_cell": log_cell(F.col("view_count")),
                "metric_cell": log_cell(F.col("metric_count")),
            }
        )
        .groupBy(*cell_keys, "tname")
        .agg(F.count("*").alias("pairs"))
    )
    category_sort_key = F.struct(-F.col("pairs"), F.col("tname").isNull(), "tname")
    return category_counts.groupBy(*cell_keys).agg(
        F.sum("pairs").alias("pair_count"),
        F.min(category_sort_key)["tname"].alias("top_tname"),
        F.max("pairs").alias("top_count"),
    )


def engagement_outliers(
    videos: DataFrame, min_pairs: int = 30, max_z: float = 3.0
) -> DataFrame:
    """Return the pairs more than ``max_z`` residual standard deviations from their category's log-log fit.

    ``expected_count`` is the count predicted from the views. Categories with fewer than ``min_pairs`` pairs, a
    constant view count or no residual variance are skipped.
    """
    residual_variance = F.var_pop("log_metric") - F.try_divide(
        F.covar_pop("log_views", "log_metric") ** 2, F.var_pop("log_views")
    )
    residual_stddev = F.sqrt(
        F.greatest(
            F.try_divide(residual_variance * F.count("*"), F.count("*") - 2), F.lit(0.0)
        )
    )
    pairs = view_interaction_pairs(videos)
    category_fits = (
        pairs.groupBy("tname", "metric")
        .agg(*least_squares_line(), residual_stddev.alias("spread"))
        .filter(
            (F.col("pair_count") >= min_pairs)
            & F.col("slope").isNotNull()
            & (F.col("spread") >= MIN_RESIDUAL_STDDEV)
        )
    )
    fitted = F.col("intercept") + F.col("slope") * F.col("log_views")
    return (
        skew_aware_join(
            pairs, checkpoint(category_fits), ["tname", "metric"], spread_by="aid"
        )
        .select(
            "aid",
            "metric",
            "tname",
            "view_count",
            "metric_count",
            F.pow(10.0, fitted).alias("expected_count"),
            ((F.col("log_metric") - fitted) / F.col("spread")).alias("z"),
        )
        .filter(F.abs("z") > max_z)
    )


def scatter_sample(videos: DataFrame, per_group: int = 200, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of ``per_group`` pairs per metric and category, so small categories stay visible.

    ``weight`` is the number of pairs each sampled pair represents. Sampling is uniform within a stratum and based on
    a hash of the pair's key, so it is deterministic regardless of row order or task retries.
    """
    group_keys = ["metric", "tname"]
    pairs = view_interaction_pairs(videos).withColumn(
        "draw", hash_uniform(seed, "metric", "aid")
    )
    group_sizes = checkpoint(pairs.groupBy(*group_keys).agg(F.count("*").alias("n")))
    # For a sample of size k, only about the lowest 2k + 100 draws need sorting; the probability that fewer than k
    # pass this filter is under 1e-21 (Meng, Scalable Simple Random Sampling and Stratified Sampling, 2013).
    is_candidate = F.col("draw") <= (2 * per_group + 100) / F.col("n")
    candidates = skew_aware_join(
        pairs, group_sizes, group_keys, load="n", spread_by="aid"
    ).filter(is_candidate)
    weight = F.greatest(F.col("n") / per_group, F.lit(1.0)).alias("weight")
    sampled = top_per_group(
        candidates, group_keys, [F.col("draw"), F.col("aid")], per_group
    )
    return sampled.select(
        "metric", "aid", "tname", "view_count", "metric_count", weight
    )
