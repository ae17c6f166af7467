"""Outlier-robust versions of the log-log interaction fits and the view forecast, using Huber regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.models.huber import fit_huber
from reelgauge.operators.interactions import least_squares_line, view_interaction_pairs
from reelgauge.operators.trend import with_trend
from reelgauge.session import create_small_dataframe
from reelgauge.workspace import checkpoint


def _rescale_to_domain(
    coefficients: Sequence[float], low: float, high: float
) -> Polynomial:
    """Convert a polynomial in x to the domain ``[low, high]``, preserving trailing zero coefficients."""
    converted = Polynomial(coefficients).convert(domain=[low, high]).coef
    return Polynomial(
        np.pad(converted, (0, len(coefficients) - len(converted))), [low, high]
    )


def robust_interaction_fit(videos: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Fit a log-log Huber regression of each metric on views, limiting the influence of inflated counters.

    The default threshold corresponds to a factor of two. Metrics whose pairs all have the same view count are omitted.
    """
    pairs = view_interaction_pairs(videos)
    ols_fits = (
        pairs.groupBy("metric")
        .agg(
            *least_squares_line(),
            F.min("log_views").alias("low"),
            F.max("log_views").alias("high"),
        )
        .filter(F.col("slope").isNotNull())
        .collect()
    )
    series_idx = (
        F.array_position(
            F.lit([ols.metric for ols in ols_fits]).cast("array<string>"),
            F.col("metric"),
        )
        - 1
    )
    points = pairs.select(
        series_idx.cast("int").alias("series"),
        F.col("log_views").alias("x"),
        F.col("log_metric").alias("y"),
    )
    initial_fits = [
        _rescale_to_domain([ols.intercept, ols.slope], ols.low, ols.high)
        for ols in ols_fits
    ]
    huber_fits = fit_huber(points.filter(F.col("series") >= 0), initial_fits, threshold)
    rows = [
        (ols.metric, ols.pair_count, fit.deriv()(0), fit(0), mean_loss)
        for ols, (fit, mean_loss) in zip(ols_fits, huber_fits, strict=True)
    ]
    schema = "metric string, pair_count bigint, slope double, intercept double, mean_loss double"
    return create_small_dataframe(videos.sparkSession, rows, schema)


def robust_view_forecast(daily: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast daily views with a quadratic trend that is robust to one-day viral spikes. Requires at least four days.

    The Huber ``threshold`` is the median absolute residual of the least-squares trend, with a minimum of one view.
    """
    series = checkpoint(with_trend(daily, degree=2))
    trend = (
        series.filter(F.col("n") >= 4)
        .groupBy("n", F.unix_date("last_day").alias("last_day"), "b0", "b1", "b2")
        .agg(F.greatest(F.median(F.abs("residual")), F.lit(1.0)).alias("threshold"))
        .first()
    )
    rows = []
    if trend:
        points = series.select(
            F.lit(0).alias("series"), "x", F.col("view_count").alias("y")
        )
        initial_fit = _rescale_to_domain([trend.b0, trend.b1, trend.b2], 0, trend.n - 1)
        # With one row per day the data fits in a single partition, which avoids a shuffle on each pass.
        [(fit, _)] = fit_huber(points.coalesce(1), [initial_fit], trend.threshold)
        rows = [
            (trend.last_day + 1 + step, fit(trend.n + step), trend.threshold)
            for step in range(horizon)
        ]
    return create_small_dataframe(
        daily.sparkSession,
        rows,
        "forecast_date date, predicted_views double, threshold double",
    )
