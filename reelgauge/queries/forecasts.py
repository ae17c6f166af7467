"""Trend and forecast queries on views aggregated by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgauge.models import robust, tuned_forecast
from reelgauge.operators import trend
from reelgauge.queries.inputs import daily_totals, prepared_videos
from reelgauge.sources import files
from reelgauge.workspace import scratch_folder


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals that have a date and views, with a zero-based day index."""
    return trend.add_day_index(daily_totals(spark, data_dir))


def forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three calendar days after the end of the series, with their day indexes."""
    return trend.expand_forecast_days(
        trend.fit_trend_models(daily_totals(spark, data_dir))
    ).select("forecast_date", "x")


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quadratic features for the indexed series and the three forecast days."""
    return trend.trend_features(daily_totals(spark, data_dir))


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and R-squared of the quadratic trend."""
    return trend.trend_fit(daily_totals(spark, data_dir))


def trend_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of variance in daily views explained by the quadratic trend."""
    return trend.trend_r2(daily_totals(spark, data_dir))


def trend_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's actual views and the fitted value from the quadratic trend."""
    return trend.trend_fitted(daily_totals(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine actual, fitted and forecast views into one table for the trend chart."""
    return trend.trend_series(daily_totals(spark, data_dir))


def trend_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the trend, flag outliers and include the day's most viewed video."""
    return trend.trend_outlier_days(prepared_videos(spark, data_dir))


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views for the next three days using the quadratic trend."""
    return trend.view_forecast(daily_totals(spark, data_dir))


def robust_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views for the next three days using a trend that is robust to outliers such as viral days."""
    return robust.robust_view_forecast(daily_totals(spark, data_dir))


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views, likes and uploads for the next three days, with standard errors."""
    return trend.forecast_error_bands(daily_totals(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of quadratic, linear and last-value forecasts in a rolling-origin backtest."""
    return trend.forecast_backtest(daily_totals(spark, data_dir))


def category_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views for the next three days using a separate quadratic trend per category."""
    return trend.category_view_forecast(prepared_videos(spark, data_dir))


def creator_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views for each creator's next publishing day using a separate quadratic trend per creator."""
    return trend.creator_view_forecast(prepared_videos(spark, data_dir))


def tuned_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save each category's best model on historical data, then forecast views for the next three days."""
    models_df = tuned_forecast.tune(prepared_videos(spark, data_dir))
    return tuned_forecast.forecast(
        files.save(models_df, scratch_folder(spark, "tuned-forecast"), "models")
    )
