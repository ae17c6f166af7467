"""Polynomial trend fitting and forecasting for daily views.

An argument named ``daily`` is the output of :func:`reelgauge.operators.daily.daily_stats`. Days with a non-null value
are indexed ``x = 0, 1, ...`` in date order, so a gap counts as one step, while forecast dates advance by calendar day.
Predictions are not clamped at zero. With ``by``, each group is a separate series. A series has one row per day, so
every window partition here is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.labels import format_label
from reelgauge.functions.polynomials import (
    coefficients,
    fitted_value,
    moment_sums,
    quadratic_leverage,
)
from reelgauge.functions.times import future_dates, publish_day
from reelgauge.operators.daily import daily_stats

DAILY_MEASURES = ("view_count", "like_count", "video_count")


def add_day_index(
    daily: DataFrame, by: Sequence[str] = (), measure: str = "view_count"
) -> DataFrame:
    """Drop rows with a null date or null ``measure``, then add the zero-based day index ``x``."""
    index = F.row_number().over(Window.partitionBy(*by).orderBy("pubdate_day")) - 1
    return daily.filter(
        F.col("pubdate_day").isNotNull() & F.col(measure).isNotNull()
    ).withColumn("x", index)


def add_polynomial_features(
    df: DataFrame, column: str = "x", degree: int = 2
) -> DataFrame:
    """Add powers 0 to ``degree`` of ``column``, named with the exponent as a suffix (``x0``, ``x1``, ...)."""
    return df.withColumns(
        {f"{column}{power}": F.pow(column, float(power)) for power in range(degree + 1)}
    )


def expand_forecast_days(models: DataFrame, horizon: int = 3) -> DataFrame:
    """Explode each row by forecast day, deriving ``forecast_date`` from ``last_day`` and the index ``x`` from ``n``."""
    forecast_days = F.posexplode(future_dates(F.col("last_day"), horizon)).alias(
        "_step", "forecast_date"
    )
    return (
        models.select("*", forecast_days)
        .withColumn("x", (F.col("n") + F.col("_step")).cast("int"))
        .drop("_step")
    )


def trend_features(daily: DataFrame, degree: int = 2, horizon: int = 3) -> DataFrame:
    """Return the indexed series with polynomial features, extended by forecast days with a null ``view_count``."""
    is_last = F.lead("x").over(Window.orderBy("pubdate_day")).isNull()
    step = F.col("step")
    extended = (
        add_day_index(daily)
        .withColumn("days_ahead", F.when(is_last, horizon).otherwise(0))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "days_ahead")))
        .select(
            F.date_add("pubdate_day", step).alias("pubdate_day"),
            F.when(step == 0, F.col("view_count")).alias("view_count"),
            (F.col("x") + step).alias("x"),
        )
    )
    return add_polynomial_features(extended, "x", degree)


def fit_trend_models(
    daily: DataFrame, degree: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Fit one model per non-empty series: ``n``, ``last_day``, ``mean_views`` and coefficients ``b0``, ``b1``, ``b2``."""
    sums = [total.alias(name) for name, total in moment_sums("x", "view_count").items()]
    return (
        add_day_index(daily, by)
        .groupBy(*by)
        .agg(
            *sums,
            F.max("pubdate_day").alias("last_day"),
            F.avg("view_count").alias("mean_views"),
        )
        .filter(F.col("n") > 0)
        .withColumns(coefficients(degree))
        .select(*by, "n", "last_day", "mean_views", "b0", "b1", "b2")
    )


def with_trend(
    daily: DataFrame, degree: int, by: Sequence[str] = (), measure: str = "view_count"
) -> DataFrame:
    """Add the model columns, the ``fitted`` value and the ``residual`` to each day of the series."""
    series_window = Window.partitionBy(*by)
    sums = moment_sums("x", measure, series_window)
    return (
        add_day_index(daily, by, measure)
        .withColumns({**sums, "last_day": F.max("pubdate_day").over(series_window)})
        .withColumns(coefficients(degree))
        .withColumn("fitted", fitted_value("x"))
        .withColumn("residual", F.col(measure) - F.col("fitted"))
    )


def _models_with_sums_of_squares(
    daily: DataFrame, degree: int, by: Sequence[str] = (), measure: str = "view_count"
) -> DataFrame:
    """Return one model per series with its residual and total sums of squares."""
    return (
        with_trend(daily, degree, by, measure)
        .groupBy(*by, "n", "last_day", "b0", "b1", "b2")
        .agg(
            F.sum(F.col("residual") ** 2).alias("residual_squares"),
            (F.var_pop(measure) * F.col("n")).alias("total_squares"),
        )
    )


def trend_fit(daily: DataFrame, degree: int = 2) -> DataFrame:
    """Return the least-squares trend with its in-sample ``r2``: null for a single day, 1 for a constant series."""
    unexplained_ratio = F.coalesce(
        F.try_divide("residual_squares", "total_squares"), F.lit(0.0)
    )
    return (
        _models_with_sums_of_squares(daily, degree)
        .select(
            "n",
            "last_day",
            "b0",
            "b1",
            "b2",
            F.when(F.col("n") > 1, 1 - unexplained_ratio).alias("r2"),
        )
        .withColumn("r2_label", format_label(F.col("r2"), "r2"))
    )


def trend_r2(daily: DataFrame, degree: int = 2) -> DataFrame:
    """Return R-squared, the fraction of the variance in daily views explained by the trend."""
    return trend_fit(daily, degree).select("r2")


def trend_fitted(daily: DataFrame, degree: int = 2) -> DataFrame:
    """Return the actual ``view_count`` and the trend's ``fitted_views`` for each observed day."""
    return with_trend(daily, degree).select(
        "pubdate_day", "view_count", F.col("fitted").alias("fitted_views")
    )


def predict(models: DataFrame, horizon: int = 3) -> DataFrame:
    """Expand each model from :func:`fit_trend_models` into rows with ``forecast_date`` and ``predicted_views``."""
    return expand_forecast_days(models, horizon).withColumn(
        "predicted_views", fitted_value("x")
    )


def view_forecast(daily: DataFrame, degree: int = 2, horizon: int = 3) -> DataFrame:
    """Forecast views for the ``horizon`` days after the series ends, with labels in tens of thousands."""
    label = format_label(F.col("predicted_views"), "wan").alias("predicted_label")
    return predict(fit_trend_models(daily, degree), horizon).select(
        "forecast_date", "predicted_views", label
    )


def trend_series(daily: DataFrame, degree: int = 2, horizon: int = 3) -> DataFrame:
    """Return trend chart data in long format: ``day``, ``series`` ('actual', 'fitted' or 'forecast') and ``value``."""
    day = F.col("pubdate_day")
    point_specs = [
        (day, "actual", F.col("view_count").cast("double")),
        (day, "fitted", F.col("fitted")),
    ]
    point_specs += [
        (F.date_add(day, step), "forecast", fitted_value(f"x + {step}"))
        for step in range(1, horizon + 1)
    ]
    points = [
        F.struct(date.alias("day"), F.lit(name).alias("series"), value.alias("value"))
        for date, name, value in point_specs
    ]
    day_points = F.when(day == F.col("last_day"), F.array(*points)).otherwise(
        F.array(*points[:2])
    )
    return with_trend(daily, degree).select(F.inline(day_points))


def category_view_forecast(
    videos: DataFrame, degree: int = 2, horizon: int = 3, tz: str = "UTC"
) -> DataFrame:
    """Forecast views per category, starting after each category's last observed day."""
    models = fit_trend_models(daily_stats(videos, tz, ["tname"]), degree, ["tname"])
    return predict(models, horizon).select(
        "tname", "forecast_date", "predicted_views", "n"
    )


def creator_view_forecast(
    videos: DataFrame, degree: int = 2, tz: str = "UTC"
) -> DataFrame:
    """Return each creator's mean views per publishing day and the predicted views for their next publishing day."""
    models = fit_trend_models(
        daily_stats(videos, tz, ["owner_name"]), degree, ["owner_name"]
    )
    return models.select(
        "owner_name",
        "n",
        "last_day",
        "mean_views",
        fitted_value("n").alias("predicted_views"),
    )


def forecast_error_bands(daily: DataFrame, horizon: int = 3) -> DataFrame:
    """Return quadratic forecasts of views, likes and uploads with the standard error of prediction.

    The error includes both residual variance and parameter uncertainty. Measures with fewer than four days are omitted.
    """
    measures = daily.unpivot("pubdate_day", list(DAILY_MEASURES), "measure", "value")
    models = _models_with_sums_of_squares(measures, 2, ["measure"], "value").filter(
        F.col("n") > 3
    )
    residual_variance = F.col("residual_squares") / (F.col("n") - 3)
    std_error = F.sqrt(residual_variance * (1 + quadratic_leverage("x")))
    return expand_forecast_days(models, horizon).select(
        "measure",
        "forecast_date",
        fitted_value("x").alias("predicted"),
        std_error.alias("std_error"),
    )


def forecast_backtest(
    daily: DataFrame, horizon: int = 3, min_history: int = 3
) -> DataFrame:
    """Backtest the quadratic forecast on an expanding window against linear and last-value baselines.

    Cumulative sums fit every prefix of the series in a single pass. Errors are predicted minus actual.
    """
    date_window = Window.orderBy("pubdate_day")
    expanding_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    future_actuals = F.array(
        *[
            F.lead("view_count", step).over(date_window)
            for step in range(1, horizon + 1)
        ]
    )
    model = F.col("model")
    step = F.col("step")
    error = F.col("error")
    predicted = F.when(model == "last", F.col("view_count")).otherwise(
        fitted_value("x + step")
    )
    return (
        add_day_index(daily)
        .withColumns(
            {
                **moment_sums("x", "view_count", expanding_window),
                "outcomes": future_actuals,
            }
        )
        .filter(F.col("n") >= min_history)
        .withColumn("model", F.explode(F.lit(["quadratic", "linear", "last"])))
        .withColumns(coefficients("IF(model = 'quadratic', 2, 1)"))
        .select("*", F.posexplode("outcomes").alias("step", "actual"))
        .filter(F.col("actual").isNotNull())
        .withColumn("step", step + 1)
        .withColumn("error", predicted - F.col("actual"))
        .groupBy("model", "step")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )


def trend_outlier_days(
    videos: DataFrame, max_deviations: float = 3.0, tz: str = "UTC"
) -> DataFrame:
    """Flag days that deviate from the trend and include each day's most viewed video, which usually explains a spike.

    A day is an outlier if its absolute residual exceeds both one view and ``max_deviations`` times the RMSE.
    """
    most_viewed = F.max(F.struct("view_count", F.bitwise_not("aid"), "aid"))
    daily = (
        videos.filter(F.col("view_count").isNotNull())
        .groupBy(publish_day(F.col("pubdate"), tz).alias("pubdate_day"))
        .agg(F.sum("view_count").alias("view_count"), most_viewed.alias("top"))
    )
    rmse = F.sqrt(F.avg(F.col("residual") ** 2).over(Window.partitionBy()))
    return with_trend(daily, 2).select(
        "pubdate_day",
        "view_count",
        F.col("fitted").alias("fitted_views"),
        (F.abs("residual") > F.greatest(F.lit(1.0), max_deviations * rmse)).alias(
            "is_outlier"
        ),
        F.col("top.aid").alias("top_aid"),
        F.col("top.view_count").alias("top_views"),
    )
