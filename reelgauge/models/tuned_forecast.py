"""Per-category forecast model selection by rolling-origin backtesting.

Each candidate combines a polynomial degree, a lookback window and optional weekday effects, which are fitted jointly
with the trend by least squares. Candidates are backtested from every observed day of the category, using only the data
available on that day. Cumulative sums give every fit in closed form, so all categories, candidates and origins are
evaluated in one pass over the daily totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.polynomials import (
    DEGREES,
    coefficients,
    fitted_value,
    moment_sums,
)
from reelgauge.operators.daily import daily_stats
from reelgauge.operators.ordering import top_per_group
from reelgauge.operators.trend import add_day_index, predict

# Lookback window lengths in observed days; None uses the full series.
HISTORIES = (14, 56, 182, None)

# With fewer days of history, a weekday candidate is fitted without weekday effects or a quadratic term.
MIN_DAYS_FOR_WEEKDAYS = 14

_WEEKDAYS = range(7)


def _with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def _build_forecast_origins(
    series: DataFrame, histories: Sequence[int | None], horizon: int
) -> DataFrame:
    """Build one forecast origin per day, with its training statistics and the ``outcomes`` to evaluate against.

    ``sums`` holds the cumulative moment sums through that day, overall and per weekday. ``starts`` holds the same sums
    just before the start of each lookback window.
    """
    day_window = Window.partitionBy("tname").orderBy("x")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = moment_sums("x", "view_count", cumulative_window) | {
        f"{name}{day}": F.expr(f"sum(IF(weekday = {day}, double({term}), 0))").over(
            cumulative_window
        )
        for day in _WEEKDAYS
        for name, term in {
            "n": "1",
            "x": "x",
            "xx": "double(x) * x",
            "y": "view_count",
        }.items()
    }
    starts = [
        F.struct(
            F.lit(history).cast("int").alias("history_days"),
            (F.lag("sums", history).over(day_window) if history else F.lit(None)).alias(
                "before"
            ),
        )
        for history in histories
    ]
    outcome = F.expr(
        "struct(view_count AS actual, weekday AS target_weekday, x AS target)"
    )
    outcomes = [
        F.lead(outcome, step).over(day_window) for step in range(1, horizon + 1)
    ]
    return (
        series.withColumn("weekday", F.weekday("pubdate_day"))
        .withColumn(
            "sums", F.struct(*[total.alias(name) for name, total in sums.items()])
        )
        .withColumns({"starts": F.array(*starts), "outcomes": F.array(*outcomes)})
    )


def _expand_history_windows(origins: DataFrame) -> DataFrame:
    """Explode origins to one row per lookback window, with that window's sums and x rebased to its start."""

    def window_sum(name: str) -> str:
        return f"(sums.{name} - coalesce(before.{name}, 0))"

    def rebase_sums(base_col: str, x_col: str, xx_col: str) -> dict[str, str]:
        start = "coalesce(before.n, 0)"
        return {
            base_col: window_sum(base_col),
            x_col: f"{window_sum(x_col)} - {start} * {window_sum(base_col)}",
            xx_col: f"{window_sum(xx_col)} - {start} * (2 * {window_sum(x_col)} - {start} * {window_sum(base_col)})",
        }

    sums = {"n": window_sum("n")} | rebase_sums("sum_y", "sum_xy", "sum_xxy")
    for day in _WEEKDAYS:
        sums |= {f"y{day}": window_sum(f"y{day}")} | rebase_sums(
            f"n{day}", f"x{day}", f"xx{day}"
        )
    return _with_sql_columns(origins.select("*", F.inline("starts")), **sums)


def _fit_candidates(history_windows: DataFrame) -> DataFrame:
    """Fit each row at every degree, with and without weekdays, adding the coefficients and ``weekday_effects``.

    With one intercept per weekday, the linear and quadratic coefficients follow from the cross products centred on each
    weekday's means (Frisch and Waugh, 1933). A weekday's effect is then its mean residual.
    """

    def centre_by_weekday(total: str, left: str, right: str) -> str:
        return " - ".join(
            [
                total,
                *[
                    f"{left}{day} * {right}{day} / greatest(n{day}, 1)"
                    for day in _WEEKDAYS
                ],
            ]
        )

    sum_x = "(n * (n - 1D) / 2)"
    sum_xx = "(n * (n - 1D) * (2 * n - 1) / 6)"
    centred_sums = {
        "c_x_x": centre_by_weekday(sum_xx, "x", "x"),
        "c_x_xx": centre_by_weekday(f"pow({sum_x}, 2)", "x", "xx"),
        "c_xx_xx": centre_by_weekday(f"{sum_xx} * (6 * {sum_x} - 1) / 5", "xx", "xx"),
        "c_x_y": centre_by_weekday("sum_xy", "x", "y"),
        "c_xx_y": centre_by_weekday("sum_xxy", "xx", "y"),
    }
    fits = (
        _with_sql_columns(history_windows, **centred_sums)
        .withColumn("degree", F.explode(F.lit(list(DEGREES))))
        .withColumn("uses_weekdays", F.explode(F.lit([False, True])))
        .withColumns(coefficients("IF(uses_weekdays, least(degree, 1), degree)"))
        .withColumn(
            "is_joint", F.col("uses_weekdays") & (F.col("n") >= MIN_DAYS_FOR_WEEKDAYS)
        )
    )

    determinant = "(c_x_x * c_xx_xx - c_x_xx * c_x_xx)"
    is_quadratic = f"degree = 2 AND {determinant} > 1e-9 * c_x_x * c_xx_xx"
    joint_coefficients = {
        "b2": f"IF({is_quadratic}, (c_x_x * c_xx_y - c_x_xx * c_x_y) / {determinant}, 0)",
        "b1": "IF(degree > 0, (c_x_y - b2 * c_x_xx) / c_x_x, 0)",
        "b0": f"(sum_y - b1 * {sum_x} - b2 * {sum_xx}) / n",
    }
    for name, sql in joint_coefficients.items():
        fits = fits.withColumn(name, F.expr(f"IF(is_joint, {sql}, {name})"))
    residuals = [
        f"(y{day} - b1 * x{day} - b2 * xx{day}) / n{day} - b0" for day in _WEEKDAYS
    ]
    effects = [f"IF(is_joint AND n{day} > 0, {residuals[day]}, 0)" for day in _WEEKDAYS]
    return _with_sql_columns(fits, weekday_effects=f"array({', '.join(effects)})")


def tune(
    videos: DataFrame,
    histories: Sequence[int | None] = HISTORIES,
    horizon: int = 3,
    tz: str = "UTC",
) -> DataFrame:
    """Select each category's candidate with the lowest ``mae`` over all origins, fitted as of its latest day.

    ``standard_mae`` is the error of the baseline model, a quadratic over the full series, on the same backtest. Ties
    are broken in favour of the simpler model.
    """
    origins = _build_forecast_origins(
        add_day_index(daily_stats(videos, tz, ["tname"]), ["tname"]), histories, horizon
    )
    predicted = fitted_value("n - 1 + target - x") + F.get(
        "weekday_effects", "target_weekday"
    )
    latest_fit_cols = {
        "n": "n",
        "last_day": "pubdate_day",
        "b0": "b0",
        "b1": "b1",
        "b2": "b2",
    }
    effects = ", ".join(
        f"max(IF(is_last, weekday_effects[{day}], NULL))" for day in _WEEKDAYS
    )
    candidates = (
        _fit_candidates(_expand_history_windows(origins))
        .select(
            "*", F.col("outcomes")[0].isNull().alias("is_last"), F.inline("outcomes")
        )
        .groupBy("tname", "degree", "history_days", "uses_weekdays")
        .agg(
            F.avg(F.abs(predicted - F.col("actual"))).alias("mae"),
            *[
                F.expr(f"max(IF(is_last, {column}, NULL)) AS {name}")
                for name, column in latest_fit_cols.items()
            ],
            F.expr(f"array({effects}) AS weekday_effects"),
        )
    )
    is_baseline = (
        (F.col("degree") == 2)
        & F.col("history_days").isNull()
        & ~F.col("uses_weekdays")
    )
    baseline_mae = F.max(F.when(is_baseline, F.col("mae"))).over(
        Window.partitionBy("tname")
    )
    sort_order = [
        F.round("mae", 3),
        F.col("degree"),
        F.col("uses_weekdays"),
        F.desc_nulls_first("history_days"),
    ]
    return top_per_group(
        candidates.withColumn("standard_mae", baseline_mae), ["tname"], sort_order, 1
    ).drop("place")


def forecast(models: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each category's daily views from the output of :func:`tune`, including hyperparameters and errors."""
    predicted_views = F.col("predicted_views") + F.get(
        "weekday_effects", F.weekday("forecast_date")
    )
    model_cols = ["degree", "history_days", "uses_weekdays", "mae", "standard_mae"]
    return predict(models, horizon).select(
        "tname", "forecast_date", predicted_views.alias("predicted_views"), *model_cols
    )
