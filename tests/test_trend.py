from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from numpy.polynomial import Polynomial

from reelgauge.operators import trend
from reelgauge.operators.daily import daily_stats
from tests.builders import (
    DAY,
    NEW_YEAR,
    daily,
    make_prepared_videos,
    collect_sorted_rows,
)

NOISY_VIEWS = [
    int(1e9 + 3e6 * x - 4e4 * x * x + noise)
    for x, noise in enumerate(np.random.default_rng(1).normal(0, 1e7, 40))
]


def predictions(forecast_df):
    return [
        views
        for _, views in collect_sorted_rows(
            forecast_df, "forecast_date", "predicted_views"
        )
    ]


@pytest.mark.parametrize(
    ("views", "forecast", "r2"),
    [
        ([], [], []),
        ([10], [10, 10, 10], [(None, None)]),
        ([10, 20], [40, 70, 110], [(1.0, "R²=1.00")]),
        ([5, 5, 5], [5, 5, 5], [(1.0, "R²=1.00")]),
        ([30, 20, 10], [0, -10, -20], [(1.0, "R²=1.00")]),
        (
            [7 + 3 * x + 2 * x * x for x in range(500)],
            [501_507, 503_512, 505_521],
            [(1.0, "R²=1.00")],
        ),
    ],
)
def test_short_and_quadratic_series_are_extrapolated_exactly(
    spark, views, forecast, r2
):
    assert predictions(trend.view_forecast(daily(spark, views))) == forecast
    assert (
        collect_sorted_rows(trend.trend_fit(daily(spark, views)), "r2", "r2_label")
        == r2
    )


def test_date_gaps_count_as_one_step_and_null_view_days_are_skipped(spark):
    daily_views = [(0, 400), (1, 200), (4, 600), (5, 1_000), (9, None)]
    videos = [
        {"pubdate": NEW_YEAR + day * DAY, "view_count": views}
        for day, views in daily_views
    ] + [{"view_count": 10**9}]
    daily_df = daily_stats(make_prepared_videos(spark, videos))
    assert collect_sorted_rows(trend.trend_fit(daily_df)) == [
        (4, date(2024, 1, 6), 370, -230, 150, pytest.approx(166 / 175), "R²=0.95")
    ]
    assert collect_sorted_rows(trend.view_forecast(daily_df)) == [
        (date(2024, 1, 7), 1_850, "0.2万"),
        (date(2024, 1, 8), 2_970, "0.3万"),
        (date(2024, 1, 9), 4_390, "0.4万"),
    ]


@pytest.mark.parametrize("degree", [0, 1, 2])
def test_forecast_matches_numpy_polynomial_fit(spark, degree):
    expected = Polynomial.fit(range(40), NOISY_VIEWS, degree)(np.arange(40, 45))
    forecast_df = trend.view_forecast(daily(spark, NOISY_VIEWS), degree, horizon=5)
    assert predictions(forecast_df) == pytest.approx(expected, rel=1e-12)


def test_rejects_degree_above_two(spark):
    with pytest.raises(ValueError, match="degree"):
        trend.trend_fit(daily(spark, NOISY_VIEWS), degree=3)


def test_standard_errors_match_ols_matrix_formula(spark):
    design = np.vander(np.arange(40.0), 3)
    forecast_design = np.vander(np.arange(40.0, 43), 3)
    residual_variance = (
        np.linalg.lstsq(design, np.array(NOISY_VIEWS, dtype=float))[1][0] / 37
    )
    leverage = np.diag(
        forecast_design @ np.linalg.inv(design.T @ design) @ forecast_design.T
    )
    bands_df = trend.forecast_error_bands(daily(spark, NOISY_VIEWS))
    std_errors = [
        error
        for *_, error in collect_sorted_rows(
            bands_df, "measure", "forecast_date", "std_error"
        )
    ]
    assert std_errors == pytest.approx(
        [0, 0, 0, *np.sqrt(residual_variance * (1 + leverage))], rel=1e-9
    )


def test_backtest_matches_rolling_origin_refit(spark):
    def predict(model, train_size, step):
        if model == "last":
            return NOISY_VIEWS[train_size - 1]
        return Polynomial.fit(
            range(train_size),
            NOISY_VIEWS[:train_size],
            2 if model == "quadratic" else 1,
        )(train_size + step - 1)

    result = collect_sorted_rows(trend.forecast_backtest(daily(spark, NOISY_VIEWS)))
    assert len(result) == 9
    for model, step, *metrics in result:
        errors = np.array(
            [
                predict(model, m, step) - NOISY_VIEWS[m + step - 1]
                for m in range(3, 41 - step)
            ],
            dtype=float,
        )
        assert metrics == pytest.approx(
            [
                len(errors),
                np.abs(errors).mean(),
                np.sqrt((errors**2).mean()),
                errors.mean(),
            ]
        )
