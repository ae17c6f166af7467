"""Tests comparing iteratively fitted models with dense NumPy reference implementations."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.polynomial import Polynomial

from reelgauge.models import huber, robust, tuned_forecast
from reelgauge.models.effects import creator_category_effects
from reelgauge.models.mixture import duration_mixture
from reelgauge.operators.interactions import view_interaction_pairs
from reelgauge.queries.inputs import prepared_videos
from tests.builders import (
    DAY,
    NEW_YEAR,
    daily,
    make_prepared_videos,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def videos(spark, request):
    return prepared_videos(spark, request.getfixturevalue(request.param))


def huber_loss(residuals, threshold):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).sum()


def reweighted_fit(x, y, degree, threshold):
    fit = Polynomial.fit(x, y, degree)
    for _ in range(400):
        fit = Polynomial.fit(
            x,
            y,
            degree,
            w=np.sqrt(threshold / np.maximum(np.abs(y - fit(x)), threshold)),
        )
    return fit


def test_robust_fit_minimises_huber_loss(videos):
    pairs = view_interaction_pairs(videos).toArrow().to_pandas().groupby("metric")
    result = collect_sorted_rows(robust.robust_interaction_fit(videos))
    assert len(result) == 4
    for metric, *fit_stats in result:
        x, y = pairs.get_group(metric)[["log_views", "log_metric"]].to_numpy().T
        line = reweighted_fit(x, y, 1, 0.3)
        assert fit_stats == pytest.approx(
            [len(x), line.deriv()(0), line(0), huber_loss(y - line(x), 0.3) / len(x)],
            rel=1e-8,
        )


def test_robust_fit_skips_metric_with_constant_views(spark):
    rows = [
        {"view_count": 10, "like_count": 1, "reply_count": 5},
        {"view_count": 1_000, "like_count": 10},
    ]
    [(metric, *fit_stats)] = collect_sorted_rows(
        robust.robust_interaction_fit(make_prepared_videos(spark, rows))
    )
    assert (metric, fit_stats) == ("like", pytest.approx([2, 0.5, -0.5, 0]))


def test_robust_forecast_is_insensitive_to_single_outlier(spark):
    x = np.arange(60)
    y = (
        1e6 + 1e3 * x + 50 * x * x + np.random.default_rng(2).normal(0, 1e3, 60)
    ).round()
    y[57] += 1e6
    ols_fit = Polynomial.fit(x, y, 2)
    threshold = np.median(np.abs(y - ols_fit(x)))
    _, predicted, thresholds = zip(
        *collect_sorted_rows(
            robust.robust_view_forecast(daily(spark, y.astype(int).tolist()))
        ),
        strict=True,
    )
    assert thresholds == pytest.approx([threshold] * 3)
    assert predicted == pytest.approx(
        reweighted_fit(x, y, 2, threshold)(np.arange(60, 63)), rel=1e-9
    )
    assert abs(predicted[0] - 1.24e6) < abs(ols_fit(60) - 1.24e6) / 10


def test_robust_forecast_requires_four_days_and_floors_threshold_at_one(spark):
    assert robust.robust_view_forecast(daily(spark, [0, 1, 4])).isEmpty()
    result = collect_sorted_rows(
        robust.robust_view_forecast(daily(spark, [0, 1, 4, 9])),
        "predicted_views",
        "threshold",
    )
    assert result == [pytest.approx((views, 1)) for views in (16, 25, 36)]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.one_of(st.integers(-5, 5), st.integers(-(10**12), 10**12)),
        min_size=4,
        max_size=30,
    )
)
def test_huber_solver_converges_on_any_series(values):
    y = np.array(values, dtype=float)
    t = np.linspace(-1, 1, len(values))
    powers = t[:, None] ** np.arange(5)
    initial_coeffs = np.linalg.lstsq(powers[:, :3], y)[0]
    threshold = max(np.median(np.abs(y - powers[:, :3] @ initial_coeffs)), 1)

    def evaluate(trial_coeffs):
        residuals = y - powers[:, :3] @ trial_coeffs[0]
        is_inlier = np.abs(residuals) <= threshold
        outlier_weights = (
            ~is_inlier * threshold / np.maximum(np.abs(residuals), threshold)
        )
        neg_gradient = residuals.clip(-threshold, threshold) @ powers[:, :3]
        return [
            huber.LossEvaluation(
                len(y),
                huber_loss(residuals, threshold),
                neg_gradient,
                is_inlier @ powers,
                outlier_weights @ powers,
            )
        ]

    [result] = huber.minimise(evaluate, [initial_coeffs], threshold)
    assert np.abs(result.best.pull).max() <= len(y) * (
        1e-9 * threshold + 1e-13 * np.abs(y).max()
    )


def test_effects_match_ridge_regression_solution(videos):
    viewed_df = videos.where("view_count > 0").select(
        "owner_name", "tname", "view_count"
    )
    viewed_pdf = viewed_df.fillna("(null)").toArrow().to_pandas()
    design = pd.get_dummies(
        viewed_pdf[["owner_name", "tname"]], prefix=["creator", "category"], dtype=float
    )
    x = design.to_numpy()
    y = np.log10(viewed_pdf.view_count.to_numpy())
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    actual = creator_category_effects(videos).fillna("(null)").collect()
    assert {
        f"{row.kind}_{row.name}": row.video_count for row in actual
    } == design.sum().to_dict()
    expected = dict(zip(design.columns, 10**effects, strict=True))
    assert {
        f"{row.kind}_{row.name}": row.view_factor for row in actual
    } == pytest.approx(expected, rel=1e-8)


def test_effects_are_unchanged_when_categories_exceed_in_memory_limit(
    spark, monkeypatch
):
    rows = [
        {
            "owner_name": [None, "a", "b"][n % 3],
            "tname": [None, "x"][n % 2],
            "view_count": n,
        }
        for n in range(1, 90)
    ]
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(
            creator_category_effects(make_prepared_videos(spark, rows))
        )
    ]
    monkeypatch.setattr("reelgauge.models.effects.CATEGORIES_IN_MEMORY", 1)
    assert (
        collect_sorted_rows(creator_category_effects(make_prepared_videos(spark, rows)))
        == expected
    )


def dense_mixture(seconds, iterations):
    values = np.log10(np.array(seconds) / 60)[:, None]
    weights = np.full(3, 1 / 3)
    means = np.array([0, 0.75, 1.5])
    stddevs = np.full(3, 0.3)
    for _ in range(iterations):
        densities = weights * np.exp(-(((values - means) / stddevs) ** 2) / 2) / stddevs
        posteriors = densities / densities.sum(axis=1, keepdims=True)
        weights = posteriors.mean(axis=0)
        means = (posteriors * values).sum(axis=0) / posteriors.sum(axis=0)
        stddevs = np.sqrt(
            (posteriors * (values - means) ** 2).sum(axis=0) / posteriors.sum(axis=0)
        ).clip(0.05)
    return np.column_stack([[1, 2, 3], weights, 10**means, stddevs])


def test_mixture_matches_dense_em_reference(videos):
    seconds = [
        value
        for (value,) in collect_sorted_rows(videos.where("duration > 0"), "duration")
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(duration_mixture(videos)),
        dense_mixture(seconds, 30),
        rtol=1e-9,
    )


@pytest.mark.parametrize("seconds", [[300] * 4, [1, 60, 61, 400, 2**31 - 1]])
def test_mixture_handles_constant_and_extreme_durations(either_spark, seconds):
    videos = make_prepared_videos(
        either_spark, [{"duration": value} for value in [*seconds, 0, -1, None]]
    )
    np.testing.assert_allclose(
        collect_sorted_rows(duration_mixture(videos, iterations=3)),
        dense_mixture(seconds, 3),
        rtol=1e-9,
    )


def test_tuning_recovers_generating_model_for_each_series(spark):
    series_fns = {
        "flat": lambda x: 500,
        "curved": lambda x: 100 + x * x,
        "turned": lambda x: 9_000 + 40 * abs(x - 150),
        "weekends": lambda x: 1_000 + 700 * (x % 7 >= 5),
        "rising weekends": lambda x: 100_000 + 1_000 * x + 20_000 * (x % 7 >= 5),
    }
    rows = [
        {"tname": name, "pubdate": NEW_YEAR + x * DAY, "view_count": series_fn(x)}
        for name, series_fn in series_fns.items()
        for x in range(305)
    ]
    models = tuned_forecast.tune(
        make_prepared_videos(
            spark, [*rows, {"tname": None, "pubdate": NEW_YEAR, "view_count": 3}]
        )
    )
    result = collect_sorted_rows(tuned_forecast.forecast(models))
    assert {row[0]: row[3:6] for row in result} == {
        "flat": (0, None, False),
        "curved": (2, None, False),
        "turned": (2, 14, False),
        "weekends": (0, None, True),
        "rising weekends": (1, None, True),
        None: (0, None, False),
    }
    for name, series_fn in {**series_fns, None: lambda x: 3}.items():
        assert [row[2] for row in result if row[0] == name] == pytest.approx(
            [series_fn(x) for x in (305, 306, 307)]
        )


def test_tuning_matches_brute_force_rolling_origin_backtest(spark):
    rng = np.random.default_rng(5)
    days = np.sort(rng.choice(150, 120, replace=False))
    y = (
        50_000 + 3 * days**2 + 9_000 * (days % 7 == 2) + rng.normal(0, 500, 120)
    ).round()

    def predict(origin, degree, lookback, uses_weekdays, target_days):
        train_idx = np.arange(origin + 1)[-(lookback or 0) :]
        x = np.arange(len(train_idx) + len(target_days))
        weekdays = np.append(days[train_idx], target_days) % 7
        if degree == 2 and len(train_idx) == 2 and not uses_weekdays:
            return y[0] + (y[1] - y[0]) / 2 * (x + x * x)[2:]
        fit_weekdays = uses_weekdays and len(train_idx) >= 14
        powers = x[:, None] ** np.arange(
            min(degree, len(train_idx) - 1, 2 - (uses_weekdays and not fit_weekdays))
            + 1
        )
        weekday_dummies = (
            weekdays[:, None] == np.unique(weekdays[: len(train_idx)])
        ) * float(fit_weekdays)
        weekday_dummies[~weekday_dummies.any(axis=1)] = weekday_dummies[
            : len(train_idx)
        ].mean(axis=0)
        design = np.hstack([powers, weekday_dummies])
        return (
            design[len(train_idx) :]
            @ np.linalg.lstsq(design[: len(train_idx)], y[train_idx])[0]
        )

    def mae(candidate):
        folds = [
            (origin, slice(origin + 1, origin + 4)) for origin in range(len(y) - 1)
        ]
        return np.abs(
            np.concatenate(
                [
                    predict(origin, *candidate, days[horizon]) - y[horizon]
                    for origin, horizon in folds
                ]
            )
        ).mean()

    best_params = min(
        itertools.product((0, 1, 2), (None, 56, 14), (False, True)), key=mae
    )
    rows = [
        {"pubdate": NEW_YEAR + int(days[x]) * DAY, "view_count": int(y[x])}
        for x in range(120)
    ]
    result = collect_sorted_rows(
        tuned_forecast.forecast(tuned_forecast.tune(make_prepared_videos(spark, rows)))
    )
    assert result[0][3:] == (
        *best_params,
        pytest.approx(mae(best_params)),
        pytest.approx(mae((2, None, False))),
    )
    assert [row[2] for row in result] == pytest.approx(
        predict(119, *best_params, days[-1] + np.arange(1, 4))
    )
