"""Tests comparing approximate results and samples with exact values computed in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelgauge.operators import sketches
from reelgauge.operators.categories import category_month_rollup
from reelgauge.operators.interactions import scatter_sample, view_interaction_pairs
from reelgauge.queries.inputs import prepared_videos
from tests.builders import make_prepared_videos, collect_sorted_rows


@pytest.fixture(params=["large sample", "awkward"])
def videos(spark, data_root, awkward_dir, request):
    return prepared_videos(
        spark, awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")
    )


def as_pandas(df):
    return df.fillna({"tname": "(null)"}).toArrow().to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_error(videos):
    values = (
        as_pandas(videos.select("tname", "view_count", "duration"))
        .melt("tname", var_name="measure")
        .dropna()
    )
    estimates = as_pandas(
        sketches.approx_category_quantiles(videos.repartition(5))
    ).groupby(["tname", "measure"])
    exact = values.groupby(["tname", "measure"])["value"]
    assert set(estimates.groups) == set(exact.groups)
    for key, group in estimates:
        sorted_values = np.sort(exact.get_group(key))
        assert list(group.pct) == [25, 50, 75, 90, 99]
        assert group.estimate.is_monotonic_increasing
        for row in group.itertuples():
            ranks = np.flatnonzero(sorted_values == row.estimate) + 1
            assert row.value_count == len(sorted_values)
            assert (
                np.abs(ranks - row.pct * len(sorted_values) / 100).min()
                <= 0.001 * len(sorted_values) + 1
            )


def test_approx_distinct_creators_is_within_tolerance_at_every_grain(videos):
    keys = ("grain", "tname", "pub_month", "video_count")
    exact = collect_sorted_rows(
        category_month_rollup(videos.where("owner_name IS NOT NULL")),
        *keys,
        "creator_count",
    )
    estimated = collect_sorted_rows(
        sketches.approx_distinct_creators(sketches.creator_sketches(videos))
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03
    )


def test_heavy_hitters_are_found_regardless_of_row_order(spark):
    names = (
        [f"rare {n}" for n in range(19_801)]
        + [""] * 100
        + ["just short"] * 99
        + [None] * 5_000
    )
    for ordered_names in (names, names[::-1]):
        videos = make_prepared_videos(
            spark, [{"owner_name": name} for name in ordered_names]
        )
        assert collect_sorted_rows(sketches.approx_heavy_creators(videos)) == [
            ("", 100, 20_000)
        ]


def assert_density_is_close(videos):
    values = np.log10(
        videos.where("view_count > 0")
        .select("view_count")
        .toArrow()
        .column(0)
        .to_numpy()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    exact = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    _, positions, densities = zip(
        *collect_sorted_rows(sketches.approx_view_density(videos)), strict=True
    )
    np.testing.assert_allclose(positions, grid, rtol=1e-12)
    np.testing.assert_allclose(densities, exact, atol=0.002 * exact.max())


def test_approx_view_density_is_close_to_exact_kde(videos):
    assert_density_is_close(videos)


@pytest.mark.parametrize(
    "views",
    [[10**9 + n % 7 for n in range(500)], [1, 10**18, *range(10**6, 10**6 + 9_000)]],
)
def test_approx_view_density_handles_narrow_and_wide_ranges(spark, views):
    assert_density_is_close(
        make_prepared_videos(spark, [{"view_count": count} for count in views])
    )


def test_scatter_sample_is_full_sized_representative_and_independent_of_row_order(
    videos,
):
    sample = scatter_sample(videos)
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        scatter_sample(videos.repartition(7))
    )

    sample_groups = as_pandas(sample).groupby(["metric", "tname"])
    population_groups = as_pandas(view_interaction_pairs(videos)).groupby(
        ["metric", "tname"]
    )
    assert set(sample_groups.groups) == set(population_groups.groups)
    for key, group in population_groups:
        sampled = sample_groups.get_group(key)
        assert sampled.aid.nunique() == len(sampled) == min(len(group), 200)
        assert sampled.weight.sum() == pytest.approx(len(group))
        for column in ("aid", "view_count"):
            ecdfs = [
                np.searchsorted(np.sort(rows[column]), group[column], "right")
                / len(rows)
                for rows in (sampled, group)
            ]
            assert pd.Series(ecdfs[0] - ecdfs[1]).abs().max() <= 0.2
