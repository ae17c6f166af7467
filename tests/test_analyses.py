"""Tests for the report analyses, using a dataset small enough to verify by hand."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from reelgauge.operators import categories, creators, daily, durations, interactions
from reelgauge.operators.prepare import sql_query
from tests.builders import DAY, NEW_YEAR, make_prepared_videos, collect_sorted_rows

COLUMNS = (
    "tname",
    "owner_mid",
    "owner_name",
    "pubdate",
    "duration",
    "view_count",
    "like_count",
    "reply_count",
)
VIDEOS = [
    dict(zip(COLUMNS, row, strict=True))
    for row in [
        ("games", 10, "ann", NEW_YEAR, 60, 100, 10, 1),
        ("games", 10, "ann", NEW_YEAR + 16 * 3_600, 120, 300, 0, 2),
        ("Games", 11, "ann", NEW_YEAR + DAY, 660, 200, 20, 0),
        ("音乐", 12, "bo", NEW_YEAR + 4 * DAY, 1_260, 600, 30, 3),
        (None, 13, None, NEW_YEAR + 5 * DAY, None, 0, 5, 5),
        ("food", 14, "cy", None, 60, None, None, None),
        ("音乐", 15, "di", NEW_YEAR + 5 * DAY, 90, 1_000, 7, -1),
    ]
]


@pytest.fixture
def videos(spark):
    return make_prepared_videos(spark, VIDEOS)


def test_categories_sort_by_count_descending_with_nulls_last(either_spark):
    result = categories.categories_by_count(
        make_prepared_videos(either_spark, VIDEOS)
    ).drop("share_pct")
    assert [tuple(row) for row in result.collect()] == [
        ("games", 2, "28.6%", 1),
        ("音乐", 2, "28.6%", 2),
        ("Games", 1, "14.3%", 3),
        ("food", 1, "14.3%", 4),
        (None, 1, "14.3%", 5),
    ]


def test_null_average_views_sort_after_zero(either_spark):
    result = categories.categories_by_avg_views(
        make_prepared_videos(either_spark, VIDEOS)
    )
    expected = [
        ("音乐", 800, 1),
        ("Games", 200, 2),
        ("games", 200, 3),
        (None, 0, 4),
        ("food", None, 5),
    ]
    assert [tuple(row) for row in result.collect()] == expected


def test_top_creators_groups_by_name_and_breaks_ties_by_name(videos):
    expected = [
        (1, "di", 1_000, 1),
        (2, "ann", 600, 3),
        (3, "bo", 600, 1),
        (4, None, 0, 1),
        (5, "cy", None, 1),
    ]
    assert collect_sorted_rows(creators.top_creators(videos)) == expected
    assert collect_sorted_rows(creators.top_creators(videos, k=2)) == expected[:2]


def test_non_positive_counts_are_filtered_per_metric(videos):
    pairs = collect_sorted_rows(
        interactions.view_interaction_pairs(videos), "metric", "aid"
    )
    assert pairs == [("like", aid) for aid in (1, 3, 4, 7)] + [
        ("reply", aid) for aid in (1, 2, 4)
    ]
    with pytest.raises(ValueError, match="unknown metric"):
        interactions.view_metric_pairs(videos, "view")


@pytest.mark.parametrize(
    ("tz", "first_two"),
    [
        ("UTC", [(400, 10, 2), (200, 20, 1)]),
        ("Asia/Shanghai", [(100, 10, 1), (500, 20, 2)]),
    ],
)
def test_daily_series_respects_time_zone(videos, tz, first_two):
    days = [
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 1, 5),
        date(2024, 1, 6),
        None,
    ]
    totals = [*first_two, (600, 30, 1), (1_000, 12, 2), (None, None, 1)]
    expected = [
        (day, *total, position)
        for position, (day, total) in enumerate(zip(days, totals, strict=True), start=1)
    ]
    assert [tuple(row) for row in daily.daily_series(videos, tz).collect()] == expected


def test_duration_on_bin_edge_falls_in_upper_bin(videos):
    bin_counts = {0: 3, 1: 1, 10: 1, 19: 1}
    assert collect_sorted_rows(durations.duration_histogram(videos)) == [
        (n, n + 1, n + 2, bin_counts.get(n, 0)) for n in range(20)
    ]


def test_constant_durations_give_widened_histogram_and_empty_kde(spark):
    videos = make_prepared_videos(spark, [{"duration": 300}] * 3)
    bins = collect_sorted_rows(durations.duration_histogram(videos))
    assert (bins[0][1], bins[-1][2]) == (4.5, 5.5)
    assert [count for *_, count in bins] == [0] * 10 + [3] + [0] * 9
    assert durations.duration_kde(videos).isEmpty()


def test_kde_matches_direct_sum_in_low_density_regions(spark):
    seconds = np.array([60] * 4_000 + list(range(30, 400)) + [50_000])
    minutes = seconds / 60
    bandwidth = minutes.std(ddof=1) * len(minutes) ** -0.2
    grid = np.linspace(minutes.min(), minutes.max(), 200)
    expected = (
        np.exp(-(((grid[:, None] - minutes) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    kde_df = durations.duration_kde(
        make_prepared_videos(spark, [{"duration": int(value)} for value in seconds])
    )
    assert (expected < 1e-100).any()
    actual = [density for _, density in collect_sorted_rows(kde_df, "point", "density")]
    np.testing.assert_allclose(
        actual, np.where(expected < 1e-100, 0, expected), rtol=1e-9
    )


def test_gini_matches_pairwise_definition(either_spark):
    rng = random.Random(2)
    totals = [rng.choice([5, 5, rng.randrange(1, 10**6)]) for _ in range(80)]
    videos = make_prepared_videos(
        either_spark,
        [{"owner_name": str(n), "view_count": total} for n, total in enumerate(totals)],
    )
    abs_diff_sum = sum(abs(a - b) for a in totals for b in totals) / 2
    overall = creators.creator_concentration(videos).filter("scope = 'all'").first()
    assert overall.gini == pytest.approx(
        abs_diff_sum / (len(totals) * sum(totals)), rel=1e-12
    )


def test_leaderboard_reports_previous_rank_outside_top_k(spark):
    january_rows = [
        {"owner_name": f"c{n:02}", "pubdate": NEW_YEAR, "view_count": 100 - n // 2}
        for n in range(30)
    ]
    later_rows = [
        {"owner_name": "c25", "pubdate": NEW_YEAR + day * DAY, "view_count": 1}
        for day in (40, 100)
    ]
    leaderboard = creators.monthly_creator_leaderboard(
        make_prepared_videos(spark, january_rows + later_rows), k=1
    )
    assert collect_sorted_rows(
        leaderboard, "pub_month", "owner_name", "previous_place"
    ) == [
        (date(2024, 1, 1), "c00", None),
        (date(2024, 2, 1), "c25", 26),
        (date(2024, 4, 1), "c25", None),
    ]


def test_collinear_points_are_not_outliers(spark):
    collinear_rows = [{"view_count": 10 * n, "like_count": n} for n in range(1, 60)]
    assert interactions.engagement_outliers(
        make_prepared_videos(spark, collinear_rows)
    ).isEmpty()
    with_outlier_df = make_prepared_videos(
        spark, [*collinear_rows, {"view_count": 100, "like_count": 9_000}]
    )
    assert collect_sorted_rows(
        interactions.engagement_outliers(with_outlier_df), "aid", "metric"
    ) == [(60, "like")]


def test_sql_query_exposes_prepared_columns(videos):
    assert collect_sorted_rows(
        sql_query(videos, "SELECT max(duration_min) FROM clips", view="clips")
    ) == [(21.0,)]
