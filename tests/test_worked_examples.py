"""Test queries on small synthetic inputs against results computed by hand, independently of the SQL definitions."""

from __future__ import annotations

from datetime import date

import pytest

from reelgauge.cli import get_named_queries
from tests.builders import (
    DAY,
    NEW_YEAR,
    at,
    insert,
    line_rows,
    collect_sorted_rows,
    video_tuple,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, videos=(), *, where="true", **tables):
        videos_with_ids = [
            {"aid": aid, **video} for aid, video in enumerate(videos, start=1)
        ]
        data_dir = write_tables(tmp_path, weekly_videos=videos_with_ids, **tables)
        return collect_sorted_rows(
            get_named_queries()[name](spark, data_dir).filter(where)
        )

    return run_query


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def video_on_day(day, views=None, hour=0, **fields):
    """Build a video record published on the given day of January 2024 (day 1 is a Monday)."""
    return {
        "pubdate": NEW_YEAR + (day - 1) * DAY + hour * 3_600,
        "view_count": views,
        **fields,
    }


def january(day):
    return date(2024, 1, day)


def video_with_likes(views, likes, tname="a"):
    return {"view_count": views, "like_count": likes, "tname": tname}


def test_validate_videos(result):
    offers = [
        (1, 7, "𠮷" * 20),
        (1, 7, "𠮷" * 20),
        (2, 8, "x" * 20 + " "),
        (3, 8, None),
        (4, None, ""),
        (5, None, ""),
    ]
    rows = [
        {"offer_id": offer_id, "aid": aid, "bvid": bvid}
        for offer_id, aid, bvid in offers
    ]
    assert result("validate_videos", incoming_videos=rows) == [
        (2, "duplicate:aid", 8),
        (2, "too_long:bvid", 8),
        (3, "duplicate:aid", 8),
        (4, "null:aid", None),
        (5, "null:aid", None),
    ]


def test_validate_categories(result):
    offers = [
        (1, 1, "Café"),
        (2, None, "cafe"),
        (3, 3, "cafe "),
        (3, 3, "cafe "),
        (4, 4, None),
        (5, 4, "x" * 51),
    ]
    rows = [
        {"offer_id": offer_id, "tid": tid, "tname": tname}
        for offer_id, tid, tname in offers
    ]
    assert [
        row[:2] for row in result("validate_categories", incoming_categories=rows)
    ] == [
        (1, "duplicate:tname"),
        (2, "duplicate:tname"),
        (2, "null:tid"),
        (4, "duplicate:tid"),
        (4, "null:tname"),
        (5, "duplicate:tid"),
        (5, "too_long:tname"),
    ]


def test_reconcile_dump_with_table(result):
    dump_tuples = [
        video_tuple(aid=1, title=r"'it\'s'"),
        video_tuple(aid=1),
        video_tuple(aid=2, title="''", cid=5),
    ]
    lines = line_rows(
        {
            1: [
                insert(
                    *dump_tuples,
                    video_tuple(aid=3, duration="'long'"),
                    video_tuple(aid=4),
                )
            ]
        }
    )
    assert result(
        "reconcile_dump_with_table",
        [{"title": "it's"}, {"cid": 6}, {}],
        dump_lines=lines,
    ) == [
        (1, "same", None),
        (2, "changed", "title,cid"),
        (3, "table_only", None),
        (4, "dump_only", None),
    ]


def test_dump_schema_drift(result):
    old_ddl = [
        "CREATE TABLE `t` (",
        "  `id` int NOT NULL,",
        "  PRIMARY KEY (`id`)",
        ");",
        "  `stray` int,",
    ]
    new_ddl = [
        "CREATE TABLE `bare` (",
        "CREATE TABLE `t` (",
        "  `id` bigint,",
        "  `name` varchar(9)",
    ]
    assert result(
        "dump_schema_drift",
        dump_lines=line_rows({1: old_ddl * 2, 4: old_ddl, 9: new_ddl}),
    ) == [
        ("t", "id bigint,name varchar(9)", 2, 1, 9, 9),
        ("t", "id int", 1, 2, 1, 4),
    ]


def test_profile_videos(result):
    videos = [
        {"title": "", "cid": -1},
        {"title": "🎬a", "cid": -1},
        {"title": "🎬A", "cid": 0, "insert_time": at()},
        {},
    ]
    profile = {name: stats for name, *stats in result("profile_videos", videos)}
    assert len(profile) == 24
    assert profile["title"] == [4, 1, 3, 1, 0, 0, 2]
    assert profile["cid"] == [4, 1, 2, 1, 2, -1, 0]
    assert profile["insert_time"] == [4, 3, 1, 0, 0, NEW_YEAR, NEW_YEAR]
    assert profile["bvid"] == [4, 4, 0, 0, 0, None, None]


def test_category_coverage(result):
    categories = [
        {"tid": tid, "tname": name}
        for tid, name in [(5, "Café"), (3, "CAFE"), (8, "news")]
    ]
    videos = [{"tname": name} for name in ("news", "news", "cafe", "cafe ", None)]
    assert result("category_coverage", videos, video_categories=categories) == [
        ("CAFE", "unused", 3, 0),
        ("Café", "unused", 5, 0),
        ("cafe", "variant", 3, 1),
        ("cafe ", "unknown", None, 1),
        ("news", "listed", 8, 2),
        (None, "missing", None, 1),
    ]


def test_category_moving_totals(result):
    assert result(
        "category_moving_totals",
        [
            video_on_day(1, 420),
            video_on_day(2),
            video_on_day(8, 8),
            video_on_day(8, -1),
            {"view_count": 5},
        ],
    ) == approx_rows(
        (None, january(1), 1, 420, 420.0, 420),
        (None, january(2), 1, 0, 210.0, 420),
        *[
            (None, january(day), 0, 0, mean, 420)
            for day, mean in zip(range(3, 8), [140, 105, 84, 70, 60], strict=True)
        ],
        (None, january(8), 2, 7, 1.0, 427),
    )


def test_category_engagement_rates(result):
    videos = [
        video_with_likes(10, 1),
        video_with_likes(100, 50),
        video_with_likes(50, 0),
        video_with_likes(40, 12),
        video_with_likes(0, 9),
        video_with_likes(9, -1),
    ]
    assert result("category_engagement_rates", videos) == approx_rows(
        ("a", "like", 4, 200, 63, 0.315, 0.2)
    )


def test_category_month_rollup(result):
    videos = [
        video_on_day(1, 10, tname="a", owner_name="x"),
        video_on_day(2, 30, owner_name="x"),
        {"tname": "a", "like_count": 4},
    ]
    assert result(
        "category_month_rollup", videos, where="grain != 'category_month'"
    ) == [
        ("all", None, None, 3, 1, 40, 4, 20),
        ("category", "a", None, 2, 1, 10, 4, 10),
        ("category", None, None, 1, 1, 30, None, 30),
        ("month", None, january(1), 2, 1, 40, None, 20),
        ("month", None, None, 1, 0, None, 4, None),
    ]


def test_top_creators_by_category(result):
    creator_views = [(None, 5), ("b", 2), ("b", 3), ("a", None), ("c", -1)]
    videos = [
        {"tname": "x", "owner_name": name, "view_count": views}
        for name, views in creator_views
    ]
    assert result("top_creators_by_category", [*videos, {"owner_name": "b"}]) == [
        ("x", 1, "b", 5, 2),
        ("x", 2, None, 5, 1),
        ("x", 3, "c", -1, 1),
        ("x", 4, "a", None, 1),
        (None, 1, "b", None, 1),
    ]


def test_creator_upload_cadence(result):
    videos = [
        *[video_on_day(day, owner_name="a") for day in (1, 1, 2, 7, 8, 9, 11)],
        video_on_day(5),
        {"owner_name": "undated"},
    ]
    assert result("creator_upload_cadence", videos) == [
        ("a", 7, 6, january(1), january(11), 3, 4),
        (None, 1, 1, january(5), january(5), 1, None),
    ]


def test_creator_cohort_retention(result):
    uploads = [
        ("a", 1, 5),
        ("", 31, None),
        (None, 40, 1),
        ("c", 70, 2),
        ("a", 95, 7),
        ("a", 96, -1),
    ]
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert result(
        "creator_cohort_retention",
        [video_on_day(day, views, owner_name=name) for name, day, views in uploads],
    ) == [
        (january(1), january(1), 0, 2, 2, 100, 2, 5),
        (january(1), march, 2, 2, 0, 0, 0, None),
        (january(1), april, 3, 2, 1, 50, 2, 6),
        (march, march, 0, 1, 1, 100, 1, 2),
        (march, april, 1, 1, 0, 0, 0, None),
    ]


def test_topic_tag_stats(result):
    videos = [
        {"dynamic": "#a##b #c#", "owner_name": "x", "view_count": 10},
        {"dynamic": "# a # and #a# # # #b\n#", "owner_name": "x", "tname": "news"},
        {"dynamic": "#b#", "view_count": -1},
        {},
    ]
    assert result("topic_tag_stats", videos) == [
        ("a", 2, 1, 10, 10, "news", 1),
        ("b", 2, 1, 9, 4.5, None, 2),
        ("b\n", 1, 1, None, None, "news", 1),
    ]


def test_publish_time_grid(result):
    grid = result(
        "publish_time_grid",
        [
            *[video_on_day(7, views, hour=16) for views in (1, 2, 4, 93, None)],
            video_on_day(2, hour=15),
            {},
        ],
    )
    assert len(grid) == 168
    assert [cell for cell in grid if cell[2:] != (0, None, None)] == [
        (1, 0, 5, 25, 3),
        (2, 23, 1, None, None),
    ]


def test_weekly_top_videos(result):
    rows = result(
        "weekly_top_videos",
        [
            *[video_on_day(1, 5)] * 10,
            video_on_day(7, 50, hour=23),
            video_on_day(8, 3),
            video_on_day(8, 0),
        ],
    )
    assert [
        (week, rank, aid, share) for week, rank, aid, *_, share in rows
    ] == approx_rows(
        (january(1), 1, 11, 50.0),
        *[(january(1), aid + 1, aid, 5.0) for aid in range(1, 10)],
        (january(8), 1, 12, 100.0),
    )


def test_trend_outlier_days(result):
    # The midpoint of a 21-day series has leverage 987/9177, so its fitted value rises by that fraction of the spike.
    rows = result(
        "trend_outlier_days",
        [
            *[video_on_day(day, 100) for day in range(1, 22)],
            video_on_day(11, 9_177),
            video_on_day(11, 9_177),
        ],
    )
    assert len(rows) == 21
    assert [row for row in rows if row[3]] == approx_rows(
        (january(11), 18_454, 2_074.0, True, 22, 9_177)
    )


def test_interaction_loglog_fit(result):
    # In log-log space, category a has points (0, 0), (1, 2) and (2, 1); category b's only point is at their mean.
    videos = [
        video_with_likes(1, 1),
        video_with_likes(10, 100),
        video_with_likes(100, 10),
        video_with_likes(10, 10, "b"),
        video_with_likes(10, 0, "b"),
    ]
    assert result("interaction_loglog_fit", videos) == approx_rows(
        ("all", None, "like", 4, 0.5, 0.5, 0.5),
        ("category", "a", "like", 3, 0.5, 0.5, 0.5),
        ("category", "b", "like", 1, None, None, None),
    )


def test_interaction_rank_correlation(result):
    # Across all categories, the view ranks are 1, 2, 3, 4 and the like ranks are 1, 4, 2.5, 2.5.
    videos = [
        video_with_likes(1, 1),
        video_with_likes(20, 900),
        video_with_likes(300, 7),
        video_with_likes(10**9, 7, None),
    ]
    assert result("interaction_rank_correlation", videos) == approx_rows(
        ("all", None, "like", 4, 1.5 / (5 * 4.5) ** 0.5),
        ("category", "a", "like", 3, 0.5),
        ("category", None, "like", 1, None),
    )


def test_interaction_density_grid(result):
    videos = [
        video_with_likes(999, 1),
        video_with_likes(1_000, 2, None),
        video_with_likes(1_258, 2, "z"),
        video_with_likes(1_259, 2),
    ]
    assert result("interaction_density_grid", videos) == [
        ("like", 29, 0, 1, "a", 1),
        ("like", 30, 3, 2, "z", 1),
        ("like", 31, 3, 1, "a", 1),
    ]
