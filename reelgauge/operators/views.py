"""Rankings of individual videos by view count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.times import publish_week
from reelgauge.operators.joins import skew_aware_join
from reelgauge.operators.ordering import ranking_order, top_per_group, value_rank_stats
from reelgauge.workspace import checkpoint


def video_view_percentiles(videos: DataFrame) -> DataFrame:
    """Return each video's exact rank and percentile by views, overall and within its category.

    The rank is one plus the number of videos with more views; the percentile is the percentage with equal or fewer
    views. Ties get equal values, and videos with a null view count are excluded.
    """
    view_counts = videos.filter(F.col("view_count").isNotNull()).select(
        "aid", "tname", "view_count"
    )
    ranks = value_rank_stats(
        view_counts, "view_count", {"videos": F.count("*")}, within="tname"
    ).selectExpr(
        "view_count",
        "tname",
        "videos",
        "group_videos_overall - group_videos + 1 AS overall_rank",
        "group_videos * 100 / group_videos_overall AS overall_pct",
        "subgroup_videos_overall - subgroup_videos + 1 AS category_rank",
        "subgroup_videos * 100 / subgroup_videos_overall AS category_pct",
    )
    ranked = skew_aware_join(
        view_counts,
        checkpoint(ranks),
        ["view_count", "tname"],
        load="videos",
        spread_by="aid",
    )
    return ranked.drop("videos")


def weekly_top_videos(videos: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """Return the top ``k`` videos by views per publication week, with their percentage of that week's views."""
    viewed_videos = videos.filter(
        (F.col("view_count") > 0) & F.col("pubdate").isNotNull()
    ).withColumn("week_start", publish_week(F.col("pubdate"), tz))
    week_views = viewed_videos.groupBy("week_start").agg(
        F.sum(F.col("view_count").cast("double")).alias("week_views")
    )
    share = F.col("view_count") / F.col("week_views") * 100
    return (
        top_per_group(
            viewed_videos, ["week_start"], ranking_order("view_count", "aid"), k
        )
        .join(week_views, "week_start")
        .select(
            "week_start",
            "place",
            "aid",
            "title",
            "owner_name",
            "view_count",
            share.alias("week_share_pct"),
        )
    )
