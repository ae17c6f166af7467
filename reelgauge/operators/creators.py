"""Analyses by creator.

Creators are keyed by exact display name: accounts with the same name are merged, a renamed account appears under each
of its names, and null forms its own group. :mod:`reelgauge.operators.identity` identifies the affected accounts. The
number of creators grows with the table, so nothing here assumes that their totals fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.times import publish_day, publish_month
from reelgauge.operators.grouping import overall_and_by_category
from reelgauge.operators.joins import null_safe_join
from reelgauge.operators.ordering import (
    ranking_order,
    with_running_aggregates,
    top_per_group,
    range_buckets,
)
from reelgauge.sizing import fits_broadcast
from reelgauge.workspace import checkpoint


def creator_totals(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_views`` and ``video_count`` per creator, optionally also grouped by the ``by`` columns."""
    return videos.groupBy(*by, "owner_name").agg(
        F.sum("view_count").alias("total_views"), F.count("*").alias("video_count")
    )


def leaderboard(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`creator_totals` by views, with ``place``. Each task keeps only ``k`` rows."""
    order = ranking_order("total_views", "owner_name")
    rank = F.row_number().over(Window.orderBy(*order))
    return (
        totals.orderBy(*order)
        .limit(k)
        .select(rank.alias("place"), "owner_name", "total_views", "video_count")
    )


def top_creators(videos: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` creators by total views, with their video counts."""
    return leaderboard(creator_totals(videos), k)


def top_creators_by_category(videos: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` creators by views within each category."""
    ranked = top_per_group(
        creator_totals(videos, ["tname"]),
        ["tname"],
        ranking_order("total_views", "owner_name"),
        k,
    )
    return ranked.select("tname", "place", "owner_name", "total_views", "video_count")


def monthly_creator_leaderboard(
    videos: DataFrame, k: int = 10, tz: str = "UTC"
) -> DataFrame:
    """Return each publication month's top ``k`` creators, with their prior-month rank as ``previous_place``.

    The previous rank may exceed ``k``. To avoid ranking a whole month, it is computed as the number of creators who
    sorted at or before the leader in that month, so each task compares its rows with at most ``k`` leaders per month.
    """
    dated_videos = videos.filter(F.col("pubdate").isNotNull()).withColumn(
        "pub_month", publish_month(F.col("pubdate"), tz)
    )
    totals = checkpoint(creator_totals(dated_videos, ["pub_month"]))
    leaders = checkpoint(
        top_per_group(
            totals, ["pub_month"], ranking_order("total_views", "owner_name"), k
        )
    )

    # Sorting this struct in ascending order matches ranking_order.
    views = F.col("total_views")
    name = F.col("owner_name")
    sort_key = F.struct(views.isNull(), F.bitwise_not(views), name.isNull(), name)
    previous_month = totals.select(
        F.add_months("pub_month", 1).alias("pub_month"),
        "owner_name",
        sort_key.alias("standing"),
    )

    # There is at most one threshold per leader, so a single size check covers both joins.
    join_hint = "broadcast" if fits_broadcast(leaders) else "merge"
    thresholds = null_safe_join(
        previous_month, leaders.hint(join_hint), ["pub_month", "owner_name"]
    ).select("pub_month", "place", F.col("standing").alias("mark"))
    previous_ranks = (
        null_safe_join(previous_month, thresholds.hint(join_hint), ["pub_month"])
        .filter(F.col("standing") <= F.col("mark"))
        .groupBy("pub_month", "place")
        .agg(F.count("*").alias("previous_place"))
    )
    return leaders.join(previous_ranks, ["pub_month", "place"], "left")


def creator_concentration(videos: DataFrame) -> DataFrame:
    """Measure the concentration of views among named creators, overall and per category.

    Reports the top ten creators' share, the minimum number of creators that account for half of the views, and the Gini
    coefficient. All three are derived from running sums over the distinct totals in descending order: in the sum of
    pairwise differences, a total is added once for every smaller total and subtracted once for every larger one.
    """
    valid_videos = videos.filter(
        (F.col("view_count") > 0) & F.col("owner_name").isNotNull()
    )
    totals = overall_and_by_category(
        valid_videos, ["owner_name"], F.sum("view_count").alias("total")
    )
    frequencies = checkpoint(
        totals.groupBy("scope", "tname", "total").agg(F.count("*").alias("tied"))
    )

    total, tie_count = F.col("total"), F.col("tied")
    sums = {"creators": tie_count, "views": total * tie_count}
    return (
        with_running_aggregates(
            frequencies,
            sums,
            by=["scope", "tname"],
            order=[total.desc()],
            block=range_buckets(frequencies, -total),
        )
        .withColumnsRenamed(
            {"creators_overall": "creator_count", "views_overall": "total_views"}
        )
        .selectExpr(
            "*",
            "creators - tied AS larger",
            "creator_count - creators AS smaller",
            "total_views - total_views DIV 2 - (views - views_tied) AS short_of_half",
        )
        .selectExpr(
            "*",
            "total * greatest(0, least(tied, 10 - larger)) AS views_in_top_ten",
            "IF(short_of_half BETWEEN 1 AND views_tied, larger + (short_of_half - 1) DIV total + 1, NULL) AS half_at",
            "CAST(views_tied AS decimal(19, 0)) * (smaller - larger) AS differences",
        )
        .groupBy("scope", "tname", "creator_count", "total_views")
        .agg(
            (F.sum("views_in_top_ten") / F.col("total_views") * 100).alias(
                "top_ten_share_pct"
            ),
            F.min("half_at").alias("creators_for_half"),
            (
                F.sum("differences").cast("double")
                / F.col("creator_count")
                / F.col("total_views")
            ).alias("gini"),
        )
    )


def creator_upload_cadence(videos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Compute each creator's active days, longest streak of consecutive days and longest gap between uploads.

    The window runs over one row per creator and day, so the date range bounds its size even for prolific creators.
    """
    active_days = (
        videos.filter(F.col("pubdate").isNotNull())
        .groupBy("owner_name", publish_day(F.col("pubdate"), tz).alias("day"))
        .agg(F.count("*").alias("videos"))
    )
    day_window = Window.partitionBy("owner_name").orderBy("day")
    continues_streak = F.col("pause").eqNullSafe(0)
    return (
        active_days.withColumn(
            "pause", F.datediff("day", F.lag("day").over(day_window)) - 1
        )
        .withColumn(
            "streak_start",
            F.max(F.when(~continues_streak, F.col("day"))).over(day_window),
        )
        .groupBy("owner_name")
        .agg(
            F.sum("videos").alias("video_count"),
            F.count("*").cast("int").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max(F.datediff("day", "streak_start") + 1).alias("longest_streak"),
            F.max("pause").alias("longest_pause"),
        )
    )
