"""Analyses by category.

Category names are matched exactly, so case, whitespace and Unicode form matter, and null forms its own group. Every
analysis starts with a partial aggregation before the shuffle, so a dominant category does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.columns import normalize_name
from reelgauge.functions.labels import format_label
from reelgauge.functions.times import publish_month
from reelgauge.operators.grouping import GRAINS, by_category_and_month
from reelgauge.operators.interactions import interaction_counts
from reelgauge.operators.ordering import exact_median, with_rank
from reelgauge.schema import INTERACTIONS


def category_counts(videos: DataFrame) -> DataFrame:
    """Return the ``video_count`` for each ``tname``."""
    return videos.groupBy("tname").agg(F.count("*").alias("video_count"))


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share_pct``, each row's unrounded percentage of the total ``video_count``."""
    total_videos = counts.agg(F.sum("video_count")).scalar()
    return counts.withColumn("share_pct", F.col("video_count") * 100 / total_videos)


def category_share(videos: DataFrame) -> DataFrame:
    """Return the ``video_count`` and ``share_pct`` of all videos for each ``tname``."""
    return with_share(category_counts(videos))


def categories_by_count(videos: DataFrame) -> DataFrame:
    """Return category shares for the pie chart, with ``share_label`` and ``place`` by descending video count."""
    share = F.col("video_count") * 100 / F.col("video_count_overall")
    return with_rank(category_counts(videos), "video_count", "tname").select(
        "tname",
        "video_count",
        share.alias("share_pct"),
        format_label(share, "percent").alias("share_label"),
        "place",
    )


def category_avg_views(videos: DataFrame) -> DataFrame:
    """Return ``avg_view_count``, the mean of the non-null view counts, for each ``tname``."""
    return videos.groupBy("tname").agg(F.avg("view_count").alias("avg_view_count"))


def categories_by_avg_views(videos: DataFrame) -> DataFrame:
    """Rank all categories by descending mean views, with the rank in ``place``."""
    return with_rank(category_avg_views(videos), "avg_view_count", "tname").drop(
        "avg_view_count_overall"
    )


def category_coverage(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Check the videos' category names against the category table, since no foreign key enforces the reference.

    ``status`` is 'listed', 'unused' (listed but has no videos), 'missing' (null name), 'variant' (differs from a listed
    name only in case, accents or Unicode form; ``tid`` is the smallest matching ID) or 'unknown'.
    """
    listed_categories = categories.select("tname", "tid", F.lit(0).alias("video_count"))
    name_counts = (
        videos.select("tname", F.lit(1).alias("video_count"))
        .unionByName(listed_categories, allowMissingColumns=True)
        .groupBy("tname")
        .agg(F.min("tid").alias("own_tid"), F.sum("video_count").alias("video_count"))
    )
    tid_lookup = categories.groupBy(
        normalize_name(F.col("tname")).alias("spelling")
    ).agg(F.min("tid").alias("like_tid"))
    status = (
        F.when(F.col("tname").isNull(), "missing")
        .when(F.col("video_count") == 0, "unused")
        .when(F.col("own_tid").isNotNull(), "listed")
        .when(F.col("like_tid").isNotNull(), "variant")
        .otherwise("unknown")
    )
    return name_counts.join(
        tid_lookup, normalize_name(F.col("tname")) == F.col("spelling"), "left"
    ).select(
        "tname",
        status.alias("status"),
        F.coalesce("own_tid", "like_tid").alias("tid"),
        "video_count",
    )


def category_engagement_rates(videos: DataFrame) -> DataFrame:
    """Compute interactions per view for each category and each of the six interaction metrics.

    ``rate`` is the ratio of the totals, so high-view videos dominate it; ``median_rate`` is the exact median of the
    per-video ratios. A video is included for a metric if it has views and a non-negative count.
    """
    ratios = interaction_counts(videos, INTERACTIONS, at_least=0).withColumn(
        "ratio", F.col("metric_count") / F.col("view_count")
    )
    totals = {"total_views": F.col("view_count"), "total_count": F.col("metric_count")}
    return exact_median(
        ratios, "ratio", by=["tname", "metric"], spread_by="aid", totals=totals
    ).select(
        "tname",
        "metric",
        F.col("value_count").alias("video_count"),
        "total_views",
        "total_count",
        (F.col("total_count") / F.col("total_views")).alias("rate"),
        F.col("median").alias("median_rate"),
    )


def _creator_category_months(dated_videos: DataFrame) -> DataFrame:
    """Return each creator's (category, month) pairs, with one flag per grain marking the rows to count.

    A creator is flagged once per pair, once per category, once per month and once overall, which makes distinct counts
    additive. Pairs are deduplicated first, so the window size does not depend on how many videos a creator has.
    """
    creator_pairs = (
        dated_videos.filter("owner_name IS NOT NULL")
        .select("tname", "pub_month", "owner_name")
        .distinct()
    )
    # Emit each pair twice, keyed by category and by month, so that one sort serves both subtotals.
    stacked = creator_pairs.repartition("owner_name").selectExpr(
        "*",
        "stack(2, true, tname, NULL, false, NULL, pub_month) AS (by_category, category, month)",
    )
    creator_window = Window.partitionBy("owner_name").orderBy(
        "by_category", "category", "month"
    )
    row_number = F.row_number().over(creator_window)
    ranked = stacked.withColumns(
        {
            "place": row_number,
            "opens_subtotal": row_number == F.rank().over(creator_window),
        }
    )
    return ranked.selectExpr(
        "tname",
        "pub_month",
        "by_category AS category_month",
        "by_category AND opens_subtotal AS category",
        "NOT by_category AND opens_subtotal AS month",
        "place = 1 AS `all`",
    )


def category_month_rollup(videos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Aggregate videos, distinct creators, views and likes by category and month, with subtotals and a grand total.

    The input is pre-aggregated to additive measures per category and month, so the cube expands only those rows rather
    than every video or creator.
    """
    dated_videos = videos.withColumn("pub_month", publish_month(F.col("pubdate"), tz))
    video_metrics = dated_videos.select(
        "tname", "pub_month", "view_count", "like_count", F.lit(True).alias("is_video")
    )
    combined = video_metrics.unionByName(
        _creator_category_months(dated_videos), allowMissingColumns=True
    )
    pre_aggregated = combined.groupBy("tname", "pub_month").agg(
        F.count_if("is_video").alias("videos"),
        F.count("view_count").alias("videos_with_views"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        *[F.count_if(grain).alias(f"{grain}_creators") for grain in GRAINS],
    )
    creators_by_grain = F.array(*[F.sum(f"{grain}_creators") for grain in GRAINS])
    return by_category_and_month(
        pre_aggregated,
        F.sum("videos").alias("video_count"),
        F.get(creators_by_grain, F.grouping_id().cast("int")).alias("creator_count"),
        F.sum("views").alias("view_count"),
        F.sum("likes").alias("like_count"),
        F.try_divide(F.sum("views"), F.sum("videos_with_views")).alias(
            "avg_view_count"
        ),
    )
