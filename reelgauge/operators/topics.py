"""Extract and aggregate the ``#topic#`` tags in the feed posts that creators publish with their videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_tags(post: Column) -> Column:
    """Extract the distinct, trimmed, non-empty tags enclosed by non-overlapping pairs of ``#``."""
    raw_tags = F.regexp_extract_all(post, F.lit("#([^#]*+)#"), 1)
    return F.array_remove(
        F.array_distinct(F.transform(raw_tags, lambda tag: F.trim(tag))), ""
    )


def topic_tag_stats(stored: DataFrame) -> DataFrame:
    """Compute each ``tag``'s video count, distinct creator count, total and average views, and top category.

    Grouping sets pre-aggregate each tag by category and by creator in a single scan. A skewed tag is therefore spread
    over those keys in the first shuffle, and reduced to one row per task in the second.
    """
    tagged = stored.select(
        "tname",
        "owner_name",
        "view_count",
        F.explode(topic_tags(F.col("dynamic"))).alias("tag"),
    )
    partial_aggs = tagged.groupingSets(
        [["tag", "tname"], ["tag", "owner_name"]], "tag", "tname", "owner_name"
    ).agg(
        (F.grouping("tname") == 0).alias("is_category"),
        F.count("*").alias("videos"),
        F.sum("view_count").alias("views"),
        F.count("view_count").alias("viewed"),
    )

    def when_category_row(value: Column) -> Column:
        return F.when(F.col("is_category"), value)

    video_count, total_views, non_null_count = (
        F.sum(when_category_row(F.col(name))) for name in ("videos", "views", "viewed")
    )
    category_sort_key = F.struct(-F.col("videos"), F.col("tname").isNull(), "tname")
    return partial_aggs.groupBy("tag").agg(
        video_count.alias("video_count"),
        F.count("owner_name").alias("creator_count"),
        total_views.alias("total_views"),
        F.try_divide(total_views, non_null_count).alias("avg_view_count"),
        F.min(when_category_row(category_sort_key))["tname"].alias("top_tname"),
        F.max(when_category_row(F.col("videos"))).alias("top_count"),
    )
