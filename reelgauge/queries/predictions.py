"""Queries that train a model, save it and score every video with the saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.functions.numbers import log_scale
from reelgauge.models import category_guesser, clusters, recommendation, view_predictor
from reelgauge.queries.inputs import prepared_videos, stored_videos
from reelgauge.workspace import scratch_folder

# 2024-09-01 00:00:00 UTC. Videos published from then on form the holdout set, to measure performance on unseen data.
HOLD_OUT_FROM = 1_725_148_800


def _is_held_out() -> Column:
    return F.coalesce(F.col("pubdate") >= HOLD_OUT_FROM, F.lit(False)).alias("held_out")


def engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos into five segments by their per-view interaction rates."""
    return clusters.engagement_clusters(
        prepared_videos(spark, data_dir), scratch_folder(spark, "clusters")
    )


def predict_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted log10 views for each video with views, using features known at publication."""
    videos_df = stored_videos(spark, data_dir)
    model_dir = scratch_folder(spark, "view-model")
    view_predictor.train(videos_df.filter(~_is_held_out()), model_dir)
    return view_predictor.score(
        videos_df.filter(F.col("view_count") > 0), model_dir
    ).select(
        "aid",
        _is_held_out(),
        log_scale(F.col("view_count")).alias("log_views"),
        "predicted_log_views",
    )


def predict_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's predicted probability of an editorial recommendation, with the actual label."""
    videos_df = stored_videos(spark, data_dir)
    model_dir = scratch_folder(spark, "recommendation-model")
    recommendation.train(videos_df.filter(~_is_held_out()), model_dir)
    return recommendation.score(videos_df, model_dir).select(
        "aid",
        _is_held_out(),
        F.expr(recommendation.IS_RECOMMENDED).alias("recommended"),
        "probability",
    )


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's predicted category alongside its existing category, if any."""
    videos_df = stored_videos(spark, data_dir)
    model_dir = scratch_folder(spark, "category-model")
    category_guesser.train(videos_df.filter(~_is_held_out()), model_dir)
    return category_guesser.score(videos_df, model_dir).select(
        "aid", "tname", _is_held_out(), "predicted_tname"
    )
