"""Predict a video's views from features available at publication time.

A linear model uses duration, publication date, title length and frame size. Its residuals are decomposed into
regularised creator and category effects. The effects are stored as tables and joined at scoring time because the number
of creators grows with the data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.times import FIRST_SECOND, LAST_SECOND
from reelgauge.models.effects import fit_effects
from reelgauge.models.linear import WEIGHTS_SCHEMA, fit_linear, linear_score
from reelgauge.operators.joins import skew_aware_join
from reelgauge.session import run_concurrently
from reelgauge.sources import files

LOG_VIEWS = "log10(view_count)"
FEATURES = {
    "log_duration": "ln(duration)",
    "log_duration_squared": "pow(ln(duration), 2)",
    "publication_time": f"IF(pubdate BETWEEN {FIRST_SECOND} AND {LAST_SECOND}, pubdate, NULL)",
    "log_title_length": "log1p(char_length(title))",
    "log_pixels": "ln(dimension_width) + ln(dimension_height)",
    "log_aspect_ratio": "ln(dimension_width) - ln(dimension_height)",
}


def _effect_keys() -> dict[str, Column]:
    """Return the effect tables' join keys. Creators are keyed by account ID, falling back to display name."""
    account_key = F.col("owner_mid").cast("string")
    name_key = F.concat(F.lit("name:"), F.col("owner_name"))
    return {"creator": F.coalesce(account_key, name_key), "category": F.col("tname")}


def train(stored_videos: DataFrame, model_dir: str, penalty: float = 3.0) -> None:
    """Fit log10 views on videos with a positive view count and save the model's three tables."""
    train_df = stored_videos.filter(F.col("view_count") > 0)
    weights = fit_linear(train_df, FEATURES, LOG_VIEWS)
    residuals = train_df.withColumns(
        {**_effect_keys(), "y": F.expr(LOG_VIEWS) - linear_score(weights, FEATURES)}
    )
    effects = fit_effects(residuals, penalty)
    tables = {
        "weights": weights,
        "creator_effects": effects.creators,
        "category_effects": effects.categories,
    }
    run_concurrently(
        stored_videos.sparkSession,
        [partial(files.save, df, model_dir, name) for name, df in tables.items()],
    )


def score(stored_videos: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_log_views`` using a saved model. Unseen creators and categories get an effect of zero."""
    spark = stored_videos.sparkSession
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(
        files.join_path(model_dir, "weights")
    )
    scored = stored_videos.withColumns(
        {**_effect_keys(), "predicted_log_views": linear_score(weights, FEATURES)}
    )
    for key in ("creator", "category"):
        schema = f"{key} string, video_count bigint, effect double"
        effects = spark.read.schema(schema).parquet(
            files.join_path(model_dir, f"{key}_effects")
        )
        scored = (
            skew_aware_join(scored, effects, [key], spread_by="aid", how="left")
            .withColumn(
                "predicted_log_views",
                F.col("predicted_log_views") + F.coalesce("effect", F.lit(0.0)),
            )
            .drop(key, "video_count", "effect")
        )
    return scored
