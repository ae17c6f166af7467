"""Predict whether a video gets an editorial recommendation note, using logistic regression on its engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.models.linear import WEIGHTS_SCHEMA, fit_linear, linear_score
from reelgauge.schema import INTERACTIONS
from reelgauge.sources import files

# True if the editors wrote a note, false if it is empty, null if unknown.
IS_RECOMMENDED = "rcmd_reason != ''"

# The logarithm of a non-positive count is null, which the model imputes with the feature mean.
FEATURES = {
    "log_views": "ln(view_count)",
    "log_duration": "ln(duration)",
    **{
        f"log_{metric}_rate": f"ln({metric}_count) - ln(view_count)"
        for metric in INTERACTIONS
    },
}


def train(videos: DataFrame, model_folder: str) -> None:
    """Train on the stored videos with a non-null ``rcmd_reason``, and save the weights."""
    labelled = videos.filter(F.col("rcmd_reason").isNotNull())
    files.save(
        fit_linear(labelled, FEATURES, IS_RECOMMENDED, logistic=True),
        model_folder,
        "weights",
    )


def score(videos: DataFrame, model_folder: str) -> DataFrame:
    """Add the ``probability`` of a recommendation note using a saved model. It is never null."""
    weights = videos.sparkSession.read.schema(WEIGHTS_SCHEMA).parquet(
        files.join_path(model_folder, "weights")
    )
    return videos.withColumn(
        "probability", 1 / (1 + F.exp(-linear_score(weights, FEATURES)))
    )
