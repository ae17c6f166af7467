"""Linear and logistic regression, fitted with Spark ML, stored as a weights table and scored as a SQL expression."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.session import create_small_dataframe

WEIGHTS_SCHEMA = "feature string, weight double, mean double, low double, high double"
INTERCEPT = "(intercept)"

# The ridge penalty is divided by the row count, so it regularises small samples and is negligible for large ones.
L2_PENALTY = 5.0


def fit_linear(
    df: DataFrame, features: Mapping[str, str], label: str, logistic: bool = False
) -> DataFrame:
    """Fit ``label`` on the named features, all SQL expressions; return the weights with each feature's mean and range.

    Null feature values are imputed with the mean, and constant features are dropped. If there are no rows, no usable
    features or no variance in the label, the model is intercept-only.
    """
    training = df.selectExpr(
        *[
            f"double({sql}) AS {name}"
            for name, sql in {"label": label, **features}.items()
        ]
    )
    stats_sql = (
        "struct(avg({0}) AS mean, min({0}) AS low, max({0}) AS high, std({0}) AS sd)"
    )
    [(count, label_stats, *feature_stats)] = training.selectExpr(
        "count(*)", *map(stats_sql.format, training.columns)
    ).collect()
    non_constant = {
        name: stats
        for name, stats in zip(features, feature_stats, strict=True)
        if stats.low != stats.high
    }

    if not non_constant or label_stats.low == label_stats.high:
        mean = label_stats.mean or 0.0
        intercept = (
            math.log((count * mean + 1) / (count * (1 - mean) + 1))
            if logistic
            else mean
        )
        return create_small_dataframe(
            df.sparkSession, [(INTERCEPT, intercept, None, None, None)], WEIGHTS_SCHEMA
        )

    scaled = ", ".join(
        f"coalesce(({name} - ({stats.mean}D)) / {stats.sd}D, 0)"
        for name, stats in non_constant.items()
    )
    estimator = (
        LogisticRegression(tol=1e-5) if logistic else GeneralizedLinearRegression()
    )
    model = estimator.setRegParam(L2_PENALTY / count).fit(
        training.select(
            "label", array_to_vector(F.expr(f"array({scaled})")).alias("features")
        )
    )
    weights = [(INTERCEPT, model.intercept, None, None, None)]
    for (name, stats), weight in zip(
        non_constant.items(), model.coefficients.toArray(), strict=True
    ):
        weights.append((name, weight / stats.sd, stats.mean, stats.low, stats.high))
    return create_small_dataframe(df.sparkSession, weights, WEIGHTS_SCHEMA)


def linear_score(weights: DataFrame, features: Mapping[str, str]) -> Column:
    """Return the linear predictor, which is never null. Features are clipped to their training range to keep it finite."""
    terms = []
    for feature, weight, mean, low, high in sorted(weights.collect()):
        if feature == INTERCEPT:
            terms.append(f"{weight}D")
        else:
            value = f"least(greatest(coalesce(double({features[feature]}), {mean}D), {low}D), {high}D)"
            terms.append(f"({value} - ({mean}D)) * {weight}D")
    return F.expr(" + ".join(terms))
