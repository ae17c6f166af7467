"""K-means clustering of videos by their per-view interaction rates.

Both greedy k-means++ initialisation (Arthur and Vassilvitskii, 2007) and Lloyd's iterations run over all videos, with
one aggregation per step. Spark ML's KMeans is not used because it fails when there are fewer distinct points than
clusters, and does not reinitialise empty clusters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelgauge.functions.numbers import hash_uniform
from reelgauge.schema import COUNTERS, INTERACTIONS
from reelgauge.session import create_small_dataframe
from reelgauge.sources import files

COORDINATES = tuple(f"log_{metric}_rate" for metric in INTERACTIONS)
CENTRES_SCHEMA = ", ".join(
    ["cluster int", "video_count bigint", *[f"{name} double" for name in COORDINATES]]
)

CANDIDATES_PER_CENTRE = 4
MAX_ITERATIONS = 300


def engagement_points(videos: DataFrame) -> DataFrame:
    """Return the six log10 per-view interaction rates for each video whose counters are all positive."""
    rates = [
        f"log10({metric}_count / view_count) AS log_{metric}_rate"
        for metric in INTERACTIONS
    ]
    return videos.filter(" AND ".join(f"{name} > 0" for name in COUNTERS)).selectExpr(
        "aid", *rates
    )


def _squared_distances(centres: np.ndarray) -> Column:
    def squared_distance_sql(centre: np.ndarray) -> str:
        diffs = [
            f"({name} - ({value}D))"
            for name, value in zip(COORDINATES, centre, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(squared_distance_sql, centres))})")


def _assign_nearest_centre(
    points: DataFrame, centres: np.ndarray, output_col: str
) -> DataFrame:
    """Add the nearest centre's index as ``output_col``, and the squared distance to it as ``<output_col>_cost``."""
    nearest = {
        output_col: F.expr("int(array_position(costs, array_min(costs))) - 1"),
        f"{output_col}_cost": F.array_min("costs"),
    }
    return (
        points.withColumn("costs", _squared_distances(centres))
        .withColumns(nearest)
        .drop("costs")
    )


def _add_missing_centres(
    points: DataFrame, centres: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Add centres with greedy k-means++ until there are ``k`` or every distinct point is a centre.

    Each step samples a few candidates, weighted by squared distance to the nearest existing centre, and keeps the one
    that minimises the total cost. Sampling is hash-based, so the result does not depend on partitioning.
    """
    while len(centres) < k:
        min_sq_distance = (
            F.array_min(_squared_distances(centres)) if len(centres) else F.lit(1.0)
        )
        eligible = points.withColumn("gap", min_sq_distance).filter("gap > 0")
        sample_keys = [
            -F.log(hash_uniform(int(seed), "aid"))
            for seed in rng.integers(2**31, size=CANDIDATES_PER_CENTRE)
        ]
        [candidates] = eligible.agg(
            *[
                F.min_by(F.struct(*COORDINATES), key / F.col("gap"))
                for key in sample_keys
            ]
        ).collect()
        if candidates[0] is None:
            break
        best_idx = 0
        if len(centres):
            total_costs = [
                F.sum(F.least("gap", F.col("costs")[index]))
                for index in range(len(candidates))
            ]
            best_idx = np.argmin(
                eligible.withColumn("costs", _squared_distances(np.array(candidates)))
                .agg(*total_costs)
                .first()
            )
        centres = np.vstack([centres, candidates[int(best_idx)]])
    return centres


def engagement_clusters(
    videos: DataFrame,
    model_folder: str,
    k: int = 5,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Assign each video whose counters are all positive a ``cluster`` and its ``distance`` to the cluster centroid.

    All ``k`` clusters are non-empty if there are at least ``k`` distinct points. The fit converges once at most a
    ``tolerance`` fraction of the videos would be reassigned, and another iteration would reduce the sum of squared
    distances by no more than that fraction. The centroids and their video counts are saved to
    ``<model_folder>/centres``.
    """
    points = engagement_points(videos)
    rng = np.random.default_rng(seed)
    cluster_aggs = [
        F.count("*").alias("videos"),
        *[F.avg(name).alias(name) for name in COORDINATES],
    ]
    convergence_aggs = [
        F.count_if(F.col("cluster") != F.col("nearest")),
        F.sum("cluster_cost"),
        F.sum("nearest_cost"),
    ]

    def init_clusters(existing: list[Row]) -> tuple[np.ndarray, list[Row]]:
        """Add any missing centres to the ``existing`` centroids; return the centres and per-cluster statistics."""
        initial = _add_missing_centres(
            points,
            np.array([row[2:] for row in existing]).reshape(-1, len(COORDINATES)),
            k,
            rng,
        )
        initial = initial if len(initial) else np.zeros((1, len(COORDINATES)))
        return initial, sorted(
            _assign_nearest_centre(points, initial, "cluster")
            .groupBy("cluster")
            .agg(*cluster_aggs)
            .collect()
        )

    centres, clusters = init_clusters([])
    for _ in range(MAX_ITERATIONS):
        if 0 < len(clusters) < len(centres):
            centres, clusters = init_clusters(clusters)
            continue
        means = np.array([row[2:] for row in clusters]) if clusters else centres
        assigned = _assign_nearest_centre(points, centres, "cluster")
        # A single pass checks the current assignment for convergence and aggregates the next one.
        next_stats = sorted(
            _assign_nearest_centre(assigned, means, "nearest")
            .groupBy("nearest")
            .agg(*cluster_aggs, *convergence_aggs)
            .collect()
        )
        total, reassigned, cost, next_cost = (
            sum(row[column] for row in next_stats) for column in (1, -3, -2, -1)
        )
        if reassigned == 0 or (
            reassigned <= tolerance * total and next_cost >= (1 - tolerance) * cost
        ):
            break
        centres, clusters = means, [row[: -len(convergence_aggs)] for row in next_stats]
    else:
        raise ArithmeticError(
            f"the clusters did not settle in {MAX_ITERATIONS} iterations"
        )

    files.save(
        create_small_dataframe(videos.sparkSession, clusters, CENTRES_SCHEMA).coalesce(
            1
        ),
        model_folder,
        "centres",
    )
    return assigned.select(
        "aid",
        "cluster",
        F.sqrt(F.get(_squared_distances(means), "cluster")).alias("distance"),
    )
