"""Distributed Gaussian kernel density estimation (KDE) with Scott's bandwidth."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Densities below DENSITY_FLOOR are reported as zero. A kernel more than KERNEL_REACH bandwidths from a point
# contributes less than 1e-146 there, too little to change any density above the floor in double precision.
DENSITY_FLOOR = 1e-100
KERNEL_REACH = 26

CURVE_COLUMNS = ("n", "low", "high", "bandwidth")


def scott_bandwidth(standard_deviation: Column, n: Column) -> Column:
    """Return the one-dimensional bandwidth by Scott's rule (Scott, Multivariate Density Estimation, 1992)."""
    return standard_deviation * F.pow(n, -0.2)


def density_curves(
    kernels: DataFrame, num_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each group's density at ``num_points`` evenly spaced positions from ``low`` to ``high``.

    ``kernels`` has one row per distinct ``value``, with its ``weight`` and its group's :data:`CURVE_COLUMNS`. The
    result has the grouping columns, the curve columns, ``point``, ``position`` and ``density``; groups with only one
    distinct value are excluded. Kernels are truncated at :data:`KERNEL_REACH` bandwidths, so the work per value
    decreases as the data grows.
    """
    if num_points < 2:
        raise ValueError(f"a curve needs at least 2 points, got {num_points}")
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    last_point = num_points - 1
    spacing = (high - low) / last_point
    position = low + F.col("point") * (high - low) / last_point

    start_index = F.greatest(
        F.floor((value - low - KERNEL_REACH * bandwidth) / spacing), F.lit(0)
    )
    end_index = F.least(
        F.ceil((value - low + KERNEL_REACH * bandwidth) / spacing), F.lit(last_point)
    )
    # Evaluate the few kernels at the lower bound on the full grid, so points beyond every cutoff still get a row.
    end_index = F.when(value - low <= bandwidth / 16, last_point).otherwise(end_index)

    distance = (position - value) / bandwidth
    density = (
        F.sum(F.col("weight") * F.exp(distance * distance / -2))
        / F.col("n")
        / bandwidth
        / math.sqrt(math.tau)
    )
    # The input is small but CPU-intensive; without an explicit repartition, Spark would coalesce it into one task.
    num_partitions = kernels.sparkSession.sparkContext.defaultParallelism
    return (
        kernels.filter(low < high)
        .repartition(num_partitions, *by, "value")
        .withColumn(
            "point",
            F.explode(F.sequence(start_index.cast("int"), end_index.cast("int"))),
        )
        .groupBy(*by, *CURVE_COLUMNS, "point")
        .agg(F.when(density < DENSITY_FLOOR, 0.0).otherwise(density).alias("density"))
        .withColumn("position", position)
    )
