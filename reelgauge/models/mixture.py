"""Gaussian mixture model over log video duration, used to identify short, medium and long formats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.numbers import log_scale
from reelgauge.functions.times import duration_minutes
from reelgauge.operators.durations import duration_counts
from reelgauge.session import create_small_dataframe
from reelgauge.sizing import fits_one_task, size_of
from reelgauge.workspace import checkpoint


class GaussianMixtureParams(NamedTuple):
    """Mixture weights, means and standard deviations, with one entry per component in each array."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def _expectation_step(
    mixture: GaussianMixtureParams,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that sums each component's responsibility and first two moments about its mean."""
    weights, means, deviations = mixture

    def sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((3, len(means)))
        for batch in batches:
            offsets = batch["value"].to_numpy()[:, None] - means
            with np.errstate(divide="ignore"):
                log_densities = (
                    np.log(weights / deviations) - (offsets / deviations) ** 2 / 2
                )
            # Subtract the maximum log density so that the densities cannot all underflow far out in a tail.
            densities = np.exp(log_densities - log_densities.max(axis=1, keepdims=True))
            responsibilities = (
                densities
                / densities.sum(axis=1, keepdims=True)
                * batch["weight"].to_numpy()[:, None]
            )
            moments += [
                (responsibilities * offsets**power).sum(axis=0) for power in range(3)
            ]
        yield pa.record_batch(
            {"position": np.arange(moments.size), "total": moments.ravel()}
        )

    return sum_moments


def _maximisation_step(
    mixture: GaussianMixtureParams, moments: np.ndarray, min_deviation: float
) -> GaussianMixtureParams:
    """Update the parameters from the moments. A component with zero responsibility keeps its mean and deviation."""
    mass, first, second = moments.reshape(3, -1)
    has_mass = mass > 0
    shift, mean_square = (
        np.divide(total, mass, out=np.zeros_like(mass), where=has_mass)
        for total in (first, second)
    )
    deviations = np.sqrt(np.maximum(mean_square - shift**2, min_deviation**2))
    return GaussianMixtureParams(
        mass / mass.sum(),
        mixture.means + shift,
        np.where(has_mass, deviations, mixture.deviations),
    )


def duration_mixture(
    videos: DataFrame,
    initial_means: Sequence[float] = (0.0, 0.75, 1.5),
    initial_deviation: float = 0.3,
    iterations: int = 30,
    min_deviation: float = 0.05,
) -> DataFrame:
    """Fit a Gaussian mixture to log10 minutes by expectation-maximisation, from the given initial parameters.

    Returns each ``component`` with its ``weight``, ``median_minutes`` and ``log_sd``. The videos are first aggregated to
    a count per distinct positive duration (at most 21,600 rows for durations up to six hours). If the result is small
    enough, the iterations run on the driver; otherwise each iteration is a Spark job.
    """
    schema = "component int, weight double, median_minutes double, log_sd double"
    log_minutes = log_scale(duration_minutes(F.col("duration"))).alias("value")
    durations = checkpoint(
        duration_counts(videos.filter(F.col("duration") > 0)).select(
            log_minutes, "weight"
        )
    )
    if size_of(durations) == 0:
        return create_small_dataframe(videos.sparkSession, [], schema)
    local_batches = (
        durations.toArrow().to_batches() if fits_one_task(durations) else None
    )

    def compute_moments(mixture: GaussianMixtureParams) -> np.ndarray:
        if local_batches:
            [sums] = _expectation_step(mixture)(local_batches)
        else:
            partial_sums = durations.mapInArrow(
                _expectation_step(mixture), "position long, total double"
            )
            sums = (
                partial_sums.groupBy("position")
                .agg(F.sum("total").alias("total"))
                .toArrow()
                .sort_by("position")
            )
        return sums["total"].to_numpy()

    k = len(initial_means)
    mixture = GaussianMixtureParams(
        np.full(k, 1 / k),
        np.array(initial_means, dtype=float),
        np.full(k, initial_deviation),
    )
    for _ in range(iterations):
        mixture = _maximisation_step(mixture, compute_moments(mixture), min_deviation)
    rows = zip(
        range(1, k + 1),
        mixture.weights,
        10**mixture.means,
        mixture.deviations,
        strict=True,
    )
    return create_small_dataframe(videos.sparkSession, rows, schema)
