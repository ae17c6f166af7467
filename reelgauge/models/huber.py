"""Polynomial regression with the Huber loss, which is robust to outliers (Huber, 1964).

The loss for a residual ``r`` is ``r**2 / 2`` up to a threshold and linear beyond it. Because it is piecewise quadratic,
Newton's method reaches the minimum as soon as it has identified the inliers, usually within six passes.
Each pass is a single aggregation that returns a few statistics per series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import sum_of
from reelgauge.functions.numbers import constant_array

MAX_PASSES = 500
GRADIENT_TOLERANCE = 1e-11
STEP_TOLERANCE = 1e-14
MIN_DAMPING = 1e-12


class LossEvaluation(NamedTuple):
    """The loss of one series at given coefficients, with the gradient and Hessian terms for the next step.

    Let ``t`` be the scaled x. Entry ``k`` of ``pull`` (the negative gradient) sums ``t**k`` times the clipped residual,
    ``inner`` sums ``t**k`` over inliers, and ``outer`` sums it over outliers, weighted by ``threshold / abs(residual)``.
    """

    count: int
    loss: float
    pull: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


@dataclass
class DampedNewtonSolver:
    """Damped Newton solver for one series.

    Damping is the weight of the outlier terms in the Hessian. Near 0 the update is a Newton step; at 1 it is an
    iteratively reweighted least squares (IRLS) step, which never increases the loss.
    """

    coefficients: np.ndarray
    best: LossEvaluation
    damping: float = MIN_DAMPING

    def step(self) -> np.ndarray:
        powers = np.arange(len(self.coefficients))
        hessian = (self.best.inner + self.damping * self.best.outer)[
            np.add.outer(powers, powers)
        ]
        return np.linalg.lstsq(hessian, self.best.pull, rcond=1e-30)[0]

    def is_done(self, threshold: float) -> bool:
        is_stationary = (
            np.abs(self.best.pull).max()
            <= GRADIENT_TOLERANCE * threshold * self.best.count
        )
        return (
            is_stationary
            or np.abs(self.step()).max()
            <= STEP_TOLERANCE * np.abs(self.coefficients).max()
        )

    def consider(self, coefficients: np.ndarray, evaluation: LossEvaluation) -> None:
        # The relative tolerance prevents rounding error in the summed loss from rejecting the final, very small step.
        if evaluation.loss <= self.best.loss * (1 + 1e-13) or self.damping == 1:
            self.coefficients, self.best = coefficients, evaluation
            self.damping = max(self.damping / 100, MIN_DAMPING)
        else:
            self.damping = min(max(self.damping * 10, 1e-6), 1)


def minimise(
    evaluate: Callable[[Sequence[np.ndarray]], Sequence[LossEvaluation]],
    initial_coefs: Sequence[np.ndarray],
    threshold: float,
) -> list[DampedNewtonSolver]:
    """Minimise each series' loss from its initial coefficients. Each ``evaluate`` call batches all series."""
    solvers = [
        DampedNewtonSolver(coefs, evaluation)
        for coefs, evaluation in zip(
            initial_coefs, evaluate(initial_coefs), strict=True
        )
    ]
    for _ in range(MAX_PASSES):
        if all(solver.is_done(threshold) for solver in solvers):
            return solvers
        candidates = [solver.coefficients + solver.step() for solver in solvers]
        for solver, coefficients, evaluation in zip(
            solvers, candidates, evaluate(candidates), strict=True
        ):
            if not solver.is_done(threshold):
                solver.consider(coefficients, evaluation)
    raise ArithmeticError(f"the Huber fit did not converge in {MAX_PASSES} passes")


def fit_huber(
    points: DataFrame, initial_fits: Sequence[Polynomial], threshold: float
) -> list[tuple[Polynomial, float]]:
    """Fit ``y`` on ``x`` for each ``series`` 0, 1, ... of ``points``; return each polynomial with its mean loss.

    Each initial fit supplies the degree, the starting coefficients and, through its domain, the range of x. That range
    is mapped to [-1, 1] to keep the problem well conditioned.
    """
    if not initial_fits:
        return []
    num_coefs = len(initial_fits[0].coef)

    # Each series reads its offset, scale and coefficients from a single array, so all passes reuse the generated code.
    params = [
        F.get("parameters", F.col("series") * (num_coefs + 2) + index)
        for index in range(num_coefs + 2)
    ]
    powers = [F.lit(1.0)]
    for _ in range(2 * num_coefs - 2):
        powers.append(powers[-1] * F.col("t"))
    residual = F.col("residual")
    abs_residual = F.abs("residual")
    clipped = F.greatest(F.least(residual, F.lit(threshold)), F.lit(-threshold))
    is_inlier = abs_residual <= threshold
    weights = {
        "pull": (clipped, num_coefs),
        "inner": (is_inlier.cast("double"), len(powers)),
        "outer": (
            F.when(is_inlier, 0.0).otherwise(threshold / abs_residual),
            len(powers),
        ),
    }
    aggs = [F.count("*"), F.sum(clipped * (residual - clipped / 2))]
    aggs += [
        F.array(*[F.sum(weight * power) for power in powers[:num_terms]])
        for weight, num_terms in weights.values()
    ]
    scaled_x = params[0] + params[1] * F.col("x")
    residual_expr = F.col("y") - sum_of(
        coef * power for coef, power in zip(params[2:], powers, strict=False)
    )

    def evaluate(coefficients: Sequence[np.ndarray]) -> list[LossEvaluation]:
        values = [
            value
            for fit, coefs in zip(initial_fits, coefficients, strict=True)
            for value in (*fit.mapparms(), *coefs)
        ]
        rows = (
            points.withColumn("parameters", constant_array(values))
            .withColumn("t", scaled_x)
            .withColumn("residual", residual_expr)
            .groupBy("series")
            .agg(*aggs)
            .collect()
        )
        return [
            LossEvaluation(count, loss, *map(np.array, moments))
            for _, count, loss, *moments in sorted(rows)
        ]

    solvers = minimise(evaluate, [fit.coef for fit in initial_fits], threshold)
    return [
        (
            Polynomial(solver.coefficients, fit.domain),
            solver.best.loss / solver.best.count,
        )
        for fit, solver in zip(initial_fits, solvers, strict=True)
    ]
