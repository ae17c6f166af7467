"""Closed-form least-squares polynomial fits of degree up to two over x = 0, 1, ..., n - 1.

On an evenly spaced index the polynomials ``1``, ``2x - (n-1)`` and ``6x² - 6(n-1)x + (n-1)(n-2)`` are orthogonal
(Forsythe, 1957), so each coefficient is a single ratio and there is no linear system to solve. A fit needs only four
sums, which lets one aggregation or window fit millions of series at once.

Arguments are Spark SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

DEGREES = (0, 1, 2)


def moment_sums(x: str, y: str, window: WindowSpec | None = None) -> dict[str, Column]:
    """Return the aggregates ``n``, ``sum_y``, ``sum_xy`` and ``sum_xxy``, for a ``groupBy`` or over a window."""
    sums = {
        "n": F.expr(f"count({y})"),
        "sum_y": F.expr(f"sum(double({y}))"),
        "sum_xy": F.expr(f"sum(double({y}) * ({x}))"),
        "sum_xxy": F.expr(f"sum(double({y}) * ({x}) * ({x}))"),
    }
    return (
        sums
        if window is None
        else {name: agg_expr.over(window) for name, agg_expr in sums.items()}
    )


def coefficients(degree: int | str) -> dict[str, Column]:
    """Compute ``b0``, ``b1`` and ``b2`` of ``b0 + b1*x + b2*x²`` from the :func:`moment_sums` columns.

    A quadratic through two points is underdetermined, so the fit minimizes ``b1² + b2²``, giving ``b1 = b2``.
    """
    if isinstance(degree, int) and degree not in DEGREES:
        raise ValueError(f"degree must be one of {DEGREES}, got {degree}")
    linear = "(2 * sum_xy - (n - 1) * sum_y) * 6 / (double(n) * (n * n - 1))"
    quadratic = "(6 * sum_xxy - 6 * (n - 1) * sum_xy + (n - 1) * (n - 2) * sum_y) * 30"
    quadratic += " / (double(n) * (n * n - 1) * (n * n - 4))"
    slope = f"IF({degree} >= 1 AND n >= 2, {linear}, 0)"
    b2 = f"CASE WHEN {degree} < 2 THEN 0 WHEN n >= 3 THEN {quadratic} ELSE {slope} / 2 END"
    return {
        "b0": F.expr(
            f"(sum_y - {slope} * (n * (n - 1) / 2) + {b2} * (double(n) * (n - 1) * (n - 2) / 6)) / n"
        ),
        "b1": F.expr(f"{slope} - {b2} * (n - 1)"),
        "b2": F.expr(b2),
    }


def fitted_value(x: str) -> Column:
    """Evaluate the polynomial with coefficient columns ``b0``, ``b1`` and ``b2`` at ``x``."""
    return F.expr(f"b0 + ({x}) * (b1 + ({x}) * b2)")


def quadratic_leverage(x: str) -> Column:
    """Return the variance at ``x`` of a quadratic fitted to ``n >= 3`` points, in units of the noise variance."""
    linear = f"2D * ({x}) - (n - 1)"
    quadratic = f"6D * ({x}) * ({x} - (n - 1)) + (n - 1) * (n - 2)"
    return F.expr(
        f"(1 + (3 * pow({linear}, 2) + 5 * pow({quadratic}, 2) / (n * n - 4)) / (n * n - 1)) / n"
    )
