"""Logarithmic scales, exact binning and constant arrays."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIGINT = 2**63 - 1
CELLS_PER_DECADE = 10

# The smallest positive double is 2**-1074, so adding this keeps every base-2 logarithm above zero.
_LOG2_OFFSET = 1_076


def log_scale(count: Column) -> Column:
    """Return the base-10 logarithm of a count, or null if the count is not positive."""
    return F.log10(count)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", dividend, divisor)


def hash_uniform(seed: int, *key_columns: str) -> Column:
    """Hash the key columns to a pseudo-random number between 0 and 1 that is stable across row order and retries."""
    return F.xxhash64(F.lit(seed), *key_columns) / 2.0**64 + 0.5


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array, passed to the JVM as a single JSON string regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _max_count_below_cell(cell: int) -> int:
    """Return the largest bigint below ``10 ** (cell / 10)``, using exact integer powers."""
    return bisect_left(
        range(1, MAX_BIGINT + 1), 10**cell, key=lambda count: count**CELLS_PER_DECADE
    )


def log_cell(count: Column) -> Column:
    """Return the largest ``k`` with ``10 ** (k / 10) <= count``, for a positive integer count.

    The logarithm is only used to find the nearest cell edge. An integer comparison then picks the side, so
    floating-point error never puts a count on or near an edge in the wrong cell.
    """
    edges = range(CELLS_PER_DECADE * len(str(MAX_BIGINT)) + 1)
    nearest_edge = F.rint(F.log10(count) * CELLS_PER_DECADE).cast("int")
    is_below_edge = count <= F.get(
        constant_array(map(_max_count_below_cell, edges), "bigint"), nearest_edge
    )
    return nearest_edge - is_below_edge.cast("int")


def log_bucket(value: Column, steps_per_doubling: int = 256) -> Column:
    """Map any number to an order-preserving bucket: ``a <= b`` implies ``log_bucket(a) <= log_bucket(b)``.

    Buckets have equal width on a logarithmic scale, which spreads heavy-tailed values over a bounded number of buckets
    without scanning the data first.
    """
    bucket = F.floor(
        (F.log2(F.abs(value.cast("double"))) + _LOG2_OFFSET) * steps_per_doubling
    )
    return F.when(value > 0, bucket).when(value < 0, -bucket).when(value == 0, 0)


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Assign an integer to one of ``num_bins`` equal-width bins over ``[low, high]``, using exact integer arithmetic.

    A value on an inner edge goes in the upper bin and ``high`` in the last. A zero-width range returns the middle bin.
    """
    offset = value.cast("long") - low
    span = high.cast("long") - low
    bin_index = F.least(integer_divide(offset * num_bins, span), F.lit(num_bins - 1))
    return F.when(span == 0, num_bins // 2).otherwise(bin_index).cast("int")
