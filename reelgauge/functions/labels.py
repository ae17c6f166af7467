"""Number formatting for chart labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


class LabelStyle(NamedTuple):
    prefix: str
    unit: int
    decimals: int
    suffix: str


LABEL_STYLES = {
    "wan": LabelStyle("", 10_000, 1, "万"),
    "percent": LabelStyle("", 1, 1, "%"),
    "r2": LabelStyle("R²=", 1, 2, ""),
}


def format_label(value: Column, style: str) -> Column:
    """Format as ``wan`` (tens of thousands, ``163.4万``), ``percent`` (``13.2%``) or ``r2`` (``R²=0.12``).

    Casting to decimal rounds half away from zero and avoids ``-0.0``. Returns null for null input.
    """
    if style not in LABEL_STYLES:
        raise ValueError(
            f"unknown label style {style!r}; choose from {sorted(LABEL_STYLES)}"
        )
    prefix, unit, decimals, suffix = LABEL_STYLES[style]
    return F.concat(
        F.lit(prefix),
        (value / unit).cast(DecimalType(38, decimals)).cast("string"),
        F.lit(suffix),
    )
