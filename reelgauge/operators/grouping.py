"""Grouping-set and cube aggregations, labelled by level to distinguish subtotal rows from null grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Indexed by grouping_id(tname, pub_month).
GRAINS = ("category_month", "category", "month", "all")


def overall_and_by_category(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, both overall (``scope`` 'all', null ``tname``) and per ``tname`` (``scope`` 'category')."""
    scope = F.when(F.grouping("tname") == 1, "all").otherwise("category").alias("scope")
    grouped = df.groupingSets([[*keys], ["tname", *keys]], "tname", *keys).agg(
        scope, *aggregates
    )
    return grouped.select(
        "scope", *[name for name in grouped.columns if name != "scope"]
    )


def by_category_and_month(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over the cube of ``tname`` and ``pub_month``; ``grain`` identifies each row's aggregation level."""
    grain = F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain")
    grouped = df.cube("tname", "pub_month").agg(grain, *aggregates)
    return grouped.select(
        "grain", *[name for name in grouped.columns if name != "grain"]
    )
