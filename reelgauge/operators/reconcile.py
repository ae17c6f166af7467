"""Reconcile dump contents against the stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import sql_name, sql_string, struct_of
from reelgauge.operators.joins import might_contain
from reelgauge.schema import TableSpec
from reelgauge.workspace import materialize


def reconcile(
    dumped: DataFrame, stored: DataFrame, table: TableSpec, position_cols: Sequence[str]
) -> DataFrame:
    """Compare each primary key's first dump row, ordered by ``position_cols``, with its stored row.

    ``status`` is 'dump_only', 'table_only', 'same' or 'changed'; ``changed_columns`` lists the differing columns in
    schema order. Comparison is exact and null-safe. A Bloom filter limits the shuffle to just the key for most stored
    rows that are in no dump; it becomes less effective once the dumps hold many millions of keys.
    """
    primary_key = list(table.keys[0])
    value_cols = [name for name in table.names if name not in primary_key]
    values = struct_of(value_cols)
    deduplicated = materialize(
        dumped.groupBy(*primary_key).agg(
            F.min_by(values, F.struct(*position_cols)).alias("dumped")
        ),
        "dumped",
    )
    might_be_in_dump = might_contain(deduplicated, primary_key)
    stored = stored.select(
        *primary_key,
        F.lit(True).alias("is_stored"),
        F.when(might_be_in_dump, values).alias("stored"),
    )
    joined = deduplicated.join(stored, primary_key, "full")
    diff_exprs = [
        f"IF({sql_name('dumped', name)} <=> {sql_name('stored', name)}, NULL, {sql_string(name)})"
        for name in value_cols
    ]
    changed_columns = F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")
    status = (
        F.when(F.col("is_stored").isNull(), "dump_only")
        .when(F.col("dumped").isNull(), "table_only")
        .when(F.col("dumped") == F.col("stored"), "same")
        .otherwise("changed")
    )
    return joined.withColumn("status", status).select(
        *primary_key,
        "status",
        F.when(F.col("status") == "changed", changed_columns).alias("changed_columns"),
    )
