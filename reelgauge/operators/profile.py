"""Column-level data profiling, to find missing and anomalous values before analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from reelgauge.functions.columns import sql_name


def _value_size(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.char_length(value).cast("long")
    if isinstance(field.dataType, TimestampType):
        return F.unix_seconds(value)
    if isinstance(field.dataType, IntegralType):
        return value.cast("long")
    raise TypeError(
        f"cannot profile column {field.name} of type {field.dataType.simpleString()}"
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    return (
        df.groupBy(F.col(sql_name(field.name)).alias("value"))
        .agg(F.count("*").alias("rows"))
        .select("rows", _value_size(F.col("value"), field).alias("size"))
        .selectExpr(
            "coalesce(sum(rows), 0) AS row_count",
            "coalesce(sum(IF(size IS NULL, rows, 0)), 0) AS null_count",
            "count(size) AS distinct_count",
            "coalesce(sum(IF(size = 0, rows, 0)), 0) AS zero_count",
            "coalesce(sum(IF(size < 0, rows, 0)), 0) AS negative_count",
            "min(size) AS min_size",
            "max(size) AS max_size",
        )
        .select(F.lit(field.name).alias("column_name"), "*")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, exact distinct, zero-size and negative-size counts, and its min and max size.

    A value's size is the integer itself, a string's length in code points or a timestamp's epoch seconds. Each column
    is scanned and aggregated separately, so a task holds only part of one column's distinct values, however wide the
    table. Column pruning means columnar files are still read only once in total; materialize ``df`` first if it is
    expensive to compute.
    """
    return reduce(DataFrame.union, [_profile_column(df, field) for field in df.schema])
