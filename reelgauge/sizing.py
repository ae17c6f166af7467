"""DataFrame size measurement, used to decide when to broadcast and when to process data in a single task."""

from __future__ import annotations

import re
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelgauge.functions.columns import sql_name

SINGLE_TASK_LIMIT_SETTING = "spark.reelgauge.singleTaskLimitBytes"
BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Spark's default input split size (spark.sql.files.maxPartitionBytes).
SPLIT_BYTES = 128 * 2**20

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 16L, (size, item) -> size + {_value_size_sql('item', data_type.elementType)}), 8)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({value_sql})", ArrayType(entry_type))
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *[
                    _value_size_sql(
                        f"{value_sql}.{sql_name(field.name)}", field.dataType
                    )
                    for field in data_type
                ],
            ]
        )
    return "8"


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``df`` in bytes."""
    size_exprs = [
        _value_size_sql(sql_name(field.name), field.dataType) for field in df.schema
    ]
    return F.expr(f"coalesce(sum({' + '.join(['8L', *size_exprs])}), 0) AS bytes")


def record_size(materialized_df: DataFrame, size_bytes: int) -> None:
    """Cache a size measured while writing the DataFrame, so that :func:`size_of` can skip its scan."""
    _size_cache[materialized_df] = size_bytes


def size_of(materialized_df: DataFrame) -> int:
    """Return the uncompressed size of a materialized DataFrame in bytes."""
    if materialized_df not in _size_cache:
        _size_cache[materialized_df] = materialized_df.agg(
            total_bytes(materialized_df)
        ).collect()[0][0]
    return _size_cache[materialized_df]


def _parse_byte_size(size: str) -> int:
    """Parse a Spark config size string, such as ``-1``, ``64m`` or ``10485760b``, into bytes."""
    match = re.fullmatch(r"(-?\d+)([kmgt]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size in bytes")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t"].index(match[2])


def single_task_limit(spark: SparkSession) -> int:
    return _parse_byte_size(spark.conf.get(SINGLE_TASK_LIMIT_SETTING, "1m"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the larger of Spark's broadcast threshold and the single-task limit.

    The library compares measured sizes against this limit, whereas the planner only has estimates.
    """
    return max(
        _parse_byte_size(spark.conf.get(BROADCAST_LIMIT_SETTING)),
        single_task_limit(spark),
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is too small to be worth processing in parallel."""
    return size_of(materialized_df) <= single_task_limit(materialized_df.sparkSession)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    return size_of(materialized_df) <= broadcast_limit(materialized_df.sparkSession)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if the input is a few small files, which would leave cores idle.

    Tiny inputs, and inputs with at least one file or full-sized split per core, are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        single_task_limit(df.sparkSession) < estimated_bytes < num_cores * SPLIT_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, *keys)
    return df
