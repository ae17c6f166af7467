"""Hash partitioning by key, so that looking up a few keys does not require a full table scan.

A key's *bucket* is the top ``BUCKET_BITS`` bits of its hash. Each write partitions by as many of those bits as its row
count requires, so small writes are neither partitioned nor shuffled. A partition id is those bits prefixed with a 1 bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.sources import files

BUCKET_BITS = 14
ROWS_PER_FOLDER_SETTING = "spark.reelgauge.rowsPerBucket"

_FOLDER_COLUMN = "_bucket"


def bucket_of(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BUCKET_BITS).cast("int")


def apply_bucket_layout(
    df: DataFrame, key: str, order: Sequence[str]
) -> tuple[DataFrame, str | None]:
    """Hash-partition ``df`` by ``key`` for writing and sort each partition by ``order``.

    Return the DataFrame and its partition column. Small inputs are returned unchanged, with ``None`` as the column.
    """
    rows_per_partition = int(
        df.sparkSession.conf.get(ROWS_PER_FOLDER_SETTING, "200000")
    )
    num_bits = min((df.count() // rows_per_partition).bit_length(), BUCKET_BITS)
    if num_bits == 0:
        return df, None
    bucketed_df = df.withColumn(
        _FOLDER_COLUMN,
        F.shiftright(bucket_of(key) + 2**BUCKET_BITS, BUCKET_BITS - num_bits),
    )
    return (
        bucketed_df.repartition(2**num_bits, _FOLDER_COLUMN).sortWithinPartitions(
            _FOLDER_COLUMN, *order
        ),
        _FOLDER_COLUMN,
    )


def find_bucket_folders(
    lookup_df: DataFrame, key: str, paths: Sequence[str]
) -> list[str]:
    """Prune ``paths`` to the partition directories that may contain a ``key`` value from ``lookup_df``.

    ``lookup_df`` should be materialized. Unpartitioned paths are always included.
    """
    prefix = f"{_FOLDER_COLUMN}="
    partitions_by_path = {
        path: {
            name
            for name in files.list_names(lookup_df.sparkSession, path)
            if name.startswith(prefix)
        }
        for path in paths
    }
    if not any(partitions_by_path.values()):
        return list(paths)
    bucket_rows = lookup_df.select(bucket_of(key) + 2**BUCKET_BITS).distinct().collect()
    candidates = {
        f"{prefix}{bucket >> shift}"
        for (bucket,) in bucket_rows
        for shift in range(BUCKET_BITS)
    }
    unpartitioned_paths = [path for path in paths if not partitions_by_path[path]]
    return unpartitioned_paths + [
        files.join_path(path, name)
        for path in paths
        for name in sorted(partitions_by_path[path] & candidates)
    ]
