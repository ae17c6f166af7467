"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import sql_name
from reelgauge.functions.numbers import constant_array
from reelgauge.sizing import (
    broadcast_limit,
    fits_broadcast,
    shuffle_partitions,
    size_of,
    total_bytes,
)
from reelgauge.workspace import checkpoint

# A skewed key is salted into splits a quarter the size of an average shuffle partition, unless those would be tiny.
SPLITS_PER_PARTITION = 4
MIN_SPLIT_ROWS = 32

# A shuffle hash join avoids a sort but cannot spill, so it is used only up to this many lookup bytes per task.
HASH_JOIN_BYTES = 32 * 2**20

# 2 MiB of 64-bit words.
MAX_BITMAP_WORDS = 2**18


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which null matches null. Join keys appear once, from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{sql_name(key)} <=> {sql_name(alias)}" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def with_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row, using a scalar subquery."""
    with_struct = df.withColumn("_summary", summary.select(F.struct("*")).scalar())
    return with_struct.select(*df.columns, "_summary.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def build_key_filter(lookup: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that keeps the rows of a large table whose non-null ``key`` is in the materialized ``lookup``.

    The key range is pushed down to the scan for file skipping, and the keys are broadcast if small enough, so a small
    batch can be looked up without shuffling the table.
    """
    keys = lookup.select(key).filter(F.col(key).isNotNull())
    [(min_key, max_key, size_bytes)] = keys.agg(
        F.min(key), F.max(key), total_bytes(keys)
    ).collect()
    keys = (
        F.broadcast(keys)
        if size_bytes <= broadcast_limit(lookup.sparkSession)
        else keys.distinct()
    )
    return lambda df: df.filter(F.col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )


def might_contain(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that is true whenever the values of ``keys`` occur in the materialized ``lookup``.

    It uses one hash function and 16 bits per lookup row, for a false positive rate of about 6%. The bitmap is capped
    at ``MAX_BITMAP_WORDS``, so the rate rises beyond a million rows.
    """
    num_words = min(lookup.count() // 4 + 1, MAX_BITMAP_WORDS)
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * num_words)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    nonzero_words = (
        lookup.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return (
        F.get(constant_array(bitmap.tolist(), "bigint"), word_index).bitwiseAND(
            bit_mask
        )
        != 0
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], load: str | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, each with the number of salt buckets it needs as ``_salts``.

    If ``load`` is given, ``df`` is already aggregated to one row per key and that column holds the row count. The
    keys' row fractions sum to one, so the checkpointed result has at most a few rows per shuffle partition and can
    always be broadcast.
    """
    if load is None:
        df = df.groupBy(*keys).agg(F.count("*").alias("_load"))
        load = "_load"
    row_fraction = F.col(load) / df.agg(F.sum(load)).scalar()
    num_splits = F.least(
        row_fraction * (SPLITS_PER_PARTITION * shuffle_partitions(df)),
        F.col(load) / MIN_SPLIT_ROWS,
    )
    return checkpoint(
        df.select(*keys, F.ceil(num_splits).alias("_salts")).filter(F.col("_salts") > 1)
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    load: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table on null-safe keys, using a broadcast or salting to handle skew.

    ``lookup`` must be materialized and have one row per key. A small lookup is broadcast, so ``df`` is not shuffled.
    A large one uses a shuffle join, with each key salted in proportion to its share of the rows, whether or not it is
    in the lookup. ``spread_by`` names the column hashed to get the salt; it should vary among rows with the same key.

    Detecting skew takes an extra pass over the keys of ``df``. If the lookup was aggregated from ``df`` and includes
    all its frequent keys, set ``load`` to the lookup's row count column to skip that pass.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), keys, how)

    skewed_keys = F.broadcast(
        find_skewed_keys(lookup, keys, load) if load else find_skewed_keys(df, keys)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = null_safe_join(df, skewed_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    salted_lookup = null_safe_join(lookup, skewed_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    strategy = (
        "shuffle_hash"
        if size_of(lookup) / shuffle_partitions(df) <= HASH_JOIN_BYTES
        else "merge"
    )
    return null_safe_join(
        salted_df.drop("_salts"),
        salted_lookup.drop("_salts").hint(strategy),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
