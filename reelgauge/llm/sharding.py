"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Growing from ``n``
to ``n + 1`` shards moves about ``1 / (n + 1)`` of the rows, all to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import sql_name
from reelgauge.llm.corpus import (
    restore_input_columns,
    deduplicate_by_id,
    prefix_input_columns,
)
from reelgauge.operators.ordering import with_running_aggregates
from reelgauge.sizing import shuffle_partitions

# The published algorithm uses the 64-bit linear congruential generator (LCG) state * LCG_MULTIPLIER + 1.
LCG_MULTIPLIER = 2862933555777941757

# A key needs about ln(num_shards) jumps. Even with 2**31 shards, the probability of hitting this limit is below 1e-50.
MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1


def _next_state(state: Column) -> Column:
    """Advance the LCG one step modulo 2**64, using 32-bit halves because a direct multiplication would overflow."""
    multiplier_low = (LCG_MULTIPLIER + 2**31) % 2**32 - 2**31
    multiplier_high = (LCG_MULTIPLIER - multiplier_low) >> 32
    high = F.shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    low_product = low * multiplier_low + 1
    high_product = (
        high * multiplier_low + low * multiplier_high + F.shiftright(low_product, 32)
    )
    return F.shiftleft(high_product, 32).bitwiseOR(low_product.bitwiseAND(_LOW_32_MASK))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit ``key``, matching the published algorithm. A null key returns null."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be between 1 and 2**31 - 1, got {num_shards}"
        )

    def jump(acc: Column, _: Column) -> Column:
        next_shard = F.floor(
            (acc.shard + 1) * (float(2**31) / (F.shiftrightunsigned(acc.state, 33) + 1))
        )
        next_acc = F.struct(
            next_shard.alias("shard"), _next_state(acc.state).alias("state")
        )
        return F.when(next_shard >= num_shards, acc).otherwise(next_acc)

    # Wrap the key in an array so it is evaluated only once, although the first step references it several times.
    initial = F.struct(
        F.lit(0).cast("long").alias("shard"),
        F.transform(F.array(key), _next_state)[0].alias("state"),
    )
    jumps = F.array_repeat(F.lit(0), min(num_shards, MAX_JUMPS))
    return F.aggregate(jumps, initial, jump, lambda acc: acc.shard.cast("int"))


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for any key, including null. Keys are hashed as strings, so type widening moves no rows."""
    return jump_hash(
        F.xxhash64(
            (F.col(sql_name(key)) if isinstance(key, str) else key).cast("string")
        ),
        num_shards,
    )


def assign_shards(
    docs: DataFrame, num_shards: int, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Assign each document a ``shard`` based on the ``key`` column, and a contiguous, zero-based ``slot`` within it.

    Slots are ordered by a hash of ``doc_id``, giving each shard a pseudorandom order independent of the input order.
    They are numbered in hash-range blocks, so no task processes a whole shard, even if the key is heavily skewed.

    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the row with the greatest ``content``. Existing
    ``shard`` and ``slot`` columns are overwritten, and all other columns pass through unchanged. Empty input gives an
    empty result.
    """
    sort_key = F.xxhash64(F.lit("slot"), F.col("doc_id").cast("long")).alias("draw")
    sharded = prefix_input_columns(
        deduplicate_by_id(docs, content=content),
        "doc_id",
        shard_for_key(key, num_shards).alias("shard"),
        sort_key,
    )
    block_bits = max(1, (16 * shuffle_partitions(docs) // num_shards).bit_length())
    block = F.shiftright("draw", 64 - block_bits)
    numbered = with_running_aggregates(
        sharded,
        {"slot": F.lit(1)},
        by=["shard"],
        order=[F.asc("draw"), F.asc("doc_id")],
        block=block,
    )
    return restore_input_columns(
        numbered.withColumn("slot", F.col("slot") - 1), "shard", "slot"
    )


def rows_to_move(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows whose shard changes with the number of shards, with ``shard`` and ``new_shard``. Nothing is shuffled."""
    sharded = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded.filter("shard != new_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new path, partitioned by shard. Each file holds a range of slots."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
