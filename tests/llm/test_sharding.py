from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelgauge.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    shard_for_key,
    write_shards,
)
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, make_dirty_documents

SHARD_COUNTS = (1, 2, 8, 9, 1_000, 2**31 - 1)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(4)
    keys = sorted(
        [
            0,
            1,
            -1,
            -(2**63),
            2**63 - 1,
            2**32 - 1,
            *[rng.randrange(-(2**63), 2**63) for _ in range(500)],
        ]
    )
    df = frame(spark, [{"key": key} for key in [*keys, None]], "key long")
    actual = collect_sorted_rows(
        df.select(
            "key", *[jump_hash(F.col("key"), n).alias(str(n)) for n in SHARD_COUNTS]
        )
    )
    assert actual[:-1] == [
        (key, *[reference_jump_hash(key, n) for n in SHARD_COUNTS]) for key in keys
    ]
    assert set(actual[-1]) == {None}


def test_adding_shard_moves_rows_evenly_and_only_to_new_shard(spark):
    docs = spark.range(18_000).toDF("doc_id")
    move_counts = Counter(
        collect_sorted_rows(rows_to_move(docs, 8, 9), "shard", "new_shard")
    )
    assert move_counts == {
        (shard, 8): pytest.approx(250, rel=0.25) for shard in range(8)
    }
    assert docs.filter(
        shard_for_key("doc_id", 8) != shard_for_key(F.col("doc_id").cast("int"), 8)
    ).isEmpty()


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, large_spark, tmp_path
):
    texts = assign_doc_ids(EDGE_CASE_TEXTS * 40)
    docs = make_dirty_documents(spark, texts)
    sharded_df = assign_shards(docs.withColumn("Slot", F.lit("old")), 8)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert dict(collect_sorted_rows(sharded_df, "doc_id", "text")) == texts
    slots = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots[shard].append(slot)
    assert slots == {shard: list(range(len(slots[shard]))) for shard in range(8)}

    write_shards(
        assign_shards(make_dirty_documents(large_spark, texts).repartition(7), 8),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")


def test_slot_assignment_spreads_hot_key_across_partitions(large_spark):
    docs = large_spark.range(3_000).selectExpr(
        "id AS doc_id", "'' AS text", "string(NULL) AS source"
    )
    rows = collect_sorted_rows(
        assign_shards(docs, 2, key="source").select(
            "slot", "shard", F.spark_partition_id()
        )
    )
    assert [row[:2] for row in rows] == [(slot, rows[0][1]) for slot in range(3_000)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 2_000


def test_zero_shards_raises_value_error(spark):
    with pytest.raises(ValueError, match="number of shards"):
        shard_for_key("doc_id", 0)
