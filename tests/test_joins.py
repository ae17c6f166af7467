from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelgauge.operators.joins import skew_aware_join, build_key_filter, might_contain
from reelgauge.workspace import checkpoint
from tests.builders import frame, collect_sorted_rows
from tests.conftest import LARGE_DATA_SETTINGS

ROWS = [
    {"id": n, "key": None if n % 7 == 0 else "hot" if n % 3 else f"k{n}"}
    for n in range(900)
]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_rows_without_duplicates(either_spark, how):
    df = frame(either_spark, ROWS, "id bigint, key string")
    lookup_df = checkpoint(df.filter("id != 3").groupBy("key").count())
    keys = [row["key"] for row in ROWS]
    expected = [
        (row["id"], row["key"], keys.count(row["key"]) if row["id"] != 3 else None)
        for row in ROWS
    ]
    joined_df = skew_aware_join(
        df, lookup_df, ["key"], load="count", spread_by="id", how=how
    )
    assert collect_sorted_rows(joined_df) == [
        row for row in expected if how == "left" or row[2]
    ]


@pytest.mark.parametrize("hash_join_bytes", [0, 2**30])
def test_hot_key_spans_partitions_when_lookup_is_too_large_to_broadcast(
    large_spark, monkeypatch, hash_join_bytes
):
    monkeypatch.setattr("reelgauge.operators.joins.HASH_JOIN_BYTES", hash_join_bytes)
    df = frame(large_spark, ROWS, "id bigint, key string")
    joined_df = skew_aware_join(
        df, checkpoint(df.groupBy("key").count()), ["key"], load="count", spread_by="id"
    )
    partition_ids = [
        pid
        for key, pid in collect_sorted_rows(
            joined_df.select("key", F.spark_partition_id())
        )
        if key == "hot"
    ]
    assert len(partition_ids) == sum(row["key"] == "hot" for row in ROWS)
    assert max(map(partition_ids.count, set(partition_ids))) < 0.7 * len(partition_ids)


@pytest.mark.parametrize("hot_key", ["NULL", "-1"])
def test_unmatched_hot_key_does_not_skew_partitions(large_spark, hot_key):
    session = large_spark.newSession()
    settings = LARGE_DATA_SETTINGS | {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    df = session.range(30_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup_df = checkpoint(
        session.range(5_000).selectExpr("id AS key", "true AS found")
    )
    joined_df = skew_aware_join(df, lookup_df, ["key"], spread_by="id", how="left")
    partition_counts = collect_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("found"))
    )
    assert sum(match_count for *_, match_count in partition_counts) == 20_000
    assert max(row_count for _, row_count, _ in partition_counts) < 2 * 30_000 / 16


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(20_000).filter(might_contain(spark.range(2_000), ["id"]))
    assert (
        filtered_df.filter("id < 2000").count() == 2_000 and filtered_df.count() < 3_500
    )


@pytest.mark.parametrize("wanted", [[], [None], [5, 5, 90, None, 1_000]])
def test_key_filter_keeps_each_matching_row_once(either_spark, wanted):
    keys_df = frame(either_spark, [{"id": key} for key in wanted], "id bigint")
    filtered_df = either_spark.range(100).transform(build_key_filter(keys_df, "id"))
    assert collect_sorted_rows(filtered_df) == [(n,) for n in range(100) if n in wanted]
