from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelgauge.sources.versioned import VersionedTable
from tests.builders import frame, collect_sorted_rows

SCHEMA = "key string, value bigint"


def make_key_value_df(spark, values):
    return frame(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def test_upserts_and_compactions_match_dict_semantics(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"], max_deltas=2)
    rng, expected = random.Random(4), {}
    assert table.read().isEmpty()
    for version in range(9):
        updates = {
            key: version
            for key in rng.sample([None, "", "a", "b", "c"], rng.randrange(4))
        }
        table.add(make_key_value_df(spark, updates))
        assert dict(collect_sorted_rows(table.read(before=version))) == expected
        expected |= updates
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_key_value_df(spark, expected)
        )
    assert table.next_version() == 9
    assert len(list(tmp_path.iterdir())) <= 6


def test_small_deltas_are_compacted_without_rewriting_a_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"], max_deltas=2)
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "xxhash64(id) AS value")
    )
    for version in range(1, 8):
        table.add(make_key_value_df(spark, {"0": version, str(version): version}))
    assert [path.name for path in tmp_path.glob("*-full")] == ["0000000000-0000-full"]
    assert table.read().count() == 20_000
    assert collect_sorted_rows(
        table.lookup(make_key_value_df(spark, dict.fromkeys("0147x")), "key")
    ) == [("0", 7), ("1", 1), ("4", 4), ("7", 7)]


def test_failed_or_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    table.add(make_key_value_df(spark, {"a": 1}))
    with pytest.raises(PySparkException):
        table.add(spark.range(4).selectExpr("'a' AS key", "10 DIV (3 - id) AS value"))
    no_marker_writer = make_key_value_df(spark, {"a": 5}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "0000000001-0001-full"))
    assert (collect_sorted_rows(table.read()), table.next_version()) == ([("a", 1)], 1)

    table.add(make_key_value_df(spark, {"b": 2}))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_rewriting_a_version_supersedes_the_previous_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"], max_deltas=1)
    for version in (0, 0, 1, 1, 2, 2):
        table.accumulate(
            make_key_value_df(spark, {None: 1, str(version): 10}),
            F.sum("value").alias("value"),
            version=version,
        )
    assert collect_sorted_rows(table.read()) == [
        ("0", 10),
        ("1", 10),
        ("2", 10),
        (None, 3),
    ]
    assert collect_sorted_rows(table.read_written(2)) == [("2", 10), (None, 3)]


def test_table_without_keys_appends_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, max_deltas=1)
    for _ in range(3):
        table.add(make_key_value_df(spark, {"a": 1}))
    assert collect_sorted_rows(table.read()) == [("a", 1)] * 3


def test_cleanup_preserves_folders_from_previous_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        make_key_value_df(spark, {"old": 1})
    )
    [previous_run_dir] = tmp_path.iterdir()
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for value in range(4):
        table.replace(make_key_value_df(spark, {"new": value}))
    assert collect_sorted_rows(table.read()) == [("new", 3)]
    assert previous_run_dir.exists()
    assert len(list(tmp_path.iterdir())) == 3


def test_small_batch_reads_only_matching_buckets(large_spark, tmp_path, monkeypatch):
    # Parquet footers dominate files this small, so two deltas would otherwise look like a quarter of the table.
    monkeypatch.setattr("reelgauge.sources.versioned.REWRITE_SHARE", 10)
    table = VersionedTable(
        large_spark, str(tmp_path), SCHEMA, keys=["key"], max_deltas=2, bucket_by="key"
    )
    table.replace(
        large_spark.range(600).selectExpr(
            "nullif(string(id), '0') AS key", "id AS value"
        )
    )
    batch_df = make_key_value_df(large_spark, {"7": 1, None: 1})
    bucket_files = table.lookup(batch_df, "key").inputFiles()
    assert (len(table.read().inputFiles()), len(bucket_files)) == (16, 2)
    assert collect_sorted_rows(table.read_buckets(batch_df), "key", "value") == [
        ("7", 7),
        (None, 0),
    ]

    # Corrupt all other buckets; batch writes and delta compaction must still succeed.
    for file in tmp_path.glob("*/*/*.parquet"):
        if not any(
            path.endswith(f"{file.parent.name}/{file.name}") for path in bucket_files
        ):
            file.write_text("spoilt by the test")
    for _ in range(3):
        table.accumulate(batch_df, F.sum("value").alias("value"))
    assert collect_sorted_rows(table.read_buckets(batch_df), "key", "value") == [
        ("7", 10),
        (None, 3),
    ]
