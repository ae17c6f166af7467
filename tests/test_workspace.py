from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from reelgauge.session import run_concurrently
from reelgauge.sizing import broadcast_limit, size_of, spread
from reelgauge.workspace import checkpoint, materialize, scratch_folder, shared_folder


def session_without_shared_folder(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session_without_shared_folder("local[2]")
    shared_dir = shared_folder(spark)
    assert Path(shared_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")
    assert all(
        shared_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_size_estimate_includes_nested_strings_and_matches_for_checkpoint_and_materialize(
    spark,
):
    df = spark.range(10).selectExpr(
        "id", "array(struct(map(1, repeat('字', 1000)) AS texts), NULL) AS nested"
    )
    assert (
        size_of(checkpoint(df))
        == size_of(materialize(df, "rows"))
        == pytest.approx(30_000, rel=0.05)
    )
    assert size_of(checkpoint(df.filter("id < 0").groupBy("id").count())) == 0


@pytest.mark.parametrize(
    ("threshold", "limit"), [("64MB", 2**26), ("10485760b", 10 * 2**20), ("-1", 2**20)]
)
def test_broadcast_limit_uses_session_threshold(spark, threshold, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert broadcast_limit(session) == limit


def test_repartitions_only_large_inputs_with_few_files(spark, tmp_path):
    def is_repartitioned(num_rows, num_files):
        path = str(tmp_path / f"{num_rows}-{num_files}")
        spark.range(0, num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS id"
        ).write.parquet(path)
        df = spark.read.parquet(path)
        return spread(df, "id") is not df

    assert is_repartitioned(200_000, num_files=1)
    assert not is_repartitioned(
        200_000, num_files=spark.sparkContext.defaultParallelism
    )
    assert not is_repartitioned(100, num_files=1)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
