"""Test streaming jobs against their batch SQL definitions, with file-by-file input and mid-batch restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reelgauge.schema import VIDEO_OFFERS
from reelgauge.session import run_concurrently
from reelgauge.sources.tables import stream_table, table_path
from reelgauge.streaming.job import StreamJob
from reelgauge.streaming.totals import (
    CategoryStats,
    DailyStats,
    TopCreators,
    ViewForecast,
)
from reelgauge.streaming.trending import TrendingVideos
from reelgauge.workspace import checkpoint, materialize, shared_folder
from tests.builders import arrow_table, at, insert, make_offers, collect_sorted_rows


def write_input_file(input_dir, table_name, rows, file_index):
    """Write a Parquet input file with an mtime years older than earlier files, as if copied from an archive."""
    file = Path(table_path(str(input_dir), table_name), f"{file_index}.parquet")
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, file)
    os.utime(file, (1.7e9 - file_index * 1e8,) * 2)


def test_late_arriving_snapshot_can_remove_a_period_from_results(spark, tmp_path):
    def make_snapshot(hour, views):
        return {
            "offer_id": hour,
            "aid": 1,
            "insert_time": at(hours=hour),
            "view_count": views,
        }

    job = TrendingVideos(spark, str(tmp_path), period_days=1)
    job.process(
        make_offers(
            spark,
            [
                make_snapshot(2, 10),
                make_snapshot(3, 15),
                make_snapshot(50, 1),
                make_snapshot(51, 3),
            ],
        ),
        0,
    )
    assert collect_sorted_rows(job.result(), "views_gained") == [(2,), (5,)]
    job.process(make_offers(spark, [make_snapshot(1, 15)]), 1)
    assert collect_sorted_rows(job.result(), "views_gained") == [(2,)]


def test_running_job_publishes_after_every_batch(spark, tmp_path):
    def write_offer(offer_id, owner_name):
        offer = {
            "offer_id": offer_id,
            "received_at": at(),
            "aid": 1,
            "owner_name": owner_name,
            "view_count": 9 - offer_id,
        }
        write_input_file(
            tmp_path, "incoming_videos", arrow_table([offer], VIDEO_OFFERS), offer_id
        )

    write_offer(0, "before")
    job = TopCreators(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "incoming_videos"),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [(1, "before", 9, 1)]
        write_offer(1, "renamed")
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [(1, "renamed", 8, 1)]
    finally:
        query.stop()


def test_creator_enters_top_k_when_top_creator_views_decrease(spark, tmp_path):
    job = TopCreators(spark, str(tmp_path), k=1)
    videos = [
        {"offer_id": aid, "aid": aid, "owner_name": f"creator {aid}", "view_count": aid}
        for aid in range(50)
    ]
    job.process(make_offers(spark, videos), 0)
    job.process(make_offers(spark, [videos[49] | {"offer_id": 99, "view_count": 0}]), 1)
    assert collect_sorted_rows(job.result()) == [(1, "creator 48", 48, 1)]


def test_micro_batches_clean_up_intermediate_files_in_shared_folder(spark, tmp_path):
    # Keep references to the DataFrames so Spark's ContextCleaner cannot remove their files, as if it were disabled.
    retained_dfs = []

    class CheckpointingJob(StreamJob):
        def process(self, batch, batch_id):
            retained_dfs.extend(
                run_concurrently(
                    spark,
                    [lambda: checkpoint(batch), lambda: materialize(batch, "batch")],
                )
            )

        def result(self):
            return spark.range(0)

    def list_intermediate_paths():
        shared_dir = Path(shared_folder(spark).removeprefix("file:"))
        return {*shared_dir.glob("**/rdd-*"), *shared_dir.glob("batch-*")}

    for offer_id in range(30):
        write_input_file(
            tmp_path,
            "incoming_videos",
            arrow_table([{"offer_id": offer_id}], VIDEO_OFFERS),
            offer_id / 2,
        )
    paths_before = list_intermediate_paths()
    CheckpointingJob(spark, str(tmp_path / "job")).catch_up(
        stream_table(spark, str(tmp_path), "incoming_videos", 1)
    )
    assert len(retained_dfs) == 60 and list_intermediate_paths() <= paths_before
