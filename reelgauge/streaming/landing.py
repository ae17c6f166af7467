"""Streaming ingestion jobs that append dump tuples to a landing table and upsert offers into the video table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgauge.plans.dump_import import parse_dumps
from reelgauge.plans.loads import VideoStore
from reelgauge.schema import VIDEOS
from reelgauge.session import run_concurrently
from reelgauge.sources import files
from reelgauge.sources.dump_files import dump_ids_by_path, with_serials
from reelgauge.sources.dump_tuples import POSITION_FIELDS, rejected_schema
from reelgauge.sources.versioned import VersionedTable
from reelgauge.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Appends valid video tuples from incoming dumps to a landing table, and the rest to ``rejected``.

    The input stream is either numbered dump lines or :func:`reelgauge.sources.dump_files.stream_dump_files` with one
    file per dump. Tuples are not deduplicated by ``aid``. Using the batch id as the table version gives exactly-once
    writes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        landing_schema = StructType([*POSITION_FIELDS, *VIDEOS.schema])
        self.landing = VersionedTable(
            spark, files.join_path(folder, "landing"), landing_schema, max_deltas=None
        )
        self.rejected = VersionedTable(
            spark,
            files.join_path(folder, "rejected"),
            rejected_schema(VIDEOS),
            max_deltas=None,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tuples_df, unparsed_df, _ = parse_dumps(
            with_serials(batch_df), VIDEOS, dump_ids=dump_ids_by_path
        )
        is_valid = F.col("reason").isNull()
        rejected_df = tuples_df.filter(~is_valid).unionByName(
            unparsed_df, allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            [
                partial(self.landing.add, tuples_df.filter(is_valid), batch_id),
                partial(self.rejected.add, rejected_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self.landing.read()


class VideoUpserts(StreamJob):
    """Upserts a stream of offers into a :class:`VideoStore`. A late-arriving record never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, folder: str, stored: DataFrame | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.store = VideoStore(spark, folder)
        if stored is not None:
            self.store.seed(stored)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.store.read().drop("outcome")
