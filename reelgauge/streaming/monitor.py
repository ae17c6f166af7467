"""Hourly volume and data quality metrics for incoming offers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.functions.times import SECONDS_PER_HOUR, utc_hour_start
from reelgauge.operators.quality import first_failed_rule
from reelgauge.schema import VIDEOS
from reelgauge.session import run_concurrently
from reelgauge.sources import files
from reelgauge.sources.versioned import VersionedTable
from reelgauge.streaming.job import StreamJob
from reelgauge.workspace import checkpoint

COUNT_COLUMNS = (
    "row_count",
    "offer_count",
    "invalid_count",
    "late_count",
    "undated_count",
)


class LoadMonitor(StreamJob):
    """Counts, per UTC hour of arrival, the rows received and the distinct offers that are invalid, late or undated.

    An offer is late if it arrives more than ``late_after_seconds`` after its ``insert_time``. All offer ids are
    retained, so duplicates are detected however late they arrive. Both tables use the batch id as their version and
    are computed from their state before that batch, so a replayed batch is not double-counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_seconds: int = SECONDS_PER_HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self.late_after_seconds = late_after_seconds
        self._seen = VersionedTable(
            spark,
            files.join_path(folder, "seen"),
            "offer_id bigint",
            bucket_by="offer_id",
        )
        schema = ", ".join(
            ["hour_start timestamp", *[f"{name} bigint" for name in COUNT_COLUMNS]]
        )
        self.hourly = VersionedTable(
            spark, files.join_path(folder, "hourly"), schema, keys=["hour_start"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("insert_time")
        flags = {
            "invalid_count": first_failed_rule(VIDEOS).isNotNull(),
            "late_count": F.coalesce(
                delay_micros > self.late_after_seconds * 1_000_000, F.lit(False)
            ),
            "undated_count": F.col("insert_time").isNull(),
        }
        offers_df = checkpoint(
            batch_df.withColumns(
                {"hour_start": utc_hour_start(F.col("received_at")), **flags}
            )
            .groupBy("offer_id", "hour_start", *flags)
            .agg(F.count("*").alias("row_count"))
        )
        seen_df = self._seen.lookup(offers_df, "offer_id", before=batch_id).withColumn(
            "seen", F.lit(True)
        )
        flagged_df = checkpoint(offers_df.join(seen_df, "offer_id", "left"))

        is_new = F.col("seen").isNull()
        increments = {name: (is_new & F.col(name)).cast("long") for name in flags} | {
            "offer_count": is_new.cast("long")
        }
        sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        run_concurrently(
            self.spark,
            [
                partial(self._seen.add, flagged_df.filter(is_new), batch_id),
                partial(
                    self.hourly.accumulate,
                    flagged_df.withColumns(increments),
                    *sums,
                    version=batch_id,
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.hourly.read()
