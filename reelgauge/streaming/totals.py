"""Daily totals, category statistics, the leaderboard and the forecast, updated incrementally from a stream of offers.

Each video is counted once, using its latest offer, regardless of arrival order. Text lengths are not validated here.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.operators.categories import with_share
from reelgauge.operators.creators import leaderboard
from reelgauge.operators.ordering import ranking_order, top_per_group
from reelgauge.operators.trend import predict, fit_trend_models
from reelgauge.plans.live_totals import Grouping, LiveTotals, by_column, by_day
from reelgauge.sources import files
from reelgauge.sources.buckets import bucket_of
from reelgauge.sources.versioned import VersionedTable
from reelgauge.streaming.job import StreamJob


class TotalsJob(StreamJob):
    """Applies each batch to :class:`LiveTotals` and republishes a small table derived from the totals.

    If ``stored`` is given, the totals are seeded from those videos.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grouping: Grouping,
        stored: DataFrame | None,
    ) -> None:
        super().__init__(spark, folder)
        self.totals = LiveTotals(spark, folder, grouping)
        self.published = VersionedTable(
            spark,
            files.join_path(folder, "published"),
            self.derive(self.totals.read()).schema,
        )
        if stored is not None:
            self.totals.seed(stored)
            self._publish()

    @abstractmethod
    def derive(self, totals_df: DataFrame) -> DataFrame:
        """Build the table to publish from the output of :meth:`LiveTotals.read`."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.apply(batch_df)
        self._publish()

    def result(self) -> DataFrame:
        return self.published.read()

    def _publish(self) -> None:
        self.published.replace(self.derive(self.totals.read()))


class DailyStats(TotalsJob):
    """View, like and video counts per publication day. A video whose date changes is retracted from its old day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame | None = None,
        tz: str = "UTC",
    ) -> None:
        super().__init__(spark, folder, by_day(tz), stored)

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            "pubdate_day", "view_count", "like_count", "video_count"
        )


class CategoryStats(TotalsJob):
    """Video count, share of all videos and average views per category."""

    def __init__(
        self, spark: SparkSession, folder: str, stored: DataFrame | None = None
    ) -> None:
        super().__init__(spark, folder, by_column("tname"), stored)

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return with_share(totals_df).select(
            "tname", "video_count", "share_pct", "avg_view_count"
        )


class TopCreators(TotalsJob):
    """The top ``k`` creators by total views.

    Totals are retained for all creators, since a correction can move any of them up the ranking. The top ``k`` per
    bucket are also stored, so each batch reranks only the buckets that it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame | None = None,
        k: int = 10,
    ) -> None:
        self.k = k
        schema = "bucket int, leaders array<struct<owner_name: string, view_count: bigint, video_count: bigint>>"
        self._leaders = VersionedTable(
            spark, files.join_path(folder, "leaders"), schema, keys=["bucket"]
        )
        super().__init__(spark, folder, by_column("owner_name"), stored)

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return leaderboard(
            totals_df.withColumnRenamed("view_count", "total_views"), self.k
        )

    def _publish(self) -> None:
        # Versions mirror the totals table, so the next batch picks up any change left unranked by an interrupted run.
        totals_table = self.totals.table
        order = ranking_order("view_count", "owner_name")
        for version in range(self._leaders.next_version(), totals_table.next_version()):
            changed_df = totals_table.read_written(version)
            buckets_df = changed_df.select(
                bucket_of("owner_name").alias("bucket")
            ).distinct()
            ranked_df = top_per_group(
                self.totals.read_buckets(changed_df), ["bucket"], order, self.k
            )
            leaders = F.collect_list(
                F.struct("owner_name", "view_count", "video_count")
            ).alias("leaders")
            self._leaders.add(
                buckets_df.join(
                    ranked_df.groupBy("bucket").agg(leaders), "bucket", "left"
                ),
                version,
            )
        self.published.replace(
            self.derive(self._leaders.read().select(F.inline("leaders")))
        )


class ViewForecast(TotalsJob):
    """A three-day view forecast, refitted on the current daily totals after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame | None = None,
        tz: str = "UTC",
    ) -> None:
        super().__init__(spark, folder, by_day(tz), stored)

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return predict(fit_trend_models(totals_df)).select(
            "forecast_date", "predicted_views", "n"
        )
