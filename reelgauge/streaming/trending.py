"""Top videos by views gained in each sliding window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.functions.times import SECONDS_PER_DAY
from reelgauge.operators.joins import broadcast_if_small
from reelgauge.operators.ordering import ranking_order, top_per_group
from reelgauge.sources import files
from reelgauge.sources.buckets import bucket_of
from reelgauge.sources.versioned import VersionedTable
from reelgauge.streaming.job import StreamJob
from reelgauge.workspace import checkpoint

_READING_TYPE = "struct<insert_time: timestamp, offer_id: bigint, view_count: bigint>"
_PERIOD_BUCKET_KEYS = ["period", "bucket"]


class TrendingVideos(StreamJob):
    """Ranks the top ``k`` videos by views gained in each sliding period of ``period_days``, starting at midnight UTC.

    A video's gain is its last view count in the period minus its first, ordered by ``insert_time``, then ``offer_id``.
    The state holds the first and last reading per video and day, which duplicates cannot affect, and the top ``k``
    videos per period and bucket. Each batch reranks only the buckets and periods that it has readings for, however
    old, and then selects each affected period's overall top ``k`` from the per-bucket results.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, period_days: int = 7
    ) -> None:
        super().__init__(spark, folder)
        self.k, self.period_days = k, period_days
        self._spans = VersionedTable(
            spark,
            files.join_path(folder, "spans"),
            f"day int, aid bigint, first {_READING_TYPE}, last {_READING_TYPE}",
            keys=["day", "aid"],
            bucket_by="aid",
        )
        self._leaders = VersionedTable(
            spark,
            files.join_path(folder, "leaders"),
            "period int, bucket int, leaders array<struct<aid: bigint, views_gained: bigint>>",
            keys=_PERIOD_BUCKET_KEYS,
            bucket_by="period",
        )
        self.rankings = VersionedTable(
            spark,
            files.join_path(folder, "rankings"),
            "period_start date, place int, aid bigint, views_gained bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reading = F.struct("insert_time", "offer_id", "view_count")
        valid_df = batch_df.filter(
            F.col("aid").isNotNull()
            & F.col("insert_time").isNotNull()
            & (F.col("view_count") >= 0)
        )
        spans_df = valid_df.select(
            F.floor(F.unix_seconds("insert_time") / SECONDS_PER_DAY)
            .cast("int")
            .alias("day"),
            "aid",
            reading.alias("first"),
            reading.alias("last"),
        )
        self._spans.accumulate(
            spans_df, F.min("first").alias("first"), F.max("last").alias("last")
        )

        changed_keys_df = checkpoint(spans_df.select("day", "aid").distinct())
        period_buckets_df = checkpoint(
            changed_keys_df.select(
                self._periods_of_day(), bucket_of("aid").alias("bucket")
            ).distinct()
        )
        self._leaders.add(
            checkpoint(self._rank_buckets(changed_keys_df, period_buckets_df))
        )

        period_start = F.date_from_unix_date("period").alias("period_start")
        candidates_df = self._leaders.lookup(period_buckets_df, "period").select(
            period_start, F.inline("leaders")
        )
        reranked_df = top_per_group(
            candidates_df,
            ["period_start"],
            ranking_order("views_gained", "aid"),
            self.k,
        )
        unchanged_df = self.rankings.read().join(
            period_buckets_df.select(period_start).distinct(),
            "period_start",
            "left_anti",
        )
        self.rankings.replace(unchanged_df.unionByName(reranked_df))

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _periods_of_day(self) -> Column:
        return F.explode(
            F.sequence(F.col("day") - (self.period_days - 1), "day")
        ).alias("period")

    def _rank_buckets(
        self, changed_keys_df: DataFrame, period_buckets_df: DataFrame
    ) -> DataFrame:
        """Recompute ``leaders`` for each affected period and bucket; null where no video has a positive gain."""
        first_day, last_day = period_buckets_df.agg(
            F.min("period"), F.max("period") + (self.period_days - 1)
        ).first()
        gains_df = (
            self._spans.read_buckets(changed_keys_df)
            .filter(F.col("day").between(first_day, last_day))
            .select("*", self._periods_of_day())
            .join(
                broadcast_if_small(period_buckets_df), _PERIOD_BUCKET_KEYS, "left_semi"
            )
            .groupBy(*_PERIOD_BUCKET_KEYS, "aid")
            .agg(
                (F.max("last")["view_count"] - F.min("first")["view_count"]).alias(
                    "views_gained"
                )
            )
            .filter(F.col("views_gained") > 0)
        )
        ranked_df = top_per_group(
            gains_df, _PERIOD_BUCKET_KEYS, ranking_order("views_gained", "aid"), self.k
        )
        leaders_df = ranked_df.groupBy(*_PERIOD_BUCKET_KEYS).agg(
            F.collect_list(F.struct("aid", "views_gained")).alias("leaders")
        )
        return period_buckets_df.join(leaders_df, _PERIOD_BUCKET_KEYS, "left")
