"""Materialized totals per day, category or creator, updated incrementally from new and corrected readings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from reelgauge.functions.columns import all_of
from reelgauge.functions.times import epoch_to_timestamp, publish_day
from reelgauge.operators.joins import null_safe_join
from reelgauge.plans.loads import LatestReadings
from reelgauge.schema import BIGINT, VIDEOS
from reelgauge.sources import files
from reelgauge.sources.versioned import VersionedTable

SUM_COLUMNS = ("view_count", "like_count")

# Store each sum with its non-null count, to distinguish a total of zero from no values after retractions.
_AGGREGATE_COLUMNS = (
    "video_count",
    *[f"{name}_{suffix}" for name in SUM_COLUMNS for suffix in ("sum", "values")],
)


class Grouping(NamedTuple):
    """A grouping key and the expression that derives it from a stored video row."""

    field: StructField
    value: Column


def by_day(tz: str = "UTC") -> Grouping:
    """Group by ``pubdate_day``, the publication date in time zone ``tz``."""
    return Grouping(
        StructField("pubdate_day", DateType()),
        publish_day(epoch_to_timestamp(F.col("pubdate")), tz),
    )


def by_column(name: str) -> Grouping:
    """Group by a column of the video table, such as ``tname`` or ``owner_name``."""
    return Grouping(VIDEOS.schema[name], F.col(name))


class LiveTotals:
    """Video, view and like totals per group, counting each video once using its latest reading.

    A newer reading is added to its group and the superseded one is retracted from its previous group, so only affected
    groups are written. Versions of the totals table mirror those of the readings table: after a failure between the
    two writes, the next call applies the missing change exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, grouping: Grouping) -> None:
        self._key = grouping.field.name
        self._value = grouping.value
        fields = [grouping.field, *[VIDEOS.schema[name] for name in SUM_COLUMNS]]
        self._readings = LatestReadings(
            spark,
            files.join_path(folder, "readings"),
            fields,
            [self._key, *SUM_COLUMNS],
        )
        schema = StructType(
            [
                grouping.field,
                *[StructField(name, BIGINT) for name in _AGGREGATE_COLUMNS],
            ]
        )
        self.table = VersionedTable(
            spark,
            files.join_path(folder, "totals"),
            schema,
            keys=[self._key],
            bucket_by=self._key,
        )

    def seed(self, stored: DataFrame) -> None:
        """Initialize the totals from ``stored``, unless they are already initialized."""
        self._readings.seed(stored.withColumn(self._key, self._value))
        self._catch_up()

    def apply(self, readings: DataFrame) -> None:
        """Merge a batch of readings into the totals, ignoring stale and duplicate readings."""
        self._catch_up()
        self._readings.merge(readings.withColumn(self._key, self._value))
        self._catch_up()

    def read(self, before: int | None = None) -> DataFrame:
        """Return ``view_count``, ``like_count``, ``video_count`` and ``avg_view_count`` for each non-empty group."""
        return self._as_totals(self.table.read(before))

    def read_buckets(self, groups: DataFrame) -> DataFrame:
        """Like :meth:`read`, but only for the buckets containing the materialized ``groups``; includes ``bucket``."""
        return self._as_totals(self.table.read_buckets(groups), "bucket")

    def _as_totals(self, aggregates: DataFrame, *extra_columns: str) -> DataFrame:
        sums = [
            F.when(F.col(f"{name}_values") > 0, F.col(f"{name}_sum")).alias(name)
            for name in SUM_COLUMNS
        ]
        mean_views = F.try_divide("view_count_sum", "view_count_values").alias(
            "avg_view_count"
        )
        return aggregates.filter(F.col("video_count") > 0).select(
            self._key, *sums, "video_count", mean_views, *extra_columns
        )

    def read_with_changes(self) -> DataFrame:
        """Return the totals with a ``changed`` flag for groups that the last :meth:`apply` created or changed."""
        total_columns = [*SUM_COLUMNS, "video_count"]
        previous = self.read(self.table.next_version() - 1).select(
            self._key, F.struct(*total_columns).alias("earlier")
        )
        is_unchanged = all_of(
            F.col(name).eqNullSafe(F.col("earlier")[name]) for name in total_columns
        )
        joined = null_safe_join(self.read(), previous, [self._key], "left")
        return joined.select(
            self._key, *total_columns, (~is_unchanged).alias("changed")
        )

    def _catch_up(self) -> None:
        for version in range(
            self.table.next_version(), self._readings.table.next_version()
        ):
            deltas = self._signed_tallies(self._readings.table.read_written(version))
            self.table.accumulate(
                deltas,
                *[F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS],
                version=version,
            )

    def _signed_tallies(self, new_readings: DataFrame) -> DataFrame:
        """Return signed deltas: an addition for each new reading and a retraction for any reading it replaced."""

        def build_delta_sql(prefix: str, sign: int) -> str:
            fields = [f"{prefix}{self._key} AS {self._key}", f"{sign} AS video_count"]
            for name in SUM_COLUMNS:
                fields.append(f"{sign}L * {prefix}{name} AS {name}_sum")
                fields.append(f"IF({prefix}{name} IS NULL, 0, {sign}) AS {name}_values")
            return f"struct({', '.join(fields)})"

        addition = build_delta_sql("", 1)
        retraction = build_delta_sql("replaced.", -1)
        return new_readings.selectExpr(
            f"inline(IF(replaced IS NULL, array({addition}), array({addition}, {retraction})))"
        )
