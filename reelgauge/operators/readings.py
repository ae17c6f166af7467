"""Deduplication, upsert selection and counter history for repeated readings of the same videos.

A reading is a snapshot of a video row. Its ``offer_id`` identifies the incoming record, and is null for rows of the
stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.columns import select_columns, struct_of
from reelgauge.operators.joins import broadcast_if_small
from reelgauge.schema import COUNTERS
from reelgauge.workspace import checkpoint

HISTORY_BLOCK_SECONDS = 300


def recency_order() -> Column:
    """Return the sort key for readings, oldest first: ``insert_time``, then ``offer_id``, nulls first in both.

    A reading with no timestamp is therefore the oldest, and an incoming record wins a tie with a stored row.
    """
    return F.struct("insert_time", "offer_id")


def as_readings(stored: DataFrame) -> DataFrame:
    """Convert rows of the stored table to readings by adding a null ``offer_id``."""
    return stored.withColumn("offer_id", F.lit(None).cast("long"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each non-null ``aid``. Map-side aggregation prevents skew from hot keys."""
    value_cols = [name for name in readings.columns if name != "aid"]
    return (
        readings.filter(F.col("aid").isNotNull())
        .groupBy("aid")
        .agg(F.max_by(struct_of(value_cols), recency_order()).alias("latest"))
        .select("aid", "latest.*")
    )


def select_newer_readings(
    latest: DataFrame, existing: DataFrame, replaced_cols: Sequence[str]
) -> DataFrame:
    """Return the readings to upsert: those for new videos, and those newer than the ``existing`` reading.

    Both inputs must have one row per ``aid``. The ``replaced`` struct holds the ``replaced_cols`` of the superseded
    reading, and is null for a new video.
    """
    previous = existing.select(
        "aid",
        recency_order().alias("_standing"),
        F.struct(*replaced_cols).alias("replaced"),
    )
    return (
        latest.join(previous, "aid", "left")
        .filter(F.col("_standing").isNull() | (recency_order() > F.col("_standing")))
        .drop("_standing")
    )


def counter_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's seven counters: ``valid_from``, ``valid_to`` and ``views_gained``.

    A timestamped reading starts a new version if it is the video's first or its counters differ from the previous
    reading. Readings with the same timestamp are deduplicated, keeping the highest ``offer_id``.

    To handle skew from frequently read videos, changes are first detected in parallel within blocks of a few minutes.
    Only the first and last change of each block are then compared across blocks.
    """
    counters = F.col("counters")
    previous = F.col("previous")
    timeline = (
        readings.filter(F.col("aid").isNotNull() & F.col("insert_time").isNotNull())
        .groupBy("aid", F.col("insert_time").alias("valid_from"))
        .agg(F.max_by(struct_of(COUNTERS), F.struct("offer_id")).alias("counters"))
        .withColumn(
            "block", F.floor(F.unix_seconds("valid_from") / HISTORY_BLOCK_SECONDS)
        )
    )

    block_window = Window.partitionBy("aid", "block").orderBy("valid_from")
    is_change = ~counters.eqNullSafe(previous)
    changes = (
        timeline.withColumn("previous", F.lag(counters).over(block_window))
        .filter(is_change)
        .withColumn("valid_to", F.lead("valid_from").over(block_window))
        .withColumn(
            "inside_block",
            F.when(
                previous.isNotNull() & F.col("valid_to").isNotNull(), F.col("block")
            ),
        )
    )

    # A block's interior rows are already final and stay in their own window partition. Its first row may turn out to
    # be unchanged from the previous block; the next version then starts at the following change in that block.
    cross_block_window = Window.partitionBy("aid", "inside_block")
    later_rows_window = cross_block_window.orderBy(F.desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_valid_from = F.min(
        F.when(is_change, F.col("valid_from")).otherwise(F.col("valid_to"))
    ).over(later_rows_window)
    return (
        changes.withColumn(
            "previous",
            F.coalesce(
                previous, F.lag(counters).over(cross_block_window.orderBy("valid_from"))
            ),
        )
        .withColumn("valid_to", F.coalesce("valid_to", next_valid_from))
        .filter(is_change)
        .select(
            "aid",
            "valid_from",
            "valid_to",
            "counters.*",
            (counters["view_count"] - previous["view_count"]).alias("views_gained"),
        )
    )


def build_full_counter_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build the :func:`counter_history` of the stored table and all incoming records.

    A stored video with no incoming record has only one version, so most of the table bypasses the window functions.
    """
    incoming_ids = broadcast_if_small(checkpoint(incoming.select("aid").distinct()))
    timestamped = select_columns(stored, ["aid", "insert_time", *COUNTERS]).filter(
        F.col("insert_time").isNotNull()
    )
    stored_only = timestamped.join(incoming_ids, "aid", "left_anti").withColumnRenamed(
        "insert_time", "valid_from"
    )
    affected_readings = timestamped.join(incoming_ids, "aid", "left_semi").unionByName(
        incoming, allowMissingColumns=True
    )
    return counter_history(affected_readings).unionByName(
        stored_only, allowMissingColumns=True
    )
