"""Timestamp, date and duration expressions.

Spark's built-in ``to_date``, ``hour`` and ``date_format`` depend on the session time zone. These functions use epoch
seconds instead and take the time zone as an argument, so a report produces the same dates on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC. This range also caps any table with one row
# per day at 3.7 million rows, regardless of the number of videos.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999, which catches values in milliseconds."""
    return F.when(
        seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds)
    )


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes without rounding."""
    return seconds / 60


def _local_seconds(timestamp: Column, tz: str) -> Column:
    return F.unix_seconds(
        timestamp if tz == "UTC" else F.from_utc_timestamp(timestamp, tz)
    )


def publish_day(timestamp: Column, tz: str = "UTC") -> Column:
    """Return the date of ``timestamp`` in time zone ``tz``."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(timestamp, tz) / SECONDS_PER_DAY).cast("int")
    )


def publish_week(timestamp: Column, tz: str = "UTC") -> Column:
    """Return the Monday on or before the date of ``timestamp``."""
    return F.trunc(publish_day(timestamp, tz), "week")


def publish_month(timestamp: Column, tz: str = "UTC") -> Column:
    """Return the first day of the month of ``timestamp``."""
    return F.trunc(publish_day(timestamp, tz), "month")


def publish_hour(timestamp: Column, tz: str = "UTC") -> Column:
    """Return the hour of day (0 to 23) of ``timestamp`` in time zone ``tz``."""
    return F.floor(
        F.pmod(_local_seconds(timestamp, tz), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def future_dates(last_day: Column, horizon: int = 3) -> Column:
    """Return the ``horizon`` dates after ``last_day`` as an array to explode."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    return F.array(*[F.date_add(last_day, step) for step in range(1, horizon + 1)])
