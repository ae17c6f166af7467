"""Builders for small synthetic test tables. Rows are dicts, and omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.operators.daily import daily_stats
from reelgauge.operators.prepare import prepare_videos
from reelgauge.schema import DUMP_LINES, VIDEOS, VIDEO_OFFERS
from reelgauge.sources.tables import SCHEMAS, table_path

DAY = 86_400
NEW_YEAR = 1_704_067_200


def at(**offset: float) -> datetime:
    """Return the timestamp at an offset from 2024-01-01 00:00 UTC, e.g. ``at(days=2, hours=1)``."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)


def stored(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of stored videos. ``aid`` defaults to the 1-based row number."""
    return frame(
        spark,
        [{"aid": aid, **row} for aid, row in enumerate(rows, start=1)],
        VIDEOS.schema,
    )


def make_prepared_videos(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return prepare_videos(stored(spark, rows))


def daily(spark: SparkSession, views: Sequence[int]) -> DataFrame:
    """Build daily totals with the given view counts on consecutive days starting 2024-01-01."""
    return daily_stats(
        make_prepared_videos(
            spark,
            [
                {"pubdate": NEW_YEAR + day * DAY, "view_count": count}
                for day, count in enumerate(views)
            ],
        )
    )


def make_offers(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, [{"received_at": at(), **row} for row in rows], VIDEO_OFFERS)


def video_tuple(**literals: object) -> str:
    """Build a SQL VALUES tuple with the given literals inserted verbatim and NULL for all other columns."""
    return (
        "(" + ",".join(str(literals.get(name, "NULL")) for name in VIDEOS.names) + ")"
    )


def insert(*tuples: str, table: str = VIDEOS.name) -> str:
    return f"INSERT INTO `{table}` VALUES {','.join(tuples)};"


def line_rows(dumps: dict[int, Sequence[str]]) -> list[dict]:
    return [
        {"dump_id": dump_id, "line_no": line_no, "line_text": text}
        for dump_id, lines in dumps.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def dump_lines(spark: SparkSession, dumps: dict[int, Sequence[str]]) -> DataFrame:
    return frame(spark, line_rows(dumps), DUMP_LINES)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = df.select(*(columns or "*")).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
