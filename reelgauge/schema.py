"""Table specs: the single source of truth for columns and constraints, shared by readers, validators and writers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BYTES = BinaryType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    ``max_length`` is measured in Unicode code points, and ``value_range`` restricts an integer type. If a load omits
    the column, it is filled with the load time when ``defaults_to_load_time`` is set, and otherwise with ``default``
    cast to the column's type. Binary defaults are hex-encoded. Key comparisons on text ignore case, accents and Unicode
    normalization form unless ``compares_exactly`` is set.
    """

    name: str
    data_type: DataType
    comment: str = ""
    max_length: int | None = None
    required: bool = False
    default: str | None = None
    defaults_to_load_time: bool = False
    value_range: tuple[int, int] | None = None
    compares_exactly: bool = False
    label: str | None = None

    @property
    def reported_name(self) -> str:
        """The name used in rejection reasons: ``label`` if set, otherwise ``name``."""
        return self.label or self.name


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Each entry in ``keys`` lists the columns of a unique key, with the primary key first."""

    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[tuple[str, ...], ...] = ()
    comment: str = ""

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_columns(self) -> list[str]:
        return list(dict.fromkeys(name for key in self.keys for name in key))

    @property
    def schema(self) -> StructType:
        """The Spark schema. All fields are nullable because constraints are validated per row, not enforced on write."""
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]


VIDEOS = TableSpec(
    name="weekly_videos",
    comment="Featured videos, one row each, with their accumulated engagement counters",
    keys=(("aid",),),
    columns=(
        ColumnSpec("aid", BIGINT, "video id", required=True),
        ColumnSpec("bvid", TEXT, "public video code", max_length=20),
        ColumnSpec("title", TEXT, "title", max_length=255),
        ColumnSpec("tname", TEXT, "category name", max_length=50),
        ColumnSpec("owner_mid", BIGINT, "creator's account id"),
        ColumnSpec("owner_name", TEXT, "creator's display name", max_length=100),
        ColumnSpec("pubdate", BIGINT, "publication time in epoch seconds"),
        ColumnSpec("duration", INT, "length in seconds"),
        ColumnSpec("description", TEXT, "description"),
        ColumnSpec("dynamic", TEXT, "the creator's feed post"),
        ColumnSpec("pic_url", TEXT, "cover image address", max_length=255),
        ColumnSpec("view_count", BIGINT, "views so far"),
        ColumnSpec("danmaku_count", INT, "comments overlaid on the picture"),
        ColumnSpec("reply_count", INT, "comments"),
        ColumnSpec("favorite_count", INT, "favourites"),
        ColumnSpec("coin_count", INT, "tips"),
        ColumnSpec("share_count", INT, "shares"),
        ColumnSpec("like_count", INT, "likes"),
        ColumnSpec("cid", BIGINT, "content id"),
        ColumnSpec("dimension_width", INT, "frame width in pixels"),
        ColumnSpec("dimension_height", INT, "frame height in pixels"),
        ColumnSpec("short_link", TEXT, "short address", max_length=100),
        ColumnSpec("rcmd_reason", TEXT, "editors' recommendation note", max_length=255),
        ColumnSpec(
            "insert_time",
            TIMESTAMP,
            "when this reading was recorded",
            defaults_to_load_time=True,
        ),
    ),
)

CATEGORIES = TableSpec(
    name="video_categories",
    comment="The list of video categories",
    keys=(("tid",), ("tname",)),
    columns=(
        ColumnSpec("tid", BIGINT, "category id", required=True),
        ColumnSpec("tname", TEXT, "category name", max_length=50, required=True),
    ),
)

COUNTERS = tuple(name for name in VIDEOS.names if name.endswith("_count"))
INTERACTIONS = tuple(
    name.removesuffix("_count") for name in COUNTERS if name != "view_count"
)

# Schemas of incoming records before validation. Rows that share an offer_id are duplicates of the same record.
VIDEO_OFFERS = StructType(
    [
        StructField("offer_id", BIGINT),
        StructField("received_at", TIMESTAMP),
        *VIDEOS.schema,
    ]
)
CATEGORY_OFFERS = StructType([StructField("offer_id", BIGINT), *CATEGORIES.schema])

# One row per line of a SQL dump file. Dumps are loaded in dump_id order, and line_no is 1-based.
DUMP_LINES = StructType(
    [
        StructField("dump_id", BIGINT),
        StructField("line_no", INT),
        StructField("line_text", TEXT),
    ]
)
