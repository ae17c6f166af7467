"""Extract and parse ``CREATE TABLE`` statements from SQL dumps."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    TimestampNTZType,
)

from reelgauge.functions.literals import ESCAPES
from reelgauge.operators.ordering import with_running_aggregates
from reelgauge.schema import BIGINT, BYTES, INT, TEXT, TIMESTAMP, ColumnSpec, TableSpec
from reelgauge.workspace import checkpoint

LINES_PER_BLOCK = 128

_CREATE_TABLE_PATTERN = r"(?s)\ACREATE TABLE `(.+)` \(\z"
_COLUMN_PATTERN = r"\A  `([^`]+)` ([^ ,]+)"
_KEY_PATTERN = r"\A  (?:PRIMARY|UNIQUE) KEY "

_QUOTED_STRING_PATTERN = r"'(?:[^'\\]|\\.|'')*+'"
_COLUMN_PARTS_PATTERN = re.compile(
    rf"  `(?P<name>[^`]+)` (?P<type>\w*)(?:\((?P<size>(?:{_QUOTED_STRING_PATTERN}|[^')])*)\))?(?P<rest>.*)",
    re.S,
)
_BINARY_COLLATION_PATTERN = rf"\A\)(?:[^']|{_QUOTED_STRING_PATTERN})*?COLLATE=\w*_bin\b"
_BINARY_TYPES = ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob")
_INTEGER_BITS = {
    "tinyint": 8,
    "smallint": 16,
    "mediumint": 24,
    "int": 32,
    "integer": 32,
    "bigint": 64,
}


def forward_fill_marker(
    lines_df: DataFrame, marker: Column, by: Sequence[str]
) -> DataFrame:
    """Add a ``latest`` column holding the last non-null ``marker`` at or before each line in its group.

    ``marker`` must be a struct whose first field is the line number. Long dumps are processed in parallel blocks.
    """
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    filled_df = with_running_aggregates(
        lines_df,
        {"latest": marker},
        by=by,
        order=[F.asc("line_no")],
        block=block,
        aggregate=F.max,
    )
    return filled_df.drop("latest_tied", "latest_overall")


def declarations(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``CREATE TABLE`` statement: ``dump_id``, opening ``line_no``, ``table_name`` and ``body``.

    The body holds the column, unique-key and closing lines in order. A statement ends at the next line that starts
    with a closing parenthesis, the next ``CREATE TABLE`` or the end of the dump.
    """
    text = F.col("line_text")
    is_boundary = text.startswith(")") | text.rlike(_CREATE_TABLE_PATTERN)
    boundary = F.when(
        is_boundary,
        F.struct(
            "line_no",
            F.regexp_extract(text, _CREATE_TABLE_PATTERN, 1).alias("table_name"),
        ),
    )
    # Filter by prefix to skip long data lines without decoding them, then checkpoint to avoid a second scan.
    has_ddl_prefix = (
        text.startswith("  ") | text.startswith(")") | text.startswith("CREATE TABLE `")
    )
    ddl_df = checkpoint(
        lines_df.filter(has_ddl_prefix).filter(
            is_boundary | text.rlike(_COLUMN_PATTERN) | text.rlike(_KEY_PATTERN)
        )
    )
    # A boundary takes effect on the next line, so a closing line stays with the statement it closes.
    boundaries_df = ddl_df.filter(is_boundary).select(
        "dump_id", F.expr("line_no + 1L AS line_no"), boundary.alias("border")
    )
    return (
        forward_fill_marker(
            ddl_df.unionByName(boundaries_df, allowMissingColumns=True),
            F.col("border"),
            ["dump_id"],
        )
        .filter((F.col("latest.table_name") != "") & ~text.rlike(_CREATE_TABLE_PATTERN))
        .select("dump_id", "latest.*", F.struct("line_no", "line_text").alias("line"))
        .groupBy("dump_id", "line_no", "table_name")
        .agg(F.sort_array(F.collect_list("line"))["line_text"].alias("body"))
    )


def layout_id() -> Column:
    """Return a SHA-256 fingerprint of a normalized table definition.

    Comments, key names and all table options except binary collation are ignored.
    """

    def normalize_line(line: Column) -> Column:
        without_comments = F.regexp_replace(
            line,
            rf"(?s)(`[^`]*`|{_QUOTED_STRING_PATTERN})| COMMENT {_QUOTED_STRING_PATTERN}|,\z",
            "$1",
        )
        return F.regexp_replace(without_comments, r"\A(  UNIQUE KEY )`[^`]*` ", "$1")

    normalized_lines = F.transform(
        F.filter("body", lambda line: ~line.startswith(")")), normalize_line
    )
    has_binary_collation = F.exists(
        "body", lambda line: line.rlike(_BINARY_COLLATION_PATTERN)
    )
    return F.sha2(
        F.to_json(
            F.struct(
                "table_name",
                normalized_lines.alias("lines"),
                has_binary_collation.alias("is_exact"),
            )
        ),
        256,
    )


def dump_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return each table's distinct schemas, with the number of dumps that declare each and the first and last dump id.

    The ``layout`` column lists column names and types in order, as in ``tid int,tname varchar(50)``.
    """
    columns = F.transform(
        F.filter("body", lambda line: line.rlike(_COLUMN_PATTERN)),
        lambda line: F.concat_ws(
            " ",
            F.regexp_extract(line, _COLUMN_PATTERN, 1),
            F.regexp_extract(line, _COLUMN_PATTERN, 2),
        ),
    )
    return (
        declarations(lines_df)
        .withColumn("columns", columns)
        .groupBy("table_name", F.array_join("columns", ",").alias("layout"))
        .agg(
            F.max(F.size("columns")).alias("column_count"),
            F.count_distinct("dump_id").alias("dump_count"),
            F.min("dump_id").alias("first_dump_id"),
            F.max("dump_id").alias("last_dump_id"),
        )
        .filter(F.col("column_count") > 0)
    )


def _data_type(type_name: str, size: str, is_unsigned: bool) -> DataType:
    """Map a SQL type to a Spark type that covers its range, falling back to string if there is no equivalent."""
    type_params = [int(param) for param in re.findall(r"\d+", size)]
    if type_name in _INTEGER_BITS:
        bits = _INTEGER_BITS[type_name] + is_unsigned
        return INT if bits <= 32 else BIGINT if bits <= 64 else DecimalType(20, 0)
    if type_name in ("decimal", "numeric") and max(type_params, default=0) <= 38:
        return DecimalType(*type_params[:2])
    if type_name in ("decimal", "numeric", "float", "double", "real"):
        return DoubleType()
    if type_name in _BINARY_TYPES:
        return BYTES
    if type_name == "timestamp" and not any(type_params):
        return TIMESTAMP
    return {
        "timestamp": TimestampNTZType(),
        "datetime": TimestampNTZType(),
        "date": DateType(),
    }.get(type_name, TEXT)


def _value_range(type_name: str, is_unsigned: bool) -> tuple[int, int] | None:
    if type_name not in _INTEGER_BITS:
        return None
    num_values = 2 ** _INTEGER_BITS[type_name]
    return (
        (0, num_values - 1) if is_unsigned else (-num_values // 2, num_values // 2 - 1)
    )


def _parse_default(token: str, data_type: DataType) -> str | None:
    if token.upper() == "NULL" or token.upper().startswith("CURRENT_TIMESTAMP"):
        return None
    if data_type == BYTES:
        return token[2:] if token.startswith("0x") else _unquote(token).encode().hex()
    return _unquote(token)


def _unquote(token: str) -> str:
    if not token.startswith("'"):
        return token
    return re.sub(
        r"''|\\(.)",
        lambda match: ESCAPES.get(match[1], match[1] or "'"),
        token[1:-1],
        flags=re.S,
    )


def _parse_column_spec(
    match: re.Match[str], table_has_binary_collation: bool
) -> ColumnSpec:
    tokens = [
        token
        for token in re.findall(rf"{_QUOTED_STRING_PATTERN}|[^\s,]+", match["rest"])
        if token != "_binary"
    ]
    options = {
        token.upper(): next_token
        for token, next_token in zip(tokens, [*tokens[1:], ""], strict=False)
    }
    type_name = match["type"].lower()
    size = match["size"] or ""
    default = options.get("DEFAULT", "NULL")
    data_type = _data_type(type_name, size, "UNSIGNED" in options)
    has_binary_collation = (
        options["COLLATE"].endswith("_bin")
        if "COLLATE" in options
        else table_has_binary_collation
    )
    return ColumnSpec(
        name=match["name"],
        data_type=data_type,
        comment=_unquote(options.get("COMMENT", "")),
        max_length=(
            int(size) if type_name in ("char", "varchar") and size.isdigit() else None
        ),
        required=options.get("NOT", "").upper() == "NULL",
        default=_parse_default(default, data_type),
        defaults_to_load_time=default.upper().startswith("CURRENT_TIMESTAMP"),
        value_range=_value_range(type_name, "UNSIGNED" in options),
        compares_exactly=data_type == TEXT and has_binary_collation,
    )


def parse_table_spec(name: str, body: Sequence[str]) -> TableSpec:
    """Parse the body of a ``CREATE TABLE`` statement into a ``TableSpec``, marking primary key columns as required."""
    column_matches = filter(None, map(_COLUMN_PARTS_PATTERN.match, body))
    has_binary_collation = any(
        re.match(_BINARY_COLLATION_PATTERN, line) for line in body
    )
    columns = {
        match["name"].lower(): _parse_column_spec(match, has_binary_collation)
        for match in column_matches
    }
    keys = []
    for line in sorted(
        line for line in body if line.startswith(("  PRIMARY KEY ", "  UNIQUE KEY "))
    ):
        key_columns = [
            col_name.lower() for col_name in re.findall(r"[(,] ?`([^`]+)`", line)
        ]
        if key_columns and set(key_columns) <= set(columns):
            keys.append(tuple(columns[col_name].name for col_name in key_columns))
            if line.startswith("  PRIMARY"):
                columns |= {
                    col_name: replace(columns[col_name], required=True)
                    for col_name in key_columns
                }
    return TableSpec(name, tuple(columns.values()), tuple(keys))
