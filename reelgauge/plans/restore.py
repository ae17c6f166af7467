"""Restore every table in a set of SQL dumps using the columns, types, defaults and keys that each dump declares.

The regular import enforces the current schema and rejects older or wider ones. This job instead creates a separate
catalog table for each distinct schema (layout), such as ``weekly_videos_v2``, so no data is lost to schema drift.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.columns import sql_name
from reelgauge.operators.joins import broadcast_if_small, skew_aware_join
from reelgauge.operators.quality import first_failed_rule, find_insert_violations
from reelgauge.schema import BIGINT, ColumnSpec, TableSpec
from reelgauge.session import MAX_CONCURRENT_JOBS, run_concurrently
from reelgauge.sources import files
from reelgauge.sources.catalog import create_database, declare_table, load_table
from reelgauge.sources.dump_layouts import (
    declarations,
    parse_table_spec,
    layout_id,
    forward_fill_marker,
)
from reelgauge.sources.dump_tuples import (
    POSITION,
    UNREAD,
    inserted_table,
    is_insert_statement,
    parse_listed_tuples,
    split_any_tuples,
)
from reelgauge.workspace import checkpoint, materialize, releasing

SOURCE_COLUMN = ColumnSpec(
    "_dump_id", BIGINT, "the dump that this row was restored from", required=True
)
REJECT_COLUMNS = (*POSITION, "table_name", "declared_at", "reason", "tuple_text")


def _name_distinct_layouts(table_declarations: DataFrame) -> DataFrame:
    """Deduplicate layouts and add ``restored_as``: the sanitized table name, versioned in order of first appearance."""
    position = F.struct("dump_id", "line_no")
    layouts = table_declarations.groupBy("layout_id", "table_name").agg(
        F.min(position).alias("first_seen"),
        F.min_by("body", position).alias("body"),
        F.count("*").alias("declarations"),
    )
    sanitized_name = F.ltrim(
        F.regexp_replace(F.lower("table_name"), "[^a-z0-9]", "_"), F.lit("_")
    )
    base_name = F.coalesce(F.nullif(sanitized_name, F.lit("")), F.lit("table"))
    version = F.row_number().over(Window.partitionBy("stem").orderBy("first_seen"))
    return checkpoint(
        layouts.withColumn("stem", base_name).withColumn(
            "restored_as", F.concat_ws("_v", "stem", version)
        )
    )


def _assign_statements(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Match each insert statement to its table's latest preceding declaration, adding ``declared_at`` and ``restored_as``."""
    statements = lines.filter(is_insert_statement()).select(
        "dump_id", "line_no", inserted_table().alias("table_name")
    )
    combined = checkpoint(statements.unionByName(targets, allowMissingColumns=True))
    is_declaration = F.col("restored_as").isNotNull()
    marker = F.when(
        is_declaration, F.struct(F.col("line_no").alias("declared_at"), "restored_as")
    )
    assigned = forward_fill_marker(combined, marker, ["dump_id", "table_name"]).filter(
        ~is_declaration
    )
    return checkpoint(assigned.select("dump_id", "line_no", "table_name", "latest.*"))


def _with_positional_names(table: TableSpec) -> TableSpec:
    """Rename the table's columns by position, since a declared name may collide with an internal column."""
    name_mapping = {name: f"c{index}" for index, name in enumerate(table.names)}
    return TableSpec(
        table.name,
        tuple(
            replace(column, name=name_mapping[column.name], label=column.name)
            for column in table.columns
        ),
        tuple(tuple(name_mapping[name] for name in key) for key in table.keys),
    )


def _restore_layout(
    tuples: DataFrame, table: TableSpec, database: str, now: datetime
) -> DataFrame:
    """Load one layout's tuples into a new table and return the rejects. Only keys are checkpointed, not full rows."""
    tuples = tuples.filter(F.col("restored_as") == table.name)
    positional_spec = _with_positional_names(table)
    parsed = parse_listed_tuples(tuples, positional_spec, now)
    reason = F.coalesce("error", first_failed_rule(positional_spec)).alias("reason")
    candidates = checkpoint(
        parsed.select(
            *POSITION, "declared_at", "replaces", *positional_spec.key_columns, reason
        )
    )
    violations = find_insert_violations(
        candidates,
        positional_spec,
        POSITION,
        scope=["dump_id", "declared_at"],
        replacing=F.col("replaces"),
    )
    violations = broadcast_if_small(checkpoint(violations))

    target_spec = replace(
        table,
        columns=(SOURCE_COLUMN, *table.columns),
        keys=tuple((SOURCE_COLUMN.name, *key) for key in table.keys),
    )
    accepted = parsed.join(violations, list(POSITION), "left_anti").selectExpr(
        "dump_id", *positional_spec.names
    )
    load_table(
        accepted.toDF(*target_spec.names),
        declare_table(tuples.sparkSession, database, target_spec),
    )
    return tuples.join(violations, list(POSITION)).select(*REJECT_COLUMNS)


def _summarize_restore(
    targets: DataFrame, tuples: DataFrame, rejected: DataFrame
) -> DataFrame:
    declaration_key = ["dump_id", "table_name", "declared_at"]
    dfs = [
        targets.withColumnRenamed("line_no", "declared_at"),
        tuples.selectExpr(*declaration_key, "1 AS found"),
        rejected.filter(F.col("reason") != UNREAD).selectExpr(
            *declaration_key, "1 AS refused"
        ),
    ]
    counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(*declaration_key)
        .agg(
            F.max("restored_as").alias("restored_as"),
            *[F.count(name).alias(name) for name in ("found", "refused")],
        )
    )
    return counts.selectExpr(
        *declaration_key,
        "restored_as",
        "found AS tuples_found",
        "found - refused AS restored",
        "refused AS rejected",
    )


def restore_as_declared(
    lines: DataFrame, database: str, folder: str, now: datetime | None = None
) -> DataFrame:
    """Restore every table in the dumps as a new table in ``database``; raise an error if a target table already exists.

    Each tuple belongs to the latest preceding declaration of its table in the same dump. Keys are enforced per
    declaration, using its collations: the first row is kept, or the last ``REPLACE`` if there is one. Columns omitted
    from an insert get their declared defaults, with ``now`` as the load time. Rejected tuples, including those without
    a declaration, and unparsed statements are written to ``<folder>/rejected``. Layouts are processed in small batches.

    Returns a summary with one row per declaration: ``dump_id``, ``table_name``, ``declared_at`` (line number),
    ``restored_as`` (target table), and the counts ``tuples_found``, ``restored`` and ``rejected``. Undeclared tuples
    get one row per dump and table, with null declaration columns.
    """
    spark, now = lines.sparkSession, now or datetime.now(UTC)
    create_database(spark, database)
    has_columns = F.exists("body", lambda line: line.startswith("  `"))
    table_declarations = checkpoint(
        declarations(lines).filter(has_columns).withColumn("layout_id", layout_id())
    )
    layouts = _name_distinct_layouts(table_declarations)
    existing_tables = spark.sql(f"SHOW TABLES IN {sql_name(database)}").filter(
        "NOT isTemporary"
    )
    if conflict := layouts.join(
        existing_tables, F.col("restored_as") == F.col("tableName")
    ).first():
        raise ValueError(
            f"{database} already has the table {conflict.restored_as}; restore into another database"
        )

    positions = table_declarations.select("dump_id", "line_no", "layout_id")
    targets = skew_aware_join(
        positions, layouts, ["layout_id"], load="declarations", spread_by="dump_id"
    )
    targets = targets.select("dump_id", "line_no", "table_name", "restored_as")
    statements = _assign_statements(lines, targets)
    inserts = lines.filter(is_insert_statement()).join(
        broadcast_if_small(statements), ["dump_id", "line_no"]
    )
    tuples = materialize(
        split_any_tuples(inserts), "tuples", partition_by="restored_as"
    )

    undeclared = (
        tuples.filter("restored_as IS NULL")
        .withColumn("reason", F.lit("undeclared"))
        .select(*REJECT_COLUMNS)
    )
    unparsed = statements.filter("table_name = ''").select(
        "dump_id", "line_no", F.lit(UNREAD).alias("reason")
    )
    rejects_path = files.join_path(folder, "rejected")
    undeclared.unionByName(unparsed, allowMissingColumns=True).write.parquet(
        rejects_path
    )
    table_specs = (
        parse_table_spec(row.restored_as, row.body) for row in layouts.toLocalIterator()
    )
    while batch := list(islice(table_specs, MAX_CONCURRENT_JOBS)):
        with releasing():
            rejected = run_concurrently(
                spark,
                [
                    partial(_restore_layout, tuples, table, database, now)
                    for table in batch
                ],
            )
            reduce(DataFrame.union, rejected).write.parquet(rejects_path, mode="append")
    return _summarize_restore(
        targets, tuples, spark.read.schema(undeclared.schema).parquet(rejects_path)
    )
