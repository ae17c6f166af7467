"""Row-level validation of table constraints, so that one bad row never fails a load.

Rejection reasons have the form ``null:<column>``, ``too_long:<column>`` or ``duplicate:<key columns>``. Unless declared
otherwise, text keys are compared ignoring case, accents and Unicode normalization form. A key that contains a null is
never a duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import all_of, normalize_name, sql_name, sql_string
from reelgauge.operators.joins import broadcast_if_small, skew_aware_join
from reelgauge.schema import TEXT, TableSpec
from reelgauge.workspace import checkpoint


class ValidationResult(NamedTuple):
    """The valid rows to insert, and the rejected rows with their ``reason``."""

    admitted: DataFrame
    rejected: DataFrame


def row_validation_rules(table: TableSpec) -> dict[str, str]:
    """Map each row-level rule's rejection reason to the SQL predicate that is true when the rule is violated."""
    required_cols = [column for column in table.columns if column.required]
    length_limited_cols = [
        column for column in table.columns if column.max_length is not None
    ]
    return {
        f"null:{column.reported_name}": f"{sql_name(column.name)} IS NULL"
        for column in required_cols
    } | {
        f"too_long:{column.reported_name}": f"char_length({sql_name(column.name)}) > {column.max_length}"
        for column in length_limited_cols
    }


def first_failed_rule(table: TableSpec) -> Column:
    """Return the reason for the first rule in :func:`row_validation_rules` that a row violates, or null."""
    cases = " ".join(
        f"WHEN {predicate} THEN {sql_string(reason)}"
        for reason, predicate in row_validation_rules(table).items()
    )
    return F.expr(f"CASE {cases} END" if cases else "CAST(NULL AS string)")


def valid_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows that pass all :func:`row_validation_rules`."""
    return df.filter(first_failed_rule(table).isNull())


def _normalized_key_columns(table: TableSpec, key: Sequence[str]) -> dict[str, Column]:
    cols_to_normalize = [
        column.name
        for column in table.columns
        if column.data_type == TEXT and not column.compares_exactly
    ]
    return {
        f"_key_{name}": (
            normalize_name(F.col(name)) if name in cols_to_normalize else F.col(name)
        )
        for name in key
    }


def _is_key_non_null(key: Sequence[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in key)


def _duplicate_reason(table: TableSpec, key: Sequence[str]) -> str:
    return "duplicate:" + ",".join(table.column(name).reported_name for name in key)


def validate_rows(incoming: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per incoming record and violated rule: ``offer_id``, ``reason`` and the record's key columns.

    The records are unordered, so all that share a key are flagged as duplicates. Exact copies of a record, including
    its ``offer_id``, count once. Only the keys and one flag per rule are shuffled, never the text payload.
    """
    rules = row_validation_rules(table)
    key_columns = table.key_columns
    flags = [
        f"{predicate} AS {sql_name(reason)}" for reason, predicate in rules.items()
    ]
    flagged = deduplicated = checkpoint(
        incoming.selectExpr("offer_id", *key_columns, *flags).distinct()
    )

    reasons = [F.when(F.col(reason), reason) for reason in rules]
    for key in table.keys:
        normalized_key, reason = _normalized_key_columns(table, key), _duplicate_reason(
            table, key
        )
        duplicate_keys = checkpoint(
            deduplicated.filter(_is_key_non_null(key))
            .withColumns(normalized_key)
            .groupBy(*normalized_key)
            .agg(F.count("*").alias(reason))
            .filter(F.col(reason) > 1)
        )
        flagged = skew_aware_join(
            flagged.withColumns(normalized_key),
            duplicate_keys,
            list(normalized_key),
            spread_by="offer_id",
            how="left",
        )
        reasons.append(F.when(F.col(reason).isNotNull(), reason))
    rule_results = flagged.select(
        "offer_id", F.explode(F.array(*reasons)).alias("reason"), *key_columns
    )
    return rule_results.filter(F.col("reason").isNotNull())


def find_insert_violations(
    candidates: DataFrame,
    table: TableSpec,
    position_cols: Sequence[str],
    stored: DataFrame | None = None,
    scope: Sequence[str] = (),
    replacing: Column | None = None,
) -> DataFrame:
    """Return the ``position_cols`` and ``reason`` of the rows that cannot be inserted into ``table``.

    ``candidates`` is a materialized DataFrame with one row per position, the key columns, and a ``reason`` that is
    null for rows that pass row-level validation. Such a row is rejected if it shares a key with a ``stored`` row or an
    earlier valid candidate, even one that is itself rejected as a duplicate. Uniqueness is checked separately within
    each ``scope``. Rows matching ``replacing`` use last-write-wins instead: they take precedence over all earlier
    candidates and are superseded only by later rows that also match.

    The row to keep for each key is found by aggregation and joined back on position, so a hot key is never shuffled
    to a single task.
    """
    position = F.struct(*position_cols)
    retained_position = (
        F.min(position)
        if replacing is None
        else F.coalesce(F.max(F.when(replacing, position)), F.min(position))
    )
    results = candidates.select(*position_cols, *table.key_columns, "reason")
    for key in table.keys:
        normalized_key = _normalized_key_columns(table, key)
        retained = (
            candidates.filter(F.col("reason").isNull() & _is_key_non_null(key))
            .withColumns(normalized_key)
            .groupBy(*scope, *normalized_key)
            .agg(retained_position.alias("first"))
        )
        if stored is not None:
            retained = retained.join(
                stored.withColumns(normalized_key),
                [*scope, *normalized_key],
                "left_anti",
            )
        duplicate_reason = F.when(
            _is_key_non_null(key) & F.col("_is_first").isNull(),
            _duplicate_reason(table, key),
        )
        results = (
            results.join(
                retained.select("first.*", F.lit(True).alias("_is_first")),
                list(position_cols),
                "left",
            )
            .withColumn("reason", F.coalesce("reason", duplicate_reason))
            .drop("_is_first")
        )
    return results.filter(F.col("reason").isNotNull()).select(*position_cols, "reason")


def split_by_constraints(
    candidates: DataFrame,
    table: TableSpec,
    position_cols: Sequence[str],
    stored: DataFrame | None = None,
    scope: Sequence[str] = (),
    replacing: Column | None = None,
) -> ValidationResult:
    """Split ``candidates`` into valid and rejected rows using :func:`find_insert_violations`.

    If the violations are small enough to broadcast, the full rows are not shuffled.
    """
    violations = broadcast_if_small(
        checkpoint(
            find_insert_violations(
                candidates, table, position_cols, stored, scope, replacing
            )
        )
    )
    rows = candidates.drop("reason")
    return ValidationResult(
        rows.join(violations, list(position_cols), "left_anti"),
        rows.join(violations, list(position_cols)),
    )
