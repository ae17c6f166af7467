"""Shared helpers for the corpus operators: id deduplication, pass-through columns and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.columns import sql_name, struct_of
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import broadcast_if_small, skew_aware_join
from reelgauge.workspace import checkpoint

_INPUT_PREFIX = "input:"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def readable_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, for operators that work on characters."""
    return F.make_valid_utf8(text_or_empty())


def hash_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id, as required for results keyed by id.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest ``content`` is kept.
    The duplicate check shuffles only the ids, so a table with unique ids is returned without a full shuffle.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .agg(F.count("*"))
        .first()[0]
        == 0
    ):
        return non_null_df
    max_content_row = F.max_by(struct_of(df.columns), F.struct(content))
    return non_null_df.groupBy(key).agg(max_content_row.alias("_row")).select("_row.*")


def select_document_texts(
    docs: DataFrame, text_fn: Callable[[], Column] = text_or_empty
) -> DataFrame:
    """Select ``doc_id`` as a long and a non-null ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_fn().alias("text"))
    )


def filter_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those whose ``kept`` is false in ``decisions_df``, preserving all columns."""
    dropped_ids_df = broadcast_if_small(
        checkpoint(decisions_df.filter(~F.col("kept")).select("doc_id"))
    )
    return (
        deduplicate_by_id(docs)
        .join(dropped_ids_df, "doc_id", "left_anti")
        .select(*map(sql_name, docs.columns))
    )


def prefix_input_columns(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Prefix all column names to avoid collisions with intermediate columns, and append ``extra_columns``."""
    return df.select(
        *[F.col(sql_name(name)).alias(_INPUT_PREFIX + name) for name in df.columns],
        *extra_columns,
    )


def restore_input_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo :func:`prefix_input_columns` and append ``added_columns``, which replace input columns of the same name."""
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    restored_columns = [
        F.col(sql_name(_INPUT_PREFIX + name)).alias(name)
        for name in input_names
        if name.lower() not in added_columns
    ]
    return df.select(*restored_columns, *added_columns)


def min_id_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge ``(a, b)`` to another with the ``smallest`` id in its connected component.

    The result is checkpointed.
    """
    components_df = checkpoint(connected_components(edges_df))
    min_ids_df = checkpoint(
        components_df.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("nodes")
        )
    )
    joined_df = skew_aware_join(
        components_df, min_ids_df, ["component"], load="nodes", spread_by="node"
    )
    return checkpoint(joined_df.select("node", "smallest"))
