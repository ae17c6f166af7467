"""Helpers for building column expressions."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal. Braces are escaped to prevent ``${variable}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def sql_name(*parts: str) -> str:
    """Build a dotted Spark SQL identifier, quoting each part so that it can contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Like ``df.select(*names)``, but with one JVM call instead of several per column, which matters on wide tables."""
    return df.selectExpr(*map(sql_name, names))


def struct_of(names: Iterable[str]) -> Column:
    """Build ``struct(*names)`` as one SQL expression to minimize JVM calls, like :func:`select_columns`."""
    return F.expr(f"struct({', '.join(map(sql_name, names))})")


def normalize_name(name: Column) -> Column:
    """Collate a name so that grouping and joins ignore case, accents and Unicode form, as in the source database.

    Whitespace is still significant.
    """
    return F.collate(name, "UNICODE_CI_AI")
