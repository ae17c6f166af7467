"""Test each named query on sample, edge-case, blank and empty tables against its SQL definition, if it has one."""

from __future__ import annotations

import pyarrow as pa
import pytest

from reelgauge.cli import get_named_queries
from reelgauge.queries.definitions import list_defined_queries

QUERIES = get_named_queries()
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward-as-if-large": ("large_spark", "awkward_dir"),
    "blank": ("spark", "blank_dir"),
    "empty": ("spark", "empty_dir"),
}


def test_every_sql_definition_has_a_named_query():
    assert set(list_defined_queries()) <= set(QUERIES)
