"""Tests for column profiling on tables other than the videos table."""

from __future__ import annotations

from reelgauge.operators.profile import profile_columns
from tests.builders import NEW_YEAR, at, frame, collect_sorted_rows
from tests.metrics import collect_plan_metrics


def test_no_plan_node_outputs_more_rows_than_the_input(spark):
    wide_df = spark.range(500).selectExpr(*[f"id + {n} AS c{n}" for n in range(8)])
    assert max(collect_plan_metrics(profile_columns(wide_df), "numOutputRows")) == 500
    assert collect_sorted_rows(
        profile_columns(wide_df), "distinct_count", "min_size"
    ) == [(500, n) for n in range(8)]


def test_handles_special_column_names_and_subsecond_timestamps(spark):
    rows = [
        {"a.b": at(), "rows": -1, "size": "a"},
        {"a.b": at(microseconds=1), "rows": -1, "size": "a "},
        {},
    ]
    assert collect_sorted_rows(
        profile_columns(frame(spark, rows, "`a.b` timestamp, rows int, size string"))
    ) == [
        ("a.b", 3, 1, 2, 0, 0, NEW_YEAR, NEW_YEAR),
        ("rows", 3, 1, 1, 0, 2, -1, -1),
        ("size", 3, 1, 2, 0, 0, 1, 2),
    ]
