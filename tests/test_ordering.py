"""Tests comparing block-wise order statistics with plain Python on data skewed towards one group and one value."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from reelgauge.operators.ordering import (
    ranking_order,
    exact_median,
    with_running_aggregates,
    top_per_group,
    value_rank_stats,
)
from tests.builders import frame, collect_sorted_rows

SCHEMA = "id bigint, name string, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def random_value():
        return rng.choice(
            [
                7,
                7,
                0,
                rng.randrange(-50, 50),
                rng.randrange(10**9),
                10**15 + rng.randrange(9),
            ]
        )

    return [
        {
            "id": n,
            "name": rng.choice(["hot", "hot", "hot", None, f"n{n % 40}"]),
            "value": random_value(),
        }
        for n in range(600)
    ]


def group_values(rows, row):
    return [other["value"] for other in rows if other["name"] == row["name"]]


@pytest.mark.parametrize("width", [None, 1, 10, 10**12])
def test_running_totals_are_independent_of_block_width(large_spark, rows, width):
    block = None if width is None else F.floor(F.col("value") / width)
    result = with_running_aggregates(
        frame(large_spark, rows, SCHEMA),
        {"t": F.col("value")},
        by=["name"],
        order=[F.asc("value")],
        block=block,
    )
    assert collect_sorted_rows(result, "id", "t", "t_tied", "t_overall") == [
        (
            row["id"],
            sum(value for value in group_values(rows, row) if value <= row["value"]),
            row["value"] * group_values(rows, row).count(row["value"]),
            sum(group_values(rows, row)),
        )
        for row in rows
    ]


def test_running_max_carries_forward_across_all_null_blocks(spark):
    sparse_df = frame(
        spark,
        [{"id": n, "value": n if n in (3, 40) else None} for n in range(50)],
        SCHEMA,
    )
    block = F.floor(F.col("id") / 5)
    result = with_running_aggregates(
        sparse_df,
        {"last": F.col("value")},
        by=[],
        order=[F.asc("id")],
        block=block,
        aggregate=F.max,
    )
    assert collect_sorted_rows(result, "id", "last") == [
        (n, None if n < 3 else 3 if n < 40 else 40) for n in range(50)
    ]


def test_value_rank_stats_counts_rows_per_group_and_subgroup(either_spark, rows):
    result = value_rank_stats(
        frame(either_spark, rows, SCHEMA), "value", {"n": F.count("*")}, within="name"
    )
    actual = set(
        collect_sorted_rows(
            result,
            "name",
            "value",
            "group_n",
            "group_n_tied",
            "subgroup_n",
            "subgroup_n_overall",
        )
    )
    all_values = [row["value"] for row in rows]
    assert actual == {
        (
            row["name"],
            row["value"],
            sum(value <= row["value"] for value in all_values),
            all_values.count(row["value"]),
            sum(value <= row["value"] for value in group_values(rows, row)),
            len(group_values(rows, row)),
        )
        for row in rows
    }


def test_exact_median(either_spark, rows):
    null_value_rows = [{"id": -1, "name": "hot"}, {"id": -2, "name": "no values"}]
    result = exact_median(
        frame(either_spark, rows + null_value_rows, SCHEMA),
        "value",
        by=["name"],
        spread_by="id",
    )
    expected = {
        row["name"]: (
            len(group_values(rows, row)),
            statistics.median(group_values(rows, row)),
        )
        for row in rows
    }
    assert {
        row.name: (row.value_count, row.median) for row in result.collect()
    } == expected | {"no values": (0, None)}


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_per_group_below_and_above_window_group_limit_threshold(spark, k):
    input_rows = [
        {"id": n, "name": "hot" if n % 10 else None, "value": n % 97 or None}
        for n in range(3_000)
    ]
    result = top_per_group(
        frame(spark, input_rows, SCHEMA), ["name"], ranking_order("value", "id"), k
    )
    ranked = sorted(input_rows, key=lambda row: (-(row["value"] or 0), row["id"]))
    expected = [
        (name, rank, row["id"])
        for name in ("hot", None)
        for rank, row in enumerate(
            [row for row in ranked if row["name"] == name][:k], start=1
        )
    ]
    assert collect_sorted_rows(result, "name", "place", "id") == expected
