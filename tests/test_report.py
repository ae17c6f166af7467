from __future__ import annotations

import pytest

from reelgauge.operators.categories import category_counts
from reelgauge.plans.report import CONTROL_COLUMNS, write_report, write_video_report
from reelgauge.queries.definitions import sql_definition
from reelgauge.queries.inputs import stored_videos
from tests.awkward import NAMES, TEXTS
from tests.builders import NEW_YEAR, make_prepared_videos, collect_sorted_rows, stored
from tests.comparison import assert_same_table, run_sql


def test_rerun_overwrites_every_table_with_its_query_result(
    spark, awkward_dir, tmp_path
):
    totals_df = write_video_report(
        stored(spark, [{"pubdate": NEW_YEAR - 1}, {"pubdate": NEW_YEAR}]),
        str(tmp_path),
        "+08:00",
    )
    assert {("daily_series", 1, None), ("view_forecast", 0, None)} <= set(
        collect_sorted_rows(totals_df)
    )

    write_video_report(stored_videos(spark, awkward_dir), str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(CONTROL_COLUMNS)
    for name in CONTROL_COLUMNS:
        assert_same_table(
            spark.read.parquet(str(tmp_path / name)).toArrow(),
            run_sql(sql_definition(name), awkward_dir),
        )


def test_empty_input_writes_no_output(spark, tmp_path):
    assert write_video_report(stored(spark, []), str(tmp_path / "report")).isEmpty()
    assert not (tmp_path / "report").exists()


@pytest.mark.parametrize("format", ["orc", "csv", "json"])
def test_non_parquet_formats_round_trip_edge_case_names(spark, tmp_path, format):
    counts_df = category_counts(
        make_prepared_videos(spark, [{"tname": name} for name in NAMES + TEXTS])
    )
    assert collect_sorted_rows(
        write_report({"counts": counts_df}, str(tmp_path), format)["counts"]
    ) == collect_sorted_rows(counts_df)
