from __future__ import annotations

import pytest

from reelgauge.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_list_shows_query_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions["top_creators"] == "The ten creators with the most total views."
    assert "None" not in descriptions.values()


def test_query_result_is_printed_and_saved(run, awkward_dir, tmp_path):
    assert "402" in run(
        "query",
        "row_count",
        "--data",
        awkward_dir,
        "--save-in",
        tmp_path,
        "--format",
        "csv",
    )
    [csv_file] = (tmp_path / "row_count").glob("*.csv")
    assert csv_file.read_text().split() == ["video_count", "402"]
    assert "402" in run("sql", "--data", awkward_dir, "SELECT count(*) FROM videos")


def test_export_import_round_trip(run, awkward_dir, tmp_path):
    dumps_path = run(
        "export", "--data", awkward_dir, "--output", tmp_path / "export"
    ).strip()
    import_summary = run(
        "import", "--dumps", dumps_path, "--output", tmp_path / "import", "--steps", 1
    )
    assert "|1|402|0|0|0|402|" in import_summary.replace(" ", "")
    assert "duplicate" not in run(
        "replay", "--dumps", dumps_path, "--output", tmp_path / "replay"
    )
    url = "jdbc:derby:memory:command_line;create=true"
    assert "weekly_videos: 402 rows, 0 rejects" in run(
        "load", "--dumps", dumps_path, "--output", tmp_path, "--url", url
    )


def test_from_stored_flag_is_rejected_for_unsupported_streams(run, blank_dir, tmp_path):
    assert "100.0" in run(
        "stream",
        "categories",
        "--data",
        blank_dir,
        "--output",
        tmp_path,
        "--from-stored",
    )
    with pytest.raises(SystemExit):
        run(
            "stream",
            "monitor",
            "--data",
            blank_dir,
            "--output",
            tmp_path,
            "--from-stored",
        )
