from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.cli import REPORTS, main
from tests.builders import (
    LOADED_AT,
    ZONE_HEADER,
    LandingFolderBuilder,
    make_raw_table,
    make_trip,
    make_weather_json,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> tuple[int, str]:
        exit_code = main([str(arg) for arg in args], spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


def test_monthly_pipeline_end_to_end(spark, run, tmp_path):
    root = tmp_path / "warehouse"
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    landing.drop_text("zones", f"{ZONE_HEADER}\n1,North,Quay,Core\n2,South,Pier,Core")
    landing.drop_text("weather/2024-01", make_weather_json(["2024-01-15T10:00"]))
    landing.drop_trips("2024-01", [make_trip(), make_trip(fare_amount=-5.0)])

    exit_code, output = run("dashboard", root)
    assert exit_code == 1 and "not built yet" in output
    assert run("run", root, landing.path, "--date", "2024-03-01")[0] == 0
    assert run("check", root) == (0, "All checks passed.\n")
    assert "North - Quay" in run("dashboard", root)[1]
    assert "|50.0" in run("sql", root, "select rejected_pct from mart_data_quality")[1]

    assert run("refresh", root, "trips_by_day")[0] == 0
    run(
        "report",
        "day_top_zones",
        root,
        "--day",
        "2024-01-15",
        "--output",
        tmp_path / "top",
    )
    report_df = spark.read.parquet(str(tmp_path / "top"))
    assert [tuple(row) for row in report_df.collect()] == [(1, 2, 2.5)]

    assert run("retire", root, "2024-01")[0] == 0
    assert "|true" in run("drift", root)[1]
    (unused_path,) = run("unused", root)[1].splitlines()
    assert Path(unused_path, "source_month=2024-01").is_dir()
    assert run("unused", root, "--grace-hours", 1) == (0, "")
    assert run("unused", root, "--grace-hours", 0) == (
        0,
        f"{unused_path}/source_month=2024-01\n",
    )


def test_rules_history_and_compaction(spark, run, tmp_path):
    root = tmp_path / "warehouse"
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    landing.drop_trips("2024-01", [make_trip(tip_amount=77.0)])
    assert run("ingest", root, landing.path)[0] == 0
    assert run("rules", root, "--max-tip-ratio", "none", "--end", "2030-12-31")[0] == 0
    assert (
        "max_tip_ratio: None\nstart: 2019-01-01\nend: 2030-12-31"
        in run("rules", root)[1]
    )
    assert run("snapshot", root) == (0, "The history reaches snapshot 0.\n")
    assert "|77.0" in run("as-of", root, 0)[1]
    assert run("compact", root) == (0, "0 partitions compacted.\n")


def test_failed_checks_and_rejected_files_exit_nonzero(run, small_dir, tmp_path):
    assert run("import", tmp_path, small_dir)[0] == 0
    exit_code, output = run("ingest", tmp_path, small_dir, "--dataset", "zones")
    assert exit_code == 1 and "files were refused" in output
    assert "fact_trips" in run("build", tmp_path)[1]
    exit_code, output = run("check", tmp_path)
    assert exit_code == 1 and "relationships on fact_trips.pickup_date" in output


def test_stream_resumes_from_checkpoint(run, tmp_path):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    for file_number in (1, 2):
        pq.write_table(
            make_raw_table("yellow_trips", [make_trip()]),
            source_dir / f"{file_number}.parquet",
        )
        assert (
            run("stream", tmp_path / "warehouse", "mart_data_quality", source_dir)[0]
            == 0
        )
    assert (
        "|2 "
        in run("sql", tmp_path / "warehouse", "select raw_rows from mart_data_quality")[
            1
        ]
    )


def test_watch_ingests_only_latest_file_per_month(run, tmp_path):
    manifest = {
        "file_id": [1, 2],
        "file_month": ["2024-01"] * 2,
        "landed_at": [LOADED_AT] * 2,
    }
    pq.write_table(pa.table(manifest), tmp_path / "trip_files.parquet")
    rows = pa.table({"file_id": [1, 2, 2], "vendorid": [10, 20, 20]})
    pq.write_to_dataset(rows, tmp_path / "trip_file_rows.parquet")
    assert run("watch", tmp_path / "warehouse", tmp_path)[0] == 0
    _, output = run(
        "sql", tmp_path / "warehouse", "select sum(vendor_id) from yellow_trips"
    )
    assert "|40 " in output


def test_missing_directory_is_not_treated_as_empty(run, tmp_path):
    exit_code, output = run("run", tmp_path / "warehouse", tmp_path / "absent")
    assert exit_code == 1 and "no folder" in output
    assert run("report", "zone_avg_fare", tmp_path / "absent")[0] == 1
    assert not (tmp_path / "warehouse").exists()


def test_malformed_month_is_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("retire", tmp_path, "2024-1")


@pytest.mark.parametrize("name", REPORTS)
def test_report_help_includes_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["report", name, "--help"])
    assert REPORTS[name].__doc__.split()[0] in capsys.readouterr().out
