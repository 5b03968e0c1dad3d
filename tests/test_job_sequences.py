"""Test multi-step jobs against a sequential reference implementation in Python and DuckDB."""

import csv
import io
import json
import re
from datetime import datetime

import pytest

from farehouse.plain_sql import build_sql
from farehouse.plans import queries as jobs
from farehouse.sources.zone_files import MISSING_TOKENS
from tests.builders import ZONE_HEADER
from tests.compare import assert_frames_equal, fetch_arrow, open_duckdb


def is_valid_month(month: str) -> bool:
    return bool(re.fullmatch(r"\d{4}-\d\d", month)) and 1 <= int(month[-2:]) <= 12


def parse_zone_rows(body: str) -> list[tuple] | None:
    header, *records = [record for record in csv.reader(io.StringIO(body)) if record]
    ids = [record[0] for record in records]
    has_valid_ids = all(map(str.isdigit, ids)) and len(set(ids)) == len(ids)
    if ",".join(header) != ZONE_HEADER or not has_valid_ids:
        return None
    return [
        (
            int(zone_id),
            *(None if field in MISSING_TOKENS else field for field in fields),
        )
        for zone_id, *fields in records
    ]


def parse_weather_rows(body: str) -> list[tuple] | None:
    try:
        hourly = json.loads(body)["hourly"]
        measures = ("temperature_2m", "precipitation", "snowfall", "wind_speed_10m")
        times = [datetime.fromisoformat(time) for time in hourly["time"]]
        return list(zip(times, *(hourly[name] for name in measures), strict=True))
    except (ValueError, KeyError, TypeError):
        return None


class ReferenceWarehouse:
    """Reference warehouse that updates raw trips, facts and the ingestion log one file at a time."""

    def __init__(self, data_dir: str):
        self.db = open_duckdb(data_dir)
        self.db.execute("create table raw as select * from yellow_trips")
        self.db.execute("create or replace view yellow_trips as select * from raw")
        self.db.execute(f"create table kept as {build_sql('fact_trips')}")
        self.db.execute(f"create table arrived as {build_sql('conformed_file_rows')}")
        self.log = []

    def rows(self, sql: str) -> list[tuple]:
        return self.db.sql(sql).fetchall()

    def landed(self, table: str, columns: str) -> list[tuple]:
        return self.rows(f"select {columns} from {table} order by landed_at, file_id")

    def load_zones(self) -> list[tuple]:
        zones = self.rows("select * from taxi_zones")
        for (body,) in self.landed("zone_files", "body"):
            if (parsed := parse_zone_rows(body)) is not None:
                zones = parsed
                self.log.append(("taxi_zones", None, len(parsed)))
        return zones

    def load_weather(self) -> list[tuple]:
        weather_rows = self.rows("select * exclude (loaded_at) from weather_hourly")
        for month, body in self.landed("weather_files", "file_month, body"):
            if (
                is_valid_month(month)
                and (parsed := parse_weather_rows(body)) is not None
            ):
                weather_rows = [row for row in weather_rows if row[-1] != month]
                weather_rows += [(*row, month) for row in parsed]
                self.log.append(("weather_hourly", month, len(parsed)))
        return weather_rows

    def load_trips(self, only_last_of: str | None = None) -> None:
        files = [
            f
            for f in self.landed("trip_files", "file_id, file_month")
            if is_valid_month(f[1])
        ]
        if only_last_of:
            files = [file for file in files if file[1] == only_last_of][-1:]
        for file_id, month in files:
            file_rows_sql = (
                f"select * exclude (file_id) from arrived where file_id = {file_id}"
            )
            self.db.execute(f"delete from raw where source_month = '{month}'")
            self.db.execute(f"insert into raw by name {file_rows_sql}")
            self.log.append(("yellow_trips", month, len(self.rows(file_rows_sql))))
            self.db.execute(
                f"create or replace table batch as {build_sql('fact_trips')} "
                "where source_month >= (select ifnull(max(source_month), '') from kept)"
            )
            self.db.execute(
                "delete from kept where trip_id in (select trip_id from batch)"
            )
            self.db.execute("insert into kept select * from batch")


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def replay(data_dir) -> ReferenceWarehouse:
    return ReferenceWarehouse(data_dir)


def assert_rows_equal(actual_df, expected: list[tuple]) -> None:
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])

    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_load_zones(spark, data_dir, replay):
    assert_rows_equal(jobs.load_zones(spark, data_dir), replay.load_zones())


def test_load_weather(spark, data_dir, replay):
    assert_rows_equal(jobs.load_weather(spark, data_dir), replay.load_weather())


def test_ingest_all(spark, data_dir, replay):
    replay.load_zones()
    replay.load_weather()
    replay.load_trips()
    assert_rows_equal(jobs.ingest_all(spark, data_dir), replay.log)


def test_fact_incremental(spark, data_dir, replay):
    replay.load_trips()
    assert_frames_equal(
        jobs.fact_incremental(spark, data_dir),
        fetch_arrow(replay.db, "select * from kept"),
    )


def test_backfill_full_refresh(spark, data_dir, replay):
    replay.load_trips()
    expected = fetch_arrow(replay.db, build_sql("monthly_revenue"))
    assert_frames_equal(jobs.backfill_full_refresh(spark, data_dir), expected)


def test_incremental_drift_audit(spark, data_dir, replay):
    replay.load_trips()
    stored = {row[0]: row for row in replay.rows("select * from kept")}
    rebuilt = {row[0]: row for row in replay.rows(build_sql("fact_trips"))}
    counts_by_month = {}
    for key, row in {**stored, **rebuilt}.items():
        status_index = (
            3
            if key not in stored
            else 2 if key not in rebuilt else int(stored[key] != rebuilt[key])
        )
        counts_by_month.setdefault(row[-1], [0, 0, 0, 0])[status_index] += 1
    expected = [
        (month, *counts, any(counts[1:])) for month, counts in counts_by_month.items()
    ]
    assert_rows_equal(jobs.incremental_drift_audit(spark, data_dir), expected)


def test_monthly_refresh(spark, data_dir, replay):
    replay.load_trips(only_last_of="2024-05")
    expected = fetch_arrow(
        replay.db,
        "select source_month, raw_rows, rejected_rows, trips, revenue, revenue_mom_pct "
        f"from ({build_sql('data_quality')}) "
        f"full join ({build_sql('monthly_revenue')}) using (source_month)",
    )
    assert_frames_equal(jobs.monthly_refresh(spark, data_dir), expected)
