"""Check that streaming jobs match their batch equivalents, including after a restart."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farehouse import Warehouse
from farehouse.plain_sql import build_sql
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.landing import LandingTables
from farehouse.sources.tables import Table
from farehouse.streaming.runner import StreamRun, read_stream
from farehouse.streaming.trip_files import start_trip_file_stream
from farehouse.streaming.trips import (
    follow_data_quality,
    follow_fact,
    follow_hourly_demand,
)
from farehouse.streaming.weather import follow_weather
from tests.builders import (
    LOADED_AT,
    make_df,
    make_raw_df,
    make_raw_table,
    make_weather_reading,
    make_trip,
    values,
    make_zone,
)
from tests.compare import assert_frames_equal, fetch_arrow, open_duckdb


class FileStreamSource:
    """A file source that feeds a streaming job one file per micro-batch."""

    def __init__(self, warehouse: Warehouse, folder: Path, schema, start_query):
        self.warehouse = warehouse
        self._arrivals = folder / "arrivals"
        self._arrivals.mkdir()
        stream_df = read_stream(
            warehouse.spark, str(self._arrivals), schema, files_per_batch=1
        )
        self._start = lambda: start_query(
            stream_df, self.warehouse, StreamRun(str(folder / "checkpoint"))
        )

    def send(self, arrow_table: pa.Table, files: int = 1) -> None:
        rows_per_file = -(-arrow_table.num_rows // files)
        for part in range(files):
            file_index = len(list(self._arrivals.iterdir()))
            pq.write_table(
                arrow_table.slice(part * rows_per_file, rows_per_file),
                self._arrivals / f"{file_index}.parquet",
            )

    def catch_up(self) -> None:
        self._start().awaitTermination()

    def stop_after_publishing(self, monkeypatch, versions: int) -> None:
        """Fail after a micro-batch is published but before Spark commits it, forcing a replay."""
        original_publish = Table.publish
        published_tables = []

        def publish_then_fail(table, *args, **kwargs):
            original_publish(table, *args, **kwargs)
            published_tables.append(table)
            if len(published_tables) == versions:
                raise InterruptedError("stopped for the test")

        expected_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(Table, "publish", publish_then_fail)
            self.catch_up()


@pytest.mark.parametrize(
    ("source", "follow", "table", "definition"),
    [
        ("yellow_trips", follow_fact, "fact_trips", "fact_trips"),
        (
            "yellow_trips",
            follow_hourly_demand,
            "hourly_borough_demand",
            "hourly_borough_demand",
        ),
        ("yellow_trips", follow_data_quality, "mart_data_quality", "data_quality"),
        ("weather_hourly", follow_weather, "dim_weather", "dim_weather"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, source, follow, table, definition
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", raw_dir=awkward_dir)
    file_source = FileStreamSource(warehouse, tmp_path, RAW_SCHEMAS[source], follow)
    raw_table = pq.read_table(f"{awkward_dir}/{source}.parquet")
    file_source.send(raw_table, files=3)
    file_source.stop_after_publishing(monkeypatch, versions=1)
    file_source.stop_after_publishing(monkeypatch, versions=2)
    file_source.send(raw_table.slice(0, 0))
    file_source.catch_up()
    expected = fetch_arrow(open_duckdb(awkward_dir), build_sql(definition))
    assert_frames_equal(warehouse.table(table).read().drop("loaded_at"), expected)


def test_late_duplicate_replaces_trip_only_if_valid_and_sorts_lower(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse", fact_by_day=True)
    file_source = FileStreamSource(
        warehouse, tmp_path, RAW_SCHEMAS["yellow_trips"], follow_fact
    )

    def ingest_and_get_tips(*rows: dict) -> list[float]:
        file_source.send(make_raw_table("yellow_trips", list(rows)))
        file_source.catch_up()
        return values(warehouse["fact_trips"].orderBy("pickup_date"), "tip_amount")

    assert ingest_and_get_tips(
        make_trip(tip_amount=3.0), make_trip("2024-01-20 10:00")
    ) == [3.0, 2.0]
    unaffected_files = warehouse.table("fact_trips").read(["2024-01-20"]).inputFiles()
    lower_tip_wrong_month = make_trip(tip_amount=0.0, source_month="2024-02")
    assert ingest_and_get_tips(make_trip(tip_amount=4.0), lower_tip_wrong_month) == [
        3.0,
        2.0,
    ]
    late_trip = make_trip("2019-06-01 10:00", tip_amount=5.0)
    assert ingest_and_get_tips(make_trip(tip_amount=1.0), late_trip) == [5.0, 1.0, 2.0]
    assert (
        warehouse.table("fact_trips").read(["2024-01-20"]).inputFiles()
        == unaffected_files
    )


def test_write_amplification_stays_low_across_micro_batches(
    spark, medium_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", fact_by_day=True)
    file_source = FileStreamSource(
        warehouse, tmp_path, RAW_SCHEMAS["yellow_trips"], follow_fact
    )
    month_filter = [("source_month", "=", "2024-01")]
    file_source.send(
        pq.read_table(f"{medium_dir}/yellow_trips.parquet", filters=month_filter),
        files=12,
    )
    file_source.catch_up()
    fact_table = warehouse.table("fact_trips")
    assert (
        fact_table.read().count()
        <= fact_table.scan_storage().count()
        < 1.5 * fact_table.read().count()
    )


def test_hourly_demand_counts_late_trips_but_not_late_duplicates(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse", fact_by_day=True)
    warehouse.table("taxi_zones").replace(
        make_raw_df(spark, "taxi_zones", [make_zone(1)])
    )
    file_source = FileStreamSource(
        warehouse, tmp_path, RAW_SCHEMAS["yellow_trips"], follow_hourly_demand
    )
    file_source.send(
        make_raw_table("yellow_trips", [make_trip(), make_trip("2024-01-20 10:00")])
    )
    file_source.catch_up()
    file_source.warehouse = Warehouse(spark, warehouse.root, fact_by_day=False)
    file_source.send(
        make_raw_table(
            "yellow_trips", [make_trip(tip_amount=1.0), make_trip("2024-01-15 10:30")]
        )
    )
    file_source.catch_up()
    demand_df = warehouse["hourly_borough_demand"].orderBy("pickup_hour")
    assert values(demand_df, "trips", "revenue", "weather_category") == [
        (2, 24, None),
        (1, 12, None),
    ]


def test_stale_weather_reading_does_not_overwrite_newer_one(warehouse, tmp_path):
    file_source = FileStreamSource(
        warehouse, tmp_path, RAW_SCHEMAS["weather_hourly"], follow_weather
    )
    for age_days, temperature in ((1, 31.0), (2, -4.0)):
        loaded_at = LOADED_AT - timedelta(age_days)
        row = make_weather_reading(
            "2024-01-15 10:00", temperature_c=temperature, loaded_at=loaded_at
        )
        file_source.send(make_raw_table("weather_hourly", [row]))
        file_source.catch_up()
    assert values(warehouse["dim_weather"], "weather_category") == ["Hot (30C+)"]


def test_trip_files_are_loaded_exactly_once_across_restart(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    landing = LandingTables(spark, awkward_dir)

    def start_query(stream_df, target, config):
        return start_trip_file_stream(
            stream_df, lambda: landing.listing("trips"), target, config
        )

    file_source = FileStreamSource(
        warehouse, tmp_path, landing.trip_rows.schema, start_query
    )
    file_source.send(pq.read_table(f"{awkward_dir}/trip_file_rows.parquet"), files=3)
    file_source.stop_after_publishing(monkeypatch, versions=2)
    file_source.catch_up()
    delivered_months_filter = (
        " where source_month in (select file_month from trip_files)"
    )
    expected = fetch_arrow(
        open_duckdb(awkward_dir), build_sql("load_trips") + delivered_months_filter
    )
    assert_frames_equal(warehouse["yellow_trips"].drop("loaded_at"), expected)


def test_newer_file_overwrites_its_month_partition(spark, warehouse, tmp_path):
    listing = {"file_id": [], "file_month": [], "landed_at": []}

    def start_query(stream_df, target, config):
        return start_trip_file_stream(
            stream_df, lambda: make_df(spark, **listing), target, config
        )

    file_source = FileStreamSource(
        warehouse,
        tmp_path,
        make_df(spark, file_id=[0], VendorID=[0]).schema,
        start_query,
    )

    def ingest_and_get_vendors(
        file_id: int, month: str, batch_file_ids: list[int]
    ) -> list[int]:
        for column, value in zip(listing.values(), (file_id, month, LOADED_AT)):
            column.append(value)
        file_source.send(
            pa.table({"file_id": batch_file_ids, "VendorID": batch_file_ids})
        )
        file_source.catch_up()
        return sorted(values(warehouse["yellow_trips"], "vendor_id"))

    assert ingest_and_get_vendors(1, "2024-1", [1]) == []
    assert ingest_and_get_vendors(2, "2024-01", [2, 2, 99]) == [2, 2]
    assert ingest_and_get_vendors(3, "2024-02", [2, 3]) == [2, 2, 2, 3]
    assert ingest_and_get_vendors(4, "2024-01", [2, 4]) == [3, 4]
