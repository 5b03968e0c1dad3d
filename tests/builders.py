"""Builders for synthetic trips, zones, weather readings and landing files used in tests."""

from __future__ import annotations

import json
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.operators.dimensions import dim_weather
from farehouse.operators.facts import fact_trips
from farehouse.operators.staging import stage_trips, stage_weather, stage_zones
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.landing import LandingFolder
from farehouse.sources.trip_files import FILE_COLUMN_NAMES

LOADED_AT = datetime(2024, 6, 1, tzinfo=UTC)
ZONE_HEADER = "LocationID,Borough,Zone,service_zone"
TABLES = (*RAW_SCHEMAS, "trip_files", "trip_file_rows", "zone_files", "weather_files")


def make_trip(
    pickup: str | datetime = "2024-01-15 10:00", minutes: float = 10, **overrides
) -> dict:
    """Build a valid raw 2-mile card trip from zone 1 to 2, with the pickup month as source month."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendor_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pu_location_id": 1,
        "do_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        "source_month": f"{start:%Y-%m}",
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_trips(pickup: str | datetime, count: int, **overrides) -> list[dict]:
    """Build ``count`` distinct trips with the same pickup time."""
    return [make_trip(pickup, vendor_id=i, **overrides) for i in range(count)]


def make_zone(
    location_id: int, borough: str | None = "North", name: str | None = None
) -> dict:
    name = name or f"Zone {location_id}"
    return {
        "location_id": location_id,
        "borough": borough,
        "zone": name,
        "service_zone": "Core",
    }


def make_weather_reading(hour: str | datetime, **overrides) -> dict:
    """Build a raw weather reading that defaults to mild, dry conditions."""
    obs_time = datetime.fromisoformat(hour) if isinstance(hour, str) else hour
    return {
        "obs_time": obs_time,
        "temperature_c": 10.0,
        "precipitation_mm": 0.0,
        "snowfall_cm": 0.0,
        "wind_speed_kmh": 5.0,
        "source_month": f"{obs_time:%Y-%m}",
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_raw_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[name]))


def make_raw_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_raw_df(spark, "yellow_trips", rows)


def make_raw_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_raw_table(name, rows), RAW_SCHEMAS[name])


def make_fact_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return fact_trips(stage_trips(make_raw_trips_df(spark, rows)))


def make_zones_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_zones(make_raw_df(spark, "taxi_zones", rows))


def make_weather_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return dim_weather(stage_weather(make_raw_df(spark, "weather_hourly", rows)))


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, preserving row order."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_weather_json(times: list, **overrides) -> str:
    metrics = ("temperature_2m", "precipitation", "snowfall", "wind_speed_10m")
    hourly = {"time": times, **dict.fromkeys(metrics, [0.0] * len(times)), **overrides}
    return json.dumps({"station": "Test Mast", "hourly": hourly})


class LandingFolderBuilder(LandingFolder):
    """A landing folder that writes test files with strictly increasing modification times."""

    def __init__(self, spark: SparkSession, path: Path):
        super().__init__(spark, str(path))
        self.path = path
        self._landed = 0

    def drop_text(self, folder: str, text: str) -> None:
        self._drop(folder, lambda path: path.write_bytes(text.encode()))

    def drop_trips(self, month: str, rows: list[dict]) -> None:
        table = make_raw_table("yellow_trips", rows).drop_columns(
            ["source_month", "loaded_at"]
        )
        source_table = table.rename_columns(
            {raw: src for src, raw in FILE_COLUMN_NAMES.items()}
        )
        self._drop(f"trips/{month}", lambda path: pq.write_table(source_table, path))

    def _drop(self, folder: str, write_fn) -> None:
        self._landed += 1
        # File names sort in reverse arrival order, so readers must order by modification time.
        path = self.path / folder / f"file-{999 - self._landed}"
        path.parent.mkdir(parents=True, exist_ok=True)
        write_fn(path)
        os.utime(path, (self._landed, self._landed))


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table in ``source_dir``, preserving its schema."""
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in ``source_dir``, injecting data quality issues.

    Shuffles rows and adds duplicates and nulls. For skew, a third of the trips are copies of one
    trip with varying tips.
    """
    rng = random.Random(7)
    required_cols = {"source_month", "loaded_at", "obs_time", "location_id", "file_id"}

    def inject_nulls(row: dict) -> dict:
        return {
            k: v if k in required_cols or rng.random() > 0.02 else None
            for k, v in row.items()
        }

    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in ("yellow_trips", "weather_hourly", "trip_file_rows"):
            rows += rng.sample(rows, len(rows) // 10)
        if not name.endswith("_files"):
            rows = [inject_nulls(row) for row in rows]
        if name == "yellow_trips":
            rows += [
                make_trip(tip_amount=rng.randrange(3000) / 100)
                for _ in range(len(rows) // 2)
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
