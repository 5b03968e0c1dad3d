"""Registry of model definitions and their upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators import dimensions, facts, marts, staging
from farehouse.operators.dimensions import DEFAULT_CALENDAR, Calendar
from farehouse.operators.staging import DEFAULT_RULES, ValidityRules
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.tables import read_raw

# Maps each staging view to its raw source table.
STAGING = {
    "stg_yellow_trips": "yellow_trips",
    "stg_zones": "taxi_zones",
    "stg_weather": "weather_hourly",
}
DIMENSIONS = ("dim_date", "dim_payment", "dim_zone", "dim_weather")
FACT_TOTALS = ("zone_hour_totals", "hourly_totals")
FACT_MARTS = ("mart_hourly_zone_demand", "mart_weather_impact", "mart_monthly_revenue")
MARTS_LAYER = (*DIMENSIONS, "fact_trips", *FACT_MARTS, "mart_data_quality")


class Models:
    """Models derived from a folder of raw Parquet tables. ``models[name]`` is a lazy DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str | None,
        rules: ValidityRules = DEFAULT_RULES,
        calendar: Calendar = DEFAULT_CALENDAR,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.rules = rules
        self.calendar = calendar

    def __getitem__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.raw_dir, name)
        return self.derive(name)

    def derive(self, name: str) -> DataFrame:
        """Compute the model ``name`` from the current state of its inputs."""
        return DEFINITIONS[name](self)

    def raw_trips_on(self, day: date) -> DataFrame:
        """Return the raw trips picked up on ``day``, regardless of source month."""
        return self["trips_by_day"].filter(F.col("pickup_date") == day)


DEFINITIONS: dict[str, Callable[[Models], DataFrame]] = {
    "stg_yellow_trips": lambda m: staging.stage_trips(m["yellow_trips"], m.rules),
    "stg_zones": lambda m: staging.stage_zones(m["taxi_zones"]),
    "stg_weather": lambda m: staging.stage_weather(m["weather_hourly"]),
    "dim_date": lambda m: dimensions.dim_date(m.spark, m.calendar),
    "dim_payment": lambda m: dimensions.dim_payment(m.spark),
    "dim_zone": lambda m: dimensions.dim_zone(m["stg_zones"]),
    "dim_weather": lambda m: dimensions.dim_weather(m["stg_weather"]),
    "fact_trips": lambda m: facts.fact_trips(m["stg_yellow_trips"]),
    "zone_hour_totals": lambda m: marts.zone_hour_totals(m["fact_trips"], m.calendar),
    "hourly_totals": lambda m: marts.hourly_totals(m["fact_trips"]),
    "mart_hourly_zone_demand": lambda m: marts.hourly_zone_demand(
        m["zone_hour_totals"], m["dim_zone"]
    ),
    "mart_weather_impact": lambda m: marts.weather_impact(
        m["hourly_totals"], m["dim_weather"]
    ),
    "mart_monthly_revenue": lambda m: marts.monthly_revenue(m["hourly_totals"]),
    "mart_data_quality": lambda m: marts.data_quality(m["stg_yellow_trips"], m.rules),
    "daily_zone_kpis": lambda m: marts.daily_zone_kpis(m["fact_trips"]),
    "hourly_borough_demand": lambda m: marts.hourly_borough_demand(
        m["fact_trips"], m["dim_zone"], m["dim_weather"]
    ),
    "rejected_trips": lambda m: staging.rejected_trips(m["yellow_trips"], m.rules),
    "trips_by_day": lambda m: m["yellow_trips"].selectExpr(
        "*", "date(pickup_datetime) as pickup_date"
    ),
}
