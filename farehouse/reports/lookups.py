"""Single-day and single-month queries, which should scan little data outside that period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.months import validate_month
from farehouse.functions.numbers import exact_mean, round_half_away
from farehouse.operators.facts import filter_by_pickup_range


def day_top_zones(raw_day: DataFrame, n: int = 10) -> DataFrame:
    """Return a day's top ``n`` pickup zones by raw row count (valid or not), with average fare."""
    by_zone = raw_day.groupBy("pu_location_id")
    avg_fare = round_half_away(exact_mean("fare_amount"), 2).alias("avg_fare")
    return _top_n_by_trips(by_zone.agg(F.count("*").alias("trips"), avg_fare), n)


def month_top_zones(raw: DataFrame, month: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` pickup zones by row count in the source file for ``month``."""
    by_zone = raw.filter(F.col("source_month") == validate_month(month)).groupBy(
        "pu_location_id"
    )
    return _top_n_by_trips(by_zone.agg(F.count("*").alias("trips")), n)


def zone_avg_fare(raw: DataFrame) -> DataFrame:
    """Return the average fare per pickup zone over all raw rows, including refunds."""
    return raw.groupBy("pu_location_id").agg(
        exact_mean("fare_amount").alias("avg_fare")
    )


def day_kpis(daily_kpis: DataFrame, day: date) -> DataFrame:
    """Filter the daily aggregate to ``day``."""
    return daily_kpis.filter(F.col("pickup_date") == day)


def day_zone_counts(fact: DataFrame, day: date) -> DataFrame:
    """Count trips per pickup zone on ``day`` directly from the fact table."""
    trips = filter_by_pickup_range(fact, day, day)
    return trips.groupBy("pickup_date", "pickup_zone_id").agg(
        F.count("*").alias("trips")
    )


def _top_n_by_trips(zone_counts: DataFrame, n: int) -> DataFrame:
    return zone_counts.orderBy(
        F.desc("trips"), F.asc_nulls_last("pu_location_id")
    ).limit(n)
