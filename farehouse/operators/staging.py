"""Staging: rename columns, add keys and validate raw rows without silently dropping any."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.building import built_once
from farehouse.functions.numbers import format_plain_decimal
from farehouse.functions.times import minutes_between, month_start
from farehouse.operators.relational import all_of, deduplicate_by_key
from farehouse.schemas import WEATHER_MEASURES

UNKNOWN_PAYMENT = 5
UNKNOWN_NAME = "Unknown"

# Trip records have no ID, so these staged columns form the natural key.
_KEY_ATTRIBUTES = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_id",
    "dropoff_zone_id",
)
_KEY_AMOUNTS = ("fare_amount", "total_amount", "trip_distance")
TRIP_KEY = _KEY_ATTRIBUTES + _KEY_AMOUNTS


@dataclass(frozen=True)
class ValidityRules:
    """Inclusive bounds for a valid trip.

    Setting ``max_tip_ratio`` to ``None`` disables the tip rule, so outlier and null tips pass.
    """

    min_miles: float = 0.1
    max_miles: float = 200.0
    min_minutes: float = 1.0
    max_minutes: float = 360.0
    max_tip_ratio: float | None = 2.0


DEFAULT_RULES = ValidityRules()


@built_once
def trip_key() -> Column:
    """Return ``trip_id``: the MD5 of the staged key columns joined by ``|``, skipping nulls."""
    attributes = [F.col(name).cast("string") for name in _KEY_ATTRIBUTES]
    amounts = [format_plain_decimal(F.col(name)) for name in _KEY_AMOUNTS]
    return F.md5(F.concat_ws("|", *attributes, *amounts))


@built_once
def trip_duration() -> Column:
    """Return ``trip_minutes``: the wall-clock duration to two decimals. May be negative."""
    return minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


@built_once
def validity_conditions(rules: ValidityRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the validation predicates for raw rows by rule name. A null input fails the rule."""

    def not_null(*names: str) -> Column:
        return all_of(F.col(name).isNotNull() for name in names)

    fare = F.col("fare_amount")
    miles_in_range = F.col("trip_distance").between(rules.min_miles, rules.max_miles)
    minutes_in_range = trip_duration().between(rules.min_minutes, rules.max_minutes)
    is_tip_valid = F.lit(True)
    if rules.max_tip_ratio is not None:
        tip_in_range = F.col("tip_amount") <= fare * rules.max_tip_ratio
        is_tip_valid = not_null("tip_amount", "fare_amount") & tip_in_range
    pickup_month = F.trunc(F.col("pickup_datetime").cast("date"), "month")
    in_source_month = pickup_month.eqNullSafe(month_start(F.col("source_month")))
    return {
        "fare": not_null("fare_amount") & (fare > 0),
        "total": not_null("total_amount") & (F.col("total_amount") > 0),
        "distance": not_null("trip_distance") & miles_in_range,
        "duration": not_null("pickup_datetime", "dropoff_datetime") & minutes_in_range,
        "tip": is_tip_valid,
        "month": not_null("pickup_datetime") & in_source_month,
        "pickup_zone": not_null("pu_location_id"),
        "dropoff_zone": not_null("do_location_id"),
    }


def with_zone_ids(raw_df: DataFrame) -> DataFrame:
    """Add both zone ID columns under the names used by ``TRIP_KEY`` and the models."""
    zone_aliases = (
        "pu_location_id as pickup_zone_id",
        "do_location_id as dropoff_zone_id",
    )
    return raw_df.selectExpr("*", *zone_aliases)


def stage_trips(raw_df: DataFrame, rules: ValidityRules = DEFAULT_RULES) -> DataFrame:
    """Add a key, duration and ``is_valid`` flag to every raw trip, and fill in defaults."""
    return with_zone_ids(raw_df).select(*_staged_columns(rules))


def rejected_trips(
    raw_df: DataFrame, rules: ValidityRules = DEFAULT_RULES
) -> DataFrame:
    """Return invalid raw rows, with a comma-separated list of failed rules in ``reasons``."""
    conditions = validity_conditions(rules)
    failed_rules = [F.when(~condition, name) for name, condition in conditions.items()]
    return raw_df.filter(~all_of(conditions.values())).withColumn(
        "reasons", F.concat_ws(",", *failed_rules)
    )


def stage_zones(raw_df: DataFrame) -> DataFrame:
    """Rename the zone lookup columns for the models and fill null strings with ``Unknown``."""
    renamed_df = raw_df.selectExpr(
        "location_id as zone_id", "borough", "zone as zone_name", "service_zone"
    )
    return renamed_df.fillna(UNKNOWN_NAME)


def deduplicate_weather(readings_df: DataFrame, hour: str = "obs_time") -> DataFrame:
    """Keep the most recently loaded reading per hour, breaking ties by the lowest measures."""
    with_age_df = readings_df.withColumn("_age", -F.unix_micros("loaded_at"))
    return deduplicate_by_key(with_age_df, [hour], by=["_age", *WEATHER_MEASURES]).drop(
        "_age"
    )


def stage_weather(raw_df: DataFrame) -> DataFrame:
    """Return the latest reading for each ``weather_hour``."""
    latest_df = deduplicate_weather(
        raw_df.select("obs_time", "loaded_at", *WEATHER_MEASURES)
    )
    return latest_df.selectExpr("obs_time as weather_hour", *WEATHER_MEASURES)


@built_once
def _staged_columns(rules: ValidityRules) -> tuple[Column, ...]:
    return (
        trip_key().alias("trip_id"),
        F.col("vendor_id"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("pickup_zone_id"),
        F.col("dropoff_zone_id"),
        F.coalesce("payment_type", F.lit(UNKNOWN_PAYMENT)).alias("payment_type_id"),
        F.col("fare_amount"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("total_amount"),
        F.coalesce("congestion_surcharge", F.lit(0.0)).alias("congestion_surcharge"),
        F.coalesce("airport_fee", F.lit(0.0)).alias("airport_fee"),
        trip_duration().alias("trip_minutes"),
        F.col("source_month"),
        all_of(validity_conditions(rules).values()).alias("is_valid"),
    )
