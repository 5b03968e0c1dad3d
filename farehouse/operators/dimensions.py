"""The four dimension tables of the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.building import built_once
from farehouse.functions.times import is_weekend, iso_weekday

# Display names for the payment codes in trip records.
PAYMENT_TYPES = {
    0: "Flex fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT = 1

# Weather categories, in order of precedence.
SNOW = "Snow"
RAIN = "Rain"
HOT = "Hot (30C+)"
FREEZING = "Freezing (0C-)"
MILD = "Mild / dry"
WEATHER_CATEGORIES = (SNOW, RAIN, HOT, FREEZING, MILD)


@dataclass(frozen=True)
class Calendar:
    """Inclusive date range covered by ``dim_date`` and the day-type reports."""

    start: date = date(2019, 1, 1)
    end: date = date(2027, 12, 31)


DEFAULT_CALENDAR = Calendar()


def dim_date(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return one row per day in ``calendar``, with date parts, English names and a weekend flag."""
    offsets = spark.range(0, (calendar.end - calendar.start).days + 1, numPartitions=1)
    day = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    return offsets.select(
        day.alias("date_id"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.dayofmonth(day).alias("day"),
        iso_weekday(day).alias("iso_day_of_week"),
        F.dayname(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    )


def filter_to_calendar(
    trips: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Keep trips whose ``pickup_date`` falls within ``calendar`` and add ``is_weekend``.

    Equivalent to an inner join with ``dim_date``, but avoids the join and allows filter pushdown.
    """
    day = F.col("pickup_date")
    trips_in_range = trips.filter(day.between(calendar.start, calendar.end))
    return trips_in_range.withColumn("is_weekend", is_weekend(day))


def dim_payment(spark: SparkSession) -> DataFrame:
    """Return one row per known payment code."""
    name_map = F.map_from_arrays(
        F.lit(list(PAYMENT_TYPES)), F.lit(list(PAYMENT_TYPES.values()))
    )
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.select(
        F.explode(name_map).alias("payment_type_id", "payment_type_name")
    )


def dim_zone(staged_zones: DataFrame) -> DataFrame:
    """Return one row per zone. Zones that share a name are not merged."""
    return staged_zones.select("zone_id", "borough", "zone_name", "service_zone")


def dim_weather(staged_weather: DataFrame) -> DataFrame:
    """Add ``weather_category`` to each hourly observation."""
    return staged_weather.withColumn("weather_category", weather_category())


@built_once
def weather_category() -> Column:
    """Return the first category an hour matches. Hours without measurements default to mild."""
    return (
        F.when(F.col("snowfall_cm") > 0, SNOW)
        .when(F.col("precipitation_mm") >= 0.1, RAIN)
        .when(F.col("temperature_c") >= 30, HOT)
        .when(F.col("temperature_c") <= 0, FREEZING)
        .otherwise(MILD)
    )
