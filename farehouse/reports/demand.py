"""Reports on trip demand over time and payment mix."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import exact_mean, exact_sum, round_half_away
from farehouse.functions.times import day_type, iso_weekday
from farehouse.operators.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    filter_to_calendar,
)
from farehouse.operators.facts import filter_by_pickup_range

LATE_NIGHT_HOURS = (0, 1, 2, 3)


def active_days() -> Column:
    """Count the distinct pickup dates in a group."""
    return F.count_distinct("pickup_date")


def trips_per_day() -> Column:
    """Return a group's average trips per active day, so weekdays and weekends are comparable."""
    return F.count("*") / active_days()


def daily_trips(fact: DataFrame) -> DataFrame:
    """Count trips per ``pickup_date``. Dates without trips are omitted."""
    return fact.groupBy("pickup_date").agg(F.count("*").alias("trips"))


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Return a single row with the trip count, total revenue and average fare."""
    return fact.agg(
        F.count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("fare_amount").alias("fare"),
    )


def hourly_profile(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return average trips per day by hour of day and day type (weekday or weekend)."""
    return _hourly_rates(fact, calendar).select(
        F.col("hr").alias("hour_of_day"),
        day_type(F.col("is_weekend")).alias("day_type"),
        F.col("rate").alias("avg_trips_per_day"),
    )


def hourly_profile_wide(profile: DataFrame) -> DataFrame:
    """Pivot ``hourly_profile`` to one column per day type for use in a line chart."""
    pivoted = profile.groupBy("hour_of_day").pivot("day_type", ["Weekday", "Weekend"])
    return pivoted.max("avg_trips_per_day").toDF("hour_of_day", "weekday", "weekend")


def peak_hours(
    fact: DataFrame, n: int = 2, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the ``n`` busiest hours for each day type. Ties go to the earlier hour."""
    rank_window = Window.partitionBy("is_weekend").orderBy(F.desc("rate"), "hr")
    ranked = _hourly_rates(fact, calendar).select(
        "is_weekend",
        "hr",
        round_half_away(F.col("rate")).alias("avg_trips_per_day"),
        F.row_number().over(rank_window).alias("rn"),
    )
    return ranked.filter(F.col("rn") <= n)


def late_night_demand(
    fact: DataFrame,
    hours: Collection[int] = LATE_NIGHT_HOURS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return average trips per day for each of the late-night ``hours``, by day type."""
    rates = _hourly_rates(fact.filter(F.hour("pickup_datetime").isin(*hours)), calendar)
    return rates.select(
        "hr", "is_weekend", round_half_away(F.col("rate")).alias("avg_trips_per_day")
    )


def late_night_by_weekday(
    fact: DataFrame,
    hours: Collection[int] = LATE_NIGHT_HOURS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Aggregate trips in late-night ``hours`` by day of week. Friday night counts as Saturday."""
    day = F.col("pickup_date")
    return (
        filter_to_calendar(fact, calendar)
        .filter(F.hour("pickup_datetime").isin(*hours))
        .groupBy(
            iso_weekday(day).alias("iso_day_of_week"), F.dayname(day).alias("day_name")
        )
        .agg(
            F.count("*").alias("trips"),
            active_days().alias("days"),
            trips_per_day().alias("avg_trips_per_day"),
        )
    )


def weekly_trips(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Count trips per week from ``start`` to ``end`` inclusive. Weeks start on Monday."""
    week = F.trunc("pickup_date", "week").alias("week_start")
    return (
        filter_by_pickup_range(fact, start, end)
        .groupBy(week)
        .agg(F.count("*").alias("trips"))
    )


def moving_average_trips(daily_kpis: DataFrame, days: int = 7) -> DataFrame:
    """Return daily trips and their moving average over the last ``days`` dates with trips."""
    window = Window.orderBy("pickup_date").rowsBetween(1 - days, 0)
    totals = daily_kpis.groupBy("pickup_date").agg(F.sum("trips").alias("trips"))
    return totals.withColumn(
        f"trips_{days}d_avg", round_half_away(F.avg("trips").over(window))
    )


def calendar_coverage(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the trip count for every calendar date, to show which dates are loaded."""
    counts = daily_trips(fact).withColumnRenamed("pickup_date", "date_id")
    return dates.join(counts, "date_id", "left").fillna(0, ["trips"])


def payment_mix(fact: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return trips and revenue for every known payment type, including unused ones."""
    totals = fact.groupBy("payment_type_id").agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )
    return payment_types.join(totals, "payment_type_id", "left").fillna(
        0, ["trips", "revenue"]
    )


def _hourly_rates(fact: DataFrame, calendar: Calendar) -> DataFrame:
    hour = F.hour("pickup_datetime").alias("hr")
    grouped = filter_to_calendar(fact, calendar).groupBy(hour, "is_weekend")
    return grouped.agg(trips_per_day().alias("rate"))
