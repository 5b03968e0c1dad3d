"""Data marts: small aggregates of the fact table for dashboards and reports.

Each mart aggregates before joining, so a skewed zone or hour is reduced to a few rows before it
reaches a join. The three marts rewritten on every build are derived from unrounded monthly totals,
so unchanged months do not need to be rescanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import (
    exact_mean,
    exact_sum,
    to_fixed_point,
    percent,
    percent_change,
    round_half_away,
)
from farehouse.operators.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    filter_to_calendar,
)
from farehouse.operators.staging import DEFAULT_RULES, ValidityRules


def zone_hour_totals(
    fact_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate trips, fares and distance by month, pickup zone, hour of day and day type.

    Fares and distance are summed as fixed-point hundredths.
    """
    grouped = filter_to_calendar(fact_df, calendar).groupBy(
        "source_month",
        F.col("pickup_zone_id").alias("zone_id"),
        F.hour("pickup_datetime").alias("hour_of_day"),
        "is_weekend",
    )
    return grouped.agg(
        F.count("*").alias("trips"),
        F.sum(to_fixed_point("fare_amount")).alias("fare_cents"),
        F.sum(to_fixed_point("trip_distance")).alias("centimiles"),
    )


def hourly_totals(fact_df: DataFrame) -> DataFrame:
    """Count trips and sum fares, revenue and card tip ratios per pickup hour, in fixed point."""
    return fact_df.groupBy("source_month", "pickup_hour").agg(
        F.count("*").alias("trips"),
        F.sum(to_fixed_point("fare_amount")).alias("fare_cents"),
        F.sum(to_fixed_point("total_amount")).alias("total_cents"),
        F.count("tip_pct").alias("tipped_trips"),
        F.sum(to_fixed_point("tip_pct", 4)).alias("tip_basis_points"),
    )


def hourly_zone_demand(totals_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return trip count, mean fare and mean distance by pickup zone, hour of day and day type.

    ``totals_df`` comes from ``zone_hour_totals``. Zones missing from ``zones_df`` are excluded.
    """
    demand_df = totals_df.groupBy("zone_id", "hour_of_day", "is_weekend").agg(
        F.sum("trips").alias("trips"),
        _avg_per_trip("fare_cents").alias("avg_fare"),
        _avg_per_trip("centimiles").alias("avg_distance_miles"),
    )
    return zones_df.select("zone_id", "borough", "zone_name").join(demand_df, "zone_id")


def weather_impact(totals_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return average hourly demand, card tip percentage and fare for each weather category.

    Each hour in ``hourly_totals`` is weighted equally, so busy hours do not dominate the averages.
    """
    hourly_df = totals_df.select(
        F.col("pickup_hour").alias("weather_hour"),
        "trips",
        (F.try_divide("tip_basis_points", "tipped_trips") / 10_000).alias("tip_ratio"),
        (F.col("fare_cents") / F.col("trips") / 100).alias("fare"),
    )
    return (
        hourly_df.join(weather_df, "weather_hour")
        .groupBy("weather_category")
        .agg(
            F.count("*").alias("hours_observed"),
            round_half_away(F.avg("trips")).alias("avg_trips_per_hour"),
            round_half_away(F.avg("tip_ratio") * 100, 2).alias("avg_tip_pct"),
            round_half_away(F.avg("fare"), 2).alias("avg_fare"),
        )
    )


def monthly_revenue(totals_df: DataFrame) -> DataFrame:
    """Return monthly trips, revenue and mean fare, with revenue trends.

    ``totals_df`` comes from ``hourly_totals``. The month-over-month change and three-month rolling
    mean both skip months without trips. The unpartitioned window holds only one row per month.
    """
    monthly_df = totals_df.groupBy("source_month").agg(
        F.sum("trips").alias("trips"),
        F.sum("total_cents").alias("cents"),
        _avg_per_trip("fare_cents").alias("avg_fare"),
    )
    cents = F.col("cents")
    month_window = Window.orderBy("source_month")
    mom_change = percent_change(cents, F.lag(cents).over(month_window))
    rolling_avg = F.avg(cents).over(month_window.rowsBetween(-2, 0))
    return monthly_df.select(
        "source_month",
        "trips",
        round_half_away(cents / 100).alias("revenue"),
        "avg_fare",
        round_half_away(mom_change, 2).alias("revenue_mom_pct"),
        round_half_away(rolling_avg / 100).alias("revenue_3m_avg"),
    )


def data_quality(
    staged_df: DataFrame, rules: ValidityRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows, rejections and the three main rejection reasons per source month.

    Duplicates are included. The reasons can overlap, and none of them counts null values. Also
    supports streaming DataFrames.
    """
    row_count = F.count("*")
    rejected_count = F.count_if(~F.col("is_valid"))
    minutes_in_range = F.col("trip_minutes").between(
        rules.min_minutes, rules.max_minutes
    )
    miles_in_range = F.col("trip_distance").between(rules.min_miles, rules.max_miles)
    return staged_df.groupBy("source_month").agg(
        row_count.alias("raw_rows"),
        (row_count - rejected_count).alias("valid_rows"),
        rejected_count.alias("rejected_rows"),
        round_half_away(percent(rejected_count, row_count), 2).alias("rejected_pct"),
        F.count_if(F.col("fare_amount") <= 0).alias("non_positive_fare"),
        F.count_if(~minutes_in_range).alias("bad_duration"),
        F.count_if(~miles_in_range).alias("bad_distance"),
    )


def daily_zone_kpis(fact_df: DataFrame) -> DataFrame:
    """Return trip count, revenue and mean card tip ratio per day and pickup zone."""
    return fact_df.groupBy("pickup_date", "pickup_zone_id").agg(
        F.count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("tip_pct", 4).alias("avg_tip_pct"),
    )


def hourly_borough_demand(
    fact_df: DataFrame, zones_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Return trip count and revenue per pickup hour and borough, with weather where available."""
    boroughs_df = zones_df.selectExpr("zone_id as pickup_zone_id", "borough")
    categories_df = weather_df.selectExpr(
        "weather_hour as pickup_hour", "weather_category"
    )
    return (
        fact_df.groupBy("pickup_hour", "pickup_zone_id")
        .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
        .join(boroughs_df, "pickup_zone_id")
        .groupBy("pickup_hour", "borough")
        .agg(F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue"))
        .join(categories_df, "pickup_hour", "left")
        .select("pickup_hour", "borough", "weather_category", "trips", "revenue")
    )


def _avg_per_trip(hundredths_column: str) -> Column:
    return round_half_away(F.sum(hundredths_column) / F.sum("trips") / 100, 2)
