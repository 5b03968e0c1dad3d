"""Reports on month-over-month demand and revenue growth, and its drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.months import validate_month
from farehouse.functions.numbers import (
    exact_mean,
    exact_sum,
    percent_change,
    round_half_away,
)
from farehouse.functions.times import day_type, is_weekend, month_start
from farehouse.operators.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    filter_to_calendar,
)
from farehouse.reports.demand import active_days, daily_trips, trips_per_day


def monthly_profile(fact: DataFrame) -> DataFrame:
    """Return trips per day and average fare, distance, duration and passenger count by month."""
    return fact.groupBy("source_month").agg(
        F.count("*").alias("trips"),
        active_days().alias("days"),
        round_half_away(trips_per_day()).alias("trips_per_day"),
        round_half_away(exact_mean("fare_amount"), 2).alias("avg_fare"),
        round_half_away(exact_mean("trip_distance"), 2).alias("avg_miles"),
        round_half_away(exact_mean("trip_minutes"), 1).alias("avg_minutes"),
        round_half_away(F.avg("passenger_count"), 2).alias("avg_passengers"),
    )


def day_type_growth(
    fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return average trips per day by month and day type (weekday or weekend)."""
    grouped = filter_to_calendar(fact, calendar).groupBy("source_month", "is_weekend")
    return grouped.agg(round_half_away(trips_per_day()).alias("trips_per_day"))


def zone_movers(
    fact: DataFrame, zones: DataFrame, from_month: str, to_month: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` of ``zones`` by increase in trips per day between the two months.

    A zone with trips in only one of the two months has a null gain and sorts last.
    """
    month = F.col("source_month")
    daily_counts = (
        fact.filter(month.isin(validate_month(from_month), validate_month(to_month)))
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), month, "pickup_date")
        .agg(F.count("*").alias("trips"))
    )
    old = F.when(month == from_month, F.col("trips"))
    new = F.when(month == to_month, F.col("trips"))
    # Use a common denominator so that mathematically equal gains also tie in floating point.
    gain = F.try_divide(
        F.sum(new) * F.count(old) - F.sum(old) * F.count(new),
        F.count(old) * F.count(new),
    )
    rates = daily_counts.groupBy("zone_id").agg(
        F.avg(old).alias("old_rate"), F.avg(new).alias("new_rate"), gain.alias("gain")
    )
    top_zones = (
        rates.join(zones, "zone_id")
        .orderBy(F.desc_nulls_last("gain"), "zone_id")
        .limit(n)
    )
    return top_zones.select(
        "zone_id",
        "borough",
        "zone_name",
        round_half_away(F.col("old_rate")).alias("before_per_day"),
        round_half_away(F.col("new_rate")).alias("after_per_day"),
        round_half_away(F.col("gain")).alias("added"),
    )


def per_day_growth(fact: DataFrame) -> DataFrame:
    """Return monthly growth in trips and revenue per day, by day type and overall.

    The baseline is the previous month with trips. Daily averages normalize for month length.
    """
    day_types = F.array(F.lit("All"), day_type(is_weekend(F.col("pickup_date"))))
    rates = (
        _daily_totals(fact)
        .withColumn("day_type", F.explode(day_types))
        .groupBy("source_month", "day_type")
        .agg(
            F.avg("trips").alias("trips_per_day"),
            exact_mean("revenue").alias("revenue_per_day"),
        )
    )
    month_window = Window.partitionBy("day_type").orderBy("source_month")

    def growth_pct(col_name: str) -> Column:
        return percent_change(F.col(col_name), F.lag(col_name).over(month_window))

    return rates.withColumns(
        {
            "trips_growth_pct": growth_pct("trips_per_day"),
            "revenue_growth_pct": growth_pct("revenue_per_day"),
        }
    )


def year_over_year_growth(fact: DataFrame) -> DataFrame:
    """Return month-over-month and year-over-year ratios to separate seasonality from growth."""
    rate = F.col("trips_per_day")
    monthly_rates = fact.groupBy("source_month").agg(
        trips_per_day().alias("trips_per_day")
    )
    return monthly_rates.withColumns(
        {
            "year_ratio": rate / _lag_months(rate, 12),
            "month_ratio": rate / _lag_months(rate, 1),
            "prior_year_month_ratio": _lag_months(rate, 12) / _lag_months(rate, 13),
        }
    )


def revenue_growth_drivers(fact: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue ratio into days x trips per day x price."""
    monthly_metrics = fact.groupBy("source_month").agg(
        exact_sum("total_amount").alias("revenue"),
        active_days().alias("days"),
        trips_per_day().alias("volume"),
        exact_mean("total_amount").alias("price"),
        exact_mean("fare_amount").alias("fare"),
    )
    ratios = [
        (F.col(metric) / _lag_months(F.col(metric), 1)).alias(f"{metric}_ratio")
        for metric in ("revenue", "days", "volume", "price", "fare")
    ]
    return monthly_metrics.select("source_month", *ratios).filter(
        F.col("days_ratio").isNotNull()
    )


def demand_step_date(fact: DataFrame) -> DataFrame:
    """Find the change point that best splits each year's daily trip counts into two segments.

    The best split minimizes the squared error around the two segment means. Equivalently, it
    maximizes the between-segment variance, which running sums give for every date in one pass.
    """
    date_window = Window.partitionBy("year").orderBy("pickup_date")
    before_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    after_window = date_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    trips = F.col("trips").cast("double")
    sum_before = F.sum(trips).over(before_window)
    days_before = F.count(trips).over(before_window)
    sum_after = F.sum(trips).over(after_window)
    days_after = F.count(trips).over(after_window)
    contrast = sum_after * days_before - sum_before * days_after
    splits = (
        daily_trips(fact)
        .withColumn("year", F.year("pickup_date"))
        .select(
            "year",
            F.col("pickup_date").alias("step_date"),
            F.try_divide(sum_before, days_before).alias("mean_before"),
            (sum_after / days_after).alias("mean_after"),
            F.try_divide(contrast * contrast, days_before * days_after).alias(
                "explained"
            ),
        )
        .filter(F.col("explained").isNotNull())
    )
    rank_window = Window.partitionBy("year").orderBy(F.desc("explained"), "step_date")
    best_splits = splits.withColumn("place", F.row_number().over(rank_window)).filter(
        "place = 1"
    )
    return best_splits.drop("place", "explained")


def _daily_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("source_month", "pickup_date").agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def _lag_months(value: Column, months: int) -> Column:
    """Return ``value`` from exactly ``months`` calendar months earlier, or null if missing."""
    start = month_start(F.col("source_month"))
    month_window = Window.orderBy(F.year(start) * 12 + F.month(start))
    return F.max(value).over(month_window.rangeBetween(-months, -months))
