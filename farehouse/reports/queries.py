"""Report entry points that take ``(spark, data_dir)``, for the command line and notebooks.

``data_dir`` is either a built warehouse, whose materialized models are read, or a directory of raw
Parquet tables, from which only the required models are derived. Neither is modified. Summary
reports are sorted; results that scale with the number of trips are unordered.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.months import month_name
from farehouse.operators import checks
from farehouse.operators.dimensions import PAYMENT_TYPES
from farehouse.operators.facts import enrich_trips, tip_ratio
from farehouse.plans.models import Models
from farehouse.plans.verify import get_dimension_keys
from farehouse.plans.warehouse import open_models, read_models, materialize_model
from farehouse.reports import (
    cleaning,
    dashboard,
    demand,
    growth,
    lookups,
    network,
    quality,
    weather,
    zones,
)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw trip with its key, duration and validity flag."""
    return _read_staged_trips(spark, data_dir)


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per trip with zone, payment, date and weather attributes."""
    model_names = ("fact_trips", "dim_zone", "dim_payment", "dim_date", "dim_weather")
    return enrich_trips(*read_models(spark, data_dir, *model_names)).select(
        "trip_id",
        "pickup_datetime",
        "total_amount",
        "pickup_borough",
        "pickup_zone_name",
        "dropoff_borough",
        "dropoff_zone_name",
        "payment_type_name",
        "day_name",
        "is_weekend",
        "weather_category",
        "temperature_c",
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total revenue and mean fare."""
    return demand.headline_kpis(_read_fact(spark, data_dir))


def mart_report(spark: SparkSession, data_dir: str, mart: str = "revenue") -> DataFrame:
    """Return all columns of the weather, revenue or quality mart, in dashboard sort order."""
    return dashboard.build_panel(open_models(spark, data_dir), mart).ordered()


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per day by hour of day, for weekdays and weekends."""
    models = open_models(spark, data_dir)
    profile = demand.hourly_profile(models["fact_trips"], models.calendar)
    return profile.orderBy("hour_of_day", "day_type")


def hourly_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly profile pivoted into weekday and weekend columns."""
    models = open_models(spark, data_dir)
    profile = demand.hourly_profile(models["fact_trips"], models.calendar)
    return demand.hourly_profile_wide(profile).orderBy("hour_of_day")


def peak_hours(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return the busiest hours for weekdays and for weekends."""
    models = open_models(spark, data_dir)
    peaks = demand.peak_hours(models["fact_trips"], n, models.calendar)
    return peaks.orderBy("is_weekend", "rn")


def late_night_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per day by hour from midnight to 4 am, for weekdays and weekends."""
    models = open_models(spark, data_dir)
    hourly_demand = demand.late_night_demand(
        models["fact_trips"], calendar=models.calendar
    )
    return hourly_demand.orderBy("hr", "is_weekend")


def late_night_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand from midnight to 4 am by day of week."""
    models = open_models(spark, data_dir)
    night_demand = demand.late_night_by_weekday(
        models["fact_trips"], calendar=models.calendar
    )
    return night_demand.orderBy("iso_day_of_week")


def weekly_trips(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 3, 31),
) -> DataFrame:
    """Count trips per week, to distinguish a step change from gradual growth."""
    return demand.weekly_trips(_read_fact(spark, data_dir), start, end).orderBy(
        "week_start"
    )


def moving_average_trips(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Return daily trip counts with their trailing moving average."""
    daily_kpis = open_models(spark, data_dir)["daily_zone_kpis"]
    return demand.moving_average_trips(daily_kpis, days).orderBy("pickup_date")


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count for every day in the date dimension."""
    dim_date = materialize_model(spark, data_dir, "dim_date")
    return demand.calendar_coverage(_read_fact(spark, data_dir), dim_date).orderBy(
        "date_id"
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue for every type in the payment dimension."""
    dim_payment = materialize_model(spark, data_dir, "dim_payment")
    return demand.payment_mix(_read_fact(spark, data_dir), dim_payment).orderBy(
        "payment_type_id"
    )


def top_zones(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the pickup zones with the most trips."""
    return zones.top_zones(_read_zone_demand(spark, data_dir), n)


def top_zone_labels(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the busiest pickup zones by display label."""
    return zones.top_zone_labels(_read_zone_demand(spark, data_dir), n)


def zone_concentration(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the share of all trips that start in the busiest zones."""
    return zones.zone_concentration(_read_zone_demand(spark, data_dir), n)


def top_zones_per_borough_day(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the busiest pickup zones per borough and day, including ties."""
    daily_kpis, dim_zone = read_models(spark, data_dir, "daily_zone_kpis", "dim_zone")
    ranked = zones.top_zones_per_borough_day(daily_kpis, dim_zone, n)
    return ranked.orderBy("pickup_date", "borough", "rnk", "zone_id")


def zone_trip_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per trip and per minute for each pickup zone."""
    zone_metrics = zones.zone_trip_value(
        *read_models(spark, data_dir, "fact_trips", "dim_zone")
    )
    return zone_metrics.orderBy(F.desc("revenue_per_trip"), "zone_id")


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue, duration and speed by pickup and dropoff borough."""
    flows = zones.borough_flows(*read_models(spark, data_dir, "fact_trips", "dim_zone"))
    return flows.orderBy("pickup_borough", "dropoff_borough")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by how many vehicles end up there when following passenger flows."""
    return network.zone_flow_rank(_read_fact(spark, data_dir)).orderBy(
        F.desc("score"), "zone_id"
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical shortest-path times between zones, including pairs with no direct trips."""
    return network.zone_travel_times(_read_fact(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and per-trip averages for each month."""
    return growth.monthly_profile(_read_fact(spark, data_dir)).orderBy("source_month")


def day_type_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per day by month, for weekdays and weekends."""
    models = open_models(spark, data_dir)
    daily_rates = growth.day_type_growth(models["fact_trips"], models.calendar)
    return daily_rates.orderBy("source_month", "is_weekend")


def zone_movers(
    spark: SparkSession,
    data_dir: str,
    before: str = "2024-02",
    after: str = "2024-03",
    n: int = 10,
) -> DataFrame:
    """Return the pickup zones with the largest increase in trips per day between two months."""
    fact, dim_zone = read_models(spark, data_dir, "fact_trips", "dim_zone")
    movers = growth.zone_movers(fact, dim_zone, before, after, n)
    before_name = month_name(before)
    after_name = month_name(after)
    renames = {
        "before_per_day": f"{before_name}_per_day",
        "after_per_day": f"{after_name}_per_day",
    }
    return movers if before_name == after_name else movers.withColumnsRenamed(renames)


def per_day_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth in trips and revenue per day, overall and by day type."""
    return growth.per_day_growth(_read_fact(spark, data_dir)).orderBy(
        "source_month", "day_type"
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the previous year."""
    return growth.year_over_year_growth(_read_fact(spark, data_dir)).orderBy(
        "source_month"
    )


def revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into days, trips per day and revenue per trip."""
    return growth.revenue_growth_drivers(_read_fact(spark, data_dir)).orderBy(
        "source_month"
    )


def demand_step_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the strongest change point in daily demand for each year."""
    return growth.demand_step_date(_read_fact(spark, data_dir)).orderBy("year")


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature, precipitation and snowfall by month."""
    return weather.monthly_weather(_read_weather(spark, data_dir)).orderBy("month")


def freezing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count freezing hours and observed hours by month."""
    return weather.freezing_hours(_read_weather(spark, data_dir)).orderBy("month")


def overnight_weather_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weather category that falls in low-demand overnight hours."""
    return weather.overnight_weather_share(_read_weather(spark, data_dir)).orderBy(
        "weather_category"
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that have trips but no weather readings."""
    gaps = weather.weather_gaps(
        *read_models(spark, data_dir, "fact_trips", "dim_weather")
    )
    return gaps.orderBy("first_hour")


def evening_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evening demand by weather category."""
    evening_demand = weather.evening_by_weather(
        _evening_hours(open_models(spark, data_dir))
    )
    return evening_demand.orderBy("weather_category")


def evening_by_month_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evening demand by month and weather category."""
    evening_demand = weather.evening_by_month_weather(
        _evening_hours(open_models(spark, data_dir))
    )
    return evening_demand.orderBy("month", "weather_category")


def weekday_evening_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday evening demand by month and weather category."""
    models = open_models(spark, data_dir)
    evening_demand = weather.weekday_evening_by_weather(
        _evening_hours(models), models.calendar
    )
    return evening_demand.orderBy("month", "weather_category")


def rainy_evenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rainy hours and their average trips for each rainy evening."""
    models = open_models(spark, data_dir)
    return weather.rainy_evenings(_evening_hours(models), models.calendar).orderBy(
        "day"
    )


def weather_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday evening demand per weather category with mild hours of the same month."""
    models = open_models(spark, data_dir)
    uplift = weather.weather_uplift(_evening_hours(models), calendar=models.calendar)
    return uplift.orderBy("month", "weather_category")


def matched_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand per year and weather category with matched mild hours."""
    strata = weather.demand_strata(
        *read_models(spark, data_dir, "fact_trips", "dim_weather")
    )
    return weather.matched_weather_effect(strata).orderBy("year", "weather_category")


def within_month_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and weekday trips after subtracting their monthly means."""
    models = open_models(spark, data_dir)
    fact = models["fact_trips"]
    dim_weather = models["dim_weather"]
    return weather.within_month_correlation(fact, dim_weather, models.calendar)


def bad_distance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down invalid distances in the raw rows by type and month."""
    return quality.bad_distance_breakdown(_read_staged_trips(spark, data_dir)).orderBy(
        "source_month"
    )


def zero_mile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile zero-mile trips to show whether they look like real paid trips."""
    return quality.zero_mile_profile(_read_staged_trips(spark, data_dir))


def rejected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much revenue is understated by rejecting zero-mile trips."""
    return quality.rejected_revenue(
        *read_models(spark, data_dir, "stg_yellow_trips", "fact_trips")
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows for each combination of failed validation rules."""
    reasons = quality.rejection_reasons(
        materialize_model(spark, data_dir, "rejected_trips")
    )
    return reasons.orderBy("source_month", F.desc("rejected_rows"), "reasons")


def rule_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips and revenue the fact table would gain by disabling each validation rule."""
    models = open_models(spark, data_dir)
    impact = cleaning.rule_impact(models["yellow_trips"], models.rules)
    return impact.orderBy(F.desc("lost_trips"), "rule")


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report otherwise valid trips rejected because they arrived in another month's file."""
    models = open_models(spark, data_dir)
    return cleaning.misfiled_trips(models["yellow_trips"], models.rules).orderBy(
        "pickup_month"
    )


def refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue was later refunded."""
    return cleaning.refunded_trips(_read_staged_trips(spark, data_dir)).orderBy(
        "source_month"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with rejected, duplicate and retained rows."""
    model_names = ("mart_data_quality", "fact_trips", "dim_zone", "dim_weather")
    models = open_models(spark, data_dir)
    counts = quality.layer_reconciliation(
        *(models[name] for name in model_names), models.calendar
    )
    return counts.orderBy("source_month")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip IDs with their counts of valid copies and source months."""
    return checks.check_unique(
        _read_staged_trips(spark, data_dir),
        "trip_id",
        F.count_if("is_valid").alias("valid_copies"),
        F.size(F.collect_set("source_month")).cast("long").alias("source_months"),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a null key, pickup time or pickup zone."""
    required_columns = ("trip_id", "pickup_datetime", "pickup_zone_id")
    violations = checks.check_not_null(
        _read_staged_trips(spark, data_dir), *required_columns
    )
    return violations.select("column_name", "trip_id", "source_month")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown payment codes found in the staged trips."""
    staged = _read_staged_trips(spark, data_dir)
    violations = checks.check_accepted_values(staged, "payment_type_id", PAYMENT_TYPES)
    return violations.orderBy("payment_type_id")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose zone, payment type or date foreign key has no matching dimension row."""
    models = open_models(spark, data_dir)
    violations = checks.check_relationships(
        models["fact_trips"], get_dimension_keys(models)
    )
    return violations.select("trip_id", "column_name", "missing_value")


def check_trip_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips that end before they start, are unpaid or have an excessive tip."""
    models = open_models(spark, data_dir)
    staged = models["stg_yellow_trips"].withColumn("tip_pct", tip_ratio())
    violations = checks.check_assertions(staged, checks.trip_assertions(models.rules))
    return violations.select("check_name", "trip_id", "source_month")


def day_top_zones(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15), n: int = 10
) -> DataFrame:
    """Return the busiest pickup zones for one day, computed from the raw trips."""
    return lookups.day_top_zones(open_models(spark, data_dir).raw_trips_on(day), n)


def month_top_zones(
    spark: SparkSession, data_dir: str, month: str = "2024-01", n: int = 10
) -> DataFrame:
    """Return the busiest pickup zones in one month's raw file."""
    return lookups.month_top_zones(
        open_models(spark, data_dir)["yellow_trips"], month, n
    )


def zone_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per pickup zone over all raw trips."""
    return lookups.zone_avg_fare(open_models(spark, data_dir)["yellow_trips"])


def day_kpis(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return one day's KPIs per zone from the materialized daily aggregate."""
    return lookups.day_kpis(materialize_model(spark, data_dir, "daily_zone_kpis"), day)


def day_zone_counts(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Count one day's trips per pickup zone directly from the fact table."""
    return lookups.day_zone_counts(_read_fact(spark, data_dir), day)


def _read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_models(spark, data_dir)["stg_yellow_trips"]


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_models(spark, data_dir)["fact_trips"]


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_models(spark, data_dir)["dim_weather"]


def _read_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_models(spark, data_dir)["mart_hourly_zone_demand"]


def _evening_hours(models: Models) -> DataFrame:
    return weather.evening_hours(models["fact_trips"], models["dim_weather"])
