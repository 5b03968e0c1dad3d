"""Weather summaries and reports on the effect of weather on demand.

Cold hours mostly occur at night and in low-demand months, so a naive comparison of categories is
confounded by time of day and season. These reports progressively control for those confounders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import (
    exact_mean,
    exact_sum,
    percent,
    percent_change,
    round_half_away,
)
from farehouse.functions.times import is_weekend, month_label
from farehouse.operators.dimensions import (
    DEFAULT_CALENDAR,
    FREEZING,
    MILD,
    RAIN,
    Calendar,
    filter_to_calendar,
)
from farehouse.reports.demand import daily_trips

# Inclusive hour-of-day bounds of the evening peak (5 to 8 pm).
EVENING_HOURS = (17, 19)

# Zero-variance tolerance: demeaning a constant series leaves floating-point error far below this.
_DISPERSION_EPSILON = 1e-9


def monthly_weather(weather: DataFrame) -> DataFrame:
    """Return mean temperature, total precipitation and total snowfall by month."""
    return weather.groupBy(_weather_month()).agg(
        round_half_away(exact_mean("temperature_c"), 1).alias("avg_temp_c"),
        round_half_away(exact_sum("precipitation_mm")).alias("total_rain_mm"),
        round_half_away(exact_sum("snowfall_cm")).alias("total_snow_cm"),
    )


def freezing_hours(weather: DataFrame) -> DataFrame:
    """Count freezing and observed hours by month. Freezing excludes hours with rain or snow."""
    return weather.groupBy(_weather_month()).agg(
        F.count_if(F.col("weather_category") == FREEZING).alias("freezing_hours"),
        F.count("*").alias("hours"),
    )


def overnight_weather_share(weather: DataFrame) -> DataFrame:
    """Return the percentage of each category's hours that fall between midnight and 6 am."""
    overnight_pct = percent(F.count_if(F.hour("weather_hour") < 6), F.count("*"))
    return weather.groupBy("weather_category").agg(
        F.count("*").alias("hours"),
        round_half_away(overnight_pct, 1).alias("pct_hours_midnight_to_6am"),
    )


def weather_gaps(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each month's gaps in weather readings that contain trips, with trip counts.

    These trips are missing from every weather report; a long gap indicates a month to re-fetch.
    """
    hourly = _hourly_trips(fact).join(weather, "weather_hour", "full")
    has_reading = F.col("weather_category").isNotNull()
    running_window = Window.partitionBy(month_label(F.col("weather_hour"))).orderBy(
        "weather_hour"
    )
    return (
        hourly.withColumn(
            "readings_so_far", F.count_if(has_reading).over(running_window)
        )
        .filter(~has_reading)
        .groupBy(_weather_month(), "readings_so_far")
        .agg(
            F.min("weather_hour").alias("first_hour"),
            F.max("weather_hour").alias("last_hour"),
            F.sum("trips").alias("trips"),
        )
        .drop("readings_so_far")
    )


def evening_hours(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner-join hourly evening trip counts to weather, as input for the evening reports."""
    evening_trips = fact.filter(F.hour("pickup_datetime").between(*EVENING_HOURS))
    hourly = _hourly_trips(evening_trips).join(weather, "weather_hour")
    pickup_date = F.col("weather_hour").cast("date").alias("pickup_date")
    return hourly.select(_weather_month(), pickup_date, "weather_category", "trips")


def evening_by_weather(evenings: DataFrame) -> DataFrame:
    """Return average trips per evening hour by weather category."""
    return _avg_hourly_trips(evenings, ["weather_category"], "avg_trips_5_to_8pm")


def evening_by_month_weather(evenings: DataFrame) -> DataFrame:
    """Return average trips per evening hour by month and weather category."""
    return _avg_hourly_trips(
        evenings, ["month", "weather_category"], "avg_trips_5_to_8pm"
    )


def weekday_evening_by_weather(
    evenings: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return average trips per weekday evening hour by month and weather category."""
    return _avg_hourly_trips(
        _filter_weekdays(evenings, calendar), ["month", "weather_category"], "avg_trips"
    )


def rainy_evenings(
    evenings: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per rainy evening, to show the small sample size behind a rain effect."""
    rainy_hours = filter_to_calendar(
        evenings.filter(F.col("weather_category") == RAIN), calendar
    )
    daily = _avg_hourly_trips(rainy_hours, ["pickup_date", "is_weekend"], "avg_trips")
    return daily.withColumnsRenamed({"pickup_date": "day", "hours": "rain_hours"})


def weather_uplift(
    evenings: DataFrame, baseline: str = MILD, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare weekday evening demand per category with ``baseline`` hours of the same month."""
    category_means = (
        _filter_weekdays(evenings, calendar)
        .groupBy("month", "weather_category")
        .agg(F.count("*").alias("hours"), F.avg("trips").alias("avg_trips"))
    )
    avg_trips = F.col("avg_trips")
    baseline_avg = F.max(F.when(F.col("weather_category") == baseline, avg_trips))
    return category_means.withColumn(
        "uplift_pct",
        percent_change(avg_trips, baseline_avg.over(Window.partitionBy("month"))),
    )


def demand_strata(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate observed ``hours`` and ``trips`` by month, hour of day, day type and category.

    Hours without trips count as zero. Months with no trips are treated as not loaded and excluded.
    """
    hour = F.col("weather_hour")
    month_has_trips = F.count("trips").over(Window.partitionBy("month")) > 0
    return (
        weather.join(_hourly_trips(fact), "weather_hour", "full")
        .select(hour, _weather_month(), "weather_category", "trips")
        .withColumn("loaded", month_has_trips)
        .filter(F.col("loaded") & F.col("weather_category").isNotNull())
        .groupBy(
            "month",
            F.hour(hour).alias("hour_of_day"),
            is_weekend(hour).alias("is_weekend"),
            "weather_category",
        )
        .agg(F.count("*").alias("hours"), F.zeroifnull(F.sum("trips")).alias("trips"))
    )


def matched_weather_effect(strata: DataFrame, baseline: str = MILD) -> DataFrame:
    """Compare trips per year and category with those expected from matched ``baseline`` hours.

    Hours are matched on month, day type and hour of day. Unmatched hours are excluded.
    """
    is_baseline = F.col("weather_category") == baseline
    match_window = Window.partitionBy("month", "hour_of_day", "is_weekend")
    baseline_avg = F.max(F.when(is_baseline, F.col("trips") / F.col("hours"))).over(
        match_window
    )
    expected_trips = F.sum(F.col("usual") * F.col("hours"))
    return (
        strata.withColumn("usual", baseline_avg)
        .filter(~is_baseline & F.col("usual").isNotNull())
        .groupBy(
            F.substring("month", 1, 4).cast("int").alias("year"), "weather_category"
        )
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("trips").alias("trips"),
            expected_trips.alias("expected_trips"),
            F.try_divide(F.sum("trips"), expected_trips).alias("demand_ratio"),
        )
    )


def within_month_correlation(
    fact: DataFrame, weather: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row with the correlation of weekday trips and temperature, demeaned by month.

    Demeaning removes seasonality, which can raise both without one causing the other.
    """
    temperatures = weather.groupBy(
        F.col("weather_hour").cast("date").alias("pickup_date")
    ).agg(exact_mean("temperature_c").alias("temperature"))
    daily = _filter_weekdays(daily_trips(fact), calendar).join(
        temperatures, "pickup_date"
    )
    month_window = Window.partitionBy(F.trunc("pickup_date", "month"))
    temp_residual = F.col("temperature") - F.avg("temperature").over(month_window)
    trips_residual = F.when(
        F.col("temperature").isNotNull(),
        F.col("trips") - F.avg("trips").over(month_window),
    )
    stddevs = F.stddev_pop("warmer"), F.stddev_pop("busier")
    # Compute the correlation manually because F.corr raises when either column is constant.
    correlation = F.when(
        F.least(*stddevs) > _DISPERSION_EPSILON,
        F.try_divide(F.covar_pop("warmer", "busier"), stddevs[0] * stddevs[1]),
    )
    return daily.select(
        temp_residual.alias("warmer"), trips_residual.alias("busier")
    ).agg(
        round_half_away(correlation, 2).alias("within_month_corr"),
        F.count("*").alias("days"),
    )


def _weather_month() -> Column:
    return month_label(F.col("weather_hour")).alias("month")


def _hourly_trips(fact: DataFrame) -> DataFrame:
    hour = F.col("pickup_hour").alias("weather_hour")
    return fact.groupBy(hour).agg(F.count("*").alias("trips"))


def _filter_weekdays(df: DataFrame, calendar: Calendar) -> DataFrame:
    return filter_to_calendar(df, calendar).filter(~F.col("is_weekend"))


def _avg_hourly_trips(
    hourly: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    return hourly.groupBy(*group_keys).agg(
        F.count("*").alias("hours"),
        round_half_away(F.avg("trips")).alias(output_column),
    )
