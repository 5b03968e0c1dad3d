"""Forecast a month of hourly pickups per borough from historical trips, calendar and weather.

Demand follows a multiplicative Poisson model, fitted by proportional scaling. Starting from a
constant, each step rescales the estimates to match the observed trip totals for one grouping.
Forecast rows share a table with the training rows: their trip counts are excluded from the fit, but
the same factors are applied. The table has one row per borough and hour, regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.months import validate_month
from farehouse.functions.times import timestamp_at_hour, is_weekend, month_start
from farehouse.operators.dimensions import MILD
from farehouse.runtime import checkpoint_dataframe

# History is split into periods, each with its own baseline. The forecast uses the latest baseline.
PERIOD_DAYS = 28

# (grouping keys, prior) pairs in fitting order. The prior is a pseudo-count of trips that shrinks
# the factor towards 1, so finer groupings need more evidence to affect the forecast.
_COARSE_EFFECTS = (
    (("period",), 0.0),
    (("borough",), 0.0),
    (("is_weekend", "hour"), 5.0),
    (("weekday",), 50.0),
    (("weather_category",), 100.0),
)
_FINE_EFFECTS = (
    (("borough", "is_weekend", "hour"), 20.0),
    (("weekday", "hour"), 100.0),
    (("borough", "period"), 100.0),
)


def forecast_demand(
    fact_df: DataFrame, zones_df: DataFrame, weather_df: DataFrame, month: str
) -> DataFrame:
    """Return ``predicted_trips`` and ``actual_trips`` for every borough and hour of ``month``.

    Only trips before ``month`` are used for training. Missing weather defaults to mild.
    """
    start_date = month_start(F.lit(validate_month(month)))
    day = F.col("day")
    is_train = F.col("day") < start_date
    hourly_df = _count_trips_by_borough_hour(
        fact_df, zones_df, weather_df, month
    ).withColumns(
        {
            "period": F.floor(
                F.greatest(F.datediff(start_date, day) - 1, F.lit(0)) / PERIOD_DAYS
            ),
            "weekday": F.weekday(day),
            "is_weekend": is_weekend(day),
            "expected": F.lit(1.0),
        }
    )
    observed = F.sum(F.when(is_train, F.col("trips")))
    expected = F.sum(F.when(is_train, F.col("expected")))
    for keys, prior in _COARSE_EFFECTS + _FINE_EFFECTS:
        window = Window.partitionBy(*keys)
        factor = F.try_divide(
            observed.over(window) + prior, expected.over(window) + prior
        )
        hourly_df = hourly_df.withColumn(
            "expected", F.col("expected") * F.coalesce(factor, F.lit(1.0))
        )
    return hourly_df.filter(~is_train).select(
        "borough",
        "pickup_hour",
        F.col("trips").alias("actual_trips"),
        F.round("expected", 3).alias("predicted_trips"),
    )


def _count_trips_by_borough_hour(
    fact_df: DataFrame, zones_df: DataFrame, weather_df: DataFrame, month: str
) -> DataFrame:
    """Return zero-filled trip counts per borough and hour for ``month`` and earlier loaded days."""
    start_date = month_start(F.lit(month))
    counts_df = checkpoint_dataframe(
        fact_df.filter(F.col("source_month") <= month)
        .groupBy(
            "pickup_date", F.hour("pickup_datetime").alias("hour"), "pickup_zone_id"
        )
        .count()
        .join(zones_df, F.col("pickup_zone_id") == F.col("zone_id"))
        .groupBy(F.col("pickup_date").alias("day"), "hour", "borough")
        .agg(F.sum("count").alias("trips"))
    )
    month_days_df = fact_df.sparkSession.range(1).select(
        F.explode(F.sequence(start_date, F.last_day(start_date)))
    )
    categories_df = weather_df.selectExpr(
        "weather_hour as pickup_hour", "weather_category"
    )
    return (
        counts_df.select("day")
        .union(month_days_df)
        .distinct()
        .withColumn("boroughs", zones_df.agg(F.collect_set("borough")).scalar())
        .select("day", F.explode("boroughs").alias("borough"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(counts_df, ["day", "hour", "borough"], "left")
        .withColumn("pickup_hour", timestamp_at_hour(F.col("day"), F.col("hour")))
        .join(categories_df, "pickup_hour", "left")
        .fillna({"trips": 0, "weather_category": MILD})
    )
