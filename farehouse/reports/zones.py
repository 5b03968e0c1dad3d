"""Trip volume and revenue reports by pickup and dropoff location.

Trips from zones missing from the lookup table have no display name and are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import exact_sum, percent


def top_zones(zone_demand: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` zones by pickups, combining IDs that share a borough and name."""
    return (
        _trips_by_zone_name(zone_demand)
        .orderBy(F.desc("trips"), "borough", "zone_name")
        .limit(n)
    )


def top_zone_labels(zone_demand: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` busiest pickup zones by ``borough - zone`` display label."""
    label = F.concat_ws(" - ", "borough", "zone_name").alias("zone")
    totals = zone_demand.groupBy(label).agg(F.sum("trips").alias("trips"))
    return totals.orderBy(F.desc("trips"), "zone").limit(n)


def zone_concentration(zone_demand: DataFrame, n: int = 5) -> DataFrame:
    """Return one row with the share of all trips that start in the ``n`` busiest zones."""
    zone_rank = F.row_number().over(Window.orderBy(F.desc("trips")))
    top_trips = F.sum(F.when(F.col("place") <= n, F.col("trips")))
    total_trips = F.sum("trips")
    return (
        _trips_by_zone_name(zone_demand)
        .withColumn("place", zone_rank)
        .agg(
            F.zeroifnull(top_trips).alias("top_trips"),
            F.zeroifnull(total_trips).alias("all_trips"),
            percent(top_trips, total_trips).alias("top_share_pct"),
        )
    )


def top_zones_per_borough_day(
    daily_kpis: DataFrame, zones: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` busiest pickup zones per borough and day. Ties share a rank and are kept."""
    rank_window = Window.partitionBy("pickup_date", "borough").orderBy(F.desc("trips"))
    return (
        daily_kpis.join(zones, F.col("pickup_zone_id") == F.col("zone_id"))
        .select("pickup_date", "borough", "zone_id", "zone_name", "trips")
        .withColumn("rnk", F.rank().over(rank_window))
        .filter(F.col("rnk") <= n)
    )


def zone_trip_value(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return revenue per trip and minute by pickup zone, and fare indexed to the overall mean."""
    totals = fact.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count("*").alias("trips"),
        exact_sum("fare_amount").alias("fares"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("trip_minutes").alias("minutes"),
    )
    global_window = Window.partitionBy()
    overall_avg_fare = F.sum("fares").over(global_window) / F.sum("trips").over(
        global_window
    )
    zone_avg_fare = F.col("fares") / F.col("trips")
    return totals.join(zones, "zone_id").select(
        "zone_id",
        "borough",
        "zone_name",
        "trips",
        zone_avg_fare.alias("avg_fare"),
        (F.col("revenue") / F.col("trips")).alias("revenue_per_trip"),
        F.try_divide("revenue", "minutes").alias("revenue_per_minute"),
        (zone_avg_fare / overall_avg_fare).alias("fare_index"),
    )


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips, revenue, mean duration and mean speed by pickup and dropoff borough."""
    routes = fact.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("trip_minutes").alias("minutes"),
        exact_sum("avg_speed_mph", 1).alias("speeds"),
    )
    for prefix in ("pickup", "dropoff"):
        boroughs = zones.selectExpr(
            f"zone_id as {prefix}_zone_id", f"borough as {prefix}_borough"
        )
        routes = routes.join(boroughs, f"{prefix}_zone_id")
    trip_count = F.sum("trips")
    return routes.groupBy("pickup_borough", "dropoff_borough").agg(
        trip_count.alias("trips"),
        exact_sum("revenue").alias("revenue"),
        (exact_sum("minutes") / trip_count).alias("avg_minutes"),
        (exact_sum("speeds", 1) / trip_count).alias("avg_speed_mph"),
    )


def _trips_by_zone_name(zone_demand: DataFrame) -> DataFrame:
    return zone_demand.groupBy("borough", "zone_name").agg(
        F.sum("trips").alias("trips")
    )
