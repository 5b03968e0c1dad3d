"""Graph reports with zones as vertices and passenger routes as edges.

Trips are aggregated once to one row per route, which is the step that scales with trip volume. Both
reports then run iterative joins on the edges and materialize each iteration to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farehouse.functions.numbers import to_fixed_point
from farehouse.runtime import stored


def zone_flow_rank(
    fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute trip-weighted PageRank, the long-run distribution of vehicles across zones.

    With probability ``damping`` a vehicle takes a random trip from its zone; otherwise, or if none
    starts there, it jumps to a random zone. Scores sum to 1; ``tolerance`` is relative to each.
    """
    edges = stored(_group_by_route(fact).agg(F.count("*").alias("weight")))
    endpoints = edges.selectExpr(
        "stack(2, origin, weight, 0L, target, 0L, weight) as (zone_id, pickups, dropoffs)"
    )
    totals = [F.sum(name).alias(name) for name in ("pickups", "dropoffs")]
    vertices = endpoints.groupBy("zone_id").agg(*totals)
    n = max(1, vertices.count())
    # Scores are at least (1 - damping) / n; each iteration scales the error by at most ``damping``.
    convergence_threshold = tolerance * (1 - damping) ** 2 / n
    ranks = vertices.withColumns({"score": F.lit(1 / n), "change": F.lit(1.0)})
    while True:
        delta, sink_mass = ranks.selectExpr(
            "sum(change)", "sum(if(pickups = 0, score, 0))"
        ).first()
        if (delta or 0) <= convergence_threshold:
            return ranks.drop("change")
        inflows = edges.join(ranks, F.col("origin") == F.col("zone_id")).selectExpr(
            "target as zone_id", "score * weight / pickups as inflow"
        )
        score = (
            F.zeroifnull(F.sum("inflow")) * damping
            + (1 - damping + damping * sink_mass) / n
        )
        ranks = stored(
            ranks.unionByName(inflows, allowMissingColumns=True)
            .groupBy("zone_id")
            .agg(
                *totals,
                score.alias("score"),
                F.abs(score - F.sum("score")).alias("change"),
            )
        )


def zone_travel_times(fact: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between zones, weighting routes by median duration.

    ``direct_minutes`` is null for pairs with no direct trip. Unreachable pairs are omitted.
    """
    # Durations are integer hundredths of a minute within the validation limits, so the median's
    # frequency table stays bounded regardless of trip volume, and sums along a path are exact.
    interzone_trips = fact.filter("pickup_zone_id != dropoff_zone_id")
    with_duration = interzone_trips.withColumn(
        "hundredths", to_fixed_point("trip_minutes")
    )
    edges = stored(
        _group_by_route(with_duration).agg(F.median("hundredths").alias("weight"))
    )
    direct_routes = edges.withColumnRenamed("weight", "direct")
    paths = _shortest_paths(edges).join(direct_routes, ["origin", "target"], "left")
    return paths.select(
        F.col("origin").alias("from_zone_id"),
        F.col("target").alias("to_zone_id"),
        (F.col("weight") / 100).alias("minutes"),
        (F.col("direct") / 100).alias("direct_minutes"),
    )


def _group_by_route(trips: DataFrame) -> GroupedData:
    return trips.groupBy(
        F.col("pickup_zone_id").alias("origin"),
        F.col("dropoff_zone_id").alias("target"),
    )


def _shortest_paths(edges: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths, extending improved paths by one edge until convergence."""
    next_edges = edges.toDF("target", "next", "leg")
    paths = edges.withColumn("improved", F.lit(True))
    while not paths.filter("improved").isEmpty():
        candidates = (
            paths.filter("improved")
            .join(next_edges, "target")
            .filter("origin != next")
            .selectExpr("origin", "next as target", "weight + leg as offer")
        )
        paths = stored(
            paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("origin", "target")
            .agg(F.min("weight").alias("known"), F.min("offer").alias("offer"))
            .withColumn("weight", F.least("known", "offer"))
            .selectExpr(
                "origin", "target", "weight", "not weight <=> known as improved"
            )
        )
    return paths.drop("improved")
