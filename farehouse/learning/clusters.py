"""Cluster pickup zones by hourly demand profile, so that shifts can be planned per cluster.

Uses k-means weighted by trip count. MLlib's version initializes from a sample that depends on the
partitioning and may leave a cluster empty, but a shift plan should only change when the trips do.
This version initializes clusters deterministically and computes centres from integer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.building import array_literal
from farehouse.runtime import checkpoint_dataframe

HOURS = range(24)

Centre = list[float]


def build_zone_profiles(fact_df: DataFrame) -> DataFrame:
    """Return each pickup zone's total ``trips``, ``hourly`` counts and normalized ``profile``."""
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in HOURS)
    return (
        fact_df.selectExpr("pickup_zone_id as zone_id", "hour(pickup_datetime) as hour")
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("trips"), F.expr(f"array({counts_sql})").alias("hourly")
        )
        .withColumn(
            "profile", F.transform("hourly", lambda count: count / F.col("trips"))
        )
    )


def cluster_zones(fact_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means and assign each pickup zone to its nearest ``cluster``, numbered from 0.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct
    profiles.
    """
    profiles_df = checkpoint_dataframe(build_zone_profiles(fact_df))
    centres = [[1 / len(HOURS) for _ in HOURS]]
    # Every update reduces the total weighted squared error, so the loop converges.
    while (
        new_centres := _update_centres(profiles_df, centres, num_clusters)
    ) and new_centres != centres:
        centres = new_centres
    return _assign_clusters(profiles_df, centres).select("zone_id", "trips", "cluster")


def _update_centres(
    profiles_df: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Recompute the centres and, if there are too few, seed one from the worst-fitting zone."""
    hourly_totals = F.expr(
        f"array({', '.join(f'sum(hourly[{hour}])' for hour in HOURS)})"
    )
    cluster_stats = (
        _assign_clusters(profiles_df, centres)
        .groupBy("cluster")
        .agg(
            hourly_totals.alias("hourly"),
            F.max(F.struct("misfit", "profile")).alias("worst"),
        )
        .collect()
    )
    new_centres = [
        [count / sum(row.hourly) for count in row.hourly]
        for row in sorted(cluster_stats)
    ]
    worst_fit = max((row.worst for row in cluster_stats), default=None)
    if len(new_centres) < num_clusters and worst_fit and worst_fit.misfit > 0:
        new_centres.append(worst_fit.profile)
    return new_centres


def _assign_clusters(profiles_df: DataFrame, centres: list[Centre]) -> DataFrame:
    squared_diffs = (
        "zip_with(profile, centre, (share, usual) -> (share - usual) * (share - usual))"
    )
    distances = f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (total, gap) -> total + gap))"
    with_centres_df = profiles_df.withColumn(
        "centres", array_literal(centres, "array<array<double>>")
    )
    return with_centres_df.withColumn("distances", F.expr(distances)).selectExpr(
        "*",
        "int(array_position(distances, array_min(distances))) - 1 as cluster",
        "trips * array_min(distances) as misfit",
    )
