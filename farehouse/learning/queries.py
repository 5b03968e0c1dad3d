"""Entry points for the ML models, each taking ``(spark, data_dir)``.

``data_dir`` is a built warehouse or a folder of raw Parquet tables. Predictive models train on the
months before a cutoff and score the data that follows, so their results show held-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.months import validate_month
from farehouse.learning.clusters import cluster_zones
from farehouse.learning.durations import fit_durations, predict_durations
from farehouse.learning.features import with_weather
from farehouse.learning.forecast import forecast_demand
from farehouse.learning.tips import label_card_trips, fit_tips, predict_tips
from farehouse.learning.weather_factors import estimate_weather_factors
from farehouse.plans.warehouse import open_models, read_models
from farehouse.reports.weather import demand_strata


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04"
) -> DataFrame:
    """Return actual and predicted minutes for each trip in or after the ``cutoff`` month."""
    trips = with_weather(*read_models(spark, data_dir, "fact_trips", "dim_weather"))
    train_df, test_df = _train_test_split(trips, cutoff)
    predictions_df = predict_durations(fit_durations(train_df), test_df)
    return predictions_df.select("trip_id", "trip_minutes", "predicted_minutes")


def card_tip_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04"
) -> DataFrame:
    """Return the generous-tip probability and label for each card trip in or after ``cutoff``."""
    fact_df, zones_df, weather_df = read_models(
        spark, data_dir, "fact_trips", "dim_zone", "dim_weather"
    )
    train_df, test_df = _train_test_split(
        label_card_trips(with_weather(fact_df, weather_df), zones_df), cutoff
    )
    return predict_tips(fit_tips(train_df), test_df).select(
        "trip_id", "generous", "probability"
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, month: str = "2024-04"
) -> DataFrame:
    """Return forecast and actual pickups for every borough and hour of ``month``."""
    fact_df, zones_df, weather_df = read_models(
        spark, data_dir, "fact_trips", "dim_zone", "dim_weather"
    )
    return forecast_demand(fact_df, zones_df, weather_df, month)


def weather_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand multiplier for each weather category, controlling for other effects."""
    strata_df = demand_strata(
        *read_models(spark, data_dir, "fact_trips", "dim_weather")
    )
    return estimate_weather_factors(strata_df).orderBy("weather_category")


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster pickup zones by hourly demand profile."""
    clusters_df = cluster_zones(open_models(spark, data_dir)["fact_trips"], groups)
    return clusters_df.orderBy("cluster", "zone_id")


def _train_test_split(trips: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set before ``cutoff`` and a test set from ``cutoff`` onwards.

    In the fact table, ``source_month`` is always the trip's pickup month.
    """
    is_train = F.col("source_month") < validate_month(cutoff)
    return trips.filter(is_train), trips.filter(~is_train)
