import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farehouse import Models
from farehouse.errors import NotConverged
from farehouse.learning import queries
from farehouse.learning.clusters import cluster_zones
from farehouse.learning.durations import fit_durations, predict_durations
from farehouse.learning.features import with_weather
from farehouse.learning.forecast import forecast_demand
from farehouse.learning.tips import label_card_trips, fit_tips, predict_tips
from farehouse.learning.weather_factors import estimate_weather_factors
from farehouse.operators.dimensions import HOT, MILD, RAIN, SNOW
from farehouse.plain_sql import build_sql
from tests.builders import (
    make_fact_df,
    make_df,
    make_trip,
    make_trips,
    values,
    make_weather_df,
    make_zones_df,
)
from tests.compare import assert_frames_equal, open_duckdb

CUTOFF = datetime(2024, 4, 1)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    return open_duckdb(data_dir).sql(build_sql(name)).df()


def test_duration_model_beats_median_baseline_on_holdout(spark, data_dir):
    fact_pdf = run_reference_query(data_dir, "fact_trips")
    train_pdf = fact_pdf[fact_pdf.pickup_datetime < CUTOFF]
    test_pdf = fact_pdf[fact_pdf.pickup_datetime >= CUTOFF]
    scored_pdf = queries.trip_duration_model(spark, data_dir).toPandas()
    assert sorted(scored_pdf.trip_id) == sorted(test_pdf.trip_id)
    assert scored_pdf.predicted_minutes.between(1, 360).all()
    mae = (scored_pdf.predicted_minutes - scored_pdf.trip_minutes).abs().mean()
    assert (
        mae
        < 0.5 * (test_pdf.trip_minutes - train_pdf.trip_minutes.median()).abs().mean()
    )


def test_tip_model_exceeds_auc_threshold_on_holdout(spark, data_dir):
    fact_pdf = run_reference_query(data_dir, "fact_trips")
    test_pdf = fact_pdf[
        (fact_pdf.pickup_datetime >= CUTOFF) & (fact_pdf.payment_type_id == 1)
    ]
    scored_pdf = queries.card_tip_model(spark, data_dir).toPandas()
    expected_labels = dict(zip(test_pdf.trip_id, test_pdf.tip_pct >= 0.25))
    assert dict(zip(scored_pdf.trip_id, scored_pdf.generous)) == expected_labels
    assert scored_pdf.probability.between(0, 1).all()
    positives = scored_pdf.generous.sum()
    negatives = (~scored_pdf.generous).sum()
    u_statistic = (
        scored_pdf.probability.rank()[scored_pdf.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.7


def test_predictions_have_no_target_leakage(spark, small_dir):
    models = Models(spark, small_dir)
    zones_df = models["dim_zone"]
    weather_df = models["dim_weather"]
    train_df = label_card_trips(
        with_weather(models["fact_trips"], weather_df), zones_df
    )

    def make_test_df(**overrides):
        rows = [
            make_trip(
                "2030-01-07 09:00", pu_location_id=-7, do_location_id=2**50, **overrides
            )
        ]
        return label_card_trips(
            with_weather(make_fact_df(spark, rows), weather_df), zones_df
        )

    varied_duration_df = make_test_df().union(
        make_test_df(minutes=90, fare_amount=70.0)
    )
    durations_df = predict_durations(fit_durations(train_df), varied_duration_df)
    varied_tip_df = make_test_df().union(
        make_test_df(tip_amount=9.0, total_amount=19.0)
    )
    tips_df = predict_tips(fit_tips(train_df), varied_tip_df)
    assert len(set(values(durations_df, "predicted_minutes"))) == 1
    assert len(set(values(tips_df, "probability"))) == 1


def test_duration_model_applies_zone_effects_only_to_known_zones(spark):
    def make_features_df(rows):
        return with_weather(make_fact_df(spark, rows), make_weather_df(spark, []))

    short_trips = make_trips("2024-01-15 10:00", 50, pu_location_id=99, minutes=5)
    long_trips = make_trips("2024-01-15 10:00", 50, pu_location_id=399, minutes=45)
    test_df = make_features_df(
        [make_trip(pu_location_id=zone) for zone in (99, 399, 699)]
    )
    predictions_df = predict_durations(
        fit_durations(make_features_df(short_trips + long_trips)), test_df
    )
    minutes = values(predictions_df.orderBy("pickup_zone_id"), "predicted_minutes")
    assert minutes == pytest.approx([5, 45, 15], rel=0.02)


def test_fit_raises_when_not_converged(spark, small_dir):
    models = Models(spark, small_dir)
    trips_df = with_weather(models["fact_trips"], models["dim_weather"])
    with pytest.raises(NotConverged):
        fit_tips(label_card_trips(trips_df, models["dim_zone"]), max_steps=3)
    cells_df = create_cells_df(
        spark, ("2024-01", 8, MILD, 10, 100), ("2024-01", 8, RAIN, 2, 90)
    )
    with pytest.raises(NotConverged):
        estimate_weather_factors(cells_df, max_steps=2)


@pytest.mark.parametrize("examples", [0, 1, 3])
def test_models_handle_small_or_empty_training_sets(spark, examples):
    def make_labeled_df(rows):
        trips_df = with_weather(make_fact_df(spark, rows), make_weather_df(spark, []))
        return label_card_trips(trips_df, make_zones_df(spark, []))

    train_df = make_labeled_df(make_trips("2024-01-15 10:00", examples))
    test_df = make_labeled_df([make_trip(tolls_amount=None)])
    minutes = (
        predict_durations(fit_durations(train_df), test_df).first().predicted_minutes
    )
    assert minutes == pytest.approx(10)
    assert 0 <= predict_tips(fit_tips(train_df), test_df).first().probability <= 0.5


def test_forecast_beats_five_week_seasonal_naive_baseline(spark, data_dir):
    hourly_pdf = run_reference_query(data_dir, "hourly_borough_demand")
    counts = Counter(
        dict(zip(zip(hourly_pdf.borough, hourly_pdf.pickup_hour), hourly_pdf.trips))
    )
    boroughs = set(run_reference_query(data_dir, "dim_zone").borough)
    forecast = queries.demand_forecast(spark, data_dir).collect()
    assert len({row[:2] for row in forecast}) == len(forecast) == len(boroughs) * 720
    assert all(
        row.actual_trips == counts[row[:2]] and row.predicted_trips >= 0
        for row in forecast
    )
    actual = [row.actual_trips for row in forecast]
    baseline = [
        counts[row.borough, row.pickup_hour - timedelta(35)] for row in forecast
    ]
    predicted = [row.predicted_trips for row in forecast]
    assert math.dist(predicted, actual) < 0.8 * math.dist(baseline, actual)


def test_forecast_has_no_leakage_from_target_month(spark, small_dir):
    models = Models(spark, small_dir)

    def run_forecast(trips_df):
        forecast_df = forecast_demand(
            trips_df, models["dim_zone"], models["dim_weather"], "2024-03"
        )
        return forecast_df.drop("actual_trips")

    fact_df = models["fact_trips"]
    assert_frames_equal(
        run_forecast(fact_df), run_forecast(fact_df.where("source_month < '2024-03'"))
    )


def create_cells_df(spark, *cells):
    names = ("month", "hour_of_day", "weather_category", "hours", "trips")
    columns = dict(zip(names, map(list, zip(*cells))))
    return make_df(spark, **columns).withColumn("is_weekend", F.lit(False))


def compute_demand_factors(spark, *cells) -> dict:
    factors_df = estimate_weather_factors(create_cells_df(spark, *cells))
    return dict(values(factors_df, "weather_category", "demand_factor"))


def test_weather_factors_match_iterative_proportional_fitting(spark, data_dir):
    hourly_pdf = run_reference_query(data_dir, "observed_hours").assign(
        fitted=1.0, factor=1.0
    )
    for _ in range(100):
        for keys in (["month"], ["hr", "is_weekend"], ["weather_category"]):
            totals_pdf = hourly_pdf.groupby(keys)[["trips", "fitted"]].transform("sum")
            scale = (totals_pdf.trips / totals_pdf.fitted).fillna(0)
            hourly_pdf["fitted"] *= scale
        hourly_pdf["factor"] *= scale
    expected_pdf = hourly_pdf.groupby("weather_category").agg(
        hours=("trips", "size"), trips=("trips", "sum"), factor=("factor", "first")
    )
    assert [
        tuple(row) for row in queries.weather_demand_factors(spark, data_dir).collect()
    ] == [
        (
            category,
            hours,
            trips,
            pytest.approx(factor / expected_pdf.factor[MILD], rel=1e-6),
        )
        for category, hours, trips, factor in expected_pdf.itertuples()
    ]


def test_weather_factor_is_null_when_confounded_with_hour_of_day(spark):
    factors = compute_demand_factors(
        spark,
        ("2024-01", 8, MILD, 10, 10**11),
        ("2024-01", 8, RAIN, 2, 3 * 10**10),
        ("2024-01", 8, SNOW, 1, 0),
        ("2024-01", 14, HOT, 3, 50),
    )
    assert factors == {MILD: 1.0, RAIN: pytest.approx(1.5), SNOW: 0.0, HOT: None}


def test_weather_factor_is_null_when_no_finite_estimate_exists(spark):
    factors = compute_demand_factors(
        spark,
        ("2024-01", 8, MILD, 5, 9),
        ("2024-01", 3, MILD, 5, 0),
        ("2024-01", 3, RAIN, 1, 2),
    )
    assert factors == {MILD: 1.0, RAIN: None}
    assert compute_demand_factors(spark, ("2024-01", 3, RAIN, 1, 2)) == {RAIN: None}


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    fact_pdf = run_reference_query(data_dir, "fact_trips")
    counts_pdf = pd.crosstab(fact_pdf.pickup_zone_id, fact_pdf.pickup_datetime.dt.hour)
    clusters_df = queries.zone_demand_clusters(spark, data_dir)
    clusters_pdf = clusters_df.toPandas().set_index("zone_id").sort_index()
    assert clusters_pdf.trips.to_dict() == counts_pdf.sum(axis=1).to_dict()
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    totals = counts_pdf.groupby(clusters_pdf.cluster).sum().to_numpy()
    centroids = totals / totals.sum(axis=1, keepdims=True)
    profiles = counts_pdf.div(clusters_pdf.trips, axis=0).to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances[range(len(clusters_pdf)), clusters_pdf.cluster] == pytest.approx(
        distances.min(axis=1)
    )


def test_clusters_do_not_depend_on_partitioning(spark, small_dir):
    fact_df = Models(spark, small_dir)["fact_trips"]
    assert_frames_equal(cluster_zones(fact_df), cluster_zones(fact_df.repartition(5)))


@pytest.mark.parametrize("shapes", [0, 1, 2, 4])
def test_cluster_count_is_capped_by_distinct_demand_profiles(spark, shapes):
    rows = [
        row
        for zone in range(3 * shapes)
        for row in make_trips(
            datetime(2024, 1, 15, zone % shapes), zone + 1, pu_location_id=zone
        )
    ]
    cluster_ids = values(cluster_zones(make_fact_df(spark, rows)), "cluster")
    assert Counter(cluster_ids) == dict.fromkeys(range(shapes), 3)
