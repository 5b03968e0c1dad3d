"""Tests for the cleaning impact and row reconciliation reports, using hand-computed results."""

import math

import pytest

from farehouse import Models, ValidityRules
from farehouse.operators.marts import data_quality
from farehouse.operators.staging import stage_trips
from farehouse.reports import cleaning, demand, quality, queries
from tests.builders import (
    make_fact_df,
    make_raw_trips_df,
    make_weather_reading,
    make_trip,
    make_weather_df,
    make_zone,
    make_zones_df,
)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_rule_impact_counts_trip_as_lost_only_with_single_violation_and_no_valid_duplicate(
    spark,
):
    duplicates = [make_trip(trip_distance=0.0)] * 3
    with_valid_duplicate = [
        make_trip(),
        make_trip(tip_amount=99.0),
        make_trip(source_month="2024-02"),
    ]
    two_violations = [make_trip(minutes=0, trip_distance=0.0)]
    duplicates_failing_different_rules = [
        make_trip(total_amount=30.0, tip_amount=None),
        make_trip(total_amount=30.0, source_month="2023-12"),
    ]
    raw_df = make_raw_trips_df(
        spark,
        duplicates
        + with_valid_duplicate
        + two_violations
        + duplicates_failing_different_rules,
    )
    assert collect_sorted(cleaning.rule_impact(raw_df)) == [
        ("distance", 4, 1, 12),
        ("dropoff_zone", 0, 0, 0),
        ("duration", 1, 0, 0),
        ("fare", 0, 0, 0),
        ("month", 2, 1, 30),
        ("pickup_zone", 0, 0, 0),
        ("tip", 2, 1, 30),
        ("total", 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("rule", "lifted"),
    [
        ("tip", ValidityRules(max_tip_ratio=None)),
        ("distance", ValidityRules(min_miles=-math.inf, max_miles=math.inf)),
    ],
)
def test_rule_impact_matches_fact_increase_when_rule_is_disabled(
    spark, small_dir, tmp_path, rule, lifted
):
    trips_df = Models(spark, small_dir)["yellow_trips"].filter(
        "trip_distance is not null"
    )
    trips_df.write.parquet(str(tmp_path / "yellow_trips.parquet"))
    before, after = (
        demand.headline_kpis(Models(spark, str(tmp_path), rules)["fact_trips"]).first()
        for rules in (ValidityRules(), lifted)
    )
    impact = queries.rule_costs(spark, str(tmp_path)).filter(f"rule = '{rule}'").first()
    assert impact.lost_trips == after.trips - before.trips > 0
    assert impact.lost_revenue == pytest.approx(after.revenue - before.revenue)


def test_misfiled_trip_is_lost_only_if_missing_from_correct_month(spark):
    wrong_month = {"source_month": "2024-02"}
    rows = [
        make_trip(),
        make_trip(**wrong_month),
        *[make_trip(total_amount=30.0, **wrong_month)] * 2,
        make_trip(minutes=0, **wrong_month),
    ]
    rows.append(make_trip("2009-01-01 10:00", **wrong_month))
    actual_df = cleaning.misfiled_trips(make_raw_trips_df(spark, rows))
    assert collect_sorted(actual_df) == [("2009-01", 1, 1, 12), ("2024-01", 3, 1, 30)]


def test_refunds_are_deduplicated_and_require_matching_fact_trip(spark):
    refund = {"fare_amount": -10.0, "total_amount": -12.0}
    rows = [
        make_trip(),
        *[make_trip(**refund)] * 2,
        make_trip(vendor_id=2, **refund),
        make_trip(total_amount=36.0),
    ]
    rows.append(make_trip("2024-02-01 10:00"))
    actual_df = cleaning.refunded_trips(stage_trips(make_raw_trips_df(spark, rows)))
    assert collect_sorted(actual_df) == [("2024-01", 1, 12, 25), ("2024-02", 0, 0, 0)]


def test_layer_reconciliation_accounts_for_every_raw_row(spark):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(minutes=0),
        make_trip(pu_location_id=9),
        make_trip("2024-01-15 11:00"),
    ]
    rows += [
        make_trip("2018-12-01 10:00"),
        make_trip("2024-02-01 10:00", fare_amount=None),
    ]
    actual_df = quality.layer_reconciliation(
        data_quality(stage_trips(make_raw_trips_df(spark, rows))),
        make_fact_df(spark, rows),
        make_zones_df(spark, [make_zone(1)]),
        make_weather_df(spark, [make_weather_reading("2024-01-15 10:00")]),
    )
    assert collect_sorted(actual_df) == [
        ("2018-12", 1, 0, 0, 1, 1, 1),
        ("2024-01", 5, 1, 1, 3, 1, 1),
        ("2024-02", 1, 1, 0, 0, 0, 0),
    ]
