from datetime import date, datetime
from itertools import permutations

from farehouse.operators import marts
from farehouse.operators.dimensions import Calendar, dim_date, dim_payment
from farehouse.operators.facts import enrich_trips
from farehouse.operators.staging import stage_trips
from tests.builders import (
    make_fact_df,
    make_raw_trips_df,
    make_weather_reading,
    make_trip,
    make_trips,
    values,
    make_weather_df,
    make_zone,
    make_zones_df,
)


def test_dim_date_includes_start_and_end_dates(spark):
    assert dim_date(spark).count() == 3287
    days = dim_date(spark, Calendar(date(2024, 2, 29), date(2024, 3, 3))).collect()
    assert tuple(days[0]) == (date(2024, 2, 29), 2024, 1, 2, "Feb", 29, 4, "Thu", False)
    assert tuple(days[-1]) == (date(2024, 3, 3), 2024, 1, 3, "Mar", 3, 7, "Sun", True)
    assert [day.is_weekend for day in days] == [False, False, True, True]


def test_weather_category_uses_first_matching_rule(spark):
    cases = [
        ((-1.0, 2.0, 0.01), "Snow"),
        ((-5.0, 0.1, 0.0), "Rain"),
        ((35.0, 0.1, None), "Rain"),
        ((30.0, 0.09, 0.0), "Hot (30C+)"),
        ((0.0, None, None), "Freezing (0C-)"),
        ((29.9, 0.0, 0.0), "Mild / dry"),
        ((None, None, None), "Mild / dry"),
    ]
    rows = [
        make_weather_reading(
            datetime(2024, 1, 1, hour),
            temperature_c=t,
            precipitation_mm=p,
            snowfall_cm=s,
        )
        for hour, ((t, p, s), _) in enumerate(cases)
    ]
    actual = values(
        make_weather_df(spark, rows).orderBy("weather_hour"), "weather_category"
    )
    assert actual == [category for _, category in cases]


def test_fact_derives_hour_date_tip_ratio_and_speed(spark):
    fact_df = make_fact_df(
        spark, [make_trip("2024-01-15 10:45", fare_amount=8.0, tip_amount=1.65)]
    )
    assert values(
        fact_df, "pickup_hour", "pickup_date", "tip_pct", "avg_speed_mph"
    ) == [(datetime(2024, 1, 15, 10), date(2024, 1, 15), 0.2063, 12.0)]


def test_tip_ratio_is_null_for_non_card_trips(spark):
    rows = [make_trip(payment_type=2), make_trip(payment_type=None, vendor_id=2)]
    assert values(make_fact_df(spark, rows), "tip_pct") == [None, None]


def test_deduplication_keeps_entire_min_row_regardless_of_input_order(spark):
    duplicates = [
        {"tip_amount": 3.0, "tolls_amount": 0.0, "passenger_count": 1},
        {"tip_amount": 1.0, "tolls_amount": None, "passenger_count": 2},
        {"tip_amount": 1.0, "tolls_amount": 6.0, "passenger_count": None},
        {"tip_amount": 1.0, "tolls_amount": 6.0, "passenger_count": 4},
    ]
    rows = [
        make_trip(vendor_id=index or None, **overrides)
        for index, permutation in enumerate(permutations(duplicates))
        for overrides in permutation
    ]
    deduplicated = values(
        make_fact_df(spark, rows), "tip_amount", "tolls_amount", "passenger_count"
    )
    assert deduplicated == [(1.0, 6.0, 4)] * 24


def test_invalid_duplicate_does_not_replace_valid_trip(spark):
    rows = [
        make_trip(tip_amount=0.0, source_month="2024-02"),
        make_trip(tip_amount=50.0),
        make_trip(),
    ]
    assert values(make_fact_df(spark, rows), "tip_amount", "source_month") == [
        (2.0, "2024-01")
    ]


def test_enrichment_keeps_trips_with_unmatched_dimension_keys(spark):
    unmatched_trip = make_trip("2018-12-01 10:00", pu_location_id=999, payment_type=9)
    enriched_df = enrich_trips(
        make_fact_df(spark, [unmatched_trip, make_trip()]),
        make_zones_df(spark, [make_zone(1, "North"), make_zone(2, "South")]),
        dim_payment(spark),
        dim_date(spark),
        make_weather_df(spark, [make_weather_reading("2024-01-15 10:00")]),
    )
    columns = (
        "pickup_borough",
        "dropoff_borough",
        "payment_type_name",
        "day_name",
        "temperature_c",
    )
    assert values(enriched_df.orderBy("pickup_date"), *columns) == [
        (None, "South", None, None, None),
        ("North", "South", "Credit card", "Mon", 10.0),
    ]


def test_demand_mart_excludes_unknown_zones_and_dates(spark):
    rows = [
        make_trip(fare_amount=10.01),
        make_trip(fare_amount=10.02),
        make_trip(pu_location_id=999),
        make_trip("2018-12-31 10:00"),
    ]
    totals_df = marts.zone_hour_totals(make_fact_df(spark, rows))
    mart_df = marts.hourly_zone_demand(totals_df, make_zones_df(spark, [make_zone(1)]))
    assert mart_df.collect() == [(1, "North", "Zone 1", 10, False, 2, 10.02, 2.0)]


def test_weather_mart_weights_hours_equally(spark):
    rows = [
        *make_trips("2024-01-15 10:00", 4, fare_amount=10.0, tip_amount=1.0),
        make_trip("2024-01-15 11:00", fare_amount=30.0, payment_type=2),
        make_trip("2024-01-15 13:00"),
    ]
    weather_df = make_weather_df(
        spark, [make_weather_reading(f"2024-01-15 {hour}:00") for hour in (10, 11, 12)]
    )
    mart_df = marts.weather_impact(
        marts.hourly_totals(make_fact_df(spark, rows)), weather_df
    )
    assert [tuple(row) for row in mart_df.collect()] == [
        ("Mild / dry", 2, 3.0, 10.0, 20.0)
    ]


def test_revenue_mart_windows_skip_missing_months(spark):
    revenue_by_month = {
        "2024-01": 100.0,
        "2024-02": 150.0,
        "2024-04": 50.0,
        "2024-05": 0.5,
    }
    rows = [
        make_trip(f"{month}-10 10:00", total_amount=total)
        for month, total in revenue_by_month.items()
    ]
    mart_df = marts.monthly_revenue(
        marts.hourly_totals(make_fact_df(spark, rows))
    ).orderBy("source_month")
    assert values(mart_df, "revenue", "revenue_mom_pct", "revenue_3m_avg") == [
        (100.0, None, 100.0),
        (150.0, 50.0, 125.0),
        (50.0, -66.67, 100.0),
        (1.0, -99.0, 67.0),
    ]


def test_data_quality_mart_counts_duplicates_and_overlapping_violations_but_not_nulls(
    spark,
):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(minutes=0, fare_amount=-1.0, trip_distance=0.0),
    ]
    rows += [
        make_trip(fare_amount=None),
        make_trip(dropoff_datetime=None),
        make_trip(trip_distance=None),
    ]
    mart_df = marts.data_quality(stage_trips(make_raw_trips_df(spark, rows)))
    assert [tuple(row) for row in mart_df.collect()] == [
        ("2024-01", 6, 2, 4, 66.67, 1, 1, 1)
    ]
