import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from farehouse.errors import InvalidMonth
from farehouse.functions.months import month_name, months_before, validate_month
from farehouse.functions.numbers import (
    exact_mean,
    exact_sum,
    percent_change,
    format_plain_decimal,
    round_half_away,
)
from farehouse.functions.times import hour_start, minutes_between, month_label
from tests.builders import make_df, make_raw_trips_df, make_trip, values


def reference_round_half_away(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


@pytest.mark.parametrize("month", ["2024-01", "1999-12"])
def test_validate_month_accepts_valid_months(month):
    assert validate_month(month) == month


# The SQL injection and path traversal strings are synthetic test inputs.
@pytest.mark.parametrize(
    "month",
    [
        None,
        "",
        "2024-13",
        "2024-5",
        "24-06",
        "2024-01\n",
        "2024-03'; --",
        "../2024-01",
        "٢٠٢٤-01",
    ],
)
def test_validate_month_rejects_malformed_months(month):
    with pytest.raises(InvalidMonth):
        validate_month(month)


def test_months_before_crosses_year_boundary():
    assert months_before(date(2024, 7, 31), 2) == "2024-05"
    assert months_before(date(2024, 2, 29), 2) == "2023-12"
    assert month_name("2023-12") == "dec"


def test_ratio_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    fares = [
        rng.choice([320, 800, 1600, 3200, rng.randrange(1, 99999)])
        for _ in range(50_000)
    ]
    tips = [rng.randrange(-fare, 2 * fare + 1) for fare in fares]
    df = make_df(spark, tip=[t / 100 for t in tips], fare=[f / 100 for f in fares])
    ratios_df = df.select(
        round_half_away(F.col("tip") / F.col("fare"), 4).alias("ratio")
    )
    assert values(ratios_df, "ratio") == [
        reference_round_half_away(Decimal(t) / f, 4) for t, f in zip(tips, fares)
    ]


def test_rounding_avoids_negative_zero_and_preserves_null(spark):
    df = make_df(spark, x=[-0.4, -0.5, 2.5, None]).select(
        round_half_away(F.col("x")).alias("x")
    )
    assert [str(x) for x in values(df, "x")] == ["0.0", "-1.0", "3.0", "None"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_of_cents_is_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(2)
    cents = [rng.randrange(-5000, 10**7) for _ in range(20_000)]
    df = make_df(spark, x=[c / 100 for c in cents]).repartition(partitions)
    assert df.agg(exact_sum("x")).first()[0] == sum(cents) / 100


def test_exact_aggregates_handle_fractional_cents_and_large_values(spark):
    fractions_df = make_df(spark, x=[0.001, 0.0025, None])
    assert fractions_df.agg(exact_sum("x")).first()[0] == pytest.approx(0.0035)
    assert make_df(spark, x=[1e30, 3e30]).agg(exact_mean("x")).first()[
        0
    ] == pytest.approx(2e30)


def test_exact_mean_rounds_half_up(spark):
    mean = round_half_away(exact_mean("x"), 2)
    assert make_df(spark, x=[1.0, 1.01]).agg(mean).first()[0] == 1.01


def test_percent_change_is_null_for_zero_or_null_baseline(spark):
    df = make_df(spark, new=[150.0, 1.0, 1.0], old=[100.0, 0.0, None])
    change = percent_change(F.col("new"), F.col("old")).alias("change")
    assert values(df.select(change), "change") == [50.0, None, None]


def test_format_plain_decimal_omits_exponent_and_trailing_zeros(spark):
    expected = {
        7.0: "7",
        0.5: "0.5",
        -0.0: "0",
        -12.3: "-12.3",
        0.1 + 0.2: "0.30000000000000004",
        1e7: "10000000",
        12345678.9: "12345678.9",
        -0.00025: "-0.00025",
        1.5e-20: "0.000000000000000000015",
        1e21: "1000000000000000000000",
        None: None,
    }
    df = make_df(spark, x=list(expected)).select(
        format_plain_decimal(F.col("x")).alias("text")
    )
    assert values(df, "text") == list(expected.values())


def test_minutes_between_rounds_from_exact_microseconds(spark):
    rng = random.Random(3)
    micros = [300_000, -300_000, 299_999, 59_700_000, 4 * 10**16]
    micros += [rng.randrange(-(10**4), 10**5) * 300_000 for _ in range(2000)]
    start = datetime(2024, 3, 10, 1, 50)
    rows = [
        make_trip(start, dropoff_datetime=start + timedelta(microseconds=m))
        for m in micros
    ]
    minutes = minutes_between(
        F.col("pickup_datetime"), F.col("dropoff_datetime")
    ).alias("minutes")
    actual = values(make_raw_trips_df(spark, rows).select(minutes), "minutes")
    assert actual == [
        reference_round_half_away(Decimal(m) / 60_000_000, 2) for m in micros
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    pickup = F.col("pickup_datetime")
    df = make_raw_trips_df(spark, [make_trip("2024-03-10 02:30:15.5")])
    actual = df.select(hour_start(pickup), month_label(pickup)).first()
    assert tuple(actual) == (datetime(2024, 3, 10, 2), "2024-03")
