import pytest
from pyspark.sql import functions as F

from farehouse import build, require_checks, run_checks
from farehouse.errors import ChecksFailed
from farehouse.operators import checks
from farehouse.operators.relational import union_all
from tests.builders import (
    make_df,
    make_raw_df,
    make_weather_reading,
    make_trip,
    values,
    make_zone,
)


def test_unique_reports_duplicates_and_ignores_nulls(spark):
    df = make_df(spark, id=[1, 1, 1, 2, None, None])
    assert values(checks.check_unique(df, "id"), "id", "copies") == [(1, 3)]


def test_not_null_reports_row_once_per_null_column(spark):
    df = make_df(spark, id=[1, 2, 3], a=[None, 1, 1], b=[None, None, 1])
    actual = values(checks.check_not_null(df, "a", "b"), "id", "column_name")
    assert actual == [(1, "a"), (1, "b"), (2, "b")]


def test_accepted_values_ignores_nulls(spark):
    df = make_df(spark, code=[0, 9, 9, None])
    assert values(
        checks.check_accepted_values(df, "code", [0, 1]), "code", "records"
    ) == [(9, 2)]


def test_relationships_ignore_null_keys_and_duplicate_parent_keys(spark):
    child_df = make_df(spark, id=[1, 2, 3, 4], a=[1, 8, None, 8], b=[1, 9, 9, 1])
    parent_df = make_df(spark, key=[1, 1, None])
    orphans_df = checks.check_relationships(child_df, {"a": parent_df, "b": parent_df})
    actual = sorted(values(orphans_df, "id", "column_name", "missing_value"))
    assert actual == [(2, "a", "8"), (2, "b", "9"), (3, "b", "9"), (4, "a", "8")]
    joined_df, is_orphaned = checks.flag_orphaned_keys(child_df, {"a": parent_df})
    assert (joined_df.count(), values(joined_df.filter(is_orphaned["a"]), "a")) == (
        4,
        [8, 8],
    )


@pytest.fixture
def built(spark, warehouse):
    raw_tables = {
        "yellow_trips": [make_trip(), make_trip(fare_amount=-1.0)],
        "taxi_zones": [make_zone(1), make_zone(2)],
        "weather_hourly": [make_weather_reading("2024-01-15 10:00")] * 2,
    }
    for name, rows in raw_tables.items():
        warehouse.table(name).replace(make_raw_df(spark, name, rows))
    build(warehouse)
    return warehouse


def test_all_checks_pass_on_clean_models(built):
    assert values(run_checks(built), "failures", "passed") == [(0, True)] * 27
    require_checks(built)


def test_since_excludes_earlier_months_from_checks(spark, built):
    rows = [make_trip("2023-12-01 10:00", payment_type=9), make_trip()]
    built.table("yellow_trips").replace(make_raw_df(spark, "yellow_trips", rows))
    with pytest.raises(ChecksFailed, match="accepted_values"):
        require_checks(built, since="2023-12")
    require_checks(built, since="2024-01")


INVALID_TRIP = {
    "dropoff_datetime": "pickup_datetime",
    "pickup_date": "date '2001-01-01'",
    "pickup_zone_id": "999",
    "dropoff_zone_id": "999",
    "payment_type_id": "9",
    "total_amount": "0",
    "tip_pct": "2.0001",
}


class CorruptedModels:
    """Models wrapper that injects duplicates, an all-null row and invalid trips."""

    def __init__(self, models):
        self._models = models
        self.rules = models.rules

    def __getitem__(self, name):
        df = self._models[name]
        overrides = INVALID_TRIP if "trip_id" in df.columns else {}
        invalid_df = df.selectExpr(
            *(f"{overrides.get(c, c)} as {c}" for c in df.columns)
        )
        null_row_df = df.limit(1).select(
            [F.lit(None).cast(dtype).alias(c) for c, dtype in df.dtypes]
        )
        return union_all([df, invalid_df, invalid_df, null_row_df])


def test_all_checks_fail_independently_on_corrupted_models(built):
    failures = {
        row[:3]: row.failures for row in run_checks(CorruptedModels(built)).collect()
    }
    assert len(failures) == 27 and all(failures.values())
    assert failures["dim_date", "unique", "date_id"] == 3287
    assert failures["stg_yellow_trips", "accepted_values", "payment_type_id"] == 1
    assert failures["fact_trips", "relationships", "pickup_zone_id"] == 2
    with pytest.raises(
        ChecksFailed, match=r"tip_outliers on fact_trips.tip_pct \(2 found\)"
    ):
        require_checks(CorruptedModels(built))
