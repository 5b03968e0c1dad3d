from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from farehouse import Calendar, Models, ValidityRules, Warehouse, build, refresh_month
from farehouse.errors import InvalidMonth, RulesChanged, TableMissing
from farehouse.operators.facts import fact_trips
from farehouse.plans.build import count_model_rows, update_data_quality, update_fact
from farehouse.plans.ingest import ingest_latest
from farehouse.plans.models import FACT_MARTS, MARTS_LAYER
from farehouse.reports import dashboard, queries
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.tables import Table
from tests.builders import (
    ZONE_HEADER,
    LandingFolderBuilder,
    make_trip,
    values,
    make_weather_json,
)
from tests.compare import assert_frames_equal

JANUARY = make_trip("2024-01-10 10:00")
FEBRUARY = make_trip("2024-02-10 10:00")
MARCH = make_trip("2024-03-10 10:00")
LATE_MARCH = make_trip("2024-03-20 10:00")


@pytest.fixture
def inbox(spark, tmp_path) -> LandingFolderBuilder:
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    landing.drop_text("zones", f"{ZONE_HEADER}\n1,North,Quay,Core\n2,South,Pier,Core")
    return landing


@pytest.fixture
def deliver(inbox):
    def ingest_trips(warehouse: Warehouse, month: str, rows: list[dict]) -> None:
        inbox.drop_trips(month, rows)
        ingest_latest(warehouse, inbox, month, "trips")

    return ingest_trips


def passengers_by_day(warehouse: Warehouse) -> dict[str, int]:
    rows = values(warehouse["fact_trips"], "pickup_date", "passenger_count")
    assert len(rows) == len(dict(rows))
    return {f"{day:%m-%d}": passengers for day, passengers in rows}


@pytest.mark.parametrize("by_day", [False, True])
def test_update_fact_upserts_from_latest_month_unless_full_refresh(
    spark, tmp_path, deliver, by_day
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", fact_by_day=by_day)

    def ingest_and_update(month: str, rows: list[dict]) -> dict[str, int]:
        deliver(warehouse, month, rows)
        update_fact(warehouse)
        return passengers_by_day(warehouse)

    assert ingest_and_update("2024-02", []) == {}
    assert ingest_and_update("2024-02", [FEBRUARY]) == {"02-10": 1}
    assert ingest_and_update("2024-02", [FEBRUARY]) == {"02-10": 1}
    assert ingest_and_update("2024-03", [MARCH, LATE_MARCH]) == {
        "02-10": 1,
        "03-10": 1,
        "03-20": 1,
    }
    upserted = {"02-10": 1, "03-10": 4, "03-20": 1}
    assert ingest_and_update("2024-03", [{**MARCH, "passenger_count": 4}]) == upserted
    assert ingest_and_update("2024-01", [JANUARY]) == upserted

    update_fact(warehouse, full_refresh=True)
    rebuilt = {"01-10": 1, "02-10": 1, "03-10": 4}
    assert passengers_by_day(warehouse) == rebuilt
    assert ingest_and_update("2024-03", []) == rebuilt
    update_fact(warehouse, full_refresh=True)
    assert passengers_by_day(warehouse) == {"01-10": 1, "02-10": 1}


def test_update_fact_skips_write_when_only_earlier_months_changed(warehouse, deliver):
    deliver(warehouse, "2024-02", [FEBRUARY])
    update_fact(warehouse)
    deliver(warehouse, "2024-01", [JANUARY])
    update_fact(warehouse)
    assert warehouse.table("fact_trips").current().number == 1


def test_incremental_build_skips_processed_raw_partitions(warehouse, deliver):
    deliver(warehouse, "2024-01", [JANUARY])
    deliver(warehouse, "2024-02", [FEBRUARY])
    build(warehouse)
    for uri in warehouse.table("yellow_trips").read(["2024-01"]).inputFiles():
        Path(urlparse(uri).path).write_text("made unreadable for the test")
    deliver(warehouse, "2024-03", [MARCH, MARCH])
    build(warehouse)
    assert passengers_by_day(warehouse) == {"01-10": 1, "02-10": 1, "03-10": 1}
    assert values(
        warehouse["mart_data_quality"].orderBy("source_month"), "raw_rows"
    ) == [1, 1, 2]


def test_data_quality_mart_matches_full_recompute(spark, warehouse, deliver):
    def update_and_verify(target: Warehouse) -> None:
        update_data_quality(target)
        assert_frames_equal(
            target["mart_data_quality"], target.derive("mart_data_quality")
        )

    batches = [
        ("2024-02", [FEBRUARY]),
        ("2024-01", [JANUARY]),
        ("2024-01", [JANUARY, MARCH]),
    ]
    for month, rows in [*batches, ("2024-03", []), ("2024-02", [])]:
        deliver(warehouse, month, rows)
        update_and_verify(warehouse)
    strict_warehouse = Warehouse(
        spark, warehouse.root, rules=ValidityRules(max_miles=1.0)
    )
    with strict_warehouse.adopting_settings():
        update_and_verify(strict_warehouse)


class RecomputedModels(Models):
    """Models recomputed from a warehouse's raw tables, bypassing its materialized models."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, None, warehouse.rules, warehouse.calendar)
        self._warehouse = warehouse

    def __getitem__(self, name):
        return self._warehouse[name] if name in RAW_SCHEMAS else self.derive(name)


def assert_matches_recomputed(warehouse: Warehouse, *extra_models: str) -> None:
    for model in (*FACT_MARTS, "mart_data_quality", *extra_models):
        assert_frames_equal(warehouse[model], RecomputedModels(warehouse)[model])


@pytest.mark.parametrize("by_day", [False, True])
def test_incremental_build_skips_unchanged_fact_months(
    spark, tmp_path, inbox, deliver, by_day
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", fact_by_day=by_day)
    inbox.drop_text(
        "weather/2024-01", make_weather_json(["2024-01-10T10:00", "2024-03-20T10:00"])
    )
    inbox.drop_trips("2024-01", [JANUARY, {**JANUARY, "fare_amount": 10.01}])
    ingest_latest(warehouse, inbox, "2024-01")
    deliver(warehouse, "2024-02", [FEBRUARY])
    build(warehouse)
    for uri in warehouse["fact_trips"].inputFiles():
        Path(urlparse(uri).path).write_text("made unreadable for the test")
    for march_rows in (
        [MARCH],
        [{**MARCH, "tip_amount": 1.0}, {**LATE_MARCH, "fare_amount": 31.0}],
    ):
        deliver(warehouse, "2024-03", march_rows)
        build(warehouse)
    assert_matches_recomputed(warehouse)


STRICT_SETTINGS = {
    "rules": ValidityRules(max_miles=5.0),
    "calendar": Calendar(end=date(2024, 1, 31)),
}


@pytest.fixture
def with_long_trips(warehouse, inbox, deliver) -> Warehouse:
    inbox.drop_trips("2024-01", [JANUARY, {**JANUARY, "trip_distance": 9.0}])
    ingest_latest(warehouse, inbox, "2024-01")
    deliver(warehouse, "2024-02", [FEBRUARY, {**FEBRUARY, "trip_distance": 9.0}])
    return warehouse


def test_warehouse_persists_and_enforces_build_rules(spark, with_long_trips):
    root = with_long_trips.root
    build(Warehouse(spark, root, **STRICT_SETTINGS))
    assert values(queries.rejection_reasons(spark, root), "reasons") == ["distance"] * 2
    assert queries.rule_costs(spark, root).first() == ("distance", 2, 2, 24)
    assert values(queries.day_type_growth(spark, root), "source_month") == ["2024-01"]

    files_before = set(Path(root).rglob("*"))
    for update in (
        build,
        update_fact,
        lambda stale_warehouse: stale_warehouse.refresh("rejected_trips"),
    ):
        with pytest.raises(RulesChanged, match="max_miles=5"):
            update(with_long_trips)
    assert set(Path(root).rglob("*")) == files_before


def test_readers_see_new_rules_only_after_full_refresh_completes(
    spark, with_long_trips, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    root = with_long_trips.root
    build(with_long_trips)
    with_long_trips.refresh("rejected_trips")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("farehouse.operators.marts.monthly_revenue", raise_interrupted)
        build(Warehouse(spark, root, **STRICT_SETTINGS), full_refresh=True)
    reader = Warehouse(spark, root)
    assert (
        reader.rules == ValidityRules() and with_long_trips.reclaim(timedelta(0)) == []
    )
    assert_matches_recomputed(reader, "fact_trips")
    with pytest.raises(RulesChanged, match="stopped"):
        build(reader)

    build(Warehouse(spark, root, **STRICT_SETTINGS), full_refresh=True)
    assert Warehouse(spark, root).rules == STRICT_SETTINGS["rules"]
    assert_matches_recomputed(
        Warehouse(spark, root), "fact_trips", "dim_date", "rejected_trips"
    )


def test_concurrent_ingest_is_picked_up_by_next_update(warehouse, deliver, monkeypatch):
    def ingest_then_build_batch(staged_df):
        deliver(warehouse, "2024-03", [MARCH])
        return fact_trips(staged_df)

    deliver(warehouse, "2024-02", [FEBRUARY])
    with monkeypatch.context() as patch:
        patch.setattr("farehouse.operators.facts.fact_trips", ingest_then_build_batch)
        update_fact(warehouse)
    update_fact(warehouse)
    assert passengers_by_day(warehouse) == {"02-10": 1, "03-10": 1}


def test_update_fact_evolves_schema_to_match_model(warehouse, deliver):
    deliver(warehouse, "2024-01", [JANUARY])
    deliver(warehouse, "2024-02", [FEBRUARY])
    model_df = warehouse.derive("fact_trips")
    legacy_columns = {
        "note": F.lit("old"),
        "passenger_count": F.col("passenger_count").cast("double"),
    }
    warehouse.table("fact_trips").replace(
        model_df.drop("avg_speed_mph").withColumns(legacy_columns)
    )
    update_fact(warehouse)
    fact_df = warehouse["fact_trips"].orderBy("pickup_date")
    assert fact_df.dtypes == model_df.dtypes
    assert values(fact_df, "passenger_count", "avg_speed_mph") == [(1, None), (1, 12.0)]


def test_daily_fact_partitioning_persists_after_reopening(spark, warehouse, deliver):
    deliver(warehouse, "2024-01", [JANUARY])
    deliver(warehouse, "2024-02", [FEBRUARY])
    update_fact(warehouse)
    update_fact(Warehouse(spark, warehouse.root, fact_by_day=True))
    reopened = Warehouse(spark, warehouse.root)
    deliver(reopened, "2024-03", [MARCH])
    update_fact(reopened)
    assert reopened.table("fact_trips").partitions() == {
        "2024-01-10",
        "2024-02-10",
        "2024-03-10",
    }


def test_build_succeeds_on_empty_warehouse(warehouse):
    with pytest.raises(TableMissing, match="run the build"):
        dashboard.export_panels(warehouse)
    build(warehouse)
    row_counts = dict(values(count_model_rows(warehouse), "model", "row_count"))
    assert len(row_counts) == 12
    nonzero_counts = {model: count for model, count in row_counts.items() if count}
    assert nonzero_counts == {"dim_date": 3287, "dim_payment": 7}


def test_views_update_on_ingest_and_marts_update_on_build(spark, warehouse, deliver):
    def count_view_rows() -> list[int]:
        views = (
            "yellow_trips",
            "stg_yellow_trips",
            "ingestion_log",
            "mart_monthly_revenue",
        )
        return [spark.sql(f"select count(*) from {view}").first()[0] for view in views]

    build(warehouse)
    warehouse.register_views()
    deliver(warehouse, "2024-01", [JANUARY, JANUARY])
    assert count_view_rows() == [2, 2, 1, 0]
    build(warehouse)
    assert count_view_rows() == [2, 2, 1, 1]


def test_sql_reads_data_ingested_by_another_job(spark, warehouse, deliver):
    assert warehouse.sql("select * from stg_yellow_trips").count() == 0
    deliver(Warehouse(spark, warehouse.root), "2024-01", [JANUARY])
    assert warehouse.sql("select * from stg_yellow_trips").count() == 1


def test_daily_aggregate_changes_only_when_refreshed(warehouse, deliver):
    deliver(warehouse, "2024-01", [JANUARY])
    update_fact(warehouse)
    warehouse.refresh("daily_zone_kpis")
    deliver(warehouse, "2024-02", [FEBRUARY])
    build(warehouse)
    stale_df = warehouse["daily_zone_kpis"]
    warehouse.refresh("daily_zone_kpis")
    assert (stale_df.count(), warehouse["daily_zone_kpis"].count()) == (1, 2)


def test_refresh_month_defaults_to_two_months_before_run_date(warehouse, inbox):
    inbox.drop_trips("2024-01", [JANUARY])
    inbox.drop_trips("2024-02", [{**FEBRUARY, "do_location_id": 999}])
    report = refresh_month(warehouse, inbox, date(2024, 3, 1))
    assert (report.month, report.failed_checks) == ("2024-01", [])
    assert values(warehouse["mart_monthly_revenue"], "source_month") == ["2024-01"]

    report = refresh_month(warehouse, inbox, date(2024, 3, 1), month="2024-02")
    assert [check.column_name for check in report.failed_checks] == ["dropoff_zone_id"]
    assert warehouse["mart_monthly_revenue"].count() == 2


@pytest.mark.parametrize("month", ["", "2024-1"])
def test_refresh_month_rejects_malformed_month(warehouse, inbox, tmp_path, month):
    with pytest.raises(InvalidMonth):
        refresh_month(warehouse, inbox, date(2024, 3, 1), month)
    assert not (tmp_path / "warehouse").exists()


def test_refresh_month_recovers_from_repeated_interruptions(
    spark, warehouse, inbox, tmp_path, monkeypatch
):
    inbox.drop_trips("2024-01", [JANUARY, make_trip("2024-01-11 11:00")])
    inbox.drop_text("weather/2024-01", make_weather_json(["2024-01-10T10:00"]))
    baseline = Warehouse(spark, tmp_path / "undisturbed")
    refresh_month(baseline, inbox, date(2024, 3, 1))

    original_publish = Table.publish
    for failing_table in (
        "yellow_trips",
        "fact_trips",
        "dim_weather",
        "mart_monthly_revenue",
    ):

        def publish_or_fail(table, *args, failing_table=failing_table, **kwargs):
            if table.path.endswith(failing_table):
                raise InterruptedError(failing_table)
            original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "publish", publish_or_fail)
            refresh_month(Warehouse(spark, warehouse.root), inbox, date(2024, 3, 1))

    refresh_month(warehouse, inbox, date(2024, 3, 1))
    for model in ("stg_yellow_trips", *MARTS_LAYER):
        assert_frames_equal(warehouse[model], baseline[model])
