"""Dry runs of the jobs, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the raw tables and landing files as Parquet tables. Each function runs one job
against a new scratch warehouse and returns the result, so a delivery or a model change can be
tested without affecting the production warehouse.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.relational import union_all
from farehouse.operators.staging import DEFAULT_RULES, ValidityRules
from farehouse.plans import verify
from farehouse.plans.build import (
    build,
    count_model_rows,
    find_reloaded_months,
    update_fact,
)
from farehouse.plans.history import update_history
from farehouse.plans.ingest import DATASETS, ingest, load_in_order
from farehouse.plans.refresh import catch_up_trips, drop_month, refresh_month
from farehouse.plans.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    materialize_model,
)
from farehouse.reports import dashboard, quality
from farehouse.runtime import create_scratch_folder
from farehouse.sources.landing import LandingTables


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest zone lookup files and return the raw table. Each valid file overwrites the table."""
    return _load_raw_table(spark, data_dir, "zones")


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather files and return the raw table. Each valid file overwrites its month."""
    return _load_raw_table(spark, data_dir, "weather").drop("loaded_at")


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files and return the raw table. Each valid file overwrites its month."""
    return _load_raw_table(spark, data_dir, "trips").drop("loaded_at")


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all zone, weather and trip files and return the ingestion log."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.import_raw(data_dir)
    ingest(warehouse, LandingTables(spark, data_dir))
    return warehouse["ingestion_log"].select("dataset", "source_month", "rows_loaded")


def retire_month(
    spark: SparkSession, data_dir: str, month: str = "2024-01"
) -> DataFrame:
    """Drop the ``month`` partition and return the size and time range of each remaining month."""
    warehouse = _setup_raw_trips_warehouse(spark, data_dir)
    drop_month(warehouse, month)
    return quality.month_inventory(warehouse["yellow_trips"])


def cluster_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips partitioned by pickup date and sorted by zone for data skipping on both."""
    return materialize_model(spark, data_dir, "trips_by_day")


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized zone dimension."""
    return materialize_model(spark, data_dir, "dim_zone")


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized weather dimension."""
    return materialize_model(spark, data_dir, "dim_weather")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized trip fact table from a full build."""
    return materialize_model(spark, data_dir, "fact_trips")


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized demand mart: trips by pickup time and zone."""
    return materialize_model(spark, data_dir, "mart_hourly_zone_demand")


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized weather mart: demand, tips and fares by weather category."""
    return materialize_model(spark, data_dir, "mart_weather_impact")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized revenue mart: month-over-month revenue."""
    return materialize_model(spark, data_dir, "mart_monthly_revenue")


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized data quality mart: rejected rows per source month."""
    return materialize_model(spark, data_dir, "mart_data_quality")


def daily_zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized aggregate of trips, revenue and tips per day and pickup zone."""
    return materialize_model(spark, data_dir, "daily_zone_kpis")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's row count after a full build. Leaves all tables queryable in SQL."""
    return count_model_rows(_setup_built_warehouse(spark, data_dir))


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every data quality check after a full build."""
    return verify.run_checks(_setup_built_warehouse(spark, data_dir))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard metrics, read from the fact table and marts after a full build."""
    return dashboard.export_panels(_setup_built_warehouse(spark, data_dir))


def fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an incremental update for each trip file."""
    return _setup_incremental_warehouse(spark, data_dir)["fact_trips"]


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months where the incremental fact table has drifted from the raw table."""
    warehouse = _setup_incremental_warehouse(spark, data_dir)
    actual_df = warehouse["fact_trips"]
    expected_df = warehouse.derive("fact_trips")
    return quality.fact_drift(
        actual_df, expected_df, suspects=find_reloaded_months(warehouse)
    )


def backfill_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart after a backfill, including late files, and a full fact refresh."""
    warehouse = _setup_backfilled_warehouse(spark, data_dir)
    warehouse.refresh("mart_monthly_revenue")
    return warehouse["mart_monthly_revenue"]


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    schedule_date: date = date(2024, 7, 1),
    month: str | None = None,
) -> DataFrame:
    """Return row counts, rejections and revenue per month after a build and a monthly refresh."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.import_raw(data_dir)
    build(warehouse)
    refresh_month(warehouse, LandingTables(spark, data_dir), schedule_date, month)
    return quality.month_overview(
        warehouse["mart_data_quality"], warehouse["mart_monthly_revenue"]
    )


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live and on-disk row counts after a backfill and a vacuum with zero retention."""
    warehouse = _setup_backfilled_warehouse(spark, data_dir)
    warehouse.reclaim(grace=timedelta(0))
    return union_all(
        quality.storage_usage(
            warehouse[name], warehouse.table(name).scan_storage()
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("yellow_trips", "fact_trips")
    )


def adopt_validity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a reopened warehouse's validation results before and after enabling the tip rule."""
    root = create_scratch_folder(spark)

    def build_and_summarize(rules: ValidityRules, stage: str) -> DataFrame:
        build(Warehouse(spark, root, data_dir, rules), full_refresh=True)
        reopened = Warehouse(spark, root, data_dir)
        summary_df = quality.rule_outcomes(
            reopened["stg_yellow_trips"],
            reopened["mart_data_quality"],
            reopened["fact_trips"],
        )
        return summary_df.select(F.lit(stage).alias("stage"), "*")

    before_df = build_and_summarize(ValidityRules(max_tip_ratio=None), "before")
    return before_df.unionByName(build_and_summarize(DEFAULT_RULES, "after"))


def snapshot_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 trip history, taking a snapshot after each trip file."""
    warehouse = _setup_raw_trips_warehouse(spark, data_dir)
    update_history(warehouse)
    for _ in load_in_order(
        warehouse, LandingTables(spark, data_dir).deliveries("trips")
    ):
        update_history(warehouse)
    return warehouse["trip_history"].select(
        "trip_id",
        "valid_from",
        "valid_to",
        "ended_by",
        "source_month",
        "pickup_datetime",
        "pickup_zone_id",
        "payment_type_id",
        "passenger_count",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )


def _setup_built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, raw_dir=data_dir)
    build(warehouse, full_refresh=True)
    return warehouse


def _setup_raw_trips_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    warehouse.import_raw(data_dir, ("yellow_trips",))
    return warehouse


def _setup_backfilled_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _setup_raw_trips_warehouse(spark, data_dir)
    update_fact(warehouse)
    ingest(warehouse, LandingTables(spark, data_dir), dataset="trips")
    update_fact(warehouse, full_refresh=True)
    return warehouse


def _setup_incremental_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _setup_raw_trips_warehouse(spark, data_dir)
    update_fact(warehouse)
    catch_up_trips(warehouse, LandingTables(spark, data_dir))
    return warehouse


def _load_raw_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    table_name = DATASETS[dataset].table
    warehouse = create_scratch_warehouse(spark)
    warehouse.import_raw(data_dir, (table_name,))
    ingest(warehouse, LandingTables(spark, data_dir), dataset=dataset)
    return warehouse[table_name]
