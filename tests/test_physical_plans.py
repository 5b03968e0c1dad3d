"""Physical plan tests for partition pruning, predicate pushdown and pre-shuffle operations."""

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from farehouse import Models, Warehouse, build, run_checks
from farehouse.cli import REPORTS
from farehouse.operators.dimensions import PAYMENT_TYPES
from farehouse.reports import lookups, queries
from farehouse.sources.tables import TableLayout, Table
from tests.compare import assert_frames_equal


@pytest.fixture(autouse=True)
def settings(spark):
    """Override Spark config for one test, and prevent truncation of printed plans."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    set_conf({"spark.sql.maxMetadataStringLength": "10000"})
    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    warehouse.import_raw(small_dir)
    build(warehouse)
    warehouse.refresh("trips_by_day", "daily_zone_kpis")
    return warehouse


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_property(df, name: str) -> str:
    return re.search(
        rf"{name}: (?:struct<|\[)(.*?)(?:>$|\], \w+:)",
        get_physical_plan(df),
        re.MULTILINE,
    )[1]


def test_headline_kpis_skips_hashing_and_prunes_scan(spark, small_dir):
    report_df = queries.headline_kpis(spark, small_dir)
    assert "md5" not in get_physical_plan(
        report_df
    ) and "SortAggregate" not in get_physical_plan(report_df)
    assert "tolls_amount" not in get_scan_property(report_df, "ReadSchema")
    assert "GreaterThan(fare_amount,0.0)" in get_scan_property(
        report_df, "PushedFilters"
    )


def test_fact_is_partially_deduplicated_before_single_shuffle(spark, small_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        Models(spark, small_dir)["fact_trips"]
    ).split("Exchange ")
    assert "partial_min" in pre_shuffle
    assert "md5" in post_shuffle and "md5" not in pre_shuffle


def test_month_filter_is_pushed_down_through_deduplication(spark, small_dir):
    pushed_filters = get_scan_property(
        queries.day_zone_counts(spark, small_dir), "PushedFilters"
    )
    assert "GreaterThanOrEqual(source_month,2024-01)" in pushed_filters
    assert "LessThanOrEqual(source_month,2024-01)" in pushed_filters


@pytest.mark.parametrize(
    "report",
    [
        queries.month_top_zones,
        queries.day_zone_counts,
        queries.weekly_trips,
        queries.zone_movers,
    ],
)
def test_date_range_reports_prune_month_partitions(spark, built, report):
    assert "source_month" in get_scan_property(
        report(spark, built.root), "PartitionFilters"
    )


def test_single_day_report_reads_only_its_partition(spark, built):
    files = queries.day_top_zones(spark, built.root).inputFiles()
    assert files and all("pickup_date=2024-01-15" in path for path in files)


@pytest.mark.parametrize(
    ("table", "order"),
    [
        ("fact_trips", ["pickup_date", "pickup_zone_id"]),
        ("daily_zone_kpis", ["pickup_date", "pickup_zone_id"]),
        ("trips_by_day", ["pu_location_id"]),
    ],
)
def test_clustered_files_are_sorted(built, table, order):
    for uri in built[table].inputFiles():
        arrow_table = pq.ParquetFile(urlparse(uri).path).read(order).drop_null()
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in order]
        )


@pytest.mark.parametrize("name", [name for name in REPORTS if hasattr(queries, name)])
def test_reports_avoid_keyless_joins_and_python_udfs(spark, built, name):
    plan = get_physical_plan(REPORTS[name](spark, built.root))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_checks_scan_fact_twice_and_raw_trips_once(built):
    scans = re.findall(
        r"FileScan .*?/(?:raw|marts)/(\w+)/data", get_physical_plan(run_checks(built))
    )
    assert (scans.count("fact_trips"), scans.count("yellow_trips")) == (2, 1)


def test_uniqueness_check_uses_one_shuffle(spark, built):
    assert (
        get_physical_plan(queries.check_unique(spark, built.root)).count("Exchange ")
        == 1
    )


def test_daily_kpi_lookup_does_not_scan_fact(built):
    kpis_df = lookups.day_kpis(built["daily_zone_kpis"], date(2024, 1, 15))
    assert all("daily_zone_kpis" in path for path in kpis_df.inputFiles())
    assert "EqualTo(pickup_date,2024-01-15)" in get_scan_property(
        kpis_df, "PushedFilters"
    )


def test_dimensions_are_broadcast_without_shuffling_fact(spark, built, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(queries.trips_enriched(spark, built.root))
    assert (
        plan.count("BroadcastHashJoin") == 5 and "Exchange hashpartitioning" not in plan
    )


def test_large_dimensions_fall_back_to_shuffle_join_with_same_result(
    spark, built, settings, monkeypatch
):
    broadcast_df = queries.trips_enriched(spark, built.root)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        "farehouse.operators.relational.BROADCAST_ROWS", len(PAYMENT_TYPES)
    )
    shuffled_df = queries.trips_enriched(spark, built.root)
    assert get_physical_plan(shuffled_df).count("BroadcastHashJoin") == 1
    assert_frames_equal(shuffled_df, broadcast_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(200_000, numPartitions=8)
    table = Table(spark, tmp_path / "skewed", TableLayout("day", cluster_by=("day",)))
    table.replace(df.selectExpr("int(id % 3 > 0) as day", "xxhash64(id) as id"))
    assert len(table.read(["1"]).inputFiles()) >= 4


def test_range_partitioning_splits_identical_rows_across_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    table = Table(
        spark, tmp_path / "copies", TableLayout("day", ("day", "zone"), by_range=True)
    )
    table.replace(
        spark.range(8000, numPartitions=1).selectExpr("1 as day", "2 as zone")
    )
    assert len(table.read().inputFiles()) >= 4 and table.read().count() == 8000
