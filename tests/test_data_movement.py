"""Tests for the shuffle, sort and write behavior of jobs, using synthetic trips."""

import re
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farehouse import ValidityRules, Warehouse, build
from farehouse.operators import facts
from farehouse.operators.staging import stage_trips
from farehouse.plans.build import find_reloaded_months, update_fact
from farehouse.plans.history import update_history
from farehouse.plans.ingest import ingest_latest, load_file
from farehouse.plans.upkeep import compact
from farehouse.reports import cleaning, quality
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.folders import OutputFolder
from farehouse.sources.landing import Delivery
from farehouse.streaming.runner import StreamRun, read_stream
from farehouse.streaming.trips import follow_fact
from tests.builders import (
    LandingFolderBuilder,
    make_fact_df,
    make_raw_table,
    make_raw_trips_df,
    make_trip,
    values,
)
from tests.compare import assert_frames_equal

JANUARY, FEBRUARY = (
    [make_trip(datetime(2024, month, 1) + timedelta(hours=11 * n)) for n in range(40)]
    for month in (1, 2)
)


@pytest.fixture
def writes(monkeypatch):
    """Return a function that lists the physical plans of all writes so far to a given table."""
    original_write, plans = OutputFolder.write, []

    def spy_write(folder, df, partition_by):
        plans.append((folder.path, get_physical_plan(df)))
        return original_write(folder, df, partition_by)

    monkeypatch.setattr(OutputFolder, "write", spy_write)
    return lambda table: [plan for path, plan in plans if f"/{table}/data/" in path]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_parquet_metadata(df) -> list[pq.FileMetaData]:
    return [pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles()]


def with_read_counter(df, accumulator):
    """Return ``df`` with a pass-through filter that increments ``accumulator`` per row read."""

    def count_row() -> bool:
        accumulator.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()())


def assert_one_narrow_shuffle(plan: str) -> None:
    assert plan.count("Exchange ") == 1
    assert "md5" not in plan.partition("Exchange ")[2]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_stream_shuffles_each_micro_batch_once(
    spark, tmp_path, writes, monkeypatch, broadcast_rows
):
    for module in ("relational", "incremental"):
        monkeypatch.setattr(
            f"farehouse.operators.{module}.BROADCAST_ROWS", broadcast_rows
        )
    warehouse = Warehouse(spark, tmp_path / "warehouse", fact_by_day=True)
    (input_dir := tmp_path / "arrivals").mkdir()
    duplicates = [{**JANUARY[0], "tip_amount": 1.0}, {**JANUARY[9], "tip_amount": 3.0}]
    for batch_id, rows in enumerate((JANUARY[:10], JANUARY[10:14] + duplicates)):
        pq.write_table(
            make_raw_table("yellow_trips", rows), input_dir / f"{batch_id}.parquet"
        )
        stream_df = read_stream(spark, str(input_dir), RAW_SCHEMAS["yellow_trips"])
        follow_fact(
            stream_df, warehouse, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        assert_one_narrow_shuffle(writes("fact_trips")[batch_id])
    assert_frames_equal(
        warehouse["fact_trips"], make_fact_df(spark, JANUARY[:14] + duplicates)
    )


def test_skewed_trip_is_deduplicated_before_range_partitioning(spark):
    duplicates_df = make_raw_trips_df(spark, JANUARY[:1]).crossJoin(spark.range(30_000))
    duplicates_df = duplicates_df.withColumn("tip_amount", F.col("id") % 7 + 0.5).drop(
        "id"
    )
    staged_df = stage_trips(
        make_raw_trips_df(spark, JANUARY).unionByName(duplicates_df)
    )
    assert_frames_equal(
        facts.build_range_partitioned_fact(staged_df), facts.fact_trips(staged_df)
    )
    assert (
        sorted(values(facts._dedupe_skewed_rows(staged_df), "tip_amount"))
        == [0.5] + [2.0] * 39
    )


def test_drift_compares_rows_only_in_mismatched_months(spark, monkeypatch):
    original_drift = quality._paired_drift
    compared_dfs = []
    monkeypatch.setattr(
        quality,
        "_paired_drift",
        lambda *dfs: compared_dfs.extend(dfs) or original_drift(*dfs),
    )
    stored_df = make_fact_df(
        spark, [make_trip("2023-12-05 10:00"), *JANUARY, *FEBRUARY[:4]]
    )
    updated_row = {**FEBRUARY[1], "passenger_count": None}
    rebuilt_df = make_fact_df(
        spark, [*JANUARY, updated_row, *FEBRUARY[2:5], make_trip("2024-03-05 10:00")]
    )
    old_schema_df = stored_df.withColumn(
        "passenger_count", F.col("passenger_count").cast("double")
    )
    assert sorted(
        map(tuple, quality.fact_drift(old_schema_df, rebuilt_df).collect())
    ) == [
        ("2023-12", 0, 0, 1, 0, True),
        ("2024-01", 40, 0, 0, 0, False),
        ("2024-02", 2, 1, 1, 1, True),
        ("2024-03", 0, 0, 0, 1, True),
    ]
    assert [set(values(df, "source_month")) for df in compared_dfs] == [{"2024-02"}] * 2


def test_drift_scans_suspect_month_once(spark):
    updated_rows = [{**row, "tip_amount": 3.0} for row in FEBRUARY[5:]]
    read_counter = spark.sparkContext.accumulator(0)

    def count_read(key):
        read_counter.add(1)
        return key

    stored_df = make_fact_df(spark, JANUARY + FEBRUARY).withColumn(
        "trip_id", F.udf(count_read)("trip_id")
    )
    drift_df = quality.fact_drift(
        stored_df, make_fact_df(spark, JANUARY + updated_rows), suspects={"2024-02"}
    )
    assert sorted(map(tuple, drift_df.collect())) == [
        ("2024-01", 40, 0, 0, 0, False),
        ("2024-02", 0, 35, 5, 0, True),
    ]
    assert read_counter.value == 80


def test_drift_result_is_independent_of_suspect_months(spark):
    null_month_df = make_fact_df(spark, [make_trip()]).withColumn(
        "source_month", F.lit(None).cast("string")
    )
    null_vendor_trip = make_trip(vendor_id=None)
    stored_df = make_fact_df(
        spark, [make_trip("2023-12-05 10:00"), null_vendor_trip, *JANUARY, *FEBRUARY]
    ).union(null_month_df)
    rebuilt_df = make_fact_df(
        spark,
        [null_vendor_trip, *JANUARY * 2, *FEBRUARY[3:], make_trip("2024-03-05 10:00")],
    )
    expected_df = quality.fact_drift(stored_df, rebuilt_df)
    assert expected_df.count() == 5
    for suspect_months in (["2024-01"], ["2023-12", "2024-02", "2024-03", "2030-01"]):
        assert_frames_equal(
            quality.fact_drift(stored_df, rebuilt_df, suspect_months), expected_df
        )
    assert (
        quality.fact_drift(
            stored_df.limit(0), rebuilt_df.limit(0), ["2024-01"]
        ).collect()
        == []
    )


def test_finds_only_months_reloaded_since_last_full_refresh(spark, warehouse, tmp_path):
    raw_table = warehouse.table("yellow_trips")
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    raw_table.replace(
        make_raw_trips_df(
            spark, [make_trip("2023-12-05 10:00"), *JANUARY, *FEBRUARY]
        ).repartition(4)
    )
    update_fact(warehouse)
    assert "2024-01" in compact(raw_table)
    deliveries = {
        "2023-12": [],
        "2024-02": FEBRUARY,
        "2024-03": [make_trip("2024-03-05 10:00")],
    }
    for month, rows in deliveries.items():
        landing.drop_trips(month, rows)
        ingest_latest(warehouse, landing, month, "trips")
    update_fact(warehouse)
    assert find_reloaded_months(warehouse) == {"2024-02"}
    update_fact(warehouse, full_refresh=True)
    assert find_reloaded_months(warehouse) == set()


def test_drift_detects_value_and_null_swapped_between_columns(spark):
    fact_df = make_fact_df(spark, JANUARY[:1])
    null_double = F.lit(None).cast("double")
    stored_df = fact_df.withColumns(
        {"tip_amount": F.lit(2.0), "tolls_amount": null_double}
    )
    rebuilt_df = fact_df.withColumns(
        {"tip_amount": null_double, "tolls_amount": F.lit(2.0)}
    )
    assert values(
        quality.fact_drift(stored_df, rebuilt_df), "equal_trips", "changed_trips"
    ) == [(0, 1)]


def test_compaction_writes_raw_rows_without_sort_or_shuffle(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("yellow_trips")
    raw_df = make_raw_trips_df(spark, JANUARY)
    table.replace(raw_df.repartition(4))
    original_parquet = DataFrameWriter.parquet
    calls = []

    def spy_parquet(writer, path, **options):
        # Record partitionBy too, since it makes Spark sort all rows within each task.
        calls.append(
            (
                options.get("partitionBy"),
                re.findall("Sort|Exchange", get_physical_plan(writer._df)),
            )
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert compact(table) == ["2024-01"] and calls == [(None, [])]
    assert_frames_equal(table.read(), raw_df)
    table.drop_partitions(["2024-01"])
    table.reclaim(timedelta(0))
    assert list(Path(table.path, "data").iterdir()) == []


def test_full_refresh_shuffles_trips_once(spark, warehouse, writes):
    warehouse.table("yellow_trips").replace(
        make_raw_trips_df(spark, JANUARY * 2 + FEBRUARY)
    )
    update_fact(warehouse, full_refresh=True)
    warehouse.refresh("fact_trips")
    update_plan, refresh_plan = writes("fact_trips")
    assert_one_narrow_shuffle(update_plan)
    assert_one_narrow_shuffle(refresh_plan)
    assert update_plan.count("Sort [") == 1
    assert_frames_equal(
        warehouse["fact_trips"], make_fact_df(spark, JANUARY + FEBRUARY)
    )


@pytest.mark.parametrize(
    "rows", [JANUARY * 2 + [{}], []], ids=["copies and nulls", "empty"]
)
def test_load_counts_rows_without_extra_job(spark, warehouse, tmp_path, rows):
    make_raw_trips_df(spark, rows).repartition(3).write.parquet(str(tmp_path / "sent"))
    source_df = spark.read.parquet(str(tmp_path / "sent"))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        result = load_file(
            warehouse, Delivery("trips", "sent", "2024-01", lambda: source_df)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 1
    assert result.rows == warehouse["yellow_trips"].count() == len(rows)
    assert values(warehouse["ingestion_log"], "rows_loaded") == [len(rows)]


def test_reclaim_leaves_only_live_files_with_compressed_keys(spark, warehouse):
    table = warehouse.table("fact_trips")
    fact_df = make_fact_df(
        spark, [make_trip(vendor_id=vendor_id) for vendor_id in range(2000)]
    )
    for _ in range(2):
        table.replace(fact_df)
    warehouse.reclaim(timedelta(0))
    key_chunks = [
        metadata.row_group(0).column(0)
        for metadata in read_parquet_metadata(table.scan_storage())
    ]
    assert sum(chunk.num_values for chunk in key_chunks) == 2000
    assert sum(chunk.total_compressed_size for chunk in key_chunks) < 2000 * 24


def test_schema_evolution_does_not_shuffle_months_outside_batch(
    spark, warehouse, writes
):
    warehouse.table("yellow_trips").replace(make_raw_trips_df(spark, FEBRUARY))
    warehouse.table("fact_trips").replace(
        make_fact_df(spark, JANUARY).drop("avg_speed_mph")
    )
    update_fact(warehouse)
    assert "Exchange" not in writes("fact_trips")[-1]
    expected_speed = F.when(F.col("source_month") == "2024-02", F.col("avg_speed_mph"))
    expected_df = make_fact_df(spark, JANUARY + FEBRUARY).withColumn(
        "avg_speed_mph", expected_speed
    )
    assert_frames_equal(warehouse["fact_trips"], expected_df)


def test_incremental_update_shuffles_batch_once(spark, warehouse, writes):
    updated_rows = [{**row, "tip_amount": 3.0} for row in JANUARY[5:]]
    for rows in (JANUARY, updated_rows + FEBRUARY):
        warehouse.table("yellow_trips").replace(make_raw_trips_df(spark, rows))
        update_fact(warehouse)
    assert_one_narrow_shuffle(writes("fact_trips")[1])
    assert_frames_equal(
        warehouse["fact_trips"],
        make_fact_df(spark, JANUARY[:5] + updated_rows + FEBRUARY),
    )


def test_rebuild_with_new_rule_shuffles_trips_once(spark, warehouse, writes):
    warehouse.table("yellow_trips").replace(
        make_raw_trips_df(spark, [*JANUARY, make_trip(tip_amount=15.0)])
    )
    update_fact(warehouse)
    strict_warehouse = Warehouse(
        spark, warehouse.root, rules=ValidityRules(max_tip_ratio=1.0)
    )
    build(strict_warehouse, full_refresh=True)
    assert_one_narrow_shuffle(writes("fact_trips")[1])
    assert_frames_equal(strict_warehouse["fact_trips"], make_fact_df(spark, JANUARY))


def test_rule_impact_groups_only_trips_with_invalid_rows(spark, monkeypatch):
    invalid_rows = [
        {**JANUARY[0], "tip_amount": 99.0},
        make_trip(vendor_id=None, dropoff_datetime=None),
    ]
    raw_df = make_raw_trips_df(spark, JANUARY + invalid_rows)
    original_group_by = type(raw_df).groupBy
    grouped_row_counts = []

    def spy_group_by(df, *columns):
        if "pickup_datetime" in columns:
            grouped_row_counts.append(df.count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(raw_df), "groupBy", spy_group_by)
    impact_df = cleaning.rule_impact(raw_df).filter("breaking_rows > 0")
    assert sorted(map(tuple, impact_df.collect())) == [
        ("duration", 1, 1, 12),
        ("tip", 1, 0, 0),
    ]
    assert grouped_row_counts == [3]


def test_snapshot_merges_into_history_with_one_shuffle(
    spark, warehouse, tmp_path, writes
):
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    for rows in (JANUARY[:3], [JANUARY[0], {**JANUARY[1], "tip_amount": 3.0}]):
        landing.drop_trips("2024-01", rows)
        ingest_latest(warehouse, landing, "2024-01", "trips")
        update_history(warehouse)
    assert_one_narrow_shuffle(writes("trip_history")[-1])
    history_df = warehouse["trip_history"].orderBy("pickup_datetime", "valid_from")
    assert values(history_df, "ended_by") == [None, "changed", None, "removed"]


def test_range_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(facts, "_SPAN_ROWS", 50, raising=False)
    row_count = 200 * spark.sparkContext.defaultParallelism
    rows = [
        make_trip(datetime(2024, 1, 1) + timedelta(minutes=n)) for n in range(row_count)
    ]
    fact_df = facts.build_range_partitioned_fact(
        stage_trips(make_raw_trips_df(spark, rows + rows[:20]))
    )
    assert max(values(fact_df.groupBy(F.spark_partition_id()).count(), "count")) <= 75
    assert_frames_equal(fact_df, make_fact_df(spark, rows))


def test_range_boundaries_are_computed_without_extra_scan(spark, monkeypatch):
    monkeypatch.setattr(facts, "_SPAN_ROWS", 10)
    rows = JANUARY * 2 + FEBRUARY
    read_counter = spark.sparkContext.accumulator(0)
    fact_df = facts.build_range_partitioned_fact(
        stage_trips(with_read_counter(make_raw_trips_df(spark, rows), read_counter))
    )
    assert_one_narrow_shuffle(get_physical_plan(fact_df))
    assert_frames_equal(fact_df, make_fact_df(spark, rows))
    assert read_counter.value == 2 * len(rows)
    days = [
        day for _, day in sorted(values(fact_df, F.spark_partition_id(), "pickup_date"))
    ]
    assert days == sorted(days)


def test_pairing_with_previous_fact_needs_no_sampling_pass(spark):
    new_reads, previous_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    staged_df = stage_trips(
        with_read_counter(make_raw_trips_df(spark, JANUARY[10:]), new_reads)
    )
    pairs_df = facts.pair_fact_with_previous(
        staged_df, with_read_counter(make_fact_df(spark, JANUARY[:25]), previous_reads)
    )
    assert len(pairs_df.collect()) == len(JANUARY)
    assert (new_reads.value, previous_reads.value) == (2 * 30, 25)


@pytest.mark.parametrize(
    "varied", ["tip_amount", "do_location_id"], ids=["copies", "one instant"]
)
def test_range_partitions_stay_balanced_with_skewed_timestamps(
    spark, monkeypatch, varied
):
    monkeypatch.setattr(facts, "_LEAST_SPAN_ROWS", 1, raising=False)
    uniform_rows = [
        make_trip(datetime(2024, 1, 1) + timedelta(minutes=5 * n)) for n in range(8000)
    ]
    skewed_df = make_raw_trips_df(spark, [make_trip(fare_amount=9000.0)]).crossJoin(
        spark.range(12_000)
    )
    raw_df = make_raw_trips_df(spark, uniform_rows).unionByName(
        skewed_df.withColumn(varied, F.col("id")).drop("id")
    )
    fact_df = facts.build_range_partitioned_fact(stage_trips(raw_df))
    assert_frames_equal(fact_df, facts.fact_trips(stage_trips(raw_df)))
    partition_sizes = values(fact_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) <= 1.15 * sum(partition_sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_range_partitioning_handles_null_timestamps_outlier_dates_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(facts, "_SPAN_ROWS", 5)
    null_time_rows = [
        make_trip(pickup_datetime=None),
        make_trip(pickup_datetime=None, dropoff_datetime=None),
    ]
    outlier_rows = [
        make_trip(datetime(year, 6, 1), vendor_id=None)
        for year in (1900, 1969, 2038, 9999)
    ]
    same_bucket_row = make_trip(
        JANUARY[0]["pickup_datetime"] + timedelta(days=facts._BUCKETS)
    )
    for rows in (
        [],
        null_time_rows,
        [*JANUARY, *null_time_rows, *outlier_rows, same_bucket_row] * 2,
    ):
        assert_frames_equal(
            facts.build_range_partitioned_fact(
                stage_trips(make_raw_trips_df(spark, rows))
            ),
            make_fact_df(spark, rows),
        )


def test_rule_change_rewrites_history_one_month_at_a_time(
    spark, warehouse, tmp_path, writes
):
    warehouse.table("yellow_trips").replace(
        make_raw_trips_df(spark, JANUARY + FEBRUARY)
    )
    update_history(warehouse)
    strict_warehouse = Warehouse(
        spark, warehouse.root, rules=ValidityRules(max_miles=1.0)
    )
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    landing.drop_trips("2024-03", [])
    ingest_latest(strict_warehouse, landing, "2024-03", "trips")
    with strict_warehouse.adopting_settings():
        update_history(strict_warehouse)
    assert len(writes("trip_history")) == 1 + 2
    assert (
        values(strict_warehouse["trip_history"], "valid_to", "ended_by")
        == [(1, "removed")] * 80
    )


def test_import_writes_month_partitions_without_sort_or_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    mixed_rows = [row for pair in zip(JANUARY, FEBRUARY) for row in pair]
    mixed_rows += [make_trip(datetime(year, 1, 1)) for year in range(2000, 2020)]
    pq.write_table(
        make_raw_table("yellow_trips", mixed_rows), tmp_path / "yellow_trips.parquet"
    )
    original_write = OutputFolder.write
    plans = []
    original_conf = spark.conf.getAll

    def spy_write(folder, df, partition_by):
        # The implicit sort added by a write is only visible in the plan of an INSERT.
        df.limit(0).write.saveAsTable("by_month", partitionBy=partition_by)
        explain_sql = "explain insert into by_month by name select * from {rows}"
        plans.append(df.sparkSession.sql(explain_sql, rows=df).first().plan)
        df.sparkSession.sql("drop table by_month")
        return original_write(folder, df, partition_by)

    monkeypatch.setattr(OutputFolder, "write", spy_write)
    warehouse.import_raw(str(tmp_path), ("yellow_trips",))
    assert [re.findall("WriteFiles|Sort|Exchange", plan) for plan in plans] == [
        ["WriteFiles"]
    ]
    assert spark.conf.getAll == original_conf
    assert_frames_equal(warehouse["yellow_trips"], make_raw_trips_df(spark, mixed_rows))


def test_shuffle_size_is_under_70_bytes_per_trip(spark):
    fact_df = facts.build_range_partitioned_fact(
        stage_trips(make_raw_trips_df(spark, JANUARY))
    )
    assert len(fact_df.collect()) == len(JANUARY)
    plan = spark._jvm.PythonSQLUtils.explainString(
        fact_df._jdf.queryExecution(), "formatted"
    )
    (shuffle_kib,) = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) KiB", plan)
    assert float(shuffle_kib) * 1024 / len(JANUARY) < 70


def test_shuffle_preserves_edge_case_values(spark):
    amounts = [None, -0.0, -1.5, 0.001, 0.1 + 0.2, 1e300, float("inf"), float("nan")]
    amounts += [
        (2**bits + offset) / 100 for bits in (15, 16, 17) for offset in (-2, -1, 0)
    ]
    codes = [None, -1, 0, 14, 15, 16, 4094, 4095, 4096, 2**31 - 1]
    edge_cases = {
        **dict.fromkeys(
            ("fare_amount", "total_amount", "tip_amount", "tolls_amount"), amounts
        ),
        **dict.fromkeys(("payment_type", "passenger_count"), codes),
        **dict.fromkeys(
            ("vendor_id", "pu_location_id", "do_location_id"), [*codes, 2**63 - 1]
        ),
        "trip_distance": amounts,
        "minutes": [-5, 0, 10.0001, 32766 / 60, 32767 / 60, 1e6],
    }
    overrides = [
        {name: value} for name, choices in edge_cases.items() for value in choices
    ]
    # These pickup times cover the hour skipped by the daylight saving time transition.
    pickups = (
        datetime(2024, 3, 10, 1, 30) + timedelta(minutes=n)
        for n in range(len(overrides))
    )
    rows = [
        make_trip(pickup, **override) for pickup, override in zip(pickups, overrides)
    ]
    duplicates = [
        {**row, "tip_amount": tip} for row in JANUARY[:9] for tip in (1.995, 2.005)
    ]
    rules = ValidityRules(-1e9, 1e9, -1e9, 1e9, None)
    staged_df = stage_trips(
        make_raw_trips_df(spark, rows + JANUARY + duplicates[3:]), rules
    )
    actual_df = facts.build_range_partitioned_fact(staged_df)
    expected_df = facts.fact_trips(staged_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )
    valid_df = facts._select_valid_rows(staged_df)
    shuffled_df = facts._repartition_by_span(valid_df, len(rows))
    assert sorted(map(repr, shuffled_df.collect())) == sorted(
        map(repr, valid_df.collect())
    )
