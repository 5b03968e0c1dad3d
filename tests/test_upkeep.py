"""Check that small-file compaction and storage reclamation work without affecting readers."""

import os
import time
import uuid
from datetime import timedelta
from pathlib import Path

import pytest

from farehouse.errors import WriteConflict
from farehouse.plans import queries as jobs
from farehouse.plans.upkeep import compact
from farehouse.sources.tables import TableLayout, Table
from tests.builders import values
from tests.compare import assert_frames_equal

NO_GRACE = timedelta(0)
AN_HOUR = timedelta(hours=1)


def create_month_df(spark, month: str, num_partitions: int):
    df = spark.range(24_000, numPartitions=num_partitions)
    return df.selectExpr(f"'{month}' as month", "xxhash64(id div 2) as id")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(spark, tmp_path / "table", TableLayout("month"))
    month_specs = [("2024-01", 24), ("2024-02", 1), ("2024-03", 3)]
    january_df, february_df, march_df = (
        create_month_df(spark, *spec) for spec in month_specs
    )
    seeded_table.replace(january_df.union(february_df).union(march_df))
    return seeded_table


def count_files_per_partition(table: Table) -> list[int]:
    return [
        len(table.read([month]).inputFiles()) for month in sorted(table.partitions())
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(table):
    original_df = table.read()
    february_files = table.read(["2024-02"]).inputFiles()
    assert compact(table, target_bytes=80_000) == ["2024-01"]
    assert count_files_per_partition(table) == [2, 1, 3]
    assert compact(table) == ["2024-01", "2024-03"] and compact(table) == []
    assert (
        count_files_per_partition(table) == [1, 1, 1]
        and table.read(["2024-02"]).inputFiles() == february_files
    )
    assert_frames_equal(table.read(), original_df)


def test_compaction_raises_on_concurrent_write_and_can_be_retried(
    spark, table, monkeypatch
):
    original_publish = Table.publish

    def publish_then_drop_march(self, *args):
        monkeypatch.undo()
        published = original_publish(self, *args)
        Table(spark, table.path, table.layout).drop_partitions(["2024-03"])
        return published

    expected_df = table.read(["2024-01", "2024-02"])
    monkeypatch.setattr(Table, "publish", publish_then_drop_march)
    with pytest.raises(WriteConflict):
        compact(table)
    assert compact(table) == []
    assert_frames_equal(table.read(), expected_df)


def test_superseded_data_stays_readable_during_grace_period(table):
    table.drop_partitions(["2024-01"])
    snapshot_df = table.read()
    table.drop_partitions(["2024-02"])
    assert table.reclaim(AN_HOUR) == []
    expired_mtime = time.time() - 2 * AN_HOUR.total_seconds()
    for version_file in sorted(Path(table.path, "versions").glob("*.json"))[:2]:
        os.utime(version_file, (expired_mtime, expired_mtime))
    assert [Path(folder).name for folder in table.reclaim(AN_HOUR)] == ["month=2024-01"]
    assert snapshot_df.count() == table.scan_storage().count() == 48_000


def test_reclaim_preserves_current_data_staged_writes_and_untracked_files(spark, table):
    (superseded_folder,) = Path(table.path, "data").iterdir()
    fake_part_name = f"part-00000-{uuid.uuid4()}.c000.snappy.parquet"
    untracked_files = [
        superseded_folder / "month=2024-01" / fake_part_name,
        superseded_folder.parent / "notes.txt",
    ]
    for file in untracked_files:
        file.write_text("put here by someone else")
    table.replace(create_month_df(spark, "2024-04", 1))
    staged_files = table.write(create_month_df(spark, "2024-05", 1))

    assert len(table.reclaim(NO_GRACE)) == 3 and table.reclaim(NO_GRACE) == []
    assert [
        file for file in superseded_folder.rglob("*") if file.is_file()
    ] == untracked_files[:1]
    table.publish_change(staged_files)
    assert untracked_files[1].exists() and table.read().count() == 48_000


def test_reclaim_removes_superseded_folder_of_unpartitioned_table(spark, tmp_path):
    table = Table(spark, tmp_path / "plain")
    for row_count in (3, 5):
        table.replace(spark.range(row_count))
    table.reclaim(NO_GRACE)
    assert (
        len(list(Path(table.path, "data").iterdir())) == 1 and table.read().count() == 5
    )


def test_superseded_data_from_previous_run_is_listed_but_not_deleted(spark, table):
    reopened_table = Table(spark, table.path, table.layout)
    reopened_table.drop_partitions(["2024-01"])
    assert reopened_table.reclaim(NO_GRACE) == []
    assert [
        Path(folder).name for folder in reopened_table.superseded_folders(NO_GRACE)
    ] == ["month=2024-01"]


def test_reclaim_after_backfill_leaves_only_live_rows(spark, awkward_dir):
    storage_df = jobs.reclaim_storage(spark, awkward_dir)
    assert storage_df.filter("live_rows != stored_rows").isEmpty()
    loaded_counts_df = (
        jobs.load_trips(spark, awkward_dir).groupBy("source_month").count()
    )
    revenue_df = jobs.backfill_full_refresh(spark, awkward_dir)
    assert set(values(storage_df, "table_name", "source_month", "live_rows")) == {
        *(("yellow_trips", *row) for row in loaded_counts_df.collect()),
        *(("fact_trips", *row) for row in values(revenue_df, "source_month", "trips")),
    }


def test_empty_tables_have_no_stored_rows(spark, empty_dir):
    assert jobs.reclaim_storage(spark, empty_dir).collect() == []
