from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farehouse.errors import TableMissing, WriteConflict
from farehouse.operators.incremental import (
    upsert_min_by_key,
    compact_small_folders,
    upsert_by_key,
)
from farehouse.sources.tables import NULL_PARTITION, TableLayout, Table
from tests.builders import make_df, values


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(spark, tmp_path / "a table", TableLayout("month"))
    seeded_table.replace(
        rows(spark, ("2024-01", 1, "a"), ("2024-02", 2, "b"), ("2024-02", 3, "c"))
    )
    return seeded_table


def rows(spark, *records):
    return make_df(
        spark, **dict(zip(("month", "id", "text"), map(list, zip(*records))))
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_reading_missing_table_raises(spark, tmp_path):
    missing_table = Table(spark, tmp_path / "missing")
    assert not missing_table.exists()
    with pytest.raises(TableMissing, match="not built yet"):
        missing_table.read()


def test_read_preserves_column_order_and_types(table):
    assert table.read().dtypes == [
        ("month", "string"),
        ("id", "bigint"),
        ("text", "string"),
    ]
    assert collect_sorted_rows(table.read(["2024-01"])) == [("2024-01", 1, "a")]


def test_empty_table_preserves_schema(table):
    original_df = table.read()
    table.replace(original_df.filter("false"))
    assert (table.read().dtypes, table.read().count()) == (original_df.dtypes, 0)


def test_null_partition_value_round_trips(spark, table):
    table.replace(rows(spark, (None, 1, "a"), ("2024-01", 2, "b")))
    assert values(table.read().orderBy("id"), "month") == [None, "2024-01"]


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_staged_rows_are_not_visible_until_published(spark, table):
    staged_files = table.write(rows(spark, ("2024-02", 9, "z")))
    assert Table(spark, table.path).read().count() == 3
    table.publish_change(staged_files, dropped=["2024-02"])
    assert collect_sorted_rows(Table(spark, table.path).read()) == [
        ("2024-01", 1, "a"),
        ("2024-02", 9, "z"),
    ]


def test_failed_write_leaves_table_unchanged(table):
    original_rows = collect_sorted_rows(table.read())
    failing_predicate = F.assert_true(F.col("id") < 3, "stopped for the test").isNull()
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(table.read().filter(failing_predicate))
    assert collect_sorted_rows(table.read()) == original_rows


def test_dropping_partitions_is_metadata_only(table):
    files = set(Path(table.path, "data").rglob("*"))
    table.drop_partitions(["2024-02"])
    table.drop_partitions(["2024-02", "2030-01"])
    assert collect_sorted_rows(table.read()) == [("2024-01", 1, "a")]
    assert set(Path(table.path, "data").rglob("*")) == files
    assert table.current().number == 2


def test_unused_folders_lists_dropped_and_unpublished_data(spark, table):
    assert table.unused_folders() == []
    unpublished_files = table.write(rows(spark, ("2024-03", 4, "d")))
    table.drop_partitions(["2024-01"])
    unused_names = {Path(folder).name for folder in table.unused_folders()}
    assert unused_names == {"month=2024-01", unpublished_files.folders[0].split("/")[0]}


def test_publish_change_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="differ"):
        table.publish_change(table.write(rows(spark, ("2024-03", 4, "d")).drop("text")))


def test_read_notes_has_snapshot_isolation(spark, table):
    schema = make_df(spark, n=[0]).schema
    table.replace(table.read(), notes={"run": {"n": 1}})
    snapshot_df = table.read_notes("run", schema)
    table.replace(table.read(), notes={"run": {"n": 2}})
    combined_df = snapshot_df.distinct().union(
        table.read_notes("run", schema).distinct()
    )
    assert sorted(values(combined_df, "n")) == [1, 1, 2]


def test_upsert_replaces_by_key_and_preserves_other_partitions(spark, table):
    january_folders = table.current().files.only(["2024-01"]).folders
    upsert_by_key(table, rows(spark, ("2024-02", 3, "new"), ("2024-03", 4, "d")), "id")
    assert values(table.read().orderBy("id"), "text") == ["a", "b", "new", "d"]
    assert table.current().files.only(["2024-01"]).folders == january_folders


def test_upsert_evolves_schema_across_all_partitions(spark, table):
    batch_df = make_df(spark, id=[3.0], size=[7], month=["2024-02"])
    upsert_by_key(table, batch_df, "id")
    assert table.read().dtypes == batch_df.dtypes
    assert collect_sorted_rows(table.read()) == [
        (1, None, "2024-01"),
        (2, None, "2024-02"),
        (3, 7, "2024-02"),
    ]


def test_upsert_min_keeps_minimum_of_existing_and_incoming_rows(spark, table):
    batch_df = rows(spark, ("2024-02", 2, "z"), ("2024-02", 3, "a"), (None, 4, "d"))
    for _ in range(2):
        affected_partitions = upsert_min_by_key(
            table, batch_df, ["id"], near="id", by=["text"]
        )
        assert affected_partitions == {"2024-02", NULL_PARTITION}
        assert values(table.read().orderBy("id"), "text") == ["a", "b", "a", "d"]


def test_upsert_min_rewrites_only_folders_with_replaced_rows(spark, table):
    def upsert_and_list_files(*records) -> set[str]:
        upsert_min_by_key(table, rows(spark, *records), ["id"], near="id", by=["text"])
        return set(table.read().inputFiles())

    initial_files = set(table.read().inputFiles())
    assert (
        upsert_and_list_files(
            ("2024-02", 2, "b"), ("2024-02", 3, "z"), ("2024-01", 1, None)
        )
        == initial_files
    )
    files_after_append = upsert_and_list_files(
        ("2024-02", 2, "z"), ("2024-02", 4, "m"), ("2024-02", 5, "n")
    )
    assert (
        initial_files < files_after_append
        and upsert_and_list_files(("2024-02", 4, "d")) & files_after_append
        == initial_files
    )
    assert values(table.read().orderBy("id"), "text") == ["a", "b", "c", "d", "n"]


def test_compact_small_folders_skips_large_folder(spark, table, monkeypatch):
    monkeypatch.setattr("farehouse.operators.incremental.MAX_FOLDERS", 3)
    large_files = table.write(
        rows(spark, *(("2024-01", n, str(n)) for n in range(10, 9010))), tasks=1
    )
    table.publish_change(large_files + table.write(rows(spark, ("2024-01", 4, "d"))))
    compact_small_folders(table)
    january_files = table.current().files.only(["2024-01"])
    assert (
        len((january_files - large_files).folders) == 1 and table.read().count() == 9004
    )
    assert set(large_files.folders) < set(january_files.folders)


def test_new_keys_are_appended_until_folder_limit_triggers_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr("farehouse.operators.incremental.MAX_FOLDERS", 3)
    folder_counts = []
    for row_id in (4, 5, 6):
        upsert_min_by_key(
            table, rows(spark, ("2024-01", row_id, "late")), ["id"], near="id"
        )
        folder_counts.append(len(table.current().files.only(["2024-01"]).folders))
    assert folder_counts == [2, 3, 1]
    assert sorted(values(table.read(), "id")) == [1, 2, 3, 4, 5, 6]


def test_publish_change_raises_on_concurrent_write(spark, table):
    base_version = table.current()
    staged_files = table.write(rows(spark, ("2024-02", 9, "ours")))
    Table(spark, table.path, table.layout).replace(
        rows(spark, ("2024-02", 8, "theirs"))
    )
    with pytest.raises(WriteConflict):
        table.publish_change(staged_files, base=base_version)
    assert values(table.read(), "text") == ["theirs"]
