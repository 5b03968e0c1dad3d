import pytest

from farehouse import ValidityRules, Warehouse, build
from farehouse.plain_sql import build_sql
from farehouse.plans import queries as jobs
from farehouse.plans.history import trips_as_of, update_history
from farehouse.plans.ingest import ingest_latest
from farehouse.plans.upkeep import compact
from tests.builders import LandingFolderBuilder, make_trip, values
from tests.compare import assert_frames_equal, open_duckdb

FIRST = make_trip("2024-01-10 10:00", passenger_count=None)
SECOND = make_trip("2024-01-20 10:00")
DELIVERIES = [
    ("2024-01", [FIRST, SECOND]),
    ("2024-02", [make_trip("2024-02-01 10:00")]),
    ("2024-01", [SECOND, FIRST, FIRST]),
    ("2024-01", [{**FIRST, "passenger_count": 2}]),
    ("2024-01", []),
    ("2024-01", [SECOND]),
]


@pytest.mark.parametrize(
    "updated_after", [range(6), (0, 5)], ids=["each load", "several loads"]
)
def test_history_tracks_updates_deletes_and_reinserts(
    spark, warehouse, tmp_path, updated_after
):
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    snapshots = []
    for snapshot_id, (month, rows) in enumerate(DELIVERIES):
        landing.drop_trips(month, rows)
        ingest_latest(warehouse, landing, month, "trips")
        snapshots.append(warehouse.derive("fact_trips"))
        if snapshot_id in updated_after:
            assert update_history(warehouse) == update_history(warehouse) == snapshot_id

    history_df = warehouse["trip_history"].orderBy("pickup_datetime", "valid_from")
    assert values(
        history_df, "passenger_count", "valid_from", "valid_to", "ended_by"
    ) == [
        (None, 0, 3, "changed"),
        (2, 3, 4, "removed"),
        (1, 0, 3, "removed"),
        (1, 5, None, None),
        (1, 1, None, None),
    ]
    for snapshot_id, trips_df in enumerate(snapshots):
        assert_frames_equal(trips_as_of(warehouse, snapshot_id), trips_df)


def test_compacted_history_updates_after_rule_change(spark, warehouse, tmp_path):
    landing = LandingFolderBuilder(spark, tmp_path / "landing")
    landing.drop_trips("2024-01", [FIRST, {**SECOND, "trip_distance": 9.0}])
    ingest_latest(warehouse, landing, "2024-01", "trips")
    update_history(warehouse)
    table = warehouse.table("trip_history")
    table.replace(table.read().repartitionByRange(2, "trip_id"), table.current().notes)
    assert compact(table) == ["2024-01"]

    strict_warehouse = Warehouse(
        spark, warehouse.root, rules=ValidityRules(max_miles=5.0)
    )
    build(strict_warehouse, full_refresh=True)
    landing.drop_trips("2024-02", [])
    ingest_latest(strict_warehouse, landing, "2024-02", "trips")
    assert [
        trips_as_of(strict_warehouse, n).count()
        for n in (0, update_history(strict_warehouse))
    ] == [2, 1]


def test_history_snapshots_match_fact_table_after_each_load(spark, awkward_dir):
    history_df = jobs.snapshot_trip_history(spark, awkward_dir)
    db = open_duckdb(awkward_dir)
    db.execute("create table raw as select * exclude (loaded_at) from yellow_trips")
    db.execute("create or replace view yellow_trips as select * from raw")
    db.execute(f"create table arrived as {build_sql('conformed_file_rows')}")
    files = db.sql(build_sql("accepted_trip_files")).order("arrival").fetchall()
    for file_id, month, snapshot_id, _ in [(None, None, 0, None), *files]:
        db.execute("delete from raw where source_month = ?", [month])
        file_rows_sql = "select * exclude (file_id) from arrived where file_id = ?"
        db.execute(f"insert into raw {file_rows_sql}", [file_id])
        snapshot_df = history_df.filter(
            f"valid_from <= {snapshot_id} and ifnull(valid_to > {snapshot_id}, true)"
        )
        trips_df = snapshot_df.drop("valid_from", "valid_to", "ended_by")
        assert_frames_equal(
            trips_df,
            db.sql(build_sql("fact_trips")).select(*trips_df.columns).to_arrow_table(),
        )


def test_history_is_empty_for_empty_input(spark, empty_dir):
    assert jobs.snapshot_trip_history(spark, empty_dir).collect() == []
