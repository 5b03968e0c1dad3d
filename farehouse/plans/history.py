"""SCD Type 2 trip history, for reproducing results as of any load.

Snapshot 0 is the fact table built from the raw trips when tracking began, and each later load adds
a snapshot. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
"""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.facts import (
    pair_fact_with_previous,
    build_range_partitioned_fact,
)
from farehouse.operators.staging import stage_trips
from farehouse.plans.warehouse import LOAD_NOTE, Warehouse
from farehouse.runtime import run_concurrently
from farehouse.sources.tables import FileSet, CommitMetadata, TableVersion, partition_of

_VALIDITY_COLUMNS = ("valid_from", "valid_to", "ended_by")


def update_history(warehouse: Warehouse) -> int:
    """Add a ``trip_history`` snapshot per unprocessed load and return the latest snapshot number.

    Only months that changed since the last snapshot are read and have their history rewritten; if
    the rules changed, all months are. Each snapshot is committed atomically with its raw version
    number, so an interrupted update can be rerun, even after further loads.
    """
    warehouse.confirm_settings()
    raw_table = warehouse.table("yellow_trips")
    history_table = warehouse.table("trip_history")

    def stage_files(files: FileSet) -> DataFrame:
        return stage_trips(raw_table.scan(files), warehouse.rules)

    def build_metadata(snapshot: int, raw_version: TableVersion) -> CommitMetadata:
        return {
            "snapshot": snapshot,
            "raw_version": raw_version.number,
            "rules": str(warehouse.rules),
        }

    def rewrite_month(
        history_files: FileSet, raw_files: FileSet, snapshot: int, month: str
    ) -> FileSet:
        previous_df = history_table.scan(history_files.only([month]))
        return history_table.write(
            _apply_snapshot(previous_df, stage_files(raw_files.only([month])), snapshot)
        )

    if not history_table.exists():
        initial_version = raw_table.current()
        initial_df = build_range_partitioned_fact(
            stage_files(initial_version.files)
        ).selectExpr(
            "*", "0 as valid_from", "int(null) as valid_to", "string(null) as ended_by"
        )
        history_table.replace(initial_df, build_metadata(0, initial_version))

    base = history_table.current()
    last_processed = raw_table.version(base.notes["raw_version"])
    pending_versions = list(
        takewhile(
            lambda version: version.number > last_processed.number, raw_table.versions()
        )
    )
    for load in (
        version for version in reversed(pending_versions) if LOAD_NOTE in version.notes
    ):
        months = set(
            map(
                partition_of,
                set(load.files.folders) ^ set(last_processed.files.folders),
            )
        )
        if base.notes["rules"] != str(warehouse.rules):
            months |= load.files.partitions
        next_snapshot = base.notes["snapshot"] + 1
        # Rewrite each month separately; otherwise every task would write a small file per month.
        jobs = [
            partial(rewrite_month, base.files, load.files, next_snapshot, month)
            for month in sorted(months)
        ]
        new_files = sum(run_concurrently(warehouse.spark, jobs), base.files.only([]))
        base, last_processed = (
            history_table.publish_change(
                new_files, months, build_metadata(next_snapshot, load), base
            ),
            load,
        )
    return base.notes["snapshot"]


def trips_as_of(warehouse: Warehouse, snapshot: int) -> DataFrame:
    """Return the trips as of ``snapshot``, with the fact table's columns."""
    has_started = F.col("valid_from") <= snapshot
    has_ended = F.col("valid_to") <= snapshot
    history_df = warehouse.table("trip_history").read()
    return history_df.filter(has_started & ~has_ended.eqNullSafe(True)).drop(
        *_VALIDITY_COLUMNS
    )


def _apply_snapshot(
    history_df: DataFrame, staged_df: DataFrame, snapshot: int
) -> DataFrame:
    """Merge ``staged_df`` into ``history_df``, closing outdated versions and inserting new ones."""

    def get_trip_columns(side: str) -> list[str]:
        return [
            f"{side}.{name}"
            for name in history_df.columns
            if name not in _VALIDITY_COLUMNS
        ]

    def build_version(side: str, *validity: Column) -> Column:
        return F.struct(
            *get_trip_columns(side),
            *(expr.alias(name) for expr, name in zip(validity, _VALIDITY_COLUMNS)),
        )

    pairs_df = pair_fact_with_previous(
        staged_df, history_df.filter("valid_to is null").drop("valid_to", "ended_by")
    )
    has_changed = ~F.struct(*get_trip_columns("old")).eqNullSafe(F.col("new"))
    end_reason = F.when(
        has_changed, F.when(F.isnull("new"), "removed").otherwise("changed")
    )
    old_version = build_version(
        "old", F.col("old.valid_from"), F.when(has_changed, snapshot), end_reason
    )
    new_version = F.when(
        has_changed, build_version("new", F.lit(snapshot), F.lit(None), F.lit(None))
    )
    merged_df = pairs_df.select(F.inline(F.array(old_version, new_version))).filter(
        "trip_id is not null"
    )
    return history_df.filter("valid_to is not null").unionByName(merged_df)
