"""Warehouse of raw tables and materialized models under a single root directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.errors import RulesChanged
from farehouse.operators.dimensions import Calendar
from farehouse.operators.facts import build_range_partitioned_fact
from farehouse.operators.relational import union_all
from farehouse.operators.staging import ValidityRules
from farehouse.plans.models import (
    DIMENSIONS,
    FACT_MARTS,
    FACT_TOTALS,
    MARTS_LAYER,
    STAGING,
    Models,
)
from farehouse.plans.settings import Settings
from farehouse.runtime import run_concurrently, create_scratch_folder, clone_session
from farehouse.schemas import INGESTION_LOG_SCHEMA, RAW_SCHEMAS
from farehouse.sources.folders import Folder
from farehouse.sources.tables import (
    FileSet,
    TableLayout,
    CommitMetadata,
    Table,
    empty_dataframe,
    partition_of,
    read_raw,
)

# Commit metadata key for the ingestion log entry that is committed with each load.
LOAD_NOTE = "load"

# With one open writer per month, a task does not need to sort its rows by month first. If it sees
# more months than this limit, Spark falls back to sorting the remaining rows.
_IMPORT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

LAYOUTS = {
    # Each source file holds one month, so raw rows are written without a shuffle.
    "yellow_trips": TableLayout("source_month"),
    "weather_hourly": TableLayout("source_month"),
    "taxi_zones": TableLayout(),
    "fact_trips": TableLayout(
        "source_month", cluster_by=("pickup_date", "pickup_zone_id")
    ),
    **dict.fromkeys(
        (*DIMENSIONS, *FACT_TOTALS, *FACT_MARTS, "mart_data_quality"), TableLayout()
    ),
    "daily_zone_kpis": TableLayout(cluster_by=("pickup_date", "pickup_zone_id")),
    "hourly_borough_demand": TableLayout(
        "month", ("month",), derived_as="left(string(pickup_hour), 7)"
    ),
    "trip_history": TableLayout("source_month"),
    "rejected_trips": TableLayout("source_month"),
    "trips_by_day": TableLayout(
        "pickup_date", ("pickup_date", "pu_location_id"), by_range=True
    ),
}

# Computed on read until explicitly materialized, then updated only when refreshed.
OPTIONAL_TABLES = (
    "daily_zone_kpis",
    "hourly_borough_demand",
    "rejected_trips",
    "trips_by_day",
)


class DerivedModel(NamedTuple):
    """A model's rows, their commit metadata, and the months changed since the last write.

    ``changed_months`` is ``None`` for a full recompute, e.g. if the table is new or its model has
    changed. ``inputs`` is the snapshot of the models used, for deriving the same rows another way.
    """

    rows: DataFrame
    notes: CommitMetadata
    changed_months: set[str] | None
    inputs: Models


class Warehouse(Models):
    """Tables stored under ``root``. ``warehouse[name]`` reads a table's current version.

    Staging models are never materialized, so they always reflect the raw tables. With ``raw_dir``,
    raw tables are read in place from plain Parquet instead of being loaded into the warehouse.
    ``fact_by_day`` partitions the fact table by day instead of month, which suits streaming; once
    written, that partitioning persists. ``rules`` and ``calendar`` default to those the models were
    built with. If they differ, the models can only be updated by a full refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_dir: str | None = None,
        rules: ValidityRules | None = None,
        calendar: Calendar | None = None,
        fact_by_day: bool = False,
    ):
        self.root = str(root)
        self._settings = Folder(spark, f"{root}/settings")
        saved = Settings.latest(self._settings) or Settings()
        super().__init__(
            spark, raw_dir, rules or saved.rules, calendar or saved.calendar
        )
        self._rebuilding = False
        self._fact_by_day = fact_by_day
        self._tables: dict[str, Table] = {}
        self._has_views = False
        # Tables pinned to a specific file set, regardless of their current version.
        self._fixed = {
            name: self.table(name).version(version).files
            for name, version in (saved.pinned or {}).items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name == "ingestion_log":
            logs = (
                self.table(raw).read_notes(LOAD_NOTE, INGESTION_LOG_SCHEMA)
                for raw in RAW_SCHEMAS
            )
            return union_all(logs)
        if name in self._fixed:
            return self.table(name).scan(self._fixed[name])
        if name in FACT_TOTALS:
            return self.up_to_date(name, "fact_trips").rows
        if name in (*MARTS_LAYER, "trip_history") or self.stores(name):
            return self.table(name).read()
        if name in RAW_SCHEMAS and not self.raw_dir:
            return empty_dataframe(self.spark, RAW_SCHEMAS[name])
        return super().__getitem__(name)

    def raw_trips_on(self, day: date) -> DataFrame:
        """Return raw trips picked up on ``day``, from one ``trips_by_day`` partition if stored."""
        if self.stores("trips_by_day"):
            return self.table("trips_by_day").read([day.isoformat()])
        return super().raw_trips_on(day)

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        if name not in self._tables:
            self._tables.setdefault(name, self._open(name))
        return self._tables[name]

    def stores(self, name: str) -> bool:
        """Return whether ``name`` is a materialized table."""
        return name in LAYOUTS and self.table(name).exists()

    def refresh(self, *names: str) -> None:
        """Recompute and overwrite models concurrently. They must not depend on each other."""
        self.confirm_settings()
        run_concurrently(
            self.spark,
            (partial(_write_model, self, name, self.table(name)) for name in names),
        )

    def derive_news(
        self, name: str, source: str, full_refresh: bool = False
    ) -> DerivedModel:
        """Compute model ``name`` for the ``source`` months changed since the model was written.

        Data folders are immutable, so their names identify the inputs a model was built from.
        Files in unchanged months are not even listed.
        """
        snapshot = self.table(source).latest()
        table = self.table(name)
        if snapshot is None:
            return DerivedModel(self.derive(name), {}, None, self)

        def derive_from(files: FileSet, changed: set[str] | None) -> DerivedModel:
            view = copy(self)
            view._fixed = {**self._fixed, source: files}
            df = view.derive(name)
            fingerprint = f"{df.schema.simpleString()} {self.rules} {self.calendar} {table.layout}"
            return DerivedModel(
                df,
                {"model": fingerprint, "source": snapshot.files.folders},
                changed,
                view,
            )

        metadata = table.current().notes if table.exists() and not full_refresh else {}
        if "source" in metadata:
            changed = set(
                map(
                    _partition_month,
                    set(snapshot.files.folders) ^ set(metadata["source"]),
                )
            )
            folders = tuple(
                path
                for path in snapshot.files.folders
                if _partition_month(path) in changed
            )
            increment = derive_from(replace(snapshot.files, folders=folders), changed)
            if increment.notes["model"] == metadata["model"]:
                return increment
        return derive_from(snapshot.files, None)

    def up_to_date(
        self, name: str, source: str, full_refresh: bool = False
    ) -> DerivedModel:
        """Return the full model: ``derive_news`` plus the stored rows of unchanged months."""
        increment = self.derive_news(name, source, full_refresh)
        if increment.changed_months is None:
            return increment
        unchanged_df = (
            self.table(name)
            .read()
            .filter(~F.col("source_month").isin(*increment.changed_months))
        )
        return increment._replace(rows=increment.rows.unionByName(unchanged_df))

    def confirm_settings(self) -> None:
        """Raise ``RulesChanged`` unless this instance's rules and calendar match the saved ones.

        The first job to materialize a model saves its settings.
        """
        requested = Settings(self.rules, self.calendar)
        saved = Settings.latest(self._settings)
        if saved is None:
            requested.save(self._settings)
        elif saved != requested and not self._rebuilding:
            detail = (
                " and a change of them was stopped" if saved.pinned is not None else ""
            )
            raise RulesChanged(
                f"The models follow {saved.rules} and {saved.calendar}{detail}."
                " Only a full refresh can bring them under other ones."
            )

    @contextmanager
    def adopting_settings(self) -> Iterator[bool]:
        """Allow a full rebuild with this instance's settings, yielding whether they have changed.

        Other readers that open the warehouse see the old rules and tables until the block succeeds.
        """
        requested = Settings(self.rules, self.calendar)
        saved = Settings.latest(self._settings)
        if saved in (None, requested):
            yield False
            return
        if saved.pinned is None:
            materialized = [
                name
                for name in LAYOUTS
                if name not in RAW_SCHEMAS and self.stores(name)
            ]
            pinned = {name: self.table(name).current().number for name in materialized}
            replace(saved, pinned=pinned).save(self._settings)
        self._fixed, self._rebuilding = {}, True
        try:
            yield True
            requested.save(self._settings)
        finally:
            self._rebuilding = False

    def reclaim(self, grace: timedelta) -> list[str]:
        """Vacuum tables opened by this instance, deleting data replaced at least ``grace`` ago."""
        if self.is_changing():
            return []
        return [
            folder
            for table in list(self._tables.values())
            for folder in table.reclaim(grace)
        ]

    def is_changing(self) -> bool:
        """Return whether a settings migration is in progress, so readers need older versions."""
        return (Settings.latest(self._settings) or Settings()).pinned is not None

    def import_raw(
        self, data_dir: str, names: tuple[str, ...] = tuple(RAW_SCHEMAS)
    ) -> None:
        """Import external raw tables from ``data_dir``, overwriting the existing ones."""
        session = clone_session(self.spark, _IMPORT_SETTINGS)

        def import_table(name: str) -> None:
            self.table(name).replace(read_raw(session, data_dir, name))

        run_concurrently(self.spark, (partial(import_table, name) for name in names))

    def register_views(self) -> None:
        """Register every table and staging model as a temp view in this session.

        Later commits made through this instance refresh the affected views automatically.
        """
        self._has_views = True
        materialized = [
            name for name in LAYOUTS if name not in RAW_SCHEMAS and self.stores(name)
        ]
        for name in (*RAW_SCHEMAS, "ingestion_log", *STAGING, *materialized):
            self[name].createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against the current table versions, including other jobs' commits."""
        self.register_views()
        return self.spark.sql(query)

    def _open(self, name: str) -> Table:
        path = f"{self.root}/{'raw' if name in RAW_SCHEMAS else 'marts'}/{name}"
        table = Table(
            self.spark, path, LAYOUTS[name], on_publish=partial(self._follow, name)
        )
        if name == "fact_trips" and self._fact_by_day:
            table.layout = replace(table.layout, partition_by="pickup_date")
        elif name == "fact_trips":
            table.keep_stored_partitioning()
        return table

    def _follow(self, name: str) -> None:
        if not self._has_views:
            return
        views = [name, *(model for model, raw in STAGING.items() if raw == name)]
        if name in RAW_SCHEMAS:
            views.append("ingestion_log")
        for view in views:
            self[view].createOrReplaceTempView(view)


def open_models(spark: SparkSession, path: str) -> Models:
    """Open ``path`` as ``Models`` if it holds raw Parquet tables, otherwise as a ``Warehouse``."""
    folder = Folder(spark, path).required()
    if any(f"{name}.parquet" in folder for name in RAW_SCHEMAS):
        return Models(spark, path)
    return Warehouse(spark, path)


def read_models(spark: SparkSession, path: str, *names: str) -> list[DataFrame]:
    """Read the named models from ``path`` with ``open_models``, in the given order."""
    models = open_models(spark, path)
    return [models[name] for name in names]


def create_scratch_warehouse(
    spark: SparkSession, raw_dir: str | None = None
) -> Warehouse:
    """Create an empty warehouse in shared scratch storage that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark), raw_dir)


def materialize_model(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read model ``name`` from a warehouse, or materialize it from raw tables in scratch space."""
    models = open_models(spark, path)
    if isinstance(models, Warehouse):
        return models[name]
    table = create_scratch_warehouse(spark).table(name)
    _write_model(models, name, table)
    return table.read()


def _write_model(models: Models, name: str, table: Table) -> None:
    if name == "fact_trips":
        table.replace(
            build_range_partitioned_fact(models["stg_yellow_trips"]), grouped=True
        )
    else:
        table.replace(models.derive(name))


def _partition_month(folder: str) -> str:
    return partition_of(folder)[: len("YYYY-MM")]
