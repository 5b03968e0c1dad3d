"""Ingestion of landing files into the raw tables.

Each file overwrites its month partition, or the entire zone lookup, so reloading it never creates
duplicates. The data and its ingestion log entry are committed atomically.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from farehouse.errors import FileRefused, InvalidMonth
from farehouse.functions.months import validate_month
from farehouse.plans.warehouse import LOAD_NOTE, Warehouse
from farehouse.runtime import iter_concurrently, run_concurrently
from farehouse.sources.conform import add_lineage
from farehouse.sources.landing import Delivery, LandingSource
from farehouse.sources.tables import FileSet
from farehouse.sources.trip_files import conform_trips
from farehouse.sources.weather_files import parse_weather, weather_file_fault
from farehouse.sources.zone_files import parse_zones, zone_file_fault

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """Ingestion config for a dataset: its raw table, parser and optional validator."""

    table: str
    monthly: bool
    parse: Callable[[DataFrame], DataFrame]
    find_fault: Callable[[DataFrame], str | None] | None = None


DATASETS = {
    "zones": Dataset("taxi_zones", False, parse_zones, zone_file_fault),
    "weather": Dataset("weather_hourly", True, parse_weather, weather_file_fault),
    "trips": Dataset("yellow_trips", True, conform_trips),
}


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a file: the row count, or the rejection reason."""

    delivery: Delivery
    rows: int = 0
    refusal: str | None = None

    @property
    def accepted(self) -> bool:
        """Whether the file was loaded."""
        return self.refusal is None

    def __str__(self) -> str:
        status = (
            f"{self.rows} rows loaded" if self.accepted else f"refused: {self.refusal}"
        )
        return f"{self.delivery.dataset} file {self.delivery.name}: {status}"


def ingest(
    warehouse: Warehouse,
    landing: LandingSource,
    month: str | None = None,
    dataset: str = "all",
) -> list[LoadResult]:
    """Load landing files, optionally filtered by ``dataset`` and ``month``.

    Zones are loaded first, then weather, then trips, each in arrival order. Rejected files are
    skipped without affecting the tables or the remaining loads.
    """
    if month is not None:
        validate_month(month)
    list_tasks = (
        partial(_list_deliveries, landing, name, month)
        for name in _select_datasets(dataset)
    )
    deliveries = [
        item
        for batch in run_concurrently(warehouse.spark, list_tasks)
        for item in batch
    ]
    return list(load_in_order(warehouse, deliveries))


def ingest_latest(
    warehouse: Warehouse, landing: LandingSource, month: str, dataset: str = "all"
) -> list[LoadResult]:
    """Load only the latest valid file of each dataset for ``month``, if there is one."""
    validate_month(month)

    def load_latest(name: str) -> list[LoadResult]:
        results = []
        for delivery in reversed(_list_deliveries(landing, name, month)):
            results.append(load_file(warehouse, delivery))
            if results[-1].accepted:
                return results
        log.warning("no acceptable %s file for %s; the stored rows stay", name, month)
        return results

    loads = run_concurrently(
        warehouse.spark,
        (partial(load_latest, name) for name in _select_datasets(dataset)),
    )
    return [result for results in loads for result in results]


def load_file(warehouse: Warehouse, delivery: Delivery) -> LoadResult:
    """Load a single file, or reject it if it fails validation."""
    return _publish_load(
        warehouse, _prepare_load(warehouse, delivery, datetime.now(UTC))
    )


def load_in_order(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> Iterator[LoadResult]:
    """Load files in order, yielding a result as each is committed or rejected.

    Only the commits must be sequential, so files are validated and written concurrently.
    """
    # Load timestamps must increase: weather deduplication keeps the latest load for each hour.
    start = datetime.now(UTC)
    tasks = [
        partial(
            _prepare_load, warehouse, delivery, start + timedelta(microseconds=position)
        )
        for position, delivery in enumerate(deliveries)
    ]
    for prepared in iter_concurrently(warehouse.spark, tasks):
        yield _publish_load(warehouse, prepared)


@dataclass(frozen=True)
class _PreparedLoad:
    outcome: LoadResult
    loaded_at: datetime
    files: FileSet | None = None


def _prepare_load(
    warehouse: Warehouse, delivery: Delivery, loaded_at: datetime
) -> _PreparedLoad:
    if warehouse.raw_dir:
        raise ValueError(
            "These raw tables are read in place. Import them before loading files."
        )
    try:
        df = _read_and_validate(delivery, loaded_at)
    except (FileRefused, InvalidMonth) as exc:
        return _PreparedLoad(LoadResult(delivery, refusal=str(exc)), loaded_at)
    table = warehouse.table(DATASETS[delivery.dataset].table)
    files = table.write(df)
    return _PreparedLoad(
        LoadResult(delivery, rows=table.row_count(files)), loaded_at, files
    )


def _read_and_validate(delivery: Delivery, loaded_at: datetime) -> DataFrame:
    dataset = DATASETS[delivery.dataset]
    if dataset.monthly:
        validate_month(delivery.month)
    raw_df = delivery.open()
    if dataset.find_fault and (error := dataset.find_fault(raw_df)):
        raise FileRefused(error)
    parsed_df = dataset.parse(raw_df)
    return (
        add_lineage(parsed_df, delivery.month, loaded_at)
        if dataset.monthly
        else parsed_df
    )


def _publish_load(warehouse: Warehouse, prepared: _PreparedLoad) -> LoadResult:
    result = prepared.outcome
    if not result.accepted:
        log.warning("%s", result)
        return result
    delivery = result.delivery
    dataset = DATASETS[delivery.dataset]
    log_entry = {
        "id": str(uuid.uuid4()),
        "dataset": dataset.table,
        "source_month": delivery.month,
        "rows_loaded": result.rows,
        "loaded_at": prepared.loaded_at.isoformat(),
        "file": delivery.name,
    }
    table = warehouse.table(dataset.table)
    if dataset.monthly:
        table.publish_change(
            prepared.files, dropped=[delivery.month], notes={LOAD_NOTE: log_entry}
        )
    else:
        table.publish(prepared.files, notes={LOAD_NOTE: log_entry})
    log.info("%s", result)
    return result


def _select_datasets(dataset: str) -> list[str]:
    if dataset == "all":
        return list(DATASETS)
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}. Choose all, {', '.join(DATASETS)}."
        )
    return [dataset]


def _list_deliveries(
    landing: LandingSource, dataset: str, month: str | None
) -> list[Delivery]:
    return landing.deliveries(dataset, month if DATASETS[dataset].monthly else None)
