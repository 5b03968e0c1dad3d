"""Recurring jobs: monthly refresh, incremental catch-up and dropping old month partitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row

from farehouse.functions.months import months_before, validate_month
from farehouse.plans.build import build, update_fact
from farehouse.plans.ingest import LoadResult, ingest_latest, load_in_order
from farehouse.plans.verify import failed_checks
from farehouse.plans.warehouse import Warehouse
from farehouse.sources.landing import LandingSource

# A month's trip file is published about this many months after the start of that month.
PUBLICATION_LAG_MONTHS = 2


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a monthly refresh: load results and failed checks."""

    month: str
    loads: list[LoadResult]
    failed_checks: list[Row]


def refresh_month(
    warehouse: Warehouse,
    landing: LandingSource,
    schedule_date: date,
    month: str | None = None,
    dataset: str = "all",
    full_refresh: bool = False,
    check_history: bool = True,
) -> RefreshReport:
    """Load one month's latest valid files, update the models and run the data quality checks.

    ``month`` defaults to the latest month expected to be published by ``schedule_date``. Failed
    checks are reported but do not trigger a rollback. An interrupted run is always safe to retry.
    If ``check_history`` is false, the checks skip trips from earlier months.
    """
    if month is None:
        month = months_before(schedule_date, PUBLICATION_LAG_MONTHS)
    loads = ingest_latest(warehouse, landing, month, dataset)
    build(warehouse, full_refresh)
    failures = failed_checks(warehouse, since=None if check_history else month)
    return RefreshReport(month, loads, failures)


def catch_up_trips(warehouse: Warehouse, landing: LandingSource) -> list[LoadResult]:
    """Load all trip files in arrival order, updating the fact table after each accepted file."""
    results = []
    for result in load_in_order(warehouse, landing.deliveries("trips")):
        if result.accepted:
            update_fact(warehouse)
        results.append(result)
    return results


def drop_month(warehouse: Warehouse, month: str, table: str = "yellow_trips") -> None:
    """Drop the ``month`` partition from ``table`` without reading or writing other partitions."""
    warehouse.table(table).drop_partitions([validate_month(month)])
