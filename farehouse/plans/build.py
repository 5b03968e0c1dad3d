"""Build the materialized models from the raw tables."""

from __future__ import annotations

import logging
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from farehouse.operators.facts import build_range_partitioned_fact
from farehouse.operators.incremental import (
    incremental_slice,
    get_latest_month,
    upsert_by_key,
)
from farehouse.plans.models import (
    DIMENSIONS,
    FACT_MARTS,
    FACT_TOTALS,
    MARTS_LAYER,
    STAGING,
)
from farehouse.plans.warehouse import LOAD_NOTE, OPTIONAL_TABLES, Warehouse
from farehouse.runtime import run_concurrently

log = logging.getLogger(__name__)

# Commit metadata key that marks a fact table version as a full rebuild.
_REBUILD_NOTE = "rebuilt"


def build(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Update the fact table and rewrite the four dimensions and four marts.

    Each table update is atomic and idempotent, so an interrupted build can simply be rerun. Only
    changed months are read. A ``full_refresh`` reads all months and is required to apply new rules
    or a new calendar that the warehouse was opened with. In that case, any existing optional
    tables are refreshed too.
    """
    if not full_refresh:
        _update_models(warehouse, full_refresh)
        return
    with warehouse.adopting_settings() as settings_changed:
        _update_models(warehouse, full_refresh)
        if settings_changed:
            warehouse.refresh(*filter(warehouse.stores, OPTIONAL_TABLES))


def update_fact(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Upsert changed raw months from the fact table's latest month on, or rebuild it if empty.

    Earlier months are neither read nor rewritten, and deletes in the raw table are not propagated.
    Use ``full_refresh`` to rebuild the whole table after late-arriving or corrected months.
    """
    warehouse.confirm_settings()
    table = warehouse.table("fact_trips")
    start_month = None if full_refresh else get_latest_month(table)
    _, metadata, changed_months, inputs = warehouse.derive_news(
        "fact_trips", "yellow_trips", start_month is None
    )
    staged_df = incremental_slice(inputs["stg_yellow_trips"], start_month)
    if start_month is None:
        table.replace(
            build_range_partitioned_fact(staged_df),
            {**metadata, _REBUILD_NOTE: True},
            grouped=True,
        )
        log.info("fact_trips rebuilt in full")
    elif changed_months is None or any(
        month >= start_month for month in changed_months
    ):
        upsert_by_key(
            table,
            build_range_partitioned_fact(staged_df),
            "trip_id",
            metadata,
            grouped=True,
        )
        log.info("fact_trips updated from %s on", start_month)
    else:
        log.info(
            "fact_trips left as it is: no raw month from %s on has changed", start_month
        )


def find_reloaded_months(warehouse: Warehouse) -> set[str]:
    """Return the fact table's months whose raw data was reloaded since the last full rebuild.

    These months are likely to have drifted from the source. Only version metadata is read.
    """
    fact_table = warehouse.table("fact_trips")
    raw_table = warehouse.table("yellow_trips")
    rebuild_metadata = next(
        (v.notes for v in fact_table.versions() if _REBUILD_NOTE in v.notes), {}
    )
    months = set()
    for version, previous_version in pairwise(raw_table.versions()):
        if list(version.files.folders) == rebuild_metadata.get("source"):
            break
        if LOAD_NOTE in version.notes:
            months |= (previous_version.files - version.files).partitions
    return (
        months
        & raw_table.partitions()
        & {p[: len("YYYY-MM")] for p in fact_table.partitions()}
    )


def update_data_quality(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Rewrite the data quality mart, recomputing only the raw months that have changed."""
    warehouse.confirm_settings()
    _update_by_month(warehouse, "mart_data_quality", "yellow_trips", full_refresh)


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each staging and materialized model, queried by name through SQL."""
    layers = {
        **dict.fromkeys(STAGING, "staging"),
        **dict.fromkeys(MARTS_LAYER, "marts"),
    }
    count_queries = (
        f"select '{model}' as model, '{layer}' as layer, count(*) as row_count from {model}"
        for model, layer in layers.items()
    )
    return warehouse.sql(" union all ".join(count_queries))


def _update_models(warehouse: Warehouse, full_refresh: bool) -> None:
    warehouse.confirm_settings()
    upstream_jobs = [
        partial(update_fact, warehouse, full_refresh),
        partial(update_data_quality, warehouse, full_refresh),
        partial(warehouse.refresh, *DIMENSIONS),
    ]
    run_concurrently(warehouse.spark, upstream_jobs)
    totals_jobs = (
        partial(_update_by_month, warehouse, name, "fact_trips") for name in FACT_TOTALS
    )
    run_concurrently(warehouse.spark, totals_jobs)
    warehouse.refresh(*FACT_MARTS)


def _update_by_month(
    warehouse: Warehouse, name: str, source: str, in_full: bool = False
) -> None:
    df, metadata, *_ = warehouse.up_to_date(name, source, in_full)
    warehouse.table(name).replace(df, metadata)
