"""Streaming jobs that update the fact table and marts from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.facts import (
    DEDUPE_ORDER,
    build_range_partitioned_fact,
    fact_trips,
)
from farehouse.operators.incremental import upsert_min_by_key, upsert_by_key
from farehouse.operators.marts import data_quality, hourly_borough_demand
from farehouse.operators.relational import join_dimension
from farehouse.operators.staging import stage_trips
from farehouse.plans.warehouse import Warehouse
from farehouse.runtime import cached
from farehouse.sources.tables import TableLayout, Table
from farehouse.streaming.runner import StreamRun

_AGGREGATION_COLUMNS = (
    "trip_id",
    "pickup_hour",
    "pickup_date",
    "pickup_zone_id",
    "total_amount",
)


def follow_fact(
    raw_trips: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Upsert streamed trips into ``fact_trips``, matching a full rebuild in any arrival order.

    Each micro-batch reads the existing keys of the partitions it touches, so a streamed fact table
    is best partitioned by day.
    """
    warehouse.confirm_settings()
    fact_table = warehouse.table("fact_trips")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        trips_df = build_range_partitioned_fact(stage_trips(batch_df, warehouse.rules))
        upsert_min_by_key(
            fact_table,
            trips_df,
            ["trip_id"],
            near="pickup_hour",
            by=DEDUPE_ORDER,
            grouped=True,
        )

    return run.start(raw_trips, process_batch)


def follow_hourly_demand(
    raw_trips: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Incrementally update trip counts and revenue in ``hourly_borough_demand``.

    Keys of processed trips are stored in a date-partitioned table in the checkpoint folder. Hours
    affected by a micro-batch are recomputed from that table with the current zone and weather
    dimensions, so a trip is counted once no matter how late its duplicates arrive.
    """
    warehouse.confirm_settings()
    demand_table = warehouse.table("hourly_borough_demand")
    daily_layout = TableLayout("pickup_date", cluster_by=("pickup_date", "pickup_hour"))
    state_table = Table(warehouse.spark, f"{run.checkpoint}/seen_trips", daily_layout)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        trips_df = fact_trips(stage_trips(batch_df, warehouse.rules))
        with cached(trips_df.select(*_AGGREGATION_COLUMNS)) as keys_df:
            affected_days = upsert_min_by_key(
                state_table, keys_df, ["trip_id"], near="pickup_hour"
            )
            hours_df = keys_df.select("pickup_hour").distinct()
            demand_df = hourly_borough_demand(
                join_dimension(
                    state_table.read(affected_days),
                    hours_df,
                    "pickup_hour",
                    "left_semi",
                ),
                warehouse.derive("dim_zone"),
                warehouse.derive("dim_weather"),
            )
            upsert_by_key(demand_table, demand_df, "pickup_hour")

    return run.start(raw_trips, process_batch)


def follow_data_quality(
    raw_trips: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain running counts in ``mart_data_quality``. Aggregation state is one row per month."""
    warehouse.confirm_settings()
    mart_table = warehouse.table("mart_data_quality")
    counts_df = data_quality(stage_trips(raw_trips, warehouse.rules), warehouse.rules)
    return run.start(
        counts_df, lambda batch_df, _: mart_table.replace(batch_df), mode="complete"
    )
