"""Streaming ingestion of trip file rows into the raw trip table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.building import array_literal
from farehouse.functions.months import MONTH_PATTERN
from farehouse.operators.incremental import compact_small_folders
from farehouse.plans.warehouse import Warehouse
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.conform import add_lineage, conform_schema
from farehouse.sources.trip_files import FILE_COLUMN_NAMES
from farehouse.streaming.runner import StreamRun

# Schema of incoming trip file rows. Passenger count and rate code are not always integers.
FILE_ROW_SCHEMA = (
    "file_id bigint, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count string, trip_distance double, "
    "ratecodeid double, store_and_fwd_flag string, pulocationid bigint, dolocationid bigint, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, airport_fee double"
)

_INITIAL_STATE = {"batch": -1, "files": {}}


def start_trip_file_stream(
    file_rows: DataFrame,
    list_files: Callable[[], DataFrame],
    warehouse: Warehouse,
    run: StreamRun,
) -> StreamingQuery:
    """Stream rows into ``yellow_trips``, keeping only the latest delivery for each month.

    ``file_rows`` is a stream of rows with their ``file_id``. ``list_files`` is called for each
    micro-batch and returns ``file_id``, ``file_month`` and ``landed_at`` for every delivery; a file
    must be listed before its rows arrive. When a newer file lands for a month, the old rows are
    dropped without waiting for the new ones.

    Rows are appended and may contain duplicates, so replays cannot be detected by content. Instead,
    the batch ID is committed together with the rows to make the write idempotent.
    """
    raw_table = warehouse.table("yellow_trips")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_key = f"stream {run.stream_id(raw_table.spark)}"
        state = next(
            (v.notes[state_key] for v in raw_table.versions() if state_key in v.notes),
            _INITIAL_STATE,
        )
        if batch_id <= state["batch"]:
            return
        latest_ids = get_latest_file_ids(list_files())
        stale_months = [
            month
            for month in latest_ids
            if state["files"].get(month) != latest_ids[month]
        ]
        new_files = raw_table.write(_to_raw_trips(batch_df, latest_ids))
        raw_table.publish_change(
            new_files,
            stale_months,
            notes={state_key: {"batch": batch_id, "files": latest_ids}},
        )
        compact_small_folders(raw_table)

    return run.start(file_rows, process_batch)


def get_latest_file_ids(listing_df: DataFrame) -> dict[str, int]:
    """Return the ID of the most recently landed file for each valid month."""
    valid_df = listing_df.filter(F.col("file_month").rlike(rf"\A{MONTH_PATTERN}\z"))
    latest_file_id = F.max_by("file_id", F.struct("landed_at", "file_id"))
    return dict(valid_df.groupBy("file_month").agg(latest_file_id).collect())


def _to_raw_trips(batch_df: DataFrame, latest_ids: dict[str, int]) -> DataFrame:
    file_ids = array_literal(list(latest_ids.values()), "array<bigint>")
    month = F.map_from_arrays(
        file_ids, array_literal(list(latest_ids), "array<string>")
    )[F.col("file_id")]
    with_lineage_df = add_lineage(
        batch_df.filter(month.isNotNull()), month, datetime.now(UTC)
    )
    return conform_schema(
        with_lineage_df, RAW_SCHEMAS["yellow_trips"], FILE_COLUMN_NAMES
    )
