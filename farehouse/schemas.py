"""Schemas of the raw layer.

Trip and weather times are local wall-clock times (``timestamp_ntz``). Only ``loaded_at`` is an
instant. Nothing in the library depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_COLUMNS = _build_schema(
    vendor_id=LongType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    rate_code_id=IntegerType(),
    store_and_fwd_flag=StringType(),
    pu_location_id=LongType(),
    do_location_id=LongType(),
    payment_type=IntegerType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)

WEATHER_MEASURES = (
    "temperature_c",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_kmh",
)
WEATHER_COLUMNS = _build_schema(
    obs_time=TimestampNTZType(), **dict.fromkeys(WEATHER_MEASURES, DoubleType())
)

LINEAGE_COLUMNS = _build_schema(source_month=StringType(), loaded_at=TimestampType())

RAW_SCHEMAS = {
    "yellow_trips": StructType([*TRIP_COLUMNS, *LINEAGE_COLUMNS]),
    "taxi_zones": _build_schema(
        location_id=LongType(),
        borough=StringType(),
        zone=StringType(),
        service_zone=StringType(),
    ),
    "weather_hourly": StructType([*WEATHER_COLUMNS, *LINEAGE_COLUMNS]),
}

INGESTION_LOG_SCHEMA = _build_schema(
    id=StringType(),
    dataset=StringType(),
    source_month=StringType(),
    rows_loaded=LongType(),
    loaded_at=TimestampType(),
    file=StringType(),
)
