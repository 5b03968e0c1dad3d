"""Streaming updates to the weather dimension from readings whose revisions may be out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.dimensions import dim_weather
from farehouse.operators.staging import deduplicate_weather
from farehouse.plans.warehouse import Warehouse
from farehouse.schemas import WEATHER_MEASURES
from farehouse.streaming.runner import StreamRun


def follow_weather(
    readings: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Update ``dim_weather`` with the most recently loaded reading for each hour.

    Stored rows retain ``loaded_at`` so that a late-arriving older load cannot overwrite a newer
    one. With one row per hour, the table is cheap to rewrite on every micro-batch.
    """
    dim_table = warehouse.table("dim_weather")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        readings_df = batch_df.selectExpr(
            "obs_time as weather_hour", *WEATHER_MEASURES, "loaded_at"
        )
        if dim_table.exists():
            readings_df = readings_df.unionByName(
                dim_table.read(), allowMissingColumns=True
            )
        dim_table.replace(
            dim_weather(deduplicate_weather(readings_df, hour="weather_hour"))
        )

    return run.start(readings, process_batch)
