"""Parse and validate weather files: one JSON object per month, with parallel ``hourly`` arrays.

Functions take the file's text as a DataFrame with a single ``body`` column, so the same code
handles files on disk and files stored in a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.building import built_once
from farehouse.schemas import WEATHER_COLUMNS
from farehouse.sources.conform import conform_schema

# Maps each array in a weather file to its raw table column.
HOURLY_ARRAYS = {
    "time": "obs_time",
    "temperature_2m": "temperature_c",
    "precipitation": "precipitation_mm",
    "snowfall": "snowfall_cm",
    "wind_speed_10m": "wind_speed_kmh",
}

_LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?\z"
_ARRAY_TYPES = ", ".join(
    f"{name}: array<{'string' if name == 'time' else 'double'}>"
    for name in HOURLY_ARRAYS
)
_FILE_SCHEMA = f"hourly struct<{_ARRAY_TYPES}>, unparsed string"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_weather(file: DataFrame) -> DataFrame:
    """Explode the file's parallel arrays into one row of timestamp and measures per index."""
    arrays_df = _parse_json(file).select("parsed.hourly.*")
    hourly_df = arrays_df.select(F.inline(F.arrays_zip(*HOURLY_ARRAYS)))
    return conform_schema(hourly_df, WEATHER_COLUMNS, HOURLY_ARRAYS)


def weather_file_fault(file: DataFrame) -> str | None:
    """Return the file's rejection reason, or ``None`` if it is valid."""
    result = _parse_json(file).select(_validation_error()).first()
    return "the file is empty" if result is None else result[0]


def _parse_json(file: DataFrame) -> DataFrame:
    parsed = F.from_json(
        "body", _FILE_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    return file.select("body", parsed.alias("parsed"))


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value. NaN is the only non-standard token allowed.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array that
    ends with a sentinel. The sentinel is the text's own hash, so the input cannot contain it.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.format_string(
        '[%s,"%s"]', F.replace(text, F.lit("NaN"), F.lit("null")), sentinel
    )
    elements = F.from_json(wrapped, "array<string>", _STRICT_JSON)
    return F.get(elements, 1).eqNullSafe(sentinel)


@built_once
def _validation_error() -> Column:
    lengths = F.array(
        *(F.array_size(f"parsed.hourly.{name}") for name in HOURLY_ARRAYS)
    )
    is_malformed = F.col("parsed.unparsed").isNotNull() | ~_is_single_json_value(
        F.col("body")
    )
    measures = F.concat(
        *(f"parsed.hourly.{name}" for name in HOURLY_ARRAYS if name != "time")
    )
    has_invalid_time = F.exists(
        "parsed.hourly.time",
        lambda time: time.try_cast("timestamp_ntz").isNull()
        | ~time.rlike(_LOCAL_TIMESTAMP_PATTERN),
    )
    return (
        F.when(is_malformed, "the JSON is broken")
        .when(
            F.exists(lengths, lambda length: length.isNull()),
            "an hourly array is missing",
        )
        .when(
            F.array_min(lengths) != F.array_max(lengths),
            "the hourly arrays differ in length",
        )
        .when(has_invalid_time, "a time is missing or unreadable")
        .when(
            F.exists(measures, lambda value: F.abs(value) == math.inf),
            "a measure is infinite",
        )
    )
