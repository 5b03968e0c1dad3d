"""Handle schema drift by conforming source files to a fixed schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions.building import built_once
from farehouse.functions.times import micros_to_timestamp

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_LIMITS = {IntegerType(): 2.0**31, LongType(): 2.0**63}


def conform_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Names match case-insensitively, directly or via ``renames`` (lowercase source to target name).
    Missing columns are filled with null and extra columns are pruned. Values that cannot be cast
    become null rather than failing the load, as do NaN and empty strings.
    """
    renames = renames or {}
    source_fields = {
        renames.get(field.name.lower(), field.name.lower()): field
        for field in df.schema
    }
    columns = []
    for target in schema:
        source = source_fields.get(target.name.lower())
        if source is None:
            value = F.lit(None).cast(target.dataType)
        else:
            value = _cast_column(source.name, source.dataType, target.dataType)
        columns.append(value.alias(target.name))
    return df.select(columns)


def coerce_integer(value: Column, source: DataType, target: DataType) -> Column:
    """Cast to int or bigint, rounding half to even. Invalid or out-of-range values become null."""
    if isinstance(source, IntegralType):
        return value.try_cast(target)
    if isinstance(source, StringType):
        value = F.when(value.rlike(_DECIMAL_PATTERN), value)
    rounded = F.rint(value.try_cast("double"))
    limit = _INTEGER_LIMITS[target]
    return F.when((rounded >= -limit) & (rounded < limit), rounded.cast(target))


def normalize_null(value: Column, data_type: DataType) -> Column:
    """Convert NaN and empty strings to null. Spark would otherwise treat ``NaN > 0`` as true."""
    if isinstance(data_type, DoubleType):
        return F.nanvl(value, F.lit(None).cast(data_type))
    if isinstance(data_type, StringType):
        return F.when(value != "", value)
    return value


def add_lineage(df: DataFrame, month: str | Column, loaded_at: datetime) -> DataFrame:
    """Add the source file's month, regardless of row timestamps, and a constant load timestamp."""
    return df.withColumns({"source_month": F.lit(month), "loaded_at": F.lit(loaded_at)})


@built_once
def _cast_column(name: str, source: DataType, target: DataType) -> Column:
    value = F.col(name)
    if target in _INTEGER_LIMITS:
        return coerce_integer(value, source, target)
    if isinstance(source, TimestampType) and isinstance(target, TimestampNTZType):
        # Writers without timestamp_ntz support label wall-clock times as UTC; a cast would shift
        # them into the session time zone.
        return micros_to_timestamp(F.unix_micros(value))
    return normalize_null(value.try_cast(target), target)
