"""Parse and validate the zone lookup, a CSV file with a header, accepted or rejected as a whole.

Functions take the file's text as a DataFrame with a single ``body`` column, so the same code
handles files on disk and files stored in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.building import built_once

# Maps each expected header field to its raw table column.
HEADER = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone",
    "service_zone": "service_zone",
}

# Field values that are parsed as null.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A record ends at the first line break outside a quoted field.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\r\n]*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_TOO_MANY_FIELDS_PATTERN = f"^(?:{_FIELD_PATTERN},){{{len(HEADER)}}}"

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in HEADER.values())
_CSV_OPTIONS = {"escape": '"'}


def parse_zones(file: DataFrame) -> DataFrame:
    """Parse the file's records into rows of the raw zone table."""
    return _parse_records(file).filter("position > 0").select(*HEADER.values())


def zone_file_fault(file: DataFrame) -> str | None:
    """Return the file's rejection reason, or ``None`` if it is valid."""
    return _parse_records(file).agg(_validation_error()).first()[0]


def _parse_records(file: DataFrame) -> DataFrame:
    lines, fields, values = _parsing_expressions()
    return file.select(lines).select("*", fields).select("*", *values)


@built_once
def _parsing_expressions() -> tuple[Column, Column, list[Column]]:
    text = F.regexp_replace("body", "^\ufeff", "")
    lines = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0),
        lambda line: line.rlike(r"\S"),
    )
    values = {
        name: F.when(
            ~F.col(f"fields.{name}").isin(*MISSING_TOKENS), F.col(f"fields.{name}")
        )
        for name in HEADER.values()
    }
    values["location_id"] = values["location_id"].try_cast("long")
    return (
        F.posexplode(lines).alias("position", "line"),
        F.from_csv("line", _RECORD_SCHEMA, _CSV_OPTIONS).alias("fields"),
        [value.alias(name) for name, value in values.items()],
    )


@built_once
def _validation_error() -> Column:
    fields = F.array(*(F.col(f"fields.{name}") for name in HEADER.values()))
    has_extra_fields = F.col("line").rlike(_TOO_MANY_FIELDS_PATTERN)
    is_header = (
        (F.col("position") == 0) & (fields == F.lit(list(HEADER))) & ~has_extra_fields
    )
    id_count = F.count("location_id")
    return (
        F.when(F.count_if(is_header) == 0, f"the header is not {','.join(HEADER)}")
        .when(F.bool_or(has_extra_fields), "a record has more fields than the header")
        .when(id_count < F.max("position"), "a LocationID is missing or no integer")
        .when(F.count_distinct("location_id") < id_count, "a LocationID is repeated")
    )
