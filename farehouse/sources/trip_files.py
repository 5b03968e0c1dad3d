"""Read monthly Parquet trip files, handling schema drift in column names, order, types and presence."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.errors import FileRefused
from farehouse.functions.times import micros_to_timestamp
from farehouse.schemas import TRIP_COLUMNS
from farehouse.sources.conform import conform_schema

# Maps lowercase source column names to raw table column names, where they differ.
FILE_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}


def open_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivery, a Parquet file or folder, with its source schema.

    Nanosecond timestamps keep their wall-clock time and are rounded to the nearest microsecond.
    """
    try:
        return _read_parquet(spark, path)
    except AnalysisException as error:
        condition = error.getCondition() or ""
        if condition.startswith("PARQUET_TYPE"):
            raise FileRefused(
                f"a column has a type that cannot be read ({condition})"
            ) from error
        raise FileRefused(f"no Parquet data found ({condition})") from error
    except Py4JJavaError as error:
        if "CANNOT_READ_FILE_FOOTER" in str(error):
            raise FileRefused("the file is cut off or is not Parquet") from error
        raise


def conform_trips(file_rows: DataFrame) -> DataFrame:
    """Conform a file's rows to the 19 trip columns of the raw table."""
    return conform_schema(file_rows, TRIP_COLUMNS, FILE_COLUMN_NAMES)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read and conform one delivery.

    Deliveries are read individually because schema merging fails when a column changes type.
    """
    return conform_trips(open_trip_file(spark, path))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
    # Spark has no nanosecond timestamp type but can read the values as longs. Only schema
    # inference needs nanosAsLong, so set it on a cloned session to avoid affecting other jobs.
    # Clone in the JVM, because a new Python session would become the active one.
    nanos_session = spark._jsparkSession.cloneSession()
    nanos_session.conf().set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.schema(nanos_session.read().parquet(path).schema().toDDL()).parquet(
        path
    )
    nanos_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "bigint" and name.lower().endswith("_datetime")
    ]
    return df.withColumns(
        {
            name: micros_to_timestamp(_round_to_micros(F.col(name)))
            for name in nanos_columns
        }
    )


def _round_to_micros(nanos: Column) -> Column:
    """Round nanoseconds to the nearest microsecond, with ties going to the later one.

    ``div`` truncates toward zero, including for negative (pre-1970) values.
    """
    return F.call_function("div", nanos, F.lit(1000)) + F.floor(
        (nanos % 1000 + 500) / 1000
    )
