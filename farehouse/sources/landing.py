"""Landing zone sources for files awaiting ingestion, backed by a folder tree or Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.folders import Folder
from farehouse.sources.trip_files import open_trip_file


@dataclass(frozen=True)
class Delivery:
    """A landed file of the ``zones``, ``weather`` or ``trips`` dataset.

    ``month`` comes unvalidated from the sender and may be malformed; zone files have none. ``open``
    returns a trip file's rows with their source column names, or any other file's text as ``body``.
    """

    dataset: str
    name: str
    month: str | None
    open: Callable[[], DataFrame]


class LandingSource(Protocol):
    """Interface for listing landed files."""

    def deliveries(self, dataset: str, month: str | None = None) -> list[Delivery]:
        """List landed files of ``dataset`` in arrival order, optionally filtered by ``month``."""


def read_body(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole text file into a single row with one ``body`` column."""
    return spark.read.text(path, wholetext=True).toDF("body")


class LandingFolder:
    """A landing source backed by a folder tree, with files ordered by modification time::

    zones/<any name>.csv
    weather/<YYYY-MM>/<any name>.json
    trips/<YYYY-MM>/<any name>.parquet      (a file, or a folder of part files)
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def deliveries(self, dataset: str, month: str | None = None) -> list[Delivery]:
        """List landed files of ``dataset``, oldest first."""
        folder = self._root / dataset
        if dataset == "zones":
            folders_by_month = {None: folder}
        else:
            folders_by_month = {
                name: folder / name for name in ([month] if month else folder.names())
            }
        landed_files = sorted(
            (modified_at, f"{month_folder.path}/{name}", file_month)
            for file_month, month_folder in folders_by_month.items()
            for name, modified_at in month_folder.modified_times().items()
        )
        read_fn = open_trip_file if dataset == "trips" else read_body
        return [
            Delivery(dataset, path, file_month, partial(read_fn, self._spark, path))
            for _, path, file_month in landed_files
        ]


class LandingTables:
    """A landing source backed by Parquet tables in ``data_dir``.

    ``zone_files``, ``weather_files`` and ``trip_files`` have one row per file. The first two
    include the file's text; the rows of all trip files are in ``trip_file_rows``.
    """

    _LISTINGS = {
        "zones": "zone_files",
        "weather": "weather_files",
        "trips": "trip_files",
    }
    _LISTING_SCHEMA = (
        "file_id bigint, file_month string, landed_at timestamp, "
        "column_names array<string>, body string"
    )

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def listing(self, dataset: str) -> DataFrame:
        """Return one row per landed file of ``dataset``. Columns that do not apply are null."""
        path = f"{self._data_dir}/{self._LISTINGS[dataset]}.parquet"
        return self._spark.read.schema(self._LISTING_SCHEMA).parquet(path)

    @cached_property
    def trip_rows(self) -> DataFrame:
        """The rows of all trip files, each with its ``file_id``."""
        return self._spark.read.parquet(f"{self._data_dir}/trip_file_rows.parquet")

    def deliveries(self, dataset: str, month: str | None = None) -> list[Delivery]:
        """List landed files of ``dataset`` by arrival time, then ID, without reading contents."""
        listing_df = self.listing(dataset)
        if month:
            listing_df = listing_df.filter(F.col("file_month") == month)
        metadata_df = listing_df.select(
            F.unix_micros("landed_at").alias("landed"),
            "file_id",
            "file_month",
            "column_names",
        )
        deliveries = []
        for row in sorted(
            metadata_df.collect(), key=lambda row: (row.landed, row.file_id)
        ):
            if dataset == "trips":
                read_fn = partial(
                    _read_file_rows, self.trip_rows, row.file_id, row.column_names
                )
            else:
                read_fn = partial(_read_file_rows, listing_df, row.file_id, ["body"])
            deliveries.append(
                Delivery(dataset, str(row.file_id), row.file_month, read_fn)
            )
        return deliveries


def _read_file_rows(
    table: DataFrame, file_id: int, column_names: list[str | None]
) -> DataFrame:
    table_columns = {name.lower(): name for name in table.columns}
    matched_columns = (
        name for name in column_names if name and name.lower() in table_columns
    )
    rename_map = {table_columns[name.lower()]: name for name in matched_columns}
    file_df = table.filter(F.col("file_id") == file_id)
    return file_df.selectExpr(*(f"`{name}`" for name in rename_map)).toDF(
        *rename_map.values()
    )


def open_landing(spark: SparkSession, path: str) -> LandingSource:
    """Open the landing zone at ``path``, detecting whether it is table- or folder-backed."""
    if "trip_files.parquet" in Folder(spark, path).required():
        return LandingTables(spark, path)
    return LandingFolder(spark, path)
