"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers and loses the old data if
the job fails. Instead, each change is written to a new folder and committed with a small manifest
that lists the folders in the table::

    yellow_trips/data/write=3f9c.../source_month=2024-01/part-....parquet
    yellow_trips/data/write=b27e.../source_month=2024-02/part-....parquet
    yellow_trips/versions/0000000002.json

Replacing or dropping a month leaves other months untouched, uncommitted writes are invisible to
readers, and a DataFrame stays pinned to the snapshot it was read from. Call ``Table.reclaim`` to
delete superseded data written by this run; ``Table.superseded_folders`` lists the rest for a
retention policy to clean up. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.errors import TableMissing, WriteConflict
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.folders import Folder, OutputFolder

CommitMetadata = Mapping[str, Any]

# The partition value Spark uses when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from plain Parquet at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and clustering of a table's data files.

    ``partition_by`` is the unit of overwrite, a month or a date. Rows are shuffled by the first
    ``cluster_by`` column and sorted by all of them, so filters on these columns can skip most data
    using Parquet statistics. ``by_range`` uses range partitioning to extend the order across files,
    at the cost of computing the input twice to sample range bounds. If the input lacks the
    partition column, ``derived_as`` is its SQL expression, and the column is hidden from readers.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    by_range: bool = False
    derived_as: str | None = None

    def arrange(
        self, rows: DataFrame, tasks: int | None = None, grouped: bool = False
    ) -> DataFrame:
        """Repartition and sort ``rows`` for writing. Skewed keys are split across tasks.

        For input that is already clustered, skip the shuffle by setting ``grouped`` to keep its
        partitioning, or ``tasks`` to coalesce it to that many partitions.
        """
        if self.derived_as:
            rows = rows.withColumn(self.partition_by, F.expr(self.derived_as))
        if tasks:
            rows, grouped = rows.coalesce(tasks), True
        if not self.cluster_by:
            return rows
        sort_columns = dict.fromkeys(
            filter(None, (self.partition_by, *self.cluster_by))
        )
        return (rows if grouped else self._regroup(rows)).sortWithinPartitions(
            *sort_columns
        )

    def _regroup(self, rows: DataFrame) -> DataFrame:
        if not self.by_range:
            return rows.hint("rebalance", self.cluster_by[0])
        # Add a positional ID as a tiebreaker so duplicate rows can be split across ranges.
        with_id_df = rows.withColumn("_origin", F.monotonically_increasing_id())
        return with_id_df.repartitionByRange(*self.cluster_by, "_origin").drop(
            "_origin"
        )


@dataclass(frozen=True)
class FileSet:
    """Folders of one table that share a schema, as paths relative to its ``data`` folder."""

    schema: StructType
    partition_by: str | None
    folders: tuple[str, ...]

    @property
    def partitions(self) -> set[str]:
        """The values of all non-empty partitions, as strings."""
        return {partition_of(folder) for folder in self.folders}

    def only(self, partitions: Collection[str]) -> FileSet:
        """Return a file set restricted to ``partitions``."""
        selected = tuple(
            folder for folder in self.folders if partition_of(folder) in partitions
        )
        return replace(self, folders=selected)

    def without(self, partitions: Collection[str]) -> FileSet:
        """Return a file set that excludes ``partitions``."""
        return self.only(self.partitions.difference(partitions))

    def fits(self, other: FileSet) -> bool:
        """Return whether both file sets have the same columns, types and partition column."""
        same_schema = self.schema.simpleString() == other.schema.simpleString()
        return same_schema and self.partition_by == other.partition_by

    def __add__(self, other: FileSet) -> FileSet:
        if other.folders and not self.fits(other):
            raise ValueError(
                "The rows differ from the stored ones in columns or partitioning."
            )
        return replace(self, folders=self.folders + other.folders)

    def __sub__(self, other: FileSet) -> FileSet:
        excluded = set(other.folders)
        return replace(
            self, folders=tuple(name for name in self.folders if name not in excluded)
        )


def partition_of(folder: str) -> str:
    """Extract the partition value from a data folder's relative path."""
    return folder.partition("/")[2].partition("=")[2]


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot, with its commit metadata in ``notes``."""

    number: int
    files: FileSet
    notes: CommitMetadata


class Table:
    """A versioned table at ``path``. ``on_publish`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        on_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self._on_publish = on_publish
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._latest: TableVersion | None = None
        self._written: list[OutputFolder] = []

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        cached_version = self._latest
        number = cached_version.number if cached_version else self._highest_listed()
        while _version_filename(number + 1) in self._versions:
            number += 1
        if number and (cached_version is None or number > cached_version.number):
            cached_version = self._latest = self.version(number)
        return cached_version

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.latest() is not None

    def current(self) -> TableVersion:
        """Return the latest committed version, or raise ``TableMissing`` if there is none."""
        version = self.latest()
        if version is None:
            raise TableMissing(
                f"{self.path} is not built yet. Load data and run the build first."
            )
        return version

    def version(self, number: int) -> TableVersion:
        """Load version ``number`` from its manifest. Version numbers start at 1."""
        manifest = json.loads(self._versions.read_text(_version_filename(number)))
        schema = StructType.fromJson(manifest["schema"])
        files = FileSet(schema, manifest["partition_by"], tuple(manifest["folders"]))
        return TableVersion(number, files, manifest["notes"])

    def versions(self) -> Iterator[TableVersion]:
        """Iterate over all committed versions, newest first."""
        latest_number = self.current().number if self.exists() else 0
        return (self.version(number) for number in range(latest_number, 0, -1))

    def partitions(self) -> set[str]:
        """Return the values of the current non-empty partitions, without scanning data."""
        return self.current().files.partitions if self.exists() else set()

    def keep_stored_partitioning(self) -> None:
        """Override the layout's partition column with that of the existing table, if any."""
        if self.exists():
            self.layout = replace(
                self.layout, partition_by=self.current().files.partition_by
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``."""
        files = self.current().files
        return self.scan(files if partitions is None else files.only(partitions))

    def scan(self, files: FileSet, with_write: bool = False) -> DataFrame:
        """Read ``files``, committed or not. ``with_write`` adds a column with the write ID."""
        schema = StructType(list(files.schema))
        if with_write:
            schema.add("write", "string")
        if not files.folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(
            *(f"{self._data.path}/{folder}" for folder in files.folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def read_notes(self, key: str, schema: StructType) -> DataFrame:
        """Read commit metadata ``key`` from every version that has it, as rows of ``schema``."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        read_schema = (
            StructType()
            .add("number", "long")
            .add("notes", StructType().add(key, schema))
        )
        versions_df = self.spark.read.schema(read_schema).json(self._versions.path)
        # Without the version filter, Spark treats earlier and later reads as the same plan.
        history_df = versions_df.filter(F.col("number") <= self.current().number)
        return history_df.filter(F.col(f"notes.{key}").isNotNull()).select(
            f"notes.{key}.*"
        )

    def file_sizes(self, files: FileSet) -> list[int]:
        """Return the size in bytes of each data file in ``files``, from file system metadata."""
        return [
            size
            for folder in files.folders
            for size in (self._data / folder).sizes().values()
        ]

    def row_count(self, files: FileSet) -> int:
        """Count the rows in ``files`` from Parquet footers, without scanning data."""
        return sum((self._data / folder).row_count() for folder in files.folders)

    def scan_storage(self) -> DataFrame:
        """Read all of the table's data files, including those not in the current version."""
        return self.scan(
            replace(self.current().files, folders=tuple(self._data.names()))
        )

    def write(
        self, rows: DataFrame, tasks: int | None = None, grouped: bool = False
    ) -> FileSet:
        """Write ``rows`` to a new folder. They are invisible to readers until committed."""
        output = OutputFolder(self._data, "write=")
        partition_column = self.layout.partition_by
        folders = output.write(
            self.layout.arrange(rows, tasks, grouped), partition_column
        )
        self._written.append(output)
        return FileSet(rows.schema, partition_column, tuple(folders))

    def rewrite(self, files: FileSet, tasks: int) -> FileSet:
        """Rewrite a single partition's ``files`` to a new folder, coalesced to ``tasks`` tasks."""
        (subdir,) = {folder.partition("/")[2] for folder in files.folders}
        df = self.layout.arrange(self.scan(files), tasks)
        output = OutputFolder(self._data, "write=")
        folders = output.write_partition(
            df.drop(files.partition_by) if subdir else df, subdir
        )
        self._written.append(output)
        return replace(files, folders=tuple(folders))

    def abandon(self, files: FileSet) -> None:
        """Delete ``files`` that were written by this instance and will not be committed."""
        to_delete = set(
            (files - self.current().files if self.exists() else files).folders
        )
        for output in self._written:
            output.discard(to_delete)

    def publish(
        self,
        files: FileSet,
        notes: CommitMetadata | None = None,
        base: TableVersion | None = None,
    ) -> TableVersion:
        """Atomically commit ``files`` as the full table contents, with ``notes`` as metadata.

        If ``files`` were derived from version ``base`` and another job has committed since,
        raise ``WriteConflict`` to prevent a lost update.
        """
        base = base or self.latest()
        number = base.number + 1 if base else 1
        manifest = {
            "number": number,
            "schema": files.schema.jsonValue(),
            "partition_by": files.partition_by,
            "folders": files.folders,
            "notes": dict(notes or {}),
        }
        try:
            self._versions.create_text(_version_filename(number), json.dumps(manifest))
        except FileExistsError as error:
            raise WriteConflict(
                f"Another job has changed {self.path}. Run again."
            ) from error
        if self._on_publish:
            self._on_publish()
        return TableVersion(number, files, manifest["notes"])

    def publish_change(
        self,
        added: FileSet,
        dropped: Collection[str] = (),
        notes: CommitMetadata | None = None,
        base: TableVersion | None = None,
    ) -> TableVersion:
        """Remove the ``dropped`` partitions and append the ``added`` files in a single commit."""
        base = base or self.latest()
        return self.publish(
            added + base.files.without(dropped) if base else added, notes, base
        )

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        self.publish(self.write(rows, grouped=grouped), notes)

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop ``partitions`` from the table, ignoring any that do not exist."""
        base = self.latest()
        if base and base.files.partitions.intersection(partitions):
            self.publish(base.files.without(partitions), base=base)

    def superseded_folders(self, grace: timedelta) -> list[str]:
        """List folders that were replaced or dropped at least ``grace`` ago and still exist.

        They are safe to delete while jobs run, provided no read outlasts the grace period.
        """
        existing = (
            folder for folder in sorted(self._superseded(grace)) if folder in self._data
        )
        return [f"{self._data.path}/{folder}" for folder in existing]

    def reclaim(self, grace: timedelta) -> list[str]:
        """Delete the ``superseded_folders`` written by this instance and return their paths.

        The library never deletes data written by an earlier run.
        """
        superseded = self._superseded(grace)
        deleted = [
            name for output in self._written for name in output.discard(superseded)
        ]
        return [f"{self._data.path}/{folder}" for folder in deleted]

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version, including in-progress writes."""
        used = set(self.current().files.folders) if self.exists() else set()
        partly_used = {folder.partition("/")[0] for folder in used} - used
        folders = []
        for write_dir in self._data.names():
            subdirs = (
                (self._data / write_dir).names() if write_dir in partly_used else []
            )
            folders += [f"{write_dir}/{subdir}" for subdir in subdirs] or [write_dir]
        return [
            f"{self._data.path}/{folder}" for folder in folders if folder not in used
        ]

    def _superseded(self, grace: timedelta) -> set[str]:
        cutoff = (time.time() - grace.total_seconds()) * 1000
        commit_times = self._versions.modified_times()
        expired = set()
        retained = set()
        within_grace = True
        for version in self.versions():
            (retained if within_grace else expired).update(version.files.folders)
            within_grace &= (
                commit_times.get(_version_filename(version.number), cutoff + 1) > cutoff
            )
        return expired - retained

    def _highest_listed(self) -> int:
        return max(
            (int(name.removesuffix(".json")) for name in self._versions.names()),
            default=0,
        )


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"
