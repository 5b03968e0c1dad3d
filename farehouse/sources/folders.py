"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import FolderMissing

# Spark includes the same UUID in the name of every file written by a job.
_JOB_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# Snappy, Spark's default, does not compress hex keys, which make up half of the fact table.
_COMPRESSION = "zstd"


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def required(self) -> Folder:
        """Return this folder or raise ``FolderMissing``, so a mistyped path is not read as empty."""
        if not self._files.exists(self._location):
            raise FolderMissing(f"There is no folder {self.path}.")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        return sorted(self._statuses())

    def modified_times(self) -> dict[str, int]:
        """Return the modification time of each non-hidden entry, in epoch milliseconds."""
        return {
            name: status.getModificationTime()
            for name, status in self._statuses().items()
        }

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file."""
        return {name: status.getLen() for name, status in self._statuses().items()}

    def row_count(self) -> int:
        """Sum the footer row counts of all non-hidden files, which must be Parquet."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        input_file = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        total_rows = 0
        for status in self._statuses().values():
            with closing(
                reader.open(input_file.fromStatus(status, hadoop_conf))
            ) as file:
                total_rows += file.getRecordCount()
        return total_rows

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def address(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._files.makeQualified(self._entry(name)).toString()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if new_name in self or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def make_temporary(self, name: str) -> Folder:
        """Create a subfolder that is deleted when the application exits."""
        if name in self:
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self / name

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)

    def _statuses(self) -> dict:
        if not self._files.exists(self._location):
            return {}
        statuses = {
            item.getPath().getName(): item
            for item in self._files.listStatus(self._location)
        }
        return {
            name: item
            for name, item in statuses.items()
            if not name.startswith(("_", "."))
        }


class OutputFolder(Folder):
    """A new, uniquely named Spark output folder. Only this folder type supports discarding data.

    It cannot be reopened by path, so only the run that created it can delete its files.
    """

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._parts: dict[str, str] = {}
        self._job_ids: set[str] = set()
        self._job_path = self.path

    def write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        """Write ``df`` as Parquet and return the output folders, relative to the parent."""
        df.write.parquet(self.path, partitionBy=partition_by, compression=_COMPRESSION)
        return self._record(self.names() if partition_by else [""])

    def write_partition(self, df: DataFrame, partition_dir: str) -> list[str]:
        """Like ``write``, for rows that all belong in the subfolder ``partition_dir``.

        Writing directly to the subfolder avoids Spark's per-task sort on the partition column.
        """
        self._job_path = (self / partition_dir).path
        df.write.parquet(self._job_path, compression=_COMPRESSION)
        return self._record([partition_dir])

    def discard(self, folders: Collection[str]) -> list[str]:
        """Delete this write's files from ``folders`` and return the affected folder names.

        Files from other writers are preserved, along with the folders that contain them.
        """
        discarded = [name for name in self._parts if name in folders]
        for name in discarded:
            self._clear(self / self._parts[name])
            del self._parts[name]
        if discarded and not self._parts:
            self._clear(self)
        return discarded

    def _record(self, subdirs: list[str]) -> list[str]:
        self._parts = {
            f"{self.name}/{subdir}".rstrip("/"): subdir for subdir in subdirs
        }
        if subdirs:
            self._job_ids = set(
                _JOB_ID_PATTERN.findall(" ".join((self / subdirs[0]).names()))
            )
        return list(self._parts)

    def _clear(self, folder: Folder) -> None:
        if not self._files.exists(folder._location):
            return
        job_files = [
            name
            for name in folder.names()
            if self._job_ids.intersection(_JOB_ID_PATTERN.findall(name))
        ]
        if folder.path == self._job_path:
            job_files.append("_SUCCESS")
        for name in job_files:
            self._files.delete(folder._entry(name), False)
        if not len(self._files.listStatus(folder._location)):
            self._files.delete(folder._location, False)
