"""Incremental table updates that rewrite only the partitions affected by a batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.functions.months import validate_month
from farehouse.operators.relational import BROADCAST_ROWS, join_dimension
from farehouse.runtime import cached
from farehouse.sources.tables import (
    NULL_PARTITION,
    FileSet,
    CommitMetadata,
    Table,
    partition_of,
)

# Once a partition has this many folders, the smaller ones are compacted.
MAX_FOLDERS = 16


def get_latest_month(table: Table) -> str | None:
    """Return the latest month in a table partitioned by month or day, or ``None`` if empty."""
    return max(
        (partition[: len("YYYY-MM")] for partition in table.partitions()), default=None
    )


def incremental_slice(df: DataFrame, start_month: str | None) -> DataFrame:
    """Return rows with ``source_month >= start_month``, or all rows if it is ``None``."""
    return (
        df
        if start_month is None
        else df.filter(F.col("source_month") >= validate_month(start_month))
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema``: add missing columns as null, drop extra ones and cast types."""
    existing_columns = set(df.columns)
    exprs = {
        name: F.col(name) if name in existing_columns else F.lit(None)
        for name in schema.names
    }
    return df.select(
        [exprs[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def upsert_by_key(
    table: Table,
    batch_df: DataFrame,
    key: str,
    metadata: CommitMetadata | None = None,
    grouped: bool = False,
) -> None:
    """Upsert ``batch_df``, replacing existing rows with the same ``key`` and keeping all others.

    The key must determine a row's partition, as a trip's key determines its day and month. The
    batch is written first and its keys are read back, so it is computed only once; the result is
    committed atomically. If the batch's schema differs from the table's, every partition is
    migrated to it. A batch that is already ``grouped`` is written without a shuffle.
    """
    new_files = table.write(batch_df, grouped=grouped)
    base = table.latest()
    if base is None:
        table.publish(new_files, metadata)
        return
    affected_files = (
        base.files.only(new_files.partitions)
        if new_files.fits(base.files)
        else base.files
    )
    same_partitioning = affected_files.partition_by == new_files.partition_by
    overlapping_files = (
        affected_files.only(new_files.partitions)
        if same_partitioning
        else affected_files
    )
    if overlapping_files.folders:
        existing_df = align_to_schema(table.scan(overlapping_files), new_files.schema)
        update_files = (
            new_files.only(overlapping_files.partitions)
            if same_partitioning
            else new_files
        )
        retained_df = existing_df.join(
            table.scan(update_files).select(key), key, "left_anti"
        )
        new_files += table.write(retained_df.select(new_files.schema.names))
    if (files_to_migrate := affected_files - overlapping_files).folders:
        # These files cannot contain any batch keys, so they only need the schema change.
        new_files += table.write(
            align_to_schema(table.scan(files_to_migrate), new_files.schema),
            grouped=True,
        )
    table.publish_change(new_files, affected_files.partitions, metadata, base)


def upsert_min_by_key(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    near: str,
    by: Sequence[str] = (),
    grouped: bool = False,
) -> set[str]:
    """Upsert ``batch_df``, keeping the row that sorts first on ``by`` for each key.

    The batch must have one row per key, and the keys must determine a row's partition and its value
    in the pruning column ``near``, such as its hour. The batch is written first, without a shuffle
    if it is already ``grouped``. Its keys are then compared with existing rows that share its
    partitions and ``near`` values. New keys are appended, and a row that does not sort before the
    existing one is dropped, so the upsert is idempotent. A folder is rewritten only if it contains
    a superseded row or needs compaction. Returns the partitions present in the batch.
    """
    base = table.latest()
    new_files = table.write(batch_df, grouped=grouped)
    if base is None:
        return table.publish(new_files).files.partitions
    existing_files = base.files.only(new_files.partitions)
    if not existing_files.folders:
        if new_files.folders:
            table.publish(new_files + base.files, base=base)
        return new_files.partitions

    with cached(
        _find_superseded_rows(
            table,
            existing_files,
            new_files.only(existing_files.partitions),
            keys,
            near,
            by,
        )
    ) as superseded_df:

        def scan_retained_rows(files: FileSet) -> DataFrame:
            df = join_dimension(
                _scan_with_folder(table, files),
                superseded_df,
                superseded_df.columns,
                "left_anti",
            )
            return df.select(batch_df.columns)

        superseded_counts = dict(superseded_df.groupBy("_folder").count().collect())
        to_compact = replace(
            existing_files,
            folders=tuple(_select_folders_to_compact(table, existing_files)),
        )
        folders = {
            *superseded_counts,
            *to_compact.folders,
            *new_files.only(to_compact.partitions).folders,
        }
        to_rewrite = replace(existing_files, folders=tuple(sorted(folders)))
        if (new_files - to_rewrite).folders or not scan_retained_rows(
            new_files
        ).isEmpty():
            files = (new_files - to_rewrite) + (base.files - to_rewrite)
            if folders:
                skip_shuffle = (
                    not to_compact.folders
                    and sum(superseded_counts.values()) <= BROADCAST_ROWS
                )
                files += table.write(
                    scan_retained_rows(to_rewrite), grouped=skip_shuffle
                )
            table.publish(files, base=base)
    table.abandon(to_rewrite - existing_files)
    return new_files.partitions


def compact_small_folders(table: Table) -> None:
    """Compact the small folders that accumulate in partitions with frequent appends."""
    base = table.current()
    to_compact = replace(
        base.files, folders=tuple(sorted(_select_folders_to_compact(table, base.files)))
    )
    if to_compact.folders:
        df = table.scan(to_compact).hint("rebalance", to_compact.partition_by)
        table.publish(table.write(df) + (base.files - to_compact), base=base)


def _select_folders_to_compact(table: Table, files: FileSet) -> set[str]:
    """Select folders to compact in partitions that have at least ``MAX_FOLDERS`` folders.

    Folders over twice the median size are skipped. This limits write amplification: a row is
    rewritten only as often as its folder can multiply in size.
    """
    folder_counts = Counter(map(partition_of, files.folders))
    selected = set()
    for partition in (p for p in folder_counts if folder_counts[p] >= MAX_FOLDERS):
        sizes = {
            folder: sum(table.file_sizes(replace(files, folders=(folder,))))
            for folder in files.only([partition]).folders
        }
        selected |= {
            folder
            for folder, size in sizes.items()
            if size <= 2 * median(sizes.values())
        }
    return selected


def _find_superseded_rows(
    table: Table,
    existing_files: FileSet,
    new_files: FileSet,
    keys: Sequence[str],
    near: str,
    by: Sequence[str],
) -> DataFrame:
    """Return each key found in both file sets, with the ``_folder`` of the row to drop."""

    def scan_candidates(files: FileSet, other_files: FileSet) -> DataFrame:
        pruning_values_df = table.scan(other_files).select(near).distinct()
        df = join_dimension(
            _scan_with_folder(table, files), pruning_values_df, near, "left_semi"
        )
        return df.select(*keys, _sort_key(by).alias("_rank"), "_folder")

    # Force a sort-merge join. Spark estimates size from the compressed files and would broadcast
    # twenty times as much data as it expects.
    new_df = scan_candidates(new_files, existing_files).hint("merge").alias("new")
    matched_df = new_df.join(
        scan_candidates(existing_files, new_files).alias("old"), list(keys)
    )
    superseded_folder = F.expr("if(new._rank < old._rank, old._folder, new._folder)")
    return matched_df.select(*keys, superseded_folder.alias("_folder"))


def _scan_with_folder(table: Table, files: FileSet) -> DataFrame:
    folder = F.concat(
        F.lit("write="),
        "write",
        F.lit(f"/{files.partition_by}="),
        _partition_value(files),
    )
    return table.scan(files, with_write=True).withColumn("_folder", folder)


def _sort_key(by: Sequence[str]) -> Column:
    """Return a struct that orders rows by the ``by`` columns, nulls last."""
    return F.struct(
        F.lit(0), *(expr for name in by for expr in (F.isnull(name), F.col(name)))
    )


def _partition_value(files: FileSet) -> Column:
    return F.ifnull(F.col(files.partition_by).cast("string"), F.lit(NULL_PARTITION))
