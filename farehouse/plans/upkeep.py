"""Table maintenance: compact the small files left by frequent writes to keep reads fast."""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import partial

from farehouse.plans.warehouse import LOAD_NOTE
from farehouse.runtime import iter_concurrently
from farehouse.sources.tables import FileSet, Table

TARGET_FILE_BYTES = 128 << 20


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Collection[str] | None = None,
) -> list[str]:
    """Compact fragmented partitions into files of about ``target_bytes`` and return their names.

    A partition is fragmented if its size divided by (file count - 1) is under a quarter of the
    target. Each is committed separately, so an interrupted run keeps its progress. Other
    partitions are left unchanged. If ``partitions`` is omitted, all partitions are checked.
    """
    if target_bytes < 1:
        raise ValueError("The target size must be positive.")
    base = table.latest()
    if base is None:
        return []
    candidates = sorted(
        (base.files if partitions is None else base.files.only(partitions)).partitions
    )
    tasks = [
        partial(_compact_files, table, base.files.only([p]), target_bytes)
        for p in candidates
    ]
    # The data is unchanged, so keep its lineage metadata. Drop the load entry: this is not a load.
    metadata = {key: value for key, value in base.notes.items() if key != LOAD_NOTE}
    compacted_partitions = []
    for partition, compacted_files in zip(
        candidates, iter_concurrently(table.spark, tasks)
    ):
        if compacted_files:
            base = table.publish_change(compacted_files, [partition], metadata, base)
            compacted_partitions.append(partition)
    return compacted_partitions


def _compact_files(table: Table, files: FileSet, target_bytes: int) -> FileSet | None:
    """Rewrite ``files`` into fewer files, or return ``None`` if no compaction is needed.

    Larger files compress better, sometimes enough to require another compaction pass.
    """
    compacted = None
    while (
        len(sizes := table.file_sizes(compacted or files))
        > 1 + 4 * sum(sizes) / target_bytes
    ):
        compacted = table.rewrite(
            compacted or files, math.ceil(sum(sizes) / target_bytes)
        )
    return compacted
