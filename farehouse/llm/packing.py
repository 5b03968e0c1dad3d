"""Pack tokenized documents into training sequences using minimum bin slack.

``chunk_documents`` tokenizes and splits documents, ``pack_chunks`` assigns chunks to sequences, and
``assemble_sequences`` concatenates and pads them. Only the length histogram (at most ``capacity``
rows) is collected to the driver. The resulting plan positions the n-th chunk of each length, so
packing is global across the corpus and independent of its partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.building import array_literal
from farehouse.llm.bin_slack import plan_runs
from farehouse.llm.frames import (
    chunk_bytes,
    build_hot_key_predicate,
    get_shuffle_partitions,
)
from farehouse.llm.token_ids import ID_TYPE, tokenize_documents
from farehouse.runtime import stored

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids")

_ID_BYTES = ID_TYPE.itemsize
_RUNS_SCHEMA = "length long, first_rank long, pieces long, windows long, position long, wraps boolean"


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | Path = TOKENIZER,
    capacity: int = CAPACITY,
    end_id: int = 1,
) -> DataFrame:
    """Split documents into chunks with ``PIECE_COLUMNS``; see ``tokenize_documents`` for ``ids``.

    Each document is encoded as its token IDs plus ``end_id``. Only documents over ``capacity`` are
    split, into full chunks and a remainder. Null or empty text produces one single-token chunk.
    Duplicates and rows with a null ID are processed normally. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    encoded = tokenize_documents(docs, tokenizer, end_id)
    with_counts = encoded.withColumn(
        "doc_tokens", (F.length("all_ids") / _ID_BYTES).cast("long")
    )
    exploded_chunks = F.posexplode(chunk_bytes("all_ids", capacity * _ID_BYTES)).alias(
        "part", "ids"
    )
    return with_counts.select("doc_id", "doc_tokens", exploded_chunks).select(
        "doc_id",
        (F.col("part").cast("long") * capacity).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    *,
    max_slack: float = 0.01,
    summary: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from ``chunk_documents``.

    Sequences are numbered from 0 and filled contiguously from offset 0. At most one has an unused
    fraction above ``max_slack``: chunks that cannot be packed that tightly are concatenated and
    split at sequence boundaries. A ``max_slack`` of 1 disables this splitting.

    If given, ``summary`` (such as a checksum) replaces ``ids`` in the result, which avoids shuffling
    the IDs of chunks that cannot be split. Other columns are ignored. Empty input returns no rows.
    """
    key_columns = {
        "hash": F.xxhash64(*PIECE_COLUMNS),
        "row": F.monotonically_increasing_id(),
    }
    chunks = stored(chunks.select(*PIECE_COLUMNS).withColumns(key_columns))
    length_counts = chunks.groupBy(F.coalesce("length", F.lit(0))).count()
    # At most `capacity` lengths are valid, so one extra is enough for the planner to reject them.
    runs = plan_runs(dict(length_counts.take(capacity + 1)), capacity, max_slack)

    ids = F.substring(
        "ids", F.col("skipped") * _ID_BYTES + 1, F.col("taken") * _ID_BYTES
    )
    if summary:
        splittable_lengths = array_literal(
            [run.length for run in runs if run.wraps], "array<long>"
        )
        splittable_ids = F.when(
            F.array_contains(splittable_lengths, F.col("length")), F.col("ids")
        )
        chunks = chunks.withColumns(
            {"summary": summary(F.col("ids")), "ids": splittable_ids}
        )
        ids = F.when(F.col("taken") == F.col("length"), F.col("summary")).otherwise(
            summary(ids)
        )

    plan = F.broadcast(chunks.sparkSession.createDataFrame(runs, _RUNS_SCHEMA))
    assigned = (
        _rank_within_length(chunks)
        .join(plan, "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 and place < pieces")
        .withColumn(
            "position",
            F.expr(
                f"position + place % windows * {capacity} + place div windows * length"
            ),
        )
    )
    head_len = f"least(length, {capacity} - position % {capacity})"
    splits = F.expr(
        f"stack(2, 0L, {head_len}, {head_len}, length - {head_len}) as (skipped, taken)"
    )
    return (
        assigned.select("*", splits)
        .filter("taken > 0")
        .select(
            "doc_id",
            (F.col("start") + F.col("skipped")).alias("start"),
            F.col("taken").alias("length"),
            "doc_tokens",
            ids.alias("ids"),
            F.expr(f"(position + skipped) div {capacity}").alias("sequence_id"),
            F.expr(f"(position + skipped) % {capacity}").alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which a trainer can
    batch as is. Each partition is sorted by hash because sequence IDs follow the packing pattern.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    ).sortWithinPartitions(F.xxhash64("sequence_id"))


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` to each chunk within its ``length``, ordered by ``hash``.

    Each length is bucketed by the hash's leading bits. Buckets are counted and then ranked in
    parallel, so even full-length chunks are spread across tasks. Heavily duplicated chunks (hot
    keys) are salted into their own buckets; it does not matter which duplicate goes to which.
    """
    num_partitions = get_shuffle_partitions(chunks)
    is_hot = build_hot_key_predicate(chunks, F.col("hash"))
    leading_bits = F.shiftright("hash", 64 - num_partitions.bit_length())
    bucket_columns = {
        "hot_hash": F.when(is_hot, F.col("hash")).otherwise(0),
        "range": F.when(is_hot, F.pmod(F.xxhash64("row"), num_partitions)).otherwise(
            leading_bits
        ),
    }
    bucketed = chunks.withColumns(bucket_columns)
    keys = ["length", *bucket_columns]
    running_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(*bucket_columns)
    )
    offsets = (
        bucketed.groupBy(keys)
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy("hash"))
    with_offsets = bucketed.join(offsets.hint("shuffle_hash"), keys)
    return with_offsets.withColumn("rank", F.col("before") + row_number - 1)
