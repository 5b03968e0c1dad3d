"""Exact deduplication by deterministic dictionary encoding, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the
``name`` column). Adjacent ids are then paired and encoded in the same way until each text has a
single id. Texts are equal if and only if they end with the same id at the same level. Hashes are
used only for partitioning and row keys; equality is decided on the bytes, so a hash collision
cannot merge two documents. The texts are shuffled once, in rows of bounded size, and each
subsequent level processes about half as many integers.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.frames import (
    chunk_bytes,
    drop_documents,
    key_digest,
    repeat_rows,
    row_key,
    salted_join,
    text_bytes,
)
from farehouse.operators.relational import union_all
from farehouse.runtime import stored

BLOCK_BYTES = 2048

# Number of sort buckets, sized so that each holds a few thousand values at 100 TB.
_BUCKETS = 1 << 24
# Maximum number of hot blocks or pairs to encode through a broadcast dictionary.
_HOT_VALUES = 8192
_HOT_FROM = 100


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Documents with byte-identical text form a group, and the one with the largest id is kept. Null
    text equals the empty string, and null ids sort first. Duplicate rows are all counted and
    returned, but at most one is marked ``kept``. Other columns are ignored, and empty input
    produces empty output.
    """
    members = repeat_rows(_groups(docs, block_bytes), "copies")
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 0)).alias(
            "kept"
        ),
        F.lower(F.hex(key_digest())).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    groups = _groups(docs, block_bytes)
    return drop_documents(
        docs, groups.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``key``, ``doc_id``, ``copies``, ``level`` and ``name`` for each distinct row.

    Together, ``level`` and ``name`` identify the text, but only within this call.
    """
    if block_bytes < 1:
        raise ValueError("A block holds at least one byte.")
    texts = docs.select(row_key().alias("key"), "doc_id", text_bytes().alias("content"))
    values = texts.select(
        "key",
        "doc_id",
        F.lit(1).cast("long").alias("copies"),
        F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1)).alias("width"),
        "content",
    ).select(
        "*",
        F.posexplode(chunk_bytes("content", block_bytes)).alias("position", "value"),
    )

    completed_dfs = []
    for level in count():
        encoded = stored(_dictionary_encode(values.drop("content")))
        completed_dfs.append(
            encoded.filter("width = 1").withColumn("level", F.lit(level))
        )
        pending = encoded.filter("width > 1")
        if pending.isEmpty():
            break
        values = _pair_adjacent_ids(pending)
    grouped = union_all(completed_dfs).groupBy("key", "doc_id", "level", "name")
    return grouped.agg(F.sum("copies").alias("copies"))


def _groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    text_ids = stored(assign_text_ids(docs, block_bytes))
    groups = text_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return salted_join(text_ids, groups, ["level", "name"], spread_by="key")


def _pair_adjacent_ids(encoded: DataFrame) -> DataFrame:
    """Pair adjacent ids to halve each text's sequence. A leftover last id is paired with null."""
    is_left = F.col("position") % 2 == 0
    pairs = encoded.groupBy(
        "key", "doc_id", "width", F.shiftright("position", 1).alias("pair")
    )
    return pairs.agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    ).select(
        "key",
        "doc_id",
        "copies",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.col("pair").alias("position"),
        F.struct("left", "right").alias("value"),
    )


def _dictionary_encode(rows: DataFrame) -> DataFrame:
    """Replace ``value`` with ``name``, an integer id unique to each distinct value.

    An id combines the value's bucket with its rank in that bucket. To avoid skew, hot values are
    assigned negative ids up front and their rows are salted across buckets.
    """
    with_hot_ids = rows.join(
        F.broadcast(_build_hot_value_dictionary(rows)), "value", "left"
    )
    is_hot = F.col("hot_name").isNotNull()
    # Duplicate rows share a key, so only their input partition id distinguishes them.
    salt = F.xxhash64("key", "position", F.spark_partition_id())
    bucket_hash = F.when(is_hot, salt).otherwise(F.xxhash64("value"))
    bucketed = with_hot_ids.withColumns(
        {
            "bucket": F.pmod(bucket_hash, _BUCKETS),
            "value": F.when(~is_hot, F.col("value")),
        }
    )
    rank = F.dense_rank().over(
        Window.partitionBy("bucket").orderBy(F.asc_nulls_last("value"))
    )
    value_id = F.coalesce("hot_name", rank.cast("long") * _BUCKETS + F.col("bucket"))
    return bucketed.withColumn("name", value_id).drop("value", "hot_name", "bucket")


def _build_hot_value_dictionary(rows: DataFrame) -> DataFrame:
    """Return one ``value`` and its negative id, ``hot_name``, for each of the most frequent hashes.

    On a hash collision, only one value is included and the others are encoded by sorting.
    """
    hashed = rows.select(
        "value", F.xxhash64("value").bitwiseOR(-(1 << 63)).alias("hot_name")
    )
    frequent_hashes = (
        hashed.groupBy("hot_name").count().filter(F.col("count") >= _HOT_FROM)
    )
    hot_hashes = frequent_hashes.orderBy(F.desc("count"), "hot_name").limit(_HOT_VALUES)
    hot_values = hashed.join(
        F.broadcast(hot_hashes), "hot_name", "left_semi"
    ).distinct()
    return hot_values.groupBy("hot_name").agg(F.min("value").alias("value"))
