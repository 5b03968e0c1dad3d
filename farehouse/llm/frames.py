"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.runtime import stored

BROADCAST_BYTES = 32 << 20
DIGEST_BYTES = 32
COPIES_AT_ONCE = 10_000

_HOT_HASHES, _HOT_FROM = 4096, 1000


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(id_col: str = "doc_id", text: str = "text") -> Column:
    """Build a non-null row key: the SHA-256 of the text followed by the id.

    An id alone may be null or duplicated, and a row number may change when a task is retried.
    Rows share a key only if both their id and text match.
    """
    digest = F.unhex(F.sha2(text_bytes(text), 8 * DIGEST_BYTES))
    return F.concat(digest, text_bytes(F.col(id_col).cast("string")))


def key_digest(key: str = "key") -> Column:
    """Extract the text's SHA-256 digest from a ``row_key``."""
    return F.substring(key, 1, DIGEST_BYTES)


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``row_key`` and anti-join with ``keys.key``, keeping all columns.

    Up to ``BROADCAST_BYTES`` of keys are broadcast to avoid shuffling the texts. Larger key sets
    use a shuffled hash join. Texts are sorted only if there are duplicate ids, so that duplicate
    rows are dropped before any shuffle.
    """
    drop_keys = stored(keys.select("key"))
    key_bytes = drop_keys.agg(F.zeroifnull(F.sum(F.length("key")))).first()[0]
    drop_keys = drop_keys.hint(
        "broadcast" if key_bytes <= BROADCAST_BYTES else "shuffle_hash"
    )
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    if has_duplicates(docs, "doc_id"):
        keyed = keyed.dropDuplicates(["key"])
    return keyed.join(drop_keys, "key", "left_anti").select("doc.*")


def chunk_bytes(content: str, size: int) -> Column:
    """Split a binary column into chunks of ``size`` bytes. The last may be shorter or empty."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(content, start, size))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(rows: DataFrame, hash_col: Column) -> Column:
    """Return a predicate matching up to ``_HOT_HASHES`` of the most frequent ``hash_col`` values.

    Salting only these hot keys is cheaper than ``salted_join`` for wide or very large inputs.
    """
    frequent_hashes = (
        rows.groupBy(hash_col.alias("hash")).count().filter(F.col("count") >= _HOT_FROM)
    )
    hot_hashes = frequent_hashes.orderBy(F.desc("count"), "hash").take(_HOT_HASHES)
    return hash_col.isin([value for value, _ in hot_hashes])


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add a unique ``_row`` id, materialized so that it stays stable after executor loss.

    Use it to salt rows that are otherwise indistinguishable, such as those without an id.
    """
    return stored(rows.withColumn("_row", F.monotonically_increasing_id()))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, salting to handle skew.

    The salt is a hash of the ``spread_by`` column and spreads each key across all partitions. A
    ``lookup`` row is replicated only for the salts its key uses, so rare keys add no extra rows.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), get_shuffle_partitions(rows))
    )
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def has_duplicates(rows: DataFrame, column: str) -> bool:
    """Check ``column`` for duplicates, treating nulls as equal. No other column is read."""
    counts = rows.groupBy(F.col(column).alias("value")).count()
    return not counts.filter("count > 1").isEmpty()


def rehash_duplicates(rows: DataFrame, hash_col: str) -> DataFrame:
    """Rehash duplicate values in ``hash_col`` so that each row gets its own value.

    One row per group keeps the value, and the others hash it with their row number. Groups are
    salted, counted and then numbered in parallel, so they can be of any size. A group always gets
    the same set of values, but which row gets which depends on the input order.
    """
    salt = F.pmod(F.xxhash64("_row"), get_shuffle_partitions(rows))
    salted = with_row_numbers(rows).withColumn("_salt", salt)
    keys = [hash_col, "_salt"]
    running_count = F.sum("count").over(Window.partitionBy(hash_col).orderBy("_salt"))
    offsets = (
        salted.groupBy(keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("_before"))
    )
    local_rank = F.row_number().over(Window.partitionBy(keys).orderBy("_row"))
    numbered = salted.join(offsets, keys).withColumn(
        "_number", F.col("_before") + local_rank
    )
    new_hash = F.when(F.col("_number") > 1, F.xxhash64("_number", hash_col)).otherwise(
        F.col(hash_col)
    )
    return numbered.withColumn(hash_col, new_hash).select(*rows.columns)


def repeat_rows(rows: DataFrame, count_col: str, *, spread: bool = False) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index column.

    Intermediate arrays are capped at ``COPIES_AT_ONCE`` elements. If ``spread`` is true, the
    batches of copies are also repartitioned so that one row is exploded across many tasks.
    """
    last_index = F.col(count_col).cast("long") - 1
    batches = rows.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_AT_ONCE)))
    )
    if spread:
        batches = batches.repartition(get_shuffle_partitions(rows))
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (COPIES_AT_ONCE - 1), last_index)
    )
    return batches.withColumn("copy", F.explode(copy_indices)).drop("_first")
