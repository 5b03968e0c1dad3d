import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.llm import batches, frames
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    sorted_tuples,
    get_physical_plan,
    generate_edge_case_texts,
    split_words,
)


def test_word_batch_splits_on_ascii_whitespace():
    texts = [text.lower() for text in generate_edge_case_texts(500)]
    words = batches.Words.of(pa.array(["skipped", *texts], pa.large_string())[1:])
    assert words.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert words.values.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]


def test_text_slices_cover_input_without_splitting_texts():
    texts = ["", "abcd", "efgh", "x" * 50, "", "ij", "klmnopqrs"]
    chunks = [
        texts[text_slice] for text_slice in batches.text_slices(pa.array(texts), 10)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2


def test_word_cache_recomputes_only_when_full(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 25)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = batches.WordMemo(compute_lengths)
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    for _ in range(2):
        assert cache(pa.array(["ccc", "bb", "a", "ccc"])).to_pylist() == [3, 2, 1, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_sanitize_utf8_replaces_invalid_bytes(spark):
    # Deliberately invalid UTF-8.
    df = make_df(spark, text=[b"ab\xffc"]).select(F.col("text").cast("string"))
    assert df.select(batches.sanitize_utf8()).first()[0] == "ab\ufffdc"


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) as k"
    )
    lookup_df = spark.range(40).selectExpr("id as k", "-id as v")
    for how in ("inner", "left"):
        joined_df = frames.salted_join(
            skewed_df, lookup_df, ["k"], spread_by="id", how=how
        )
        assert sorted_tuples(joined_df) == sorted_tuples(
            skewed_df.join(lookup_df, "k", how)
        )


def test_repeat_rows_emits_all_copies_across_batches(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_AT_ONCE", 3)
    repeated_df = frames.repeat_rows(
        make_df(spark, n=[0, 1, 3, 7, None]), "n", spread=True
    )
    expected = [(n, copy) for n in (1, 3, 7) for copy in range(n)]
    assert sorted(values(repeated_df, "n", "copy")) == expected


def test_has_duplicates_treats_nulls_as_equal(spark):
    df = make_df(spark, count=[1, 2, None], value=[None, 2, None])
    assert not frames.has_duplicates(df, "count") and frames.has_duplicates(df, "value")


def test_rehash_duplicates_assigns_unique_hashes_regardless_of_partitioning(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) as lot", "id as count")
    rehashed = values(frames.rehash_duplicates(df, "lot"), "lot", "count")
    hashes = {row_hash for row_hash, _ in rehashed}
    assert len(hashes) == 900 and hashes >= set(values(df, "lot"))
    assert sorted(row_id for _, row_id in rehashed) == list(range(900))
    assert (
        set(values(frames.rehash_duplicates(df.repartition(5), "lot"), "lot")) == hashes
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_drop_documents_uses_hash_join_without_sort(spark, monkeypatch, limit, join):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    docs = documents(spark, [(1, "same"), (2, "same"), (3, None), (None, "other")])
    keys_df = docs.filter("doc_id in (1, 3)").select(frames.row_key().alias("key"))
    remaining_df = frames.drop_documents(docs, keys_df)
    assert join in get_physical_plan(remaining_df) and "Sort" not in get_physical_plan(
        remaining_df
    )
    for df in (remaining_df, frames.drop_documents(docs.union(docs), keys_df)):
        assert sorted_tuples(df.select("doc_id", "text")) == [
            (2, "same"),
            (None, "other"),
        ]
