import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm.bin_slack import find_best_fill, plan_windows
from farehouse.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from farehouse.llm.queries import packed_pieces
from farehouse.llm.token_ids import TokenEncoder
from farehouse.llm.tokenizer_files import TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_tuples,
    reference_token_ids,
    make_edge_case_docs_df,
    read_docs,
    generate_edge_case_texts,
    with_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 9), max_size=8)


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_all_ids_once(chunks, docs) -> None:
    """Assert that every document token appears in exactly one chunk, at its original position."""
    all_ids = [
        [*ids, 1] for ids in reference_token_ids(TOKENIZER, [text for _, text in docs])
    ]
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    ) == Counter(
        (doc_id, len(ids), *token)
        for (doc_id, _), ids in zip(docs, all_ids)
        for token in enumerate(ids)
    )
    assert all(0 < 4 * chunk.length == len(chunk.ids) for chunk in chunks)


def sequence_sizes(chunks, capacity: int = 2048) -> list[int]:
    """Return each sequence's token count, asserting that its chunks have no gaps or overlaps."""
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 80))
def test_find_best_fill_returns_optimal_subset_sum(histogram, capacity):
    sums = {0}
    for length in Counter(histogram).elements():
        sums |= {total + length for total in sums if total + length <= capacity}
    best_fill = find_best_fill(histogram, capacity)
    assert sum(best_fill.elements()) == max(sums) and best_fill <= Counter(histogram)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_assigns_each_chunk_once_with_bounded_pattern_count(histogram, scale):
    histogram = Counter({length: n * scale for length, n in histogram.items()})
    patterns = list(plan_windows(histogram, 40))
    assigned = Counter()
    for pattern, num_windows in patterns:
        assert sum(Counter(pattern).elements()) <= 40
        assigned.update({length: n * num_windows for length, n in pattern.items()})
    assert assigned == histogram and len(patterns) <= 4 * len(histogram)


def test_minimum_slack_outperforms_first_fit_decreasing():
    assert (
        sum(
            num_windows for _, num_windows in plan_windows({5: 1, 4: 1, 3: 3, 2: 1}, 10)
        )
        == 2
    )


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(tokenizer):
    texts = generate_edge_case_texts(10_000)
    actual = TokenEncoder(TokenizerFile.read(tokenizer), end_id=7).encode_texts(
        pa.array(texts)
    )
    assert actual.to_pylist() == [
        ids_to_bytes([*ids, 7]) for ids in reference_token_ids(tokenizer, texts)
    ]


def test_query_packs_each_token_once_with_little_padding(spark, medium_dir):
    docs = read_docs(medium_dir)
    chunks = pack_chunks(chunk_documents(documents(spark, docs))).collect()
    assert_all_ids_once(chunks, docs)
    sizes = sequence_sizes(chunks)
    assert len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
    assert sum(chunk.start % 2048 > 0 for chunk in chunks) < 0.01 * len(docs)
    expected = [
        (*chunk[:3], zlib.crc32(chunk.ids), chunk[3], *chunk[5:]) for chunk in chunks
    ]
    assert sorted_tuples(packed_pieces(spark, medium_dir)) == sorted_tuples(expected)


def test_packs_edge_case_documents_without_losing_tokens(spark):
    chunks = pack_chunks(
        with_conflicting_columns(chunk_documents(make_edge_case_docs_df(spark)))
    ).collect()
    assert_all_ids_once(chunks, EDGE_CASE_DOCS)
    assert sequence_sizes(chunks)
    assert (
        assemble_sequences(pack_chunks(chunk_documents(documents(spark, [])))).collect()
        == []
    )


def test_splits_poorly_fitting_chunks_to_avoid_padding(spark):
    docs = [
        (doc_id, "a " * (doc_id % 31 if doc_id % 3 == 0 else 16))
        for doc_id in range(3000)
    ]
    chunks_df = chunk_documents(documents(spark, docs), capacity=32)
    unsplit = pack_chunks(chunks_df, capacity=32, max_slack=1).collect()
    assert len(unsplit) == len(docs) and len(sequence_sizes(unsplit, 32)) > 2000

    packed = pack_chunks(chunks_df, capacity=32).collect()
    assert_all_ids_once(packed, docs)
    assert set(sequence_sizes(packed, 32)[:-1]) == {32} and len(packed) < 1.5 * len(
        docs
    )
    checksums_df = pack_chunks(chunks_df.repartition(5), capacity=32, summary=F.crc32)
    expected = [(*chunk[:4], zlib.crc32(chunk.ids), *chunk[5:]) for chunk in packed]
    assert sorted_tuples(checksums_df) == sorted_tuples(expected)


def test_packs_heavily_duplicated_documents_identically_regardless_of_partitioning(
    spark,
):
    docs = [(7, "a b c")] * 1500 + [
        (doc_id, "d " * (doc_id % 9)) for doc_id in range(900)
    ]
    chunks_df = chunk_documents(documents(spark, docs), capacity=32)
    packed = pack_chunks(chunks_df, capacity=32).collect()
    assert_all_ids_once(packed, docs)
    assert sequence_sizes(packed, 32)
    assert sorted_tuples(packed) == sorted_tuples(
        pack_chunks(chunks_df.repartition(5), capacity=32)
    )


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(chunk_documents(documents(spark, [(1, "a " * 8)])), capacity=8)


@pytest.mark.parametrize(("last_words", "padded_to"), [(3, 4), (4, 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, last_words, padded_to):
    docs = documents(spark, [(1, "a " * 12), (2, "b b"), (3, "c " * last_words)])
    packed = pack_chunks(chunk_documents(docs, capacity=16), capacity=16)
    full, last = (
        assemble_sequences(packed, capacity=16, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    (a,), (b,), (c,) = reference_token_ids(TOKENIZER, ["a", "b", "c"])
    assert full[1:] == (16, [1, 2], [0, 13], ids_to_bytes([a] * 12 + [1, b, b, 1]))
    assert last.ids == ids_to_bytes(([c] * last_words + [1] + [9] * 16)[:padded_to])
