import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farehouse.llm.mixing import (
    mix_sources,
    compute_repetition_rates,
    resample_documents,
)
from farehouse.llm.queries import mixed_documents
from tests.builders import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    read_docs,
)


def poisson_quantile(probability: float, rate: float) -> int:
    k, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        k += 1
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
    return k


def test_copy_counts_match_poisson_quantile_of_row_hash(spark):
    rates = {"rare": 0.2, None: 3.5, "tiny": 900.0, "single": 25_000.0, "unwanted": 0.0}
    sources = ["rare", None] * 300 + ["tiny"] * 5 + ["single", "unwanted", "unlisted"]
    docs = documents(
        spark, [(doc_id, "text") for doc_id in range(len(sources))], sources
    )
    hashes = values(
        docs.withColumn("draw", F.xxhash64(F.lit(7), "doc_id", "text")), "draw"
    )
    expected = Counter(
        {
            doc_id: poisson_quantile(
                (row_hash % 2**64 >> 11) / 2**53, rates.get(source, 0.0)
            )
            for doc_id, (row_hash, source) in enumerate(zip(hashes, sources))
        }
    )
    resampled_df = resample_documents(
        docs, make_df(spark, source=list(rates), rate=list(rates.values())), seed=7
    )
    assert Counter(values(resampled_df, "doc.doc_id")) == expected


def test_source_sizes_match_target_weights(spark):
    sources = ["hot"] * 6000 + ["long"] * 1000 + [None] * 1000 + ["left out"] * 500
    texts = [
        (n, "x" * (39 if source == "long" else 9)) for n, source in enumerate(sources)
    ]
    docs = documents(spark, texts, sources)
    rates_df = compute_repetition_rates(
        docs, {"hot": 1, "long": 2, None: 1, "absent": 9}, epochs=2
    )
    sizes_df = (
        mix_sources(docs, rates_df).groupBy("source").agg(F.sum(F.length("text") + 1))
    )
    expected = {"hot": 57_500, "long": 115_000, None: 57_500}
    assert dict(sizes_df.collect()) == pytest.approx(expected, rel=0.05)


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    docs = documents(spark, [(1, "x" * 15), (2, None)], ["large", "small"])
    assert sorted(map(tuple, compute_repetition_rates(docs).collect())) == [
        ("large", 16, pytest.approx(0.8), pytest.approx(0.85)),
        ("small", 1, pytest.approx(0.2), pytest.approx(3.4)),
    ]


def test_output_order_is_shuffled_and_depends_only_on_seed(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(500)])
    order = values(mix_sources(docs), "doc_id")
    assert order == values(mix_sources(docs.repartition(7)), "doc_id")
    assert order != values(mix_sources(docs, seed=1), "doc_id")
    assert 0.4 < sum(a < b for a, b in zip(order, order[1:])) / len(order) < 0.6
    assert sum(a == b for a, b in zip(order, order[1:])) < 10


def test_resampling_spreads_heavily_duplicated_rows_evenly(spark):
    docs = documents(
        spark, [(None, "same")] * 2000 + [(doc_id, "text") for doc_id in range(4000)]
    )
    rates_df = make_df(spark, source=["web", "books", None], rate=[1.5] * 3)
    copies = values(resample_documents(docs, rates_df), "doc.text", "shuffle_key")
    assert len({key for _, key in copies}) == len(copies)
    for half in (copies[: len(copies) // 2], copies[len(copies) // 2 :]):
        assert sum(text == "same" for text, _ in half) == pytest.approx(1500, rel=0.1)


def test_preserves_columns_of_edge_case_documents(spark):
    docs = make_edge_case_docs_df(spark)
    mixed_df = mix_sources(
        docs, make_df(spark, source=["web", "books", None], rate=[20.0] * 3)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert set(values(mixed_df, "doc_id", "text", "copy")) == {
        (*doc, "extra") for doc in EDGE_CASE_DOCS
    }


def test_empty_mix_returns_no_rows_and_negative_weight_raises(spark):
    docs = documents(spark, [(1, "text")])
    assert mix_sources(docs.limit(0)).collect() == []
    assert (
        mix_sources(docs, compute_repetition_rates(docs, {"other": 1})).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        compute_repetition_rates(docs, {"web": -1})


def test_query_assigns_sequential_copy_indexes_per_document(spark, medium_dir):
    rows = values(mixed_documents(spark, medium_dir), "doc_id", "copy")
    counts = Counter(doc_id for doc_id, _ in rows)
    assert sorted(rows) == [
        (doc_id, n) for doc_id in sorted(counts) for n in range(counts[doc_id])
    ]
    assert len(rows) == pytest.approx(len(read_docs(medium_dir)), rel=0.15)
