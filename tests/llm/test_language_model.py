import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import gru, language_model
from farehouse.llm.batches import map_batches
from farehouse.llm.gru import END_TOKEN_ID, Network, NetworkSize
from farehouse.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
)
from farehouse.llm.queries import language_model_scores
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    read_docs,
    split_words,
)

TINY_NETWORK_SIZE = NetworkSize(classes=3, class_size=4, embedding=3, hidden=5)


@pytest.fixture
def network() -> Network:
    num_weights = sum(map(math.prod, TINY_NETWORK_SIZE.shapes()))
    return Network(
        TINY_NETWORK_SIZE, np.random.default_rng(0).normal(0, 0.7, num_weights)
    )


def reference_network_score(network: Network, token_ids) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(TINY_NETWORK_SIZE.hidden)
    log_likelihood = 0.0
    for prev_id, token_id in zip([END_TOKEN_ID, *token_ids], token_ids):
        input_proj = network.embedding[prev_id] @ network.inputs + network.bias[:, 0]
        hidden_proj = state @ network.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token_id, TINY_NETWORK_SIZE.class_size)
        log_likelihood += log_softmax(network.of_class @ [*state, 1])[class_id]
        log_likelihood += log_softmax(network.of_unit[class_id] @ [*state, 1])[
            index_in_class
        ]
    return log_likelihood


def reference_base_scores(docs, training_docs) -> list[tuple]:
    counts = Counter(
        token for _, text in training_docs for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = []
    for doc_id, text in docs:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in frequencies
        )
        rows.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                score,
            )
        )
    return rows


def assert_base_scores(scores_df, expected) -> None:
    def sort_key(row):
        return repr(row[:4]), row[4]

    actual = values(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    approx_rows = [
        (*row[:4], pytest.approx(row[4], rel=1e-10))
        for row in sorted(expected, key=sort_key)
    ]
    assert sorted(actual, key=sort_key) == approx_rows


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    stream = rng.integers(0, TINY_NETWORK_SIZE.units, (7, 4))
    stream[3, 1] = END_TOKEN_ID
    window = stream[:-1], stream[1:], rng.normal(0, 0.5, (4, TINY_NETWORK_SIZE.hidden))

    def loss(perturbation):
        return Network(TINY_NETWORK_SIZE, network.weights + perturbation).gradient(
            *window
        )[0]

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(*window)[1] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("tokens_per_window", [1, 7, 4096])
def test_hidden_state_carries_across_windows(network, monkeypatch, tokens_per_window):
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", tokens_per_window)
    rng = random.Random(2)
    docs = [
        [*rng.choices(range(1, TINY_NETWORK_SIZE.units), k=length), END_TOKEN_ID]
        for length in (3, 0, 90, 3, 20, 0)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    assert actual == pytest.approx(
        [reference_network_score(network, doc) for doc in docs]
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 1

    docs = read_docs(medium_dir)
    scores_df = language_model_scores(spark, medium_dir)
    assert_base_scores(
        scores_df,
        reference_base_scores(docs, [doc for doc in docs if not is_held_out(doc[0])]),
    )
    held_out = scores_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {n for n, _ in docs if is_held_out(n)}
    assert sum(row.score for row in held_out) > 0.93 * sum(
        row.base_score for row in held_out
    )


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(3)
    phrases = ["red fox runs", "blue owl sleeps", "old cat eats"]
    docs = documents(
        spark, [(n, " ".join(rng.choices(phrases, k=20))) for n in range(400)]
    )
    config = TrainingConfig(stages=2, shard_tokens=2000, max_tasks=2)
    model = fit_language_model(docs, config)
    eval_df = documents(spark, [(1, "red fox runs " * 9), (2, "runs fox red " * 9)])
    fluent, scrambled = model.score(eval_df).orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.perplexity < 2.5 and scrambled.score < scrambled.base_score
    refit_model = fit_language_model(docs.repartition(3), config)
    assert refit_model.network.weights == pytest.approx(model.network.weights, abs=1e-3)


def test_duplicate_rows_are_balanced_across_training_tasks(spark, monkeypatch):
    rows_per_task = []

    def spy_map_batches(df, batch_fn, *args):
        if batch_fn is language_model._train_partition:
            rows_per_task.extend(
                values(df.groupBy(F.spark_partition_id()).count(), "count")
            )
        return map_batches(df, batch_fn, *args)

    monkeypatch.setattr(language_model, "map_batches", spy_map_batches)
    docs = documents(spark, [(None, "always the same")] * 400)
    fit_language_model(
        docs, TrainingConfig(size=TINY_NETWORK_SIZE, stages=1, shard_tokens=400)
    )
    assert sum(rows_per_task) == 400 and rows_per_task == pytest.approx(
        [100] * 4, rel=0.3
    )


def test_scores_edge_case_documents_when_most_word_counts_come_from_join(
    spark, monkeypatch
):
    monkeypatch.setattr("farehouse.llm.frames._HOT_FROM", 4)
    docs = make_edge_case_docs_df(spark)
    config = TrainingConfig(size=TINY_NETWORK_SIZE, stages=1, listed_words=8)
    scores_df = fit_language_model(docs.filter("doc_id >= 7"), config).score(docs)
    assert_base_scores(
        scores_df,
        reference_base_scores(
            EDGE_CASE_DOCS, [d for d in EDGE_CASE_DOCS if (d[0] or 0) >= 7]
        ),
    )
    assert all(-math.inf < score < 0 for score in values(scores_df, "score"))


def test_known_word_and_oov_shape_probabilities_sum_to_one(spark):
    docs = documents(spark, [(1, "a a a b b c d e f g h i j k " + "x" * 99), (2, None)])
    model = fit_language_model(
        docs, TrainingConfig(size=TINY_NETWORK_SIZE, stages=1, learning_rate=0)
    )
    lexicon = model.lexicon
    num_shapes = TINY_NETWORK_SIZE.units // 2
    smoothed_total = lexicon.tokens + 0.5 * (lexicon.distinct_tokens + num_shapes)
    assert lexicon.unit_mass.sum() == smoothed_total
    for row in model.score(docs).collect():
        oov_correction = row.n_tokens * math.log10(
            1 - 0.5 * (num_shapes - 1) / smoothed_total
        )
        assert row.score == pytest.approx(row.base_score + oov_correction, rel=1e-5)


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    docs = [(1, "two words"), (2, None)]
    model = fit_language_model(empty_df)
    assert model.score(empty_df).collect() == []
    assert_base_scores(
        model.score(documents(spark, docs)), reference_base_scores(docs, [])
    )
    perplexities = values(model.score(documents(spark, docs)), "perplexity")
    assert perplexities == pytest.approx([NetworkSize().units] * 2, rel=1e-4)


@pytest.mark.parametrize("corpus", [[], [(1, "a b a c é a b d e f g h"), (2, None)]])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, corpus):
    config = TrainingConfig(size=TINY_NETWORK_SIZE, stages=1, listed_words=3)
    model = fit_language_model(documents(spark, corpus), config)
    model.save(spark, str(tmp_path))
    eval_df = documents(spark, [(1, "A b é h unseen")])
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert loaded_model.score(eval_df).collect() == model.score(eval_df).collect()
