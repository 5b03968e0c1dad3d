"""Score documents with a GRU language model trained on the corpus itself.

Training reads every document twice: once to count words and once to fit the network. Documents are
hash-partitioned into stages, and each stage into shards. Each task trains a replica of the network
on its shard, and the replicas are averaged after each stage. The full word counts stay in a table
that is joined with rare words at scoring time. Only fixed-size objects are broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    LARGE_SLICE_BYTES,
    Batches,
    sizes_to_offsets,
    from_raw_bytes,
    map_batches,
    to_raw_bytes,
    sanitize_utf8,
    slice_batches,
)
from farehouse.llm.frames import (
    has_duplicates,
    build_hot_key_predicate,
    rehash_duplicates,
    get_shuffle_partitions,
)
from farehouse.llm.gru import Network, NetworkSize
from farehouse.llm.vocabulary import (
    SMOOTHING,
    UNIT_TYPE,
    Lexicon,
    TokenBatch,
    count_words,
)
from farehouse.runtime import stored
from farehouse.sources.folders import Folder

_COUNTS_FOLDER = "word_counts"
_MODEL_FILE = "language_model.json"
_MIN_BATCH_SIZE = 8
_COPIES_PER_TASK = 32
# Sum weight deltas as fixed-point integers so the model is independent of summation order.
_FIXED_POINT_SCALE = 1 << 14
_WEIGHT_DELTA_SCHEMA = "tokens long, change binary"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_masses double,"
    " rare array<struct<word: string, mentions: long>>, log_units double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. None of these settings drops documents or words.

    Each shard of about ``shard_tokens`` is processed in ``updates`` steps that backpropagate over
    ``window`` tokens. With more shards than ``max_tasks``, a task trains on several sequentially.
    ``listed_words`` is the number of word counts looked up in memory instead of through a join.
    """

    size: NetworkSize = NetworkSize()
    stages: int = 3
    shard_tokens: int = 1_000_000
    max_tasks: int = 16_384
    updates: int = 160
    window: int = 16
    learning_rate: float = 0.03
    listed_words: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the word counts of its training corpus."""

    counts: DataFrame
    lexicon: Lexicon
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per document, including duplicates and rows with a null ID.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so null
        or empty text has one token. Other columns are ignored. The output has ``doc_id`` and:

        - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` of the training corpus
        - ``base_score``, the text's log10 probability under the smoothed unigram model
        - ``score``, its log10 probability under the network, and its ``perplexity`` per token
        """
        lexicon = self.lexicon
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (lexicon, self.network)
        )
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        partial_scores = map_batches(
            texts, _score_texts, _PARTIAL_SCORES_SCHEMA, broadcast_model
        )
        partial_scores = stored(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )

        known_words = _join_word_counts(
            partial_scores.select("row", F.inline("rare")), self.counts
        )
        log_count_ratio = F.log10(1 + F.col("count") / SMOOTHING)
        rare_word_stats = known_words.groupBy("row").agg(
            F.sum("mentions").alias("rare_known"),
            F.sum(F.col("mentions") * log_count_ratio).alias("rare_logs"),
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
        total_mass = lexicon.tokens + SMOOTHING * (lexicon.distinct_tokens + 1)
        score = F.col("log_units") - F.col("log_masses") + log_counts
        return partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one.

        Unsaved word counts live in scratch storage and are lost when the application exits. They
        are written first, as Parquet, so any model that can be loaded is complete.
        """
        folder = Folder(spark, path)
        self.counts.write.parquet((folder / _COUNTS_FOLDER).path)
        fields = {
            "lexicon": self.lexicon.to_plain(),
            "size": asdict(self.network.size),
            "weights": self.network.weights.tolist(),
        }
        folder.create_text(_MODEL_FILE, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``. It scores identically without the training corpus."""
        folder = Folder(spark, path).required()
        fields = json.loads(folder.read_text(_MODEL_FILE))
        return cls(
            spark.read.parquet((folder / _COUNTS_FOLDER).path),
            Lexicon.from_plain(fields["lexicon"]),
            Network(
                NetworkSize(**fields["size"]), np.array(fields["weights"], np.float32)
            ),
        )


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on all of ``docs``. The result is independent of input partitioning.

    Duplicate rows each count and are distributed across shards like any other rows. Empty input
    produces a uniform distribution over units.
    """
    sc = docs.sparkSession.sparkContext
    counts = stored(count_words(docs))
    lexicon = Lexicon.of(counts, training.size.units, training.listed_words)
    unit_priors = lexicon.unit_mass / lexicon.unit_mass.sum()
    network = Network.untrained(training.size, unit_priors, training.seed)

    texts = docs.select(
        F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("lot"),
        sanitize_utf8().alias("text"),
    )
    encoded = map_batches(
        texts, _encode, "lot long, units binary", sc.broadcast(lexicon)
    )
    encoded = stored(encoded)
    if has_duplicates(encoded, "lot"):
        encoded = stored(rehash_duplicates(encoded, "lot"))
    num_shards = math.ceil(lexicon.tokens / training.stages / training.shard_tokens)
    tasks = max(1, min(num_shards, training.max_tasks))
    for stage in range(training.stages):
        stage_docs = encoded.filter(F.pmod("lot", training.stages) == stage)
        partitioned = stage_docs.repartition(tasks, "lot").sortWithinPartitions("lot")
        rate = training.learning_rate * (1 - stage / training.stages)
        deltas = map_batches(
            partitioned,
            _train_partition,
            _WEIGHT_DELTA_SCHEMA,
            sc.broadcast(network),
            training,
            rate,
        )
        network = Network(
            training.size, network.weights + _average_weight_deltas(deltas, tasks)
        )
    return LanguageModel(counts.drop("shape"), lexicon, network)


def _join_word_counts(doc_words: DataFrame, counts: DataFrame) -> DataFrame:
    """Join word counts, salting hot keys: a word outside the lexicon may still be in many texts."""
    num_partitions = get_shuffle_partitions(doc_words)
    is_hot = build_hot_key_predicate(doc_words, F.xxhash64("word"))
    salt = F.when(is_hot, F.pmod(F.hash("row"), num_partitions)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    )
    salted_counts = counts.withColumn("salt", all_salts)
    return doc_words.withColumn("salt", salt).join(salted_counts, ["word", "salt"])


def _encode(batches: Batches, lexicon: Broadcast[Lexicon]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, LARGE_SLICE_BYTES):
        tokens = lexicon.value.tokenize(batch["text"])
        offsets = sizes_to_offsets(tokens.sizes) * UNIT_TYPE.itemsize
        units = from_raw_bytes(tokens.units, offsets, pa.binary())
        yield pa.record_batch({"lot": batch["lot"], "units": units})


def _train_partition(
    batches: Batches, start: Broadcast[Network], training: TrainingConfig, rate: float
) -> Iterator[pa.RecordBatch]:
    """Train on a partition's shards and yield the weight delta multiplied by the token count."""
    network = Network(training.size, start.value.weights.copy())
    tokens = 0
    for units in _iter_shards(batches, training.shard_tokens):
        batch_size = max(
            _MIN_BATCH_SIZE,
            math.ceil(len(units) / (training.updates * training.window)),
        )
        network.train(units, batch_size, training.window, rate)
        tokens += len(units)
    if tokens:
        delta = np.rint((network.weights - start.value.weights) * _FIXED_POINT_SCALE)
        yield _build_delta_batch(tokens, delta.astype(np.int64) * tokens)


def _iter_shards(batches: Batches, size: int) -> Iterator[np.ndarray]:
    """Yield a partition's units in shards of ``size``, merging any remainder into the last one."""
    buffer = np.empty(0, UNIT_TYPE)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, to_raw_bytes(batch["units"])[0].view(UNIT_TYPE)]
        )
        while len(buffer) >= 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    if len(buffer):
        yield buffer


def _average_weight_deltas(deltas: DataFrame, tasks: int) -> np.ndarray:
    """Average the weight deltas, using tree aggregation to bound each task's fan-in."""
    while True:
        tasks = math.ceil(tasks / _COPIES_PER_TASK)
        deltas = map_batches(
            deltas.repartition(tasks), _sum_weight_deltas, _WEIGHT_DELTA_SCHEMA
        )
        if tasks == 1:
            break
    for tokens, delta in deltas.collect():
        return (np.frombuffer(delta, np.int64) / (tokens * _FIXED_POINT_SCALE)).astype(
            np.float32
        )
    return np.zeros(1, np.float32)


def _sum_weight_deltas(batches: Batches) -> Iterator[pa.RecordBatch]:
    tokens = total = 0
    for batch in batches:
        tokens += int(batch["tokens"].to_numpy().sum())
        total += (
            to_raw_bytes(batch["change"])[0]
            .view(np.int64)
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    if tokens:
        yield _build_delta_batch(tokens, total)


def _build_delta_batch(tokens: int, change: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"tokens": [tokens], "change": [change.tobytes()]})


def _score_texts(
    batches: Batches, model: Broadcast[tuple[Lexicon, Network]]
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores, treating ``rare`` words (those not in the lexicon) as unseen.

    A token's probability is ``P(unit) / unit_mass * smoothed_count``. ``log_units``,
    ``log_masses`` and ``log_counts`` sum the log10 of these three terms over each text.
    """
    lexicon, network = model.value
    for batch in batches:
        count_stats, units = [], []
        for chunk in slice_batches([batch], LARGE_SLICE_BYTES):
            tokens = lexicon.tokenize(chunk["text"])
            count_stats.append(
                _compute_count_stats(lexicon, tokens).add_column(
                    0, "doc_id", chunk["doc_id"]
                )
            )
            units.append(tokens.units)
        # Unit IDs are compact, so score the whole batch at once to amortize per-step overhead.
        scores = pa.concat_batches(count_stats)
        log_probs = network.log_likelihoods(
            np.concatenate(units), scores["n_tokens"].to_numpy()
        )
        yield scores.append_column("log_units", pa.array(log_probs / math.log(10)))


def _compute_count_stats(lexicon: Lexicon, tokens: TokenBatch) -> pa.RecordBatch:
    num_docs = len(tokens.sizes)
    doc_idx = tokens.words.owners()
    word_log_counts = np.log10(tokens.listed_counts + SMOOTHING)[tokens.codes]
    end_log_count = math.log10(lexicon.documents + SMOOTHING)
    log_masses = np.log10(lexicon.unit_mass)[tokens.units]
    is_rare = (tokens.listed_counts == 0)[tokens.codes]
    num_in_lexicon = tokens.words.sizes - np.bincount(
        doc_idx[is_rare], minlength=num_docs
    )
    return pa.record_batch(
        {
            "n_tokens": tokens.sizes,
            "n_known": num_in_lexicon + (lexicon.documents > 0),
            "log_counts": np.bincount(doc_idx, word_log_counts, num_docs)
            + end_log_count,
            "log_masses": np.add.reduceat(
                log_masses, sizes_to_offsets(tokens.sizes)[:-1]
            ),
            "rare": _count_term_frequencies(
                tokens, doc_idx[is_rare], tokens.codes[is_rare]
            ),
        }
    )


def _count_term_frequencies(
    tokens: TokenBatch, doc_idx: np.ndarray, codes: np.ndarray
) -> pa.Array:
    """Return each document's distinct words among ``codes``, with their frequencies."""
    pairs, counts = np.unique(doc_idx << 32 | codes, return_counts=True)
    words = tokens.distinct.take(pairs & 0xFFFFFFFF)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(tokens.sizes) + 1)).astype(
        np.int32
    )
    entries = pa.StructArray.from_arrays(
        [words, pa.array(counts)], ["word", "mentions"]
    )
    return pa.ListArray.from_arrays(offsets, entries)
