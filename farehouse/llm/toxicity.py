"""Toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias.

The model is a logistic regression over words and word stems. In labelled text, identity terms tend
to co-occur with abuse, so a naive classifier learns to flag the terms themselves. To counter this,
each labelled sentence containing one is paired with counterfactuals that name other groups, and
logit differences are penalised during training. Feature counting, pair generation and scoring are
distributed with Spark. Only the solver runs on the driver, on a bounded sample.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    Batches,
    Words,
    sizes_to_offsets,
    from_raw_bytes,
    map_batches,
    map_texts,
    to_raw_bytes,
    sanitize_utf8,
    slice_batches,
)
from farehouse.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from farehouse.llm.paired_logistic import SparseRows, fit_paired_logistic, logistic
from farehouse.runtime import stored
from farehouse.sources.folders import Folder

THRESHOLD = 0.3

_MODEL_FILE = "toxicity.json"
_STEM_LENGTHS = (4, 5, 6)
_PASSAGE_WORDS = 500
# Smoothing added to the word count so that words in very short texts are not overweighted.
_PRIOR_WORDS = 50
# Critical value of the likelihood-ratio statistic at p = 0.01.
_MIN_EVIDENCE = 6.6
# Cap occurrences per text, since repeats within one text are not independent evidence.
_MENTIONS_PER_TEXT = 3
# Fallback intercept when there is no labelled data.
_PRIOR_LOGIT = -3.0
_ENTRIES_SCHEMA = "entries array<struct<column: int, value: float>>"
_PUNCTUATION_AS_SPACE = np.array(
    [byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for word and stem features. Stems end in a hyphen."""

    features: pa.Array
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the bag-of-words toxicity probability of ``text``. Null is treated as empty.

        Long texts take their maximum passage score so that length cannot dilute abusive content.
        """
        return map_texts(text, ToxicityModel.score_texts, self, "double")

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score an in-memory array of texts."""
        words = _split_words(texts)
        passage_counts = np.maximum(words.sizes // _PASSAGE_WORDS, 1)
        offsets = sizes_to_offsets(passage_counts)[:-1]
        sizes = np.repeat(words.sizes // passage_counts, passage_counts)
        sizes[offsets] += words.sizes % passage_counts
        logits = (
            _TextFeatures(replace(words, sizes=sizes))
            .matrix(self.features)
            .times(self.weights)
        )
        return pa.array(logistic(np.maximum.reduceat(logits, offsets) + self.intercept))

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 or 0), overwriting any columns with those names."""
        scored = docs.withColumn("score", self.score())
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows that score below ``threshold``, leaving all columns unchanged."""
        return docs.filter(self.score() < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one."""
        fields = {
            "features": self.features.to_pylist(),
            "weights": self.weights.tolist(),
            "intercept": self.intercept,
        }
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``. It gives identical scores and needs no labels."""
        fields = json.loads(Folder(spark, path).required().read_text(_MODEL_FILE))
        features = pa.array(fields["features"], pa.string())
        return cls(features, np.array(fields["weights"]), fields["intercept"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled_rows: int = 40_000,
    max_features: int = 16_384,
    pair_penalty: float = 30.0,
    weight_penalty: float = 0.005,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_labelled_rows`` documents are sampled by id hash. The model keeps the top
    ``max_features`` words and stems by likelihood-ratio statistic, and ``weight_penalty``
    regularises each weight in inverse proportion to that statistic. ``pair_penalty`` weights each
    sentence's mean squared logit difference under ``identity_terms`` swaps against the log loss.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic, an id with
    multiple texts uses the first in sort order, and identical texts are deduplicated. With no
    labelled documents, every text scores about 0.05.
    """
    sample = _sample_labelled_documents(docs, labels, max_labelled_rows)
    size = F.octet_length("text") + 1
    toxic_bytes, total_bytes = sample.agg(
        F.sum(F.col("toxic") * size), F.sum(size)
    ).first()
    if not total_bytes:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), _PRIOR_LOGIT)
    top_features = (
        _rank_features(sample, toxic_bytes / total_bytes).limit(max_features).toArrow()
    )
    features = top_features["feature"].combine_chunks().cast(pa.string())

    schema = f"doc_id long, toxic int, {_ENTRIES_SCHEMA}"
    examples = (
        map_batches(sample, _vectorize_examples, schema, features)
        .toArrow()
        .sort_by("doc_id")
    )
    deltas = _compute_counterfactual_deltas(
        sample, features, identity_terms, pair_penalty
    ).toArrow()
    weights, intercept = fit_paired_logistic(
        SparseRows.from_arrow(examples["entries"].combine_chunks(), len(features)),
        examples["toxic"].to_numpy(),
        SparseRows.from_arrow(deltas["entries"].combine_chunks(), len(features)),
        precisions=weight_penalty / top_features["evidence"].to_numpy(),
    )
    return ToxicityModel(features, weights, intercept)


def _split_words(texts: pa.Array) -> Words:
    data, offsets = to_raw_bytes(pc.ascii_lower(texts))
    return Words.of(from_raw_bytes(_PUNCTUATION_AS_SPACE[data], offsets, pa.string()))


class _TextFeatures:
    """Word and stem features of texts or passages, lowercased and stripped of punctuation."""

    def __init__(self, words: Words):
        self._words = words
        encoded = self._words.values.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"\pP", ""
        )
        stems = (
            pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS
        )
        self._views = [normalized] + [
            pc.if_else(
                pc.equal(pc.utf8_length(stem), length),
                pc.binary_join_element_wise(stem, "-", ""),
                None,
            )
            for stem, length in zip(stems, _STEM_LENGTHS)
        ]

    def distinct(self) -> pa.Array:
        return pa.concat_arrays(self._views).drop_null().unique()

    def counts(self, features: pa.Array) -> SparseRows:
        row_indices = self._words.owners()
        packed_indices = []
        for view in self._views:
            col_indices = (
                pc.index_in(view, features).fill_null(-1).to_numpy()[self._codes]
            )
            matched = np.flatnonzero(col_indices >= 0)
            packed_indices.append(row_indices[matched] << 32 | col_indices[matched])
        packed_indices, counts = np.unique(
            np.concatenate(packed_indices), return_counts=True
        )
        shape = (len(self._words.sizes), len(features))
        return SparseRows(
            packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts, shape
        )

    def matrix(self, features: pa.Array) -> SparseRows:
        """Return the square root of the smoothed term frequency for each text and feature."""
        counts = self.counts(features)
        frequencies = counts.values / (self._words.sizes[counts.rows] + _PRIOR_WORDS)
        return replace(counts, values=np.sqrt(frequencies))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic in (0, 1)")
    )
    doc_labels = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    by_id = texts.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    sample = stored(by_id.agg(F.min(sanitize_utf8()).alias("text")))
    deduped = sample.groupBy(F.sha2("text", 256), "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(
        F.broadcast(stored(deduped.select("doc_id"))), "doc_id", "left_semi"
    )


def _rank_features(sample: DataFrame, toxic_fraction: float) -> DataFrame:
    """Rank features with at least twice the rate in toxic texts by descending ``evidence``.

    ``toxic_fraction`` is the fraction of the sample's bytes in toxic texts, and therefore the
    fraction of a neutral word's occurrences expected in them.
    """
    partial_counts = map_batches(
        sample, _count_features, "feature string, toxic long, other long"
    )
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "other"))
    )
    toxic, other = F.col("toxic"), F.col("other")

    def g_test_term(observed: Column, fraction: float) -> Column:
        expected = fraction * (toxic + other)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    g_statistic = 2 * (
        g_test_term(toxic, toxic_fraction) + g_test_term(other, 1 - toxic_fraction)
    )
    candidates = counts.filter(
        toxic * (1 - toxic_fraction) >= 2 * other * toxic_fraction
    )
    scored = candidates.select("feature", g_statistic.alias("evidence"))
    return scored.filter(F.col("evidence") >= _MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "feature"
    )


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text_features = _TextFeatures(_split_words(batch["text"]))
        features = text_features.distinct()
        counts = text_features.counts(features)
        capped = replace(counts, values=np.minimum(counts.values, _MENTIONS_PER_TEXT))
        labels = batch["toxic"].to_numpy()
        toxic, other = (
            capped.transposed_times(labels == n).astype(np.int64) for n in (1, 0)
        )
        yield pa.record_batch({"feature": features, "toxic": toxic, "other": other})


def _vectorize_examples(
    batches: Batches, features: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        entries = _TextFeatures(_split_words(batch["text"])).matrix(features).to_arrow()
        yield batch.select(["doc_id", "toxic"]).append_column("entries", entries)


def _compute_counterfactual_deltas(
    sample: DataFrame,
    features: pa.Array,
    terms: Sequence[Sequence[str]],
    penalty: float,
) -> DataFrame:
    """Return each distinct swap-induced feature delta, scaled by the square root of its weight."""
    schema = f"{_ENTRIES_SCHEMA}, weight double"
    deltas = map_batches(
        sample.select("text"), _iter_swap_deltas, schema, features, terms
    )
    weight = F.sum(F.col("weight").cast("decimal(24, 9)")).alias("weight")
    scale = F.sqrt(penalty * F.col("weight"))
    scaled = F.transform(
        "entries", lambda entry: entry.withField("value", entry["value"] * scale)
    )
    return (
        deltas.groupBy("entries")
        .agg(weight)
        .orderBy("entries")
        .select(scaled.alias("entries"))
    )


def _iter_swap_deltas(
    batches: Batches, features: pa.Array, terms: Sequence[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    term_pattern = "|".join(
        re.escape(term) for term_group in terms for term in term_group[1:]
    )
    pattern = rf"(^|[^\pL\pN])({term_pattern})($|[^\pL\pN])"
    for batch in batches:
        has_identity_term = pc.match_substring_regex(
            batch["text"], pattern, ignore_case=True
        )
        for text in batch["text"].filter(has_identity_term):
            pairs = [
                (sentence, counterfactual, 1 / len(counterfactuals))
                for sentence, counterfactuals in generate_counterfactuals(
                    text.as_py(), terms
                )
                for counterfactual in counterfactuals
            ]
            if pairs:
                *sides, weights = map(pa.array, zip(*pairs))
                original, swapped = (
                    _TextFeatures(_split_words(side)).matrix(features) for side in sides
                )
                yield pa.record_batch(
                    {"entries": (original - swapped).to_arrow(), "weight": weights}
                )
