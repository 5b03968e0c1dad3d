"""Corpus word counts and the mapping from words to a network's fixed set of units.

The most frequent words get dedicated units. Every other word, seen or unseen, is hashed into a
shared unit by its shape: its first two bytes and its last byte. Within a unit, probability is split
between words in proportion to their smoothed counts, so every word in the corpus is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    LARGE_SLICE_BYTES,
    Batches,
    Words,
    sizes_to_offsets,
    map_batches,
    to_raw_bytes,
    sanitize_utf8,
    slice_batches,
)
from farehouse.llm.gru import END_TOKEN_ID

SMOOTHING = 0.5
UNIT_TYPE = np.dtype("<u2")
# End-of-document sentinel in the word counts; real words are never empty.
END_WORD = ""

_MAX_WORD_BYTES = 64
_GOLDEN_RATIO_32 = 2_654_435_761


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``word``, ``shape`` and ``count`` for each distinct token in ``docs``."""
    texts = docs.select(sanitize_utf8().alias("text"))
    partial_counts = map_batches(
        texts, _count_words, "word string, shape long, count long"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class TokenBatch:
    """A batch of tokenized texts. ``codes`` indexes ``distinct``, which excludes end tokens."""

    words: Words
    distinct: pa.Array
    codes: np.ndarray
    listed_counts: np.ndarray
    units: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Number of units in each text, including the end token."""
        return self.words.sizes + 1


@dataclass(frozen=True)
class Lexicon:
    """The subset of word counts that tasks keep in memory, bounded regardless of corpus size.

    It stores the most frequent words. Words ranked 1 to ``own_words`` use their rank as their slot,
    shape buckets take the remaining slots, and ``unit_of_slot`` orders all slots by frequency.
    """

    words: pa.Array
    counts: np.ndarray
    own_words: int
    unit_of_slot: np.ndarray
    unit_mass: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, counts: DataFrame, num_units: int, max_words: int) -> Lexicon:
        """Build a lexicon from ``count_words`` output for a network with ``num_units`` units."""
        if not 2 <= num_units <= np.iinfo(UNIT_TYPE).max:
            raise ValueError("A network has between 2 and 65,535 units.")
        is_word = F.col("word") != END_WORD
        candidates = counts.filter(
            is_word & (F.octet_length("word") <= _MAX_WORD_BYTES)
        )
        top_words = _select_most_frequent(candidates, max_words).toArrow()
        dedicated = top_words[: num_units // 2 - 1]
        word_mass = dedicated["count"].to_numpy() + SMOOTHING
        shape_offset = len(dedicated) + 1
        num_buckets = num_units - shape_offset

        # Reserve mass in every shape bucket for words not seen in training.
        mass = np.full(num_units, SMOOTHING)
        slot = F.when(is_word, shape_offset + F.col("shape") % num_buckets).otherwise(
            END_TOKEN_ID
        )
        totals = counts.groupBy(slot).agg(F.sum("count"), F.count("*")).collect()
        for slot_id, num_tokens, num_words in totals:
            mass[slot_id] += num_tokens + SMOOTHING * num_words * (
                slot_id != END_TOKEN_ID
            )
        np.subtract.at(
            mass, shape_offset + dedicated["shape"].to_numpy() % num_buckets, word_mass
        )
        mass[1:shape_offset] = word_mass

        by_frequency = np.concatenate(
            [[END_TOKEN_ID], 1 + np.argsort(-mass[1:], kind="stable")]
        )
        return cls(
            words=top_words["word"].combine_chunks().cast(pa.string()),
            counts=top_words["count"].to_numpy(),
            own_words=len(dedicated),
            unit_of_slot=np.argsort(by_frequency).astype(UNIT_TYPE),
            unit_mass=mass[by_frequency],
            documents=sum(
                num_tokens
                for slot_id, num_tokens, _ in totals
                if slot_id == END_TOKEN_ID
            ),
            tokens=sum(num_tokens for _, num_tokens, _ in totals),
            distinct_tokens=sum(num_words for _, _, num_words in totals),
        )

    def to_plain(self) -> dict:
        """Convert the fields to a JSON-serializable dict of numbers and lists."""
        return {
            name: value if isinstance(value, int) else value.tolist()
            for name, value in vars(self).items()
        }

    @classmethod
    def from_plain(cls, fields: dict) -> Lexicon:
        """Rebuild a lexicon from the output of ``to_plain``."""
        arrays = {
            "words": pa.array(fields["words"], pa.string()),
            "counts": np.array(fields["counts"], np.int64),
            "unit_of_slot": np.array(fields["unit_of_slot"], UNIT_TYPE),
            "unit_mass": np.array(fields["unit_mass"]),
        }
        return cls(**fields | arrays)

    def tokenize(self, texts: pa.Array) -> TokenBatch:
        """Tokenize ``texts`` and look up each word. Out-of-vocabulary words get a count of 0."""
        words = Words.of(pc.ascii_lower(texts))
        encoded = words.values.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        rank = pc.index_in(distinct, self.words).fill_null(-1).to_numpy() + 1
        shape_offset = self.own_words + 1
        shape_slots = shape_offset + _hash_word_shapes(distinct) % (
            len(self.unit_mass) - shape_offset
        )
        slots = np.where((rank > 0) & (rank < shape_offset), rank, shape_slots)
        units = np.insert(
            self.unit_of_slot[slots][codes],
            sizes_to_offsets(words.sizes)[1:],
            END_TOKEN_ID,
        )
        return TokenBatch(
            words, distinct, codes, np.append(0, self.counts)[rank], units
        )


def _select_most_frequent(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words, using a histogram cutoff to avoid ``k`` rows per partition."""
    histogram = counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    cutoff = num_candidates = 0
    for _, bin_min, bin_size in sorted(histogram.collect(), reverse=True):
        if num_candidates < k:
            cutoff = bin_min
            num_candidates = num_candidates + bin_size
    return (
        counts.filter(F.col("count") >= cutoff)
        .orderBy(F.desc("count"), "word")
        .limit(k)
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = [pa.table({"values": [END_WORD], "counts": [len(batch)]})]
        for chunk in slice_batches([batch], LARGE_SLICE_BYTES):
            chunk_counts = Words.of(pc.ascii_lower(chunk["text"])).values.value_counts()
            partial_counts.append(pa.Table.from_struct_array(chunk_counts))
        grouped = pa.concat_tables(partial_counts).group_by("values", use_threads=False)
        for totals in grouped.aggregate([("counts", "sum")]).to_batches():
            words = totals["values"]
            counts = totals["counts_sum"]
            yield pa.record_batch(
                {"word": words, "shape": _hash_word_shapes(words), "count": counts}
            )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's prefix and suffix, which indicate its language and grammatical role."""
    data, offsets = to_raw_bytes(words)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = np.maximum(offsets[1:] - 1, offsets[:-1])
    packed_bytes = np.zeros(len(words), np.int64)
    for position in (first, np.minimum(first + 1, last), last):
        packed_bytes = packed_bytes << 8 | data[position]
    return np.where(offsets[1:] > first, packed_bytes * _GOLDEN_RATIO_32 >> 16, 0)
