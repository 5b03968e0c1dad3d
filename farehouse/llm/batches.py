"""Working on Arrow batches of texts inside tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.runtime import distribute_package

Tool = TypeVar("Tool")
Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20
# For work that goes through a long list of known words once for each slice.
LARGE_SLICE_BYTES = 6 << 20
MEMO_BYTES = 40 << 20


def sanitize_utf8(text: Column | str = "text") -> Column:
    """A text that Python can decode: null counts as empty, and broken UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    work: Callable[[Tool, pa.Array], pa.Array],
    tool: Tool,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """The column of ``work(tool, texts)``, which is called on slices and gives a value per text.

    ``tool`` is broadcast, so a Python worker unpacks it once and keeps it from task to task.
    """
    spark = SparkSession.active()
    distribute_package(spark)
    shared = spark.sparkContext.broadcast(tool)

    def apply(texts: pa.Array) -> pa.Array:
        parts = text_slices(texts, slice_bytes)
        return pa.concat_arrays([work(shared.value, texts[part]) for part in parts])

    apply.__name__ = work.__name__
    return F.arrow_udf(apply, result_type)(sanitize_utf8(text))


def map_batches(
    rows: DataFrame, work: Callable[..., Batches], schema: str, *args
) -> DataFrame:
    """The rows of ``work(batches, *args)``, which is called once for each partition."""
    distribute_package(rows.sparkSession)
    return rows.mapInArrow(lambda batches: work(batches, *args), schema)


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Runs of whole texts of about ``slice_bytes``, which bounds the memory of the work on them."""
    filled = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield slice(start, end)
        # Arrow would keep freed pages, which numpy and the JVM beside it cannot use.
        pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, cut by the size of their column ``text``."""
    return (
        batch[part]
        for batch in batches
        for part in text_slices(batch["text"], slice_bytes)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of ``sizes`` begin, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in ``values``, end to end, and the bounds of each among them."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    values = values.cast(pa.binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_raw_bytes(
    content: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """The strings that lie between consecutive ``bounds`` in ``content``, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one array, and how many belong to each text."""

    values: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split at spaces and at the ASCII characters from tab to carriage return."""
        parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
        values = parts.flatten()
        filled = pc.binary_length(values).to_numpy() > 0
        owners = pc.list_parent_indices(parts).to_numpy()[filled]
        return cls(values.filter(filled), np.bincount(owners, minlength=len(texts)))

    def owners(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


class WordMemo:
    """Applies a costly function once per distinct word, remembering up to ``MEMO_BYTES``.

    Frequent words come early, so the first ones are those worth keeping. Any other is computed
    again in each call that holds it.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        # The remembered words are looked up among the given ones, which make the smaller table.
        given_at = pc.index_in(self._words, coded.dictionary).fill_null(-1).to_numpy()
        remembered = np.flatnonzero(given_at >= 0)
        places = np.full(len(coded.dictionary), -1, np.int32)
        places[given_at[remembered]] = remembered
        fresh = coded.dictionary.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(fresh))

        computed = self._compute(fresh.to_numpy(zero_copy_only=False).tolist())
        results = pa.concat_arrays([self._results, computed])
        if self._words.nbytes + fresh.nbytes + results.nbytes <= MEMO_BYTES:
            self._words, self._results = pa.concat_arrays([self._words, fresh]), results
        return results.take(places[coded.indices.to_numpy()])
