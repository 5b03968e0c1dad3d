"""Near-duplicate detection using exact, tiled comparison of 64-bit SimHash fingerprints.

Distinct fingerprints are bucketed into cells by popcount, and each cell is split into tiles. Tile
pairs are compared with XOR and a bit count, or pruned if their popcounts differ by more than the
radius. Per-segment popcounts tighten this bound, since the sum of their absolute differences cannot
exceed the Hamming distance. Larger corpora therefore use more segments and prune a larger fraction
of tile pairs, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farehouse.functions.building import array_literal
from farehouse.llm.batches import (
    Batches,
    Words,
    sizes_to_offsets,
    map_batches,
    map_texts,
    to_raw_bytes,
)
from farehouse.llm.components import reduce_to_stars, find_component_roots
from farehouse.llm.frames import (
    drop_documents,
    row_key,
    salted_join,
    get_shuffle_partitions,
    with_row_numbers,
)
from farehouse.operators.relational import deduplicate_by_key, join_dimension
from farehouse.runtime import stored

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 2048

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 20
# Limits on adding segments: minimum average cell size and maximum neighbouring cells per tile.
_CELL_FILL, _NEIGHBOUR_CELLS = 512, 2048
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. Text
    shorter than a shingle is treated as a single shingle. Null text or text with no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word.")
    return map_texts(text, _fingerprints, shingle_words, "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id``
    is the smallest id in the connected component, and is null only if all its ids are null.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs.select("doc_id", "text"), shingle_words, radius)
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    joined = salted_join(members, components, ["root"], spread_by="_row")
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate to exactly one document per component (the smallest id), keeping all columns."""
    keyed_docs = docs.select("doc_id", "text", row_key().alias("key"))
    members = _assign_components(keyed_docs, shingle_words, radius).select(
        "root", "doc_id", "key"
    )
    canonical = deduplicate_by_key(members, ["root"], by=["doc_id", "key"])
    return drop_documents(
        docs, members.select("key").distinct().join(canonical, "key", "left_anti")
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    *,
    tile_size: int = TILE_SIZE,
    segments: int | None = None,
) -> DataFrame:
    """Build edges (``node``, ``other``) connecting all ``fingerprint`` values within ``radius``.

    Dense clusters are reduced to star graphs within each task to avoid materializing every pair.
    ``tile_size`` and ``segments`` affect performance only, not connectivity.
    """
    if not 0 <= radius <= _FINGERPRINT_BITS:
        raise ValueError(f"The radius lies between 0 and {_FINGERPRINT_BITS} bits.")
    distinct = stored(fingerprints.select("fingerprint").distinct())
    segments = segments or _choose_segment_count(distinct.count(), radius)
    bucketed = distinct.withColumn("cell", _cell_id(segments, radius))
    cells = stored(
        bucketed.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles = (
        join_dimension(bucketed, cells, "cell")
        .groupBy(
            "cell", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    # Repartition before exploding, because the replicated tiles dominate the data volume.
    probe_tiles = (
        tiles.toDF("home", "home_tile", "visitors")
        .join(
            _find_neighbour_cells(cells, _neighbour_offsets(segments, radius)), "home"
        )
        .repartition(get_shuffle_partitions(tiles), "home", "home_tile")
    )
    first_tile = F.when(F.col("cell") == F.col("home"), F.col("home_tile")).otherwise(0)
    replicated = probe_tiles.select("*", F.inline("neighbours")).select(
        "cell",
        F.explode(F.sequence(first_tile, F.col("tiles") - 1)).alias("tile"),
        "visitors",
    )
    pairs = replicated.join(tiles.hint("shuffle_hash"), ["cell", "tile"]).select(
        "visitors", "members"
    )
    return map_batches(pairs, _compare_tiles, "node long, other long", radius)


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and add the ``root`` of its connected component."""
    fingerprinted = docs.withColumn("fingerprint", fingerprint("text", shingle_words))
    numbered = with_row_numbers(fingerprinted.drop("text"))
    roots = find_component_roots(build_similarity_edges(numbered, radius)).toDF(
        "fingerprint", "root"
    )
    joined = salted_join(numbered, roots, ["fingerprint"], spread_by="_row", how="left")
    return stored(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    content, word_starts = to_raw_bytes(
        pc.binary_join_element_wise(words.values, " ", "")
    )
    content, text_offsets = content.tobytes(), sizes_to_offsets(words.sizes)

    shingle_counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word_idx = (
        np.arange(len(text_idx))
        + (text_offsets - sizes_to_offsets(shingle_counts))[text_idx]
    )
    starts = word_starts[first_word_idx]
    ends = (
        word_starts[
            np.minimum(first_word_idx + shingle_words, text_offsets[text_idx + 1])
        ]
        - 1
    )

    hashes = np.empty(len(text_idx), "<u8")
    for offset in range(0, len(text_idx), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes[batch_slice] = [
            xxh64_intdigest(content[start:end], _HASH_SEED) for start, end in spans
        ]

    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    bit_counts, bin_offsets = [], text_idx * 256
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        bit_counts.append(byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE)
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _choose_segment_count(num_fingerprints: int, radius: int) -> int:
    """Return the largest segment count that keeps cells large enough to justify a tile each."""

    def estimate_cell_count(segments: int) -> float:
        return (math.pi * _FINGERPRINT_BITS / segments) ** (segments / 2)

    segments = 1
    while (
        estimate_cell_count(segments + 1) * _CELL_FILL <= num_fingerprints
        and _digit_base(segments + 1, radius) ** (segments + 1) < 1 << 62
        and len(_neighbour_offsets(segments + 1, radius)) <= _NEIGHBOUR_CELLS
    ):
        segments += 1
    return segments


def _digit_base(segments: int, radius: int) -> int:
    """Return a radix large enough that an out-of-range popcount cannot collide with a valid cell."""
    return math.ceil(_FINGERPRINT_BITS / segments) + radius + 1


def _cell_id(segments: int, radius: int) -> Column:
    """Encode the popcounts of a fingerprint's interleaved segments as the digits of a cell id."""
    cell = F.lit(0).cast("long")
    for segment in range(segments):
        mask = np.uint64(
            sum(1 << bit for bit in range(segment, _FINGERPRINT_BITS, segments))
        ).astype(np.int64)
        popcount = F.bit_count(F.col("fingerprint").bitwiseAND(int(mask)))
        cell = cell * _digit_base(segments, radius) + popcount
    return cell


def _neighbour_offsets(segments: int, radius: int) -> list[int]:
    """Return the id offsets from a cell to itself and to each higher cell within ``radius``."""
    base, offsets = _digit_base(segments, radius), [(0, radius)]
    for _ in range(segments):
        offsets = [
            (offset * base + delta, remaining - abs(delta))
            for offset, remaining in offsets
            for delta in range(-remaining, remaining + 1)
        ]
    return sorted({offset for offset, _ in offsets if offset >= 0})


def _find_neighbour_cells(cells: DataFrame, offsets: list[int]) -> DataFrame:
    """For each cell (``home``), collect the non-empty cells at ``offsets`` and their tile counts."""
    exploded = cells.select(
        F.col("cell").alias("home"), F.explode(array_literal(offsets, "array<long>"))
    )
    matched = join_dimension(
        exploded.selectExpr("home", "home + col as cell"), cells, "cell", "inner"
    )
    neighbours = F.collect_list(F.struct("cell", "tiles")).alias("neighbours")
    return matched.groupBy("home").agg(neighbours)


def _compare_tiles(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    def reduce_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(reduce_to_stars(*np.hstack(edge_arrays))), names=["node", "other"]
        )

    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for left, right in zip(*batch.columns):
            for edges in _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                edge_buffer.append(edges)
                num_buffered += edges.shape[1]
                if num_buffered >= _EDGE_BATCH_SIZE:
                    yield reduce_edges(edge_buffer)
                    edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield reduce_edges(edge_buffer)


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``radius``, comparing the two tiles in chunks that fit the CPU cache."""
    chunk_size = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            chunk_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            yield np.stack([chunk[chunk_idx], right[right_idx]])
