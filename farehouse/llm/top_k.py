"""Exact top-k inner-product search using distributed histogram selection.

Queries and candidates are grouped into blocks, and each pair of blocks forms a tile scored by one
task. The full score matrix is never shuffled. Instead, a few passes aggregate per-query score
histograms, each narrowing the range to the bin containing the k-th highest score, until that bin is
a single value. A final pass emits the scores above this threshold and the ties with the smallest
ids. Neither side is broadcast or collected, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.batches import Batches, map_batches
from farehouse.runtime import stored

BLOCK_ROWS = 4096
BIN_BITS = 10

_QUERY_BATCH_SIZE = 64
_MAX_SCORE = 1 << 61
# Matrix multiplication is much faster with doubles than integers, and is exact up to this limit.
_MAX_EXACT_DOUBLE = 1 << 53


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each element to ``floor(scale * x)``. Return null if any is null, NaN or infinite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start at
    1 and ties are broken by the smaller id. A query with fewer than ``k`` candidates returns them
    all. ``skip_own_id`` excludes candidates with the same id as the query.

    Rows with a null id, vector or vector element are dropped. Shorter vectors are treated as
    zero-padded. Duplicate rows count as separate queries and candidates. Raises ``ValueError`` if
    scores could overflow. ``block_rows`` and ``bin_bits`` affect performance only, not the result.
    """
    if min(k, block_rows, bin_bits) < 1:
        raise ValueError("k, block_rows and bin_bits must be positive.")
    query_vecs = _Vectors.of(queries, block_rows)
    candidate_vecs = _Vectors.of(candidates, block_rows)
    reach = math.ceil(1.001 * query_vecs.largest_norm * candidate_vecs.largest_norm) + 1
    if reach > _MAX_SCORE:
        raise ValueError(
            "The vectors are too large for 64-bit scores; use a smaller scale."
        )
    candidate_blocks = stored(candidate_vecs.in_blocks(candidate_vecs.rows)).toDF(
        "candidate_block", "candidates"
    )

    def build_tiles(query_state: DataFrame) -> DataFrame:
        query_blocks = query_vecs.in_blocks(query_state).toDF("query_block", "queries")
        left = query_blocks.withColumn("candidate_block", candidate_vecs.every_block())
        right = candidate_blocks.withColumn("query_block", query_vecs.every_block())
        block_pairs = left.join(right.hint("merge"), ["query_block", "candidate_block"])
        return block_pairs.select("queries", "candidates")

    # Each query still needs the top ``needed`` scores from the range starting at ``low``.
    # ``reach`` bounds the absolute score, so the initial range covers every score.
    query_state = query_vecs.rows.withColumns(
        {"low": F.lit(-reach).cast("long"), "needed": F.lit(k).cast("long")}
    )
    range_bits = (2 * reach).bit_length()
    while range_bits:
        shift = max(0, range_bits - bin_bits)
        args = (reach, skip_own_id, shift, 1 << (range_bits - shift))
        counts = map_batches(
            build_tiles(query_state),
            _compute_score_histograms,
            "row long, bin long, n long",
            *args,
        )
        query_state, range_bits = (
            stored(_narrow_score_ranges(query_state, counts, shift)),
            shift,
        )

    schema = "row long, query_id long, vec_id long, score long"
    matches = map_batches(
        build_tiles(query_state), _select_candidates, schema, reach, skip_own_id
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _Vectors:
    """Valid query or candidate vectors, materialized with a unique ``row`` id."""

    rows: DataFrame
    blocks: int
    largest_norm: float

    @classmethod
    def of(cls, df: DataFrame, block_rows: int) -> _Vectors:
        valid_df = df.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
        )
        rows = stored(
            valid_df.select(
                F.monotonically_increasing_id().alias("row"),
                F.col("vec_id").cast("long"),
                F.col("vector").cast("array<long>"),
            )
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        count, max_norm = rows.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
        if (max_norm or 0.0) <= np.iinfo(np.int16).max:
            rows = rows.withColumn("vector", F.col("vector").cast("array<short>"))
        return cls(rows, max(1, math.ceil(count / block_rows)), max_norm or 0.0)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), self.blocks).cast("int").alias("block")
        return df.groupBy(block).agg(
            F.collect_list(F.struct(*df.columns)).alias("members")
        )

    def every_block(self) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))


def _narrow_score_ranges(
    query_state: DataFrame, counts: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's score range to the bin containing its lowest top-k score."""
    histograms = counts.groupBy("row", "bin").agg(F.sum("n").alias("n"))
    cumulative_count = F.sum("n").over(Window.partitionBy("row").orderBy(F.desc("bin")))
    top_bins = (
        histograms.withColumn("above", cumulative_count - F.col("n"))
        .join(query_state.select("row", "needed"), "row")
        .filter("above < needed")
    )
    cutoff_bins = top_bins.groupBy("row").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    return query_state.join(cutoff_bins, "row").select(
        "row",
        "vec_id",
        "vector",
        (F.col("low") + F.shiftleft("bin", shift)).alias("low"),
        (F.col("needed") - F.col("above")).alias("needed"),
    )


def _compute_score_histograms(
    tiles: Batches, reach: int, skip_own_id: bool, shift: int, bins: int
) -> Iterator[pa.RecordBatch]:
    for query_state, _, scores in _score_tiles(tiles, reach, skip_own_id):
        # Underflow and overflow bins collect the out-of-range scores.
        score_bins = np.clip((scores - query_state["low"][:, None]) >> shift, -1, bins)
        score_bins += 1 + (bins + 2) * np.arange(len(scores))[:, None]
        counts = np.bincount(score_bins.ravel(), minlength=(bins + 2) * len(scores))
        counts = counts.reshape(len(scores), -1)[:, 1:-1]
        # Prune bins that cannot be the cutoff because this tile alone has enough higher scores.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (counts_above < query_state["needed"][:, None])
        )
        columns = {
            "row": query_state["row"][query_idx],
            "bin": bin_idx,
            "n": counts[query_idx, bin_idx],
        }
        yield pa.record_batch(columns)


def _select_candidates(
    tiles: Batches, reach: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for query_state, candidate_ids, scores in _score_tiles(tiles, reach, skip_own_id):
        query_idx, candidate_idx = np.nonzero(scores >= query_state["low"][:, None])
        selected_scores = scores[query_idx, candidate_idx]
        is_tie = selected_scores == query_state["low"][query_idx]
        ties_before = np.cumsum(is_tie) - is_tie
        tie_rank = ties_before - ties_before[np.searchsorted(query_idx, query_idx)]
        columns = {
            "row": query_state["row"][query_idx],
            "query_id": query_state["vec_id"][query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": selected_scores,
        }
        yield pa.record_batch(columns).filter(
            ~is_tie | (tie_rank < query_state["needed"][query_idx])
        )


def _score_tiles(
    tiles: Batches, reach: int, skip_own_id: bool
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield (query state, sorted candidate ids, score matrix) for each query batch in each tile."""
    dtype = np.float64 if reach <= _MAX_EXACT_DOUBLE else np.int64
    for batch in tiles:
        for query_block, candidate_block in zip(*batch.columns):
            queries, candidates = query_block.values, candidate_block.values.sort(
                by="vec_id"
            )
            left = _block_to_matrix(queries, dtype)
            right = _block_to_matrix(candidates, dtype)
            num_dims = min(left.shape[1], right.shape[1])
            candidate_ids = candidates.field("vec_id").to_numpy()
            fields = {
                n: queries.field(n).to_numpy()
                for n in ("row", "vec_id", "low", "needed")
            }
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                query_state = {
                    name: values[query_slice] for name, values in fields.items()
                }
                scores = (left[query_slice, :num_dims] @ right[:, :num_dims].T).astype(
                    np.int64
                )
                if skip_own_id:
                    scores[query_state["vec_id"][:, None] == candidate_ids] = -reach - 1
                yield query_state, candidate_ids, scores


def _block_to_matrix(block: pa.StructArray, dtype: type) -> np.ndarray:
    vectors = block.field("vector")
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
