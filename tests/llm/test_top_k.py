import math
import random

import pytest

from farehouse.llm.queries import nearest_vectors
from farehouse.llm.top_k import quantize, top_k_search
from farehouse.plain_sql import build_sql
from tests.builders import values
from tests.compare import assert_frames_equal, fetch_arrow, open_duckdb
from tests.llm.corpora import sorted_tuples, get_physical_plan, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def reference_top_k(
    queries, candidates, k: int, skip_own_id: bool = True
) -> list[tuple]:
    def filter_valid(rows):
        return [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in filter_valid(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if not (skip_own_id and vec_id == query_id)
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted_tuples(results)


def test_nearest_vectors_matches_reference_sql(spark, medium_dir):
    actual_df = nearest_vectors(spark, medium_dir)
    assert "Cartesian" not in get_physical_plan(
        actual_df
    ) and "NestedLoop" not in get_physical_plan(actual_df)
    assert_frames_equal(
        actual_df, fetch_arrow(open_duckdb(medium_dir), build_sql("nearest_vectors"))
    )


@pytest.mark.parametrize(
    ("k", "largest", "bin_bits"), [(5, 2, 2), (1, 90, 10), (300, 2**29, 14)]
)
def test_top_k_handles_ties_and_duplicate_vectors_across_tiles(
    spark, k, largest, bin_bits
):
    rng = random.Random(k)
    ids = rng.sample(range(-500, 500), 240)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(3)]) for n in ids[:160]]
    rows += [(n, [largest, largest, 0]) for n in ids[160:]]
    queries_df = make_vectors_df(spark, rows[::5])
    candidates_df = make_vectors_df(spark, rows)
    actual_df = top_k_search(
        queries_df, candidates_df, k, block_rows=30, bin_bits=bin_bits
    )
    assert sorted_tuples(actual_df) == reference_top_k(rows[::5], rows, k)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_top_k_matches_reference_on_edge_cases(spark, skip_own_id):
    rows = [
        (1, [0, 0]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
        (5, [3]),
        (6, [-1, 2]),
    ]
    rows += [(7, [2, 2, 2])] * 2 + [(7, [-4, 1])]
    actual_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        4,
        skip_own_id=skip_own_id,
    )
    assert sorted_tuples(actual_df) == reference_top_k(rows, rows, 4, skip_own_id)


def test_top_k_is_empty_without_queries_or_eligible_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(queries_df, candidates_df, 5).collect() == []


def test_top_k_raises_on_potential_score_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="too large"):
        top_k_search(large_values_df, large_values_df, 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.003],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert values(df.select(quantize("v").alias("v")), "v") == [
        [128, -1, 0],
        [],
        *[None] * 4,
    ]
