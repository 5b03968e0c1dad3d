import random
from collections import Counter
from hashlib import sha256

import pytest

from farehouse.llm import exact_dedup
from farehouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from farehouse.llm.queries import exact_duplicate_groups
from farehouse.plain_sql import build_sql
from farehouse.runtime import stored
from tests.builders import values
from tests.compare import assert_frames_equal, fetch_arrow, open_duckdb
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_tuples,
    make_edge_case_docs_df,
    get_physical_plan,
)


def reference_dedup(docs) -> list[tuple]:
    rows, seen = [], set()
    for doc_id, text in docs:
        text = text or ""
        ids = [other_id for other_id, other_text in docs if (other_text or "") == text]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        is_kept = doc_id == keep_id and (doc_id, text) not in seen
        seen.add((doc_id, text))
        rows.append(
            (doc_id, keep_id, len(ids), is_kept, sha256(text.encode()).hexdigest())
        )
    return sorted_tuples(rows)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = fetch_arrow(open_duckdb(medium_dir), build_sql("exact_duplicate_groups"))
    assert_frames_equal(exact_duplicate_groups(spark, medium_dir), expected)


def test_groups_edge_case_documents_by_exact_bytes(spark):
    assert sorted_tuples(
        find_exact_duplicates(make_edge_case_docs_df(spark))
    ) == reference_dedup(EDGE_CASE_DOCS)


@pytest.mark.parametrize("hot_values", [0, 3])
def test_distinct_texts_with_shared_blocks_are_not_merged(
    spark, monkeypatch, hot_values
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 2)
    monkeypatch.setattr(exact_dedup, "_HOT_FROM", 2)
    monkeypatch.setattr(exact_dedup, "_HOT_VALUES", hot_values)
    rng = random.Random(1)
    docs = [
        (n, "".join(rng.choices("a\0é", [8, 1, 1], k=rng.randrange(10))))
        for n in range(400)
    ]
    result_df = find_exact_duplicates(documents(spark, docs), block_bytes=2)
    assert sorted_tuples(result_df) == reference_dedup(docs)


def test_keeps_one_document_per_text_and_preserves_schema(spark):
    docs = make_edge_case_docs_df(spark)
    deduped_df = drop_exact_duplicates(docs, block_bytes=100_000)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(values(deduped_df, "doc_id")) == Counter(
        r[0] for r in reference_dedup(EDGE_CASE_DOCS) if r[3]
    )


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "stored",
        lambda df: plans.append(get_physical_plan(df)) or stored(df),
    )
    plans.append(
        get_physical_plan(
            find_exact_duplicates(documents(spark, [(1, "abcd")]), block_bytes=2)
        )
    )
    assert len(plans) > 2 and not any(
        "Python" in plan or "Arrow" in plan for plan in plans
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
