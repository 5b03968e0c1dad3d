import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.queries import document_token_counts
from farehouse.llm.token_counts import (
    TOKENIZER,
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from farehouse.llm.tokenizer_files import TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_tuples,
    reference_token_ids,
    make_edge_case_docs_df,
    get_physical_plan,
    read_docs,
    generate_edge_case_texts,
)

COLUMNS = ("doc_id", "n_bytes", "n_tokens", "over_limit")


@pytest.fixture(scope="module")
def file() -> TokenizerFile:
    return TokenizerFile.read(TOKENIZER)


@pytest.fixture(scope="module")
def counter(file) -> TokenCounter:
    return TokenCounter(file)


def reference_token_counts(docs) -> list[tuple]:
    token_ids_per_doc = reference_token_ids(TOKENIZER, [text for _, text in docs])
    return sorted_tuples(
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(docs, token_ids_per_doc)
    )


def test_document_token_counts_matches_reference_without_shuffle(spark, medium_dir):
    counts_df = document_token_counts(spark, medium_dir)
    assert sorted_tuples(counts_df) == reference_token_counts(read_docs(medium_dir))
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("EvalPython") == 1
    )


def test_count_tokens_handles_edge_cases_and_token_limit_boundary(spark):
    boundary_docs = [(20, " the" * 512), (21, " the" * 513)]
    docs_df = make_edge_case_docs_df(spark).unionByName(
        documents(spark, boundary_docs), True
    )
    actual_df = count_tokens(docs_df).select(*COLUMNS)
    assert sorted_tuples(actual_df) == reference_token_counts(
        EDGE_CASE_DOCS + boundary_docs
    )
    assert count_tokens(documents(spark, [])).collect() == []


def test_counter_matches_reference_on_whitespace_and_special_strings(counter):
    texts = generate_edge_case_texts(20_000)
    expected = [len(ids) for ids in reference_token_ids(TOKENIZER, texts)]
    assert counter.count_tokens(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text()))
def test_counter_matches_reference_on_arbitrary_text(file, counter, texts):
    expected = [
        len(file.tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert counter.count_tokens(pa.array(texts, pa.string())).to_pylist() == expected


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(file):
    config = file.settings() | {"added_tokens": []}
    config["model"]["vocab"] = {
        s: n for n, s in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    tokenizer_file = TokenizerFile(json.dumps(config))
    assert find_single_token_strings(tokenizer_file) == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tokenizer_file).count_tokens(
        pa.array(["abc", "ab"])
    ).to_pylist() == [2, 1]


def test_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(TokenizerFile.read("word_bpe_49k.json"))
