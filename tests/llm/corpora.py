"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Doc = tuple[int | None, str | None]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "row",
    "name",
    "value",
    "content",
    "copies",
    "copy",
    "rate",
    "score",
    "predicted",
    "spans",
    "fingerprint",
    "root",
    "length",
    "offset",
    "start",
    "ids",
    "n_tokens",
    "kept",
    "toxic",
    "count",
    "size",
    "_salt",
    "_first",
    "a.b",
)
# Strings that tokenizers and word splitters often handle differently.
EDGE_CASE_FRAGMENTS = [
    *"aAzZ09   \t\n\r\v\f.,!'<|>éÉßİΣẞ漢🚕",
    *"\x00\x1c\x85\xa0\u0301\u0338\u1680\u180e\u2003\u2028\u3000\ufeff",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        " the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 2))) for _ in range(num_words)
    )


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(count)
    ]


LONG_TEXT = generate_text(1, 40_000)
# Covers nulls, empty and very long texts, ties, duplicate rows and an ID with two different texts.
EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "one  two"),
    (6, "ONE\ttwo"),
    (7, "Émile\xa0said 🚕 twice twice"),
    (8, LONG_TEXT),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    (11, generate_text(2, 30)),
    (11, generate_text(2, 30)),
    (12, generate_text(3, 30)),
    (12, generate_text(4, 30)),
    (None, generate_text(5, 30)),
    (None, "One"),
    (-(2**63), generate_text(6, 700)),
    (2**63 - 1, generate_text(6, 700)),
]


def documents(
    spark: SparkSession, docs: list[Doc], sources: list | None = None
) -> DataFrame:
    """Build a DataFrame with the documents schema. By default, a third of the sources are null."""
    sources = sources or [("web", "books", None)[i % 3] for i in range(len(docs))]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "lang": pa.nulls(len(docs), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.nulls(len(docs), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra, F.create_map(F.lit(1), F.lit(2)).alias("mapped"))


def make_edge_case_docs_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))


def read_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    lower = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sorted_tuples(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
