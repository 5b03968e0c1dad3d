"""Exact token counts for byte-level BPE, with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because the merge order may split it
differently. Each entry is therefore encoded up front, and those that produce a single token are
recorded. Pre-tokens in that set count as one token; BPE merges run only on the rest.
"""

from __future__ import annotations

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    LARGE_SLICE_BYTES,
    WordMemo,
    sizes_to_offsets,
    from_raw_bytes,
    map_texts,
    to_raw_bytes,
)
from farehouse.llm.frames import text_bytes
from farehouse.llm.tokenizer_files import TokenizerFile

TOKENIZER = "byte_bpe_50k.json"

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def token_count(text: Column | str, tokenizer: str | Path = TOKENIZER) -> Column:
    """Count the tokens in ``text`` without adding special tokens. Null or empty text returns 0.

    A special token that appears in the text counts as one token, matching the ``tokenizers`` library.
    """
    counter = TokenCounter(TokenizerFile.read(tokenizer))
    return map_texts(
        text, TokenCounter.count_tokens, counter, "long", LARGE_SLICE_BYTES
    )


def count_tokens(
    docs: DataFrame, tokenizer: str | Path = TOKENIZER, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns to ``docs``.

    Existing columns with those names are overwritten.
    """
    with_counts = docs.withColumns(
        {
            "n_bytes": F.length(text_bytes()).cast("long"),
            "n_tokens": token_count("text", tokenizer),
        }
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def find_single_token_strings(file: TokenizerFile) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token."""
    tokenize = file.tokenizer.model.tokenize
    vocabulary = file.tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


class TokenCounter:
    """Counts tokens in batches of texts. Instance size scales with the vocabulary."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings()
        _require_plain_byte_level(settings)
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._file = file
        self._whole = find_single_token_strings(file)

    def count_tokens(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        content, text_offsets = to_raw_bytes(texts)
        word_offsets = _find_word_boundaries(content, text_offsets)
        counts = self._memo(
            from_raw_bytes(content, word_offsets, pa.string())
        ).to_numpy()
        return pa.array(
            np.diff(
                sizes_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
            )
        )

    @cached_property
    def _memo(self) -> WordMemo:
        return WordMemo(self._count_words)

    def _count_words(self, words: list[str]) -> pa.Array:
        pre_tokenize = self._file.tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._file.tokenizer.model.tokenize
        single_tokens = self._whole
        counts = []
        for word in words:
            parts = self._added.split(word)
            num_tokens = len(parts) - 1
            for part in parts:
                for pre_token, _ in pre_tokenize(part):
                    num_tokens += (
                        1 if pre_token in single_tokens else len(tokenize(pre_token))
                    )
            counts.append(num_tokens)
        return pa.array(counts, pa.int32())


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of whitespace that follows non-whitespace.

    Pre-tokens never cross these boundaries or depend on text beyond them, so each word can be
    counted independently. All non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3. No
    boundary is added after characters with those lead bytes, since omitting one is always safe.
    """
    is_space = _IS_ASCII_SPACE[content]
    may_end_space = is_space.copy()
    may_end_space[1:] |= content[:-1] == 0xC2
    may_end_space[2:] |= (content[:-2] >= 0xE1) & (content[:-2] <= 0xE3)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~may_end_space[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _require_plain_byte_level(settings: dict) -> None:
    """Raise ``ValueError`` if splitting at word boundaries could change the token count."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    has_whitespace_sensitive_tokens = any(
        any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        or re.search(r"\s", token["content"])
        for token in settings["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or settings["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or has_whitespace_sensitive_tokens
    ):
        raise ValueError(
            "Token counts need a byte-level BPE tokenizer without a normalizer, a prefix space"
            " or added tokens that take in white space."
        )
