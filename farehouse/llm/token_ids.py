"""Encode full texts as token ids, stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    LARGE_SLICE_BYTES,
    Batches,
    WordMemo,
    Words,
    sizes_to_offsets,
    from_raw_bytes,
    map_batches,
    to_raw_bytes,
    sanitize_utf8,
    slice_batches,
)
from farehouse.llm.tokenizer_files import TokenizerFile

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256

# Tokenizer steps whose output for a word does not depend on its position in the text.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def tokenize_documents(
    docs: DataFrame, tokenizer: str | Path, end_id: int
) -> DataFrame:
    """Return ``doc_id`` and ``all_ids``, the document's token ids followed by ``end_id``.

    No other special tokens are added.
    """
    encoder = TokenEncoder(TokenizerFile.read(tokenizer), end_id)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return map_batches(texts, _encode, "doc_id long, all_ids binary", broadcast_encoder)


class TokenEncoder:
    """Encodes batches of texts, caching ids per word if the tokenizer discards whitespace."""

    def __init__(self, file: TokenizerFile, end_id: int):
        self._file = file
        self._end = np.array(end_id, ID_TYPE).tobytes()
        self._by_word = _encodes_words_independently(file.settings())

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into a single binary value."""
        if self._by_word:
            words = Words.of(texts)
            content, offsets = to_raw_bytes(self._memo(words.values))
            ids = from_raw_bytes(
                content, offsets[sizes_to_offsets(words.sizes)], pa.binary()
            )
        else:
            encode = self._file.tokenizer.encode
            id_lists = (
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            )
            ids = pa.array(
                [np.array(id_list, ID_TYPE).tobytes() for id_list in id_lists],
                pa.binary(),
            )
        return pc.binary_join_element_wise(ids, self._end, b"")

    @cached_property
    def _memo(self) -> WordMemo:
        return WordMemo(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encode = self._file.tokenizer.encode
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = encode(batch, is_pretokenized=True, add_special_tokens=False)
            ids += encoding.ids
            word_idx = np.array(encoding.word_ids, np.int64)
            token_counts[start : start + len(batch)] = np.bincount(
                word_idx, minlength=len(batch)
            )
        offsets = sizes_to_offsets(token_counts) * ID_TYPE.itemsize
        return from_raw_bytes(np.array(ids, ID_TYPE), offsets, pa.binary())


def _encode(
    batches: Batches, encoder: Broadcast[TokenEncoder]
) -> Iterator[pa.RecordBatch]:
    """Encode and yield one slice at a time, since token ids use more memory than the source text."""
    for batch in slice_batches(batches, LARGE_SLICE_BYTES):
        ids = encoder.value.encode_texts(batch["text"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "all_ids": ids})


def _encodes_words_independently(settings: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding the full text."""
    normalizer = settings["normalizer"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _SPACE_DROPPING_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"\s", token["content"]) for token in settings["added_tokens"]
        )
    )
