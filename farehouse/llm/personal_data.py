"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords.
A small parser then runs at each anchor to find the span boundaries and validate the match. Text
without anchors only costs the initial pass. Rows are independent, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farehouse.llm import anchor_parsers as parsers
from farehouse.llm.batches import map_texts

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A PII match with its kind and code point offsets (``start`` inclusive, ``end`` exclusive)."""

    kind: str
    start: int
    end: int


class DetectionRule(NamedTuple):
    """The anchor strings for one kind of PII and the parser to run at each anchor match."""

    anchors: Iterable[str]
    parse: Callable[[str, int, int, int], parsers.ParseResult | None]


def _expand_case_variants(*keywords: str) -> frozenset[str]:
    converters = (str, str.lower, str.upper, str.title, str.capitalize)
    return frozenset(convert(keyword) for keyword in keywords for convert in converters)


RULES = {
    "email": DetectionRule(["@"], parsers.email),
    "ip": DetectionRule(parsers.DIGITS, parsers.ip_address),
    "card": DetectionRule(parsers.DIGITS, parsers.card),
    "phone": DetectionRule(["+"], parsers.phone),
    "masked_email": DetectionRule(
        _expand_case_variants("[at]", "(at)", " [at] ", " (at) "), parsers.email
    ),
    "ipv6": DetectionRule(["::", "2001:", "fe80:"], parsers.ipv6_address),
    "listed_card": DetectionRule(parsers.DIGITS, parsers.card_among_numbers),
    "phone_link": DetectionRule(_expand_case_variants("tel:", "sms:"), parsers.phone),
    "url_credentials": DetectionRule(["://"], parsers.url_credentials),
    "iban": DetectionRule(_expand_case_variants("iban"), parsers.iban),
    "account": DetectionRule(
        _expand_case_variants(
            "account number", "account no", "acct", "routing number", "kontonummer"
        ),
        parsers.account_number,
    ),
    "ssn": DetectionRule(
        _expand_case_variants("ssn", "social security number"),
        parsers.social_security_number,
    ),
    "secret": DetectionRule(
        _expand_case_variants(
            "token", "password", "passwd", "secret", "api_key", "apiKey", "API key"
        ),
        parsers.secret,
    ),
    "street_address": DetectionRule(
        [" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard"],
        parsers.street_address,
    ),
}
# Kinds identified by format alone. They take precedence when another kind matches the same span.
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(text: Column | str, kinds: Iterable[str] = RULES) -> Column:
    """Return PII spans as a ``SPANS_TYPE`` column, sorted by kind (``RULES`` order), then start.

    Spans of the same kind are leftmost and non-overlapping, and substrings of a match that fails
    validation are not retried. Spans of different kinds may overlap. Null or empty text has no spans.
    """
    return map_texts(
        text, PersonalDataScanner.find_spans, PersonalDataScanner(kinds), SPANS_TYPE
    )


def find_personal_data(docs: DataFrame, kinds: Iterable[str] = RULES) -> DataFrame:
    """Add a ``spans`` column of PII matches to ``docs``, overwriting it if it already exists."""
    return docs.withColumn("spans", personal_data_spans("text", kinds))


def redact_personal_data(docs: DataFrame, kinds: Iterable[str] = RULES) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Null text becomes empty.

    Overlapping spans are merged and use the placeholder of the first span.
    """
    return docs.withColumn(
        "text",
        map_texts(
            "text", PersonalDataScanner.redact, PersonalDataScanner(kinds), "string"
        ),
    )


class PersonalDataScanner:
    """Detects the selected kinds of PII in batches of texts."""

    def __init__(self, kinds: Iterable[str] = RULES):
        kinds = set(kinds)
        if not kinds or not kinds <= RULES.keys():
            raise ValueError(f"Choose one or more of these kinds: {', '.join(RULES)}.")
        self._kinds = [kind for kind in RULES if kind in kinds]

    def find_spans(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans for each text in the batch."""
        return pa.array(
            [self.scan(text) for text in texts.to_pylist()], _SPANS_ARROW_TYPE
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Replace the PII spans in each text with placeholders."""
        return pa.array(
            [self._redacted(text) for text in texts.to_pylist()], pa.string()
        )

    def scan(self, text: str) -> list[Span]:
        """Return the PII spans in a single text."""
        min_starts = dict.fromkeys(self._kinds, 0)
        matches = []
        for last_index, (anchor_length, rules) in self._automaton.iter(text):
            pos = last_index + 1 - anchor_length
            for kind, parse in rules:
                if pos >= min_starts[kind] and (
                    result := parse(text, pos, last_index + 1, min_starts[kind])
                ):
                    min_starts[kind] = result.end
                    if result.valid:
                        matches.append(Span(kind, result.start, result.end))
        base_ranges = {span[1:] for span in matches if span.kind in BASE_KINDS}
        spans = [
            span
            for span in matches
            if span.kind in BASE_KINDS or span[1:] not in base_ranges
        ]
        return sorted(
            spans, key=lambda span: (self._kinds.index(span.kind), span.start)
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for kind in self._kinds:
            for anchor in RULES[kind].anchors:
                anchor_length, rules = automaton.get(anchor, (len(anchor), ()))
                automaton.add_word(
                    anchor, (anchor_length, (*rules, (kind, RULES[kind].parse)))
                )
        automaton.make_automaton()
        return automaton

    def _redacted(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(self.scan(text), key=lambda span: span.start):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]
