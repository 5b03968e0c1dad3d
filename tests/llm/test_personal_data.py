"""Tests for PII detection. All names, numbers, addresses and credentials here are synthetic."""

import random
import re
import time
from hashlib import sha256

import pytest

from farehouse.llm.personal_data import (
    BASE_KINDS,
    PersonalDataScanner,
    find_personal_data,
    redact_personal_data,
)
from farehouse.llm.queries import personal_data_report
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    get_physical_plan,
    read_docs,
)

CARD_NUMBER = "4111111111111111"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_scanner_matches_reference_regexes():
    rng = random.Random(5)
    scanner = PersonalDataScanner()
    seen_kinds = set()
    fragments = [
        *"@@+.....- ()a_é٣🚕0",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "555 01",
        "1.2.3",
        CARD_NUMBER,
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        base_spans = [span for span in scanner.scan(text) if span.kind in BASE_KINDS]
        assert base_spans == reference_pii_spans(text), text
        seen_kinds |= {span.kind for span in base_spans}
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("write to ann [at] example.org.", "masked_email", "ann [at] example.org"),
        ("from 2001:db8::7:1.", "ipv6", "2001:db8::7:1"),
        (f"order 12345 {CARD_NUMBER} paid", "listed_card", CARD_NUMBER),
        ('<a href="tel:202-555-0100">', "phone_link", "tel:202-555-0100"),
        ("ftp://ann:notreal@host/x", "url_credentials", "ann:notreal"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account No. 0012-3456-78, thanks", "account", "0012-3456-78"),
        ("SSN 123-45-6789", "ssn", "123-45-6789"),
        ('my_token = "made0up0value"', "secret", "made0up0value"),
        ("at 12 Old Example Road.", "street_address", "12 Old Example Road"),
    ],
)
def test_detects_pii_from_context_cues(text, kind, value):
    assert [
        (span.kind, text[span.start : span.end])
        for span in PersonalDataScanner().scan(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "meet @noon or (at) home, 1+1 is 2, version 1.2.3, 999.1.1.1",
        "std::vector and a::b at https://example.org:8080/a at 12:30:45",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 666-45-6789, account number 12",
        "the secret is patience; password: required; tokens = 1234abcd5678",
        "12 people on the Long Road, hotel: 202 555 0100, 4111111111111112",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert PersonalDataScanner().scan(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "@", "a@", "+1", "::", "token=", "://", " Road"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    PersonalDataScanner().scan(unit * 50_000)
    assert time.process_time() - start_time < 3


def test_query_hashes_base_spans_without_shuffle(spark, medium_dir):
    report_df = personal_data_report(spark, medium_dir)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("EvalPython") == 1
    )
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in read_docs(medium_dir):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)


def test_edge_case_documents_have_no_spans(spark):
    assert values(find_personal_data(make_edge_case_docs_df(spark)), "spans") == [
        []
    ] * len(EDGE_CASE_DOCS)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_handles_long_texts(spark):
    texts = [None, "🚕 a@10.0.0.1 or +1 202 555 0100.", f"{LONG_TEXT} ann@example.org"]
    redacted = values(
        redact_personal_data(documents(spark, list(enumerate(texts)))), "text"
    )
    assert redacted == ["", "🚕 [EMAIL] or [PHONE].", f"{LONG_TEXT} [EMAIL]"]
