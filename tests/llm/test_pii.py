"""PII detection and masking tests. All addresses, numbers and accounts are synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmart.llm import pii
from sparkmart.llm.queries import personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sha256,
    read_texts,
)
from tests.support import to_multiset

FRAGMENTS = [
    *"@@..--  ++()aZ_%é😀\n0123456789",
    *(
        "a.b",
        "x@y.zz",
        "1.2",
        ".255",
        ".256",
        "007.",
        "+1 (555)",
        "555-0100",
        "4111",
        "1111",
    ),
    "4111 1111 1111 1111",
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_with_regex(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_search_matches_regex_reference(text):
    base_spans = [
        span for span in pii.find_spans(text.encode()) if span.kind in pii.BASE_KINDS
    ]
    assert base_spans == find_pii_with_regex(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "see (HTTPS://example.org/~ann?x=1).",
            [("url", "HTTPS://example.org/~ann?x=1")],
        ),
        ("http:// and http://nowhere", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is it",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12-345678, please", [("account", "12-345678")]),
        ("SSN 000-12-3456", [("account", "000-12-3456")]),
        ("on account of 1234567 things, my subaccount 1234567", []),
        (
            "😀 username: ann_b. Ask @ann_b!",
            [("account", "ann_b"), ("account", "@ann_b")],
        ),
        ("login failed for word@@@ @ @x a@handle", []),
        (
            "ip:2001:DB8::8a2e:7. [fe80::1]:80",
            [("ipv6", "2001:DB8::8a2e:7"), ("ipv6", "fe80::1")],
        ),
        (
            "x[1::2], std::bad, 2021:06:22, 2001:db8::1::2, 12001::1 and 2001:db8::1g",
            [],
        ),
        (
            "a.b [AT] example [dot] org.",
            [("spelled_email", "a.b [AT] example [dot] org")],
        ),
        ("ann(at)example.org", [("spelled_email", "ann(at)example.org")]),
        ("[at] example.org, we meet (at) noon", []),
    ],
)
def test_detects_spans_from_url_schemes_and_context_cues(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in pii.find_spans(text.encode())
    ] == expected


@pytest.mark.parametrize(
    "unit", ["a", "a@", "1", "1.", "+1 ", "a.", "http://", "iban ", "abcd:", "a[at]"]
)
def test_scans_repeated_partial_matches_in_linear_time(unit):
    text = f"{unit * 200_000} ann@example.org"
    assert pii.find_spans(text.encode())[-1] == ("email", len(text) - 15, len(text))


def test_sample_corpus_matches_regex_reference(spark, medium_dir):
    expected = Counter()
    for doc_id, text in read_texts(medium_dir):
        spans = find_pii_with_regex(text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id, *counts, sha256(serialized_spans), serialized_spans] += 1
    assert to_multiset(personal_data(spark, medium_dir)) == expected


def test_edge_case_rows_are_fully_scanned_and_masked(spark):
    pii_row = (10, f"{LONG_TEXT} 😀 10.0.0.1@example.org, +1 (555) 555-0100")
    docs = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, pii_row])
    detections = pii.detect_pii(docs).collect()
    assert len(detections) == len(EDGE_CASE_DOCUMENTS) + 1
    assert [row for row in detections if row.spans] == [
        (10, find_pii_with_regex(pii_row[1]))
    ]

    masked = pii.mask_pii(docs)
    assert masked.columns == docs.columns
    expected = Counter([*EDGE_CASE_DOCUMENTS, (10, f"{LONG_TEXT} 😀 <EMAIL>, <PHONE>")])
    assert to_multiset(masked.select("doc_id", "text")) == expected
