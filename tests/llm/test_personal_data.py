"""Test PII detection by anchor expansion against full-text regexes. All names and numbers are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from sluiceway.llm import queries
from sluiceway.llm.personal_data import (
    DETECTORS,
    BASE_DETECTORS,
    find_personal_data,
    personal_spans,
)
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(number):
    weighted = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(number))
    )
    return sum(digits(weighted)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def by_patterns(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_expansion_matches_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@@...+- ()a😀",
        "1",
        "25",
        "256",
        "007",
        "0000",
        "4111 1111",
        "b.c",
        "+1",
        "1.2",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(4000)]
    expected = list(map(by_patterns, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert personal_spans(pa.array(texts), BASE_DETECTORS) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "to kim [at] example (dot) org.",
            {"spelled_email": "kim [at] example (dot) org"},
        ),
        (
            "ftp://kim:pw@host/ and https://example.org/a:b",
            {"url_login": "ftp://kim:pw"},
        ),
        (
            "from 2001:db8::8a2e:370 at 12:30:45 in std::bad",
            {"ipv6": "2001:db8::8a2e:370"},
        ),
        ("Tel.: (030) 555-0100; hotel 030 555 0100", {"local_phone": "(030) 555-0100"}),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("IBAN GB83WEST12345698765432", {}),
        ("Account no. 12-345678, account 42", {"account": "12-345678"}),
        ("SSN is 078-05-1120, SSN 000-05-1120", {"ssn": "078-05-1120"}),
        (
            "at 12b Old Mill Road, not 3 Big Roadsters",
            {"street_address": "12b Old Mill Road"},
        ),
    ],
)
def test_context_detectors_match_only_valid_values(text, expected):
    [spans] = personal_spans(pa.array([text]), DETECTORS)
    assert [(kind, text[start:end]) for kind, start, end in spans] == list(
        expected.items()
    )


def test_scans_and_redacts_edge_case_rows(spark):
    filler = " x ".join(
        ["9" * 100_000 + ".1.1.1", "a" * 10**6 + "@", "@" * 50_000, ":1" * 50_000]
    )
    rows = make_edge_case_rows(f"{filler} x kim@example.org")
    actual_df = find_personal_data(make_documents_df(spark, rows), redact=True)
    expected = [
        (doc_id, (text or "").replace("kim@example.org", "[email]"))
        for doc_id, text in rows
    ]
    assert to_multiset(actual_df.select("doc_id", "redacted")) == to_multiset(expected)
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_personal_data_report_matches_reference_regexes(spark, medium_snapshot):
    docs_df = queries.read_table(spark, medium_snapshot, "documents")
    texts_by_id = dict(docs_df.select("doc_id", "text").collect())
    for row in queries.personal_data_report(spark, medium_snapshot).collect():
        expected = by_patterns(texts_by_id.pop(row.doc_id))
        assert row.spans == ",".join(":".join(map(str, span)) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
    assert not texts_by_id
