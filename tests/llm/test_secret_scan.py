"""Test known secret patterns, entropy detection and the allow list. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries
from sluiceway.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    find_secrets,
    max_window_entropies,
    secret_spans,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

HIGH_ENTROPY_TOKEN = "q7Zp0Xv3Lm9Kd2Rt8Ws5Yb1Hn6Jc4Fg"


def spans(text, allowed=AllowList()):
    return secret_spans(pa.array(["", text]), CHARACTER_CLASSES, allowed)[1]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abcdé", min_size=6, max_size=40), min_size=1, max_size=5))
def test_sliding_window_entropy_matches_brute_force(candidates):
    def entropy(window):
        return -sum(n / 6 * math.log2(n / 6) for n in Counter(window).values())

    expected = [
        max(entropy(text[i : i + 6]) for i in range(len(text) - 5))
        for text in candidates
    ]
    assert max_window_entropies(candidates, 6) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('😀 "Api_Key" : "abc.de"', [("assign", 3, 21)]),
        ("PASSWD=12345 apikey=123456", [("assign", 13, 26)]),
        ("token=token = abcdefgh", []),
        ("token\t=abcdefgh ſecret=abcdefgh toKen=abcdefgh", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "A" * 16, [("access", 21, 41)]),
        ("a" * 23 + "G" + "a" * 24, [("hex", 24, 48)]),
        ("secret=" + "0f" * 12, [("assign", 0, 31), ("hex", 7, 31)]),
        (f"key {HIGH_ENTROPY_TOKEN}.", [("entropy_base64", 4, 35)]),
        (f"token={HIGH_ENTROPY_TOKEN}", [("assign", 0, 37)]),
        ("z" * 500 + HIGH_ENTROPY_TOKEN + "z" * 500, [("entropy_base64", 0, 1031)]),
        ("9F3A1C7E5B2D8064FA17C3E9", [("entropy_hex", 0, 24)]),
    ],
)
def test_returns_expected_spans_for_each_secret_type(text, expected):
    assert spans(text) == expected


def test_allow_list_suppresses_only_entropy_matches():
    benign_texts = [
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}",
        f'integrity="sha384-{HIGH_ENTROPY_TOKEN}"',
        "usr/local/QuickBrownFox_jumps-over",
        "XMLHttpRequestUpload Base64EncodedString getElementsByTagNameNS",
        string.ascii_letters,
    ]
    assert not any(map(spans, benign_texts))
    allow_list = AllowList(values=frozenset([HIGH_ENTROPY_TOKEN]))
    assert spans(f"{HIGH_ENTROPY_TOKEN} token: {HIGH_ENTROPY_TOKEN}", allow_list) == [
        ("assign", 32, 70)
    ]


def test_detects_random_keys_and_ignores_prose():
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(500)
    ]
    assert len(spans(" ".join(keys))) >= 495
    assert (
        spans(generate_text(5000, seed=1).replace(" k", "k").replace(" l", "l")) == []
    )


@pytest.mark.parametrize("length", [16, 19, 23, 24, 32])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ],
)
def test_detects_short_and_lowercase_keys_without_context_keyword(alphabet, length):
    rng = random.Random(length)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    spans_per_key = secret_spans(pa.array(keys), CHARACTER_CLASSES, AllowList())
    assert (
        sum(
            [span[1:] for span in key_spans] == [(0, length)]
            for key_spans in spans_per_key
        )
        >= 900
    )


def test_scans_and_redacts_edge_case_rows(spark):
    text = f"{generate_text(200_000, seed=2)} secret={'0f' * 12} end"
    rows = make_edge_case_rows(text)
    actual_df = find_secrets(make_documents_df(spark, rows), redact=True)
    redacted_by_text = {text: text.replace(f"secret={'0f' * 12}", "[assign]")}
    expected = [
        (doc_id, redacted_by_text.get(doc_text, doc_text or ""))
        for doc_id, doc_text in rows
    ]
    assert to_multiset(actual_df.select("doc_id", "redacted")) == to_multiset(expected)
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_secret_report_digest_covers_only_known_patterns(spark, tmp_path):
    rows = [(1, f"{HIGH_ENTROPY_TOKEN} secret={'0f' * 12}"), (2, None)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:32:63,hex:39:63"
    assert sorted(queries.secret_report(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"entropy_base64:0:31,{pattern_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
