"""Test Burrows-Wheeler substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries, substring_dedup
from sluiceway.llm.bwt import (
    BurrowsWheelerTransform,
    build_lcp_array,
    build_suffix_array,
)
from sluiceway.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows, length):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        doc[offset : offset + length]
        for _, doc in contents
        for offset in range(len(doc) - length + 1)
    )
    for doc_id, content in contents:
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if window_counts[content[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduped


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_lcp_array_is_correct_up_to_limit(symbols, limit):
    text = bytes([*symbols, 0])
    sorted_suffixes = sorted(text[offset:] for offset in range(len(text)))
    text_array = np.array(list(text))
    suffix_array, rank = build_suffix_array(text_array)
    assert [text[offset:] for offset in suffix_array] == sorted_suffixes
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert list(
        build_lcp_array(BurrowsWheelerTransform(text_array, suffix_array, rank), limit)
    ) == [0, *expected_lcp, 0]


@pytest.mark.parametrize("length", [2, 13])
def test_dense_duplicates_match_brute_force(spark, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 2 else [chr(code) for code in range(128)]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 60)))) for n in range(100)
    ]
    assert to_multiset(
        remove_duplicate_substrings(make_documents_df(spark, rows), length)
    ) == to_multiset(brute_force_dedup(rows, length))


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    def random_letters(count, seed):
        return "".join(random.Random(seed).choices("abcdefghij", k=count))

    texts = [
        *[
            f"{delimiter}{random_letters(199, 1)}{delimiter}{random_letters(200, 2)}{delimiter}"
            for delimiter in "XY"
        ],
        *[random_letters(199, 3)] * 2,
        *[
            random_letters(300, 4),
            random_letters(300, 4)[:150],
            random_letters(300, 4)[150:],
        ],
        *[random_letters(250, 5) + "é", random_letters(250, 5) + "è"],
        *[
            "y" * 200,
            "z" * 201,
            (random_letters(7, 6) * 40)[:207],
            (random_letters(150, 7) * 3)[:350],
        ],
        "-" * 100_000 + generate_text(30_000, 8) + generate_text(100, 8),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(60, 9))]
    assert to_multiset(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == to_multiset(brute_force_dedup(rows, 200))
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_splitting_hot_anchors_misses_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_ANCHOR_BYTES", 300)
    rng = random.Random(1)
    shared_text = generate_text(40, 1)
    rows = [
        (
            n,
            generate_text(3, rng.randrange(20))
            + shared_text[: rng.randint(15, 70)]
            + generate_text(3, 100 + n),
        )
        for n in range(120)
    ]
    assert to_multiset(
        remove_duplicate_substrings(make_documents_df(spark, rows), 50)
    ) == to_multiset(brute_force_dedup(rows, 50))


def test_repeated_passage_report_matches_brute_force(spark, small_snapshot):
    rows = queries.read_table(spark, small_snapshot, "documents")[
        "doc_id", "text"
    ].collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(rows, 200)
    ]
    assert to_multiset(
        queries.repeated_passage_report(spark, small_snapshot)
    ) == to_multiset(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
    st.data(),
)
def test_duplicate_windows_map_to_same_anchor(texts, window_size, data):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substring_dedup, "_HASHING_BYTES", data.draw(st.integers(1, 100)))
        ngram_size = data.draw(st.integers(1, window_size))
        segments_per_text = substring_dedup._compute_segments(
            pa.array(texts), window_size, ngram_size
        ).to_pylist()
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    for text, segments in zip(texts, segments_per_text):
        window_starts = []
        for anchor, start, length, is_repeated in map(dict.values, segments):
            anchor_counts[anchor] += 1 + is_repeated
            for offset in range(start, start + length - window_size + 1):
                anchors_by_window[text[offset : offset + window_size]].append(anchor)
                window_starts.append(offset)
        assert window_starts == list(range(len(text) - window_size + 1))
    for first, *others in anchors_by_window.values():
        assert not others or (set(others) == {first} and anchor_counts[first] > 1)
