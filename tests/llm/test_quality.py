"""Test text statistics against naive counting, and the isolation forest on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries
from sluiceway.llm.isolation import IsolationForest
from sluiceway.llm.quality import drop_low_quality, evaluate_quality
from sluiceway.llm.text_statistics import compute_text_statistics
from sluiceway.runtime import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = "[^ \t-\r]+"


def by_counting(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, *pairs):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return create_local_df(spark, records, "doc_id long, quality int")


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a\n", "b ", "😀", "#", "\r", "\x0b", "\xa0", "\x1c", "\n", "A"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5)
)
def test_text_statistics_match_naive_counts(texts):
    stats = compute_text_statistics(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(stats[name] for name in BASE_COUNT_COLUMNS))) == list(
        map(by_counting, texts)
    )


def test_isolation_forest_scores_rare_and_unseen_rows_as_anomalies():
    features = np.column_stack(
        [np.random.default_rng(1).normal(size=1000), np.zeros(1000)]
    )
    forest = IsolationForest(
        features, np.array([0.1, 0.1]), trees=50, rows_per_tree=256, seed=1
    )
    inlier_score, rare_score, unseen_score = forest.scores(
        np.array([[0, 0], [3, 0], [0, 1]])
    )
    assert inlier_score < 0.5 < min(rare_score, unseen_score)


def test_predicts_held_out_labels(spark, medium_snapshot):
    docs_df = queries.read_table(spark, medium_snapshot, "documents")
    labels_df = queries.read_table(spark, medium_snapshot, "labels")
    predictions_df = evaluate_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    confusion_matrix = to_multiset(
        predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_quality_report_applies_base_rules(spark, small_snapshot):
    texts_by_id = dict(
        queries.read_table(spark, small_snapshot, "documents")[
            "doc_id", "text"
        ].collect()
    )
    for row in queries.quality_report(spark, small_snapshot).collect():
        assert row[1:6] == by_counting(texts_by_id.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert not texts_by_id


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic low-quality documents.
    low_quality_rows = [
        (n, generate_text(80, n).replace(" ", "### ")) for n in (50, 51, 52)
    ]
    rows = [
        *((n, generate_text(49 + n, n)) for n in range(30)),
        *low_quality_rows,
        *make_edge_case_rows(generate_text(200_000, 99)),
    ]
    docs_df = make_documents_df(spark, rows)
    expected_ids = [*range(1, 30), 1003, 1003, None]
    edge_case_labels = [(51, 1), (51, 0), (None, 0), (3, None), (4, 7), (777, 0)]
    labels_df = make_labels_df(
        spark, *((n, 1) for n in range(20)), (50, 0), (50, 0), *edge_case_labels
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(zip(expected_ids))
    no_labels_df = evaluate_quality(docs_df, make_labels_df(spark)).filter("kept")
    assert to_multiset(no_labels_df.select("doc_id")) == to_multiset(
        zip([*expected_ids, 50, 51, 52])
    )
    assert evaluate_quality(make_documents_df(spark, []), labels_df).isEmpty()
