"""Test block-max WAND against exhaustive scoring, and detection of injected leaks. Benchmark items are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from sluiceway.llm import decontamination, queries, wand
from sluiceway.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    split_questions_and_answers,
)
from sluiceway.runtime import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

QUESTION = generate_text(30, 1)
ANSWER = generate_text(20, 2)


def make_benchmark_df(spark, *items):
    records = [dict(zip(["item_id", "question", "answer"], item)) for item in items]
    return with_colliding_columns(
        create_local_df(spark, records, "item_id long, question string, answer string")
    )


@pytest.mark.parametrize("block", [1, 4, 32])
@pytest.mark.parametrize("threshold", [1, 300, 900, 10**6])
def test_search_returns_all_scores_at_or_above_threshold(monkeypatch, block, threshold):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(block)
    has_posting = rng.random((40, 200)) < rng.random((40, 1))
    weights = rng.geometric(0.02, (40, 200)) * has_posting
    weights[:, 100] += 1
    query_terms = rng.random((60, 40)) < 0.2
    index = wand.InvertedIndex(*np.nonzero(weights), weights[weights > 0])
    hits = [
        hit
        for batch in index.search(*np.nonzero(query_terms), threshold)
        for hit in zip(*batch)
    ]
    scores = query_terms @ weights
    assert sorted(hits) == [
        (*idx, scores[idx]) for idx in zip(*np.nonzero(scores >= threshold))
    ]


@pytest.mark.parametrize("index_words", [10**6, 30])
def test_distinguishes_leaks_from_chance_overlap(spark, monkeypatch, index_words):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    words = QUESTION.split()
    snippets = [
        (f"{QUESTION}? {ANSWER}", "question_and_answer"),
        ("«" + "»,\n“".join(words).upper(), "question"),
        (
            " ".join([*words[:10], "edited", *words[11:20], "inserted", *words[20:]]),
            "question",
        ),
        (ANSWER, "answer"),
        (" ".join(words[5:18]), "excerpt"),
        (" ".join(words[5:17]), None),
        (" ".join(reversed(words)), None),
    ]
    cases = [
        (text, leak_type, padding)
        for text, leak_type in snippets
        for padding in (0, 50, 120, 127)
    ]
    rows = enumerate(
        f"{generate_text(padding, 7)} {text} {generate_text(padding, 8)}"
        for text, _, padding in cases
    )
    benchmark_df = make_benchmark_df(
        spark,
        (1, QUESTION, ANSWER),
        (2, generate_text(40, 3), "yes"),
        (3, generate_text(9, 4), None),
    )
    matches_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df
    ).select("doc_id", "item_id", "leaked")
    assert to_multiset(matches_df) == to_multiset(
        (n, 1, leak_type) for n, (_, leak_type, _) in enumerate(cases) if leak_type
    )


def test_detects_short_question_or_answer_quoted_alone(spark):
    short_questions = [
        (size, generate_text(size, 100 + size), generate_text(30, 200 + size))
        for size in range(7, 13)
    ]
    short_answers = [
        (-size, generate_text(30, 300 + size), generate_text(size, 400 + size))
        for size in range(7, 13)
    ]
    quotes = [(n, text, "question") for n, text, _ in short_questions]
    quotes += [(n, text, "answer") for n, _, text in short_answers]
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(124, 7)} {text} {generate_text(9, 8)}")
            for n, text, _ in quotes
        ],
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, *short_questions, *short_answers)
    )["doc_id", "item_id", "leaked"]
    assert to_multiset(matches_df) == to_multiset(
        (n, n, leak_type) for n, _, leak_type in quotes if abs(n) >= 8
    )


def test_drop_contaminated_keeps_one_index_in_plan_for_multi_index_benchmark(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 30)
    items = [(item_id, generate_text(30, item_id), None) for item_id in range(1, 4)]
    docs_df = make_documents_df(
        spark,
        [
            *(item[:2] for item in items),
            (4, generate_text(30, 4)),
            *make_edge_case_rows(QUESTION),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, *items))
    clean_df.explain()
    assert capsys.readouterr().out.count("flags(") == 1
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id")) == to_multiset(
        zip([4, 1000, 1001, 1002, 1003, 1004, None])
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows(f"{generate_text(200_000, 5)} {QUESTION}")
    )
    benchmark_df = make_benchmark_df(
        spark, *[(None, QUESTION, None)] * 2, (2, None, None), (3, "same", "id")
    )
    matches_df = find_contamination(docs_df, benchmark_df)[
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    ]
    assert to_multiset(matches_df) == to_multiset(
        (doc_id, None, 1.0, None) for doc_id in (1003, 1003, None)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id")) == to_multiset(
        zip([1000, 1001, 1002, 1003, 1004, None])
    )
    assert find_contamination(docs_df, make_benchmark_df(spark)).isEmpty()
    assert find_contamination(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_splits_plain_text_items_into_question_and_answer(spark):
    expected_splits = {
        "Why? So. Answer: It is. Yes.": ("Why? So. ", "It is. Yes."),
        "One. Why? So. Yes.": ("One. Why?", "So. Yes."),
        "One. Two. Three.": ("One. Two.", "Three."),
        "Only one?": ("Only one?", ""),
        None: (None, None),
    }
    benchmark_df = create_local_df(
        spark, [{"text": text} for text in expected_splits], "item_id int, text string"
    )
    assert to_multiset(
        split_questions_and_answers(benchmark_df).drop("item_id")
    ) == to_multiset(expected_splits.values())


def test_contamination_report_finds_quoted_items(spark, medium_snapshot):
    docs = queries.read_table(spark, medium_snapshot, "documents").collect()
    items = queries.read_table(spark, medium_snapshot, "benchmark").collect()
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    reported = set(
        to_multiset(
            queries.contamination_report(spark, medium_snapshot).select(
                "doc_id", "item_id"
            )
        )
    )
    assert exact_matches and exact_matches <= reported
    assert {item_id for _, item_id in reported} == {
        item_id for _, item_id in exact_matches
    }
