"""Test winnowing-based line deduplication against a brute-force lookup of every line window."""

from __future__ import annotations

import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from sluiceway.llm.line_dedup import dedup_lines, drop_repeated_lines
from sluiceway.llm.statements import LINE_DEDUP_SQL
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def iter_line_windows(lines, window):
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    for length in range(1, window + 1):
        for indices in zip(*(nonblank_indices[offset:] for offset in range(length))):
            yield indices, tuple(lines[i] for i in indices)


def brute_force_line_dedup(rows, window, min_words=50, min_documents=10):
    seen, doc_ids_by_content = set(), defaultdict(set)
    for doc_id, text in rows:
        for _, content in iter_line_windows(text.split("\n"), window):
            doc_ids_by_content[content].add(doc_id)
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for indices, content in iter_line_windows(lines, window):
            is_long = (
                len(indices) == window or len(" ".join(content).split()) >= min_words
            )
            if content in seen and (
                is_long or len(doc_ids_by_content[content]) >= min_documents
            ):
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield doc_id, "\n".join(remaining_lines), len(lines), len(removed)


# No line appears in 1,000 documents, so the cases with that threshold exercise winnowing only.
@pytest.mark.parametrize(
    "window, common", [(1, 1000), (3, 1000), (5, 1000), (3, 10), (5, 120)]
)
def test_dedup_lines_matches_brute_force(spark, window, common):
    rng = random.Random(window)
    lines = ["", " ", *"abcdé"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 30)))) for n in range(150)
    ]
    rows.append((150, "\n".join(str(n % 20_000) for n in range(50_000))))
    actual_df = dedup_lines(
        make_documents_df(spark, rows), window, min_documents=common
    ).drop("runs")
    assert to_multiset(actual_df) == to_multiset(
        brute_force_line_dedup(rows, window, min_documents=common)
    )


def test_removes_one_or_two_line_duplicates_only_if_long_or_frequent(spark):
    # Each case pairs a synthetic input text with its expected output.
    long_line = generate_text(50, 1)
    long_pair = f"{generate_text(25, 2)}\n\n{generate_text(25, 3)}"
    short_line = f" {generate_text(49, 4)} "
    short_pair = f"{generate_text(25, 5)}\n{generate_text(24, 6)}"
    unchanged = [
        long_line,
        long_pair,
        "footer",
        *[short_line, short_pair] * 2,
        *["rare"] * 8,
        "rare\nx\nrare",
    ]
    cases = [
        *zip(unchanged, unchanged),
        (long_line, ""),
        (long_pair, ""),
        (f"a\n{long_line}\nb\n{long_pair}\nc", "a\nb\nc"),
        (f"{generate_text(60, 7)}\n{generate_text(60, 7)}", generate_text(60, 7)),
        *((f"page {n}\nfooter", f"page {n}") for n in range(9)),
    ]
    texts, expected_texts = zip(*cases)
    actual_rows = (
        dedup_lines(make_documents_df(spark, enumerate(texts))).drop("runs").collect()
    )
    assert to_multiset(row[:2] for row in actual_rows) == to_multiset(
        enumerate(expected_texts)
    )
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    with duckdb.connect() as connection:
        sql_rows = (
            connection.register("documents", table).sql(LINE_DEDUP_SQL).fetchall()
        )
    assert to_multiset(sql_rows) == to_multiset(actual_rows)


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows("a\nb\nc"), (2000, "x\na\n\nb\nc\n\ny")]
    )
    assert to_multiset(dedup_lines(docs_df)) == to_multiset(
        [
            (1000, None, 0, 0, []),
            (1001, "", 1, 0, []),
            (1002, " \t\n\n\x0b\x0c\r\n", 4, 0, []),
            *[(1003, "a\nb\nc", 3, 0, [])] * 2,
            (1003, "same id", 1, 0, []),
            (1004, "a\x00b 😀", 1, 0, []),
            (2000, "x\n\ny", 7, 4, [(1, 5)]),
            (None, "", 3, 3, [(0, 3)]),
            (None, None, 0, 0, []),
        ]
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("runs", "row", "document")) == {
        ("extra",) * 3: 9
    }
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
