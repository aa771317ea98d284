"""Test the pipeline on a synthetic corpus with one injected defect per stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from sluiceway.llm import frames
from sluiceway.runtime import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.test_lost_executors import simulate_executor_loss_before

BENCHMARK_ITEM = generate_text(30, 500)
FOOTER = "\n".join(generate_text(5, seed) for seed in (501, 502, 503))
CLEAN_DOCS = [(n, generate_text(100 + n, n)) for n in range(20)]
DIRTY_DOCS = [
    (20, generate_text(80, 20).replace(" ", " | ")),
    (21, generate_text(80, 21).replace(" ", " | ")),
    (22, f"{generate_text(90, 22)}\n{FOOTER}"),
    (23, f"{generate_text(90, 23)}\n{FOOTER}"),
    (24, f"{generate_text(90, 22)}\n{FOOTER}"),
    (25, f"{generate_text(100, 0)} appended"),
    (26, f"{generate_text(70, 26)} {BENCHMARK_ITEM}"),
]


@pytest.fixture
def corpus(spark, tmp_path):
    labels = [{"doc_id": n, "quality": int(n < 20)} for n in range(21)]
    benchmark_df = create_local_df(
        spark, [{"item_id": 1, "text": BENCHMARK_ITEM}, {}], "item_id long, text string"
    )
    labels_df = create_local_df(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_its_defect_despite_executor_loss(
    spark, corpus, monkeypatch
):
    simulate_executor_loss_before(spark, monkeypatch, frames, "materialize")
    docs_df = make_documents_df(
        spark,
        [*CLEAN_DOCS, *DIRTY_DOCS, *make_edge_case_rows(generate_text(50_000, 600))],
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    dropped_ids_per_stage = [
        [20, 21, 1000, 1001, 1002, 1003, 1004, None],
        [24, None],
        [25, 1003],
        [26],
    ]
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, dropped_ids_per_stage, strict=True
    ):
        filtered_df = frames.materialize_to_scratch(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            filtered_df.select("doc_id")
        ) + to_multiset(zip(dropped_ids))
        docs_df = filtered_df
    edited_row = docs_df.filter("doc_id = 23").first()
    assert (edited_row.text, edited_row.n_chars) == (
        generate_text(90, 23),
        len(generate_text(90, 23)),
    )
    encoded_df = tokenize(spark, docs_df, corpus).filter(
        "n_tokens = size(ids) AND n_tokens > 90"
    )
    assert to_multiset(encoded_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    make_documents_df(spark, []).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, corpus).isEmpty()
