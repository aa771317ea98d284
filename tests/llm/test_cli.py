"""End-to-end tests of chained CLI commands. The texts, email address and password are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from sluiceway.llm.cli import main
from sluiceway.llm.sharding import Shards
from sluiceway.runtime import create_local_df
from tests.llm.corpora import to_multiset, generate_text


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, *rows):
        column_names = [column.split()[0] for column in schema.split(",")]
        df = create_local_df(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(tmp_path):
    def run_command(command, input_path, *options):
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ]
        )
        return f"{tmp_path}/{command}"

    return run_command


def test_cleaning_commands_can_be_chained(spark, table, run):
    first, second, leaked = (generate_text(40, seed) for seed in range(3))
    texts = [f"menu\n{first}", f"menu\n{second}", f"{first} more", leaked, "short"]
    docs_path = table("docs", "doc_id long, text string", *enumerate(texts))
    labels_path = table("labels", "doc_id long, quality int")
    benchmark_path = table("items", "item_id long, text string", (1, leaked))
    docs_path = run(
        "filter-quality", docs_path, "--labels", labels_path, "--min-words", "10"
    )
    docs_path = run(
        "dedup-documents", run("dedup-lines", docs_path, "--min-lines", "1")
    )
    docs_path = run("decontaminate", docs_path, "--benchmark", benchmark_path)
    vocab_args = "--vocabulary", os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    decoded_df = spark.read.parquet(
        run("decode", run("encode", docs_path, *vocab_args), *vocab_args)
    )
    assert to_multiset(decoded_df) == to_multiset([(0, texts[0]), (1, second)])


def test_shards_redacted_text_and_refuses_to_overwrite_output(spark, table, run):
    docs_path = table(
        "docs",
        "doc_id long, text string",
        (1, "ann@example.org password=opensesame ok"),
    )
    shards_path = run(
        "reshard",
        run("shard", run("redact", docs_path), "--shards", "1"),
        "--shards",
        "2",
    )
    [(text,)] = Shards.open(spark, shards_path).read().select("row.text").collect()
    assert text.endswith(" ok") and "example" not in text and "sesame" not in text
    with pytest.raises(AnalysisException, match="already exists"):
        run("redact", docs_path)


def test_removes_duplicate_substrings(spark, table, run):
    docs_path = table(
        "docs", "doc_id long, text string", (1, "a-repeated-b"), (2, "c-repeated-d")
    )
    deduped_df = spark.read.parquet(
        run("dedup-substrings", docs_path, "--min-bytes", "10")
    )
    assert to_multiset(deduped_df.select("doc_id", "kept")) == to_multiset(
        [(1, b"ab"), (2, b"cd")]
    )


def test_archived_pages_round_trip(spark, table, run):
    pages_path = table(
        "pages", "page_id long, url string, html string", (1, "u", "<p>hello</p>")
    )
    entries_df = spark.read.parquet(run("salvage", run("archive", pages_path)))
    assert to_multiset(entries_df.select("payload", "damage")) == to_multiset(
        [(b"<p>hello</p>", None)]
    )
