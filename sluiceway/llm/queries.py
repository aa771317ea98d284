"""Reports over a corpus folder containing the documents, labels, benchmark and pages Parquet tables.

Each report applies one operator to a full table. Long outputs are reduced to SHA-256 digests so
that runs can be compared without storing their text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from sluiceway.llm.bpe import Codec, encode
from sluiceway.llm.decontamination import (
    find_contamination,
    split_questions_and_answers,
)
from sluiceway.llm.line_dedup import dedup_lines
from sluiceway.llm.lsh_forest import Forest
from sluiceway.llm.near_dedup import find_near_duplicates
from sluiceway.llm.personal_data import BASE_DETECTORS, find_personal_data
from sluiceway.llm.quality import evaluate_quality
from sluiceway.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from sluiceway.llm.sharding import Shards
from sluiceway.llm.spans import total_span_length
from sluiceway.llm.substring_dedup import remove_duplicate_substrings
from sluiceway.llm.warc import build_page_catalogue, read_archives, write_archives
from sluiceway.runtime import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_word_tokenizer(tokenizer_folder: str | None = None) -> Codec:
    """Load the lowercase word tokenizer. The folder defaults to the ``TOKENIZER_DIR`` env variable."""
    return Codec(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of known-pattern matches."""
    findings_df = find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(
        findings_df, [kind for kind, _, _ in KNOWN_SECRET_PATTERNS]
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, with counts and a digest of ``BASE_DETECTORS`` matches."""
    findings_df = find_personal_data(read_table(spark, folder, "documents"))
    return _build_span_report(
        findings_df, [detector.kind for detector in BASE_DETECTORS]
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    encoded_df = encode(
        read_table(spark, folder, "documents"), load_word_tokenizer(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with long or frequent runs of previously seen lines removed."""
    return dedup_lines(read_table(spark, folder, "documents")).drop("runs")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage and return a catalogue of those read back."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return build_page_catalogue(read_archives(spark, archive_path))


def shard_report(layout: Shards) -> DataFrame:
    """Report each document's shard and slot, with a checksum of the stored text."""
    checksum = crc32(coalesce("row.text", lit("")).cast("binary")).alias("text_crc32")
    return layout.read().select("row.doc_id", "size", checksum, "shard", "slot")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, anomaly score and quality filter result."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each contaminated (document, benchmark item) pair, with the match evidence."""
    benchmark_df = split_questions_and_answers(read_table(spark, folder, "benchmark"))
    return find_contamination(
        read_table(spark, folder, "documents"), benchmark_df
    ).drop("digest")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking those that share 80% of their word bigrams."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), Forest(shingle_words=2)
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in duplicate 200-byte substrings, with a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _build_span_report(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return findings_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
