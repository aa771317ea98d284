"""Prepare a text corpus. Each command reads ``--input`` and writes to a new directory ``--output``.

Tables are stored as Parquet. Commands that output documents can be chained.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from sluiceway.llm import bpe, sharding, warc
from sluiceway.llm.decontamination import drop_contaminated, split_questions_and_answers
from sluiceway.llm.line_dedup import (
    MIN_DOCUMENTS,
    MIN_LINES,
    MIN_WORDS,
    drop_repeated_lines,
)
from sluiceway.llm.lsh_forest import Forest
from sluiceway.llm.near_dedup import drop_near_duplicates
from sluiceway.llm.personal_data import find_personal_data
from sluiceway.llm.quality import QualityRules, drop_low_quality
from sluiceway.llm.secret_scan import find_secrets
from sluiceway.llm.substring_dedup import MIN_BYTES, remove_duplicate_substrings
from sluiceway.runtime import build_session


def redact(spark: SparkSession, args: Namespace) -> None:
    """Redact credentials, then personal data. Writes doc_id and text."""
    docs = spark.read.parquet(args.input)
    for scanner in (find_secrets, find_personal_data):
        docs = scanner(docs, redact=True).selectExpr("doc_id", "redacted AS text")
    docs.write.parquet(args.output)


def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that are short, repetitive or outliers relative to those labelled good."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    rules = QualityRules(min_words=args.min_words)
    drop_low_quality(docs, labels, rules).write.parquet(args.output)


def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate runs of consecutive lines, keeping the first occurrence."""
    docs = spark.read.parquet(args.input)
    deduped_df = drop_repeated_lines(
        docs, args.min_lines, args.min_words, args.min_documents
    )
    deduped_df.write.parquet(args.output)


def dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    forest = Forest(shingle_words=args.shingle_words, min_percent=args.min_percent)
    drop_near_duplicates(spark.read.parquet(args.input), forest).write.parquet(
        args.output
    )


def dedup_substrings(spark: SparkSession, args: Namespace) -> None:
    """Remove long duplicate substrings. Writes each document's removed spans and retained bytes."""
    remove_duplicate_substrings(
        spark.read.parquet(args.input), args.min_bytes
    ).write.parquet(args.output)


def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark item (a question-answer pair or a single text)."""
    items = spark.read.parquet(args.benchmark)
    if "question" not in items.columns:
        items = split_questions_and_answers(items)
    drop_contaminated(spark.read.parquet(args.input), items).write.parquet(args.output)


def encode(spark: SparkSession, args: Namespace) -> None:
    """Encode texts to token ids using a tokenizer.json file."""
    tokenizer = bpe.Codec(args.vocabulary)
    bpe.encode(spark.read.parquet(args.input), tokenizer).write.parquet(args.output)


def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode token ids to texts."""
    tokenizer = bpe.Codec(args.vocabulary)
    bpe.decode(spark.read.parquet(args.input), tokenizer).write.parquet(args.output)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC files."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Read WARC files into a table of records and corrupt byte ranges."""
    warc.read_archives(spark, args.input).write.parquet(args.output)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Partition documents into shards by a hash of their text."""
    sharding.write_shards(spark.read.parquet(args.input), args.output, args.shards)


def reshard(spark: SparkSession, args: Namespace) -> None:
    """Rebalance to a new shard count. Keep the input directory: its files are still referenced."""
    old_layout = sharding.Shards.open(spark, args.input)
    sharding.reshard(old_layout, old_layout.equal_capacities(args.shards), args.output)


# Command-specific options, each mapped to its default value or, if required, its type.
COMMANDS: dict[Callable[[SparkSession, Namespace], None], dict[str, int | type]] = {
    redact: {},
    filter_quality: {"labels": str, "min-words": QualityRules.min_words},
    dedup_lines: {
        "min-lines": MIN_LINES,
        "min-words": MIN_WORDS,
        "min-documents": MIN_DOCUMENTS,
    },
    dedup_documents: {
        "shingle-words": Forest.shingle_words,
        "min-percent": Forest.min_percent,
    },
    dedup_substrings: {"min-bytes": MIN_BYTES},
    decontaminate: {"benchmark": str},
    encode: {"vocabulary": str},
    decode: {"vocabulary": str},
    archive: {},
    salvage: {},
    shard: {"shards": int},
    reshard: {"shards": int},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="python -m sluiceway.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, default_or_type in {"input": str, "output": str, **options}.items():
            if isinstance(default_or_type, type):
                subparser.add_argument(
                    f"--{option}", type=default_or_type, required=True
                )
            else:
                subparser.add_argument(
                    f"--{option}",
                    type=int,
                    default=default_or_type,
                    help=f"[{default_or_type}]",
                )
    args = parser.parse_args(argv)
    args.job(build_session(), args)
