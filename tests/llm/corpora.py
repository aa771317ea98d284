"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

from sluiceway.runtime import create_local_df

# Column names that the operators also use, added to test inputs to expose name collisions.
COLLIDING_COLUMN_NAMES = """digest spans runs row document node component count kept shard slot size file ids
    content anchor offset wins good quality n_words payload record_id _metadata""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate deterministic text from random pseudo-words that rarely repeat."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vo",
        "ne",
        "dri",
        "pe",
        "ß",
        "é",
        "on",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) rows, plus columns with colliding names."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return with_colliding_columns(
        create_local_df(spark, records, "doc_id long, text string").repartition(3)
    )


def with_colliding_columns(df):
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})


def make_edge_case_rows(text: str, first_id: int = 1000) -> list[tuple]:
    """Return rows with `text` plus null, empty and blank texts, null and duplicate IDs, and a duplicate row."""
    base_rows = list(
        enumerate([None, "", " \t\n\n\x0b\x0c\r\n", text, "a\x00b 😀"], first_id)
    )
    return [
        *base_rows,
        (first_id + 3, text),
        (first_id + 3, "same id"),
        (None, text),
        (None, None),
    ]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a Counter for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
