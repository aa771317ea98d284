"""Detect secrets in text using known patterns and Shannon entropy."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sluiceway.llm.arrays import counts_to_offsets, concat_ranges
from sluiceway.llm.findings import Span, scan_texts

# Patterns that are always reported: (kind, regex, minimum length of the last capture group).
KNOWN_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
_FIXED_POINT_SCALE = 1 << 24
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``characters`` if any sliding ``window`` has at least ``min_bits`` of entropy.

    Runs longer than ``max_length`` are left to a class with a larger window.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    max_length: int = sys.maxsize


# Each threshold is about two standard deviations below the expected entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 3.95),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.6),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.1),
    CharacterClass("entropy_base36", "a-z0-9", 24, 3.65),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 16, 3.45, max_length=23),
    CharacterClass("entropy_base32", "A-Z2-7", 16, 3.15, max_length=23),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 16, 2.75, max_length=23),
    CharacterClass("entropy_base36", "a-z0-9", 16, 3.2, max_length=23),
)


@dataclass(frozen=True)
class AllowList:
    """Rules for suppressing false positives: high-entropy strings that are not secrets.

    A candidate is ignored if it is in ``values``, fully matches a pattern in ``shapes``, or
    directly follows a pattern in ``contexts``.
    """

    values: frozenset[str] = frozenset()
    # Numbers, identifiers and paths, uppercase strings, UUIDs, placeholders and alphabet sequences.
    shapes: tuple[str, ...] = (
        r"[0-9/_-]+",
        r"[/_-]*[A-Za-z][a-z]*(?:[/_-]+(?:[A-Za-z][a-z]*|[0-9]+)|[A-Z][a-z]{2,})*[/_-]*",
        r"[A-Z_-]+",
        r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
        # Camel case containing an acronym or number, which a short window cannot distinguish from a key.
        r"(?=.{,23}\Z)(?=.*[A-Z][a-z]{3})(?:[a-z]{3,})?(?:[A-Z][a-z]+)*"
        r"(?:[A-Z]{2,5}|[0-9]{1,4})(?:[A-Z][a-z]{2,})*",
    )
    # Base64 data URIs, subresource integrity attributes and labelled checksums.
    contexts: tuple[str, ...] = (
        r";base64,",
        r"""integrity=["'](?:sha[0-9]+-)?""",
        r"""(?i)\b(?:commit|checksum|md5|sha-?[0-9]+)["':= ]{1,4}""",
    )

    def allows(self, candidate: re.Match) -> bool:
        value, start = candidate[0], candidate.start()
        preceding_text = candidate.string[max(0, start - _CONTEXT_CHARS) : start]
        return (
            value in self.values
            or any(re.fullmatch(pattern, value) for pattern in self.shapes)
            or any(
                re.search(rf"{context}\Z", preceding_text) for context in self.contexts
            )
        )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
    redact: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, plus ``redacted`` text if ``redact`` is set.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered
    by start. Known patterns are always reported. A high-entropy run is also reported unless it is
    allowlisted or already covered by a known pattern or a high-entropy run of an earlier class.

    Each row is scanned independently and in full, so null or duplicate IDs and duplicate rows are
    passed through. Null text is treated as empty. Other columns are ignored, and empty input
    returns no rows.
    """
    return scan_texts(
        docs, partial(secret_spans, classes=classes, allowed=allowed), redact
    )


def secret_spans(
    texts: pa.Array, classes: Sequence[CharacterClass], allowed: AllowList
) -> list[list[Span]]:
    """Return the secret spans detected in each text."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    coverage_masks: dict[int, np.ndarray] = {}

    def get_coverage_mask(row: int, match: re.Match) -> np.ndarray:
        if row not in coverage_masks:
            coverage_masks[row] = np.zeros(len(match.string), bool)
        return coverage_masks[row][match.start() : match.end()]

    for kind, pattern, min_length in KNOWN_SECRET_PATTERNS:
        for row, match in _iter_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                spans[row].append(Span(kind, *match.span()))
                get_coverage_mask(row, match).fill(True)
    for char_class in classes:
        runs = _iter_matches(
            texts, f"[{char_class.characters}]{{{char_class.window},}}"
        )
        candidates = [
            (row, match)
            for row, match in runs
            if len(match[0]) <= char_class.max_length
        ]
        entropies = max_window_entropies(
            [match[0] for _, match in candidates], char_class.window
        )
        for (row, match), entropy in zip(candidates, entropies):
            if (
                entropy >= char_class.min_bits
                and not get_coverage_mask(row, match).all()
            ):
                get_coverage_mask(row, match).fill(True)
                if not allowed.allows(match):
                    spans[row].append(Span(char_class.kind, *match.span()))
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def max_window_entropies(candidates: list[str], window: int) -> np.ndarray:
    """Return each candidate's maximum sliding-window Shannon entropy, in bits per character.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its character counts.
    Each slide changes only the counts of the entering and leaving characters, so the sum is a
    running total of those two deltas. Fixed-point arithmetic avoids floating-point drift.
    """
    if not candidates:
        return np.empty(0)
    code_points = np.frombuffer("".join(candidates).encode("utf-32-le"), np.uint32)
    positions = np.arange(len(code_points))
    order = np.argsort(code_points, kind="stable")
    occurrence_keys = (
        code_points[order].astype(np.int64) * (len(code_points) + window) + order
    )
    entry_counts = np.empty_like(order)
    exit_counts = np.empty_like(order)
    entry_counts[order] = (
        positions + 1 - np.searchsorted(occurrence_keys, occurrence_keys - window + 1)
    )
    exit_counts[order] = (
        np.searchsorted(occurrence_keys, occurrence_keys + window) - positions
    )

    counts = np.arange(window + 1)
    terms = np.rint(
        counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE
    ).astype(np.int64)
    deltas = np.diff(terms, prepend=0)
    sums = (
        counts_to_offsets(deltas[entry_counts])[window:]
        - counts_to_offsets(deltas[exit_counts])[:-window]
    )

    lengths = np.array([len(candidate) for candidate in candidates])
    window_counts = lengths - window + 1
    valid_sums = sums[concat_ranges(counts_to_offsets(lengths)[:-1], window_counts)]
    min_sums = np.minimum.reduceat(valid_sums, counts_to_offsets(window_counts)[:-1])
    return np.log2(window) - min_sums / (_FIXED_POINT_SCALE * window)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. An Arrow prefilter skips most texts before the Python regex runs."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match
