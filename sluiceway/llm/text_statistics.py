"""Vectorized text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.arrays import (
    TokenizedTexts,
    factorize_keys,
    to_flat_bytes,
    list_sums,
    parent_indices,
    run_start_mask,
    split_words,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_letterless_words",
)

_SYMBOL_CHARS = "#*$%&|<>"
# Order matters: a byte listed in several classes is assigned to the last one.
_BYTE_CLASSES = {
    "other": bytes(range(256)),
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_symbols": _SYMBOL_CHARS.encode(),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTIC_COLUMNS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    trigrams that occur more than once in the text. Symbols do not count as punctuation.
    """
    words = split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"[A-Za-z]|[^\x00-\xBF]")
    is_letterless = ~has_letter.to_numpy(zero_copy_only=False)
    counts = {
        **_count_characters(texts),
        **_count_lines(texts),
        "n_words": np.diff(words.offsets),
        "n_repeat_words": _count_repeated_words(words),
        "n_letterless_words": list_sums(is_letterless[words.codes], words.offsets),
    }
    return {name: counts[name] for name in STATISTIC_COLUMNS}


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    data, offsets = to_flat_bytes(texts)
    class_ids, counts = byte_to_class[data], {}
    for class_id, name in list(enumerate(_BYTE_CLASSES))[1:]:
        counts[name] = np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), offsets)
        )
    return counts | {"word_chars": np.diff(offsets) - counts["uncounted"]}


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, "[^ \t-\r]").to_numpy(
        zero_copy_only=False
    )
    text_indices = parent_indices(lines_per_text.value_lengths().to_numpy())[has_word]
    line_keys = np.sort(
        text_indices * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_indices[~run_start_mask(line_keys)], minlength=len(texts)
        ),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    codes, offsets, vocabulary = words
    text_indices = parent_indices(np.diff(offsets))
    radix = len(vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_keys = (text_indices[starts] * radix + codes[starts]) * radix + codes[
        starts + 1
    ]
    if len(offsets) * radix**3 >> 63:
        bigram_keys = factorize_keys(bigram_keys)
    trigram_ids = factorize_keys(bigram_keys * radix + codes[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return list_sums(is_repeated, offsets)
