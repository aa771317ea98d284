"""BM25 index of benchmark items, used to detect contamination in passages of training texts.

Index terms are word bigrams. They are far rarer than unigrams, so the WAND search terminates at
the first pivot for most passages.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.arrays import (
    from_flat_bytes,
    chain_hashes,
    to_flat_bytes,
    hash_strings,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
)
from sluiceway.llm.wand import InvertedIndex

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Fixed-point scale: weights are scaled so each item's threshold equals this, then rounded up.
_THRESHOLD = 1 << 20


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds that determine whether a text is contaminated by a benchmark item.

    An item's word is *matched* if it is part of a ``match_words``-gram that also occurs in the
    text. Contamination requires either a verbatim run of ``evidence_words`` words, or
    ``min_overlap`` of the question or answer with ``evidence_words`` matched in total (for a short
    item, ``min_overlap`` of its words). The question and answer are also each evaluated as a
    standalone item. Items shorter than ``min_item_words`` are skipped because they could match by
    chance. Consecutive passages overlap by 50%.
    """

    passage_words: int = 128
    match_words: int = 4
    evidence_words: int = 13
    min_overlap: float = 0.7
    min_item_words: int = 8

    def __post_init__(self) -> None:
        max_match_words = min(self.evidence_words, self.min_item_words)
        if (
            not 2 <= self.match_words <= max_match_words
            or self.evidence_words > self.passage_words // 2
        ):
            raise ValueError(
                "Matches must fit items and evidence, and evidence half a passage"
            )

    def evidence_needed(self, item_words: np.ndarray) -> np.ndarray:
        return np.minimum(self.evidence_words, np.ceil(self.min_overlap * item_words))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation."""
    data, offsets = to_flat_bytes(texts)
    punct_to_space = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    data = np.frombuffer(bytearray(data).translate(punct_to_space), np.uint8)
    # In UTF-8, U+0080 to U+00BF (Latin-1 symbols) start with C2, and U+2000 to U+203F
    # (general punctuation) start with E2 80.
    symbol_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero(data == 0xE2)
    punct_pos = punct_pos[data[punct_pos + 1] == 0x80]
    data[
        np.concatenate(
            [symbol_pos, symbol_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2]
        )
    ] = ord(" ")
    words = split_words(from_flat_bytes(data, offsets))
    casefolded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    return hash_strings(casefolded)[words.codes], words.offsets


def build_bigrams(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bigram hashes and per-text offsets."""
    counts = np.maximum(np.diff(offsets) - 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return chain_hashes(words[starts], words[starts + 1]).view(
        np.int64
    ), counts_to_offsets(counts)


class BenchmarkIndex:
    """BM25 index built from benchmark items and an IDF table (``term``, ``idf``).

    Items have the columns ``item_id``, ``words`` and ``question_words``. An item's retrieval
    threshold is the score of the lowest-weighted terms that could constitute a leak of the full
    item, its question or its answer, so a passage with enough evidence is always retrieved.
    """

    def __init__(
        self,
        items: pa.Table,
        idf_table: pa.Table,
        avg_item_terms: float,
        rules: ContaminationRules,
    ):
        word_lists = items["words"].combine_chunks()
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.words = word_lists.flatten().to_numpy().view(np.uint64)
        self.offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
        self.question_words = items["question_words"].to_numpy()
        self.terms = pd.Index(idf_table["term"].to_numpy())

        bigrams, offsets = build_bigrams(self.words, self.offsets)
        lengths = np.diff(offsets)
        item_idx = parent_indices(lengths)
        term_idx = self.terms.get_indexer(bigrams)
        _, postings, posting_idx, term_freqs = np.unique(
            term_idx * len(items) + item_idx,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        length_norm = K1 * (1 - B + B * lengths[item_idx[postings]] / avg_item_terms)
        idf = idf_table["idf"].to_numpy()[term_idx[postings]]
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)

        term_scores = (weights / term_freqs)[posting_idx]
        starts = offsets[:-1]
        sizes = lengths + 1
        question_len = self.question_words
        segments = [
            (starts, sizes),
            (starts, question_len),
            (starts + question_len, sizes - question_len),
        ]
        self.thresholds = np.min(
            [_min_leak_scores(term_scores, *segment, rules) for segment in segments],
            axis=0,
        )
        scaled_weights = np.ceil(
            weights / self.thresholds[item_idx[postings]] * _THRESHOLD
        ).astype(np.int64)
        self.index = InvertedIndex(
            term_idx[postings], item_idx[postings], scaled_weights
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Search all passages of each text and yield ``(row, evidence)`` for each leaked item."""
        words, offsets = hash_words(texts)
        for (row, item_idx), scores in self._retrieve(words, offsets).items():
            text_words = words[offsets[row] : offsets[row + 1]]
            passages = [
                text_words[start : start + self.rules.passage_words] for start in scores
            ]
            if evidence := self._verify(item_idx, passages):
                score = max(scores.values()) * self.thresholds[item_idx] / _THRESHOLD
                yield row, {
                    "item_id": self.item_ids[item_idx],
                    "score": round(score, 2),
                    **evidence,
                }

    def _retrieve(self, words: np.ndarray, offsets: np.ndarray) -> dict:
        """Return candidate matches as ``{(row, item index): {passage start: score}}``."""
        bigrams, offsets = build_bigrams(words, offsets)
        stride = self.rules.passage_words // 2
        term_idx = self.terms.get_indexer(bigrams)
        hit_positions = np.flatnonzero(term_idx >= 0)
        hit_rows = np.searchsorted(offsets, hit_positions, "right") - 1
        stride_idx = (hit_positions - offsets[hit_rows]) // stride
        passage_offsets = counts_to_offsets(np.diff(offsets) // stride + 1)
        hit_passages = passage_offsets[hit_rows] + np.stack(
            [stride_idx, np.maximum(stride_idx - 1, 0)]
        )
        query_keys = np.sort(
            (hit_passages * len(self.terms) + term_idx[hit_positions]).ravel()
        )

        candidates: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
        queries = np.divmod(query_keys[run_start_mask(query_keys)], len(self.terms))
        for passage_ids, items, scores in self.index.search(*queries, _THRESHOLD):
            rows = np.searchsorted(passage_offsets, passage_ids, "right") - 1
            starts = (passage_ids - passage_offsets[rows]) * stride
            for row, item_idx, start, score in zip(
                rows.tolist(), items.tolist(), starts, scores
            ):
                candidates[row, item_idx][start] = score
        return candidates

    def _verify(self, item_idx: int, passages: list[np.ndarray]) -> dict | None:
        rules = self.rules
        question_len = self.question_words[item_idx]
        words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
        matched = _matched_word_mask(words, passages, rules.match_words)
        segments = (words, words[:question_len], words[question_len:])
        if not matched.any() or not any(
            _has_sufficient_overlap(segment, passages, rules) for segment in segments
        ):
            return None
        segment_masks = {
            "question": matched[:question_len],
            "answer": matched[question_len:],
        }
        overlaps = {
            name: mask.mean() for name, mask in segment_masks.items() if len(mask)
        }
        leaked = [
            name for name, overlap in overlaps.items() if overlap >= rules.min_overlap
        ]
        if (
            not leaked
            and not _matched_word_mask(words, passages, rules.evidence_words).any()
        ):
            return None
        return {
            "leaked": "_and_".join(leaked) or "excerpt",
            "matched_words": matched.sum(),
            **{f"{name}_overlap": overlap for name, overlap in overlaps.items()},
        }


def _min_leak_scores(
    term_scores: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    rules: ContaminationRules,
) -> np.ndarray:
    """Return the minimum score of a leak of each segment, or infinity if it is too short.

    ``term_scores`` holds the score of each term occurrence, ``starts`` the index of each segment's
    first term, and ``sizes`` each segment's length in words.
    """
    scores = np.full(len(sizes), np.inf)
    eligible = sizes >= rules.min_item_words
    lengths = sizes[eligible] - 1
    required_words = rules.evidence_needed(sizes[eligible])
    required_terms = np.ceil(
        required_words * (rules.match_words - 1) / rules.match_words
    ).astype(np.int64)
    segment_scores = term_scores[concat_ranges(starts[eligible], lengths)]
    lowest_scores = segment_scores[
        np.lexsort((segment_scores, parent_indices(lengths)))
    ][concat_ranges(counts_to_offsets(lengths)[:-1], required_terms)]
    scores[eligible] = np.bincount(parent_indices(required_terms), lowest_scores)
    return scores


def _has_sufficient_overlap(
    words: np.ndarray, passages: list[np.ndarray], rules: ContaminationRules
) -> bool:
    """Return whether enough of ``words`` are matched when evaluated as a standalone item."""
    if len(words) < rules.min_item_words:
        return False
    return _matched_word_mask(
        words, passages, rules.match_words
    ).sum() >= rules.evidence_needed(len(words))


def _matched_word_mask(
    words: np.ndarray, passages: list[np.ndarray], ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that also occurs in any passage."""
    passage_ngrams = np.concatenate(
        [_hash_ngrams(passage, ngram_size) for passage in passages]
    )
    starts = np.flatnonzero(np.isin(_hash_ngrams(words, ngram_size), passage_ngrams))
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(ngram_size)] = True
    return mask


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = words
    for offset in range(1, ngram_size):
        hashes = chain_hashes(hashes[:-1], words[offset:])
    return hashes
