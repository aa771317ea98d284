"""Block-max WAND (Ding and Suel, 2011), vectorized over a batch of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sluiceway.llm.arrays import counts_to_offsets, run_start_mask

BLOCK_POSTINGS = 32


class InvertedIndex:
    """Posting lists with positive integer weights and the maximum weight of each block.

    Term ids must be contiguous from 0. Posting keys sort by term and then by item.
    """

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        self.no_item = int(items.max()) + 1
        keys = self._key(terms, items)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order]
        self.weights = weights[order]
        terms = terms[order]
        term_starts = np.flatnonzero(run_start_mask(terms))
        self.term_ends = np.append(term_starts[1:], len(terms))
        self.term_max = np.maximum.reduceat(self.weights, term_starts)

        offset_in_term = np.arange(len(terms)) - term_starts[terms]
        block_starts = np.flatnonzero(offset_in_term % BLOCK_POSTINGS == 0)
        last_postings = np.append(block_starts[1:], len(terms)) - 1
        self.block_keys = self.keys[last_postings]
        # Append a sentinel block with no term to mark the end of the index.
        self.block_term = np.append(terms[last_postings], -1)
        self.block_last_item = np.append(self.items[last_postings], self.no_item)
        self.block_max = np.append(np.maximum.reduceat(self.weights, block_starts), 0)

    def _key(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        return terms * (self.no_item + 1) + items

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of (query, item, score) for every score of at least ``threshold``.

        Each distinct (query, term) pair is a cursor. Every iteration finds each query's pivot: the
        first item whose upper bound from the term maxima reaches the threshold. The pivot is scored
        if its block-max upper bound also reaches the threshold; otherwise those blocks are skipped.
        """
        cursor = np.searchsorted(self.keys, self._key(term, 0))
        while len(query):
            order = np.argsort(query * self.no_item + self.items[cursor])
            query = query[order]
            term = term[order]
            cursor = cursor[order]
            pivot = self._pivots(query, term, self.items[cursor], threshold)
            has_pivot = pivot < self.no_item
            query = query[has_pivot]
            term = term[has_pivot]
            cursor = cursor[has_pivot]
            pivot = pivot[has_pivot]
            group_starts, group_ids = _group_cursors_by_query(query)
            up_to_pivot = self.items[cursor] <= pivot
            pivot_keys = self._key(term, pivot)

            block = np.searchsorted(self.block_keys, pivot_keys)
            has_block = up_to_pivot & (self.block_term[block] == term)
            is_candidate = (
                np.add.reduceat(self.block_max[block] * has_block, group_starts)
                >= threshold
            )
            to_score = np.flatnonzero(has_block & is_candidate[group_ids])
            posting = np.searchsorted(self.keys, pivot_keys[to_score])
            term_scores = self.weights[posting] * (
                self.items[posting] == pivot[to_score]
            )
            scores = np.bincount(group_ids[to_score], term_scores, len(group_starts))
            hits = group_starts[scores >= threshold]
            yield query[hits], pivot[hits], scores[scores >= threshold]

            block_end = np.where(
                has_block, self.block_last_item[block] + 1, self.no_item
            )
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_end, self.items[cursor]), group_starts
            )
            next_item = np.where(is_candidate[group_ids], pivot + 1, skip_to[group_ids])
            cursor[up_to_pivot] = np.searchsorted(
                self.keys, self._key(term, next_item)[up_to_pivot]
            )
            is_active = cursor < self.term_ends[term]
            query = query[is_active]
            term = term[is_active]
            cursor = cursor[is_active]

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, item: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return each cursor's query pivot, or ``no_item``. Cursors must be sorted by query, item."""
        group_starts, group_ids = _group_cursors_by_query(query)
        prefix_sums = counts_to_offsets(self.term_max[term])
        meets_threshold = (
            prefix_sums[1:] - prefix_sums[group_starts][group_ids] >= threshold
        )
        return np.minimum.reduceat(
            np.where(meets_threshold, item, self.no_item), group_starts
        )[group_ids]


def _group_cursors_by_query(query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each query's group of cursors, and each cursor's group id."""
    is_group_start = run_start_mask(query)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1
