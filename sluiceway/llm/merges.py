"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if every token encodes to itself and every
adjacent pair encodes to that pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Words are therefore tokenized by greedy longest match, adjacent pairs are verified against
the merge table, and only the words that fail fall back to iterative merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from sluiceway.llm.arrays import counts_to_offsets, parent_indices, run_start_mask

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary marks it.
WORD_END = 256
_NUM_BASE_SYMBOLS = 2 * WORD_END
# Longer words are merged individually with a heap, since merging in rounds is quadratic.
_SHORT_WORD_LENGTH = 64


class MergeTable:
    """A BPE model built from each token's symbols and a list of (left, right, result) merges."""

    def __init__(
        self,
        token_symbols: Mapping[int, Sequence[int]],
        merges: Sequence[tuple[int, int, int]],
        marks_word_ends: bool,
    ):
        self.size = max(token_symbols) + 1
        self.marks_word_ends = marks_word_ends
        left, right, self.result = np.array(merges, np.int64).reshape(-1, 3).T
        self.never = len(merges)
        self.pairs = pd.Index(left * self.size + right)
        self.rank, self.left, self.right = np.full((3, self.size), -1)
        ranks = np.arange(len(merges))
        self.rank[self.result], self.left[self.result], self.right[self.result] = (
            ranks,
            left,
            right,
        )
        is_ordered = np.maximum(self.rank[left], self.rank[right]) < ranks
        if not (is_ordered.all() and np.array_equal(self.rank[self.result], ranks)):
            raise ValueError(
                "Each token must come from one merge, after those of its parts"
            )

        self.symbol_token = np.full(_NUM_BASE_SYMBOLS, -1)
        for token, symbols in token_symbols.items():
            if len(symbols) == 1:
                self.symbol_token[symbols[0]] = token
        if (
            self.symbol_token[: _NUM_BASE_SYMBOLS if marks_word_ends else WORD_END] < 0
        ).any():
            raise ValueError("The vocabulary must have a token for every byte")
        self._build_trie(token_symbols, self._self_encoding(left, right))

    def _self_encoding(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that encode to themselves. All others are unreachable."""
        is_reachable = np.ones(self.size, bool)
        is_reachable[self.result] = self.compatible(left, right, self.rank[self.result])
        while (
            has_unreachable_part := is_reachable[self.result]
            & ~(is_reachable[left] & is_reachable[right])
        ).any():
            is_reachable[self.result[has_unreachable_part]] = False
        return is_reachable

    def _build_trie(
        self, token_symbols: Mapping[int, Sequence[int]], is_reachable: np.ndarray
    ) -> None:
        """Build a trie of the reachable tokens.

        Node 0 is the root. Edge ``i``, keyed by node and symbol, leads to node ``i + 1``.
        """
        edges: dict[int, int] = {}
        token_by_node = {}
        for token, symbols in token_symbols.items():
            if is_reachable[token]:
                node = 0
                for symbol in symbols:
                    node = edges.setdefault(
                        node * _NUM_BASE_SYMBOLS + symbol, len(edges) + 1
                    )
                token_by_node[node] = token
        self.edges = pd.Index(list(edges))
        self.node_token = np.full(len(edges) + 1, -1, np.int32)
        self.node_token[list(token_by_node)] = list(token_by_node.values())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words from a flat byte array, returning tokens and per-word offsets."""
        symbols = data.astype(np.int64)
        word_ids = parent_indices(np.diff(offsets))
        if self.marks_word_ends:
            symbols[offsets[1:] - 1] += WORD_END
        starts, tokens = self.propose(symbols, offsets)
        non_initial = np.flatnonzero(~run_start_mask(word_ids[starts]))
        is_compatible = self.compatible(
            tokens[non_initial - 1],
            tokens[non_initial],
            np.full(len(non_initial), self.never),
        )
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_ids[starts[non_initial[~is_compatible]]]] = True

        token_at = np.full(len(symbols), -1, np.int32)
        verified = ~failed[word_ids[starts]]
        token_at[starts[verified]] = tokens[verified]
        is_short = np.diff(offsets) <= _SHORT_WORD_LENGTH
        starts = np.flatnonzero((failed & is_short)[word_ids])
        self._merge_in_rounds(
            starts, self.symbol_token[symbols[starts]], word_ids, token_at
        )
        for long_word in np.flatnonzero(failed & ~is_short):
            span = slice(offsets[long_word], offsets[long_word + 1])
            token_at[span] = self._merge_with_heap(
                self.symbol_token[symbols[span]].tolist()
            )
        return token_at[token_at >= 0], counts_to_offsets(token_at >= 0)[offsets]

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by left-to-right longest match, returning start positions and tokens."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_match, match_end = np.empty((2, len(symbols)), np.int64)
        start = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        length = 0
        while len(start):
            node = (
                self.edges.get_indexer(
                    node * _NUM_BASE_SYMBOLS + symbols[start + length]
                )
                + 1
            )
            length += 1
            token = self.node_token[node]
            matched = start[token >= 0]
            longest_match[matched], match_end[matched] = (
                token[token >= 0],
                matched + length,
            )
            is_active = (node > 0) & (start + length < word_end[start])
            start, node = start[is_active], node[is_active]

        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = match_end[start][match_end[start] < word_end[start]]
        return np.flatnonzero(is_token_start), longest_match[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge below ``rank_limit`` would cross.

        Repeatedly splits the more recently merged token to visit every pair that was ever adjacent
        at the boundary. Among equal ranks, the leftmost merge is applied first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            crosses_boundary = self._pair_ranks(left, right) < rank_limit
            is_compatible[pair_ids[crosses_boundary]] = False
            left_rank = self.rank[left]
            right_rank = self.rank[right]
            split_left = left_rank > right_rank
            is_active = ~crosses_boundary & (split_left | (right_rank >= 0))
            rank_limit = np.where(split_left, left_rank, right_rank + 1)[is_active]
            left = np.where(split_left, self.right[left], left)[is_active]
            right = np.where(split_left, right, self.left[right])[is_active]
            pair_ids = pair_ids[is_active]
        return is_compatible

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left * self.size + right)
        return np.where(ranks < 0, self.never, ranks)

    def _merge_in_rounds(
        self,
        starts: np.ndarray,
        tokens: np.ndarray,
        word_ids: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Merge each word's lowest-rank pair per round, writing finished words to ``token_at``."""
        while len(starts):
            word_starts = np.flatnonzero(run_start_mask(word_ids[starts]))
            lengths = np.diff(word_starts, append=len(starts))
            ranks = self._pair_ranks(tokens, np.roll(tokens, -1))
            ranks[word_starts - 1] = self.never
            min_keys = np.minimum.reduceat(
                ranks * len(starts) + np.arange(len(starts)), word_starts
            )
            rank, pos = np.divmod(min_keys, len(starts))
            can_merge = rank < self.never
            is_active = np.repeat(can_merge, lengths)
            token_at[starts[~is_active]] = tokens[~is_active]
            tokens[pos[can_merge]], is_active[pos[can_merge] + 1] = (
                self.result[rank[can_merge]],
                False,
            )
            starts = starts[is_active]
            tokens = tokens[is_active]

    def _merge_with_heap(self, tokens: list[int]) -> list[int]:
        """Merge one word in place. Positions merged into their left neighbour are set to -1."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                left, right = tokens[pos], tokens[next_pos[pos]]
                if (key := left * self.size + right) in self.pairs:
                    heapq.heappush(heap, (self.pairs.get_loc(key), pos, left, right))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = int(self.result[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens
