"""Find repeated substrings in a block of text using its Burrows-Wheeler transform (BWT).

The LCP array is computed as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), but capped at a threshold.
"""

from __future__ import annotations

import numpy as np

from sluiceway.llm.arrays import parent_indices, concat_ranges, run_start_mask

# Three block positions must fit in a single 64-bit sort key.
POSITION_BITS = 21
MAX_BLOCK_SYMBOLS = (1 << POSITION_BITS) - 1


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a ``length``-byte substring repeated in the block.

    Each string gets a unique terminator, so matches never cross string boundaries.
    """
    num_strings = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )
    suffix_array, rank = build_suffix_array(symbols)
    lcp = build_lcp_array(BurrowsWheelerTransform(symbols, suffix_array, rank), length)
    is_repeated = (lcp[:-1] == length) | (lcp[1:] == length)
    return is_repeated[rank[symbols >= num_strings]]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse for a text that ends in a unique symbol.

    Uses generalised prefix doubling: each round packs as many ranks from the previous round as fit
    into one sort key.
    """
    size = len(symbols)
    if size > MAX_BLOCK_SYMBOLS:
        raise ValueError(
            f"A block may hold {MAX_BLOCK_SYMBOLS:,} symbols, not {size:,}"
        )
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    rank = symbols.astype(np.uint64)
    max_rank = int(symbols.max())
    prefix_len = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = rank.copy()
        for shift in range(
            prefix_len, min(ranks_per_key * prefix_len, size), prefix_len
        ):
            keys <<= np.uint64(rank_bits)
            keys[:-shift] |= rank[shift:]
        keys <<= np.uint64(position_bits)
        keys |= positions
        keys.sort()
        suffix_array = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
        sorted_ranks = np.cumsum(run_start_mask(keys >> np.uint64(position_bits))) - 1
        rank[suffix_array] = sorted_ranks.view(np.uint64)
        max_rank = int(sorted_ranks[-1])
        prefix_len = prefix_len * ranks_per_key
        if max_rank == size - 1:
            return suffix_array, rank.view(np.int64)


class BurrowsWheelerTransform:
    """Run boundaries and LF mapping of a BWT, used for backward search."""

    def __init__(self, symbols: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray):
        self.first_symbol = symbols[suffix_array]
        self.prepended = rank[suffix_array - 1]
        is_run_start = run_start_mask(symbols[suffix_array - 1])
        self.run_of = np.cumsum(is_run_start) - 1
        self.run_bounds = np.append(np.flatnonzero(is_run_start), len(symbols))

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-extend inclusive suffix array intervals by one symbol.

        Given the intervals of substrings ``w``, return those of every ``cw`` in the text.
        """
        is_multi_run = self.run_of[low] != self.run_of[high]
        if not is_multi_run.any():
            return self.prepended[low], self.prepended[high]
        is_single_run = ~is_multi_run
        split_low, split_high = self._split(low[is_multi_run], high[is_multi_run])
        return (
            np.concatenate([self.prepended[low[is_single_run]], split_low]),
            np.concatenate([self.prepended[high[is_single_run]], split_high]),
        )

    def _split(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each run in an interval, then merge same-symbol runs, which are now adjacent."""
        first_run = self.run_of[low]
        run_counts = self.run_of[high] - first_run + 1
        runs = concat_ranges(first_run, run_counts)
        interval_idx = parent_indices(run_counts)
        starts = self.prepended[np.maximum(self.run_bounds[runs], low[interval_idx])]
        ends = self.prepended[
            np.minimum(self.run_bounds[runs + 1] - 1, high[interval_idx])
        ]
        keys = np.sort((starts << POSITION_BITS | ends) << POSITION_BITS | interval_idx)
        starts = keys >> 2 * POSITION_BITS
        is_group_start = run_start_mask(keys & MAX_BLOCK_SYMBOLS) | run_start_mask(
            self.first_symbol[starts]
        )
        is_group_end = np.append(is_group_start[1:], True)
        return (
            starts[is_group_start],
            keys[is_group_end] >> POSITION_BITS & MAX_BLOCK_SYMBOLS,
        )


def build_lcp_array(bwt: BurrowsWheelerTransform, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds the intervals of substrings of length ``n + 1``. The row after such an
    interval has an LCP of ``n``, unless an earlier level already set it; only intervals that set a
    value are extended. The result has a trailing 0 for the end of the block.
    """
    size = len(bwt.first_symbol)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    low = np.flatnonzero(run_start_mask(bwt.first_symbol))
    high = np.append(low[1:], size) - 1
    for level in range(max_lcp):
        is_unset = lcp[1:][high] == max_lcp
        low, high = low[is_unset], high[is_unset]
        if not len(low):
            break
        lcp[1:][high] = level
        low, high = bwt.extend(low, high)
    return lcp
