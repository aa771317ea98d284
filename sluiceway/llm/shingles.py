"""Word shingle sets with exact set and intersection sizes, parity sketches and MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.arrays import (
    chain_hashes,
    factorize_keys,
    hash_strings,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
)


class ShingleSets:
    """The distinct ``width``-word shingles of each text in a batch, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    Shingles are compared exactly, word by word, rather than by hash.
    """

    def __init__(self, texts: pa.Array, width: int):
        self.words = split_words(pc.ascii_lower(texts))
        self.width = width
        word_counts = np.diff(self.words.offsets)
        self.run_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        self.text_of_run = parent_indices(self.run_counts)

        radix = len(self.words.vocabulary) + 1
        codes = np.zeros(len(self.text_of_run), np.int64)
        self.code_range = 1
        for word_codes in self._word_columns():
            if self.code_range * radix * len(texts) >> 63:
                codes, self.code_range = factorize_keys(codes), len(codes)
            codes = codes * radix + word_codes
            self.code_range = self.code_range * radix
        self.run_keys = self.text_of_run * self.code_range + codes
        sorted_keys = np.sort(self.run_keys)
        self.members = sorted_keys[run_start_mask(sorted_keys)]
        self.offsets = np.searchsorted(
            self.members, np.arange(len(texts) + 1) * self.code_range
        )
        self.sizes = np.diff(self.offsets)

    def _word_columns(self) -> Iterator[np.ndarray]:
        """Yield the word codes at each shingle position, using a padding code for missing words."""
        codes, offsets, vocabulary = self.words
        shingle_starts = concat_ranges(offsets[:-1], self.run_counts)
        text_ends = offsets[1:][self.text_of_run]
        for position in range(self.width):
            indices = shingle_starts + position
            yield np.where(
                indices < text_ends, codes.take(indices, mode="clip"), len(vocabulary)
            )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles for each pair of texts."""
        pair_indices = parent_indices(self.sizes[left])
        left_keys = self.members[concat_ranges(self.offsets[left], self.sizes[left])]
        probe_keys = left_keys + ((right - left) * self.code_range)[pair_indices]
        is_shared = (
            self.members.take(np.searchsorted(self.members, probe_keys), mode="clip")
            == probe_keys
        )
        return np.bincount(pair_indices[is_shared], minlength=len(left))

    def _run_hashes(self) -> np.ndarray:
        word_hashes = np.append(hash_strings(self.words.vocabulary), np.uint64(0))
        hashes = np.zeros(len(self.text_of_run), np.uint64)
        for word_codes in self._word_columns():
            hashes = chain_hashes(hashes, word_hashes[word_codes])
        return hashes

    def hashed_members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every distinct shingle in each text."""
        _, unique_indices = np.unique(self.run_keys, return_index=True)
        return self.text_of_run[unique_indices], self._run_hashes()[
            unique_indices
        ].view(np.int64)

    def parities(self, num_bits: int) -> np.ndarray:
        """Return a bit-packed parity sketch per text, in which each distinct shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound
        on the size of their sets' symmetric difference.
        """
        text_indices, hashes = self.hashed_members()
        sketches = np.zeros(len(self.sizes) * num_bits, np.uint8)
        np.bitwise_xor.at(
            sketches, text_indices * num_bits + (hashes >> 32) % num_bits, np.uint8(1)
        )
        return np.packbits(sketches.reshape(-1, num_bits), axis=1)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return an 8-bit MinHash signature per text. Their match rate approximates Jaccard similarity."""
        shingle_hashes = (self._run_hashes() >> np.uint64(32)).astype(np.uint32)
        seeds = hash_strings(pa.array(np.arange(num_hashes)).cast(pa.string()))
        non_empty = np.flatnonzero(self.run_counts)
        starts = counts_to_offsets(self.run_counts)[non_empty]
        min_hashes = np.empty((num_hashes, len(non_empty)), np.uint32)
        permuted = np.empty_like(shingle_hashes)
        for hash_index, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            np.multiply(shingle_hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes[hash_index])
        signatures = np.zeros((len(self.run_counts), num_hashes), np.uint8)
        signatures[non_empty] = (min_hashes * np.uint32(0x9E3779B1) >> np.uint32(24)).T
        return signatures
