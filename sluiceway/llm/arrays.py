"""NumPy and Arrow helpers for vectorized text processing.

Nested lists are stored flat, with *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text processed per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of multiple texts, dictionary-encoded as indices into a shared ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``, or a single oversized item."""
    cumulative_weights = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``columns`` hold at most ``limit`` bytes, or a single oversized row."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        for row_slice in slice_by_weight(row_sizes + 1, limit):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view and offsets for a string or binary array that contains no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from valid UTF-8 bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace (space and U+0009 to U+000D)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    offsets = counts_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(codes[is_word].astype(np.int64), offsets, encoded.dictionary)


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense, zero-based integer codes, with one code per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed
