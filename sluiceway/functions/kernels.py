"""NumPy routines that each task applies to its own block of rows.

They travel with the task, so executors need NumPy and PyArrow but not this package.
A tree is given by its splits: node ``n`` leads to ``2n`` when ``columns[feature] <= cut``, else to
``2n + 1``. A node without a split is a leaf.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Splits = Mapping[int, tuple[int, float]]
Forest = Sequence[tuple[Splits, np.ndarray]]

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Features share a histogram while their bins have at most this many combinations, which fit a byte.
MAX_JOINT_BINS = 255


def get_leaf_nodes(splits: Splits, node: int = 1) -> list[int]:
    """The node numbers of a tree's leaves, from left to right."""
    if node not in splits:
        return [node]
    return get_leaf_nodes(splits, 2 * node) + get_leaf_nodes(splits, 2 * node + 1)


def predict_leaf_indices(splits: Splits, columns: Sequence[np.ndarray]) -> np.ndarray:
    """For each row, the position in :func:`leaf_nodes` of the leaf that it reaches."""
    leaf_count = len(splits) + 1
    positions = iter(np.arange(leaf_count, dtype=np.min_scalar_type(leaf_count)))

    def descend(node: int) -> np.ndarray:
        if node not in splits:
            return next(positions)
        feature, cut = splits[node]
        left = descend(2 * node)
        right = descend(2 * node + 1)
        # Arithmetic on bytes picks the side several times faster than np.where.
        return left + (columns[feature] > cut).view(np.uint8) * (right - left)

    return descend(1) if splits else np.zeros(len(columns[0]), np.uint8)


def sum_leaf_values(forest: Forest, columns: Sequence[np.ndarray]) -> np.ndarray:
    """For each row, the sum of the leaf values that it reaches, one per tree."""
    total = np.zeros(len(columns[0]))
    for splits, values in forest:
        total += values.take(predict_leaf_indices(splits, columns))
    return total


def log_loss_derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The slope and curvature of each row's log loss at its log odds."""
    probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
    return probability - labels, probability * (1 - probability)


def compute_newton_terms(
    design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """A linear model's summed log loss, gradient and Hessian, as one flat vector."""
    log_odds = design @ coefficients
    slope, curvature = log_loss_derivatives(log_odds, labels)
    loss = np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds)).sum()
    return np.concatenate(
        [[loss], slope @ design, ((design.T * curvature) @ design).ravel()]
    )


def build_gradient_histograms(
    bins: np.ndarray,
    bin_counts: Sequence[int],
    slope: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """The summed slope and curvature of the rows, indexed by feature, bin and those two."""
    # As the parts of a complex number, both are added up in one sweep over the rows.
    weights = np.empty(len(slope), complex)
    weights.real, weights.imag = slope, curvature
    sums = np.zeros((len(bins), max(bin_counts)), complex)
    for first, *others in _group_features(bin_counts):
        cells = bins[first]
        for feature in others:
            cells = cells * bin_counts[feature] + bins[feature]
        joint = np.zeros(
            math.prod(bin_counts[feature] for feature in (first, *others)), complex
        )
        np.add.at(joint, cells.astype(np.intp), weights)
        for feature in (first, *others):
            by_bin = joint.reshape(bin_counts[feature], -1)
            sums[feature, : len(by_bin)], joint = by_bin.sum(axis=1), by_bin.sum(axis=0)
    return np.stack([sums.real, sums.imag], axis=-1)


def pack_blocks(
    prepare: Callable[..., tuple[np.ndarray, ...]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Turn each batch of rows into one row that holds its prepared arrays as bytes."""
    for batch in batches:
        yield _serialize_arrays(prepare(*_to_numpy_columns(batch)))


def join_blocks(
    row_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join a task's packed blocks, along their arrays' last axis, to about ``row_count`` rows."""
    blocks = _deserialize_arrays(batches)
    for first in blocks:
        group, size = [first], first[0].shape[-1]
        while size < row_count and (block := next(blocks, None)):
            group.append(block)
            size += block[0].shape[-1]
        yield _serialize_arrays(np.concatenate(parts, axis=-1) for parts in zip(*group))


def update_blocks(
    change: Callable[..., tuple[np.ndarray, ...]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the arrays of each packed block by what ``change`` makes of them."""
    return (
        _serialize_arrays(change(*arrays)) for arrays in _deserialize_arrays(batches)
    )


def sum_blocks(
    contribution: Callable[..., np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add up the contributions of a task's packed blocks and emit the entries that are not zero."""
    total = sum(
        (contribution(*arrays).ravel() for arrays in _deserialize_arrays(batches)),
        np.zeros(1),
    )
    filled = np.flatnonzero(total)
    yield pa.record_batch({"entry": filled, "amount": total[filled]})


def _group_features(bin_counts: Sequence[int]) -> list[list[int]]:
    """The features in groups, of which each takes one sweep over the rows."""
    groups, cells = [], math.inf
    for feature in sorted(range(len(bin_counts)), key=bin_counts.__getitem__):
        cells *= bin_counts[feature]
        if cells > MAX_JOINT_BINS:
            groups.append([])
            cells = bin_counts[feature]
        groups[-1].append(feature)
    return groups


def _to_numpy_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"arrays": [[_to_bytes(array) for array in arrays]]})


def _deserialize_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for block in batch["arrays"]:
            yield [np.load(io.BytesIO(stored)) for stored in block.as_py()]


def _to_bytes(array: np.ndarray) -> bytes:
    stored = io.BytesIO()
    np.save(stored, array)
    return stored.getvalue()
