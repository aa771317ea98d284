"""Histogram-based gradient boosting, independent of where the histograms are aggregated.

A block of rows consists of three arrays: labels, binned features and current log odds. Like
:mod:`sluiceway.functions.kernels`, this module is pickled by value and shipped to executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from sluiceway.functions.kernels import (
    Forest,
    Splits,
    build_gradient_histograms,
    get_leaf_nodes,
    predict_leaf_indices,
    log_loss_derivatives,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Derivatives are rounded to multiples of this step, so their sums are exact and order-independent.
QUANTIZATION_STEP = 2.0**-20
# Added to each leaf's Hessian sum, which shrinks the values of leaves with few rows.
L2_REGULARIZATION = 10.0
# Minimum deviance reduction for a non-root split; roughly the gain expected from noise alone.
MIN_SPLIT_GAIN = 4.0
# Maximum Newton step, in log odds. With rare labels, an unclipped step can overshoot badly.
MAX_DELTA_STEP = 2.0


@dataclass(frozen=True)
class TreeGrower:
    """Grows individual trees. Ties in split gain are broken by feature order in ``preference``."""

    depth: int
    learning_rate: float
    bin_counts: tuple[int, ...]
    preference: np.ndarray

    def tree(
        self, histogram_fn: Callable[[Splits, Sequence[int]], np.ndarray]
    ) -> tuple[Splits, np.ndarray]:
        """Grow a tree level by level on the best splits, and set leaf values with a Newton step.

        Uses histogram subtraction: only the child with the smaller Hessian sum is aggregated, and
        its sibling is derived exactly from the parent.
        """
        splits, node_sums, level_hists, nodes_to_aggregate = {}, {}, {}, [1]
        for _ in range(self.depth):
            aggregated_hists = dict(
                zip(nodes_to_aggregate, histogram_fn(splits, nodes_to_aggregate))
            )
            sibling_hists = {
                node ^ 1: level_hists[node // 2] - aggregated_hists[node]
                for node in nodes_to_aggregate
                if node > 1
            }
            level_hists, nodes_to_aggregate = aggregated_hists | sibling_hists, []
            for node, hist in sorted(level_hists.items()):
                left = hist[self.preference].cumsum(axis=1)
                total = left[:, -1:]
                right = total - left
                gain = (
                    _deviance_reduction(left)
                    + _deviance_reduction(right)
                    - _deviance_reduction(total)
                )
                best_split = np.unravel_index(gain.argmax(), gain.shape)
                node_sums[node] = total[0, 0]
                if gain[best_split] > (MIN_SPLIT_GAIN if splits else 0):
                    splits[node] = (
                        int(self.preference[best_split[0]]),
                        int(best_split[1]),
                    )
                    node_sums[2 * node], node_sums[2 * node + 1] = (
                        left[best_split],
                        right[best_split],
                    )
                    nodes_to_aggregate.append(
                        2 * node + int(right[best_split][1] < left[best_split][1])
                    )
            if not nodes_to_aggregate:
                break
        gradients, hessians = np.array(
            [node_sums[node] for node in get_leaf_nodes(splits)]
        ).T
        step = np.clip(
            -gradients / (hessians + L2_REGULARIZATION), -MAX_DELTA_STEP, MAX_DELTA_STEP
        )
        return splits, self.learning_rate * step

    def histogram(
        self,
        pending_trees: Forest,
        splits: Splits,
        leaves: Sequence[int],
        *block: np.ndarray,
    ) -> np.ndarray:
        """Build gradient and Hessian histograms for ``leaves`` after applying ``pending_trees``."""
        histograms = []
        for leaf_block in _partition_by_leaf(splits, leaves, *block):
            labels, bins, log_odds = advanced(pending_trees, *leaf_block)
            histograms.append(
                build_gradient_histograms(
                    bins, self.bin_counts, *_quantized_derivatives(log_odds, labels)
                )
            )
        return np.array(histograms)


def advanced(
    trees: Forest, labels: np.ndarray, bins: np.ndarray, log_odds: np.ndarray
) -> tuple:
    """Return the block with ``trees`` added to its log odds, one by one for consistent rounding."""
    log_odds = log_odds.copy()
    for splits, leaf_values in trees:
        # Indices are always in range, and clipping is twice as fast as bounds checking.
        log_odds += leaf_values.take(predict_leaf_indices(splits, bins), mode="clip")
    return labels, bins, log_odds


def _partition_by_leaf(
    splits: Splits, leaves: Sequence[int], *block: np.ndarray
) -> list[tuple]:
    """Return the subset of the block routed to each of ``leaves``."""
    if not splits:
        return [block]
    leaf_nodes = get_leaf_nodes(splits)
    leaf_indices = predict_leaf_indices(splits, block[1])
    rows_per_leaf = (
        np.flatnonzero(leaf_indices == leaf_nodes.index(leaf)) for leaf in leaves
    )
    return [
        tuple(array.take(rows, axis=-1) for array in block) for rows in rows_per_leaf
    ]


def _quantized_derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    return [
        np.rint(derivative / QUANTIZATION_STEP) * QUANTIZATION_STEP
        for derivative in log_loss_derivatives(log_odds, labels)
    ]


def _deviance_reduction(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + L2_REGULARIZATION)
