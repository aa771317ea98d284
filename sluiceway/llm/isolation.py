"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math

import numpy as np


class IsolationForest:
    """Random trees fitted on inliers, stored as arrays where node n has children 2n and 2n + 1.

    As in SCiForest by the same authors, each split also has an acceptable range. A sample is
    isolated at a split if its value lies outside the tree's training range by more than the width
    of that range. Without this, out-of-distribution samples would score the same as the most
    extreme training samples.
    """

    def __init__(
        self,
        samples: np.ndarray,
        min_spread: np.ndarray,
        trees: int,
        rows_per_tree: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self.rows_per_tree = min(rows_per_tree, len(samples))
        self.depth = math.ceil(math.log2(self.rows_per_tree))
        shape = (trees, 2 << self.depth)
        self.feature = np.full(shape, -1)
        self.cut = np.zeros(shape)
        self.remaining_path = np.zeros(shape)
        self.lowest, self.highest = np.zeros((2, trees, samples.shape[1]))
        for tree in range(trees):
            subsample = samples[
                rng.choice(len(samples), self.rows_per_tree, replace=False)
            ]
            spread = np.maximum(np.ptp(subsample, axis=0), min_spread)
            self.lowest[tree], self.highest[tree] = (
                subsample.min(0) - spread,
                subsample.max(0) + spread,
            )
            self._grow(tree, 1, subsample, rng)

    def _grow(
        self, tree: int, node: int, samples: np.ndarray, rng: np.random.Generator
    ) -> None:
        if len(samples) <= 1 or node >> self.depth:
            self.remaining_path[tree, node] = average_path_length(len(samples))
            return
        feature = rng.integers(samples.shape[1])
        values = samples[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.feature[tree, node], self.cut[tree, node] = feature, threshold
        self._grow(tree, 2 * node, samples[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, samples[values > threshold], rng)

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores, from about 0.4 (inlier) to 1 (isolated at every tree's root)."""
        path_lengths = np.zeros(len(samples))
        for tree, (features, thresholds) in enumerate(zip(self.feature, self.cut)):
            sample_idx = np.arange(len(samples))
            node = np.ones(len(samples), np.int64)
            while len(sample_idx):
                feature = features[node]
                value = samples[sample_idx, feature]
                is_active = (feature >= 0) & (value >= self.lowest[tree, feature])
                is_active &= value <= self.highest[tree, feature]
                path_lengths[sample_idx] += is_active + self.remaining_path[tree, node]
                sample_idx = sample_idx[is_active]
                node = (2 * node + (value > thresholds[node]))[is_active]
        return 2 ** -(
            path_lengths / len(self.feature) / average_path_length(self.rows_per_tree)
        )


def average_path_length(num_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_samples``."""
    return 2 * sum(1 / count for count in range(2, num_samples + 1))
