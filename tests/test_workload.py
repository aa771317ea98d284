"""Tests that gradient boosting optimizations reduce work per pass and keep histogram sums exact."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from sluiceway.functions import kernels
from sluiceway.functions.trees import TreeGrower
from sluiceway.operators import summing
from sluiceway.operators.boosting import BoostedTrees


def test_boosting_aggregates_one_child_per_split_over_merged_blocks(spark, monkeypatch):
    passes = []
    original_sum = summing.TrainingBlocks.sum

    def sum_spy(blocks, contribution, shape):
        passes.append((shape[0], blocks.frame.count()))
        return original_sum(blocks, contribution, shape)

    monkeypatch.setattr(summing.TrainingBlocks, "sum", sum_spy)
    train_df = spark.range(0, 7200, 1, 4).selectExpr(
        "id % 8 AS x", "int(id % 9 <= id % 8) AS y"
    )
    model = BoostedTrees(trees=1).fit(train_df, ["x"], "y")
    assert len(model.tree_nodes) == 15
    assert passes == [(1, 1), (1, 1), (2, 1)]


def test_leaf_values_from_histogram_subtraction_match_direct_computation():
    rng = np.random.default_rng(3)
    bin_counts = (2, 3, 40)
    bins = np.array(
        [rng.integers(num_bins, size=5000) for num_bins in bin_counts], np.uint8
    )
    labels = (rng.random(5000) < bins[0] / 4 + bins[1] / 8 + bins[2] / 80).astype(
        np.uint8
    )
    grower = TreeGrower(3, 1.0, bin_counts, np.arange(3))
    build_histogram = partial(grower.histogram, [])
    splits, leaf_values = grower.tree(
        lambda *level_args: build_histogram(*level_args, labels, bins, np.zeros(5000))
    )
    leaf_indices = kernels.predict_leaf_indices(splits, bins)
    assert len(leaf_values) == 8
    assert (
        leaf_values
        == np.bincount(leaf_indices, labels - 0.5)
        / (np.bincount(leaf_indices) / 4 + 10)
    ).all()


@pytest.mark.parametrize("size", [0, 2000])
@pytest.mark.parametrize(
    "counts", [(1, 256), (2, 74, 2, 1, 3, 255, 21), (2,) * 9, (300, 2, 5)]
)
def test_grouped_feature_histograms_match_per_feature_bincount(counts, size):
    rng = np.random.default_rng(4)
    max_bins = max(counts)
    bins = np.array(
        [rng.integers(n, size=size) for n in counts], np.min_scalar_type(max_bins - 1)
    )
    weights = rng.integers(-64, 64, (2, size)) / 64
    expected = [
        [np.bincount(feature_bins, weight, max_bins) for weight in weights]
        for feature_bins in bins
    ]
    assert np.array_equal(
        kernels.build_gradient_histograms(bins, counts, *weights),
        np.swapaxes(expected, 1, 2),
    )
