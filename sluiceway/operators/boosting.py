"""Histogram-based gradient-boosted trees for binary classification, trained on all rows.

Each tree level takes one pass, in which Spark sums the per-task histograms. The sums are exact,
so the same rows produce the same model regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from sluiceway.functions.kernels import Forest, Splits, get_leaf_nodes
from sluiceway.functions.trees import TreeGrower, advanced
from sluiceway.model import Model, TreeNode
from sluiceway.operators import summing
from sluiceway.operators.ordering import compute_range_bounds, with_running_totals
from sluiceway.operators.profiles import FeatureStatistics, compute_training_statistics
from sluiceway.runtime import collect_summary, materialize
from sluiceway.settings import SEED

MAX_BINS = 256
# Cached per-row log odds are refreshed after this many trees; a pass evaluates only newer trees.
CARRIED_TREES = 20
# Large enough to amortize NumPy call overhead, yet small enough to fit in the CPU cache.
BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with log loss, on unscaled features discretized into at most ``bins`` bins.

    The seed is only used to break ties between features with equally good splits.
    """

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = SEED
    bins: int = MAX_BINS
    name: str = "gradient_boosting"

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.bins - 1) < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                "Boosting needs a tree, a level, two bins and a rate in (0, 1]"
            )

    @property
    def parameters(self) -> dict[str, float]:
        """The hyperparameters as named in the run log. ``max_bins`` is omitted at its default."""
        return {
            "n_estimators": self.trees,
            "max_depth": self.depth,
            "learning_rate": self.learning_rate,
            "random_state": self.seed,
        } | ({} if self.bins == MAX_BINS else {"max_bins": self.bins})

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        precomputed_stats: FeatureStatistics | None = None,
    ) -> Model | None:
        """Fit a model on the labelled rows. Return ``None`` unless both classes are present."""
        if not (
            statistics := precomputed_stats
            or compute_training_statistics(df, [], label)
        ):
            return None
        row_count = statistics[label].training_rows
        base_rate = statistics[label].training_mean
        feature_cols = [col(name).cast("double") for name in features]
        labelled_df = df.dropna(subset=[label]).select(label, *feature_cols)
        bin_edges = compute_bin_edges(labelled_df, features, self.bins)
        intercept = math.log(base_rate / (1 - base_rate))
        tie_break_order = np.random.default_rng(self.seed).permutation(len(features))
        bin_counts = tuple(len(edges) + 1 for edges in bin_edges)
        grower = TreeGrower(self.depth, self.learning_rate, bin_counts, tie_break_order)

        def to_block(labels: np.ndarray, *columns: np.ndarray) -> tuple:
            bin_indices = [np.searchsorted(*pair) for pair in zip(bin_edges, columns)]
            binned_features = np.array(
                bin_indices, np.min_scalar_type(max(bin_counts) - 1)
            )
            return (
                labels.astype(np.uint8),
                binned_features,
                np.full(len(labels), intercept),
            )

        with summing.packed(labelled_df, row_count, to_block, BLOCK_ROWS) as blocks:
            forest = _grow_trees_distributed(grower, self.trees, blocks)
        return Model(
            tuple(features),
            intercept,
            tree_nodes=tuple(_to_tree_nodes(forest, features, bin_edges)),
        )


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return the inclusive upper edge of every bin but the last, per feature, using exact ranks.

    If a feature has at most ``bins`` distinct values, each gets its own bin. Otherwise values are
    binned by midrank, which separates a very frequent value from its neighbours on both sides.
    """
    value_counts = materialize(
        df.unpivot([], list(features), "feature", "value")
        .dropna()
        .groupBy("feature", "value")
        .agg(count("*").alias("rows"), lit(1).alias("values"))
    )
    range_bounds = compute_range_bounds(value_counts, ["feature"], col("value"))
    midrank_bin = f"(rows_before + rows_through) * {bins} DIV (2 * rows_total)"
    upper_edges_df = (
        with_running_totals(value_counts, ["feature"], range_bounds, ["rows", "values"])
        .groupBy(
            "feature", expr(f"if(values_total <= {bins}, values_before, {midrank_bin})")
        )
        .agg(F.max("value").alias("top"))
    )
    edge_rows = collect_summary(upper_edges_df, len(features) * bins)
    return [
        np.sort([row.top for row in edge_rows if row.feature == name])[:-1]
        for name in features
    ]


def _grow_trees_distributed(
    grower: TreeGrower, trees: int, blocks: summing.TrainingBlocks
) -> Forest:
    forest, num_cached_trees = [], 0

    def sum_histograms(splits: Splits, leaves: Sequence[int]) -> np.ndarray:
        shape = (len(leaves), len(grower.bin_counts), max(grower.bin_counts), 2)
        return blocks.sum(
            partial(grower.histogram, forest[num_cached_trees:], splits, leaves), shape
        )

    while len(forest) < trees:
        if len(forest) - num_cached_trees == CARRIED_TREES:
            blocks.update(partial(advanced, forest[num_cached_trees:]))
            num_cached_trees = len(forest)
        forest.append(grower.tree(sum_histograms))
    return forest


def _to_tree_nodes(
    forest: Forest, features: Sequence[str], bin_edges: Sequence[np.ndarray]
) -> Iterator[TreeNode]:
    """Yield the forest's nodes for storage, mapping indices to feature names and thresholds."""
    for tree_no, (splits, leaf_values) in enumerate(forest):
        for node_no, (feature_index, split_bin) in splits.items():
            yield TreeNode(
                tree_no,
                node_no,
                features[feature_index],
                float(bin_edges[feature_index][split_bin]),
            )
        for node_no, value in zip(get_leaf_nodes(splits), leaf_values):
            yield TreeNode(tree_no, node_no, leaf=float(value))
