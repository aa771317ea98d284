"""The forms in which models are stored and scored: a linear part plus trees, or a pipeline."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Row

from sluiceway.functions.kernels import Forest, get_leaf_nodes

CLASS_PROBABILITIES_COLUMN = "_class_probabilities"


class TreeNode(NamedTuple):
    """A ``leaf``, or a split that leads to node 2n if ``feature <= cut`` and else to 2n + 1."""

    tree_no: int
    node_no: int
    feature: str | None = None
    cut: float | None = None
    leaf: float | None = None


@dataclass(frozen=True)
class Model:
    """Log odds = intercept + weights x unscaled features + one leaf per tree."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...] = ()
    tree_nodes: tuple[TreeNode, ...] = ()

    def __post_init__(self) -> None:
        if self.weights and len(self.weights) != len(self.features):
            raise ValueError(
                f"{len(self.weights)} weights for {len(self.features)} features"
            )

    @classmethod
    def from_record(cls, record: Row, default_features: Sequence[str]) -> Model:
        """Rebuild a stored model. One stored without a feature list uses the default order."""
        return cls(
            tuple(record.asDict().get("features") or default_features),
            record.intercept,
            tuple(record.weights),
            tuple(TreeNode(**node.asDict()) for node in record.tree_nodes),
        )

    def to_record(self) -> dict[str, Any]:
        """The columns under which the model is stored."""
        return {
            "features": list(self.features),
            "intercept": self.intercept,
            "weights": list(self.weights),
            "tree_nodes": [node._asdict() for node in self.tree_nodes],
        }

    def forest(self, columns: Sequence[str]) -> Forest:
        """The trees, ready to be applied to feature arrays in the order of ``columns``."""
        splits = defaultdict(dict)
        leaves = defaultdict(dict)
        for node in self.tree_nodes:
            if node.leaf is None:
                splits[node.tree_no][node.node_no] = (
                    columns.index(node.feature),
                    node.cut,
                )
            else:
                leaves[node.tree_no][node.node_no] = node.leaf
        return [
            (
                splits[tree],
                np.array([leaves[tree][node] for node in get_leaf_nodes(splits[tree])]),
            )
            for tree in sorted(leaves)
        ]


@dataclass(frozen=True)
class SparkModel:
    """Any other classifier: a fitted pipeline that adds a vector of ``CLASS_PROBABILITIES``."""

    features: tuple[str, ...]
    pipeline: PipelineModel


AnyModel = Model | SparkModel


@dataclass(frozen=True)
class ModelVersion:
    """A registered model. It is resolved once, so the version recorded is the version used."""

    name: str
    version: str
    run_id: str
    model: AnyModel
    alias: str | None = None
