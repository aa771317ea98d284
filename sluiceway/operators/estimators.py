"""Adapter for using a ``pyspark.ml`` classifier as a candidate in a training run."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sluiceway.model import (
    CLASS_PROBABILITIES_COLUMN,
    AnyModel,
    Model,
    SparkModel,
    TreeNode,
)
from sluiceway.operators.profiles import FeatureStatistics, compute_training_statistics
from sluiceway.runtime import collect_summary, new_scratch_path

FEATURE_VECTOR_COL = "_features"
# Spark sizes tasks by bytes on disk, but a classifier caches far more: a random forest stores a
# count per row and tree, so with 100 trees a row takes about 550 bytes.
MAX_TASK_ROWS = 100_000


@dataclass(frozen=True)
class SparkEstimator:
    """Fits any probabilistic Spark classifier on unscaled features.

    Logistic regression and gradient-boosted models are converted to plain coefficients and tree
    nodes. Other models are kept as pipelines.
    """

    estimator: Estimator
    name: str = ""

    def __post_init__(self) -> None:
        class_name = type(self.estimator).__name__
        if not self.estimator.hasParam("probabilityCol"):
            raise ValueError(f"{class_name} gives no probabilities")
        object.__setattr__(self, "name", self.name or class_name)

    @property
    def parameters(self) -> dict[str, float]:
        """The estimator's numeric hyperparameters."""
        params = self.estimator.extractParamMap().items()
        return {
            param.name: float(v) for param, v in params if isinstance(v, (int, float))
        }

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        precomputed_stats: FeatureStatistics | None = None,
    ) -> AnyModel | None:
        """Fit a model on the labelled rows, or return ``None`` if either class is missing."""
        if not (precomputed_stats or compute_training_statistics(df, [], label)):
            return None
        assembler = VectorAssembler(
            inputCols=list(features), outputCol=FEATURE_VECTOR_COL, handleInvalid="keep"
        )
        column_params = {
            "featuresCol": FEATURE_VECTOR_COL,
            "labelCol": label,
            "probabilityCol": CLASS_PROBABILITIES_COLUMN,
        }
        param_map = {
            self.estimator.getParam(name): value
            for name, value in column_params.items()
        }
        labelled_df = _repartition_if_oversized(df.dropna(subset=[label]))
        model = self.estimator.fit(assembler.transform(labelled_df), param_map)
        if isinstance(model, GBTClassificationModel):
            nodes = _read_ensemble_nodes(df.sparkSession, model, features)
            return Model(tuple(features), 0.0, tree_nodes=tuple(nodes))
        if (
            isinstance(model, LogisticRegressionModel)
            and model.coefficientMatrix.numRows == 1
        ):
            return Model(
                tuple(features), model.intercept, tuple(map(float, model.coefficients))
            )
        return SparkModel(tuple(features), PipelineModel([assembler, model]))


def _repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition evenly if any partition holds more than ``MAX_TASK_ROWS`` rows.

    Otherwise the partitioning is preserved, since Spark's classifiers seed their sampling by partition.
    """
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    max_partition_rows, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if (max_partition_rows or 0) <= MAX_TASK_ROWS:
        return df
    min_partitions = math.ceil(total_rows / MAX_TASK_ROWS)
    cores = min(min_partitions, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(cores * math.ceil(min_partitions / cores))


def _read_ensemble_nodes(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> Iterator[TreeNode]:
    """Read the tree nodes from the saved model, since the Python API does not expose them."""
    model_path = new_scratch_path(spark, "ensemble")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes_by_id = {
        (node.treeID, node.id): node
        for node in collect_summary(nodes_df, model.totalNumNodes)
    }
    for tree_no, weight in enumerate(model.treeWeights):
        stack = [(1, nodes_by_id[tree_no, 0])]
        while stack:
            node_no, node = stack.pop()
            if node.leftChild < 0:
                # Spark's margin is half of the log odds.
                yield TreeNode(tree_no, node_no, leaf=2 * weight * node.prediction)
                continue
            [threshold] = node.split.leftCategoriesOrThreshold
            yield TreeNode(
                tree_no, node_no, features[node.split.featureIndex], threshold
            )
            stack.append((2 * node_no, nodes_by_id[tree_no, node.leftChild]))
            stack.append((2 * node_no + 1, nodes_by_id[tree_no, node.rightChild]))
