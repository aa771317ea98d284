"""Apply models to feature rows. Scoring is a projection, so it also works on streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    size,
    struct,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, Target
from sluiceway.functions.encoding import decision
from sluiceway.functions.kernels import sum_leaf_values
from sluiceway.functions.numbers import sigmoid
from sluiceway.model import CLASS_PROBABILITIES_COLUMN, AnyModel, Model, ModelVersion
from sluiceway.operators.curves import compute_curve_areas, f1_at_threshold, score_curve
from sluiceway.operators.logistic import LogisticEstimator
from sluiceway.runtime import materialize
from sluiceway.settings import DECISION_THRESHOLD, validate_threshold

# Probabilities are clipped to this range so that their log odds stay finite.
LOWEST_PROBABILITY = 0.000001
HIGHEST_PROBABILITY = 0.999999


def with_probabilities(df: DataFrame, models: Mapping[str, AnyModel]) -> DataFrame:
    """Add a positive-class probability column named after each model; null if any feature is null."""
    for name, model in models.items():
        if isinstance(model, Model):
            df = df.withColumn(name, probability(model))
            continue
        input_df = df.select(*model.features, struct("*").alias("_row"))
        has_all_features = size(array_compact(F.array(*model.features))) == len(
            model.features
        )
        score = when(has_all_features, vector_to_array(CLASS_PROBABILITIES_COLUMN)[1])
        scored_df = model.pipeline.transform(input_df)
        df = scored_df.select(
            scored_df["_row"].withField(f"`{name}`", score).alias("_row")
        )
        df = df.select("_row.*")
    return df


def probability(model: Model) -> Column:
    """Return the model's positive-class probability, or null if any feature is null."""
    log_odds = lit(model.intercept)
    for name, weight in zip(model.features, model.weights):
        log_odds = log_odds + col(name) * weight
    if model.tree_nodes:
        log_odds = log_odds + tree_log_odds([model], lit(0), model.features)
    return sigmoid(log_odds)


def tree_log_odds(
    models: Sequence[Model], model_index: Column, features: Sequence[str]
) -> Column:
    """Sum the leaf values of the model that each row's ``model_index`` selects from ``models``.

    A single SQL expression for hundreds of trees exceeds JVM compilation limits, so the trees are
    evaluated on Arrow batches with one vectorized comparison per node.
    """
    forests = {
        index: model.forest(features)
        for index, model in enumerate(models)
        if model.tree_nodes
    }

    def compute_leaf_sums(index_array: pa.Array, *feature_arrays: pa.Array) -> pa.Array:
        model_indices = index_array.to_numpy(zero_copy_only=False)
        feature_matrix = np.array(
            [array.to_numpy(zero_copy_only=False) for array in feature_arrays]
        )
        leaf_sums = np.zeros(len(model_indices))
        for index in forests.keys() & set(np.unique(model_indices)):
            row_indices = np.flatnonzero(model_indices == index)
            leaf_sums[row_indices] = sum_leaf_values(
                forests[index], feature_matrix.take(row_indices, axis=1)
            )
        return pa.array(leaf_sums, mask=np.isnan(feature_matrix).any(axis=0))

    feature_cols = [col(name).cast("double") for name in features]
    return arrow_udf(compute_leaf_sums, "double")(model_index, *feature_cols)


def predict(
    df: DataFrame,
    version: ModelVersion,
    target: Target,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Add the probability, the decision and the model lineage needed to reproduce them."""
    validate_threshold(threshold)
    return with_probabilities(df, {target.probability: version.model}).withColumns(
        {
            target.decision: decision(col(target.probability), threshold),
            "model_name": lit(version.name),
            "model_alias": lit(version.alias).cast("string"),
            "model_version": lit(version.version),
            "model_run_id": lit(version.run_id),
            "decision_threshold": lit(threshold),
        }
    )


def backtest(
    df: DataFrame,
    models: Mapping[str, AnyModel],
    target: Target,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count model disagreements and compute each model's ROC AUC and F1 per batch of labelled rows."""
    labelled_df = with_probabilities(df.dropna(subset=[target.label]), models)
    scored_df = materialize(labelled_df.select(BATCH_ID_COLUMN, target.label, *models))
    positive_votes = sum(decision(col(name), threshold) for name in models)
    counts = scored_df.groupBy(BATCH_ID_COLUMN).agg(
        count("*").alias("row_count"),
        count_if(~positive_votes.isin(0, len(models))).alias("changed_decisions"),
    )
    group_cols = [BATCH_ID_COLUMN, "model"]
    unpivoted_df = scored_df.unpivot(
        [BATCH_ID_COLUMN, target.label], list(models), "model", target.probability
    )
    metrics_df = compute_curve_areas(
        score_curve(unpivoted_df, group_cols, target),
        group_cols,
        f1_at_threshold(threshold).alias("f1"),
    )
    pivot_aggs = [
        F.max(when(col("model") == name, col(metric))).alias(f"{name}_{metric}")
        for metric in ("roc_auc", "f1")
        for name in models
    ]
    return counts.join(
        metrics_df.groupBy(BATCH_ID_COLUMN).agg(*pivot_aggs), BATCH_ID_COLUMN
    )


def recalibrate(
    predictions: DataFrame, group_cols: Sequence[str], target: Target
) -> DataFrame:
    """Add ``calibrated_probability`` by fitting a logistic regression on each group's log odds.

    Groups that are missing a class keep their original probabilities.
    """
    raw_probability = col(target.probability)
    clipped = least(
        greatest(raw_probability, lit(LOWEST_PROBABILITY)), lit(HIGHEST_PROBABILITY)
    )
    log_odds_df = predictions.withColumn("_log_odds", log(clipped / (1 - clipped)))
    fits = LogisticEstimator(scaled=False).fit_groups(
        log_odds_df, ["_log_odds"], target.label, group_cols
    )
    coefficients = fits.selectExpr(
        *group_cols, "weights[0] AS _slope", "intercept AS _offset"
    )
    calibrated = coalesce(
        sigmoid(expr("_slope * _log_odds + _offset")), raw_probability
    )
    return log_odds_df.join(coefficients, list(group_cols), "left").select(
        *predictions.columns, calibrated.alias("calibrated_probability")
    )
