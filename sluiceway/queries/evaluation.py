"""Model evaluation metrics for stored predictions, computed on labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import curves, decisions
from sluiceway.operators.monitoring import with_gold
from sluiceway.operators.profiles import MODEL_VERSION_KEYS
from sluiceway.presets.churn import TARGET
from sluiceway.sources.snapshot import Snapshot


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per batch."""
    return decisions.compute_classification_metrics(
        _read_predictions(spark, folder), [BATCH_ID_COLUMN], TARGET
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per batch. Tied scores receive half credit."""
    metrics_df = curves.compute_ranking_metrics(
        _read_predictions(spark, folder), [BATCH_ID_COLUMN], TARGET
    )
    return metrics_df.select(BATCH_ID_COLUMN, "positives", "negatives", "roc_auc")


def precision_recall_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average precision (step-wise sum) and PR AUC (trapezoidal rule) per batch."""
    metrics_df = curves.compute_ranking_metrics(
        _read_predictions(spark, folder), [BATCH_ID_COLUMN], TARGET
    )
    return metrics_df.select(
        BATCH_ID_COLUMN, "positives", "average_precision", "pr_auc"
    )


def score_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points on the ROC and precision-recall curves for each model version."""
    curve_df = curves.score_curve(
        _read_predictions(spark, folder), MODEL_VERSION_KEYS, TARGET
    )
    rate_cols = ["precision_rate", "recall_rate", "false_positive_rate"]
    return curve_df.select(
        *MODEL_VERSION_KEYS,
        curve_df.score.alias(TARGET.probability),
        "tp",
        "fp",
        *rate_cols,
    )


def approx_curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost, close approximation of ROC AUC and PR AUC per model version."""
    curve_df = curves.coarse_curve(
        _read_predictions(spark, folder), MODEL_VERSION_KEYS, TARGET
    )
    return curves.compute_curve_areas(curve_df, MODEL_VERSION_KEYS).drop(
        "average_precision"
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flagged customer counts and classification metrics per model version and threshold."""
    return decisions.sweep_thresholds(
        _read_predictions(spark, folder), MODEL_VERSION_KEYS, TARGET
    )


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each model version."""
    curve_df = curves.score_curve(
        _read_predictions(spark, folder), MODEL_VERSION_KEYS, TARGET
    )
    return curves.best_f1_threshold(curve_df, MODEL_VERSION_KEYS)


def risk_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual churner counts and lift per batch and risk decile, ranked highest risk first."""
    deciles_df = curves.compute_decile_lift(
        _read_predictions(spark, folder), [BATCH_ID_COLUMN], TARGET
    )
    return deciles_df.withColumnRenamed("positives", "churners")


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates for each model version."""
    bins_df = decisions.compute_calibration(
        _read_predictions(spark, folder), MODEL_VERSION_KEYS, TARGET
    )
    return bins_df.withColumnRenamed("label_rate", "churn_rate")


def fairness_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compare classification and ranking metrics for senior and non-senior customers per model version."""
    gold_df = Snapshot(spark, folder).table("gold_features")
    joined_df = with_gold(
        _read_predictions(spark, folder), gold_df, TARGET, ["senior_citizen"]
    )
    return decisions.compute_fairness_metrics(
        joined_df, MODEL_VERSION_KEYS, "senior_citizen", TARGET
    )


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("predictions")
