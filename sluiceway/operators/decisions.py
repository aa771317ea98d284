"""Metrics and reports on stored scores and the binary decisions derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, Target
from sluiceway.functions.encoding import decision
from sluiceway.operators.curves import compute_ranking_metrics
from sluiceway.operators.picking import get_top_n_per_group
from sluiceway.runtime import materialize
from sluiceway.settings import validate_threshold

TOP_RISK_COUNT = 20
SCORE_BINS = 10


def confusion_counts(target: Target) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates. Unlabelled rows are not counted."""
    is_flagged = col(target.decision) == 1
    is_positive = col(target.label) == 1
    return [
        count_if(is_flagged & is_positive).alias("tp"),
        count_if(is_flagged & ~is_positive).alias("fp"),
        count_if(~is_flagged & is_positive).alias("fn"),
        count_if(~is_flagged & ~is_positive).alias("tn"),
    ]


def with_classification_rates(counts: DataFrame) -> DataFrame:
    """Add the rates derived from confusion counts. F1 is 0 when there are no true positives."""
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp + fp, tp + fp + fn + tn) AS positive_rate",
        "tp / greatest(tp + fp, 1) AS precision_rate",
        "tp / greatest(tp + fn, 1) AS recall_rate",
        "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1",
    )


def compute_classification_metrics(
    df: DataFrame, by: Sequence[str], target: Target
) -> DataFrame:
    """Compute confusion counts and classification rates over each group's labelled rows."""
    grouped = df.dropna(subset=[target.label]).groupBy(*by)
    counts = grouped.agg(F.count("*").alias("row_count"), *confusion_counts(target))
    return with_classification_rates(counts)


def sweep_thresholds(df: DataFrame, by: Sequence[str], target: Target) -> DataFrame:
    """Compute precision, recall and F1 on each group's labelled rows at thresholds from 1% to 99%.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    score = col(target.probability)
    nearest_percent = rint(score * 100).cast("int")
    max_threshold_met = when(score >= nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    bucket_counts = (
        df.dropna(subset=[target.label])
        .groupBy(*by, max_threshold_met.alias("reached"))
        .agg(F.count("*").alias("row_count"), F.sum(target.label).alias("hits"))
    )
    return (
        bucket_counts.withColumn("threshold_percent", explode(expr("sequence(1, 99)")))
        .groupBy(*by, "threshold_percent")
        .agg(
            expr("sum(if(reached >= threshold_percent, row_count, 0)) AS flagged"),
            expr("sum(if(reached >= threshold_percent, hits, 0)) AS tp"),
            F.sum("hits").alias("positives"),
        )
        .selectExpr(
            "* EXCEPT (positives)",
            "tp / greatest(flagged, 1) AS precision_rate",
            "tp / greatest(positives, 1) AS recall_rate",
            "2 * tp / greatest(flagged + positives, 1) AS f1",
        )
    )


def compute_calibration(df: DataFrame, by: Sequence[str], target: Target) -> DataFrame:
    """Compute mean probability, label rate and Brier score per group and equal-width score bin."""
    score = col(target.probability)
    error = score - col(target.label)
    return (
        df.dropna(subset=[target.label])
        .groupBy(*by, _score_bin_index(target).alias("bin_no"))
        .agg(
            F.count("*").alias("row_count"),
            avg(score).alias("mean_probability"),
            avg(target.label).alias("label_rate"),
            avg(error * error).alias("brier_score"),
        )
    )


def score_stability(predictions: DataFrame, target: Target) -> DataFrame:
    """Compute each batch's population stability index (PSI) against the model's previous batch.

    No labels are required. A pseudocount of 0.5 is added to each score bin so that none is empty.
    """
    smoothed_counts = [
        count_if(_score_bin_index(target) == bin_no) + 0.5
        for bin_no in range(SCORE_BINS)
    ]
    proportions = [count / (F.count("*") + SCORE_BINS / 2) for count in smoothed_counts]
    batches = predictions.groupBy("model_name", BATCH_ID_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.min("scored_ts").alias("scored_ts"),
        array(*proportions).alias("shares"),
    )
    model_window = Window.partitionBy("model_name").orderBy(
        "scored_ts", BATCH_ID_COLUMN
    )
    psi_terms = "zip_with(shares, previous, (now, was) -> (now - was) * ln(now / was))"
    return batches.withColumn("previous", lag("shares").over(model_window)).select(
        "model_name",
        BATCH_ID_COLUMN,
        lag(BATCH_ID_COLUMN).over(model_window).alias("previous_batch_id"),
        "row_count",
        expr(
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS stability_index"
        ),
    )


def compute_fairness_metrics(
    df: DataFrame, by: Sequence[str], attribute: str, target: Target
) -> DataFrame:
    """Compare decisions and ranking quality between the values of ``attribute`` in each group."""
    group_cols = [*by, attribute]
    required_cols = [*group_cols, target.probability, target.decision, target.label]
    labelled_df = materialize(df.dropna(subset=[target.label]).select(*required_cols))
    max_positive_rate = F.max("positive_rate").over(Window.partitionBy(*by))
    return (
        compute_classification_metrics(labelled_df, group_cols, target)
        .join(compute_ranking_metrics(labelled_df, group_cols, target), group_cols)
        .select(
            *group_cols,
            "row_count",
            "positive_rate",
            try_divide("tp", "positives").alias("true_positive_rate"),
            try_divide("fp", "negatives").alias("false_positive_rate"),
            "roc_auc",
            try_divide("positive_rate", max_positive_rate).alias("positive_rate_ratio"),
        )
    )


def top_risk(
    predictions: DataFrame, target: Target, n: int = TOP_RISK_COUNT
) -> DataFrame:
    """Return the ``n`` highest-probability rows of each batch, ranked in ``risk_rank``."""
    order_by = [desc(target.probability), target.key]
    top_df = get_top_n_per_group(predictions, [BATCH_ID_COLUMN], order_by, n)
    return top_df.withColumnRenamed("position", "risk_rank")


def apply_new_threshold(
    predictions: DataFrame, target: Target, threshold: float
) -> DataFrame:
    """Recompute decisions at a new threshold, keeping the old ones as ``previous_prediction``."""
    validate_threshold(threshold)
    return predictions.withColumns(
        {
            "previous_prediction": col(target.decision),
            target.decision: decision(col(target.probability), threshold),
            "decision_threshold": lit(threshold),
        }
    )


def find_flipped_predictions(predictions: DataFrame, target: Target) -> DataFrame:
    """Return rows whose decision differs from the entity's previous one in the same environment.

    An entity has at most one row per batch, which bounds the size of each window partition.
    """
    entity_window = Window.partitionBy(target.key, "environment").orderBy(
        "scored_ts", BATCH_ID_COLUMN
    )

    def has_changed(col_name: str) -> Column:
        return lag(col_name).over(entity_window) != col(col_name)

    compared_df = predictions.withColumns(
        {
            "previous_batch_id": lag(BATCH_ID_COLUMN).over(entity_window),
            "previous_probability": lag(target.probability).over(entity_window),
            "model_changed": has_changed("model_name") | has_changed("model_version"),
            "flipped": has_changed(target.decision),
        }
    )
    return compared_df.filter("flipped").drop("flipped")


def _score_bin_index(target: Target) -> Column:
    bin_index = floor(col(target.probability) * SCORE_BINS).cast("int")
    return least(bin_index, lit(SCORE_BINS - 1))
