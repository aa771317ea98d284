"""Quality and drift checks for scored batches, and their precondition checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    struct,
    substring_index,
    transform,
)

from sluiceway.contract import BATCH_ID_COLUMN, Contract, Target
from sluiceway.functions.text import string_array_literal
from sluiceway.operators.curves import compute_ranking_metrics
from sluiceway.operators.decisions import confusion_counts, with_classification_rates
from sluiceway.operators.drift import mean_shift
from sluiceway.operators.profiles import MODEL_VERSION_KEYS, filter_complete_profiles
from sluiceway.settings import MonitorLimits

# Columns that must be constant across all predictions in a batch.
SCORE_LINEAGE_COLUMNS = [
    "job_run_id",
    "model_name",
    "model_alias",
    "model_version",
    "model_run_id",
    "gold_version",
    "decision_threshold",
]
MEAN_SHIFT_GATE = "max_feature_mean_shift"


def with_gold(
    predictions: DataFrame, gold: DataFrame, target: Target, columns: Sequence[str]
) -> DataFrame:
    """Inner-join predictions to Gold, adding ``columns`` and using Gold's more recent label."""
    keys = target.row_keys
    return predictions.drop(target.label).join(
        gold.select(*keys, target.label, *columns), keys
    )


def check_lineage(predictions: DataFrame) -> DataFrame:
    """Count the distinct lineages in each batch and list the columns with inconsistent values.

    ``lineage`` holds the minimum lineage (the only one if the batch passed), along with the
    timestamp and environment of its earliest prediction.
    """
    lineages = predictions.groupBy(
        BATCH_ID_COLUMN, *SCORE_LINEAGE_COLUMNS, "environment"
    ).agg(count("*").alias("row_count"), F.min("scored_ts").alias("scored_ts"))
    mixed_columns = [
        expr(f"if(min(struct({name})) = max(struct({name})), NULL, '{name}')")
        for name in SCORE_LINEAGE_COLUMNS
    ]
    lineage_count = count_distinct(struct(*SCORE_LINEAGE_COLUMNS))
    return lineages.groupBy(BATCH_ID_COLUMN).agg(
        F.sum("row_count").alias("row_count"),
        lineage_count.alias("lineage_count"),
        concat_ws(",", *mixed_columns).alias("mixed_columns"),
        (lineage_count == 1).alias("passed"),
        F.min(struct(*SCORE_LINEAGE_COLUMNS, "scored_ts", "environment")).alias(
            "lineage"
        ),
    )


def check_label_readiness(
    predictions: DataFrame, gold: DataFrame, target: Target
) -> DataFrame:
    """Reconcile each scored or scoring batch with Gold and flag whether it is ready to monitor."""
    keys = target.row_keys
    scored_df = predictions.select(*keys, lit(True).alias("scored"))
    label_status_df = gold.select(
        *keys, isnull(target.label).alias("unlabelled"), "input_role"
    )
    return (
        scored_df.join(label_status_df, keys, "full")
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            expr("count(scored, unlabelled) AS matched_rows"),
            expr("count_if(unlabelled IS NULL) AS prediction_only_rows"),
            expr("count_if(scored IS NULL) AS gold_only_rows"),
            expr("count_if(scored AND unlabelled) AS unlabelled_rows"),
            expr("bool_or(scored OR input_role = 'scoring') AS wanted"),
        )
        .filter("wanted")
        .drop("wanted")
        .withColumn("ready", expr("matched_rows > 0 AND unlabelled_rows = 0"))
    )


def compute_batch_metrics(
    predictions: DataFrame,
    matched_df: DataFrame,
    profiles: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Return one row per scored batch with its lineage, quality metrics and feature drift.

    ``matched_df`` holds the predictions joined to their Gold label and features. One aggregation
    computes label counts, confusion counts and feature means; only ranking metrics need more passes.
    ``worst`` is the feature with the largest mean shift (ties broken by name), or null without a
    profile.
    """
    target = contract.target
    features = contract.feature_names
    lineages = check_lineage(predictions).select(
        BATCH_ID_COLUMN, "row_count", "mixed_columns", "lineage.*"
    )
    means = map_from_arrays(
        string_array_literal(features), array(*map(avg, features))
    ).alias("means")
    baseline = collect_list(struct("feature", "training_mean", "training_stddev"))
    by_version = filter_complete_profiles(profiles, features).groupBy(
        *MODEL_VERSION_KEYS
    )
    baselines = by_version.agg(baseline.alias("baseline"))

    def build_drift_sort_key(stats: Column) -> Column:
        shift = mean_shift(
            col("means")[stats.feature], stats.training_mean, stats.training_stddev
        )
        return struct(-shift, stats.feature.alias("feature"), shift.alias("mean_shift"))

    return (
        _with_quality_metrics(lineages, matched_df, target, means)
        .join(baselines, MODEL_VERSION_KEYS, "left")
        .withColumn("worst", array_min(transform("baseline", build_drift_sort_key)))
        .drop("means", "baseline")
    )


def refresh_label_metrics(
    batch_metrics: DataFrame, matched_df: DataFrame, target: Target
) -> DataFrame:
    """Update the output of :func:`compute_batch_metrics` when only the labels have changed.

    Lineage and drift do not depend on labels and are reused, so ``matched_df`` needs no features.
    """
    lineage_cols = [
        "row_count",
        "mixed_columns",
        *SCORE_LINEAGE_COLUMNS,
        "scored_ts",
        "environment",
    ]
    return _with_quality_metrics(
        batch_metrics.select(BATCH_ID_COLUMN, *lineage_cols, "worst"),
        matched_df,
        target,
    )


def verdicts(limits: MonitorLimits) -> Column:
    """Build an array of the six check results for a row of :func:`compute_batch_metrics`.

    Four metrics have a minimum threshold, the positive rate is informational, and the largest
    feature shift has a maximum threshold. A null metric fails its threshold check.
    """
    shift_metric_name = concat(lit(f"{MEAN_SHIFT_GATE}:"), "worst.feature")
    return array(
        _metric_struct("accuracy", "accuracy", "minimum", limits.accuracy),
        _metric_struct("f1", "f1", "minimum", limits.f1),
        _metric_struct("roc_auc", "roc_auc", "minimum", limits.roc_auc),
        _metric_struct(
            "average_precision", "pr_auc", "minimum", limits.average_precision
        ),
        _metric_struct("prediction_positive_rate", "positive_rate", "observed", 0),
        _metric_struct(
            shift_metric_name, "worst.mean_shift", "maximum", limits.feature_shift
        ),
    )


def breach_episodes(history: DataFrame) -> DataFrame:
    """Return one alert per sequence of a model's consecutive batches that breach the same limit.

    If a batch was monitored more than once, only its latest result is used.
    """
    gate_keys = ["model_name", "gate_name"]
    latest_results = (
        history.withColumn("gate_name", substring_index("metric", ":", 1))
        .groupBy(*gate_keys, BATCH_ID_COLUMN)
        .agg(max_by(struct("scored_ts", "passed"), "monitored_ts").alias("latest"))
        .select(*gate_keys, BATCH_ID_COLUMN, "latest.*")
    )
    newest_first = Window.partitionBy(*gate_keys).orderBy(
        desc("scored_ts"), desc(BATCH_ID_COLUMN)
    )
    sort_key = struct("scored_ts", BATCH_ID_COLUMN)
    return (
        latest_results.withColumn("later_passes", count_if("passed").over(newest_first))
        .filter("NOT passed")
        .groupBy(*gate_keys, "later_passes")
        .agg(
            F.min(sort_key)[BATCH_ID_COLUMN].alias("first_batch_id"),
            F.max(sort_key)[BATCH_ID_COLUMN].alias("last_batch_id"),
            count("*").alias("batch_count"),
            expr("later_passes = 0 AS still_open"),
        )
        .drop("later_passes")
    )


def _with_quality_metrics(
    batches: DataFrame, matched_df: DataFrame, target: Target, *extra_aggs: Column
) -> DataFrame:
    """Add the label-dependent metrics and ``extra_aggs`` to each batch."""
    totals = matched_df.groupBy(BATCH_ID_COLUMN).agg(
        count("*").alias("matched_rows"),
        count_if(isnull(target.label)).alias("unlabelled_rows"),
        *confusion_counts(target),
        *extra_aggs,
    )
    metrics_df = batches.join(
        with_classification_rates(totals), BATCH_ID_COLUMN, "left"
    )
    return metrics_df.join(
        compute_ranking_metrics(matched_df, [BATCH_ID_COLUMN], target),
        BATCH_ID_COLUMN,
        "left",
    )


def _metric_struct(
    metric: Column | str, source: str, kind: str, threshold: float
) -> Column:
    value = col(source)
    pass_conditions = {
        "minimum": value >= threshold,
        "maximum": value <= threshold,
        "observed": lit(True),
    }
    return struct(
        lit(metric).alias("metric"),
        value.alias("metric_value"),
        lit(float(threshold)).alias("threshold"),
        lit(kind).alias("threshold_type"),
        coalesce(pass_conditions[kind], lit(False)).alias("passed"),
    )
