"""Evaluate candidates on holdout scores, select the best, apply release gates and assign a version.

After the metrics are computed, every table here is at training run or candidate granularity.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    expr,
    first,
    inline,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from sluiceway.contract import Target
from sluiceway.operators.aliases import pivot_alias_versions, get_production_aucs
from sluiceway.operators.curves import compute_curve_areas, f1_at_threshold, score_curve
from sluiceway.operators.splitting import TEST, VALIDATION
from sluiceway.settings import DECISION_THRESHOLD, ReleaseFloors

RUN_KEYS = ["model_name", "training_batch_id"]
METRIC_COLUMNS = ["roc_auc", "average_precision", "f1"]
RELEASE_GATES = [
    "minimum_roc_auc",
    "minimum_average_precision",
    "minimum_f1",
    "champion_non_regression",
]


def compute_candidate_metrics(scores: DataFrame, target: Target) -> DataFrame:
    """Compute row count, ROC AUC, average precision and F1 per run, candidate and split."""
    group_cols = [*RUN_KEYS, "candidate_no", "split_name"]
    areas = compute_curve_areas(
        score_curve(scores, group_cols, target),
        group_cols,
        f1_at_threshold(DECISION_THRESHOLD).alias("f1"),
    )
    return areas.select(
        *group_cols, expr("positives + negatives AS row_count"), *METRIC_COLUMNS
    )


def select_best_candidates(candidate_metrics: DataFrame) -> DataFrame:
    """Return each run's best candidate by validation ROC AUC, along with the runner-up's AUC."""
    rank_window = Window.partitionBy(*RUN_KEYS).orderBy(*_candidate_ranking_order())
    return (
        candidate_metrics.filter(col("split_name") == VALIDATION)
        .select(
            *RUN_KEYS,
            count("*").over(Window.partitionBy(*RUN_KEYS)).alias("candidate_count"),
            col("candidate_no").alias("winner_no"),
            col("roc_auc").alias("validation_roc_auc"),
            lead("roc_auc").over(rank_window).alias("runner_up_roc_auc"),
            row_number().over(rank_window).alias("place"),
        )
        .filter("place = 1")
        .drop("place")
    )


def build_holdout_report(candidate_metrics: DataFrame) -> DataFrame:
    """Return all validation rows, plus the test rows of the best candidate (``winner_no``)."""
    is_validation = col("split_name") == VALIDATION
    rank_window = Window.partitionBy(*RUN_KEYS).orderBy(
        is_validation.desc(), *_candidate_ranking_order()
    )
    winner_no = first(when(is_validation, col("candidate_no"))).over(rank_window)
    return candidate_metrics.withColumn("winner_no", winner_no).filter(
        is_validation | (col("candidate_no") == col("winner_no"))
    )


def evaluate_release_gates(
    report: DataFrame, events: DataFrame, metrics: DataFrame, thresholds: ReleaseFloors
) -> DataFrame:
    """Return the winner's metrics, each gate result and ``gate_passed`` for every run.

    ``report`` is the output of :func:`build_holdout_report`. A null metric fails its gate. The
    non-regression gate passes if there is no champion AUC to compare against.
    """

    def get_winner_metric(split: str, metric: str) -> Column:
        is_winner_row = (col("split_name") == split) & (
            col("candidate_no") == col("winner_no")
        )
        return F.max(when(is_winner_row, col(metric))).alias(f"{split}_{metric}")

    def meets_threshold(metric: str, threshold: Column | float) -> Column:
        return coalesce(col(f"test_{metric}") >= threshold, lit(False))

    champion_auc = col("champion_roc_auc")
    gate_conditions = [
        meets_threshold("roc_auc", thresholds.roc_auc),
        meets_threshold("average_precision", thresholds.average_precision),
        meets_threshold("f1", thresholds.f1),
        champion_auc.isNull()
        | meets_threshold("roc_auc", champion_auc - thresholds.auc_regression),
    ]
    champions_df = get_production_aucs(events, events, metrics).select(
        "model_name", champion_auc
    )
    return (
        report.groupBy(*RUN_KEYS, "winner_no")
        .agg(
            get_winner_metric(VALIDATION, "roc_auc"),
            *[get_winner_metric(TEST, name) for name in METRIC_COLUMNS],
        )
        .join(champions_df, "model_name", "left")
        .withColumns(dict(zip(RELEASE_GATES, gate_conditions)))
        .withColumn("gate_passed", expr(" AND ".join(RELEASE_GATES)))
    )


def plan_registration(
    gate_results: DataFrame, versions: DataFrame, events: DataFrame
) -> DataFrame:
    """Assign each run's winner a model version in batch order and add the resulting alias versions.

    ``candidate`` is always updated, ``staging`` only if the gates pass, and ``production`` never.
    """
    max_versions = versions.groupBy("model_name").agg(
        F.max(col("model_version").cast("decimal(37)")).alias("_highest")
    )
    run_window = Window.partitionBy("model_name").orderBy("training_batch_id")
    next_version = coalesce("_highest", lit(0)) + row_number().over(run_window)
    last_passed_version = last(
        expr("if(gate_passed, model_version, NULL)"), ignorenulls=True
    )
    return (
        gate_results.join(max_versions, "model_name", "left")
        .join(pivot_alias_versions(events), "model_name", "left")
        .withColumn("model_version", next_version.cast("string"))
        .withColumns(
            {
                "candidate_version": col("model_version"),
                "staging_version": coalesce(
                    last_passed_version.over(run_window), "staging_version"
                ),
            }
        )
        .drop("_highest")
    )


def build_run_log_entries(
    report: DataFrame,
    shared_params: Mapping[str, float],
    params_by_candidate: Mapping[int, Mapping[str, float]],
    text_values: Mapping[tuple[str, str], Column],
) -> DataFrame:
    """Convert :func:`build_holdout_report` output to long-format ``metric`` and ``param`` entries.

    ``text_values`` adds text entries keyed by (kind, name), skipping candidates where they are null.
    """

    def build_param_entries(params: Mapping[str, float]) -> Column:
        return array(
            *[_log_entry_struct("param", name, value) for name, value in params.items()]
        )

    param_entries = build_param_entries(shared_params)
    for candidate_no, overrides in params_by_candidate.items():
        is_candidate = col("candidate_no") == candidate_no
        param_entries = when(
            is_candidate, build_param_entries({**shared_params, **overrides})
        ).otherwise(param_entries)
    text_entries = array(
        *[
            _log_entry_struct(kind, name, text=text)
            for (kind, name), text in text_values.items()
        ]
    )
    metric_entries = array(
        *[
            _log_entry_struct("metric", expr(f"split_name || '_{name}'"), col(name))
            for name in METRIC_COLUMNS
        ]
    )
    non_null_text_entries = F.filter(
        text_entries, lambda entry: entry.text_value.isNotNull()
    )
    all_entries = concat(metric_entries, param_entries, non_null_text_entries)
    entries = when(col("split_name") == VALIDATION, all_entries).otherwise(
        metric_entries
    )
    return report.select(*RUN_KEYS, "candidate_no", inline(entries))


def _candidate_ranking_order() -> list[Column]:
    return [desc_nulls_last("roc_auc"), asc("candidate_no")]


def _log_entry_struct(
    kind: str,
    name: Column | str,
    number: Column | float | None = None,
    text: Column | None = None,
) -> Column:
    return struct(
        lit(kind).alias("entry_kind"),
        lit(name).alias("entry_name"),
        lit(number).cast("double").alias("number_value"),
        lit(text).cast("string").alias("text_value"),
    )
