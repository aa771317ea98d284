"""Monitoring, lineage audits and late-arriving label backfills for scored batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import audits, decisions, monitoring
from sluiceway.operators.drift import feature_shift
from sluiceway.operators.labels import compute_metrics_by_horizon
from sluiceway.operators.profiles import MODEL_VERSION_KEYS
from sluiceway.plans.monitor import monitor
from sluiceway.plans.upkeep import backfill_labels
from sluiceway.presets.churn import CHURN, FEATURES, TARGET
from sluiceway.sources.batches import batch_sizes
from sluiceway.sources.snapshot import Snapshot


def monitor_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run model performance and drift checks on each scored batch and return the stored results."""
    result_cols = [
        "metric",
        "metric_value",
        "threshold",
        "threshold_type",
        "passed",
        "scored_rows",
    ]
    return _run_monitoring(Snapshot(spark, folder)).select(
        BATCH_ID_COLUMN, *result_cols, *monitoring.SCORE_LINEAGE_COLUMNS
    )


def breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each sequence of consecutive batches that breach the same threshold."""
    return monitoring.breach_episodes(_run_monitoring(Snapshot(spark, folder)))


def gate_single_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each prediction batch has a single run, model version, Gold version and threshold."""
    return monitoring.check_lineage(Snapshot(spark, folder).table("predictions")).drop(
        "lineage"
    )


def gate_labels_present(spark: SparkSession, folder: str) -> DataFrame:
    """Check which batches are ready for label-based monitoring, and count unmatched rows."""
    snapshot = Snapshot(spark, folder)
    predictions_df = snapshot.table("predictions")
    gold_df = snapshot.table("gold_features")
    return monitoring.check_label_readiness(predictions_df, gold_df, TARGET)


def feature_mean_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean shift from the scoring model's baseline. Labels are not required."""
    snapshot = Snapshot(spark, folder)
    predictions_df = snapshot.table("predictions")
    gold_df = snapshot.table("gold_features")
    joined_df = monitoring.with_gold(predictions_df, gold_df, TARGET, FEATURES)
    shifts_df = feature_shift(joined_df, snapshot.table("training_profiles"), FEATURES)
    metric_cols = ["current_mean", "training_mean", "mean_shift", "is_worst"]
    return shifts_df.select(
        BATCH_ID_COLUMN, *MODEL_VERSION_KEYS, "feature", *metric_cols
    )


def score_reproduction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each stored score from its lineage and count those that cannot be reproduced."""
    snapshot = Snapshot(spark, folder)
    predictions_df = snapshot.table("predictions")
    versions = snapshot.registry.load_used(predictions_df, FEATURES)
    return audits.reproduce_scores(
        predictions_df, snapshot.table("gold_features"), versions, CHURN
    )


def alias_lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each prediction's model version matches the one its alias pointed to at scoring time."""
    snapshot = Snapshot(spark, folder)
    return audits.check_alias_lineage(
        snapshot.table("predictions"), snapshot.table("alias_events")
    )


def release_evidence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each prediction's model version had passed its release gates at scoring time."""
    snapshot = Snapshot(spark, folder)
    predictions_df = snapshot.table("predictions")
    metrics_df = snapshot.table("model_metrics")
    return audits.check_release_evidence(predictions_df, metrics_df)


def score_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each batch's score PSI relative to the previous batch. Labels are not required."""
    return decisions.score_stability(
        Snapshot(spark, folder).table("predictions"), TARGET
    )


def label_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving and corrected outcomes into Gold and return each row's resulting label."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    gold_df = snapshot.table("gold_features")
    lake.gold.write(gold_df, batch_sizes(gold_df))
    changes_df = backfill_labels(lake, snapshot.table("churn_outcomes")).drop(
        TARGET.label
    )
    join_keys = [BATCH_ID_COLUMN, TARGET.key]
    labels_df = lake.gold.read().select(*join_keys, TARGET.label)
    return labels_df.join(changes_df, join_keys, "left").fillna(
        {"label_change": "unchanged"}
    )


def delayed_label_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate batches scored without labels, using the outcomes known 21, 30 and 60 days later."""
    snapshot = Snapshot(spark, folder)
    return compute_metrics_by_horizon(
        snapshot.table("predictions"), snapshot.table("churn_outcomes"), CHURN
    )


def _run_monitoring(snapshot: Snapshot) -> DataFrame:
    lake = snapshot.lake()
    monitor(lake, snapshot.table("predictions"), snapshot.table("gold_features"))
    return lake.monitoring.read()
