"""Model selection, release gates, registration and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators import aliases, curves, release
from sluiceway.operators.profiles import check_profiles
from sluiceway.plans.promote import process_promotion_requests
from sluiceway.plans.register import log_runs, register_runs
from sluiceway.presets.churn import FEATURES, TARGET
from sluiceway.runtime import create_local_df
from sluiceway.settings import ReleaseFloors
from sluiceway.sources.snapshot import Snapshot


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation metrics for every candidate and test metrics for the best candidate only."""
    return _build_holdout_report(Snapshot(spark, folder)).drop("winner_no")


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training run's best candidate and its margin, based on validation data only."""
    scores_df = (
        Snapshot(spark, folder)
        .table("holdout_scores")
        .filter("split_name = 'validation'")
    )
    return release.select_best_candidates(
        release.compute_candidate_metrics(scores_df, TARGET)
    )


def holdout_auc_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's validation AUC and 95% confidence interval, to separate real gains from noise."""
    scores_df = (
        Snapshot(spark, folder)
        .table("holdout_scores")
        .filter("split_name = 'validation'")
    )
    group_cols = [*release.RUN_KEYS, "candidate_no"]
    return curves.compute_auc_intervals(
        curves.score_curve(scores_df, group_cols, TARGET), group_cols
    )


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append every candidate to the experiment log, and return its parameters, metrics and tags."""
    snapshot = Snapshot(spark, folder)
    log_runs(snapshot.registry, _build_holdout_report(snapshot), FEATURES)
    entries_df = snapshot.registry.run_log.read().filter("entry_kind != 'artifact'")
    return entries_df.drop("environment", "logged_ts")


def release_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Check each run's best candidate against the minimum metric thresholds and the production champion."""
    snapshot = Snapshot(spark, folder)
    events_df = snapshot.table("alias_events")
    metrics_df = snapshot.table("model_metrics")
    gate_results_df = release.evaluate_release_gates(
        _build_holdout_report(snapshot), events_df, metrics_df, ReleaseFloors()
    )
    return gate_results_df.drop("validation_roc_auc")


def register_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Register each run's best candidate as the next model version and return the resulting alias targets."""
    snapshot = Snapshot(spark, folder)
    schema = """model_name string, training_batch_id string, model_version string,
        gate_passed boolean, candidate_version string, staging_version string,
        production_version string"""
    return create_local_df(
        spark, register_runs(snapshot.registry, _build_holdout_report(snapshot)), schema
    )


def promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Process the promotion requests and return the decision for each."""
    snapshot = Snapshot(spark, folder)
    decisions_df = process_promotion_requests(
        snapshot.registry, snapshot.table("promotion_requests")
    )
    return decisions_df.drop("requested_ts", "environment", "model_name")


def resolve_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each model alias to its current version and training run."""
    snapshot = Snapshot(spark, folder)
    return aliases.resolve_aliases(
        snapshot.table("alias_events"), snapshot.table("model_versions")
    )


def champion_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored test AUC of each model's production version, the benchmark for new candidates."""
    snapshot = Snapshot(spark, folder)
    versions_df = snapshot.table("model_versions")
    events_df = snapshot.table("alias_events")
    model_names_df = versions_df.select("model_name").union(
        events_df.select("model_name")
    )
    return aliases.get_production_aucs(
        model_names_df, events_df, snapshot.table("model_metrics")
    )


def latest_passing_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model version's latest passing check, which serves as the evidence for promotion."""
    return aliases.get_latest_passing_checks(
        Snapshot(spark, folder).table("model_metrics")
    )


def gate_profile_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each registered version has exactly one baseline row per feature."""
    snapshot = Snapshot(spark, folder)
    versions_df = snapshot.table("model_versions")
    profiles_df = snapshot.table("training_profiles")
    return check_profiles(versions_df, profiles_df, FEATURES)


def _build_holdout_report(snapshot: Snapshot) -> DataFrame:
    scores_df = snapshot.table("holdout_scores")
    return release.build_holdout_report(
        release.compute_candidate_metrics(scores_df, TARGET)
    )
