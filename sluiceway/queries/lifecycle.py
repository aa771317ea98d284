"""End-to-end scheduled jobs that process the pending runs in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.errors import DataRejected
from sluiceway.plans.jobs import retrain, score_and_monitor
from sluiceway.plans.promote import promote
from sluiceway.plans.report import RunReport
from sluiceway.presets.churn import main_model_name
from sluiceway.runtime import union_by_name
from sluiceway.settings import CONFIRM_TOKEN, INPUT_ROLES, Run
from sluiceway.sources.lake import Lake
from sluiceway.sources.replay import ReplaySnapshot

RUN_STATUS_SCHEMA = "batch_id string, environment string, status string"
# Approver for release dry runs, which only modify a scratch copy of the registry.
REHEARSAL_APPROVER = "release-rehearsal"


def retrain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly job, from training file ingestion to model registration, and return one row per run."""
    replay = ReplaySnapshot(spark, folder)
    landed_df = replay.restore_landing("training")
    schema = f"""{RUN_STATUS_SCHEMA}, bronze_rows bigint, gold_rows bigint, train_rows bigint,
        validation_rows bigint, test_rows bigint, model_version string, winner_no int,
        test_roc_auc double, test_average_precision double, test_f1 double,
        champion_roc_auc double, gate_passed boolean"""

    def run_job(lake: Lake, runs: list[Run]) -> DataFrame:
        report = retrain(lake, runs, landed_df, main_model_name(lake.environment))
        return report.to_frame(spark, schema, environment=lake.environment)

    return replay.in_each_environment(run_job, "training")


def score_and_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job, from scoring file ingestion to monitoring checks, and return one row per run."""
    replay = ReplaySnapshot(spark, folder)
    landed_df = replay.restore_landing("scoring")
    schema = f"""{RUN_STATUS_SCHEMA}, bronze_rows bigint, scored_rows bigint, model_version string,
        accuracy double, f1 double, roc_auc double, average_precision double,
        prediction_positive_rate double, worst_feature string, max_feature_mean_shift double"""

    def run_job(lake: Lake, runs: list[Run]) -> DataFrame:
        report = score_and_monitor(
            lake, runs, landed_df, main_model_name(lake.environment)
        )
        return report.to_frame(spark, schema, environment=lake.environment)

    column_renames = {
        "prediction_positive_rate": "positive_rate",
        "max_feature_mean_shift": "max_shift",
    }
    return replay.in_each_environment(run_job, "scoring").withColumnsRenamed(
        column_renames
    )


def release_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a release against a single lake: retrain, promote the new version, score and monitor.

    Returns one row per step and run, with the model version that was trained, promoted or used for
    scoring. A version that fails a release gate is not promoted, and the existing model scores the files.
    """
    replay = ReplaySnapshot(spark, folder)
    landed_df = replay.restore_landing(*INPUT_ROLES)
    schema = f"""step string, {RUN_STATUS_SCHEMA}, reason string, model_version string, gold_rows bigint,
        test_roc_auc double, gate_passed boolean, roc_auc double, max_feature_mean_shift double"""

    def run_job(lake: Lake, runs: list[Run]) -> DataFrame:
        model_name = main_model_name(lake.environment)
        training_runs, scoring_runs = (
            [run for run in runs if run.input_role == role] for role in INPUT_ROLES
        )
        reports_by_step = {
            "retrain": retrain(lake, training_runs, landed_df, model_name)
        }
        reports_by_step["promote"] = _promote_trained_versions(
            lake, model_name, reports_by_step["retrain"]
        )
        reports_by_step["score"] = score_and_monitor(
            lake, scoring_runs, landed_df, model_name
        )
        return union_by_name(
            report.to_frame(spark, schema, step=step, environment=lake.environment)
            for step, report in reports_by_step.items()
        )

    return replay.in_each_environment(run_job, *INPUT_ROLES)


def _promote_trained_versions(
    lake: Lake, model_name: str, training_report: RunReport
) -> RunReport:
    """Request promotion, by version number, of each model version registered by the training runs."""
    report = RunReport()
    for run in training_report:
        if version := run.facts.get("model_version"):
            try:
                promote(lake, model_name, REHEARSAL_APPROVER, CONFIRM_TOKEN, version)
                report.succeed(run.batch_id, "promoted", model_version=version)
            except DataRejected as exc:
                report.reject(run.batch_id, "refused", str(exc))
    return report
