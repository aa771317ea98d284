"""Score feature batches and write the predictions with the lineage needed to reproduce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.functions.clock import utc_now_literal
from sluiceway.model import ModelVersion
from sluiceway.operators.scoring import predict
from sluiceway.plans.report import RunReport
from sluiceway.runtime import create_local_df
from sluiceway.settings import (
    DECISION_THRESHOLD,
    Run,
    validate_model_name,
    validate_scoring_alias,
    validate_threshold,
)
from sluiceway.sources.batches import batch_sizes
from sluiceway.sources.lake import Lake

RUN_LINEAGE_SCHEMA = "batch_id string, job_run_id string, gold_version int"


def score_batches(
    lake: Lake,
    runs: Sequence[Run],
    model_name: str,
    alias: str,
    threshold: float = DECISION_THRESHOLD,
) -> RunReport:
    """Run :func:`score` on the latest version of each run's stored Gold batch."""
    gold_writes = lake.gold.latest(run.batch_id for run in runs)
    gold_versions = {write.batch_id: write.batch_version for write in gold_writes}
    return score(
        lake,
        lake.gold.scan(gold_writes),
        model_name,
        alias,
        threshold,
        runs,
        gold_versions,
    )


def score(
    lake: Lake,
    gold_df: DataFrame,
    model_name: str,
    alias: str,
    threshold: float = DECISION_THRESHOLD,
    runs: Sequence[Run] | None = None,
    gold_versions: Mapping[str, int] | None = None,
) -> RunReport:
    """Score the batches in ``gold_df`` with the aliased model and overwrite their predictions.

    If ``runs`` is omitted, every batch is scored under its own id. Batches missing from
    ``gold_versions`` default to version 0. Empty batches are rejected.
    """
    validate_threshold(threshold)
    model_version = lake.registry.resolve(
        validate_model_name(model_name),
        validate_scoring_alias(alias),
        lake.contract.feature_names,
    )
    row_counts = batch_sizes(gold_df)
    if runs is None:
        runs = [Run(batch_id) for batch_id in row_counts]
    report = RunReport()
    for run in runs:
        batch_id = run.batch_id
        if model_version is None:
            report.reject(batch_id, "no_model", f"{model_name} has no {alias} version")
        elif batch_id not in row_counts:
            report.reject(batch_id, "no_features", "the Gold batch is missing or empty")
        else:
            metrics = {
                "scored_rows": row_counts[batch_id],
                "model_version": model_version.version,
            }
            report.succeed(batch_id, "scored", **metrics)
    if model_version and report.succeeded:
        accepted_runs = report.survivors(runs)
        predictions_df = build_prediction_rows(
            lake, gold_df, model_version, threshold, accepted_runs, gold_versions
        )
        lake.predictions.write(predictions_df, report.succeeded)
    return report


def build_prediction_rows(
    lake: Lake,
    gold_df: DataFrame,
    model_version: ModelVersion,
    threshold: float,
    runs: Sequence[Run],
    gold_versions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Score the runs' feature rows and add lineage columns to match the predictions schema."""
    versions_by_batch = gold_versions or {}
    lineage_records = [
        asdict(run) | {"gold_version": versions_by_batch.get(run.batch_id, 0)}
        for run in runs
    ]
    return (
        predict(
            gold_df.drop("job_run_id", "gold_version"),
            model_version,
            lake.contract.target,
            threshold,
        )
        .join(
            create_local_df(lake.spark, lineage_records, RUN_LINEAGE_SCHEMA),
            BATCH_ID_COLUMN,
        )
        .withColumns(
            {"environment": lit(lake.environment), "scored_ts": utc_now_literal()}
        )
        .select(*lake.predictions.schema.names)
    )
