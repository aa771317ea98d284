"""Scheduled jobs. Stages pass data to each other through persisted batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from sluiceway.plans.ingest import ingest
from sluiceway.plans.monitor import MonitoringResult, monitor_batches
from sluiceway.plans.refine import build_gold, build_silver
from sluiceway.plans.register import DEFAULT_CANDIDATES, Learner
from sluiceway.plans.report import RunReport
from sluiceway.plans.score import score_batches
from sluiceway.plans.train import train_batches
from sluiceway.plans.upkeep import backfill_labels
from sluiceway.settings import (
    DECISION_THRESHOLD,
    SCORING_ALIAS,
    MonitorLimits,
    ReleaseFloors,
    Run,
    validate_choice,
    validate_model_name,
    validate_scoring_alias,
    validate_threshold,
)
from sluiceway.sources.batches import batch_sizes
from sluiceway.sources.lake import Lake


def retrain(
    lake: Lake,
    runs: Sequence[Run],
    landed_df: DataFrame,
    model_name: str,
    floors: ReleaseFloors = ReleaseFloors(),
    candidates: Sequence[Learner] = DEFAULT_CANDIDATES,
    renames: Mapping[str, str] | None = None,
) -> RunReport:
    """Process new training files from Bronze to Gold, then train, gate and register a model."""
    validate_model_name(model_name)
    report = _run_bronze_to_gold(lake, runs, landed_df, "training", renames)
    report += train_batches(
        lake, report.survivors(runs), model_name, floors, candidates
    )
    return report


def score_and_monitor(
    lake: Lake,
    runs: Sequence[Run],
    landed_df: DataFrame,
    model_name: str,
    alias: str | None = None,
    threshold: float = DECISION_THRESHOLD,
    limits: MonitorLimits = MonitorLimits(),
    allow_unlabelled: bool = False,
    renames: Mapping[str, str] | None = None,
) -> RunReport:
    """Process new scoring files, write their predictions and check model quality and drift.

    The alias defaults to ``production`` in prod and ``staging`` in dev. With ``allow_unlabelled``
    the job ends after scoring; monitor the batches once their labels have been backfilled.
    """
    validate_model_name(model_name)
    validate_threshold(threshold)
    alias = validate_scoring_alias(alias or SCORING_ALIAS[lake.environment])
    report = _run_bronze_to_gold(
        lake, runs, landed_df, "scoring", renames, allow_unlabelled
    )
    report += score_batches(lake, report.survivors(runs), model_name, alias, threshold)
    if not allow_unlabelled:
        report += monitor_batches(lake, report.succeeded, limits)
    return report


def monitor_late_labels(
    lake: Lake,
    outcomes_df: DataFrame,
    limits: MonitorLimits = MonitorLimits(),
    earlier: MonitoringResult | None = None,
) -> MonitoringResult:
    """Merge late-arriving labels into Gold and re-evaluate the scored batches whose labels changed.

    Predictions are not recomputed or rewritten. Row counts, lineage and drift are reused from the
    ``earlier`` result if it covers these batches and none of its batches has been written since.
    """
    if earlier is None or not earlier.is_current(lake):
        earlier = MonitoringResult()
    relabelled_counts = batch_sizes(backfill_labels(lake, outcomes_df, earlier.sizes))
    scored_batch_ids = {
        write.batch_id for write in lake.predictions.latest(relabelled_counts)
    }
    previous_metrics_df = (
        earlier.measures if scored_batch_ids.issubset(earlier.sizes) else None
    )
    return monitor_batches(lake, scored_batch_ids, limits, previous_metrics_df)


def refine_batches(
    lake: Lake, batch_ids: Iterable[str], allow_unlabelled: bool = False
) -> RunReport:
    """Build Silver and Gold from Bronze batches written by batch or streaming ingestion."""
    report = build_silver(lake, batch_ids, allow_unlabelled)
    report += build_gold(lake, report.succeeded)
    return report


def _run_bronze_to_gold(
    lake: Lake,
    runs: Sequence[Run],
    landed_df: DataFrame,
    input_role: str,
    renames: Mapping[str, str] | None,
    allow_unlabelled: bool = False,
) -> RunReport:
    for run in runs:
        validate_choice("Input role", run.input_role, [input_role])
    report = ingest(lake, runs, landed_df, renames)
    report += refine_batches(lake, report.succeeded, allow_unlabelled)
    return report
