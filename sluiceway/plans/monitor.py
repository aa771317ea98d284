"""Check scored batches for quality and drift, and append the results to the monitoring history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, expr, inline, when

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import monitoring
from sluiceway.plans.report import RunReport
from sluiceway.runtime import cached, collect_per_batch, materialize
from sluiceway.settings import MonitorLimits, check_batch_id
from sluiceway.sources.batches import in_batches
from sluiceway.sources.lake import Lake

# Maps each rejection status to its SQL condition and message template. The first match applies.
REJECTION_RULES = {
    "mixed_lineage": (
        "mixed_columns != ''",
        "the predictions differ in {mixed_columns}",
    ),
    "bad_profile": (
        "worst IS NULL",
        "version {model_version} lacks a complete training profile",
    ),
    "no_matches": ("matched_rows IS NULL", "no prediction has a Gold row"),
    "unlabelled": (
        "unlabelled_rows > 0",
        "{unlabelled_rows:,} row(s) have no label yet",
    ),
}
REPORTED_COLUMNS = ["scored_rows", "unlabelled_rows", "model_version", "gold_version"]


class MonitoringResult(RunReport):
    """A monitoring report with materialized metrics (``measures``) and their source ``writes``."""

    measures: DataFrame | None = None
    writes: Sequence[Row] = ()

    def is_current(self, lake: Lake) -> bool:
        """Return whether the monitored prediction and Gold writes are still the latest ones."""
        batch_ids = self.batch_ids
        return self.writes == lake.predictions.latest(batch_ids) + lake.gold.latest(
            batch_ids
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The scored row count of each batch that has metrics."""
        return {
            outcome.batch_id: outcome.facts["scored_rows"]
            for outcome in self
            if outcome.facts
        }


def monitor_batches(
    lake: Lake,
    batch_ids: Iterable[str],
    limits: MonitorLimits = MonitorLimits(),
    previous_metrics_df: DataFrame | None = None,
) -> MonitoringResult:
    """Run :func:`monitor` on the stored predictions and latest Gold data of the given batches."""
    batch_ids = [check_batch_id(batch_id) for batch_id in batch_ids]
    if not batch_ids:
        return MonitoringResult()
    if previous_metrics_df is not None:
        previous_metrics_df = previous_metrics_df.filter(in_batches(batch_ids))
    prediction_writes = lake.predictions.latest(batch_ids)
    gold_writes = lake.gold.latest(batch_ids)
    report = monitor(
        lake,
        lake.predictions.scan(prediction_writes),
        lake.gold.scan(gold_writes),
        limits,
        previous_metrics_df,
    )
    report.writes = prediction_writes + gold_writes
    report.reject_missing(
        batch_ids, "no_predictions", "the batch has no stored predictions"
    )
    return report


def monitor(
    lake: Lake,
    predictions_df: DataFrame,
    gold_df: DataFrame,
    limits: MonitorLimits = MonitorLimits(),
    previous_metrics_df: DataFrame | None = None,
) -> MonitoringResult:
    """Append six gate results per eligible batch to the history before reporting any breaches.

    A batch is rejected, with nothing written, if its lineage is inconsistent, its model version
    has no complete training profile, none of its rows match Gold, or a matched row is unlabelled.

    If only labels have changed since these batches were last monitored, pass that run's metrics as
    ``previous_metrics_df``. Lineage and drift are then reused, and no feature columns are read.
    """
    contract = lake.contract
    target = lake.contract.target
    features = contract.feature_names if previous_metrics_df is None else []
    scores_df = predictions_df.select(
        BATCH_ID_COLUMN, target.key, target.probability, target.decision
    )
    joined_df = monitoring.with_gold(scores_df, gold_df, target, features).drop(
        target.key
    )
    with cached(joined_df) as matched_df:
        if previous_metrics_df is None:
            profiles_df = lake.registry.profiles.read()
            metrics_df = monitoring.compute_batch_metrics(
                predictions_df, matched_df, profiles_df, contract
            )
        else:
            metrics_df = monitoring.refresh_label_metrics(
                previous_metrics_df, matched_df, target
            )
        metrics_df = materialize(metrics_df)
    rejection_status = coalesce(
        *[
            when(expr(condition), status)
            for status, (condition, _) in REJECTION_RULES.items()
        ]
    )
    evaluated_df = metrics_df.withColumns(
        {
            "refusal": rejection_status,
            "verdicts": when(rejection_status.isNull(), monitoring.verdicts(limits)),
        }
    )
    summary_df = evaluated_df.withColumnRenamed("row_count", "scored_rows")
    summary_columns = [
        BATCH_ID_COLUMN,
        "refusal",
        "verdicts",
        "mixed_columns",
        *REPORTED_COLUMNS,
    ]
    batches = collect_per_batch(summary_df.select(*summary_columns))
    if any(batch.verdicts for batch in batches):
        history_df = evaluated_df.withColumnRenamed("matched_rows", "scored_rows")
        lake.monitoring.append(history_df.select("*", inline("verdicts")))

    report = MonitoringResult()
    report.measures = metrics_df
    for batch in batches:
        metrics = {
            name: batch[name] for name in REPORTED_COLUMNS
        } | _extract_gate_values(batch.verdicts or ())
        if batch.refusal:
            reason = REJECTION_RULES[batch.refusal][1].format_map(batch)
            report.reject(batch.batch_id, batch.refusal, reason, **metrics)
        elif failed_gates := [
            result.metric for result in batch.verdicts if not result.passed
        ]:
            report.fail_gates(batch.batch_id, "breached", failed_gates, **metrics)
        else:
            report.succeed(batch.batch_id, "passed", **metrics)
    return report


def _extract_gate_values(gate_results: Sequence[Row]) -> dict:
    """Return a batch's metric values by gate name, plus the feature with the largest drift."""
    gate_values = {}
    for result in gate_results:
        gate, _, feature = result.metric.partition(":")
        gate_values[gate] = result.metric_value
        if feature:
            gate_values["worst_feature"] = feature
    return gate_values
