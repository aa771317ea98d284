"""Record finished training runs in the registry, and stage those that pass the release gates."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, get, lit, when

from sluiceway.functions.text import string_array_literal
from sluiceway.model import AnyModel
from sluiceway.operators import release
from sluiceway.operators.boosting import BoostedTrees
from sluiceway.operators.logistic import LogisticEstimator
from sluiceway.operators.profiles import MODEL_VERSION_KEYS, FeatureStatistics
from sluiceway.runtime import collect_per_batch
from sluiceway.settings import (
    CANDIDATE,
    DECISION_THRESHOLD,
    SEED,
    STAGING,
    ReleaseFloors,
)
from sluiceway.sources.registry import ModelRegistry

log = logging.getLogger(__name__)


class Learner(Protocol):
    """Interface for a candidate estimator in a training run, identified by its ``name``."""

    name: str

    @property
    def parameters(self) -> Mapping[str, float]:
        """The hyperparameters to record in the run log."""

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        feature_stats: FeatureStatistics | None = None,
    ) -> AnyModel | None:
        """Fit a model on labelled rows, or return ``None`` if a class is missing.

        ``feature_stats`` optionally supplies precomputed statistics for ``df``.
        """


# The baseline and the challenger. Candidates are numbered from 1, and the lower number wins a tie.
DEFAULT_CANDIDATES: tuple[Learner, ...] = (LogisticEstimator(), BoostedTrees())


@dataclass(frozen=True)
class TrainingArtifacts:
    """A training run's artifacts: the serialized best model, input examples and feature profile."""

    model: Mapping[str, Any]
    examples: Sequence[Row]
    profile: Sequence[Row]
    job_run_id: str

    def version_columns(self) -> dict[str, Any]:
        """Return the model's registry columns, with its input examples serialized as JSON."""
        examples_json = json.dumps([row.asDict() for row in self.examples])
        return {**self.model, "input_example": examples_json}


def log_runs(
    registry: ModelRegistry,
    holdout_report_df: DataFrame,
    features: Sequence[str],
    candidates: Sequence[Learner] = DEFAULT_CANDIDATES,
    environment: str | None = None,
) -> None:
    """Log each candidate's name, parameters, metrics and tag, and the best candidate's features."""
    shared_params = {
        "decision_threshold": DECISION_THRESHOLD,
        "feature_count": len(features),
        "random_state": SEED,
    }
    candidate_params = {
        candidate_no: learner.parameters
        for candidate_no, learner in enumerate(candidates, start=1)
    }
    candidate_names = string_array_literal([learner.name for learner in candidates])
    metadata = {
        ("artifact", "candidate_name"): get(candidate_names, col("candidate_no") - 1),
        ("tag", "model_selection_metric"): lit("validation_roc_auc"),
        ("artifact", "features"): when(
            expr("candidate_no = winner_no"), ",".join(features)
        ),
    }
    entries_df = release.build_run_log_entries(
        holdout_report_df, shared_params, candidate_params, metadata
    )
    with registry.lock:
        registry.run_log.append(
            entries_df.withColumn("environment", _resolve_environment(environment))
        )


def register_runs(
    registry: ModelRegistry,
    holdout_report_df: DataFrame,
    floors: ReleaseFloors = ReleaseFloors(),
    artifacts: Mapping[tuple[str, str], TrainingArtifacts] | None = None,
    environment: str | None = None,
) -> list[dict[str, Any]]:
    """Register the best candidate of each run in a holdout report as the next model version.

    The version, profile and metrics are written whether or not the gates pass, and before any
    alias is updated. Returns a record per run with its metrics, version, aliases and
    ``failed_gates``.

    ``artifacts`` are keyed by model name and training batch id. A run without artifacts is
    registered from its metrics alone.
    """
    with registry.lock:
        events_df = registry.events.read()
        gate_results_df = release.evaluate_release_gates(
            holdout_report_df, events_df, registry.metrics.read(), floors
        )
        plan_df = release.plan_registration(
            gate_results_df, registry.versions.read(), events_df
        )
        plan_df = plan_df.withColumn("environment", _resolve_environment(environment))
        planned_runs = {
            (row.model_name, row.training_batch_id): row
            for row in collect_per_batch(plan_df)
        }

        records, versions, profiles, alias_updates = [], [], [], []
        for key, run in sorted(planned_runs.items()):
            run_artifacts = (artifacts or {}).get(key)
            record = run.asDict() | {
                "model_run_id": uuid.uuid4().hex,
                "job_run_id": (
                    run_artifacts.job_run_id if run_artifacts else run.training_batch_id
                ),
                "gate_results": {gate: run[gate] for gate in release.RELEASE_GATES},
                "failed_gates": [
                    gate for gate in release.RELEASE_GATES if not run[gate]
                ],
            }
            records.append(record)
            versions.append(
                record | (run_artifacts.version_columns() if run_artifacts else {})
            )
            profiles += [
                record | row.asDict()
                for row in (run_artifacts.profile if run_artifacts else ())
            ]
            aliases = (CANDIDATE, STAGING) if run.gate_passed else (CANDIDATE,)
            alias_updates += [
                (run.model_name, alias, run.model_version) for alias in aliases
            ]

        registry.versions.append_records(versions)
        registry.profiles.append_records(profiles)
        registry.metrics.append_records(records)
        registry.move_aliases(alias_updates)
    for record in records:
        if failed_gates := ", ".join(record["failed_gates"]):
            log.warning(
                "%s %s is not staged: %s",
                *[record[name] for name in MODEL_VERSION_KEYS],
                failed_gates,
            )
    return records


def _resolve_environment(environment: str | None) -> Column:
    """Return ``environment`` as a column, defaulting to the second segment of the model name."""
    return lit(environment) if environment else expr("split_part(model_name, '.', 2)")
