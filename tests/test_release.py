"""Tests for release gates, registration, promotion, scoring and monitoring. Approvers are fictional."""

from __future__ import annotations

import pytest

from sluiceway import (
    DataRejected,
    GateFailed,
    MonitorLimits,
    ReleaseFloors,
    Run,
    promote,
)
from sluiceway.operators import release
from sluiceway.operators.monitoring import breach_episodes
from sluiceway.plans.monitor import monitor, monitor_batches
from sluiceway.plans.register import TrainingArtifacts, register_runs
from sluiceway.plans.score import score_batches
from sluiceway.plans.train import CANDIDATE_METRICS_SCHEMA
from sluiceway.plans.upkeep import backfill_labels
from sluiceway.runtime import create_local_df
from tests.builders import (
    MODEL_NAME,
    publish_model,
    get_statuses,
    table,
    make_tenure_model,
    values,
)


def register(lake, with_model=True, **test_auc_by_batch):
    metrics = [
        {
            "model_name": MODEL_NAME,
            "training_batch_id": batch,
            "candidate_no": 1,
            "split_name": split,
        }
        | {"roc_auc": auc, "average_precision": 0.55, "f1": 0.55}
        for batch, auc in test_auc_by_batch.items()
        for split in ("validation", "test")
    ]
    report = release.build_holdout_report(
        create_local_df(lake.spark, metrics, CANDIDATE_METRICS_SCHEMA)
    )
    run_artifacts = TrainingArtifacts(make_tenure_model(1.0).to_record(), [], [], "job")
    artifacts = {
        (MODEL_NAME, batch): run_artifacts for batch in test_auc_by_batch if with_model
    }
    records = register_runs(lake.registry, report, artifacts=artifacts)
    return {record["model_version"]: record["failed_gates"] for record in records}


def get_alias_versions(lake):
    aliases = ("candidate", "staging", "production")
    return [lake.registry.version_named(MODEL_NAME, alias) for alias in aliases]


def test_staging_requires_passing_gates_and_production_requires_approval(lake):
    assert register(lake, b=0.749, a=0.8) == {"1": [], "2": ["minimum_roc_auc"]}
    assert get_alias_versions(lake) == ["2", "1", None]

    decision = promote(lake, f" {MODEL_NAME}\u00a0", "\tsam ", "PROMOTE", "1")
    assert (decision.approved_by, decision.previous_version) == ("sam", None)
    assert register(lake, c=0.795, d=0.78, e=None) == {
        "3": [],
        "4": ["champion_non_regression"],
        "5": ["minimum_roc_auc", "champion_non_regression"],
    }
    assert get_alias_versions(lake) == ["5", "3", "1"]
    assert lake.registry.metrics.read().count() == 5

    promote(lake, MODEL_NAME, "kim", "PROMOTE")
    audit_rows = values(
        lake.registry.promotions.read(), "promoted_version", "previous_version"
    )
    assert audit_rows == [("1", None), ("3", "1")]


def test_rejected_promotion_writes_nothing(lake):
    publish_model(lake.registry, "1", make_tenure_model(1.0), "staging")
    rejection_cases = [
        ("bad_model_name", ("churn_main", "sam", "PROMOTE")),
        ("not_approved", (MODEL_NAME, " ", "PROMOTE")),
        ("not_approved", (MODEL_NAME, "sam", "promote")),
        ("no_staging", ("lake.prod.other", "sam", "PROMOTE")),
        ("not_staging_version", (MODEL_NAME, "sam", "PROMOTE", "01")),
        ("no_passing_record", (MODEL_NAME, "sam", "PROMOTE")),
    ]
    for expected_error, request in rejection_cases:
        with pytest.raises(DataRejected, match=expected_error):
            promote(lake, *request)
    assert not lake.registry.promotions.was_written()
    assert lake.registry.events.read().count() == 1


def test_version_without_model_cannot_be_promoted(lake):
    register(lake, with_model=False, a=0.8)
    with pytest.raises(DataRejected, match="no_model"):
        promote(lake, MODEL_NAME, "sam", "PROMOTE")
    assert get_alias_versions(lake) == ["1", "1", None]


def test_alias_is_unchanged_when_audit_write_fails(lake, monkeypatch):
    def failing_append(records):
        raise OSError("disk full")

    register(lake, a=0.8)
    monkeypatch.setattr(lake.registry.promotions, "append_records", failing_append)
    with pytest.raises(OSError):
        promote(lake, MODEL_NAME, "sam", "PROMOTE")
    assert get_alias_versions(lake) == ["1", "1", None]


def test_batch_is_monitored_after_label_backfill(spark, lake):
    unlabelled_row = {"customer_id": "C2", "tenure": 10, "churn_label": None}
    lake.gold.write(
        table(spark, "gold_features", {}, unlabelled_row, {"batch_id": "b2"}),
        ["b1", "b2"],
    )
    runs = [Run("b1", job_run_id="nightly"), Run("absent")]
    assert (
        score_batches(lake, runs, MODEL_NAME, "production")["b1"].status == "no_model"
    )

    publish_model(lake.registry, "1", make_tenure_model(1.0, intercept=-10.0))
    scoring_report = score_batches(lake, runs, MODEL_NAME, "production")
    assert get_statuses(scoring_report) == {"b1": "scored", "absent": "no_features"}
    columns = [
        "customer_id",
        "churn_prediction",
        "churn_label",
        "job_run_id",
        "gold_version",
    ]
    assert values(lake.predictions.read(), *columns) == [
        ("C1", 0, 0, "nightly", 0),
        ("C2", 1, None, "nightly", 0),
    ]
    assert monitor_batches(lake, ["b1"])["b1"].status == "unlabelled"
    assert not lake.monitoring.was_written()

    outcomes_df = table(
        spark, "churn_outcomes", {"customer_id": "C2"}, {"customer_id": "stranger"}
    )
    assert values(backfill_labels(lake, outcomes_df), "label_change") == ["filled"]
    assert backfill_labels(lake, outcomes_df).count() == 0
    versions = values(lake.gold.log.read(), "batch_id", "batch_version")
    assert versions == [("b1", 0), ("b1", 1), ("b2", 0)]
    assert values(lake.gold.read_version("b1", 0), "churn_label") == [0, None]

    breach_report = monitor_batches(lake, ["b1"], MonitorLimits(feature_shift=0.049))
    with pytest.raises(GateFailed, match="max_feature_mean_shift:tenure"):
        breach_report.raise_for_failures()
    assert values(breach_episodes(lake.monitoring.read()), "still_open") == [True]
    monitor_batches(lake, ["b1"], MonitorLimits(1, 1, 1, 1, 0.05)).raise_for_failures()
    assert lake.monitoring.read().count() == 12
    assert breach_episodes(lake.monitoring.read()).count() == 0

    score_batches(lake, runs, MODEL_NAME, "production")
    assert values(lake.predictions.read(), "gold_version") == [1, 1]


def test_monitoring_reports_batch_rejection_reasons(spark, lake):
    publish_model(lake.registry, "1", make_tenure_model(1.0))
    rows = [
        {"batch_id": "mixed"},
        {"batch_id": "mixed", "customer_id": "C2", "gold_version": 1},
        {"batch_id": "unprofiled", "model_version": "2"},
        {"batch_id": "orphan", "customer_id": "C2"},
        {"batch_id": "one-class"},
    ]
    gold_df = table(
        spark, "gold_features", *[{"batch_id": row["batch_id"]} for row in rows[1:]]
    )
    report = monitor(lake, table(spark, "predictions", *rows), gold_df)
    assert get_statuses(report) == {
        "mixed": "mixed_lineage",
        "unprofiled": "bad_profile",
        "orphan": "no_matches",
        "one-class": "breached",
    }
    assert report["one-class"].reason == "failed f1, roc_auc, average_precision"
    assert report["one-class"].facts["worst_feature"] == "avg_monthly_spend"
    assert values(lake.monitoring.read(), "batch_id") == ["one-class"] * 6


def test_monitoring_scales_to_many_batches(spark, lake):
    def generate_batches(table_name):
        batch_id_expr = (
            "explode(transform(sequence(1, 20000), n -> string(n))) AS batch_id"
        )
        return table(spark, table_name, {}).selectExpr(
            "* EXCEPT (batch_id)", batch_id_expr
        )

    publish_model(lake.registry, "1", make_tenure_model(1.0))
    report = monitor(
        lake, generate_batches("predictions"), generate_batches("gold_features")
    )
    assert (len(report.batch_ids), lake.monitoring.read().count()) == (20_000, 120_000)


def test_invalid_parameters_fail_fast(lake):
    invalid_calls = [
        lambda: Run("b1", "testing"),
        lambda: ReleaseFloors(roc_auc=75),
        lambda: MonitorLimits(feature_shift=-1),
        lambda: score_batches(lake, [Run("b1")], MODEL_NAME, "candidate"),
        lambda: score_batches(lake, [Run("b1")], MODEL_NAME, "staging", threshold=1),
        lambda: score_batches(lake, [Run("b1")], "churn_main", "staging"),
        lambda: type(lake)(lake.spark, "anywhere", "test", lake.contract),
    ]
    for invalid_call in invalid_calls:
        with pytest.raises(ValueError):
            invalid_call()
