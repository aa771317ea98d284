"""End-to-end tests of the data generator and the jobs, run via the CLI and on snapshots."""

from __future__ import annotations

import json

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from sluiceway import (
    CHURN,
    Lake,
    MonitorLimits,
    ReleaseFloors,
    Run,
    featured,
    validated,
)
from sluiceway.cli import main
from sluiceway.operators.audits import reproduce_scores
from sluiceway.operators.estimators import SparkEstimator
from sluiceway.operators.features import compute_label_rates
from sluiceway.operators.logistic import LogisticEstimator
from sluiceway.plans.ingest import landed_files
from sluiceway.plans.jobs import retrain, score_and_monitor
from sluiceway.plans.score import score
from sluiceway.plans.train import train
from sluiceway.presets.orders import ORDERS
from sluiceway.queries import lifecycle, training
from sluiceway.queries.statements import build_statement
from sluiceway.sources.csv_files import write_csv
from sluiceway.sources.snapshot import Snapshot
from tests.builders import (
    CSV_HEADER,
    MODEL_NAME,
    make_csv_line,
    publish_model,
    table,
    make_tenure_model,
    values,
    write_file,
)
from tests.comparing import run_statement
from tests.exact import curve_areas
from tests.subscribers import generate_batch, build_raw_batch


def test_generator_is_deterministic_and_injects_dirty_data(spark):
    batch = generate_batch(spark, 500).toPandas()
    assert (len(batch), batch.customer_id.nunique()) == (505, 500)
    assert ((batch.total_charges == " ") == (batch.tenure == "0")).all()
    assert (batch.total_charges == " ").any() and batch.contract.str.isupper().any()
    assert 0.1 < (batch.churn == "Yes").mean() < 0.6
    regenerated = build_raw_batch(spark.range(0, 500, 1, 3)).collect()
    assert sorted(regenerated) == sorted(batch.itertuples(index=False))
    for num_customers, shift in ((99, 0), (100, 1.1)):
        with pytest.raises(ValueError):
            generate_batch(spark, num_customers, shift=shift)


def test_generated_batch_has_expected_churn_by_tenure(spark):
    gold_df = featured(validated(generate_batch(spark, 1500), CHURN), CHURN)
    rates_df = compute_label_rates(gold_df, ["tenure_bucket"], "churn_label")
    assert values(rates_df, "tenure_bucket", "positives", "row_count") == [
        ("0-6m", 76, 135),
        ("25-48m", 147, 499),
        ("49m+", 97, 509),
        ("7-24m", 164, 357),
    ]


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, checks its exit code and parses its JSON output."""

    def run_command(command, exit_code=0):
        assert main(command.split()) == exit_code
        return json.loads(capsys.readouterr().out or "{}")

    return run_command


def test_cli_runs_batch_and_streaming_stages(spark, lake, tmp_path, run):
    prod_args = f"--root {tmp_path}/lake --environment prod"
    batch_args = f"{prod_args} --batch-id b1"
    publish_model(lake.registry, "7", make_tenure_model(1.0))
    write_file(tmp_path / "inbox/b1/a.csv", CSV_HEADER, make_csv_line("C1", churn=""))
    table(spark, "churn_outcomes", {}).write.parquet(f"{tmp_path}/outcomes")

    assert (
        run(f"ingest {batch_args} --role scoring --input {tmp_path}/inbox")[
            "bronze_rows"
        ]
        == 1
    )
    assert run(f"silver {batch_args}", exit_code=1)["status"] == "silver_rejected"
    assert run(f"silver {batch_args} --allow-unlabelled")["silver_rows"] == 1
    assert run(f"gold {batch_args}")["gold_rows"] == 1
    assert run(f"train {batch_args}", exit_code=1)["status"] == "untrainable"
    assert run(f"score {batch_args} --threshold 0.9")["model_version"] == "7"
    assert (
        run(f"backfill {prod_args} --outcomes {tmp_path}/outcomes")["label_change"]
        == "filled"
    )
    assert run(f"monitor {batch_args}", exit_code=1)["accuracy"] == 1.0

    run(
        f"query gate_labels_present --snapshot {tmp_path}/lake/prod --output {tmp_path}/report"
    )
    assert values(spark.read.parquet(f"{tmp_path}/report"), "batch_id", "ready") == [
        ("b1", True)
    ]

    write_file(tmp_path / "watched/b2/a.csv", CSV_HEADER, make_csv_line("C2"))
    run(f"stream-ingest {prod_args} --watch {tmp_path}/watched --state {tmp_path}/raw")
    assert run(f"silver {prod_args} --batch-id b2")["silver_rows"] == 1
    run(f"gold {prod_args} --batch-id b2")
    lake.gold.read(["b2"]).write.parquet(f"{tmp_path}/requests")
    score_cmd = f"stream-score {prod_args} --watch {tmp_path}/requests --state {tmp_path}/serving"
    run(f"{score_cmd} --version 8", exit_code=1)
    run(f"{score_cmd} --version 7")
    assert values(lake.predictions.read(["b2"]), "model_version") == ["7"]


def test_retrain_promote_score_and_monitor_end_to_end(spark, tmp_path, run):
    write_csv(generate_batch(spark, 10_000), f"{tmp_path}/training")
    write_csv(generate_batch(spark, 2500, seed=43, shift=0.5), f"{tmp_path}/scoring")
    prod_args = f"--root {tmp_path}/lake --environment prod"

    trained = run(f"retrain {prod_args} --input {tmp_path}/training")
    sizes = [
        trained[f"{name}_rows"]
        for name in ("bronze", "gold", "train", "validation", "test")
    ]
    customers_df = (
        generate_batch(spark, 10_000).select("customer_id", "churn").distinct()
    )
    class_counts = values(customers_df.groupBy("churn").count(), "count")
    n_test_per_class = [(n + 2) // 5 for n in class_counts]
    n_val = sum((n - t + 2) // 4 for n, t in zip(class_counts, n_test_per_class))
    assert sizes == [
        10_100,
        10_000,
        10_000 - n_val - sum(n_test_per_class),
        n_val,
        sum(n_test_per_class),
    ]
    assert trained["test_roc_auc"] == pytest.approx(0.79, abs=0.03)

    score_cmd = f"score-and-monitor {prod_args} --input {tmp_path}/scoring"
    run(f"promote {prod_args} --approved-by sam --confirm yes", exit_code=1)
    assert (
        run(f"promote {prod_args} --approved-by sam --confirm PROMOTE")[
            "promoted_version"
        ]
        == "1"
    )
    scored = run(f"{score_cmd} --batch-id monday")
    assert (scored["status"], scored["scored_rows"]) == ("passed", 2500)
    assert scored["model_version"] == "1"
    assert (
        run(f"{score_cmd} --batch-id tuesday", exit_code=1)["status"] == "no_new_files"
    )

    registry = Lake(spark, f"{tmp_path}/lake", "prod", CHURN).registry
    assert (
        values(registry.profiles.read(), "training_rows")
        == [trained["train_rows"]] * 11
    )
    run_log_df = registry.run_log.read().where("entry_name IN ('test_f1', 'features')")
    assert values(run_log_df, "candidate_no") == [trained["winner_no"]] * 2


def test_jobs_support_another_data_contract(spark, small_snapshot, tmp_path):
    orders_df = Snapshot(spark, small_snapshot).table("orders")
    write_csv(orders_df, f"{tmp_path}/orders")
    landed = landed_files(spark, dict.fromkeys(["fit", "use"], f"{tmp_path}/orders"))
    lake = Lake(spark, f"{tmp_path}/lake", "dev", ORDERS)
    model_name = "lake.dev.orders"

    zero_thresholds = ReleaseFloors(roc_auc=0, average_precision=0, f1=0)
    retrain(
        lake,
        [Run("fit", "training")],
        landed,
        model_name,
        zero_thresholds,
        [LogisticEstimator()],
    )
    report = score_and_monitor(
        lake, [Run("use")], landed, model_name, limits=MonitorLimits(0, 0, 0, 0)
    )
    assert (report["use"].status, report["use"].facts["scored_rows"]) == (
        "passed",
        orders_df.count(),
    )
    assert lake.predictions.read().columns[:2] == [
        "o_orderkey",
        "fulfilled_probability",
    ]


def test_untrainable_runs_do_not_block_others_from_registering_in_order(spark, lake):
    def make_batch(churners, charge=1.0):
        rows = [
            {
                "customer_id": f"C{n}",
                "churn_label": int(n < churners),
                "total_charges": n * charge,
            }
            for n in range(20)
        ]
        return table(spark, "gold_features", *rows)

    batches = {
        "d": make_batch(10),
        "c": make_batch(8),
        "b": make_batch(2),
        "a": make_batch(10, charge=1e300),
    }
    inputs = {Run(batch_id, "training"): df for batch_id, df in batches.items()}
    report = train(
        lake, inputs, ["customer_id"], MODEL_NAME, candidates=[LogisticEstimator()]
    )
    assert [
        (outcome.status, outcome.facts.get("model_version")) for outcome in report
    ] == [
        ("untrainable", None),
        ("untrainable", None),
        ("registered", "1"),
        ("registered", "2"),
    ]
    assert lake.registry.versions.read().count() == 2


def test_custom_classifier_supports_selection_scoring_and_audit(spark, lake):
    rows = [
        {"customer_id": f"C{n}", "tenure": n % 3, "churn_label": n % 3 % 2}
        for n in range(90)
    ]
    gold_df = table(spark, "gold_features", *rows)
    candidates = [LogisticEstimator()]
    candidates.append(SparkEstimator(DecisionTreeClassifier(), "one_tree"))
    inputs = {Run("b1", "training"): gold_df}
    report = train(lake, inputs, ["customer_id"], MODEL_NAME, candidates=candidates)
    assert report["b1"].facts["winner_no"] == 2
    assert list(lake.registry.load_candidates(MODEL_NAME, "b1")) == [
        "logreg_baseline",
        "one_tree",
    ]
    run_log_df = lake.registry.run_log.read().where("entry_name = 'candidate_name'")
    assert values(run_log_df, "candidate_no", "text_value") == [
        (1, "logreg_baseline"),
        (2, "one_tree"),
    ]

    score(lake, gold_df, MODEL_NAME, "staging").raise_for_failures()
    predictions_df = lake.predictions.read()
    assert predictions_df.where("churn_probability = churn_label").count() == 90
    audit_df = reproduce_scores(
        predictions_df, gold_df, lake.registry.load_used(predictions_df, []), CHURN
    )
    assert values(audit_df, "finding", "row_count") == [("reproduced", 90)]


def test_reloaded_candidates_reproduce_model_selection_scores(spark, medium_snapshot):
    result = training.train_named_candidates(spark, medium_snapshot).toPandas()
    unscored_mask = ~result.is_winner & (result.split_name == "test")
    assert (result.churn_probability.isna() == unscored_mask).all()
    assert (
        result.is_winner
        == (result.validation_roc_auc == result.validation_roc_auc.max())
    ).all()
    candidates = result[result.split_name == "validation"].groupby("candidate_name")
    assert set(candidates.groups) == {
        "logreg_baseline",
        "gradient_boosting",
        "random_forest",
    }
    for _, group in candidates:
        expected_auc = curve_areas(group.churn_probability, group.churn_label)[0]
        assert (
            group.validation_roc_auc.unique() == pytest.approx([expected_auc])
            and expected_auc > 0.72
        )


def assert_gates_match_metrics(run):
    threshold_checks = [
        run.test_roc_auc >= max(0.75, (run.champion_roc_auc or 0) - 0.01),
        run.test_average_precision >= 0.55,
        run.test_f1 >= 0.55,
    ]
    assert run.gate_passed == all(threshold_checks)
    assert run.test_roc_auc > 0.7


def test_pooled_training_selects_best_candidate(spark, medium_snapshot):
    [run] = training.train_and_register(spark, medium_snapshot).collect()
    split_counts_df = (
        training.stratified_split(spark, medium_snapshot).groupBy("split_name").count()
    )
    assert all(
        run[f"{name}_rows"] == count for name, count in split_counts_df.collect()
    )
    assert run.winner_no == (
        1 if run.logistic_validation_auc >= run.boosted_validation_auc else 2
    )
    assert_gates_match_metrics(run)


def test_retrain_row_counts_reconcile(spark, medium_snapshot):
    runs = lifecycle.retrain_job(spark, medium_snapshot).collect()
    ingested = run_statement(
        build_statement("bronze_ingest"), medium_snapshot
    ).to_pandas()
    assert {run.status for run in runs} >= {"registered", "no_new_files"}
    for run in runs:
        batch_rows = ingested[ingested.batch_id == run.batch_id]
        assert run.bronze_rows == (len(batch_rows) or None)
        if run.status == "registered":
            assert run.gold_rows == batch_rows.customer_id.nunique()
            assert run.gold_rows == run.train_rows + run.validation_rows + run.test_rows
            assert_gates_match_metrics(run)
        else:
            assert run.model_version is None and run.train_rows is None


def test_release_lifecycle_scores_with_newly_trained_version(spark, medium_snapshot):
    steps_df = lifecycle.release_lifecycle(spark, medium_snapshot).where(
        "environment = 'prod'"
    )
    versioned_df = steps_df.dropna(subset=["model_version"])
    assert set(values(versioned_df, "step")) == {"retrain", "promote", "score"}
    assert len(set(values(versioned_df, "model_version"))) == 1
    assert set(values(versioned_df.where("step = 'score'"), "status")) == {
        "passed",
        "breached",
    }


def test_release_lifecycle_keeps_production_version_after_failed_gate(
    spark, small_snapshot
):
    steps_df = lifecycle.release_lifecycle(spark, small_snapshot).where(
        "environment = 'prod'"
    )
    assert values(steps_df.where("status = 'registered'"), "gate_passed") == [False]
    assert values(steps_df.where("step = 'promote'"), "status") == ["refused"]
    prod_version = Snapshot(spark, small_snapshot).registry.version_named(
        MODEL_NAME, "production"
    )
    assert set(values(steps_df.where("step = 'score'"), "model_version")) - {None} == {
        prod_version
    }
