"""Splitting, profiling and model fitting on the union of all labelled training batches."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import splitting
from sluiceway.operators.boosting import BoostedTrees
from sluiceway.operators.estimators import SparkEstimator
from sluiceway.operators.logistic import LogisticEstimator, compute_odds_ratios
from sluiceway.operators.profiles import profile
from sluiceway.operators.scoring import probability
from sluiceway.plans.register import DEFAULT_CANDIDATES, Learner
from sluiceway.plans.train import score_candidates, train
from sluiceway.presets.churn import FEATURES, TARGET, main_model_name
from sluiceway.runtime import create_local_df
from sluiceway.settings import SEED, Run
from sluiceway.sources.models import load_model, save_model
from sluiceway.sources.snapshot import Snapshot

KEY_COLUMNS = [BATCH_ID_COLUMN, TARGET.key]
POOLED_RUN = Run("pooled-training", "training")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training row to train, validation or test: 60/20/20 within each class."""
    training_df = (
        Snapshot(spark, folder).labelled_training().select(*KEY_COLUMNS, TARGET.label)
    )
    return splitting.stratified_split(training_df, KEY_COLUMNS, TARGET.label)


def training_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Append each feature's training baseline to the profile history and return the new rows."""
    snapshot = Snapshot(spark, folder)
    history = snapshot.registry.profiles
    run_id = uuid.uuid4().hex
    lineage = {
        "model_name": main_model_name("prod"),
        "model_version": "unreleased",
        "model_run_id": run_id,
        "training_batch_id": POOLED_RUN.batch_id,
        "environment": "prod",
    }
    baseline_df = profile(snapshot.labelled_training(), FEATURES)
    history.append(
        baseline_df.withColumns({name: lit(value) for name, value in lineage.items()})
    )
    return (
        history.read()
        .filter(col("model_run_id") == run_id)
        .select(*baseline_df.columns)
    )


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the baseline model, then reload it and score the scoring batches."""
    return _fit_and_score(Snapshot(spark, folder), LogisticEstimator()).drop(
        TARGET.label
    )


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the challenger model, then reload it and score the scoring batches."""
    return _fit_and_score(Snapshot(spark, folder), BoostedTrees())


def logistic_refit_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model per batch and return feature odds ratios to track changes in churn drivers."""
    gold_df = Snapshot(spark, folder).table("gold_features")
    return compute_odds_ratios(gold_df, FEATURES, TARGET.label, [BATCH_ID_COLUMN])


def train_and_register(spark: SparkSession, folder: str) -> DataFrame:
    """Train both candidates, register the best and return its metrics (empty if untrainable)."""
    snapshot = Snapshot(spark, folder)
    inputs = {POOLED_RUN: snapshot.labelled_training()}
    report = train(snapshot.lake("prod"), inputs, KEY_COLUMNS, main_model_name("prod"))
    schema = """model_version string, train_rows bigint, validation_rows bigint, test_rows bigint,
        validation_roc_auc_1 double, validation_roc_auc_2 double, winner_no int,
        test_roc_auc double, test_average_precision double, test_f1 double,
        champion_roc_auc double, gate_passed boolean"""
    renames = {
        "validation_roc_auc_1": "logistic_validation_auc",
        "validation_roc_auc_2": "boosted_validation_auc",
    }
    registered_df = report.to_frame(spark, schema).filter("model_version IS NOT NULL")
    return registered_df.withColumnsRenamed(renames)


def train_named_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default candidates plus a random forest, then reload each and score the splits.

    Returns one row per training row and candidate, or no rows if the data is untrainable. Only
    the selected model has test scores.
    """
    snapshot = Snapshot(spark, folder)
    model_name = main_model_name("prod")
    training_df = snapshot.labelled_training()
    forest = RandomForestClassifier(numTrees=100, maxDepth=5, seed=SEED)
    candidates = [*DEFAULT_CANDIDATES, SparkEstimator(forest, "random_forest")]
    report = train(
        snapshot.lake("prod"),
        {POOLED_RUN: training_df},
        KEY_COLUMNS,
        model_name,
        candidates=candidates,
    )
    schema = """batch_id string, customer_id string, candidate_no int, candidate_name string,
        split_name string, churn_label int, churn_probability double, validation_roc_auc double,
        is_winner boolean"""
    empty_df = create_local_df(spark, [], schema)
    metrics = report[POOLED_RUN.batch_id].facts
    if not metrics:
        return empty_df
    models = snapshot.registry.load_candidates(model_name, POOLED_RUN.batch_id)
    split_df = splitting.stratified_split(training_df, KEY_COLUMNS, TARGET.label)
    validation_aucs = lit(
        [metrics[f"validation_roc_auc_{i + 1}"] for i in range(len(models))]
    )
    scores_df = score_candidates(split_df, models, metrics["winner_no"], TARGET)
    candidate_auc = element_at(validation_aucs, col("candidate_no"))
    return scores_df.withColumn("validation_roc_auc", candidate_auc).select(
        *empty_df.columns
    )


def _fit_and_score(snapshot: Snapshot, estimator: Learner) -> DataFrame:
    scoring_df = snapshot.features("scoring")
    model = estimator.fit(snapshot.labelled_training(), FEATURES, TARGET.label)
    if model is None:
        scoring_df = scoring_df.limit(0)
        score = lit(None).cast("double")
    else:
        path = f"{snapshot.scratch}/model"
        save_model(snapshot.spark, model, path)
        score = probability(load_model(snapshot.spark, path))
    return scoring_df.select(
        *KEY_COLUMNS, TARGET.label, score.alias(TARGET.probability)
    )
