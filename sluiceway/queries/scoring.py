"""Batch scoring jobs and queries over stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import decisions
from sluiceway.operators.profiles import MODEL_VERSION_KEYS
from sluiceway.operators.scoring import backtest, predict, recalibrate
from sluiceway.plans import refine
from sluiceway.plans.score import score, score_batches
from sluiceway.plans.upkeep import current_risk_table
from sluiceway.presets.churn import FEATURES, TARGET, main_model_name
from sluiceway.runtime import create_local_df
from sluiceway.settings import PRODUCTION, STAGING, Run
from sluiceway.sources.replay import split_into_micro_batches
from sluiceway.sources.snapshot import Snapshot

KEY_COLUMNS = [BATCH_ID_COLUMN, TARGET.key]
# Lower than the default decision threshold so that a campaign reaches more customers.
CAMPAIGN_THRESHOLD = 0.35


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the production model on the scoring batches and return the stored predictions."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("prod")
    score(lake, snapshot.features("scoring"), main_model_name("prod"), PRODUCTION)
    return lake.predictions.read().drop("scored_ts")


def score_unlabelled_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Process and score Bronze batches on arrival, allowing missing labels, and return the predictions."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("prod")
    report = refine.store_silver(
        lake, snapshot.table("bronze_customers"), allow_unlabelled=True
    )
    report += refine.build_gold(lake, report.succeeded)
    score_batches(
        lake,
        [Run(batch_id) for batch_id in report.succeeded],
        main_model_name("prod"),
        PRODUCTION,
    )
    score_cols = [TARGET.probability, TARGET.decision, TARGET.label, "model_version"]
    return lake.predictions.read().select(*KEY_COLUMNS, *score_cols)


def score_staging_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the churn probability of every Gold row using the dev environment's staging model."""
    snapshot = Snapshot(spark, folder)
    version = snapshot.registry.resolve(main_model_name("dev"), STAGING, FEATURES)
    if version is None:
        base_schema = "batch_id string, customer_id string, model_version string"
        return create_local_df(spark, [], f"{base_schema}, churn_probability double")
    scored_df = predict(snapshot.table("gold_features"), version, TARGET)
    return scored_df.select(*KEY_COLUMNS, "model_version", TARGET.probability)


def champion_challenger_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the production and staging models on historical labelled batches before promotion."""
    snapshot = Snapshot(spark, folder)
    versions = {
        alias: snapshot.registry.resolve(main_model_name("prod"), alias, FEATURES)
        for alias in (PRODUCTION, STAGING)
    }
    if None in versions.values():
        schema = """batch_id string, row_count bigint, changed_decisions bigint,
            production_roc_auc double, staging_roc_auc double, production_f1 double,
            staging_f1 double"""
        return create_local_df(spark, [], schema)
    models = {alias: version.model for alias, version in versions.items()}
    return backtest(snapshot.features("scoring"), models, TARGET)


def top_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 customers with the highest churn probability in each scored batch."""
    top_risk_df = decisions.top_risk(_read_predictions(spark, folder), TARGET)
    score_cols = [TARGET.probability, TARGET.decision, "model_version"]
    return top_risk_df.select(BATCH_ID_COLUMN, "risk_rank", TARGET.key, *score_cols)


def rethreshold_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the campaign threshold to stored predictions without rescoring."""
    rethresholded_df = decisions.apply_new_threshold(
        _read_predictions(spark, folder), TARGET, CAMPAIGN_THRESHOLD
    )
    decision_cols = [TARGET.decision, "previous_prediction", "decision_threshold"]
    return rethresholded_df.select(
        *KEY_COLUMNS, TARGET.probability, *decision_cols, "model_version"
    )


def risk_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose predicted class has changed since they were last scored."""
    flipped_df = decisions.find_flipped_predictions(
        _read_predictions(spark, folder), TARGET
    )
    comparison_cols = ["previous_batch_id", "previous_probability", "model_changed"]
    return flipped_df.select(
        *KEY_COLUMNS,
        "environment",
        TARGET.decision,
        TARGET.probability,
        *comparison_cols,
    )


def current_risk_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert predictions, one micro-batch at a time, into a table of each customer's latest score."""
    snapshot = Snapshot(spark, folder)
    table = current_risk_table(spark, f"{snapshot.scratch}/current_risk", TARGET)
    for micro_batch_df in split_into_micro_batches(
        snapshot.table("predictions"), BATCH_ID_COLUMN
    ):
        table.merge(micro_batch_df)
    return table.read()


def recalibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate stored probabilities using the observed labels for each model version."""
    calibrated_df = recalibrate(
        _read_predictions(spark, folder), MODEL_VERSION_KEYS, TARGET
    )
    return calibrated_df.select(
        *KEY_COLUMNS, TARGET.probability, "calibrated_probability"
    )


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("predictions")
