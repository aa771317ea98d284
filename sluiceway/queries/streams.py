"""Streaming jobs that replay a snapshot in increments and restart after each increment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators.profiles import filter_complete_profiles
from sluiceway.plans.jobs import monitor_late_labels
from sluiceway.plans.monitor import monitor_batches
from sluiceway.presets.churn import CHURN, FEATURES, TARGET, main_model_name
from sluiceway.runtime import create_local_df
from sluiceway.settings import PRODUCTION
from sluiceway.sources.batches import batch_sizes
from sluiceway.sources.lake import Lake
from sluiceway.sources.replay import ReplaySnapshot
from sluiceway.streaming import labels, monitors
from sluiceway.streaming.ingest import StreamingIngest
from sluiceway.streaming.scoring import ScoringDeployment


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files that have the standard header into Bronze, exactly once per file."""
    replay = ReplaySnapshot(spark, folder)
    lake = replay.lake()
    job = StreamingIngest(lake, f"{replay.scratch}/ingest", replay.identify)
    for landing_path in replay.file_arrivals(replay.table("landed_lines")):
        job.catch_up(landing_path)
    job.catch_up(landing_path)
    return lake.bronze.read().select(*CHURN.raw_columns, BATCH_ID_COLUMN, "source_file")


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score streaming feature rows with the production model version pinned at deployment."""
    replay = ReplaySnapshot(spark, folder)
    lake = replay.lake("prod")
    _score_arrivals(replay, lake, replay.table("gold_features"))
    score_cols = [TARGET.probability, TARGET.decision]
    lineage_cols = ["model_version", "model_run_id", "decision_threshold"]
    return lake.predictions.read().select(
        BATCH_ID_COLUMN, TARGET.key, *score_cols, *lineage_cols
    )


def deferred_monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score and monitor incoming rows, then merge late labels and recheck the affected batches.

    Returns one row per batch and check. A batch stays ``waiting`` while any label is missing.
    """
    replay = ReplaySnapshot(spark, folder)
    lake = replay.lake("prod")
    scoring_df = replay.features("scoring")
    schema = """batch_id string, check_no int, status string, scored_rows bigint,
        unlabelled_rows bigint, model_version string, gold_version int, accuracy double, f1 double,
        roc_auc double, average_precision double, prediction_positive_rate double,
        worst_feature string, max_feature_mean_shift double"""
    checks_df = create_local_df(spark, [], schema)
    batches = batch_sizes(scoring_df)
    lake.gold.write(scoring_df, batches)
    if _score_arrivals(replay, lake, scoring_df):
        initial_report = monitor_batches(lake, batches)
        initial_df = initial_report.to_frame(spark, schema, check_no=1)
        late_report = monitor_late_labels(
            lake, replay.table("churn_outcomes"), earlier=initial_report
        )
        checks_df = initial_df.union(late_report.to_frame(spark, schema, check_no=2))
    renames = {
        "prediction_positive_rate": "positive_rate",
        "max_feature_mean_shift": "max_shift",
    }
    return checks_df.replace("unlabelled", "waiting", "status").withColumnsRenamed(
        renames
    )


def stream_gate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a running count of invalid rows per source file to detect bad exports during ingest."""
    replay = ReplaySnapshot(spark, folder)
    raw_df = replay.table("bronze_customers").drop("agent_note")
    for stream in replay.arrivals(raw_df, TARGET.key):
        counts = monitors.count_invalid_rows(stream, CHURN, f"{replay.scratch}/counts")
    return counts.read()


def stream_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure weekly drift of scoring rows against the production model's training profile."""
    replay = ReplaySnapshot(spark, folder)
    features_df = replay.table("gold_features").select(
        "input_role", "ingest_ts", *FEATURES
    )
    for stream in replay.arrivals(features_df, *FEATURES):
        scoring_stream = stream.filter("input_role = 'scoring'")
        means = monitors.track_weekly_means(
            scoring_stream, FEATURES, f"{replay.scratch}/means"
        )
    model_name = main_model_name("prod")
    version = replay.registry.version_named(model_name, PRODUCTION)
    is_prod_model = (col("model_name") == model_name) & (
        col("model_version") == version
    )
    baseline_df = filter_complete_profiles(
        replay.table("training_profiles").filter(is_prod_model), FEATURES
    )
    return monitors.evaluate_weekly_shift(means.read(), baseline_df)


def stream_outcome_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a feed with duplicates and corrections, and return the latest label for each key."""
    replay = ReplaySnapshot(spark, folder)
    for stream in replay.arrivals(replay.table("churn_outcomes"), "outcome_id"):
        label_table = labels.upsert_labels(stream, CHURN, f"{replay.scratch}/labels")
    return label_table.read()


def stream_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each outcome to its score from the preceding 45 days, regardless of arrival order."""
    replay = ReplaySnapshot(spark, folder)
    score_streams = replay.arrivals(replay.table("predictions"), TARGET.key)
    outcome_streams = replay.arrivals(replay.table("churn_outcomes"), "outcome_id")
    for streams in zip(score_streams, outcome_streams):
        matches = labels.join_feedback(*streams, CHURN, f"{replay.scratch}/feedback")
    return matches.read()


def _score_arrivals(replay: ReplaySnapshot, lake: Lake, gold: DataFrame) -> bool:
    """Stream feature rows through the production model. Return False if no such model exists."""
    deployment = ScoringDeployment(lake, f"{replay.scratch}/serving")
    if not deployment.pin(main_model_name("prod"), PRODUCTION):
        return False
    features_df = gold.select(BATCH_ID_COLUMN, TARGET.key, TARGET.label, *FEATURES)
    for stream in replay.arrivals(features_df, TARGET.key):
        deployment.catch_up(stream)
    return True
