"""Profiling and drift reports for stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import drift, profiles
from sluiceway.operators.features import (
    compute_label_rates,
    compute_segment_lift,
    count_training_overlap,
)
from sluiceway.presets.churn import FEATURES, NUMERIC_FEATURES, SEGMENTS, TARGET
from sluiceway.sources.snapshot import Snapshot


def churn_by_tenure_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer count and churn rate per feature batch and tenure bucket."""
    gold_df = Snapshot(spark, folder).table("gold_features")
    rates_df = compute_label_rates(
        gold_df, [BATCH_ID_COLUMN, "tenure_bucket"], TARGET.label
    )
    return rates_df.withColumnsRenamed(
        {"positives": "churners", "label_rate": "churn_rate"}
    )


def segment_churn_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's churn rate and lift over the overall rate, for training and scoring data."""
    gold_df = Snapshot(spark, folder).table("gold_features")
    lift_df = compute_segment_lift(gold_df, ["input_role"], SEGMENTS, TARGET.label)
    return lift_df.withColumnRenamed("label_rate", "churn_rate")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize every row's features to z-scores, using statistics from labelled training rows only."""
    snapshot = Snapshot(spark, folder)
    baseline_df = profiles.profile(snapshot.labelled_training(), FEATURES)
    features_df = snapshot.table("gold_features").select(
        BATCH_ID_COLUMN, TARGET.key, *FEATURES
    )
    return profiles.standardize(features_df, FEATURES, baseline_df)


def train_score_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each scoring batch's overlap with training data, since leakage inflates model metrics."""
    snapshot = Snapshot(spark, folder)
    scoring_df = snapshot.features("scoring")
    training_df = snapshot.features("training")
    overlap_df = count_training_overlap(scoring_df, training_df, TARGET.key, FEATURES)
    return overlap_df.withColumnRenamed("known_keys", "known_customers")


def segment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature drift per scoring batch and tenure bucket, which an overall mean can hide."""
    snapshot = Snapshot(spark, folder)
    scoring_df = snapshot.features("scoring")
    training_df = snapshot.features("training")
    return drift.mean_shift_by_segment(
        scoring_df, training_df, "tenure_bucket", FEATURES
    )


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scoring batch's KS distance from training data, to detect drift beyond the mean."""
    snapshot = Snapshot(spark, folder)
    scoring_df = snapshot.features("scoring")
    training_df = snapshot.features("training")
    return drift.ks_distance(scoring_df, training_df, NUMERIC_FEATURES)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the min, max, and approximate median and tail quantiles of each numeric feature per batch."""
    gold_df = Snapshot(spark, folder).table("gold_features")
    return profiles.compute_feature_quantiles(
        gold_df, NUMERIC_FEATURES, [BATCH_ID_COLUMN]
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weekly and cumulative distinct counts of ingested customers."""
    bronze_df = Snapshot(spark, folder).table("bronze_customers")
    weekly_df = profiles.estimate_weekly_distinct_keys(
        bronze_df, TARGET.key, "ingest_ts"
    )
    return weekly_df.withColumnsRenamed(
        {"keys": "customers", "keys_to_date": "customers_to_date"}
    )
