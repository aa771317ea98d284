"""Validation jobs and data quality reports for Bronze batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import entities, features, validation
from sluiceway.plans import refine
from sluiceway.presets.churn import CHURN
from sluiceway.presets.orders import ORDERS
from sluiceway.sources.schemas import conform_to_schema
from sluiceway.sources.snapshot import Snapshot

# Features derived from free-text columns, which pass validation even when null.
NULLABLE_FEATURES = ["is_fiber", "is_echeck", "has_tech_support", "is_paperless"]


def silver_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Write batches that pass all quality gates to Silver and return one cleaned row per batch and customer."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    refine.store_silver(lake, snapshot.table("bronze_customers"))
    schema = StructType(list(lake.silver.schema)).add("agent_note", "string")
    passthrough_cols = ["agent_note", "job_run_id", "ingest_ts", "source_file"]
    return conform_to_schema(lake.silver.read(), schema).select(
        BATCH_ID_COLUMN, *CHURN.cleaned_columns, *passthrough_cols
    )


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Silver and Gold tables from the Bronze batches and return the feature rows."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    silver_report = refine.store_silver(lake, snapshot.table("bronze_customers"))
    refine.build_gold(lake, silver_report.succeeded)
    return lake.gold.read()


def stage_counts_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure after Silver, resume from persisted state only, and count rows per layer."""
    snapshot = Snapshot(spark, folder)
    bronze_df = snapshot.table("bronze_customers")
    refine.store_silver(snapshot.lake(), bronze_df)
    reopened_lake = snapshot.lake()
    refine.resume_gold(reopened_lake)
    return refine.count_rows_per_layer(reopened_lake, bronze_df)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route each batch's rows to Silver or quarantine and return each stored row with its destination."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    refine.store_silver_with_quarantine(lake, snapshot.table("bronze_customers"))
    id_cols = [BATCH_ID_COLUMN, CHURN.key, "source_file", "ingest_ts"]
    valid_df = lake.silver.read().select(*id_cols, lit("silver").alias("destination"))
    return valid_df.union(lake.quarantine.read().select(*id_cols, "_fault"))


def gate_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw value that violates a validation rule, with its source file."""
    return validation.find_violations(
        _raw(spark, folder), CHURN, [BATCH_ID_COLUMN, "source_file", CHURN.key]
    )


def gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Bronze batch's validation result, with per-rule violation counts and key conflicts."""
    results_df = entities.verdicts(
        entities.count_rows_per_key(_raw(spark, folder), CHURN), CHURN
    )
    report_df = results_df.drop("sound_keys", "unsound_rows")
    return report_df.withColumnRenamed("conflicting_keys", "conflicting_customers")


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate customers per batch and list the first five with conflicting records."""
    summary_df = entities.duplicate_summary(_raw(spark, folder), CHURN)
    return summary_df.withColumnsRenamed(
        {"keys": "customers", "repeated_keys": "repeated_customers"}
    )


def conflict_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that differ for each customer whose valid duplicate records conflict."""
    return entities.find_conflicting_columns(_raw(spark, folder), CHURN)


def unknown_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find unexpected categorical values, including typos that would silently be encoded as 0."""
    return validation.unknown_values(_raw(spark, folder), CHURN)


def gate_feature_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers whose Gold features would be null, for each batch that passes Silver validation."""
    null_counts_df = features.count_feature_nulls_from_raw(_raw(spark, folder), CHURN)
    null_count_cols = [f"null_{name}" for name in NULLABLE_FEATURES]
    return null_counts_df.select(
        BATCH_ID_COLUMN, "row_count", *null_count_cols, "passed"
    )


def orders_second_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the same operators to the orders contract, returning each order's violated rule or features."""
    preview_df = features.preview_features(
        Snapshot(spark, folder).table("orders"), ORDERS
    )
    return preview_df.drop("o_totalprice")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("bronze_customers")
