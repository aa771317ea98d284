"""Streaming aggregations for data quality and drift metrics.

State is one row per file or per week, regardless of input volume. No watermark is needed, so late
rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.functions.clock import week_start
from sluiceway.operators.drift import with_mean_shift
from sluiceway.operators.profiles import compute_feature_means
from sluiceway.operators.validation import IS_VALID_COL, validate_rows
from sluiceway.settings import MonitorLimits
from sluiceway.sources.keyed import KeyedTable
from sluiceway.streaming.running import for_each_micro_batch


def count_invalid_rows(raw_df: DataFrame, contract: Contract, root: str) -> KeyedTable:
    """Update and return the table of total and invalid row counts per source file."""
    keys = [BATCH_ID_COLUMN, "source_file"]
    counts_df = (
        validate_rows(raw_df, contract)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_if(~col(IS_VALID_COL)).alias("invalid_rows"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )
    return _upsert_totals(counts_df, keys, root)


def track_weekly_means(df: DataFrame, features: Sequence[str], root: str) -> KeyedTable:
    """Update and return the table of feature means per ingestion week."""
    with_week_df = df.withColumn("week_start", week_start("ingest_ts"))
    return _upsert_totals(
        compute_feature_means(with_week_df, features, ["week_start"]),
        ["week_start", "feature"],
        root,
    )


def evaluate_weekly_shift(
    means_df: DataFrame, baseline_df: DataFrame, limits: MonitorLimits = MonitorLimits()
) -> DataFrame:
    """Check the weekly means for drift against one training profile.

    State holds only the means, so a new baseline applies to past weeks without a stream replay.
    """
    passed = (col("mean_shift") <= limits.feature_shift).alias("passed")
    shifts_df = with_mean_shift(means_df.join(baseline_df, "feature"))
    return shifts_df.select(*means_df.columns, "mean_shift", passed)


def _upsert_totals(totals_df: DataFrame, keys: Sequence[str], root: str) -> KeyedTable:
    """Upsert changed totals into a table. Row counts only increase, so replays are idempotent."""
    spark = totals_df.sparkSession
    schema = totals_df.schema.toNullable().toDDL()
    table = KeyedTable(spark, f"{root}/totals", schema, keys, ["row_count"])
    for_each_micro_batch(
        totals_df, lambda df, _: table.merge(df), f"{root}/checkpoint", "update"
    )
    return table
