"""Detect new files using the ingestion ledger, and audit the ledger for consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN

# A file is identified by its path, modification time and size. Changing any makes it a different file.
FILE_IDENTITY_COLUMNS = ["source_file", "source_modified_ts", "source_size"]
# Each environment may use a file once for training and once for scoring.
SCOPE_COLUMNS = ["environment", "input_role"]
LEDGER_ENTRY_COLUMNS = [*FILE_IDENTITY_COLUMNS, *SCOPE_COLUMNS, BATCH_ID_COLUMN]


def filter_unconsumed_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the files not consumed by any *other* batch in their scope, so a retry keeps its own files."""
    return (
        _with_file_usage(files_df, ledger_df)
        .filter("_use IS DISTINCT FROM 'seen'")
        .select(*files_df.columns)
    )


def assign_files_to_first_batch(files_df: DataFrame) -> DataFrame:
    """Assign a file listed under several batches in one scope to the batch with the lowest ID."""
    min_batch_id = F.min(BATCH_ID_COLUMN).over(
        Window.partitionBy(*SCOPE_COLUMNS, *FILE_IDENTITY_COLUMNS)
    )
    return (
        files_df.withColumn("_first", min_batch_id)
        .filter(col("_first") == col(BATCH_ID_COLUMN))
        .drop("_first")
    )


def filter_unlogged_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the files not yet recorded in the ledger under their own batch."""
    return files_df.join(
        ledger_df.select(*LEDGER_ENTRY_COLUMNS).distinct(),
        LEDGER_ENTRY_COLUMNS,
        "left_anti",
    )


def with_ledger_state(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add ``ledger_state``: ``seen`` (by another batch), ``retry`` (same batch), ``replaced`` or ``new``."""
    path_keys = [*SCOPE_COLUMNS, "source_file"]
    logged_paths_df = (
        ledger_df.select(*path_keys).distinct().withColumn("_changed", lit("replaced"))
    )
    ledger_state = coalesce("_use", "_changed", lit("new")).alias("ledger_state")
    return (
        _with_file_usage(files_df, ledger_df)
        .join(logged_paths_df, path_keys, "left")
        .select(*files_df.columns, ledger_state)
    )


def find_multi_batch_files(ledger_df: DataFrame) -> DataFrame:
    """Return the files consumed by more than one batch in the same scope."""
    return (
        ledger_df.groupBy(*SCOPE_COLUMNS, *FILE_IDENTITY_COLUMNS)
        .agg(
            count_distinct(BATCH_ID_COLUMN).alias("batch_count"),
            count("*").alias("ledger_rows"),
            F.min(struct("ingested_ts", BATCH_ID_COLUMN))[BATCH_ID_COLUMN].alias(
                "first_batch_id"
            ),
            F.max("ingested_ts").alias("last_ingested_ts"),
        )
        .filter("batch_count > 1")
    )


def reconcile_bronze_with_ledger(
    bronze_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Report whether each file of a Bronze batch is present in both Bronze and the ledger."""
    join_keys = [BATCH_ID_COLUMN, "source_file"]
    bronze_counts_df = bronze_df.groupBy(*join_keys).agg(
        count("*").alias("bronze_rows")
    )
    ledger_counts_df = ledger_df.groupBy(*join_keys).agg(
        count("*").alias("ledger_rows")
    )
    ledger_counts_df = ledger_counts_df.join(
        bronze_df.select(BATCH_ID_COLUMN).distinct(), BATCH_ID_COLUMN, "left_semi"
    )
    file_state = (
        when(isnull("ledger_rows"), "not_logged")
        .when(isnull("bronze_rows"), "not_stored")
        .otherwise("ok")
    )
    return (
        bronze_counts_df.join(ledger_counts_df, join_keys, "full")
        .withColumn("file_state", file_state)
        .fillna(0)
    )


def _with_file_usage(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add ``_use``: ``retry`` if only its own batch logged the file, ``seen`` if another did."""
    batch_range_df = ledger_df.groupBy(*SCOPE_COLUMNS, *FILE_IDENTITY_COLUMNS).agg(
        F.min(BATCH_ID_COLUMN).alias("_lowest"),
        F.max(BATCH_ID_COLUMN).alias("_highest"),
    )
    is_retry = (col("_lowest") == col(BATCH_ID_COLUMN)) & (
        col("_highest") == col(BATCH_ID_COLUMN)
    )
    usage = when(is_retry, "retry").when(~is_retry, "seen")
    return files_df.join(
        batch_range_df, [*SCOPE_COLUMNS, *FILE_IDENTITY_COLUMNS], "left"
    ).withColumn("_use", usage)
