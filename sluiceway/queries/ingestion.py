"""Jobs and reports for landed files, the ingestion ledger and Bronze batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators import ledger
from sluiceway.operators.validation import validate_headers
from sluiceway.plans.ingest import ingest, store_bronze
from sluiceway.plans.upkeep import export_csv
from sluiceway.presets.churn import CHURN
from sluiceway.runtime import collect_per_batch, materialize
from sluiceway.settings import INPUT_ROLES, Run
from sluiceway.sources import csv_files
from sluiceway.sources.batches import WRITE_ID
from sluiceway.sources.lake import Lake
from sluiceway.sources.replay import ReplaySnapshot
from sluiceway.sources.snapshot import Snapshot
from sluiceway.sources.text_files import with_headers

TEXT_COLUMNS = [*CHURN.raw_columns, "agent_note"]


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each pending run's new CSV files and return the Bronze rows with lineage columns.

    A run writes nothing if it has no new files or if their headers are inconsistent.
    """
    replay = ReplaySnapshot(spark, folder)
    landed_df = replay.restore_landing(*INPUT_ROLES)

    def run_job(lake: Lake, runs: list[Run]) -> DataFrame:
        ingest(lake, runs, landed_df)
        return lake.bronze.read().select(
            *CHURN.raw_columns, BATCH_ID_COLUMN, "job_run_id", "source_file"
        )

    return replay.in_each_environment(run_job, *INPUT_ROLES)


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure before the ledger write, retry ingestion, then redeliver the same files.

    Returns each final ledger entry with its Bronze row count. Ingestion must be idempotent:
    no missing files, no duplicate rows, and nothing ingested from the redelivery.
    """
    replay = ReplaySnapshot(spark, folder)
    landed_df = replay.restore_landing(*INPUT_ROLES)
    batch_suffix = f".{uuid.uuid4().hex}"

    def run_job(lake: Lake, runs: list[Run]) -> DataFrame:
        store_bronze(lake, runs, landed_df)
        successful_runs = ingest(lake, runs, landed_df).survivors(runs)
        redelivery_runs = [
            Run(run.batch_id + batch_suffix, run.input_role) for run in successful_runs
        ]
        ingest(
            lake,
            redelivery_runs,
            landed_df.withColumn(
                BATCH_ID_COLUMN, concat(BATCH_ID_COLUMN, lit(batch_suffix))
            ),
        )

        file_keys = [BATCH_ID_COLUMN, "source_file"]
        row_counts_df = (
            lake.bronze.read().groupBy(*file_keys).agg(count("*").alias("bronze_rows"))
        )
        ingested_files_df = (
            replay.headers()
            .select(*ledger.LEDGER_ENTRY_COLUMNS)
            .join(row_counts_df, file_keys)
        )
        ledger_df = lake.ledger.read().select(*ledger.LEDGER_ENTRY_COLUMNS).distinct()
        return ledger_df.join(
            ingested_files_df, ledger.LEDGER_ENTRY_COLUMNS, "left"
        ).fillna({"bronze_rows": 0})

    return replay.in_each_environment(run_job, *INPUT_ROLES)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each landed file using its own header, flagging rows with too many or too few fields."""
    landed_df = ReplaySnapshot(spark, folder).restore_landing(*INPUT_ROLES)
    parsed_df = csv_files.read_files(with_headers(landed_df), TEXT_COLUMNS)
    return parsed_df.select(
        "source_file", *TEXT_COLUMNS, col(csv_files.MALFORMED_COL).alias("ragged")
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each Bronze batch as CSV with a header, then read back and return the exported rows."""
    snapshot = Snapshot(spark, folder)
    bronze_df = snapshot.table("bronze_customers")
    return export_csv(bronze_df, f"{snapshot.scratch}/exports", TEXT_COLUMNS).read()


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each landed file that has data, with its row count and ledger state, as an ingestion dry run."""
    snapshot = Snapshot(spark, folder)
    files_df = snapshot.landed_files().filter("data_rows > 0")
    return ledger.with_ledger_state(files_df, snapshot.table("ingestion_ledger"))


def gate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed file's header, reporting missing required columns and extra columns."""
    header_checks_df = validate_headers(
        Snapshot(spark, folder).headers(), "line_text", CHURN
    )
    return header_checks_df.select(
        "source_file", BATCH_ID_COLUMN, "missing_columns", "extra_columns", "passed"
    )


def batch_overwrite_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write each batch's initial load, overwrite batches with late-arriving files, and list all versions.

    Statistics are computed by reading each version back after all writes have finished.
    """
    snapshot = Snapshot(spark, folder)
    raw_df = snapshot.table("bronze_customers")
    bronze_table = snapshot.lake().bronze
    first_ts = F.min("ingest_ts")
    last_ts = F.max("ingest_ts")
    arrival_aggs = first_ts.alias("ingest_ts"), (last_ts > first_ts).alias("late")
    arrivals_df = materialize(raw_df.groupBy(BATCH_ID_COLUMN).agg(*arrival_aggs))
    is_late_by_batch = dict(
        collect_per_batch(arrivals_df.select(BATCH_ID_COLUMN, "late"))
    )
    bronze_table.write(
        raw_df.join(arrivals_df, [BATCH_ID_COLUMN, "ingest_ts"], "left_semi").select(
            *raw_df.columns
        ),
        is_late_by_batch,
    )
    initial_versions = bronze_table.latest()
    late_batch_ids = [
        batch_id for batch_id, is_late in is_late_by_batch.items() if is_late
    ]
    bronze_table.write(raw_df, late_batch_ids)

    latest_version = F.max("batch_version").over(Window.partitionBy(BATCH_ID_COLUMN))
    return (
        bronze_table.scan(
            initial_versions + bronze_table.latest(late_batch_ids), with_write_id=True
        )
        .groupBy(BATCH_ID_COLUMN, WRITE_ID)
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .join(bronze_table.log.read(), [BATCH_ID_COLUMN, WRITE_ID])
        .withColumn("is_latest", col("batch_version") == latest_version)
        .select(
            BATCH_ID_COLUMN,
            "batch_version",
            "row_count",
            "file_count",
            "last_ingest_ts",
            "is_latest",
        )
    )


def ledger_double_use_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find files ingested by more than one batch, which the ledger should prevent."""
    return ledger.find_multi_batch_files(
        Snapshot(spark, folder).table("ingestion_ledger")
    )


def bronze_ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each Bronze batch's files with the ledger to find files missing from either side."""
    snapshot = Snapshot(spark, folder)
    return ledger.reconcile_bronze_with_ledger(
        snapshot.table("bronze_customers"), snapshot.table("ingestion_ledger")
    )
