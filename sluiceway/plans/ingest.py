"""Bronze ingestion: write files not yet in the ledger as one raw batch per run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from sluiceway.contract import BATCH_ID_COLUMN, LINEAGE_COLUMNS
from sluiceway.functions.clock import utc_now_literal
from sluiceway.operators.ledger import (
    LEDGER_ENTRY_COLUMNS,
    FILE_IDENTITY_COLUMNS,
    assign_files_to_first_batch,
    filter_unlogged_files,
    filter_unconsumed_files,
)
from sluiceway.plans.report import RunReport
from sluiceway.runtime import collect_per_batch, create_local_df, union_by_name
from sluiceway.settings import Run
from sluiceway.sources import csv_files
from sluiceway.sources.batches import in_batches, batch_sizes
from sluiceway.sources.lake import Lake
from sluiceway.sources.text_files import LOCATION_COL, with_headers


def landed_files(spark: SparkSession, patterns: Mapping[str, str]) -> DataFrame:
    """List the input files matching each batch id's path or glob pattern."""
    return union_by_name(
        csv_files.list_files(spark, pattern).withColumn(BATCH_ID_COLUMN, lit(batch_id))
        for batch_id, pattern in patterns.items()
    )


def ingest(
    lake: Lake,
    runs: Sequence[Run],
    landed_df: DataFrame,
    renames: Mapping[str, str] | None = None,
) -> RunReport:
    """Write each run's new files as a Bronze batch, then record them in the ledger as consumed.

    If the job fails between the two steps, rerun the same batch id to overwrite the batch and
    complete the ledger. ``renames`` maps header names to the contract's column names.
    """
    report, ingested_files_df = store_bronze(lake, runs, landed_df, renames)
    if report.succeeded:
        log_consumed_files(lake, ingested_files_df)
    return report


def store_bronze(
    lake: Lake,
    runs: Sequence[Run],
    landed_df: DataFrame,
    renames: Mapping[str, str] | None = None,
) -> tuple[RunReport, DataFrame]:
    """Write new files to Bronze and return the report and the ingested files.

    This is the first step of :func:`ingest`. The file listing is filtered against the ledger, so
    consumed files are never opened and new files are read in full only once. A run is rejected if
    it has no new file with data, or if its new files have different headers. Files listed for
    several runs are never assigned to a rejected run.
    """
    new_files_df = with_headers(
        filter_unconsumed_files(
            _get_candidate_files(lake, runs, landed_df), lake.ledger.read()
        )
    )
    headers_df = new_files_df.groupBy(BATCH_ID_COLUMN).agg(
        F.min("header"), F.max("header")
    )
    raw_columns = lake.contract.raw_columns
    report, columns_by_batch = RunReport(), {}
    for batch_id, min_header, max_header in collect_per_batch(headers_df):
        if min_header == max_header:
            columns_by_batch[batch_id] = {
                *csv_files.resolve_column_names(min_header, raw_columns, renames),
                *LINEAGE_COLUMNS,
            }
        else:
            report.reject(
                batch_id,
                "header_mismatch",
                f"{min_header!r} differs from {max_header!r}",
            )

    assigned_files_df = assign_files_to_first_batch(
        new_files_df.filter(in_batches(columns_by_batch))
    )
    if file_counts := batch_sizes(
        assigned_files_df.select(BATCH_ID_COLUMN, "source_file").distinct()
    ):
        raw_df = csv_files.read_files(
            assigned_files_df,
            raw_columns,
            [BATCH_ID_COLUMN, "job_run_id", "source_file"],
            renames,
        )
        bronze_df = raw_df.drop(csv_files.MALFORMED_COL).withColumn(
            "ingest_ts", utc_now_literal()
        )
        lake.bronze.write(bronze_df, file_counts, columns_by_batch)
        for batch_id, row_count in batch_sizes(lake.bronze.read(file_counts)).items():
            report.succeed(
                batch_id,
                "ingested",
                bronze_rows=row_count,
                new_files=file_counts[batch_id],
            )
    report.reject_missing(
        (run.batch_id for run in runs), "no_new_files", "no unseen file has data"
    )
    return report, assigned_files_df


def log_consumed_files(lake: Lake, files_df: DataFrame) -> None:
    """Append files to the ledger (the second step of :func:`ingest`). Retries are idempotent."""
    entries_df = files_df.select(*LEDGER_ENTRY_COLUMNS, "job_run_id").distinct()
    lake.ledger.append(filter_unlogged_files(entries_df, lake.ledger.read()))


def _get_candidate_files(
    lake: Lake, runs: Sequence[Run], landed_df: DataFrame
) -> DataFrame:
    """Join the files listed for ``runs`` to each run's environment, input role and job run id."""
    if len({run.batch_id for run in runs}) < len(runs):
        raise ValueError("Each run needs a batch id of its own")
    records = [asdict(run) | {"environment": lake.environment} for run in runs]
    schema = csv_files.build_string_schema(
        [BATCH_ID_COLUMN, "input_role", "job_run_id", "environment"]
    )
    runs_df = broadcast(create_local_df(lake.spark, records, schema))
    return landed_df.select(BATCH_ID_COLUMN, *FILE_IDENTITY_COLUMNS, LOCATION_COL).join(
        runs_df, BATCH_ID_COLUMN
    )
