"""Table maintenance jobs: label backfills, latest scores and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contract import BATCH_ID_COLUMN, Target
from sluiceway.operators.labels import apply_label_changes, find_label_changes
from sluiceway.operators.picking import prefilter_by_join_key
from sluiceway.runtime import materialize
from sluiceway.sources.batches import (
    BatchTable,
    in_batches,
    batch_sizes,
    repartition_by_batch,
)
from sluiceway.sources.csv_files import csv_table
from sluiceway.sources.keyed import KeyedTable
from sluiceway.sources.lake import Lake


def backfill_labels(
    lake: Lake,
    outcomes: DataFrame,
    estimated_row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Merge late-arriving and corrected outcomes into Gold, and return the labels that changed.

    Changes are detected from keys and labels alone. Only batches with changes are rewritten, each
    as a new version. An outcome without a matching Gold row is never inserted.

    Row counts are used to balance the write; batches in ``estimated_row_counts`` are not recounted.
    """
    gold_df = prefilter_by_join_key(lake.gold.read(), outcomes, BATCH_ID_COLUMN)
    changes_df = materialize(find_label_changes(gold_df, outcomes, lake.contract))
    changed_batch_ids = set(batch_sizes(changes_df))
    stale_df = gold_df.filter(in_batches(changed_batch_ids))
    row_counts = {
        batch_id: count
        for batch_id, count in (estimated_row_counts or {}).items()
        if batch_id in changed_batch_ids
    }
    row_counts |= batch_sizes(
        stale_df.filter(in_batches(changed_batch_ids - row_counts.keys()))
    )
    merged_df = apply_label_changes(stale_df, changes_df, lake.contract.target)
    lake.gold.write(repartition_by_batch(merged_df, row_counts), row_counts)
    return changes_df


def current_risk_table(spark: SparkSession, path: str, target: Target) -> KeyedTable:
    """Return the table of each entity's latest score per environment.

    Upsert prediction batches into it as they arrive.
    """
    schema = f"""environment string, {target.key} string, batch_id string,
        {target.probability} double, {target.decision} int, model_name string,
        model_version string, scored_ts timestamp_ntz"""
    return KeyedTable(
        spark, path, schema, ["environment", target.key], ["scored_ts", BATCH_ID_COLUMN]
    )


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> BatchTable:
    """Export each batch as a directory of CSV files with headers, replacing its previous export."""
    export_table = csv_table(df.sparkSession, path, columns)
    export_table.write(df.select(*columns, BATCH_ID_COLUMN), batch_sizes(df))
    return export_table
