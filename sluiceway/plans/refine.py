"""Silver and Gold: validate raw batches, then derive their features."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, isnull, lit, when

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.errors import DataRejected
from sluiceway.operators import entities
from sluiceway.operators.features import derive_features, count_feature_nulls
from sluiceway.operators.validation import find_missing_columns
from sluiceway.plans.report import RunReport
from sluiceway.runtime import collect_per_batch
from sluiceway.settings import check_batch_id
from sluiceway.sources.batches import (
    in_batches,
    repartition_by_batch,
    get_stored_columns,
)
from sluiceway.sources.lake import Lake

SILVER_REJECTED = "silver_rejected"
GOLD_REJECTED = "gold_rejected"
EMPTY_BATCH_MESSAGE = "the batch has no rows"


def build_silver(
    lake: Lake, batch_ids: Iterable[str], allow_unlabelled: bool = False
) -> RunReport:
    """Check stored Bronze batches for missing columns, then run :func:`store_silver` on the rest."""
    batch_ids = [check_batch_id(batch_id) for batch_id in batch_ids]
    report = RunReport()
    writes = lake.bronze.latest(batch_ids)
    columns_by_batch = {}
    for write in writes:
        stored_columns = get_stored_columns(write)
        columns_by_batch.setdefault(
            write.batch_id, {lake.contract.target.label}
        ).update(stored_columns)
        if missing_columns := find_missing_columns(stored_columns, lake.contract):
            report.reject(
                write.batch_id,
                SILVER_REJECTED,
                f"missing columns: {', '.join(missing_columns)}",
            )
    rejected_batch_ids = set(report.batch_ids)
    if valid_writes := [
        write for write in writes if write.batch_id not in rejected_batch_ids
    ]:
        report += store_silver(
            lake, lake.bronze.scan(valid_writes), allow_unlabelled, columns_by_batch
        )
    report.reject_missing(batch_ids, SILVER_REJECTED, EMPTY_BATCH_MESSAGE)
    return report


def store_silver(
    lake: Lake,
    bronze_df: DataFrame,
    allow_unlabelled: bool = False,
    columns_by_batch: Mapping[str, Collection[str]] | None = None,
) -> RunReport:
    """Clean, validate and deduplicate each batch of ``bronze_df``, and write those that pass.

    One invalid row or one conflicting key rejects the whole batch. A null label is invalid unless
    ``allow_unlabelled`` is set. Validation needs only the contract's columns; a rejected batch is
    not read again.
    """
    contract = (
        lake.contract.with_optional_label() if allow_unlabelled else lake.contract
    )
    report = RunReport()
    accepted_counts = {}
    key_counts_df = entities.materialize_key_counts(bronze_df, contract)
    for batch_id, row_count, error_message in _evaluate_batch_gates(
        key_counts_df, contract
    ):
        if error_message:
            report.reject(batch_id, SILVER_REJECTED, error_message)
        else:
            accepted_counts[batch_id] = row_count
            report.succeed(batch_id, "validated", silver_rows=row_count)
    silver_df = entities.deduplicate_valid_rows(
        bronze_df.filter(in_batches(accepted_counts)), key_counts_df, contract
    )
    lake.silver.write(
        repartition_by_batch(silver_df, accepted_counts),
        accepted_counts,
        columns_by_batch,
    )
    return report


def store_silver_with_quarantine(lake: Lake, bronze_df: DataFrame) -> RunReport:
    """Write each batch's valid entities to Silver and quarantine the other rows in raw form."""
    contract, report = lake.contract, RunReport()
    key_counts_df = entities.materialize_key_counts(bronze_df, contract)
    summaries = collect_per_batch(entities.verdicts(key_counts_df, contract))
    valid_counts = {summary.batch_id: summary.sound_keys for summary in summaries}
    quarantine_counts = {
        summary.batch_id: summary.unsound_rows for summary in summaries
    }
    dirty_batches_df = bronze_df.filter(
        in_batches(
            batch_id for batch_id in quarantine_counts if quarantine_counts[batch_id]
        )
    )
    lake.quarantine.write(
        repartition_by_batch(
            entities.unsound_rows(dirty_batches_df, key_counts_df, contract),
            quarantine_counts,
        ),
        quarantine_counts,
    )
    lake.silver.write(
        repartition_by_batch(
            entities.deduplicate_valid_rows(bronze_df, key_counts_df, contract),
            valid_counts,
        ),
        valid_counts,
    )
    for batch_id, row_count in valid_counts.items():
        report.succeed(
            batch_id,
            "salvaged",
            silver_rows=row_count,
            quarantined_rows=quarantine_counts[batch_id],
        )
    return report


def build_gold(lake: Lake, batch_ids: Iterable[str]) -> RunReport:
    """Derive Gold features from stored Silver batches, rejecting any batch with a null feature."""
    batch_ids = [check_batch_id(batch_id) for batch_id in batch_ids]
    contract, report = lake.contract, RunReport()
    gold_df = derive_features(lake.silver.read(batch_ids), contract)
    for null_check in collect_per_batch(count_feature_nulls(gold_df, contract)):
        if null_check.passed:
            report.succeed(
                null_check.batch_id, "featured", gold_rows=null_check.row_count
            )
        else:
            report.reject(
                null_check.batch_id,
                GOLD_REJECTED,
                _format_null_features(null_check, contract),
            )
    lake.gold.write(gold_df, report.succeeded)
    report.reject_missing(batch_ids, GOLD_REJECTED, EMPTY_BATCH_MESSAGE)
    return report


def resume_gold(lake: Lake) -> RunReport:
    """Resume an interrupted job by building Gold batches that are missing or older than Silver."""
    gold_written_ts = {write.batch_id: write.written_ts for write in lake.gold.latest()}
    pending_batch_ids = [
        write.batch_id
        for write in lake.silver.latest()
        if write.batch_id not in gold_written_ts
        or gold_written_ts[write.batch_id] < write.written_ts
    ]
    return build_gold(lake, pending_batch_ids)


def count_rows_per_layer(lake: Lake, bronze_df: DataFrame) -> DataFrame:
    """Return the status and per-layer row counts of each batch in ``bronze_df``."""
    status = (
        when(isnull("silver_rows"), SILVER_REJECTED)
        .when(isnull("gold_rows"), GOLD_REJECTED)
        .otherwise("done")
    )
    return (
        bronze_df.groupBy(BATCH_ID_COLUMN)
        .agg(count("*").alias("bronze_rows"))
        .join(lake.silver.row_counts("silver_rows"), BATCH_ID_COLUMN, "left")
        .join(lake.gold.row_counts("gold_rows"), BATCH_ID_COLUMN, "left")
        .select(
            BATCH_ID_COLUMN,
            status.alias("status"),
            "bronze_rows",
            "silver_rows",
            "gold_rows",
        )
    )


def validated(
    raw_df: DataFrame, contract: Contract, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Transform one DataFrame to Silver without a lake. Raises ``DataRejected`` if any gate fails.

    ``renames`` maps the DataFrame's column names, matched exactly, to the contract's.
    """
    raw_df = raw_df.toDF(*[(renames or {}).get(name, name) for name in raw_df.columns])
    key_counts_df = entities.materialize_key_counts(raw_df, contract, by=[])
    results = _evaluate_batch_gates(
        key_counts_df.withColumn(BATCH_ID_COLUMN, lit("input")), contract
    )
    error_message = results[0].faults if results else EMPTY_BATCH_MESSAGE
    if error_message:
        raise DataRejected(error_message)
    return entities.deduplicate_valid_rows(raw_df, key_counts_df, contract, by=[])


def featured(silver_df: DataFrame, contract: Contract) -> DataFrame:
    """Transform one DataFrame to Gold without a lake. Raises ``DataRejected`` on null features."""
    gold_df = derive_features(silver_df, contract)
    null_check = count_feature_nulls(gold_df, contract, by=[]).first()
    if not null_check.passed:
        raise DataRejected(_format_null_features(null_check, contract))
    return gold_df


class _BatchValidationResult(NamedTuple):
    batch_id: str
    sound_keys: int
    faults: str


def _evaluate_batch_gates(
    key_counts_df: DataFrame, contract: Contract
) -> list[_BatchValidationResult]:
    """Return one result per batch, with a message listing its failed gates (empty if it passed)."""
    summaries = collect_per_batch(entities.verdicts(key_counts_df, contract))
    conflict_samples = {}
    if any(summary.conflicting_keys for summary in summaries):
        conflict_samples = dict(
            collect_per_batch(
                entities.sample_conflicting_keys(key_counts_df, contract.key)
            )
        )
    results = []
    for summary in summaries:
        batch_id = check_batch_id(summary.batch_id)
        violation_counts = {rule: summary[f"{rule}_rows"] for rule in contract.rules}
        errors = [
            f"{rule} rule broken by {n:,}" for rule, n in violation_counts.items() if n
        ]
        if summary.invalid_rows:
            errors.insert(0, f"{summary.invalid_rows:,} invalid row(s)")
        if conflict_count := summary.conflicting_keys:
            errors.append(
                f"conflicting copies of {conflict_count:,} key(s), first {conflict_samples[batch_id]}"
            )
        results.append(
            _BatchValidationResult(batch_id, summary.sound_keys, "; ".join(errors))
        )
    return results


def _format_null_features(null_check: Row, contract: Contract) -> str:
    null_features = [
        name for name in contract.feature_names if null_check[f"null_{name}"]
    ]
    return f"null features: {', '.join(null_features)}"
