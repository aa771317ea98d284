"""Deduplicate rows by entity key and detect keys with conflicting duplicates.

Conflicts are detected by counting the distinct cleaned values per batch and key. Partial aggregation
runs before every shuffle, so a hot key holding a third of a batch never sends all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.operators.picking import (
    get_top_n_per_group,
    get_latest_per_key,
    prefilter_by_join_key,
)
from sluiceway.operators.validation import (
    FIRST_VIOLATION_COL,
    IS_VALID_COL,
    violates_rule,
    validate_rows,
    cleaned_column_name,
    cleaned_columns,
    content_fingerprint,
)
from sluiceway.runtime import materialize

# Deduplication keeps the row with the highest values in these columns. Extra columns break ties.
RECENCY_ORDER = ("ingest_ts", "source_file", "job_run_id")
CONFLICT_SAMPLE_SIZE = 5


def count_rows_per_key(
    raw_df: DataFrame, contract: Contract, by: Sequence[str] = (BATCH_ID_COLUMN,)
) -> DataFrame:
    """Count rows per group, key and set of violated rules, as a narrow input for verdicts and reports.

    The columns are ``row_count``, a ``<rule>_rows`` count per rule, ``copies`` (the valid row count),
    ``keys`` (1 if there are valid rows) and ``conflicting`` (whether their values differ). Only one
    count is shuffled; the others are derived from it afterwards.
    """
    key_cols = [*by, contract.key]
    row_count = col("row_count")
    violations = col("_faults")
    violation_flags = struct(
        *[violates_rule(rule, contract).alias(rule) for rule in contract.rules]
    )
    count_conditions = {f"{rule}_rows": violations[rule] for rule in contract.rules} | {
        "copies": violations.isNull()
    }
    return (
        validate_rows(raw_df, contract)
        .withColumns(
            {
                "_faults": when(~col(IS_VALID_COL), violation_flags),
                "_content": content_fingerprint(contract),
            }
        )
        .groupBy(*key_cols, violations, "_content")
        .agg(count("*").alias("row_count"))
        .groupBy(*key_cols, violations)
        .agg(F.sum(row_count).alias("row_count"), count("_content").alias("_variants"))
        .select(
            *key_cols,
            row_count,
            *[
                when(condition, row_count).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ],
            violations.isNull().cast("long").alias("keys"),
            # Invalid rows have a null fingerprint. A filter on violations would be pushed below the parsing.
            (col("_variants") > 1).alias("conflicting"),
        )
    )


def materialize_key_counts(
    raw_df: DataFrame, contract: Contract, by: Sequence[str] = (BATCH_ID_COLUMN,)
) -> DataFrame:
    """Materialize :func:`count_rows_per_key`, rolling up non-duplicated keys under a null key."""
    key_counts_df = count_rows_per_key(raw_df, contract, by)
    duplicate_key = when(col("copies") > 1, col(contract.key)).alias(contract.key)
    count_cols = key_counts_df.drop(*by, contract.key, "conflicting").columns
    agg_exprs = [
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("copies").alias("max_copies"),
    ]
    return materialize(
        key_counts_df.groupBy(*by, "conflicting", duplicate_key).agg(*agg_exprs)
    )


def deduplicate_valid_rows(
    raw_df: DataFrame,
    key_counts_df: DataFrame,
    contract: Contract,
    by: Sequence[str] = (BATCH_ID_COLUMN,),
) -> DataFrame:
    """Return one cleaned row for each key that has valid rows and no conflicts among them.

    Full rows are compared only for duplicated keys. All other rows skip deduplication.
    """
    key_cols = [*by, contract.key]
    cleaned_exprs = cleaned_columns(contract)
    passthrough_cols = [
        name
        for name in raw_df.columns
        if name not in {*by, *cleaned_exprs, *contract.raw_columns}
    ]
    passthrough_cols.sort(
        key=lambda name: (
            RECENCY_ORDER.index(name) if name in RECENCY_ORDER else len(RECENCY_ORDER)
        )
    )
    row_struct = struct(
        *[expr.alias(name) for name, expr in cleaned_exprs.items()],
        *by,
        *passthrough_cols,
    )
    # Spark would infer these null checks for the semi join only. Adding them lets both joins share a shuffle.
    keyed_df = raw_df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key_cols))
    duplicate_keys_df = key_counts_df.filter(isnotnull(contract.key))

    def join_and_clean(keys_df: DataFrame, how: str) -> DataFrame:
        validated_df = validate_rows(
            keyed_df.join(keys_df.select(*key_cols), key_cols, how), contract
        )
        # Drop invalid rows via inline. A filter would be pushed below the parsing and evaluate it twice.
        return validated_df.select(inline(when(col(IS_VALID_COL), array(row_struct))))

    duplicates_df = join_and_clean(
        duplicate_keys_df.filter("NOT conflicting"), "left_semi"
    )
    # Grouping by a struct forces a new shuffle, which lets Spark split a skewed join.
    deduplicated_df = get_latest_per_key(
        duplicates_df.withColumn("_entity", struct(*key_cols)),
        ["_entity"],
        passthrough_cols,
    )
    return join_and_clean(duplicate_keys_df, "left_anti").union(
        deduplicated_df.drop("_entity")
    )


def verdicts(
    key_counts_df: DataFrame, contract: Contract, by: Sequence[str] = (BATCH_ID_COLUMN,)
) -> DataFrame:
    """Return each group's violation count per rule, conflicting key count and ``passed`` flag."""
    return (
        key_counts_df.groupBy(*by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("sum(row_count - copies) AS invalid_rows"),
            *[F.sum(f"{rule}_rows").alias(f"{rule}_rows") for rule in contract.rules],
            count_if("conflicting").alias("conflicting_keys"),
            F.expr("sum(if(conflicting, 0, keys)) AS sound_keys"),
            F.expr("sum(row_count - if(conflicting, 0, copies)) AS unsound_rows"),
        )
        .withColumn("passed", F.expr("invalid_rows = 0 AND conflicting_keys = 0"))
    )


def sample_conflicting_keys(
    key_counts_df: DataFrame, key: str, sample_size: int = CONFLICT_SAMPLE_SIZE
) -> DataFrame:
    """List the first ``sample_size`` conflicting keys of each affected batch as a comma-separated string."""
    sample_df = get_top_n_per_group(
        key_counts_df.filter("conflicting").select(BATCH_ID_COLUMN, key),
        [BATCH_ID_COLUMN],
        [key],
        sample_size,
    )
    key_list = concat_ws(", ", sort_array(collect_list(key)).cast("array<string>"))
    return sample_df.groupBy(BATCH_ID_COLUMN).agg(key_list.alias("conflict_sample"))


def duplicate_summary(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Summarize duplicate keys among each batch's valid rows, with a sample of conflicting keys."""
    key_counts_df = materialize_key_counts(raw_df, contract).filter("keys > 0")
    totals_df = key_counts_df.groupBy(BATCH_ID_COLUMN).agg(
        F.sum("keys").alias("keys"),
        count(contract.key).alias("repeated_keys"),
        F.expr("sum(copies - keys) AS surplus_rows"),
        F.max("max_copies").alias("max_copies"),
    )
    samples_df = sample_conflicting_keys(key_counts_df, contract.key)
    return totals_df.join(samples_df, BATCH_ID_COLUMN, "left").fillna(
        {"conflict_sample": ""}
    )


def find_conflicting_columns(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the columns with multiple distinct values per conflicting key. Null counts as a value.

    Batches without conflicts are filtered out before the join that fetches the duplicate rows.
    """
    key_cols = [BATCH_ID_COLUMN, contract.key]
    conflicts_df = _materialize_conflicting_keys(
        count_rows_per_key(raw_df, contract), contract
    )
    name_value_structs = [
        F.expr(
            f"struct('{name}' AS column_name, string(`{cleaned_column_name(name)}`) AS cell)"
        )
        for name in contract.business_columns
    ]
    # Grouping by a struct forces a new shuffle, which lets Spark split a skewed join.
    return (
        validate_rows(
            prefilter_by_join_key(raw_df, conflicts_df, BATCH_ID_COLUMN).join(
                conflicts_df, key_cols, "left_semi"
            ),
            contract,
        )
        .select(
            struct(*key_cols).alias("entity"),
            inline(when(col(IS_VALID_COL), array(*name_value_structs))),
        )
        .groupBy("entity", "column_name", "cell")
        .count()
        .groupBy("entity", "column_name")
        .agg(count("*").alias("distinct_values"), F.sum("count").alias("copies"))
        .filter("distinct_values > 1")
        .select("entity.*", "column_name", "distinct_values", "copies")
    )


def unsound_rows(
    raw_df: DataFrame, key_counts_df: DataFrame, contract: Contract
) -> DataFrame:
    """Return the raw rows that :func:`deduplicate_valid_rows` rejects, including their duplicates.

    ``_fault`` is either ``invalid``, with the first violated rule in ``_rule``, or ``conflict``.
    """
    conflicts_df = _materialize_conflicting_keys(key_counts_df, contract).withColumn(
        "_conflicting", lit(True)
    )
    rejection_reason = when(~col(IS_VALID_COL), "invalid").when(
        col("_conflicting"), "conflict"
    )
    return (
        validate_rows(raw_df, contract)
        .join(conflicts_df, [BATCH_ID_COLUMN, contract.key], "left")
        .select(
            *raw_df.columns,
            rejection_reason.alias("_fault"),
            col(FIRST_VIOLATION_COL).alias("_rule"),
        )
        .filter("_fault IS NOT NULL")
    )


def _materialize_conflicting_keys(
    key_counts_df: DataFrame, contract: Contract
) -> DataFrame:
    """Materialize the conflicting keys so Spark can choose a broadcast or shuffle join by size."""
    return materialize(
        key_counts_df.filter("conflicting").select(BATCH_ID_COLUMN, contract.key)
    )
