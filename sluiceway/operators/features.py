"""Derive model features from validated rows and compute label rates by segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, LINEAGE_COLUMNS, Contract
from sluiceway.operators.validation import (
    FIRST_VIOLATION_COL,
    validate_rows,
    cleaned_columns,
    content_fingerprint,
)


def derive_features(
    silver_df: DataFrame, contract: Contract, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Select the key, segments, features in model order, label and any ``keep`` columns present."""
    passthrough_cols = [name for name in keep if name in silver_df.columns]
    derived_cols = [spec.column() for spec in (*contract.segments, *contract.features)]
    input_df = silver_df.select(*contract.cleaned_columns, *passthrough_cols)
    return input_df.select(
        contract.key, *derived_cols, contract.target.label, *passthrough_cols
    )


def count_feature_nulls(
    gold_df: DataFrame, contract: Contract, by: Sequence[str] = (BATCH_ID_COLUMN,)
) -> DataFrame:
    """Return each group's ``row_count``, ``null_<feature>`` counts and ``passed`` (true if no nulls)."""
    feature_names = contract.feature_names
    null_counts = [
        count_if(isnull(name)).alias(f"null_{name}") for name in feature_names
    ]
    return _with_passed_flag(
        gold_df.groupBy(*by).agg(count("*").alias("row_count"), *null_counts),
        feature_names,
    )


def count_feature_nulls_from_raw(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Compute :func:`count_feature_nulls` for the raw batches that would pass Silver validation.

    Neither Silver nor Gold is built. Matching duplicates have the same features, so they are
    deduplicated before the shuffle.
    """
    feature_names = contract.feature_names
    features_df = _derive_features_per_row(
        raw_df,
        contract,
        {
            BATCH_ID_COLUMN: col(BATCH_ID_COLUMN),
            "_content": content_fingerprint(contract),
        },
    )
    null_flags = [isnull(name).alias(name) for name in feature_names]
    distinct_df = features_df.select(
        BATCH_ID_COLUMN, contract.key, "_content", *null_flags
    ).distinct()
    per_key_df = distinct_df.groupBy(BATCH_ID_COLUMN, contract.key).agg(
        F.expr("count(_content) = 1 AND count(*) = 1 AS _sound"),
        *[bool_or(name).alias(name) for name in feature_names],
    )
    null_counts = [count_if(name).alias(f"null_{name}") for name in feature_names]
    totals_df = per_key_df.groupBy(BATCH_ID_COLUMN).agg(
        count("*").alias("row_count"), *null_counts, bool_and("_sound").alias("_sound")
    )
    return _with_passed_flag(totals_df.filter("_sound").drop("_sound"), feature_names)


def preview_features(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Validate each raw row independently, returning its first ``broken_rule`` or its Gold columns."""
    features_df = _derive_features_per_row(
        raw_df, contract, {"broken_rule": col(FIRST_VIOLATION_COL)}
    )
    is_valid = isnull("broken_rule")
    derived_cols = [
        name
        for name in features_df.columns
        if name not in (contract.key, "broken_rule")
    ]
    masked_cols = [when(is_valid, col(name)).alias(name) for name in derived_cols]
    return features_df.select(contract.key, "broken_rule", *masked_cols)


def compute_label_rates(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute total, labelled and positive row counts and the label rate per group. ``by`` may be empty."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count(label).alias("labelled_rows"),
        count_if(col(label) == 1).alias("positives"),
        avg(label).alias("label_rate"),
    )


def compute_segment_lift(
    df: DataFrame, by: Sequence[str], segments: Sequence[str], label: str
) -> DataFrame:
    """Compute the label rate for each segment value, and its lift over the group's ``all`` row.

    Rows are pre-aggregated per combination of segment values, so only the aggregates are exploded.
    """
    aggregated_df = compute_label_rates(
        df.dropna(subset=[label]), [*by, *segments], label
    )
    segment_values = {
        "all": lit("all"),
        **{name: col(name).cast("string") for name in segments},
    }
    segment_structs = [
        struct(lit(name).alias("segment_name"), value.alias("segment_value"))
        for name, value in segment_values.items()
    ]
    segment_window = Window.partitionBy(*by, "segment_name")
    label_rate = col("positives") / col("row_count")
    overall_rate = F.sum("positives").over(segment_window) / F.sum("row_count").over(
        segment_window
    )
    return (
        aggregated_df.select(
            *by, "row_count", "positives", inline(array(*segment_structs))
        )
        .groupBy(*by, "segment_name", "segment_value")
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("positives").alias("positives")
        )
        .withColumns(
            {"label_rate": label_rate, "lift": try_divide(label_rate, overall_rate)}
        )
        .drop("positives")
    )


def count_training_overlap(
    scoring_df: DataFrame, training_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Count the rows per scoring batch that match training data on key, and on key and features."""
    join_keys_by_flag = {"known_keys": [key], "identical_rows": [key, *features]}
    for name, join_keys in join_keys_by_flag.items():
        training_keys_df = training_df.select(
            *join_keys, lit(True).alias(name)
        ).distinct()
        scoring_df = scoring_df.join(training_keys_df, join_keys, "left")
    return (
        scoring_df.groupBy(BATCH_ID_COLUMN)
        .agg(
            count("*").alias("row_count"),
            *[count(name).alias(name) for name in join_keys_by_flag],
        )
        .withColumn("identical_share", F.expr("identical_rows / row_count"))
    )


def _derive_features_per_row(
    raw_df: DataFrame, contract: Contract, extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Derive the Gold columns for every raw row, plus ``extra_cols`` evaluated on the validated row."""
    column_exprs = {**cleaned_columns(contract), **extra_cols}
    typed_df = validate_rows(raw_df, contract).select(
        [expr.alias(name) for name, expr in column_exprs.items()]
    )
    return derive_features(typed_df, contract, keep=list(extra_cols))


def _with_passed_flag(null_counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    max_null_count = greatest(lit(0), *[f"null_{name}" for name in features])
    return null_counts_df.withColumn("passed", max_null_count == 0)
