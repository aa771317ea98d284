"""Feature drift metrics that compare scoring data with training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators.ordering import compute_range_bounds, with_running_totals
from sluiceway.operators.profiles import (
    MODEL_VERSION_KEYS,
    filter_complete_profiles,
    compute_feature_means,
    profile,
)
from sluiceway.runtime import materialize


def mean_shift(
    current_mean: Column, training_mean: Column, training_stddev: Column
) -> Column:
    """Return the absolute difference between the two means, in training standard deviations.

    The result is 0 if the standard deviation is 0 or null, and null if the training mean is null.
    """
    distance = try_divide(F.abs(current_mean - training_mean), training_stddev)
    return when(training_mean.isNotNull(), coalesce(distance, lit(0.0)))


def with_mean_shift(means_df: DataFrame) -> DataFrame:
    """Add a :func:`mean_shift` column to a DataFrame that has its three arguments as columns."""
    stat_cols = map(col, ["current_mean", "training_mean", "training_stddev"])
    return means_df.withColumn("mean_shift", mean_shift(*stat_cols))


def feature_shift(
    scored_df: DataFrame, profiles_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the mean shift per batch and feature against the scoring model version's baseline.

    ``is_worst`` flags the largest shift, with ties broken by feature name. Model versions without a
    complete baseline produce no rows.
    """
    group_cols = [BATCH_ID_COLUMN, *MODEL_VERSION_KEYS]
    baselines_df = filter_complete_profiles(profiles_df, features)
    means_df = compute_feature_means(scored_df, features, group_cols).join(
        baselines_df, [*MODEL_VERSION_KEYS, "feature"]
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("mean_shift"), "feature")
    return with_mean_shift(means_df).withColumn(
        "is_worst", row_number().over(rank_window) == 1
    )


def mean_shift_by_segment(
    scoring_df: DataFrame, training_df: DataFrame, segment: str, features: Sequence[str]
) -> DataFrame:
    """Compute the mean shift per batch, segment and feature against that segment's training rows."""
    means_df = compute_feature_means(scoring_df, features, [BATCH_ID_COLUMN, segment])
    joined_df = means_df.join(
        profile(training_df, features, [segment]), [segment, "feature"], "left"
    )
    return with_mean_shift(joined_df).select(
        *means_df.columns, "training_mean", "mean_shift"
    )


def ks_distance(
    scoring_df: DataFrame, training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance from training per batch and feature.

    The gap between the two empirical CDFs peaks at or just before one of the batch's values, so the
    training CDF is computed once and evaluated at those values instead of replicated per batch.
    """
    feature_cols = [col(name).cast("double") for name in features]
    combined_df = scoring_df.select(BATCH_ID_COLUMN, *feature_cols).unionByName(
        training_df.select(*feature_cols), allowMissingColumns=True
    )
    value_counts_df = materialize(
        combined_df.unpivot([BATCH_ID_COLUMN], list(features), "feature", "value")
        .groupBy("feature", BATCH_ID_COLUMN, "value")
        .agg(
            count(BATCH_ID_COLUMN).alias("scored"),
            count_if(isnull(BATCH_ID_COLUMN)).alias("trained"),
        )
    )
    range_bounds = compute_range_bounds(
        value_counts_df, ["feature", BATCH_ID_COLUMN], col("value")
    )
    training_cdf_df = with_running_totals(
        value_counts_df, ["feature"], range_bounds, ["trained"]
    ).filter("scored > 0")
    gap_at = "abs(scored_through / scored_total - trained_through / trained_total)"
    gap_before = "abs(scored_before / scored_total - trained_before / trained_total)"
    return (
        with_running_totals(
            training_cdf_df, ["feature", BATCH_ID_COLUMN], range_bounds, ["scored"]
        )
        .filter("trained_total > 0")
        .groupBy(BATCH_ID_COLUMN, "feature")
        .agg(
            F.sum("scored").alias("row_count"),
            expr(f"max(greatest({gap_at}, {gap_before})) AS ks_distance"),
        )
    )
