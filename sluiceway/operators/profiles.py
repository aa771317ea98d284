"""Feature statistics: baselines for drift checks, scaling, quantiles and distinct counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    size,
    when,
)

from sluiceway.functions.clock import week_start
from sluiceway.functions.text import is_blank
from sluiceway.runtime import collect_summary

# Profile rows for the label and features, keyed by column name.
FeatureStatistics = Mapping[str, Row]

MODEL_VERSION_KEYS = ["model_name", "model_version"]
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_feature_means(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and ``current_mean`` per group and feature. Supports streaming input."""
    return _aggregate_per_feature(
        df, features, group_cols, lambda value: f"avg({value}) AS current_mean"
    )


def profile(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``training_mean``, ``training_stddev`` and ``training_rows`` per group and feature.

    Uses the population standard deviation. A constant feature gets its exact value as the mean and
    a standard deviation of 0, avoiding floating-point summation error.
    """

    def build_agg_sql(value: str) -> str:
        is_constant = f"min({value}) = max({value})"
        return (
            f"if({is_constant}, min({value}), avg({value})) AS training_mean, "
            f"if({is_constant}, 0D, stddev_pop({value})) AS training_stddev"
        )

    return _aggregate_per_feature(df, features, group_cols, build_agg_sql).select(
        *group_cols,
        "feature",
        "training_mean",
        "training_stddev",
        expr("row_count AS training_rows"),
    )


def compute_training_statistics(
    df: DataFrame, features: Sequence[str], label: str
) -> FeatureStatistics | None:
    """Return the :func:`profile` of the labelled rows, or ``None`` if either class is missing."""
    profile_df = profile(df.dropna(subset=[label]), [label, *features])
    statistics = {row.feature: row for row in collect_summary(profile_df)}
    return statistics if statistics and statistics[label].training_stddev > 0 else None


def standardize(
    df: DataFrame, features: Sequence[str], baseline: DataFrame
) -> DataFrame:
    """Replace features with z-scores using a baseline :func:`profile`; return no rows if it is empty."""
    z_scores = {
        stats.feature: (col(stats.feature) - stats.training_mean)
        / (stats.training_stddev or 1.0)
        for stats in collect_summary(baseline)
    }
    if not z_scores:
        return df.limit(0).withColumns(
            {name: col(name).cast("double") for name in features}
        )
    return df.withColumns({name: z_scores[name] for name in features})


def compute_feature_quantiles(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles per group and feature."""
    levels = ", ".join(str(level) for level in QUANTILES.values())

    def build_agg_sql(value: str) -> str:
        percentiles = (
            f"percentile_approx({value}, array({levels}), {QUANTILE_ACCURACY})"
        )
        quantiles = ", ".join(
            f"{percentiles}[{index}] AS {name}" for index, name in enumerate(QUANTILES)
        )
        return f"min({value}) AS min_value, {quantiles}, max({value}) AS max_value"

    return _aggregate_per_feature(df, features, group_cols, build_agg_sql)


def estimate_weekly_distinct_keys(
    df: DataFrame, key_col: str, timestamp_col: str
) -> DataFrame:
    """Compute exact weekly row counts and estimate weekly and cumulative distinct non-blank keys.

    The cumulative union only processes one HyperLogLog sketch per week.
    """
    non_blank_key = when(~is_blank(col(key_col)), col(key_col))
    weekly_df = df.groupBy(week_start(timestamp_col).alias("week_start")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(non_blank_key, SKETCH_PRECISION).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("week_start"))
    return weekly_df.select(
        "week_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def check_profiles(
    versions: DataFrame, profiles: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Check each model version's baseline for missing, duplicate and unknown features."""
    counts = profiles.groupBy(*MODEL_VERSION_KEYS, "feature").agg(
        count("*").alias("copies")
    )
    is_known = col("feature").isin(*features)
    return (
        versions.select(*MODEL_VERSION_KEYS)
        .distinct()
        .join(counts, MODEL_VERSION_KEYS, "left")
        .groupBy(*MODEL_VERSION_KEYS)
        .agg(
            expr("coalesce(sum(copies), 0) AS profile_rows"),
            (len(features) - count_if(is_known)).alias("missing_features"),
            count_if(is_known & (col("copies") > 1)).alias("repeated_features"),
            count_if(~is_known).alias("unknown_features"),
        )
        .withColumn(
            "passed",
            expr("missing_features + repeated_features + unknown_features = 0"),
        )
    )


def filter_complete_profiles(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the baseline rows of the model versions that pass :func:`check_profiles`."""
    version_window = Window.partitionBy(*MODEL_VERSION_KEYS)
    known_features = collect_set(
        when(col("feature").isin(*features), col("feature"))
    ).over(version_window)
    is_complete = (count("*").over(version_window) == len(features)) & (
        size(known_features) == len(features)
    )
    baselines = profiles.select(
        *MODEL_VERSION_KEYS, "feature", "training_mean", "training_stddev"
    )
    return (
        baselines.withColumn("complete", is_complete)
        .filter("complete")
        .drop("complete")
    )


def _aggregate_per_feature(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    build_agg_sql: Callable[[str], str],
) -> DataFrame:
    """Aggregate all features in a single pass, then explode to one row per group and feature."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, count(*) AS row_count, {build_agg_sql(f'double(`{name}`)')})"
        for name in features
    )
    wide_df = df.groupBy(*group_cols).agg(expr(f"array({structs_sql}) AS entries"))
    return wide_df.select(*group_cols, inline("entries")).filter("row_count > 0")
