"""ROC and precision-recall curves, and the ranking metrics derived from them.

Unlabelled rows are ignored. The input is read more than once, so materialize it first if it is
expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
)

from sluiceway.contract import Target
from sluiceway.operators.ordering import (
    compute_range_bounds,
    with_range_index,
    with_running_totals,
)
from sluiceway.operators.picking import get_latest_per_key
from sluiceway.runtime import materialize

SKETCH_STEPS = 1000
# Half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.96


def score_curve(rows: DataFrame, by: Sequence[str], target: Target) -> DataFrame:
    """Compute the exact curve for each group, using every distinct ``score`` as a threshold.

    ``hits`` and ``misses`` count the positive and negative labels at the score, ``tp`` and ``fp``
    count those at or above it, and ``positives`` and ``negatives`` are the group totals.
    """
    labelled_df = _select_labelled_rows(rows, by, target)
    range_bounds = compute_range_bounds(labelled_df, by, -col("score"))
    points = labelled_df.groupBy(*by, "score").agg(*_class_counts())
    return _with_curve_rates(
        with_running_totals(points, by, range_bounds, ["hits", "misses"]).select(
            *points.columns,
            col("hits_through").alias("tp"),
            col("misses_through").alias("fp"),
            col("hits_total").alias("positives"),
            col("misses_total").alias("negatives"),
        )
    )


def coarse_curve(rows: DataFrame, by: Sequence[str], target: Target) -> DataFrame:
    """Approximate :func:`score_curve` with up to about 2,000 points per group, without ranking rows.

    Thresholds lie at and just above the quantiles of each group's positive-class scores, so no step
    skips more than about 0.1% of recall, whatever the score distribution. This keeps ROC AUC within
    0.001 and precision-recall AUC within 0.01 of their exact values.
    """
    labelled_df = _select_labelled_rows(rows, by, target)
    quantile_levels = ", ".join(
        f"{step / SKETCH_STEPS}D" for step in range(SKETCH_STEPS + 1)
    )
    quantiles_expr = f"percentile_approx(if(label = 1, score, NULL), array({quantile_levels}), 10000) AS cuts"
    quantiles_df = materialize(labelled_df.groupBy(*by).agg(expr(quantiles_expr)))
    joined_df = labelled_df.join(quantiles_df, list(by), "left")
    bucketed_df = with_range_index(joined_df, "score", "cuts", SKETCH_STEPS + 1, "step")
    is_on_boundary = expr("get(cuts, step - 1) <=> score AS on_cut")
    min_score = F.min("score").alias("score")
    points = bucketed_df.groupBy(*by, "step", is_on_boundary).agg(
        min_score, *_class_counts()
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("score"))
    totals = {
        "tp": F.sum("hits").over(cumulative_window),
        "fp": F.sum("misses").over(cumulative_window),
        "positives": F.sum("hits").over(group_window),
        "negatives": F.sum("misses").over(group_window),
    }
    return _with_curve_rates(points.drop("step", "on_cut").withColumns(totals))


def compute_curve_areas(
    curve: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, ``roc_auc``, ``average_precision`` and ``pr_auc`` for each group.

    ``average_precision`` is the stepwise sum used by release gates; ``pr_auc`` is the trapezoidal
    area used by monitoring. A metric is null if a class it requires is absent. Any ``extra_aggs``
    are computed in the same aggregation.
    """
    # Count pairs with integer arithmetic so that equally good rankings get exactly equal areas.
    concordant_pairs = (
        "sum(CAST(misses AS decimal(18)) * CAST(2 * tp - hits AS decimal(18)))"
    )
    total_pairs = "2D * sum(hits) * sum(misses)"
    previous_precision = (
        "coalesce(try_divide(tp - hits, tp + fp - hits - misses), precision_rate)"
    )
    return curve.groupBy(*by).agg(
        F.sum("hits").alias("positives"),
        F.sum("misses").alias("negatives"),
        expr(f"try_divide(double({concordant_pairs}), {total_pairs}) AS roc_auc"),
        expr("try_divide(sum(hits * precision_rate), sum(hits)) AS average_precision"),
        expr(
            f"try_divide(sum(hits * (precision_rate + {previous_precision})), 2 * sum(hits)) AS pr_auc"
        ),
        *extra_aggs,
    )


def compute_ranking_metrics(
    rows: DataFrame, by: Sequence[str], target: Target
) -> DataFrame:
    """Apply :func:`compute_curve_areas` to the exact curve of each group of scored rows."""
    return compute_curve_areas(score_curve(rows, by, target), by)


def compute_auc_intervals(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC AUC with its standard error and 95% confidence interval.

    The standard error follows DeLong et al. (1988). It is null unless the group has at least two
    rows of each class.
    """
    sums_of_squares = [
        expr(
            "sum(hits * pow(1 - try_divide(fp - misses / 2, negatives), 2)) AS of_positives"
        ),
        expr(
            "sum(misses * pow(try_divide(tp - hits / 2, positives), 2)) AS of_negatives"
        ),
    ]
    variance = " + ".join(
        f"try_divide(abs(try_divide(of_{count_col}, {count_col}) - pow(roc_auc, 2)), {count_col} - 1)"
        for count_col in ("positives", "negatives")
    )
    return compute_curve_areas(curve, by, *sums_of_squares).selectExpr(
        *by,
        "roc_auc",
        f"sqrt({variance}) AS standard_error",
        f"roc_auc - {Z_SCORE_95} * standard_error AS lower_bound",
        f"roc_auc + {Z_SCORE_95} * standard_error AS upper_bound",
    )


def f1_at_threshold(threshold: float) -> Column:
    """Return an aggregate over curve points: the F1 when scores >= ``threshold`` are flagged."""
    flagged = (col("score") >= threshold).cast("int")
    positive_count = col("hits")
    negative_count = col("misses")
    return (
        2
        * F.sum(flagged * positive_count)
        / greatest(
            F.sum(flagged * (positive_count + negative_count) + positive_count), lit(1)
        )
    )


def best_f1_threshold(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the curve point with the highest F1 per group, breaking ties by highest threshold."""
    candidates = curve.select(
        *by,
        col("score").alias("best_threshold"),
        expr("tp + fp AS flagged"),
        "tp",
        expr("2 * tp / (tp + fp + positives) AS f1"),
    )
    return get_latest_per_key(candidates, by, ["f1", "best_threshold"])


def compute_decile_lift(
    rows: DataFrame, by: Sequence[str], target: Target
) -> DataFrame:
    """Compute lift and cumulative gain per group and decile, ranked by descending score, then key."""
    labelled_df = _select_labelled_rows(rows, [*by, target.key], target).withColumn(
        "rank", lit(1)
    )
    sort_key = struct((-col("score")).alias("risk"), target.key)
    ranked_df = with_running_totals(
        labelled_df, by, compute_range_bounds(labelled_df, by, sort_key), ["rank"]
    )
    decile = expr("int(10 * (rank_through - 1) DIV rank_total) + 1 AS decile")
    deciles = ranked_df.groupBy(*by, decile).agg(
        count("*").alias("row_count"),
        F.sum("label").alias("positives"),
        F.min("score").alias("min_probability"),
    )
    group_window = Window.partitionBy(*by)
    total_positives = F.sum("positives").over(group_window)
    base_rate = total_positives / F.sum("row_count").over(group_window)
    cumulative_positives = F.sum("positives").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide(expr("positives / row_count"), base_rate),
            "captured_share": try_divide(cumulative_positives, total_positives),
        }
    )


def _select_labelled_rows(
    rows: DataFrame, keep_cols: Sequence[str], target: Target
) -> DataFrame:
    score = col(target.probability)
    label = col(target.label)
    return rows.filter(label.isNotNull()).select(
        *keep_cols, score.alias("score"), label.alias("label")
    )


def _class_counts() -> list[Column]:
    return [expr("count_if(label = 1) AS hits"), expr("count_if(label = 0) AS misses")]


def _with_curve_rates(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            "precision_rate": expr("tp / (tp + fp)"),
            "recall_rate": try_divide("tp", "positives"),
            "false_positive_rate": try_divide("fp", "negatives"),
        }
    )
