"""Process late-arriving outcomes, which come weeks after scoring and may be duplicated or corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, Contract, Target
from sluiceway.functions.clock import add_days
from sluiceway.functions.encoding import encode_indicator
from sluiceway.operators.curves import compute_ranking_metrics
from sluiceway.operators.picking import get_latest_per_key, salted_join
from sluiceway.runtime import materialize

# When a row has several outcomes, the one with the highest values in these columns is used.
OUTCOME_ORDER = ["observed_ts", "outcome_id"]
HORIZON_DAYS = (21, 30, 60)
FEEDBACK_WINDOW_DAYS = 45


def get_valid_outcomes(outcomes_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the outcomes with non-null row keys and a parsable value, encoded as a 0/1 label."""
    target = contract.target
    cleaned_text = contract.label_field.clean(col(target.source), is_text=True)
    label = encode_indicator(cleaned_text, target.positive).alias(target.label)
    labelled_df = outcomes_df.select(
        BATCH_ID_COLUMN, target.key, label, "outcome_id", "observed_ts", "sent_ts"
    )
    return labelled_df.dropna(subset=[BATCH_ID_COLUMN, target.key, target.label])


def find_label_changes(
    gold_df: DataFrame, outcomes_df: DataFrame, contract: Contract
) -> DataFrame:
    """Return the Gold keys whose latest outcome differs from their label, marked filled or corrected."""
    label = contract.target.label
    join_keys = contract.target.row_keys
    latest_df = get_latest_per_key(
        get_valid_outcomes(outcomes_df, contract), join_keys, OUTCOME_ORDER
    )
    change_type = expr("if(_stored IS NULL, 'filled', 'corrected') AS label_change")
    return (
        gold_df.select(*join_keys, col(label).alias("_stored"))
        .join(latest_df, join_keys)
        .filter(~col(label).eqNullSafe(col("_stored")))
        .select(*join_keys, label, change_type)
    )


def apply_label_changes(
    gold_df: DataFrame, changes_df: DataFrame, target: Target
) -> DataFrame:
    """Return the Gold rows with their labels updated from :func:`find_label_changes`."""
    join_keys = target.row_keys
    updates_df = changes_df.select(*join_keys, col(target.label).alias("_new"))
    merged_df = gold_df.join(updates_df, join_keys, "left")
    return merged_df.withColumn(target.label, coalesce("_new", target.label)).select(
        *gold_df.columns
    )


def compute_metrics_by_horizon(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    contract: Contract,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compute accuracy and ROC AUC for unlabelled predictions as of each horizon, in days after scoring."""
    target = contract.target
    join_keys = target.row_keys
    group_cols = [BATCH_ID_COLUMN, "horizon_days"]
    score_cols = [target.probability, target.decision]
    unlabelled_df = predictions_df.filter(isnull(target.label)).select(
        *join_keys, *score_cols, "scored_ts"
    )

    def label_at_horizon(days: int) -> Column:
        within_horizon = col("sent_ts") <= add_days("scored_ts", days)
        latest_outcome = F.max(
            when(within_horizon, struct(*OUTCOME_ORDER, target.label))
        )
        return struct(
            lit(days).alias("horizon_days"),
            latest_outcome[target.label].alias(target.label),
        )

    labelled_df = materialize(
        salted_join(
            get_valid_outcomes(outcomes_df, contract).distinct(),
            unlabelled_df,
            join_keys,
            "outcome_id",
        )
        .groupBy(*join_keys, *score_cols)
        .agg(array(*[label_at_horizon(days) for days in horizons]).alias("known"))
        .select(BATCH_ID_COLUMN, *score_cols, inline("known"))
        .dropna(subset=[target.label])
    )
    is_correct = (col(target.decision) == col(target.label)).cast("int")
    accuracy_df = labelled_df.groupBy(*group_cols).agg(
        count("*").alias("labelled_rows"), avg(is_correct).alias("accuracy")
    )
    return (
        unlabelled_df.groupBy(BATCH_ID_COLUMN)
        .agg(count("*").alias("scored_rows"))
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .join(accuracy_df, group_cols, "left")
        .join(
            compute_ranking_metrics(labelled_df, group_cols, target).select(
                *group_cols, "roc_auc"
            ),
            group_cols,
            "left",
        )
        .fillna({"labelled_rows": 0})
    )


def join_outcomes_to_predictions(
    valid_outcomes_df: DataFrame,
    predictions_df: DataFrame,
    target: Target,
    window_days: int,
) -> DataFrame:
    """Join each valid outcome to its prediction, if it was sent within ``window_days`` after scoring."""
    join_keys = target.row_keys
    scores_df = predictions_df.select(
        *join_keys, target.probability, target.decision, "scored_ts"
    )
    return (
        valid_outcomes_df.join(scores_df, join_keys)
        .filter(
            col("sent_ts").between(col("scored_ts"), add_days("scored_ts", window_days))
        )
        .select(
            "outcome_id",
            BATCH_ID_COLUMN,
            target.key,
            target.probability,
            target.decision,
            target.label,
        )
        .withColumn("correct", col(target.decision) == col(target.label))
    )
