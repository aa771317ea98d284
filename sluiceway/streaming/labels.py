"""Streaming jobs for outcomes, which may be redelivered, corrected or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.operators.labels import (
    FEEDBACK_WINDOW_DAYS,
    OUTCOME_ORDER,
    join_outcomes_to_predictions,
    get_valid_outcomes,
)
from sluiceway.runtime import materialize
from sluiceway.sources.batches import BatchTable, batch_sizes, repartition_by_batch
from sluiceway.sources.keyed import KeyedTable
from sluiceway.streaming.running import MicroBatchTable, for_each_micro_batch

# Partition by a hash of the batch id, since an outcome's batch id can be arbitrary text.
BATCH_HASH_COL = "batch_hash"


def upsert_labels(outcomes_df: DataFrame, contract: Contract, root: str) -> KeyedTable:
    """Upsert the latest observation per key into the labels table, and return the table."""
    valid_outcomes_df = get_valid_outcomes(outcomes_df, contract).drop("sent_ts")
    keys = [BATCH_ID_COLUMN, contract.key]
    labels_table = KeyedTable(
        outcomes_df.sparkSession,
        f"{root}/labels",
        valid_outcomes_df.schema.toDDL(),
        keys,
        OUTCOME_ORDER,
    )
    for_each_micro_batch(
        valid_outcomes_df, lambda df, _: labels_table.merge(df), f"{root}/checkpoint"
    )
    return labels_table


def join_feedback(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    contract: Contract,
    root: str,
    window_days: int = FEEDBACK_WINDOW_DAYS,
) -> MicroBatchTable:
    """Join each outcome, once, to the prediction that precedes it by at most ``window_days``.

    Either stream may be arbitrarily late. A watermark would drop those matches, and without one a
    stream-stream join would keep every score in executor state indefinitely. Both sides are instead
    buffered in Parquet, partitioned by batch, and a micro-batch reads only the partitions it needs.
    """
    spark = predictions_df.sparkSession
    target = contract.target
    batch_hash = xxhash64(BATCH_ID_COLUMN).cast("string").alias(BATCH_HASH_COL)
    score_columns = [
        BATCH_ID_COLUMN,
        target.key,
        target.probability,
        target.decision,
        "scored_ts",
    ]
    scores_df = predictions_df.select(*score_columns, batch_hash)
    valid_outcomes_df = get_valid_outcomes(outcomes_df, contract).select(
        "*", batch_hash
    )
    score_state = BatchTable(
        spark, f"{root}/scores", scores_df.schema.toDDL(), BATCH_HASH_COL
    )
    outcome_state = BatchTable(
        spark, f"{root}/outcomes", valid_outcomes_df.schema.toDDL(), BATCH_HASH_COL
    )
    joined_df = join_outcomes_to_predictions(
        valid_outcomes_df, scores_df, target, window_days
    )
    matches_table = MicroBatchTable(spark, f"{root}/matches", joined_df.schema.toDDL())

    def join_micro_batch(df: DataFrame, micro_batch_id: str) -> None:
        def read_prior_state(
            state: BatchTable, partitions: dict[str, int]
        ) -> DataFrame:
            return state.scan(
                [
                    write
                    for write in state.latest(partitions)
                    if write.increment != micro_batch_id
                ]
            )

        df = materialize(df, "is_outcome")
        incoming_outcomes_df = df.filter("is_outcome").select(
            *valid_outcomes_df.columns
        )
        new_scores_df = df.filter("NOT is_outcome").select(*scores_df.columns)
        outcome_counts = batch_sizes(incoming_outcomes_df, BATCH_HASH_COL)
        score_counts = batch_sizes(new_scores_df, BATCH_HASH_COL)
        prior_outcomes_df = read_prior_state(
            outcome_state, outcome_counts | score_counts
        )
        new_outcomes_df = incoming_outcomes_df.distinct().join(
            prior_outcomes_df, "outcome_id", "left_anti"
        )

        all_scores_df = read_prior_state(score_state, outcome_counts).unionByName(
            new_scores_df
        )
        matched_df = join_outcomes_to_predictions(
            new_outcomes_df, all_scores_df, target, window_days
        )
        matches_table.put(
            matched_df.unionByName(
                join_outcomes_to_predictions(
                    prior_outcomes_df, new_scores_df, target, window_days
                )
            ),
            micro_batch_id,
        )
        outcome_state.extend(
            repartition_by_batch(new_outcomes_df, outcome_counts, BATCH_HASH_COL),
            outcome_counts,
            micro_batch_id,
        )
        score_state.extend(
            repartition_by_batch(new_scores_df, score_counts, BATCH_HASH_COL),
            score_counts,
            micro_batch_id,
        )

    combined_df = valid_outcomes_df.withColumn("is_outcome", lit(True)).unionByName(
        scores_df.withColumn("is_outcome", lit(False)), allowMissingColumns=True
    )
    for_each_micro_batch(combined_df, join_micro_batch, f"{root}/checkpoint")
    return matches_table
