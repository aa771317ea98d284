"""Tests that job results are unchanged when executors lose cached and shuffle data mid-run."""

from __future__ import annotations

from sluiceway.operators import boosting, summing
from sluiceway.operators.boosting import BoostedTrees
from sluiceway.operators.summing import TrainingBlocks
from sluiceway.presets.churn import FEATURES, TARGET
from sluiceway.queries import quality
from sluiceway.queries.statements import build_statement
from sluiceway.sources.batches import BatchTable
from sluiceway.sources.snapshot import Snapshot
from tests.comparing import assert_same_rows, run_statement


def simulate_executor_loss_before(spark, monkeypatch, target_cls, method_name):
    """Patch a method to drop all cached blocks and shuffle outputs before each call."""
    original_method = getattr(target_cls, method_name)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()

    def call_after_executor_loss(*args):
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_method(*args)

    monkeypatch.setattr(target_cls, method_name, call_after_executor_loss)


def test_silver_recovers_from_executor_loss_between_validation_and_write(
    spark, small_snapshot, monkeypatch
):
    simulate_executor_loss_before(spark, monkeypatch, BatchTable, "write")
    actual = quality.silver_validate(spark, small_snapshot).toArrow()
    assert_same_rows(
        actual, run_statement(build_statement("silver_validate"), small_snapshot)
    )


def test_training_recovers_from_executor_loss_before_every_pass(
    spark, small_snapshot, monkeypatch
):
    def fit():
        df = Snapshot(spark, small_snapshot).labelled_training()
        return BoostedTrees(trees=5).fit(df, FEATURES, TARGET.label)

    baseline_model = fit()
    monkeypatch.setattr(summing, "MAX_TASK_ROWS", 200)
    monkeypatch.setattr(boosting, "CARRIED_TREES", 2)
    simulate_executor_loss_before(spark, monkeypatch, TrainingBlocks, "sum")
    assert fit() == baseline_model
