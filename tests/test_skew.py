"""Tests for operators on skewed input, where one hot key accounts for a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from sluiceway import CHURN
from sluiceway.operators import entities, labels
from sluiceway.runtime import materialize
from sluiceway.sources.batches import batch_sizes, repartition_by_batch
from tests.builders import DEFAULTS, values

NUM_ROWS = 24_000


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable auto-broadcast and lower AQE thresholds so Spark plans the test data like a large dataset."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")


def generate_table_rows(spark, table_name, **expressions):
    """Generate a table's default rows, overriding columns with SQL expressions over the row number ``id``."""
    columns = {column: lit(value) for column, value in DEFAULTS[table_name].items()}
    columns |= {column: expr(expression) for column, expression in expressions.items()}
    return materialize(spark.range(0, NUM_ROWS, 1, 8).withColumns(columns).drop("id"))


def collect_and_assert_skew_join(df):
    rows = df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return rows


@pytest.fixture
def raw_with_a_hot_key(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id))"
    return generate_table_rows(
        spark, "bronze_customers", customer_id=key_expr, monthly_charges="string(id)"
    )


def test_conflict_detection_uses_skew_join(raw_with_a_hot_key):
    conflicts = collect_and_assert_skew_join(
        entities.find_conflicting_columns(raw_with_a_hot_key, CHURN)
    )
    assert conflicts == [("b1", "hot", "monthly_charges", NUM_ROWS // 3, NUM_ROWS // 3)]


def test_quarantine_uses_skew_join(raw_with_a_hot_key):
    key_counts_df = entities.count_rows_per_key(raw_with_a_hot_key, CHURN)
    quarantine_df = entities.unsound_rows(raw_with_a_hot_key, key_counts_df, CHURN)
    assert len(collect_and_assert_skew_join(quarantine_df)) == NUM_ROWS // 3


def test_silver_deduplication_shuffles_raw_rows_once_and_uses_skew_join(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id))"
    source_file_expr = "md5(string(id))"
    raw_df = generate_table_rows(
        spark, "bronze_customers", customer_id=key_expr, source_file=source_file_expr
    )
    silver_df = entities.deduplicate_valid_rows(
        raw_df, entities.materialize_key_counts(raw_df, CHURN), CHURN
    )
    assert len(collect_and_assert_skew_join(silver_df)) == NUM_ROWS * 2 // 3 + 1
    final_plan, _ = (
        silver_df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")
    )
    assert (
        sum(
            "FileScan" in line and "tenure#" in line for line in final_plan.splitlines()
        )
        == 1
    )


def test_feedback_join_uses_skew_join(spark):
    key_expr = "string(if(id % 3 = 0, 0, id))"
    outcomes_df = generate_table_rows(
        spark, "churn_outcomes", outcome_id="id", customer_id=key_expr
    )
    predictions_df = generate_table_rows(spark, "predictions", customer_id="string(id)")
    joined_df = labels.join_outcomes_to_predictions(
        labels.get_valid_outcomes(outcomes_df, CHURN), predictions_df, CHURN.target, 45
    )
    assert len(collect_and_assert_skew_join(joined_df)) == NUM_ROWS


def test_skewed_batch_is_split_across_partitions(spark):
    df = generate_table_rows(
        spark, "predictions", batch_id="if(id % 3 = 0, 'hot', string(id % 40))"
    )
    partitions_df = repartition_by_batch(df, batch_sizes(df)).select(
        "batch_id", spark_partition_id().alias("t")
    )
    partition_counts = dict(
        values(
            partitions_df.distinct().groupBy("batch_id").count(), "batch_id", "count"
        )
    )
    assert partition_counts.pop("hot") > 2
    assert set(partition_counts.values()) == {1}
