"""Test how training data is partitioned before fitting a ``pyspark.ml`` classifier."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import spark_partition_id

from sluiceway.operators.estimators import SparkEstimator


def make_training_df(spark, start, end, num_partitions):
    df = spark.range(start, end, 1, num_partitions)
    return df.selectExpr("id", "id % 10 AS x", "int(id % 10 + id % 7 > 8) AS y")


def test_large_partition_is_split_without_losing_rows(spark):
    train_df = make_training_df(spark, 0, 230_000, 1).union(
        make_training_df(spark, 230_000, 240_000, 5)
    )
    model = SparkEstimator(RandomForestClassifier(numTrees=2, maxDepth=1)).fit(
        train_df, ["x"], "y"
    )
    predictions_df = model.pipeline.stages[-1].summary.predictions
    partition_sizes = [
        size
        for _, size in predictions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 100_000
    assert (
        sum(partition_sizes)
        == predictions_df.select("id").distinct().count()
        == 240_000
    )


def test_small_partitions_produce_same_model_as_plain_spark_ml(spark):
    train_df = make_training_df(spark, 0, 600, 3)
    classifier = RandomForestClassifier(numTrees=3, seed=1)
    wrapped_model = (
        SparkEstimator(classifier).fit(train_df, ["x"], "y").pipeline.stages[-1]
    )
    assembled_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        train_df
    )
    reference_model = classifier.fit(assembled_df.withColumnRenamed("y", "label"))
    for row in assembled_df.take(10):
        assert wrapped_model.predictProbability(
            row.features
        ) == reference_model.predictProbability(row.features)
