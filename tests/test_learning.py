"""Tests for stratified splitting, logistic regression, gradient boosting and scoring."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, spark_partition_id

from sluiceway.model import Model, TreeNode
from sluiceway.operators import boosting, logistic, summing
from sluiceway.operators.boosting import BoostedTrees, compute_bin_edges
from sluiceway.operators.estimators import SparkEstimator
from sluiceway.operators.logistic import LogisticEstimator, compute_odds_ratios
from sluiceway.operators.profiles import profile, standardize
from sluiceway.operators.scoring import probability, recalibrate
from sluiceway.operators.splitting import stratified_split
from sluiceway.presets.churn import FEATURES, TARGET
from sluiceway.queries import training
from sluiceway.runtime import create_local_df, union_by_name
from sluiceway.sources.models import load_model, save_model
from sluiceway.sources.snapshot import Snapshot
from tests.builders import scores, values
from tests.exact import fit_reference_logistic, sigmoid


def assemble_features(df):
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def roc_auc(pdf):
    positives = pdf.churn_label.sum()
    rank_sum = pdf.churn_probability.rank()[pdf.churn_label == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(pdf) - positives)
    )


def test_split_sizes_are_exact_for_every_class(spark):
    class_sizes = [*range(1, 13), 150_000]
    classes_df = create_local_df(spark, [{"n": n} for n in class_sizes], "n int")
    df = classes_df.selectExpr("n", "explode(sequence(1, n)) AS id")
    split_counts_df = (
        stratified_split(df, ["n", "id"], "n").groupBy("n", "split_name").count()
    )
    counts = Counter({row[:2]: row[2] for row in split_counts_df.collect()})
    for n in class_sizes:
        n_test = (n + 2) // 5
        n_val = (n - n_test + 2) // 4
        actual = [counts[n, name] for name in ("train", "validation", "test")]
        assert actual == [n - n_test - n_val, n_val, n_test]


def test_split_depends_on_seed_but_not_order_or_partitioning(spark):
    df = spark.range(12_000).selectExpr("id", "nullif(id % 3, 2) AS label")

    def assign_splits(input_df, **kwargs):
        return dict(
            values(
                stratified_split(input_df, ["id"], "label", **kwargs),
                "id",
                "split_name",
            )
        )

    baseline = assign_splits(df)
    assert len(baseline) == 8000
    assert baseline == assign_splits(df.orderBy(desc("id")).repartition(3))
    assert baseline != assign_splits(df, seed=1)
    low_id_splits = [name for key, name in baseline.items() if key < 6000]
    assert low_id_splits.count("train") / len(low_id_splits) == pytest.approx(
        0.6, abs=0.03
    )


def test_logistic_weights_match_spark_ml(spark, medium_snapshot):
    df = Snapshot(spark, medium_snapshot).labelled_training()
    fit = (
        LogisticEstimator()
        .fit_groups(df, FEATURES, TARGET.label, by=["input_role"])
        .first()
    )
    scaled_df = standardize(df, FEATURES, profile(df, FEATURES))
    estimator = LogisticRegression(
        labelCol=TARGET.label,
        regParam=1 / fit.row_count,
        standardization=False,
        tol=1e-14,
    )
    spark_model = estimator.fit(assemble_features(scaled_df))
    assert fit.scaled_weights == pytest.approx(
        spark_model.coefficients.toArray(), abs=1e-4
    )


def test_per_group_fits_match_reference_solver(spark):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=200)
    groups = {
        "noisy": (noise, (noise + rng.logistic(size=200) > 0).astype(int)),
        "separable": (noise, (noise > 0).astype(int)),
        "outlier": (np.array([*noise, 1e6]), np.array([0] * 200 + [1])),
        None: (np.array([1.0, 2.0]), np.array([1, 0])),
        "one-class": (noise, np.ones(200, int)),
    }
    records = [
        {"g": name, "x": x, "twin": x, "constant": 0.1, "y": y}
        for name, (xs, ys) in groups.items()
        for x, y in [*zip(xs, ys), (99.0, None)]
    ]
    df = create_local_df(
        spark, records, "g string, x double, twin double, constant double, y int"
    )
    ratios_df = compute_odds_ratios(df, ["x", "twin", "constant"], "y", ["g"])
    actual = {(row.g, row.feature): row[2:] for row in ratios_df.collect()}

    del groups["one-class"]
    assert len(actual) == 3 * len(groups)
    for name, (xs, ys) in groups.items():
        weight = fit_reference_logistic(
            np.column_stack([(xs - xs.mean()) / xs.std()] * 2), ys
        )[1]
        assert actual[name, "x"] == pytest.approx((np.exp(weight), len(ys)), rel=1e-7)
        assert actual[name, "constant"] == (1.0, len(ys))


def test_extreme_values_do_not_affect_other_groups(spark):
    last_values = {"plain": 1.0, "huge": 1e200, "infinite": np.inf, "null": None}
    records = [
        {"g": name, "x": x, "y": y}
        for name, last_value in last_values.items()
        for x, y in [(0.0, 0), (0.0, 0), (0.0, 1), (last_value, 1)]
    ]
    df = create_local_df(spark, records, "g string, x double, y int")
    ratios_df = compute_odds_ratios(df, ["x"], "y", ["g"])
    expected = np.exp(
        fit_reference_logistic(np.array([-1, -1, -1, 3]) / 3**0.5, [0, 0, 1, 1])[1]
    )
    actual = dict(values(ratios_df, "g", "odds_ratio"))
    assert actual == pytest.approx({"plain": expected, "huge": expected})


def test_high_cardinality_groups_are_fitted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(logistic, "CHUNK_ENTRIES", 1 << 20)
    feature_exprs = [f"double(id % 2) AS {name}" for name in FEATURES]
    df = spark.range(20_000).selectExpr("id DIV 2 AS g", "id % 2 AS y", *feature_exprs)
    ratios_df = (
        compute_odds_ratios(df, FEATURES, "y", ["g"])
        .groupBy(F.round("odds_ratio", 6))
        .count()
    )
    expected = np.exp(fit_reference_logistic([[-1] * 11, [1] * 11], [0, 1])[1])
    assert ratios_df.collect() == [(round(expected, 6), 110_000)]


def test_recalibration_fits_log_odds_per_model_version(spark):
    raw_scores = np.array([0.0, 0.1, 0.3, 0.3, 0.6, 0.8, 1.0, 0.45])
    labels = [0, 0, 1, 0, 0, 1, 1]
    df = union_by_name(
        [
            scores(spark, raw_scores, [*labels, None]),
            scores(spark, [0.2], [1], model_version="2"),
        ]
    )
    calibrated_df = recalibrate(df, ["model_version"], TARGET)
    actual = values(
        calibrated_df, "model_version", "customer_id", "calibrated_probability"
    )

    clipped = raw_scores.clip(1e-6, 0.999999)
    log_odds = np.log(clipped / (1 - clipped))
    intercept, slope = fit_reference_logistic(log_odds[:-1], labels)
    expected = 1 / (1 + np.exp(-slope * log_odds - intercept))
    assert [row[2] for row in actual] == pytest.approx([*expected, 0.2], abs=1e-7)


def test_tree_model_round_trips_and_scores_from_nodes(spark, tmp_path):
    nodes = (
        TreeNode(4, 1, "b", 1.0),
        TreeNode(4, 2, leaf=-1.0),
        TreeNode(4, 3, "a", 0.5),
        TreeNode(4, 6, leaf=2.0),
        TreeNode(4, 7, leaf=3.0),
        TreeNode(9, 1, leaf=0.25),
    )
    model = Model(("a", "b"), 0.5, (1.0, 0.0), nodes)
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model

    inputs = [{"a": a, "b": b} for a, b in [(0, 1.0), (0, 1.5), (1, 1.5), (0, None)]]
    scored_df = create_local_df(spark, inputs, "b double, a int").select(
        probability(model)
    )
    *actual, null_input_score = [row[0] for row in scored_df.collect()]
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array([-0.25, 2.75, 4.75]))))
    assert null_input_score is None


def test_boosting_learns_nonlinear_interaction(spark):
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "id", "rand(1) AS a", "rand(20) AS b", "1 AS flat"
    )
    df = df.selectExpr("*", "int((a > 0.3) != (b > 0.6)) AS y")
    model = BoostedTrees().fit(df.where("id < 4000"), ["a", "b", "flat"], "y")
    assert len({node.tree_no for node in model.tree_nodes}) == 200
    assert max(node.node_no for node in model.tree_nodes) < 2**4
    assert "flat" not in {node.feature for node in model.tree_nodes}
    holdout_df = df.where("id >= 4000")
    assert (
        holdout_df.where((probability(model) >= 0.5) == (col("y") == 1)).count()
        > 0.96 * 2000
    )


def test_bin_edges_separate_rare_and_common_values(spark):
    feature_exprs = [
        "int(id > 0) AS flag",
        "id AS even",
        "least(id, 30) AS capped",
        "7 AS flat",
    ]
    df = spark.range(10_000).selectExpr(*feature_exprs)
    bin_edges = compute_bin_edges(df, df.columns, bins=4)
    assert [list(edges) for edges in bin_edges] == [[0], [2499, 4999, 7499], [29], []]


@pytest.mark.parametrize("flag", ["int(id % 40 = 0)", "int(id % 40 > 0)"])
def test_each_tree_fits_residuals_on_all_rows(spark, flag):
    label_expr = "int(if(id % 40 = 0, id % 400 > 0, id % 40 = 1))"
    df = spark.range(4000).selectExpr("id", f"{flag} AS x", f"{label_expr} AS y")
    model = BoostedTrees().fit(df, ["x"], "y")
    sizes = np.array([100, 3900])
    positives = np.array([90, 100])
    log_odds = np.log(190 / 3810)
    for _ in range(3):
        fitted = sigmoid(log_odds)
        newton_step = (positives - sizes * fitted) / (
            sizes * fitted * (1 - fitted) + 10
        )
        log_odds = log_odds + 0.1 * newton_step.clip(-2, 2)
    truncated_model = replace(
        model, tree_nodes=tuple(node for node in model.tree_nodes if node.tree_no < 3)
    )
    scored_df = (
        df.where("id < 2")
        .orderBy("id")
        .select(probability(truncated_model), probability(model))
    )
    truncated_scores, full_scores = zip(*scored_df.collect())
    assert truncated_scores == pytest.approx(sigmoid(log_odds), abs=1e-5)
    assert full_scores == pytest.approx(positives / sizes, abs=0.12)


def test_boosting_does_not_overshoot_on_imbalanced_labels(spark):
    df = spark.range(50_000).selectExpr("id", "int(id < 2000) AS x")
    df = df.selectExpr("*", "int(rand(3) < if(x = 1, 0.5, 0.001)) AS y")
    model = BoostedTrees(trees=100).fit(df, ["x"], "y")
    for _, observed, predicted in (
        df.groupBy("x").agg(avg("y"), avg(probability(model))).collect()
    ):
        assert predicted == pytest.approx(observed, rel=0.3)


def test_boosting_is_independent_of_partitioning(spark, medium_snapshot, monkeypatch):
    def fit(input_df):
        return BoostedTrees(trees=8).fit(input_df, FEATURES, TARGET.label)

    df = Snapshot(spark, medium_snapshot).labelled_training()
    baseline_model = fit(df)
    monkeypatch.setattr(summing, "MAX_TASK_ROWS", 1000)
    monkeypatch.setattr(boosting, "CARRIED_TREES", 3)
    assert (
        fit(df.repartition(5, "tenure").sortWithinPartitions("spend_delta"))
        == baseline_model
    )


def test_boosting_aggregates_histograms_across_partitions_for_small_input(
    spark, monkeypatch
):
    partition_counts = []
    original_sum = summing.TrainingBlocks.sum

    def spy_sum(blocks, *args):
        partition_counts.append(
            blocks.frame.select(spark_partition_id()).distinct().count()
        )
        return original_sum(blocks, *args)

    monkeypatch.setattr(summing.TrainingBlocks, "sum", spy_sum)
    df = spark.range(80_000).selectExpr("id % 10 AS x", "int(id % 10 > 6) AS y")
    BoostedTrees(trees=2, depth=1).fit(df, ["x"], "y")
    assert len(partition_counts) == 2 and min(partition_counts) > 1


@pytest.mark.parametrize("kind", [LogisticRegression, GBTClassifier])
def test_converted_spark_model_matches_original_scores(spark, small_snapshot, kind):
    df = Snapshot(spark, small_snapshot).labelled_training()
    estimator = kind(maxIter=3, labelCol=TARGET.label)
    adapter = SparkEstimator(estimator)
    assert adapter.parameters["maxIter"] == 3
    converted_score = probability(adapter.fit(df, FEATURES, TARGET.label))
    assembled_df = assemble_features(df)
    scored_df = estimator.fit(assembled_df).transform(assembled_df)
    abs_diff = F.abs(vector_to_array("probability")[1] - converted_score)
    assert scored_df.agg(F.max(abs_diff)).first()[0] < 1e-12


@pytest.mark.parametrize("learner", [LogisticEstimator(), BoostedTrees()])
@pytest.mark.parametrize("label", ["1", "int(NULL)"])
def test_fit_returns_none_without_both_classes(spark, learner, label):
    df = spark.range(5).selectExpr("id", "double(id) AS x", f"{label} AS y")
    assert learner.fit(df, ["x"], "y") is None


def test_both_models_generalize_to_holdout_batches(spark, medium_snapshot):
    boosted_pdf = training.fit_boosted_trees(spark, medium_snapshot).toPandas()
    assert boosted_pdf.churn_probability.between(0, 1).all()
    labels_pdf = boosted_pdf.drop(columns="churn_probability")
    logistic_pdf = (
        training.fit_logistic(spark, medium_snapshot).toPandas().merge(labels_pdf)
    )
    assert len(logistic_pdf) == len(boosted_pdf)

    def brier_score(pdf):
        return ((pdf.churn_probability - pdf.churn_label) ** 2).mean()

    assert roc_auc(logistic_pdf.dropna()) > 0.77
    assert roc_auc(boosted_pdf.dropna()) > roc_auc(logistic_pdf.dropna()) - 0.02
    assert brier_score(boosted_pdf) < brier_score(logistic_pdf) + 0.01
