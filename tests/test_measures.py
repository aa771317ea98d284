"""Tests of ranking metrics, drift and sketches against brute-force references.

Covers ties, tightly clustered scores and single-class groups.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from sluiceway.operators import curves, decisions, drift, ordering, profiles
from sluiceway.operators.picking import salted_join
from sluiceway.presets.churn import TARGET
from sluiceway.runtime import create_local_df, union_by_name
from tests.builders import NOON, make_bronze_df, scores, table, values
from tests.exact import curve_areas

GROUP_COLUMNS = ["batch_id"]


@pytest.fixture(scope="module")
def cohorts():
    rng = np.random.default_rng(7)
    risk = rng.random(6000)
    labels = (rng.random(6000) < risk).astype(int)
    return {
        "smooth": (risk, labels),
        "one-tie": (np.where(rng.random(6000) < 0.4, 0.5, risk), labels),
        "crowded": (0.5 + risk * 1e-9, labels),
        "rare": (risk, (rng.random(6000) < risk**300).astype(int)),
        "extremes": (np.rint(risk), labels),
    }


@pytest.fixture(scope="module")
def scored(spark, cohorts):
    return union_by_name(
        scores(spark, *cohort, batch_id=name) for name, cohort in cohorts.items()
    )


def test_ranking_metrics_handle_tied_scores(spark):
    df = scores(spark, [0.9, 0.8, 0.8, 0.5, 0.3, 0.1, 0.7], [1, 0, 1, 0, 1, 0, None])
    metrics = curves.compute_ranking_metrics(df, GROUP_COLUMNS, TARGET).first()
    assert metrics[1:] == pytest.approx((3, 3, 13 / 18, 34 / 45, 143 / 180))


def test_exact_auc_matches_brute_force(scored, cohorts):
    actual = {
        row[0]: row[3:]
        for row in curves.compute_ranking_metrics(
            scored, GROUP_COLUMNS, TARGET
        ).collect()
    }
    for name, cohort in cohorts.items():
        assert actual[name] == pytest.approx(curve_areas(*cohort), abs=1e-12)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_approximate_auc_is_within_tolerance(
    scored, cohorts, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    auc_df = curves.compute_curve_areas(
        curves.coarse_curve(scored, GROUP_COLUMNS, TARGET), GROUP_COLUMNS
    )
    actual = {row.batch_id: row for row in auc_df.collect()}
    for name, (probabilities, labels) in cohorts.items():
        roc_auc, _, pr_auc = curve_areas(probabilities, labels)
        assert (actual[name].positives, actual[name].negatives) == (
            sum(labels),
            sum(1 - labels),
        )
        assert actual[name].roc_auc == pytest.approx(roc_auc, abs=0.001)
        assert actual[name].pr_auc == pytest.approx(pr_auc, abs=0.01)


@pytest.mark.parametrize("curve", [curves.score_curve, curves.coarse_curve])
def test_auc_is_null_when_required_class_is_missing(spark, curve):
    df = union_by_name(
        scores(spark, [0.2, 0.7], [label] * 2, batch_id=str(label))
        for label in (0, 1, None)
    )
    auc_df = curves.compute_curve_areas(curve(df, GROUP_COLUMNS, TARGET), GROUP_COLUMNS)
    assert values(auc_df, "batch_id", "roc_auc", "pr_auc") == [
        ("0", None, None),
        ("1", None, 1.0),
    ]


def test_range_partitions_stay_balanced_for_clustered_scores(scored):
    bounds = ordering.compute_range_bounds(
        scored, GROUP_COLUMNS, col("churn_probability")
    )
    points_df = scored.select(
        *GROUP_COLUMNS, "churn_probability", bounds.cuts.alias("cuts")
    ).distinct()
    bucketed_df = ordering.with_range_index(
        points_df, "churn_probability", "cuts", bounds.size, "range"
    )
    range_sizes = values(bucketed_df.groupBy("range").count(), "count")
    assert max(range_sizes) < sum(range_sizes) / 10


def test_running_totals_match_window_functions_on_ties_and_null_groups(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS g", "id * id % 997 AS v", "id AS n"
    )
    bounds = ordering.compute_range_bounds(df, ["g"], col("v"))
    actual_df = ordering.with_running_totals(df, ["g"], bounds, ["n"])
    expected_df = df.selectExpr(
        "n",
        "sum(n) OVER (PARTITION BY g ORDER BY v) AS n_through",
        "sum(n) OVER (PARTITION BY g ORDER BY v) - sum(n) OVER (PARTITION BY g, v) AS n_before",
        "sum(n) OVER (PARTITION BY g) AS n_total",
    )
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_matches_inner_join(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id % 50) AS k")
    lookup_df = spark.range(40).selectExpr("id AS k", "id * 2 AS v")
    actual_df = salted_join(skewed_df, lookup_df, ["k"], "id")
    assert values(actual_df, "id", "k", "v") == values(
        skewed_df.join(lookup_df, "k"), "id", "k", "v"
    )


def test_probability_equal_to_threshold_is_flagged(spark):
    thresholds = [percent / 100 for percent in range(101)]
    probabilities = np.array(
        [*thresholds, *np.nextafter(thresholds, 0), *np.nextafter(thresholds, 1)]
    )
    sweep_df = decisions.sweep_thresholds(
        scores(spark, probabilities, [1] * 303), GROUP_COLUMNS, TARGET
    )
    expected = {
        percent: (probabilities >= percent / 100).sum() for percent in range(1, 100)
    }
    assert dict(values(sweep_df, "threshold_percent", "flagged")) == expected


@pytest.mark.parametrize("threshold", [0, 1, -0.1, float("nan")])
def test_threshold_must_be_strictly_between_zero_and_one(spark, threshold):
    with pytest.raises(ValueError, match="strictly between"):
        decisions.apply_new_threshold(scores(spark, [], []), TARGET, threshold)


def test_top_risk_limit_is_applied_before_shuffle(scored):
    plan = (
        decisions.top_risk(scored, TARGET)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "20, Partial" in plan


def test_constant_feature_has_exactly_zero_stddev(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1D AS constant", "double(id) AS rising"
    )
    baseline_df = profiles.profile(df, df.columns)
    assert values(baseline_df, "feature", "training_mean", "training_stddev") == [
        ("constant", 0.1, 0.0),
        ("rising", 499.5, pytest.approx(np.arange(1000).std())),
    ]
    assert set(
        values(profiles.standardize(df, df.columns, baseline_df), "constant")
    ) == {0.0}


def test_ks_distance_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    baseline = np.rint(rng.normal(0, 30, 2000))
    batches = {
        "same": baseline,
        "wider": rng.normal(0, 60, 500),
        "above": baseline[:50] + 1000,
        "single": np.array([-0.0]),
    }
    records = [
        {"batch_id": name, "x": x} for name, sample in batches.items() for x in sample
    ]
    scoring_df = create_local_df(spark, records, "batch_id string, x double")
    training_df = scoring_df.filter("batch_id = 'same'")
    actual = dict(
        values(
            drift.ks_distance(scoring_df, training_df, ["x"]), "batch_id", "ks_distance"
        )
    )
    for name, sample in batches.items():
        cdf_diffs = [
            abs((sample <= v).mean() - (baseline <= v).mean())
            for v in [*sample, *baseline]
        ]
        assert actual[name] == pytest.approx(max(cdf_diffs), abs=1e-12)
    assert drift.ks_distance(scoring_df, training_df.limit(0), ["x"]).count() == 0


def test_mean_shift_is_null_for_segment_without_baseline(spark):
    scoring_df = table(spark, "gold_features", {"tenure": 5}, {"tenure_bucket": "49m+"})
    training_df = table(spark, "gold_features", {})
    shifts_df = drift.mean_shift_by_segment(
        scoring_df, training_df, "tenure_bucket", ["tenure"]
    )
    assert values(shifts_df, "tenure_bucket", "mean_shift") == [
        ("0-6m", 0.0),
        ("49m+", None),
    ]


def test_approximate_quantiles_are_within_rank_tolerance(scored, cohorts):
    for row in profiles.compute_feature_quantiles(
        scored, ["churn_probability"], GROUP_COLUMNS
    ).collect():
        sorted_scores = np.sort(cohorts[row.batch_id][0])
        assert (row.row_count, row.min_value, row.max_value) == (
            6000,
            sorted_scores[0],
            sorted_scores[-1],
        )
        for name, quantile in profiles.QUANTILES.items():
            ranks = np.flatnonzero(sorted_scores == row[name]) + 1
            assert np.abs(ranks - quantile * 6000).min() <= 0.005 * 6000 + 1


def test_approximate_distinct_counts_are_within_tolerance_and_skip_blank_ids(spark):
    bulk_ids = [str(number) for number in range(9000)]
    keys_by_week = [[None, " ", ""], ["a", " a", "a"], bulk_ids, ["a", *bulk_ids[:50]]]
    sunday_night = NOON + timedelta(days=6, hours=11)
    rows = [
        {"customer_id": key, "ingest_ts": sunday_night + timedelta(weeks=week)}
        for week, keys in enumerate(keys_by_week)
        for key in keys
    ]
    estimates_df = profiles.estimate_weekly_distinct_keys(
        make_bronze_df(spark, *rows), "customer_id", "ingest_ts"
    )
    actual = sorted(estimates_df.collect())
    assert actual[0].week_start == NOON.date()
    assert [row.row_count for row in actual] == [3, 3, 9000, 51]
    assert [row["keys"] for row in actual] == pytest.approx([0, 2, 9000, 51], rel=0.05)
    assert [row.keys_to_date for row in actual] == pytest.approx(
        [0, 2, 9002, 9002], rel=0.05
    )
