"""Test queries with no SQL equivalent against exact single-machine results on a snapshot."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sluiceway.presets.churn import FEATURES, NUMERIC_FEATURES
from sluiceway.queries import evaluation, features, scoring, training
from tests.exact import curve_areas, fit_reference_logistic, sigmoid

KEY_COLUMNS = ["batch_id", "customer_id"]
MODEL_VERSION_COLUMNS = ["model_name", "model_version"]


@pytest.fixture
def read(medium_snapshot):
    return lambda table_name: pd.read_parquet(f"{medium_snapshot}/{table_name}.parquet")


@pytest.fixture
def run(spark, medium_snapshot):
    return (
        lambda query, index: query(spark, medium_snapshot).toPandas().set_index(index)
    )


def compute_z_scores(df, train_df):
    stddevs = train_df[FEATURES].std(ddof=0).where(train_df[FEATURES].nunique() > 1, 1)
    return ((df[FEATURES] - train_df[FEATURES].mean()) / stddevs).to_numpy()


def test_logistic_scores_match_reference_fit(read, run):
    gold_df = read("gold_features").set_index(KEY_COLUMNS)
    train_df = gold_df[gold_df.input_role == "training"].dropna(subset="churn_label")
    intercept, *weights = fit_reference_logistic(
        compute_z_scores(train_df, train_df), train_df.churn_label
    )
    actual = run(training.fit_logistic, KEY_COLUMNS).churn_probability
    assert len(actual) == (gold_df.input_role == "scoring").sum()
    expected = sigmoid(
        intercept + compute_z_scores(gold_df.loc[actual.index], train_df) @ weights
    )
    assert np.abs(actual - expected).max() < 1e-8


def test_odds_ratios_match_per_batch_reference_fit(read, run):
    actual = run(training.logistic_refit_by_batch, ["batch_id", "feature"])
    labelled_df = read("gold_features").dropna(subset="churn_label")
    batches = [
        group
        for group in labelled_df.groupby("batch_id")
        if group[1].churn_label.nunique() == 2
    ]
    assert len(actual) == len(batches) * len(FEATURES)
    for batch_id, batch_df in batches:
        batch_result = actual.loc[batch_id].loc[FEATURES]
        expected = np.exp(
            fit_reference_logistic(
                compute_z_scores(batch_df, batch_df), batch_df.churn_label
            )[1:]
        )
        assert batch_result.odds_ratio.tolist() == pytest.approx(expected, rel=1e-7)
        assert set(batch_result.fitted_rows) == {len(batch_df)}


def test_calibrated_scores_match_reference_fit(read, run):
    actual = run(scoring.recalibrate_scores, KEY_COLUMNS).calibrated_probability
    predictions_df = read("predictions").set_index(KEY_COLUMNS)
    assert len(actual) == len(predictions_df)
    for _, version_df in predictions_df.groupby(MODEL_VERSION_COLUMNS):
        expected = version_df.churn_probability
        has_label = version_df.churn_label.notna()
        if version_df.churn_label.nunique() == 2:
            clipped = expected.clip(0.000001, 0.999999)
            log_odds = np.log(clipped / (1 - clipped))
            intercept, slope = fit_reference_logistic(
                log_odds[has_label], version_df.churn_label[has_label]
            )
            expected = sigmoid(intercept + slope * log_odds)
        assert np.abs(actual.loc[version_df.index] - expected).max() < 1e-8


def test_approx_auc_is_close_to_exact_auc(read, run):
    actual = run(evaluation.approx_curve_areas, MODEL_VERSION_COLUMNS)
    versions = (
        read("predictions").dropna(subset="churn_label").groupby(MODEL_VERSION_COLUMNS)
    )
    assert len(actual) == len(versions)
    for version, version_df in versions:
        assert actual.positives[version] == version_df.churn_label.sum()
        if version_df.churn_label.nunique() == 2:
            roc_auc, _, pr_auc = curve_areas(
                version_df.churn_probability, version_df.churn_label
            )
            assert actual.roc_auc[version] == pytest.approx(roc_auc, abs=0.001)
            assert actual.pr_auc[version] == pytest.approx(pr_auc, abs=0.01)


def test_approx_quantiles_are_within_rank_tolerance(read, run):
    actual = run(features.approx_feature_quantiles, ["batch_id", "feature"])
    for batch_id, batch_df in read("gold_features").groupby("batch_id"):
        for feature in NUMERIC_FEATURES:
            stats = actual.loc[batch_id, feature]
            sorted_values = np.sort(batch_df[feature])
            assert (stats.min_value, stats.max_value) == (
                sorted_values[0],
                sorted_values[-1],
            )
            for value, quantile in (
                (stats.p05, 0.05),
                (stats.p50, 0.5),
                (stats.p95, 0.95),
            ):
                ranks = np.flatnonzero(sorted_values == value) + 1
                assert (
                    np.abs(ranks - quantile * stats.row_count).min()
                    <= 0.005 * len(batch_df) + 1
                )


def test_approx_distinct_customers_is_close_to_exact_count(read, run):
    actual = run(features.approx_distinct_customers, "week_start")
    bronze_df = read("bronze_customers")
    seen_customers = set()
    for week, week_df in bronze_df.groupby(bronze_df.ingest_ts.dt.to_period("W")):
        week_result = actual.loc[week.start_time.date()]
        customers = {key for key in week_df.customer_id.dropna() if key.strip(" ")}
        seen_customers |= customers
        assert week_result.row_count == len(week_df)
        assert week_result.customers == pytest.approx(len(customers), rel=0.05)
        assert week_result.customers_to_date == pytest.approx(
            len(seen_customers), rel=0.05
        )
