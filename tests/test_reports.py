"""Tests for report queries, using small synthetic datasets and hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from sluiceway.presets.churn import FEATURES
from sluiceway.queries.catalog import QUERIES
from tests.builders import CSV_HEADER, MODEL_NAME, NOON, table, make_tenure_model

TICK = timedelta(microseconds=1)
VERSION_1 = {"model_name": MODEL_NAME, "model_version": "1"}
FILE_METADATA = {
    "source_file": "a.csv",
    "source_modified_ts": NOON,
    "source_size": 1,
    "batch_id": "b1",
}
FILE_METADATA |= {"environment": "prod", "input_role": "scoring", "ingested_ts": NOON}


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the selected columns."""

    def assert_query_result(query_name, columns, expected, **tables):
        for name, rows in tables.items():
            pq.write_table(
                table(spark, name, *rows).toArrow(), tmp_path / f"{name}.parquet"
            )
        actual = (
            QUERIES[query_name](spark, str(tmp_path)).select(*columns.split()).collect()
        )
        assert sorted(map(rounded, actual), key=repr) == sorted(
            map(rounded, expected), key=repr
        )

    return assert_query_result


def rounded(row):
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in row
    )


def timestamp_at_day(day_offset):
    return NOON + timedelta(day_offset)


def make_predictions(*pairs, **common_fields):
    """Build prediction rows for customers C0, C1, ... from (probability, label) pairs."""
    return [
        {
            "customer_id": f"C{n}",
            "churn_probability": p,
            "churn_prediction": int(p >= 0.5),
        }
        | {"churn_label": label, **common_fields}
        for n, (p, label) in enumerate(pairs)
    ]


def make_alias_events(*events):
    """Build sequentially numbered alias events from (alias, version, timestamp) tuples."""
    return [
        dict(
            zip(["model_alias", "model_version", "event_ts"], event),
            model_name=MODEL_NAME,
            event_seq=n,
        )
        for n, event in enumerate(events)
    ]


def make_landed_rows(file_name, *lines):
    numbered_lines = enumerate(lines, start=1)
    return [
        FILE_METADATA | {"source_file": file_name, "line_no": n, "line_text": line}
        for n, line in numbered_lines
    ]


def test_auc_confidence_intervals(expect):
    # The two positives outrank 100% and 75% of the negatives; the negatives are outranked at the same rates.
    run = {
        "model_name": MODEL_NAME,
        "training_batch_id": "t",
        "split_name": "validation",
    }
    rows = make_predictions(
        (0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), candidate_no=1, **run
    )
    rows += make_predictions((0.9, 1), (0.1, 0), (0.2, 0), candidate_no=2, **run)
    rows.append(rows[0] | {"split_name": "test", "churn_label": 0})
    std_error = math.sqrt(2 * (2 / 64) / 2)
    expected = [(1, 0.875, std_error, 0.875 - 1.96 * std_error), (2, 1.0, None, None)]
    columns = "candidate_no roc_auc standard_error lower_bound"
    expect("holdout_auc_intervals", columns, expected, holdout_scores=rows)


def test_score_psi(expect):
    # One row moves to the adjacent score bin, so two bin proportions swap between 1.5 / 6 and 0.5 / 6.
    score_by_batch = {"a": 1.0, "b": 0.9, "c": 0.89}
    rows = [
        {"batch_id": batch_id, "churn_probability": p}
        for batch_id, p in score_by_batch.items()
    ]
    expected = [("a", None, None), ("b", "a", 0.0), ("c", "b", 2 * math.log(3) / 6)]
    columns = "batch_id previous_batch_id stability_index"
    expect("score_stability", columns, expected, predictions=rows)


def test_release_evidence_uses_gate_state_as_of_scoring_time(expect):
    gate_results = [
        (timestamp_at_day(0), True),
        (timestamp_at_day(1), True),
        (timestamp_at_day(1), False),
    ]
    scored_times = [
        timestamp_at_day(0) - TICK,
        timestamp_at_day(0),
        timestamp_at_day(1) - TICK,
        timestamp_at_day(1),
    ]
    expect(
        "release_evidence_audit",
        "gate_state row_count",
        [("unchecked", 1), ("passed", 2), ("failed", 1)],
        model_metrics=[
            VERSION_1 | {"registered_ts": ts, "gate_passed": passed}
            for ts, passed in gate_results
        ],
        predictions=[{"scored_ts": ts} for ts in scored_times],
    )


def test_alias_lineage_orders_events_by_sequence_not_timestamp(expect):
    events = make_alias_events(
        *[
            ("production", v, timestamp_at_day(n))
            for v, n in [("1", 0), ("2", 5), ("3", 3)]
        ]
    )
    scored_times = [
        timestamp_at_day(0) - TICK,
        timestamp_at_day(0),
        timestamp_at_day(3),
        timestamp_at_day(6),
    ]
    expected = [("none", False, 1), ("1", True, 1), ("3", False, 2)]
    tables = {
        "alias_events": events,
        "predictions": [{"scored_ts": ts} for ts in scored_times],
    }
    expect(
        "alias_lineage_audit", "alias_version consistent row_count", expected, **tables
    )


def test_score_reproduction(expect, monkeypatch):
    monkeypatch.setattr("sluiceway.sources.registry.MODELS_PER_CHUNK", 1)
    rows = make_predictions(
        (0.5, 0), (0.5 + 1e-10, 0), (0.5 + 1e-8, 0), (0.5, 0), (0.5, 0), (0.5, 0)
    )
    rows[1]["model_version"], rows[3]["churn_prediction"], rows[5]["model_version"] = (
        "2",
        0,
        "9",
    )
    findings = ["score_differs", "decision_differs", "no_features", "no_model"]
    constant_model = VERSION_1 | make_tenure_model(0.0).to_record()
    expect(
        "score_reproduction_audit",
        "finding row_count first_customer_id",
        [
            ("reproduced", 2, "C0"),
            *((finding, 1, f"C{n}") for n, finding in enumerate(findings, 2)),
        ],
        predictions=rows,
        gold_features=[{"customer_id": f"C{n}"} for n in range(4)],
        model_versions=[constant_model, constant_model | {"model_version": "2"}],
    )


def test_delayed_label_horizons_use_sent_timestamp(expect):
    outcomes = [
        {"customer_id": "C0", "outcome_id": 1, "sent_ts": timestamp_at_day(21)},
        {"customer_id": "C1", "outcome_id": 2, "sent_ts": timestamp_at_day(21) + TICK},
        {
            "customer_id": "C1",
            "outcome_id": 3,
            "sent_ts": timestamp_at_day(40),
            "churn": " no",
        },
        {
            "customer_id": "C0",
            "outcome_id": 4,
            "sent_ts": timestamp_at_day(41),
            "churn": "?",
        },
    ]
    expect(
        "delayed_label_monitor",
        "horizon_days scored_rows labelled_rows accuracy roc_auc",
        [(21, 2, 1, 1.0, None), (30, 2, 2, 0.5, None), (60, 2, 2, 1.0, 1.0)],
        predictions=make_predictions((0.8, None), (0.2, None), (0.9, 0)),
        churn_outcomes=outcomes * 2,
    )


def test_fairness_review_uses_gold_labels(expect):
    customers = [(0, 1), (0, 0), (0, 0), (1, 0), (1, 0), (1, None)]
    expect(
        "fairness_review",
        "senior_citizen true_positive_rate false_positive_rate roc_auc positive_rate_ratio",
        [(0, 1.0, 0.5, 0.75, 1.0), (1, None, 0.5, None, 0.75)],
        predictions=make_predictions(*[(p, 1) for p in (0.6, 0.6, 0.1, 0.5, 0.1, 0.9)]),
        gold_features=[
            {"customer_id": f"C{n}", "senior_citizen": senior, "churn_label": label}
            for n, (senior, label) in enumerate(customers)
        ],
    )


def test_deciles_break_ties_by_customer_id(expect):
    rows = make_predictions((0.5, 0), (0.5, 1), (0.9, 1), (0.1, 0), (1.0, None))
    expected = [(1, 2.0, 0.5), (3, 0.0, 0.5), (6, 2.0, 1.0), (8, 0.0, 1.0)]
    expect("risk_decile_lift", "decile lift captured_share", expected, predictions=rows)


def test_best_f1_breaks_ties_by_highest_threshold(expect):
    rows = make_predictions((0.9, 1), (0.4, 0), (0.4, 0), (0.4, 1), (0.95, None))
    expect(
        "best_f1_threshold",
        "best_threshold flagged f1",
        [(0.9, 1, 2 / 3)],
        predictions=rows,
    )


def test_calibration_bins_include_lower_bound(expect):
    rows = make_predictions((0.0, 0), (0.1, 1), (0.9, 0), (1.0, 1), (0.5, None))
    expected = [(0, 0.0, 0.0, 0.0), (1, 0.1, 1.0, 0.81), (9, 0.95, 0.5, 0.405)]
    columns = "bin_no mean_probability churn_rate brier_score"
    expect("calibration_report", columns, expected, predictions=rows)


def test_risk_migration_is_partitioned_by_environment(expect):
    rows = [
        {"batch_id": "a"},
        {"batch_id": "b", "churn_prediction": 1},
        {"batch_id": "c", "environment": "dev"},
        {"batch_id": "0", "scored_ts": timestamp_at_day(1), "model_version": "2"},
    ]
    expected = [("b", "a", False), ("0", "b", True)]
    expect(
        "risk_migration",
        "batch_id previous_batch_id model_changed",
        expected,
        predictions=rows,
    )


def test_champion_challenger_backtest(expect):
    models = {"1": make_tenure_model(0.0), "2": make_tenure_model(1.0, intercept=-1.0)}
    expect(
        "champion_challenger_backtest",
        "row_count changed_decisions production_roc_auc staging_roc_auc production_f1 staging_f1",
        [(3, 1, 0.5, 1.0, 0.5, 2 / 3)],
        gold_features=[
            {"tenure": n, "churn_label": y} for n, y in enumerate([0, 0, 1, None])
        ],
        model_versions=[
            VERSION_1 | model.to_record() | {"model_version": version}
            for version, model in models.items()
        ],
        alias_events=make_alias_events(
            ("production", "1", NOON), ("staging", "2", NOON)
        ),
    )


def test_segment_churn_rates(expect):
    rows = [
        {"is_fiber": 1, "churn_label": 1},
        {"is_fiber": 1},
        {},
        {},
        {"churn_label": None},
    ]
    # The overall segment, the tenure bucket and the five other flags each cover all labelled rows.
    expected = [
        ("1", 2, 2.0),
        ("0", 2, 0.0),
        *((v, 4, 1.0) for v in ["all", "0-6m", *"00000"]),
    ]
    expect(
        "segment_churn_rates",
        "segment_value row_count lift",
        expected,
        gold_features=rows,
    )


def test_overlap_is_not_inflated_by_duplicate_training_rows(expect):
    training_rows = [
        {"customer_id": key, "input_role": "training"} for key in ("C1", "C1", "C2")
    ]
    rows = [
        *training_rows,
        {},
        {"customer_id": "C2", "tenure": 1},
        {"customer_id": "C3"},
    ]
    columns = "row_count known_customers identical_rows identical_share"
    expect("train_score_overlap", columns, [(3, 2, 1, 1 / 3)], gold_features=rows)


def test_duplicate_ingestion_requires_two_batches_in_same_scope(expect):
    variants = [
        {"input_role": "training"},
        {"source_size": 2},
        {"ingested_ts": timestamp_at_day(-1)},
    ]
    ledger = [
        FILE_METADATA,
        FILE_METADATA,
        *(FILE_METADATA | {"batch_id": "b2"} | overrides for overrides in variants),
    ]
    columns = "batch_count ledger_rows first_batch_id last_ingested_ts"
    expect(
        "ledger_double_use_audit",
        columns,
        [(2, 3, "b2", NOON)],
        ingestion_ledger=ledger,
    )


def test_reconciliation_covers_only_batches_in_bronze(expect):
    expect(
        "bronze_ledger_reconcile",
        "source_file bronze_rows ledger_rows file_state",
        [
            ("a.csv", 2, 1, "ok"),
            ("b.csv", 1, 0, "not_logged"),
            ("c.csv", 0, 1, "not_stored"),
        ],
        bronze_customers=[{}, {}, {"source_file": "b.csv"}],
        ingestion_ledger=[
            FILE_METADATA,
            FILE_METADATA | {"source_file": "c.csv"},
            FILE_METADATA | {"batch_id": "gone"},
        ],
    )


def test_unknown_values(expect):
    unknown_row = {"contract": "Forever", "tech_support": "yes"}
    rows = [
        unknown_row,
        unknown_row | {"batch_id": "b2"},
        {"contract": " one YEAR", "tech_support": None},
        unknown_row,
    ]
    expected = [("contract", "Forever", 3, 2), ("tech_support", "yes", 3, 2)]
    columns = "column_name raw_value row_count batch_count"
    expect("unknown_values", columns, expected, bronze_customers=rows)


def test_duplicate_summary_counts_only_valid_rows(expect):
    rows = [
        {"customer_id": f"K{n}", "tenure": tenure} for n in range(6) for tenure in "12"
    ]
    rows += [{}, {}, {"tenure": "12.0"}, {"tenure": "x"}]
    rows += [{"customer_id": "C2"}, {"customer_id": " "}]
    columns = "customers repeated_customers surplus_rows max_copies conflict_sample"
    expected = [(8, 7, 8, 3, "K0, K1, K2, K3, K4")]
    expect("duplicate_summary", columns, expected, bronze_customers=rows)


def test_file_manifest_reports_each_ledger_state(expect):
    ledger_overrides = {
        "seen": {"batch_id": "b0"},
        "retry": {},
        "replaced": {"source_size": 2},
    }
    lines = [
        line
        for name in [*ledger_overrides, "new"]
        for line in make_landed_rows(name, "h", "\t", " ", "x")
    ]
    expect(
        "file_manifest",
        "source_file data_rows ledger_state",
        [(name, 2, name) for name in [*ledger_overrides, "new"]],
        landed_lines=lines + make_landed_rows("bare", "h", ""),
        ingestion_ledger=[
            FILE_METADATA | {"source_file": name} | fields
            for name, fields in ledger_overrides.items()
        ],
    )


def test_required_columns_are_case_sensitive(expect):
    lines = make_landed_rows("a", f"z,{CSV_HEADER},b") + make_landed_rows(
        "b", CSV_HEADER.replace("tenure", "Tenure"), CSV_HEADER
    )
    expected = [("", "b,z", True), ("tenure", "Tenure", False)]
    columns = "missing_columns extra_columns passed"
    expect("gate_required_columns", columns, expected, landed_lines=lines)


def test_profile_requires_each_feature_exactly_once(expect):
    features_by_version = {
        "1": FEATURES,
        "2": [*FEATURES[2:], FEATURES[2], "other"],
        "3": [],
    }
    versions = [
        VERSION_1 | {"model_version": version} for version in features_by_version
    ]
    expect(
        "gate_profile_complete",
        "model_version profile_rows missing_features repeated_features unknown_features passed",
        [
            ("1", 11, 0, 0, 0, True),
            ("2", 11, 2, 1, 1, False),
            ("3", 0, 11, 0, 0, False),
        ],
        model_versions=versions,
        training_profiles=[
            v | {"feature": name}
            for v in versions
            for name in features_by_version[v["model_version"]]
        ],
    )


def test_null_features_are_counted_per_customer_in_valid_batches(expect):
    rows = [*[{"tech_support": None}] * 2, {"customer_id": "C2"}, {"batch_id": "b2"}]
    rows += [{"batch_id": "b3"}, {"batch_id": "b3", "tenure": "x"}]
    columns = "batch_id row_count null_has_tech_support passed"
    expected = [("b1", 2, 1, False), ("b2", 1, 0, True)]
    expect("gate_feature_nulls", columns, expected, bronze_customers=rows)


def test_weekly_feature_shift_threshold_is_inclusive(expect):
    monday = NOON.replace(hour=0)
    rows = [
        {"tenure": 1, "ingest_ts": monday},
        {"tenure": 3},
        {"input_role": "training"},
    ]
    rows.append({"tenure": 3, "ingest_ts": monday - TICK})
    shift_by_week = {date(2025, 3, 3): 1.0, date(2025, 2, 24): 1.5}
    baseline = VERSION_1 | {"training_mean": 0.0, "training_stddev": 2.0}
    expect(
        "stream_feature_shift",
        "week_start mean_shift passed",
        [
            (week, s, s <= 1)
            for week, shift in shift_by_week.items()
            for s in [shift, *[0.0] * 10]
        ],
        gold_features=rows,
        alias_events=make_alias_events(("production", "1", NOON)),
        training_profiles=[baseline | {"feature": name} for name in FEATURES],
    )
