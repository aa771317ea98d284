"""Tests for reusing earlier monitoring results when labels arrive late. All data is synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from sluiceway.operators import monitoring
from sluiceway.plans import upkeep
from sluiceway.plans.jobs import monitor_late_labels
from sluiceway.plans.monitor import monitor_batches
from sluiceway.presets.churn import FEATURES
from sluiceway.queries.streams import deferred_monitoring_job
from tests.builders import publish_model, get_statuses, table, make_tenure_model, values


def write_rows(batch_table, table_name, *rows):
    batch_table.write(
        table(batch_table.spark, table_name, *rows),
        [row.get("batch_id", "b1") for row in rows],
    )


def test_deferred_job_reads_lineage_features_and_batch_sizes_once(
    spark, small_snapshot, monkeypatch
):
    def spy_on(module, name):
        monkeypatch.setattr(module, name, spy := Mock(wraps=getattr(module, name)))
        return spy.call_args_list

    lineage_calls = spy_on(monitoring, "check_lineage")
    join_calls = spy_on(monitoring, "with_gold")
    batch_size_calls = spy_on(upkeep, "batch_sizes")
    assert set(values(deferred_monitoring_job(spark, small_snapshot), "check_no")) == {
        1,
        2,
    }
    assert len(lineage_calls) == 1
    assert [call.args[-1] for call in join_calls] == [FEATURES, []]
    assert not any(
        "/gold/" in path
        for call in batch_size_calls
        for path in call.args[0].inputFiles()
    )


def test_recheck_of_edge_case_batches_matches_full_recompute(spark, lake):
    publish_model(lake.registry, "1", make_tenure_model(1.0))
    predictions = [
        {"batch_id": "mixed"},
        {"batch_id": "mixed", "customer_id": None, "gold_version": 1},
        {"batch_id": "unprofiled", "model_version": "2"},
        {"batch_id": "orphan", "customer_id": "C2"},
        {"batch_id": "waiting", "customer_id": "C2"},
        {"batch_id": "twice"},
        {"batch_id": "twice"},
        {"batch_id": "twice", "customer_id": None},
        {"batch_id": "unchanged"},
    ]
    batch_ids = [
        "mixed",
        "unprofiled",
        "orphan",
        "waiting",
        "twice",
        "twice",
        "unscored",
    ]
    outcomes = [{"batch_id": batch_id} for batch_id in batch_ids]
    outcomes.append({"batch_id": "twice", "customer_id": None})
    unlabelled = {"batch_id": "waiting", "customer_id": "C2", "churn_label": None}
    gold_rows = [
        row | {"tenure": 7}
        for row in (*outcomes, unlabelled, {"batch_id": "unchanged"})
    ]
    write_rows(lake.predictions, "predictions", *predictions)
    write_rows(lake.gold, "gold_features", *gold_rows)

    first_report = monitor_batches(lake, [*batch_ids, "unchanged"])
    second_report = monitor_late_labels(
        lake, table(spark, "churn_outcomes", *outcomes), earlier=first_report
    )
    assert get_statuses(second_report) == {
        "mixed": "mixed_lineage",
        "unprofiled": "bad_profile",
        "orphan": "no_matches",
        "waiting": "unlabelled",
        "twice": "breached",
    }
    assert list(second_report) == list(monitor_batches(lake, second_report.batch_ids))
    # The first check evaluates two batches and the recheck one; the full recompute only
    # duplicates the last six rows.
    history_df = lake.monitoring.read().drop("monitored_ts")
    assert (history_df.count(), history_df.distinct().count()) == (24, 18)
    assert values(lake.gold.read(["unscored"]), "churn_label") == [1]
    assert not list(
        monitor_late_labels(lake, table(spark, "churn_outcomes"), earlier=second_report)
    )


@pytest.mark.parametrize(
    "checked, written, change, fact, expected",
    [
        ("b1", "gold_features", {"tenure": 50}, "worst_feature", "tenure"),
        ("b1", "predictions", {"gold_version": 3}, "gold_version", 3),
        ("b2", "predictions", {"gold_version": 3}, "gold_version", 3),
    ],
)
def test_earlier_report_is_not_reused_when_inputs_differ(
    spark, lake, checked, written, change, fact, expected
):
    publish_model(lake.registry, "1", make_tenure_model(1.0))
    tables = {"gold_features": lake.gold, "predictions": lake.predictions}
    for table_name, batch_table in tables.items():
        write_rows(batch_table, table_name, {}, {"batch_id": "b2"})
    first_report = monitor_batches(lake, [checked])
    write_rows(tables[written], written, change)
    second_report = monitor_late_labels(
        lake, table(spark, "churn_outcomes", {}), earlier=first_report
    )
    assert second_report["b1"].facts[fact] == expected
