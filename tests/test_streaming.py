"""Tests for streaming jobs under failures, restarts, replays and late-arriving data."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway import CHURN
from sluiceway.plans.jobs import monitor_late_labels, refine_batches
from sluiceway.plans.monitor import monitor_batches
from sluiceway.presets.churn import TELCO_HEADERS
from sluiceway.sources.batches import BatchTable
from sluiceway.sources.keyed import KeyedTable
from sluiceway.sources.snapshot import TABLE_SCHEMAS
from sluiceway.streaming import labels, monitors
from sluiceway.streaming.ingest import StreamingIngest
from sluiceway.streaming.running import stream_reader
from sluiceway.streaming.scoring import ScoringDeployment
from tests.builders import (
    CSV_HEADER,
    MODEL_NAME,
    NOON,
    make_csv_line,
    publish_model,
    get_statuses,
    table,
    make_tenure_model,
    values,
    write_file,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a table's directory and reads it as a stream."""

    def append_and_read_stream(table_name, *rows):
        table_dir = str(tmp_path / table_name)
        table(spark, table_name, *rows).write.mode("append").parquet(table_dir)
        return stream_reader(spark, TABLE_SCHEMAS[table_name]).parquet(table_dir)

    return append_and_read_stream


def test_files_are_ingested_exactly_once_after_crash(
    lake, tmp_path, monkeypatch, configure
):
    def failing_put(df, micro_batch_id):
        raise OSError("stopped after the Bronze write")

    configure("spark.sql.files.maxPartitionBytes", "256")
    landing_dir = tmp_path / "watched"
    write_file(
        landing_dir / "b1/a.csv",
        CSV_HEADER,
        make_csv_line("C1"),
        "",
        make_csv_line("C1"),
        CSV_HEADER,
        "short",
    )
    write_file(landing_dir / "b1/wider.csv", f"{CSV_HEADER},", make_csv_line("C2"))
    write_file(landing_dir / "b1/other.csv", "other", "1")
    write_file(landing_dir / "bad id/a.csv", CSV_HEADER, make_csv_line("C4"))
    job = StreamingIngest(lake, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.refused, "put", failing_put)
        job.catch_up(str(landing_dir))
    job.catch_up(str(landing_dir))

    write_file(landing_dir / "b2/old.csv", CSV_HEADER, make_csv_line("C3"))
    os.utime(landing_dir / "b2/old.csv", (86_400, 86_400))
    job.catch_up(str(landing_dir))
    job.catch_up(str(landing_dir))
    assert values(lake.bronze.read(), "batch_id", "customer_id") == [
        ("b1", "C1"),
        ("b1", "C1"),
        ("b1", "customer_id"),
        ("b1", "short"),
        ("b2", "C3"),
    ]
    assert values(job.refused.read(), "header") == [
        CSV_HEADER,
        f"{CSV_HEADER},",
        "other",
    ]


def test_backlog_is_ingested_in_bounded_micro_batches_and_refined(lake, tmp_path):
    header = ",".join(TELCO_HEADERS)
    landing_dir = tmp_path / "watched"
    write_file(landing_dir / "b1/a.csv", header, make_csv_line("C1"))
    write_file(
        landing_dir / "b1/b.csv", header, make_csv_line("C1"), make_csv_line("C2")
    )
    write_file(landing_dir / "b2/a.csv", header, make_csv_line("C1"), "\t")
    StreamingIngest(lake, str(tmp_path / "job"), renames=TELCO_HEADERS).catch_up(
        str(landing_dir), 1
    )
    assert len({commit.increment for commit in lake.bronze.latest()}) == 3
    report = refine_batches(lake, ["b1", "b2"])
    assert get_statuses(report) == {"b1": "featured", "b2": "silver_rejected"}
    assert values(lake.gold.read(), "customer_id") == ["C1", "C2"]


def test_streamed_predictions_are_monitored_after_labels_arrive(
    spark, lake, tmp_path, arrive
):
    rows = [{}, {"customer_id": "C2", "tenure": 20, "churn_label": None}]
    for _ in range(2):
        lake.gold.write(table(spark, "gold_features", *rows), ["b1"])
    publish_model(lake.registry, "1", make_tenure_model(1.0, intercept=-10.0))
    deployment = ScoringDeployment(lake, str(tmp_path / "serving"))
    deployment.pin(MODEL_NAME, "production")
    for row in rows:
        deployment.catch_up(arrive("gold_features", row))
    assert monitor_batches(lake, ["b1"])["b1"].status == "unlabelled"
    result = monitor_late_labels(
        lake, table(spark, "churn_outcomes", {"customer_id": "C2"})
    )["b1"]
    details = [
        result.facts[name] for name in ("scored_rows", "gold_version", "roc_auc")
    ]
    assert (result.status, details) == ("passed", [2, 1, 1.0])


def test_micro_batch_with_mixed_batch_ids_writes_one_file_per_batch(
    spark, lake, tmp_path
):
    rows = [{"batch_id": f"b{n % 20}", "customer_id": f"C{n}"} for n in range(200)]
    features_df = table(spark, "gold_features", *rows)
    source_dir = str(tmp_path / "mixed")
    features_df.repartition(4).write.parquet(source_dir)
    publish_model(lake.registry, "1", make_tenure_model(1.0, 0.0))
    deployment = ScoringDeployment(lake, str(tmp_path / "serving"))
    deployment.pin(MODEL_NAME, "production")
    deployment.catch_up(spark.readStream.schema(features_df.schema).parquet(source_dir))
    predictions_df = lake.predictions.read()
    assert (predictions_df.count(), len(predictions_df.inputFiles())) == (200, 20)


def test_deployment_keeps_pinned_version_when_alias_changes(lake, tmp_path, arrive):
    root = str(tmp_path / "serving")
    assert ScoringDeployment(lake, root).pin(MODEL_NAME, "production") is None
    for version, intercept in (("1", 0.0), ("2", 5.0)):
        publish_model(lake.registry, version, make_tenure_model(1.0, intercept))
        deployment = ScoringDeployment(lake, root)
        deployment.pin(MODEL_NAME, "production")
        deployment.catch_up(arrive("gold_features", {"customer_id": f"C{version}"}))
    columns = ["customer_id", "model_version", "churn_probability", "churn_prediction"]
    actual = values(lake.predictions.read(), *columns)
    assert actual == [("C1", "1", 0.5, 1), ("C2", "1", 0.5, 1)]


def test_counts_include_late_rows_and_persist_across_restarts(tmp_path, arrive):
    late_row = {"churn": None, "ingest_ts": NOON - timedelta(days=400)}
    for rows in ([{}, {}], [late_row], []):
        stream = arrive("bronze_customers", *rows)
        counts = monitors.count_invalid_rows(stream, CHURN, str(tmp_path / "job"))
    assert values(counts.read(), "row_count", "invalid_rows", "last_ingest_ts") == [
        (3, 1, NOON)
    ]


def test_replayed_micro_batch_is_counted_once(tmp_path, arrive, monkeypatch):
    original_merge = KeyedTable.merge

    def merge_and_crash(self, updates_df):
        original_merge(self, updates_df)
        raise OSError("stopped before the stream recorded its progress")

    stream = arrive("bronze_customers", {}, {"churn": None})
    root = str(tmp_path / "job")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_and_crash)
        monitors.count_invalid_rows(stream, CHURN, root)
    counts = monitors.count_invalid_rows(stream, CHURN, root)
    assert len(set(values(counts.levels.log.read(), "write_id"))) == 2
    assert values(counts.read(), "row_count", "invalid_rows") == [(2, 1)]


def test_label_upsert_ignores_stale_and_invalid_outcomes(tmp_path, arrive):
    stale_row = {"outcome_id": 9, "churn": "No", "observed_ts": NOON - timedelta(1)}
    invalid_row = {"outcome_id": 10, "churn": "?", "observed_ts": NOON + timedelta(1)}
    for rows in (
        [{"churn": "no"}, {"outcome_id": 2}],
        [stale_row, invalid_row, {"customer_id": None}],
    ):
        stream = arrive("churn_outcomes", *rows)
        current_labels = labels.upsert_labels(stream, CHURN, str(tmp_path / "job"))
    assert values(
        current_labels.read(), "customer_id", "churn_label", "outcome_id"
    ) == [("C1", 1, 2)]


def test_feedback_join_matches_once_regardless_of_arrival_order(tmp_path, arrive):
    deadline = NOON + timedelta(days=45)
    tick = timedelta(microseconds=1)
    early_outcome = {"outcome_id": 2, "customer_id": "C2", "churn": "No"}
    boundary_outcomes = [
        {"outcome_id": 3, "sent_ts": deadline},
        {"outcome_id": 4, "sent_ts": deadline + tick},
        {"outcome_id": 5, "sent_ts": NOON - tick},
    ]
    arrivals = [
        ([{}], [{}, {}, early_outcome]),
        ([{"customer_id": "C2"}], [{}, *boundary_outcomes]),
    ]
    for predictions, outcomes in arrivals:
        streams = arrive("predictions", *predictions), arrive(
            "churn_outcomes", *outcomes
        )
        matches = labels.join_feedback(*streams, CHURN, str(tmp_path / "job"))
    assert values(matches.read(), "outcome_id", "correct") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_feedback_join_scans_only_batches_in_current_micro_batch(
    tmp_path, arrive, monkeypatch
):
    def run_feedback_join(predictions, outcomes):
        streams = arrive("predictions", *predictions), arrive(
            "churn_outcomes", *outcomes
        )
        return labels.join_feedback(*streams, CHURN, str(tmp_path / "job"))

    def scan_and_record(batch_table, commits):
        scanned_batch_ids.update(
            values(original_scan(batch_table, commits), "batch_id")
        )
        return original_scan(batch_table, commits)

    def extend_and_crash(*args):
        original_extend(*args)
        raise OSError("stopped with half of the increment stored")

    scanned_batch_ids = set()
    original_scan = BatchTable.scan
    original_extend = BatchTable.extend
    run_feedback_join(
        [{}, {"batch_id": "b2"}], [{}, {"outcome_id": 2, "batch_id": "no/such id"}]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "scan", scan_and_record)
        patch.setattr(BatchTable, "extend", extend_and_crash)
        run_feedback_join([], [{"outcome_id": 3, "batch_id": "b2"}])
    assert scanned_batch_ids == {"b2"}
    assert values(run_feedback_join([], []).read(), "outcome_id") == [1, 3]
