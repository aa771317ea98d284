"""Tests of queries against their reference SQL on synthetically corrupted copies of a snapshot."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluiceway.queries.catalog import QUERIES
from sluiceway.queries.statements import has_statement, build_statement
from sluiceway.sources.snapshot import TABLE_SCHEMAS
from tests.comparing import assert_same_rows, run_statement

# Maps each corruption scenario to (SQL overrides by table, queries it should affect).
SNAPSHOT_CORRUPTIONS = {
    "no production alias or staged trees": (
        {
            "alias_events": "FROM alias_events WHERE model_alias <> 'production'",
            "model_versions": "FROM model_versions WHERE len(tree_nodes) = 0",
        },
        [
            "score_and_monitor_job",
            "score_batch",
            "score_staging_trees",
            "stream_score",
            "champion_challenger_backtest",
            "score_reproduction_audit",
            "alias_lineage_audit",
            "promote_model",
        ],
    ),
    "doubled profiles": (
        {
            "training_profiles": "FROM training_profiles UNION ALL FROM training_profiles"
        },
        ["breach_episodes", "feature_mean_shift", "gate_profile_complete"],
    ),
    "mangled lines": (
        {"landed_lines": """
                SELECT * REPLACE (CASE hash(source_file, line_no) % 16
                    WHEN 0 THEN chr(9)
                    WHEN 1 THEN '  '
                    WHEN 2 THEN ',,'
                    WHEN 3 THEN line_text || ',surplus,'
                    WHEN 4 THEN upper(line_text)
                    WHEN 5 THEN '#' || line_text
                    ELSE line_text
                END AS line_text) FROM landed_lines"""},
        [
            "csv_scan",
            "bronze_ingest",
            "stream_ingest",
            "file_manifest",
            "gate_required_columns",
        ],
    ),
    "tied scores": (
        {
            "predictions": """
                SELECT * REPLACE (floor(churn_probability * 3) / 2 AS churn_probability)
                FROM predictions""",
            "holdout_scores": """
                SELECT * REPLACE (floor(churn_probability * 3) / 2 AS churn_probability)
                FROM holdout_scores WHERE hash(model_name, candidate_no, split_name) % 3 > 0""",
        },
        [
            "risk_decile_lift",
            "best_f1_threshold",
            "top_risk",
            "run_log",
            "register_candidate",
        ],
    ),
    "no training rows": (
        {"gold_features": "FROM gold_features WHERE input_role = 'scoring'"},
        ["standardize_features", "segment_drift", "fit_logistic", "train_and_register"],
    ),
    "no valid batch": (
        {
            "bronze_customers": "SELECT * REPLACE ('Maybe' AS churn) FROM bronze_customers"
        },
        ["silver_validate", "stage_counts_after_restart", "duplicate_summary"],
    ),
}


@pytest.mark.parametrize(
    "damage, name",
    [
        (damage, name)
        for damage, (_, names) in SNAPSHOT_CORRUPTIONS.items()
        for name in names
    ],
)
def test_query_handles_corrupted_snapshot(
    spark, small_snapshot, tmp_path, damage, name
):
    overrides, _ = SNAPSHOT_CORRUPTIONS[damage]
    for table_name in TABLE_SCHEMAS:
        table_path = tmp_path / f"{table_name}.parquet"
        if table_name in overrides:
            pq.write_table(
                run_statement(overrides[table_name], small_snapshot), table_path
            )
        else:
            table_path.symlink_to(Path(small_snapshot, table_path.name).resolve())

    result_df = QUERIES[name](spark, str(tmp_path))
    if has_statement(name):
        assert_same_rows(
            result_df.toArrow(), run_statement(build_statement(name), str(tmp_path))
        )
    else:
        assert result_df.isEmpty()
