"""Schemas of all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sluiceway.contract import LINEAGE_SCHEMA, Contract

LEDGER_SCHEMA = """source_file string, source_modified_ts timestamp_ntz, source_size bigint,
    environment string, input_role string, batch_id string, job_run_id string,
    ingested_ts timestamp_ntz"""

MODEL_SCHEMA = """features array<string>, intercept double, weights array<double>,
    tree_nodes array<struct<tree_no int, node_no int, feature string, cut double, leaf double>>,
    pipeline_id string"""

MODEL_VERSIONS_SCHEMA = f"""model_run_id string, model_name string, model_version string, {MODEL_SCHEMA},
    input_example string, created_ts timestamp_ntz"""

CANDIDATES_SCHEMA = f"""model_name string, training_batch_id string, candidate_no int,
    candidate_name string, {MODEL_SCHEMA}, stored_ts timestamp_ntz"""

ALIAS_EVENTS_SCHEMA = """event_seq bigint, model_name string, model_alias string, model_version string,
    event_ts timestamp_ntz"""

MODEL_METRICS_SCHEMA = """model_name string, model_version string, model_run_id string,
    training_batch_id string, job_run_id string, environment string, validation_roc_auc double,
    test_roc_auc double, test_average_precision double, test_f1 double, champion_roc_auc double,
    gate_passed boolean, gate_results map<string, boolean>, registered_ts timestamp_ntz"""

TRAINING_PROFILES_SCHEMA = """model_name string, model_version string, model_run_id string,
    training_batch_id string, environment string, feature string, training_mean double,
    training_stddev double, training_rows bigint, profiled_ts timestamp_ntz"""

RUN_LOG_SCHEMA = """model_name string, training_batch_id string, candidate_no int, entry_kind string,
    entry_name string, number_value double, text_value string, environment string,
    logged_ts timestamp_ntz"""

PROMOTION_REQUESTS_SCHEMA = """request_id bigint, environment string, model_name string,
    candidate_version string, approved_by string, confirm_token string,
    requested_ts timestamp_ntz"""

PROMOTIONS_SCHEMA = """request_id bigint, environment string, model_name string, promoted_version string,
    previous_version string, approved_by string, model_run_id string, training_batch_id string,
    promoted_ts timestamp_ntz"""

SCORE_LINEAGE_SCHEMA = """batch_id string, job_run_id string, environment string, model_name string,
    model_alias string, model_version string, model_run_id string, gold_version int,
    decision_threshold double, scored_ts timestamp_ntz"""

MONITORING_SCHEMA = f"""metric string, metric_value double, threshold double, threshold_type string,
    passed boolean, scored_rows bigint, {SCORE_LINEAGE_SCHEMA}, monitored_ts timestamp_ntz"""


def bronze(contract: Contract) -> str:
    """Return the Bronze schema: raw strings and lineage. Stored batches may have extra columns."""
    return ", ".join(
        [*[f"`{name}` string" for name in contract.raw_columns], LINEAGE_SCHEMA]
    )


def quarantine(contract: Contract) -> str:
    """Return the quarantine schema: Bronze columns, the rejection reason and the first failed rule.

    The reason is ``conflict`` or ``invalid``. The rule applies to invalid rows.
    """
    return f"{bronze(contract)}, _fault string, _rule string"


def silver(contract: Contract) -> str:
    """Return the Silver schema: typed values, label and lineage. Batches may have extra columns."""
    typed_columns = [
        f"`{name}` {'int' if name == contract.target.label else field.sql_type}"
        for name, field in zip(contract.cleaned_columns, contract.fields)
    ]
    return ", ".join([*typed_columns, LINEAGE_SCHEMA])


def gold(contract: Contract) -> str:
    """Return the Gold schema: key, segments, features, label and lineage."""
    derived_columns = [
        f"`{column.name}` {column.sql_type}"
        for column in contract.segments + contract.features
    ]
    key = f"`{contract.key}` string"
    label = f"`{contract.target.label}` int"
    return ", ".join([key, *derived_columns, label, LINEAGE_SCHEMA])


def predictions(contract: Contract) -> str:
    """Return the predictions schema: key, score, decision, label and lineage.

    The label is the one known at scoring time. The lineage is enough to reproduce the score.
    """
    target = contract.target
    return (
        f"`{target.key}` string, `{target.probability}` double, `{target.decision}` int, "
        f"`{target.label}` int, {SCORE_LINEAGE_SCHEMA}"
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_others: bool = False
) -> DataFrame:
    """Select the schema's columns in order, filling any missing from ``df`` with nulls.

    With ``keep_others``, columns outside the schema are kept after them.
    """
    existing_columns = df.columns
    schema_exprs = [
        (
            f"`{field.name}`"
            if field.name in existing_columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
        for field in schema
    ]
    extra_columns = [
        f"`{name}`"
        for name in existing_columns
        if keep_others and name not in schema.names
    ]
    return df.selectExpr(*schema_exprs, *extra_columns)
