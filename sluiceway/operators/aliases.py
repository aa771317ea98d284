"""Derive the current state of the model registry from its append-only logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, max_by, when

from sluiceway.operators.picking import get_latest_per_key
from sluiceway.operators.profiles import MODEL_VERSION_KEYS
from sluiceway.settings import CANDIDATE, PRODUCTION, STAGING

ALIAS_KEYS = ["model_name", "model_alias"]


def get_current_aliases(events: DataFrame) -> DataFrame:
    """Return each alias's current version, chosen by sequence number to tolerate clock skew."""
    return events.groupBy(*ALIAS_KEYS).agg(
        max_by("model_version", "event_seq").alias("model_version"),
        max_by("event_ts", "event_seq").alias("event_ts"),
        count("*").alias("move_count"),
    )


def resolve_aliases(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Join :func:`get_current_aliases` to each version's training run ID (null if unregistered)."""
    runs = versions.select(*MODEL_VERSION_KEYS, "model_run_id")
    resolved = get_current_aliases(events).join(runs, MODEL_VERSION_KEYS, "left")
    return resolved.select(
        *ALIAS_KEYS, "model_version", "model_run_id", "event_ts", "move_count"
    )


def pivot_alias_versions(events: DataFrame) -> DataFrame:
    """Return one row per model with its current candidate, staging and production versions."""
    expr_template = "max_by(model_version, event_seq) FILTER (WHERE model_alias = '{0}') AS {0}_version"
    aliases = (CANDIDATE, STAGING, PRODUCTION)
    return events.groupBy("model_name").agg(
        *[expr(expr_template.format(alias)) for alias in aliases]
    )


def get_production_aucs(
    models: DataFrame, events: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return the latest stored test AUC of each model's production version."""
    latest_metrics = get_latest_per_key(
        metrics.select(*MODEL_VERSION_KEYS, "registered_ts", "test_roc_auc"),
        MODEL_VERSION_KEYS,
        ["registered_ts"],
    ).withColumnRenamed("model_version", "production_version")
    champion_state = (
        when(isnull("production_version"), "no_champion")
        .when(isnull("registered_ts"), "no_record")
        .otherwise("found")
    )
    return (
        models.select("model_name")
        .distinct()
        .join(pivot_alias_versions(events), "model_name", "left")
        .join(latest_metrics, ["model_name", "production_version"], "left")
        .select(
            "model_name",
            "production_version",
            col("test_roc_auc").alias("champion_roc_auc"),
            champion_state.alias("champion_state"),
        )
    )


def get_latest_passing_checks(metrics: DataFrame) -> DataFrame:
    """Return the latest passing check per environment and version, flagging any later failure."""
    check_struct = (
        "struct(registered_ts, model_run_id, training_batch_id, test_roc_auc)"
    )
    return (
        metrics.groupBy("environment", *MODEL_VERSION_KEYS)
        .agg(
            expr(f"max({check_struct}) FILTER (WHERE gate_passed) AS passing"),
            expr("max(registered_ts) FILTER (WHERE NOT gate_passed) AS last_failure"),
        )
        .filter("passing IS NOT NULL")
        .selectExpr(
            "environment",
            *MODEL_VERSION_KEYS,
            "passing.model_run_id",
            "passing.training_batch_id",
            "passing.test_roc_auc",
            "passing.registered_ts",
            "coalesce(last_failure > passing.registered_ts, false) AS failed_since",
        )
    )
