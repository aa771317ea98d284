"""Evaluate requests to promote a model's staging version to production."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lit,
    size,
    split,
    when,
)

from sluiceway.functions.text import strip_whitespace
from sluiceway.operators.aliases import pivot_alias_versions, get_latest_passing_checks
from sluiceway.settings import CONFIRM_TOKEN

PROMOTED = "promoted"
USER_INPUT_COLUMNS = [
    "environment",
    "model_name",
    "candidate_version",
    "approved_by",
    "confirm_token",
]
QUEUE_ORDER = ["requested_ts", "request_id"]


def decide_promotions(
    requests: DataFrame, events: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Set each request's ``outcome`` to the first matching rejection reason, or ``promoted``.

    A promotion never changes the ``staging`` alias, so requests can be evaluated independently.
    Their order only affects ``previous_version``. Detail columns are null for rejected requests.
    """
    passing_checks = get_latest_passing_checks(metrics).withColumnRenamed(
        "model_version", "staging_version"
    )
    rejection_rules = {
        "bad_model_name": size(split("model_name", r"\.")) != 3,
        "not_approved": (col("approved_by") == "")
        | (col("confirm_token") != CONFIRM_TOKEN),
        "no_staging": isnull("staging_version"),
        "not_staging_version": expr("candidate_version NOT IN ('', staging_version)"),
        "no_passing_record": isnull("registered_ts"),
    }
    outcome = coalesce(
        *[when(condition, reason) for reason, condition in rejection_rules.items()],
        lit(PROMOTED),
    )
    request_window = Window.partitionBy("model_name", "outcome").orderBy(*QUEUE_ORDER)
    detail_cols = {
        "promoted_version": col("staging_version"),
        "previous_version": coalesce(
            lag("staging_version").over(request_window), "production_version"
        ),
        "approved_by": col("approved_by"),
        "model_run_id": col("model_run_id"),
        "training_batch_id": col("training_batch_id"),
    }
    is_promoted = col("outcome") == PROMOTED
    return (
        requests.withColumns(
            {name: strip_whitespace(name) for name in USER_INPUT_COLUMNS}
        )
        .join(
            pivot_alias_versions(events).drop("candidate_version"), "model_name", "left"
        )
        .join(passing_checks, ["environment", "model_name", "staging_version"], "left")
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "requested_ts",
            "environment",
            "model_name",
            "outcome",
            *[
                when(is_promoted, value).alias(name)
                for name, value in detail_cols.items()
            ],
        )
    )
