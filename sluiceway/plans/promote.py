"""Model promotion job. This is the only job that updates the production alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from sluiceway.errors import DataRejected
from sluiceway.operators.promotion import PROMOTED, QUEUE_ORDER, decide_promotions
from sluiceway.runtime import collect_per_batch, create_local_df, materialize
from sluiceway.settings import PRODUCTION, STAGING
from sluiceway.sources import schemas
from sluiceway.sources.lake import Lake
from sluiceway.sources.registry import ModelRegistry


def promote(
    lake: Lake, model_name: str, approved_by: str, confirm_token: str, version: str = ""
) -> Row:
    """Promote the staging version to production, or raise ``DataRejected`` with nothing written.

    ``confirm_token`` must be ``PROMOTE``. If given, ``version`` must match the staging version.
    A version whose model cannot be loaded is rejected, since production could not score with it.
    """
    request = {
        "environment": lake.environment,
        "model_name": model_name,
        "candidate_version": version,
        "approved_by": approved_by,
        "confirm_token": confirm_token,
    }
    requests_df = create_local_df(
        lake.spark, [request], schemas.PROMOTION_REQUESTS_SCHEMA
    )
    registry = lake.registry
    normalized_name = model_name.strip()
    with registry.lock:
        staging_version = registry.version_named(normalized_name, STAGING)
        if staging_version and not registry.load(
            normalized_name, staging_version, lake.contract.feature_names
        ):
            raise DataRejected(f"Promotion of {model_name} refused: no_model")
        decision = process_promotion_requests(registry, requests_df).first()
    if decision.outcome != PROMOTED:
        raise DataRejected(f"Promotion of {model_name} refused: {decision.outcome}")
    return decision


def process_promotion_requests(
    registry: ModelRegistry, requests_df: DataFrame
) -> DataFrame:
    """Evaluate queued promotion requests, apply the approved ones and return all decisions.

    Audit rows are written before the alias is updated, so a crash cannot leave an unaudited change.
    """
    with registry.lock:
        decisions_df = materialize(
            decide_promotions(
                requests_df, registry.events.read(), registry.metrics.read()
            )
        )
        approved_df = decisions_df.filter(decisions_df.outcome == PROMOTED).orderBy(
            *QUEUE_ORDER
        )
        approved_rows = collect_per_batch(approved_df)
        registry.promotions.append_records(row.asDict() for row in approved_rows)
        registry.move_aliases(
            (row.model_name, PRODUCTION, row.promoted_version) for row in approved_rows
        )
    return decisions_df
