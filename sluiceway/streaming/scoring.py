"""Score feature rows as they arrive, with a model version that is pinned at deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.model import ModelVersion
from sluiceway.plans.score import build_prediction_rows
from sluiceway.settings import (
    DECISION_THRESHOLD,
    Run,
    validate_model_name,
    validate_scoring_alias,
)
from sluiceway.sources import schemas
from sluiceway.sources.batches import batch_sizes, repartition_by_batch
from sluiceway.sources.history import AppendOnlyLog
from sluiceway.sources.lake import Lake
from sluiceway.streaming.running import for_each_micro_batch

PINNED_VERSION_SCHEMA = "model_name string, model_version string, model_alias string, pinned_ts timestamp_ntz"


class ScoringDeployment:
    """A streaming scorer with state under ``root``. To change its model, deploy under a new root.

    The alias is resolved once and the version is persisted, so neither a restart nor a later alias
    update can change the model that the stream uses.
    """

    def __init__(self, lake: Lake, root: str) -> None:
        self.lake = lake
        self.features = lake.contract.feature_names
        self.checkpoint = f"{root}/checkpoint"
        self.pins = AppendOnlyLog(lake.spark, f"{root}/pin", PINNED_VERSION_SCHEMA)

    def pinned(self) -> ModelVersion | None:
        """Load the pinned model version, or return ``None`` if there is none."""
        pin = self.pins.read().first()
        if pin is None:
            return None
        registry = self.lake.registry
        return registry.load(
            pin.model_name, pin.model_version, self.features, pin.model_alias
        )

    def pin(self, model_name: str, version_or_alias: str) -> ModelVersion | None:
        """Pin a version by number or alias unless one is already pinned, and return the version."""
        validate_model_name(model_name)
        alias = (
            None
            if version_or_alias.isdigit()
            else validate_scoring_alias(version_or_alias)
        )
        if version := self.pinned():
            return version
        registry = self.lake.registry
        version_number = (
            registry.version_named(model_name, alias) if alias else version_or_alias
        )
        if version := version_number and registry.load(
            model_name, version_number, self.features, alias
        ):
            pin = {
                "model_name": model_name,
                "model_version": version_number,
                "model_alias": alias,
            }
            self.pins.append_records([pin])
        return version

    def catch_up(
        self, features_df: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> None:
        """Score the stream's unprocessed rows and append them to the lake's prediction batches.

        The recorded Gold version is the batch's current one, or 0 if the batch is not in the lake.
        """
        version = self.pinned()
        if version is None:
            raise ValueError("Pin a model version before scoring a stream")

        def score_micro_batch(df: DataFrame, micro_batch_id: str) -> None:
            lake, row_counts = self.lake, batch_sizes(df)
            gold_versions = {
                write.batch_id: write.batch_version
                for write in lake.gold.latest(row_counts)
            }
            predictions_df = build_prediction_rows(
                lake, df, version, threshold, list(map(Run, row_counts)), gold_versions
            )
            lake.predictions.extend(
                repartition_by_batch(predictions_df, row_counts),
                row_counts,
                micro_batch_id,
            )

        input_df = schemas.conform_to_schema(features_df, self.lake.gold.schema)
        for_each_micro_batch(input_df, score_micro_batch, self.checkpoint)
