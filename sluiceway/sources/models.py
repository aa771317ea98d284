"""Serialize models to table rows and deserialize them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from sluiceway.model import AnyModel, Model, SparkModel
from sluiceway.runtime import create_local_df
from sluiceway.sources import schemas


def to_record(model: AnyModel, artifact_dir: str) -> dict[str, Any]:
    """Serialize a model to a record. Spark ML pipelines are saved under ``artifact_dir``."""
    if isinstance(model, Model):
        return model.to_record()
    pipeline_id = uuid.uuid4().hex
    model.pipeline.save(f"{artifact_dir}/{pipeline_id}")
    return {"features": list(model.features), "pipeline_id": pipeline_id}


def from_record(
    record: Row, artifact_dir: str, default_features: Sequence[str] = ()
) -> AnyModel:
    """Deserialize a model from a record created by :func:`to_record`."""
    if record.pipeline_id is None:
        return Model.from_record(record, default_features)
    return SparkModel(
        tuple(record.features),
        PipelineModel.load(f"{artifact_dir}/{record.pipeline_id}"),
    )


def save_model(spark: SparkSession, model: AnyModel, path: str) -> None:
    """Save a model and its ordered feature list to a new directory outside the registry."""
    create_local_df(
        spark, [to_record(model, path)], schemas.MODEL_SCHEMA
    ).write.parquet(f"{path}/record")


def load_model(spark: SparkSession, path: str) -> AnyModel:
    """Load a model saved by :func:`save_model`."""
    return from_record(
        spark.read.schema(schemas.MODEL_SCHEMA).parquet(f"{path}/record").first(), path
    )
