"""Snapshots: directories of Parquet tables that capture a churn system at a point in time.

Reports read the tables directly. Jobs are replayed in a new scratch directory that extends the
snapshot's logs, so the snapshot itself is never modified. A lake's environment directory can also
be used as a snapshot, for the tables that a lake stores.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.types import StructType

from sluiceway.functions.text import is_blank
from sluiceway.operators.ledger import LEDGER_ENTRY_COLUMNS
from sluiceway.presets.churn import CHURN
from sluiceway.runtime import new_scratch_path
from sluiceway.settings import ENVIRONMENTS
from sluiceway.sources import folders, schemas
from sluiceway.sources.lake import Lake
from sluiceway.sources.registry import ModelRegistry

TABLE_SCHEMAS = {
    "landed_lines": """source_file string, line_no bigint, line_text string,
        source_modified_ts timestamp_ntz, source_size bigint, environment string,
        input_role string, batch_id string""",
    "ingestion_ledger": schemas.LEDGER_SCHEMA,
    "bronze_customers": f"{schemas.bronze(CHURN)}, agent_note string",
    "gold_features": f"{schemas.gold(CHURN)}, input_role string",
    "predictions": schemas.predictions(CHURN),
    "churn_outcomes": """outcome_id bigint, batch_id string, customer_id string, churn string,
        observed_ts timestamp_ntz, sent_ts timestamp_ntz""",
    "holdout_scores": """customer_id string, model_name string, training_batch_id string,
        candidate_no int, split_name string, churn_probability double, churn_label int""",
    "model_versions": schemas.MODEL_VERSIONS_SCHEMA,
    "alias_events": schemas.ALIAS_EVENTS_SCHEMA,
    "model_metrics": schemas.MODEL_METRICS_SCHEMA,
    "training_profiles": schemas.TRAINING_PROFILES_SCHEMA,
    "promotion_requests": schemas.PROMOTION_REQUESTS_SCHEMA,
}
LAKE_TABLE_READERS: dict[str, Callable[[Lake], DataFrame]] = {
    "ingestion_ledger": lambda lake: lake.ledger.read(),
    "bronze_customers": lambda lake: lake.bronze.read(),
    "gold_features": lambda lake: lake.with_input_role(lake.gold.read()),
    "predictions": lambda lake: lake.predictions.read(),
    "model_versions": lambda lake: lake.registry.versions.read(),
    "alias_events": lambda lake: lake.registry.events.read(),
    "model_metrics": lambda lake: lake.registry.metrics.read(),
    "training_profiles": lambda lake: lake.registry.profiles.read(),
}
REGISTRY_TABLES = (
    "model_versions",
    "alias_events",
    "model_metrics",
    "training_profiles",
)


class Snapshot:
    """Reads the tables at ``<path>/<name>.parquet`` and provides scratch lakes for job replay."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = path

    def table(self, name: str) -> DataFrame:
        """Read a table, with its declared schema if it has one."""
        if self._live and name in LAKE_TABLE_READERS:
            return schemas.conform_to_schema(
                LAKE_TABLE_READERS[name](self._live),
                StructType.fromDDL(TABLE_SCHEMAS[name]),
            )
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def features(self, input_role: str) -> DataFrame:
        """Return the stored feature rows of the ``training`` or ``scoring`` batches."""
        return self.table("gold_features").filter(col("input_role") == input_role)

    def labelled_training(self) -> DataFrame:
        """Return the training rows that have a non-null label."""
        return self.features("training").filter(isnotnull(CHURN.target.label))

    def landed_files(self) -> DataFrame:
        """Return one row per landed file, with its run metadata and ``data_rows`` count."""
        is_data_line = (col("line_no") > 1) & ~is_blank(col("line_text"))
        lines_by_file = self.table("landed_lines").groupBy(*LEDGER_ENTRY_COLUMNS)
        return lines_by_file.agg(count_if(is_data_line).alias("data_rows"))

    def headers(self) -> DataFrame:
        """Return the first line of every landed file."""
        return self.table("landed_lines").filter("line_no = 1")

    @cached_property
    def scratch(self) -> str:
        """The directory that replayed jobs write to."""
        return new_scratch_path(self.spark, "replay")

    @cached_property
    def registry(self) -> ModelRegistry:
        """A scratch registry seeded with whichever registry tables the snapshot contains."""
        inherited = {name: self._optional(name) for name in REGISTRY_TABLES}
        return ModelRegistry(self.spark, f"{self.scratch}/registry", inherited)

    def lake(self, environment: str = "prod") -> Lake:
        """Return a scratch lake seeded with the snapshot's ledger and registry but no batches."""
        ledger_df = self._optional("ingestion_ledger")
        if ledger_df is not None:
            ledger_df = ledger_df.filter(col("environment") == environment)
        return Lake(
            self.spark, self.scratch, environment, CHURN, self.registry, ledger_df
        )

    @cached_property
    def _live(self) -> Lake | None:
        root, environment = posixpath.split(self.folder.rstrip("/"))
        if environment in ENVIRONMENTS and folders.exists(
            self.spark, f"{self.folder}/bronze"
        ):
            return Lake(self.spark, root or ".", environment, CHURN)
        return None

    def _optional(self, name: str) -> DataFrame | None:
        table_exists = self._live or folders.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )
        return self.table(name) if table_exists else None
