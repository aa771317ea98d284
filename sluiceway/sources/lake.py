"""The data lake layout for a single environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.runtime import materialize
from sluiceway.settings import ENVIRONMENTS, validate_choice
from sluiceway.sources import schemas
from sluiceway.sources.batches import BatchTable
from sluiceway.sources.history import AppendOnlyLog
from sluiceway.sources.registry import ModelRegistry


class Lake:
    """One environment's tables under ``<root>/<environment>/``, alongside ``<root>/registry/``.

    Bronze holds raw strings, Silver validated entities and Gold their features.
    ``inherited_ledger`` lists files that were ingested before this lake was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str,
        contract: Contract,
        registry: ModelRegistry | None = None,
        inherited_ledger: DataFrame | None = None,
    ) -> None:
        if not root.strip():
            raise ValueError("A lake needs a root folder")
        self.spark = spark
        self.environment = validate_choice("Environment", environment, ENVIRONMENTS)
        self.contract = contract
        self.registry = registry or ModelRegistry(spark, f"{root}/registry")

        env_path = f"{root}/{environment}"
        self.bronze = BatchTable(spark, f"{env_path}/bronze", schemas.bronze(contract))
        self.silver = BatchTable(spark, f"{env_path}/silver", schemas.silver(contract))
        self.quarantine = BatchTable(
            spark, f"{env_path}/quarantine", schemas.quarantine(contract)
        )
        self.gold = BatchTable(spark, f"{env_path}/gold", schemas.gold(contract))
        self.predictions = BatchTable(
            spark, f"{env_path}/predictions", schemas.predictions(contract)
        )
        self.ledger = AppendOnlyLog(
            spark,
            f"{env_path}/ingestion_ledger",
            schemas.LEDGER_SCHEMA,
            inherited_ledger,
        )
        self.monitoring = AppendOnlyLog(
            spark, f"{env_path}/monitoring", schemas.MONITORING_SCHEMA
        )

    def with_input_role(self, df: DataFrame) -> DataFrame:
        """Left join each batch's latest ``input_role`` from the ingestion ledger onto ``df``."""
        roles_df = (
            self.ledger.read()
            .groupBy(BATCH_ID_COLUMN)
            .agg(max_by("input_role", "ingested_ts"))
        )
        return df.join(
            materialize(roles_df.toDF(BATCH_ID_COLUMN, "input_role")),
            BATCH_ID_COLUMN,
            "left",
        )
