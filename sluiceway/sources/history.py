"""Append-only Parquet logs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.functions.clock import utc_now_literal
from sluiceway.runtime import create_local_df
from sluiceway.sources import folders
from sluiceway.sources.schemas import conform_to_schema


@dataclass
class AppendOnlyLog:
    """An append-only log whose last column is the write timestamp.

    Each append writes to its own directory, so appends cannot conflict and partial output from a
    failed append is never committed by the next one.

    ``inherited`` rows are included in reads but never modified, which lets a trial run start from
    another system's history without copying it.
    """

    spark: SparkSession
    path: str
    columns: str
    inherited: DataFrame | None = None

    @cached_property
    def schema(self) -> StructType:
        """The log's schema, parsed from the ``columns`` DDL."""
        return StructType.fromDDL(self.columns)

    def was_written(self) -> bool:
        """Return whether the log has been written to, ignoring inherited rows."""
        return folders.exists(self.spark, folders.literal(self.path))

    def read(self) -> DataFrame:
        """Read all current rows. A log that was never written has only its inherited rows."""
        if self.was_written():
            reader = self.spark.read.schema(self.columns).option(
                "recursiveFileLookup", True
            )
            log_df = reader.parquet(folders.literal(self.path))
        else:
            log_df = create_local_df(self.spark, [], self.schema)
        return (
            log_df
            if self.inherited is None
            else conform_to_schema(self.inherited, self.schema).union(log_df)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows with a write timestamp. Missing columns are null; extra ones are dropped."""
        timestamped_df = conform_to_schema(
            df.withColumn(self.schema.names[-1], utc_now_literal()), self.schema
        )
        timestamped_df.to(self.schema).write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def append_records(self, records: Iterable[Mapping[str, Any]]) -> None:
        """Append a small number of records as a single file, so they become visible atomically."""
        if record_list := list(records):
            self.append(
                create_local_df(self.spark, record_list, self.schema).coalesce(1)
            )
