"""Versioned tables partitioned by batch, where a rerun replaces only the batches it writes."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    rank,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.runtime import collect_per_batch, create_local_df, union_by_name
from sluiceway.settings import check_batch_id
from sluiceway.sources import folders
from sluiceway.sources.history import AppendOnlyLog
from sluiceway.sources.schemas import conform_to_schema

WRITE_ID = "write_id"
WRITE_LOG_SCHEMA = """batch_id string, batch_version int, write_id string, row_schema string,
    has_rows boolean, base_version int, increment string, written_ts timestamp_ntz"""
# Up to this many batches, writing one file per batch and task is cheaper than another shuffle.
SMALL_BATCH_COUNT = 4
# Up to this many log files, reading in one task is faster than a parallel read and a shuffle.
SMALL_LOG_FILE_COUNT = 16
# Repartitioning splits batches into chunks of at most this fraction of the total row count.
CHUNK_FRACTION = 1 / 16


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options used for both reads and writes."""

    name: str
    options: Mapping[str, str]


PARQUET = FileFormat("parquet", {})


class BatchTable:
    """A table stored under ``<path>/write_id=<id>/<column>=<batch>/``, with a commit log.

    A single Spark job writes any number of batches, always to a new directory. The log entry is
    committed last and readers only load logged writes, so partial writes are never visible and
    earlier versions stay readable. Nothing is overwritten or deleted. Concurrent writes to the
    same batch are not supported.

    Streaming writes append to a batch instead of replacing it. The resulting version consists of
    all writes since its ``base_version``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        column: str = BATCH_ID_COLUMN,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.column = column
        self.file_format = file_format
        self.log = AppendOnlyLog(spark, f"{path}/writes", WRITE_LOG_SCHEMA)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, included in every read. A batch may have additional columns."""
        return StructType.fromDDL(self.columns)

    def write(
        self,
        df: DataFrame,
        batch_ids: Iterable[str],
        columns_by_batch: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        """Write a new version of each batch in ``batch_ids``. Versions start at 0.

        A listed batch with no rows becomes empty. Pass ``columns_by_batch`` if a batch has only a
        subset of the columns of ``df``. Apply :func:`repartition_by_batch` first if ``df`` is the
        output of a shuffle.
        """
        batch_ids = sorted(set(map(check_batch_id, batch_ids)))
        self._store(df, batch_ids, columns_by_batch or {}, increment=None)

    def extend(self, df: DataFrame, batch_ids: Iterable[str], increment: str) -> None:
        """Append a streaming increment to the given batches, unless it is already committed."""
        if self.log.read().filter(col("increment") == increment).isEmpty():
            self._store(df, sorted(set(map(check_batch_id, batch_ids))), {}, increment)

    def _store(
        self,
        df: DataFrame,
        batch_ids: list[str],
        columns_by_batch: Mapping[str, Collection[str]],
        increment: str | None,
    ) -> None:
        if not batch_ids:
            return
        filtered_df = df.filter(in_batches(batch_ids, self.column))
        write_id = uuid.uuid4().hex
        write_path = f"{self.path}/{WRITE_ID}={write_id}"
        writer = filtered_df.write.format(self.file_format.name).options(
            **self.file_format.options
        )
        writer.partitionBy(self.column).save(write_path)

        written_partitions = set(folders.list_child_names(self.spark, write_path))
        latest_commits = self.latest(batch_ids)
        next_versions = {
            commit.batch_id: commit.batch_version + 1 for commit in latest_commits
        }
        base_versions = {
            commit.batch_id: commit.base_version for commit in latest_commits
        }
        self.log.append_records(
            {
                "batch_id": batch_id,
                "batch_version": next_versions.get(batch_id, 0),
                "write_id": write_id,
                "row_schema": _project_schema(
                    df.schema, columns_by_batch.get(batch_id)
                ).json(),
                "has_rows": f"{self.column}={batch_id}" in written_partitions,
                "base_version": (base_versions if increment else next_versions).get(
                    batch_id, 0
                ),
                "increment": increment,
            }
            for batch_id in batch_ids
        )

    def latest(
        self, batch_ids: Iterable[str] | None = None, up_to: int | None = None
    ) -> list[Row]:
        """Return the log entries for each batch's latest version, sorted by batch and version.

        Filtering runs in Spark, so a long history only costs a scan of the log. The result has one
        entry for each directory that a read would load.
        """
        if not self.log.was_written():
            return []
        log_df = self.log.read()
        if len(log_df.inputFiles()) <= SMALL_LOG_FILE_COUNT:
            log_df = log_df.coalesce(1)
        if batch_ids is not None:
            log_df = log_df.filter(in_batches(batch_ids))
        if up_to is not None:
            log_df = log_df.filter(col("batch_version") <= up_to)
        commits_df = log_df.withColumn(
            "base_version", coalesce("base_version", "batch_version")
        )
        version_rank = rank().over(
            Window.partitionBy(BATCH_ID_COLUMN).orderBy(desc("base_version"))
        )
        return sorted(
            collect_per_batch(
                commits_df.withColumn("age", version_rank).filter("age = 1").drop("age")
            )
        )

    def read(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version of the given batches (default: all). Unknown ones are empty."""
        return self.scan(self.latest(batch_ids))

    def read_version(self, batch_id: str, version: int) -> DataFrame:
        """Read one batch as of the given version."""
        commits = self.latest([batch_id], up_to=version)
        if not commits or commits[-1].batch_version != version:
            raise ValueError(
                f"Batch {batch_id} has no version {version} in {self.path}"
            )
        return self.scan(commits)

    def scan(self, commits: Sequence[Row], with_write_id: bool = False) -> DataFrame:
        """Read the data for the given log entries. Columns missing from a batch are null."""
        declared_schema = StructType(list(self.schema)).add(WRITE_ID, "string")
        paths_by_schema = defaultdict(list)
        for commit in commits:
            if commit.has_rows:
                paths_by_schema[commit.row_schema].append(
                    folders.literal(self.folder(commit))
                )
        dfs = [
            self.spark.read.format(self.file_format.name)
            .options(basePath=self.path, **self.file_format.options)
            .schema(
                StructType.fromJson(json.loads(schema_json)).add(WRITE_ID, "string")
            )
            .load(paths)
            for schema_json, paths in paths_by_schema.items()
        ] or [create_local_df(self.spark, [], declared_schema)]
        df = conform_to_schema(union_by_name(dfs), declared_schema, keep_others=True)
        return df if with_write_id else df.drop(WRITE_ID)

    def folder(self, commit: Row) -> str:
        """Return the partition directory for a log entry."""
        return (
            f"{self.path}/{WRITE_ID}={commit.write_id}/{self.column}={commit.batch_id}"
        )

    def row_counts(self, count_col: str) -> DataFrame:
        """Count the rows in each batch's latest version, in a column named ``count_col``."""
        return self.read().groupBy(self.column).agg(count("*").alias(count_col))


def in_batches(batch_ids: Iterable[str], column: str = BATCH_ID_COLUMN) -> Column:
    """Build a predicate that matches rows in the given batches. Handles any number of ids."""
    quoted_ids = ", ".join(f"'{check_batch_id(batch_id)}'" for batch_id in batch_ids)
    return expr(f"`{column}` IN ({quoted_ids})") if quoted_ids else lit(False)


def batch_sizes(df: DataFrame, column: str = BATCH_ID_COLUMN) -> dict[str, int]:
    """Return the row count of each batch in ``df``."""
    return dict(collect_per_batch(df.groupBy(column).count()))


def repartition_by_batch(
    df: DataFrame, sizes: Mapping[str, int], column: str = BATCH_ID_COLUMN
) -> DataFrame:
    """Repartition shuffled rows by batch to avoid writing a small file per task and batch.

    ``sizes`` maps the batches to keep to their approximate row counts. Large batches are salted
    into several chunks, and adaptive query execution splits any that are too large for one task.
    """
    filtered_df = df.filter(in_batches(sizes, column))
    if len(sizes) <= SMALL_BATCH_COUNT:
        return filtered_df
    max_chunk_rows = sum(sizes.values()) * CHUNK_FRACTION
    num_chunks = lit(1)
    for batch_id, size in sizes.items():
        if size > max_chunk_rows:
            num_chunks = when(
                col(column) == batch_id, ceil(size / max_chunk_rows)
            ).otherwise(num_chunks)
    salted_df = filtered_df.withColumn("_piece", spark_partition_id() % num_chunks)
    return salted_df.hint("rebalance", column, "_piece").drop("_piece")


def get_stored_columns(commit: Row) -> list[str]:
    """Return the column names recorded for the batch in a log entry."""
    return [field["name"] for field in json.loads(commit.row_schema)["fields"]]


def _project_schema(schema: StructType, names: Collection[str] | None) -> StructType:
    """Select the named fields (default: all), ignoring case as it can differ between batches."""
    cased_names = {name.lower(): name for name in names or schema.names}
    fields = [field for field in schema if field.name.lower() in cased_names]
    return StructType(
        [
            StructField(cased_names[field.name.lower()], field.dataType)
            for field in fields
        ]
    )
