"""Spark session helpers: shared scratch storage, bounded collects and concurrent jobs."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from itertools import islice
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Row limit for results whose size depends on a model or contract rather than on data volume.
MAX_SUMMARY_ROWS = 100_000
MAX_CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Any other session also works."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Jobs run many similar plans; these three settings reduce planning and codegen overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("sluiceway")
    builder = builder.config(map={**defaults, **(overrides or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_temp_folder()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="sluiceway-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads the result.

    The copy survives executor loss and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_summary(summary_df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate if it exceeds ``limit``."""
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit:,} rows of {summary_df.columns}; split the job"
        )
    return rows


def collect_per_batch(summary_df: DataFrame) -> list[Row]:
    """Collect one row per batch or run. There is no limit, as a job must report on all of them."""
    return summary_df.collect()


def collect_in_chunks(rows: DataFrame, chunk_size: int) -> Iterator[list[Row]]:
    """Yield all rows on the driver in chunks of at most ``chunk_size``."""
    row_iterator = rows.toLocalIterator()
    while chunk := list(islice(row_iterator, chunk_size)):
        yield chunk


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of known size from dictionaries. Missing keys become null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
