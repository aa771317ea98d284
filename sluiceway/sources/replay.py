"""Replay a snapshot's contents, unchanged, in the format in which jobs originally received them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, md5, regexp_extract, xxhash64

from sluiceway.contract import BATCH_ID_COLUMN
from sluiceway.operators.ledger import LEDGER_ENTRY_COLUMNS
from sluiceway.runtime import (
    collect_per_batch,
    run_concurrently,
    new_scratch_path,
    union_by_name,
)
from sluiceway.settings import ENVIRONMENTS, Run, validate_choice
from sluiceway.sources import folders
from sluiceway.sources.csv_files import list_files
from sluiceway.sources.lake import Lake
from sluiceway.sources.snapshot import Snapshot
from sluiceway.sources.text_files import LOCATION_COL
from sluiceway.streaming.running import stream_reader

# Bounds on the default number of lines per part of a restored file.
MIN_PART_LINES, MAX_PART_LINES = 10_000, 2_000_000


class ReplaySnapshot(Snapshot):
    """A snapshot that can also replay its landed lines as files and its tables as streams."""

    def in_each_environment(
        self, job: Callable[[Lake, list[Run]], DataFrame], *input_roles: str
    ) -> DataFrame:
        """Run ``job`` concurrently on each environment's pending runs and union the results."""
        pending_df = self.headers().filter(col("input_role").isin(*input_roles))
        pending_runs = collect_per_batch(
            pending_df.select("environment", BATCH_ID_COLUMN, "input_role").distinct()
        )
        args_by_env = {
            environment: (self.lake(environment), []) for environment in ENVIRONMENTS
        }
        for environment, batch_id, input_role in sorted(pending_runs):
            _, runs = args_by_env[
                validate_choice("Environment", environment, ENVIRONMENTS)
            ]
            runs.append(Run(batch_id, input_role))
        return union_by_name(
            run_concurrently(self.spark, lambda args: job(*args), args_by_env.values())
        )

    def restore_landing(self, *input_roles: str) -> DataFrame:
        """Restore the landed lines of the given roles as CSV files and return the file listing."""
        landing_dir = f"{self.scratch}/landing"
        lines_df = self.table("landed_lines").filter(
            col("input_role").isin(*input_roles)
        )
        restore_files(lines_df, landing_dir)
        return self.identify(
            list_files(self.spark, folders.literal(landing_dir)).select(LOCATION_COL)
        )

    def identify(self, restored_df: DataFrame) -> DataFrame:
        """Join restored file locations to their original file and run metadata."""
        originals_df = self.headers().select(
            md5("source_file").alias("_key"), *LEDGER_ENTRY_COLUMNS
        )
        join_key = regexp_extract(LOCATION_COL, r"/part=(\w+)-\d+/[^/]+$", 1)
        return (
            restored_df.withColumn("_key", join_key)
            .join(originals_df, "_key")
            .drop("_key")
        )

    def file_arrivals(self, lines_df: DataFrame) -> Iterator[str]:
        """Restore captured files to a directory in micro-batches, yielding its path after each."""
        landing_dir = new_scratch_path(self.spark, "landing")
        for index, micro_batch_df in enumerate(
            split_into_micro_batches(lines_df, "source_file")
        ):
            restore_files(micro_batch_df, f"{landing_dir}/wave-{index}")
            yield landing_dir

    def arrivals(self, df: DataFrame, *key_columns: str) -> Iterator[DataFrame]:
        """Append ``df`` to a directory in micro-batches, yielding a stream over it after each."""
        input_dir = new_scratch_path(self.spark, "inbox")
        for micro_batch_df in split_into_micro_batches(df, *key_columns):
            micro_batch_df.write.mode("append").parquet(input_dir)
            yield stream_reader(self.spark, df.schema).parquet(input_dir)


def restore_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int | None = None
) -> None:
    """Write captured text lines as files under ``output_dir``, named by a hash of the source path.

    Large files are split into parts, each with the header, so that no task writes a whole one.
    """
    if lines_per_part is None:
        target_lines = lines_df.count() // (
            4 * lines_df.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(max(target_lines, MIN_PART_LINES), MAX_PART_LINES)
    part_no = expr(f"line_no DIV {lines_per_part} AS part_no")
    numbered_df = lines_df.select("source_file", part_no, "line_no", "line_text")
    repeated_headers_df = (
        numbered_df.filter(
            f"line_no = part_no * {lines_per_part} AND line_no >= {lines_per_part}"
        )
        .select("source_file", "part_no")
        .join(numbered_df.filter("line_no = 1").drop("part_no"), "source_file")
    )
    partition_key = concat_ws("-", md5("source_file"), "part_no").alias("part")
    (
        numbered_df.unionByName(repeated_headers_df)
        .select(partition_key, "line_no", "line_text")
        .repartition("part")
        .sortWithinPartitions("part", "line_no")
        .drop("line_no")
        .write.partitionBy("part")
        .text(output_dir)
    )


def split_into_micro_batches(df: DataFrame, *key_columns: str) -> Iterator[DataFrame]:
    """Split ``df`` into two arbitrarily ordered micro-batches, keeping equal keys together."""
    in_first_batch = xxhash64(*key_columns) < 0
    yield df.filter(in_first_batch)
    yield df.filter(~in_first_batch)
