"""Append CSV files to a lake's Bronze batches as they arrive.

The stream tracks files by path only, so it suits append-only directories. If files are overwritten
in place, use batch ingestion, whose ledger also compares modification time and size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from sluiceway.contract import BATCH_ID_COLUMN, LINEAGE_COLUMNS
from sluiceway.functions.clock import utc_now_literal
from sluiceway.settings import BATCH_ID_PATTERN
from sluiceway.sources import csv_files
from sluiceway.sources.batches import batch_sizes
from sluiceway.sources.lake import Lake
from sluiceway.sources.text_files import LOCATION_COL, input_file_location, with_headers
from sluiceway.streaming.running import (
    MAX_MICRO_BATCH_BYTES,
    MicroBatchTable,
    for_each_micro_batch,
    stream_reader,
)

REJECTED_FILE_COLUMNS = ["source_file", BATCH_ID_COLUMN, "header"]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def named_by_folder(files: DataFrame) -> DataFrame:
    """Set ``source_file`` to each file's location and ``batch_id`` to its parent directory name."""
    parent_dir = regexp_extract(LOCATION_COL, "([^/]+)/[^/]+$", 1)
    return files.withColumns(
        {"source_file": col(LOCATION_COL), BATCH_ID_COLUMN: parent_dir}
    )


class StreamingIngest:
    """Ingests a directory into the lake's Bronze batches, checkpointing under ``root``.

    A file is accepted if its header, after ``renames``, matches the contract's columns in order and
    its batch id is valid. Other files are recorded in ``refused``, unless they have no data line.
    ``identify`` adds ``source_file`` and ``batch_id`` to a DataFrame of file locations.
    """

    def __init__(
        self,
        lake: Lake,
        root: str,
        identify: Callable[[DataFrame], DataFrame] = named_by_folder,
        renames: Mapping[str, str] | None = None,
    ) -> None:
        self.lake = lake
        self.identify = identify
        self.renames = renames
        self.checkpoint = f"{root}/checkpoint"
        self.refused = MicroBatchTable(
            lake.spark,
            f"{root}/refused",
            csv_files.build_string_schema(REJECTED_FILE_COLUMNS),
        )

    def catch_up(
        self, input_dir: str, max_bytes_per_trigger: int = MAX_MICRO_BATCH_BYTES
    ) -> None:
        """Ingest every file added under ``input_dir`` since the last call, exactly once."""
        reader = stream_reader(
            self.lake.spark, BINARY_FILE_SCHEMA, max_bytes_per_trigger
        ).format("binaryFile")
        locations_df = (
            reader.option("recursiveFileLookup", True)
            .load(input_dir)
            .select(input_file_location())
        )
        for_each_micro_batch(locations_df, self._store, self.checkpoint)

    def _store(self, locations_df: DataFrame, increment: str) -> None:
        columns = self.lake.contract.raw_columns
        files_df = with_headers(self.identify(locations_df))
        is_valid = csv_files.header_matches_columns(
            col("header"), columns, self.renames
        )
        is_valid &= col(BATCH_ID_COLUMN).rlike(rf"\A{BATCH_ID_PATTERN}\z")
        valid_files_df = files_df.filter(is_valid)
        raw_df = csv_files.read_files(
            valid_files_df, columns, [BATCH_ID_COLUMN, "source_file"], self.renames
        )
        bronze_df = raw_df.withColumns(
            {"job_run_id": col(BATCH_ID_COLUMN), "ingest_ts": utc_now_literal()}
        )
        self.lake.bronze.extend(
            bronze_df.select(*columns, *LINEAGE_COLUMNS),
            batch_sizes(valid_files_df),
            increment,
        )
        self.refused.put(
            files_df.filter(~is_valid).select(*REJECTED_FILE_COLUMNS), increment
        )
