"""Shared by both estimators: pack training rows into cached blocks and aggregate them repeatedly."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sluiceway.functions.kernels import (
    join_blocks,
    pack_blocks,
    sum_blocks,
    update_blocks,
)
from sluiceway.runtime import materialize

# Bounds on rows per task. Below the minimum, a task is not worth its scheduling overhead.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 2_000_000

PARTIAL_SUM_SCHEMA = StructType().add("entry", "long").add("amount", "double")


@dataclass
class TrainingBlocks:
    """Training rows as cached blocks of arrays, distributed evenly across partitions."""

    frame: DataFrame

    def sum(
        self, block_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``block_fn`` to every block and sum the results into an array of the given ``shape``.

        Each task computes a partial sum and Spark merges them element-wise, so the result collected
        to the driver scales with the model size rather than the data size.
        """
        partial_sums = self.frame.mapInArrow(
            partial(sum_blocks, block_fn), PARTIAL_SUM_SCHEMA
        )
        totals = partial_sums.groupBy("entry").sum("amount").toArrow()
        indices, values = (column.to_numpy() for column in totals.columns)
        return np.bincount(indices, values, math.prod(shape)).reshape(shape)

    def update(self, update_fn: Callable[..., tuple[np.ndarray, ...]]) -> None:
        """Apply ``update_fn`` to every block and materialize, so lost blocks are reread, not recomputed."""
        previous_df = self.frame
        updated_df = previous_df.mapInArrow(
            partial(update_blocks, update_fn), previous_df.schema
        )
        self.frame = materialize(updated_df).persist()
        previous_df.unpersist()


@contextmanager
def packed(
    rows: DataFrame,
    row_count: int,
    prepare: Callable[..., tuple[np.ndarray, ...]],
    block_rows: int | None = None,
) -> Iterator[TrainingBlocks]:
    """Convert the rows to arrays once and cache them for reuse across training passes.

    ``prepare`` receives the columns of one Arrow batch and returns the arrays to cache. If their
    last axis indexes rows, set ``block_rows`` to have each task concatenate its blocks to about
    that many rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, row_count // MIN_TASK_ROWS),
        math.ceil(row_count / MAX_TASK_ROWS),
    )
    blocks_df = rows.mapInArrow(partial(pack_blocks, prepare), "arrays array<binary>")
    blocks_df = blocks_df.repartition(num_partitions)
    if block_rows:
        blocks_df = blocks_df.mapInArrow(
            partial(join_blocks, block_rows), blocks_df.schema
        )
    blocks = TrainingBlocks(blocks_df.persist())
    try:
        yield blocks
    finally:
        blocks.frame.unpersist()
