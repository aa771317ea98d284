"""A table that supports upserts, keeping the latest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sluiceway.operators.picking import get_latest_per_key
from sluiceway.runtime import cached
from sluiceway.sources.batches import BatchTable

LEVEL = "level"


class KeyedTable:
    """A table that keeps, for each key, the merged row with the greatest ``order_by`` values.

    Merges are idempotent and do not depend on how updates are ordered or batched. Storage works
    like an LSM tree: each update is written to the level given by the bit length of its row count,
    and two at the same level are compacted into the next. Write amplification is therefore
    logarithmic, small updates leave most of the table untouched, and reads merge only a few levels.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        self.names = StructType.fromDDL(columns).names
        self.keys = list(keys)
        self.order = list(order_by)
        self.levels = BatchTable(
            spark, path, f"{columns}, {LEVEL} string", column=LEVEL
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``: insert new keys and replace stored rows with later ones."""
        with cached(self._winners(updates_df)) as latest_df:
            if not (level := latest_df.count().bit_length()):
                return
            occupied_levels = {
                int(commit.batch_id): commit
                for commit in self.levels.latest()
                if commit.has_rows
            }
            to_compact = []
            while level in occupied_levels:
                to_compact.append(occupied_levels[level])
                level += 1
            if to_compact:
                latest_df = self._winners(
                    self.levels.scan(to_compact).drop(LEVEL).unionByName(latest_df)
                )
            replaced_levels = [str(level), *(commit.batch_id for commit in to_compact)]
            self.levels.write(
                latest_df.withColumn(LEVEL, lit(str(level))), replaced_levels
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._winners(self.levels.read())

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df.select(*self.names), self.keys, self.order)
