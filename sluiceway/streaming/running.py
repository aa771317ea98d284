"""Shared utilities for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sluiceway.sources.batches import BatchTable

MICRO_BATCH_COL = "increment"
# A backlog is processed in micro-batches of about this size, each committed separately.
MAX_MICRO_BATCH_BYTES = 64 << 30
# By default Spark ignores files a week older than the newest, which could skip files copied late.
MAX_FILE_AGE = "36500d"


def stream_reader(
    spark: SparkSession,
    schema: str | StructType,
    max_bytes_per_trigger: int = MAX_MICRO_BATCH_BYTES,
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size and accepts files of any age."""
    options = {"maxBytesPerTrigger": max_bytes_per_trigger, "maxFileAge": MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options)


def for_each_micro_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    output_mode: str = "append",
) -> None:
    """Process all data available since the checkpoint with ``handler``, then stop.

    ``handler`` receives each micro-batch with an id that is unique across streams. After a restart
    it may receive the last micro-batch again, with the same id.
    """

    def handle_micro_batch(df: DataFrame, epoch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(df, ".".join([query_id, str(epoch_id)]))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        handle_micro_batch
    )
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class MicroBatchTable:
    """An idempotent, append-only sink: a replayed micro-batch overwrites its previous attempt."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        self.increments = BatchTable(
            spark, path, f"{columns}, {MICRO_BATCH_COL} string", MICRO_BATCH_COL
        )

    def put(self, df: DataFrame, micro_batch_id: str) -> None:
        """Write the rows of one micro-batch."""
        self.increments.write(
            df.withColumn(MICRO_BATCH_COL, lit(micro_batch_id)), [micro_batch_id]
        )

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        return self.increments.read().drop(MICRO_BATCH_COL)
