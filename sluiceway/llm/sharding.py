"""Write a corpus to shards and reshard it while rewriting as little data as possible.

A shard is a list of Parquet files with the corpus schema. A manifest lists each shard's files in
order, and a document's *slot* is its row position within the shard. Resharding writes a new
manifest that references unchanged files in place and leaves the old layout readable.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluiceway.llm.transfers import Transfer, plan_transfers
from sluiceway.runtime import create_local_df
from sluiceway.sources.folders import literal

# Fixed per-document overhead added to the text size.
DOCUMENT_OVERHEAD_BYTES = 16
# File lookup tables are broadcast up to this estimated size.
MAX_BROADCAST_BYTES = 128 << 20

_MANIFEST_SCHEMA = """shard int, file string, rows long, size long, largest long, first_slot long,
    offset long"""


class ShardFile(NamedTuple):
    """Manifest entry for a file: row count, total and maximum document size, and position in its shard."""

    shard: int
    file: str
    rows: int
    size: int
    largest: int
    first_slot: int = 0
    offset: int = 0


class _SplitPoint(NamedTuple):
    """Byte offset in a source shard where the target shard changes from ``before`` to ``after``."""

    shard: int
    offset: int
    before: int
    after: int


@dataclass(frozen=True)
class Shards:
    """A persisted shard layout. Like Spark's file listing, it holds one entry (``ShardFile``) per file."""

    spark: SparkSession
    schema: StructType
    parts: tuple[ShardFile, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Shards:
        """Load a layout written to ``folder`` by ``write_shards`` or ``reshard``."""
        folder = literal(folder)
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()
        )
        parts = sorted(
            (ShardFile(*row) for row in manifest), key=lambda p: (p.shard, p.first_slot)
        )
        return cls(spark, spark.read.parquet(f"{folder}/schema").schema, tuple(parts))

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return {part.shard: part.offset + part.size for part in self.parts}

    def equal_capacities(self, num_shards: int) -> list[int]:
        """Return the smallest equal capacities that fit the corpus into ``num_shards`` shards."""
        return [-(-sum(self.sizes().values()) // num_shards)] * num_shards

    def read(self) -> DataFrame:
        """Read every document as a ``row`` struct, with its ``shard``, ``slot`` and ``size``."""
        return self._read(self.parts).select("shard", "slot", "size", "row")

    def _read(self, parts: Sequence[ShardFile]) -> DataFrame:
        manifest_df = _build_file_lookup(
            self.spark, [part._asdict() for part in parts], _MANIFEST_SCHEMA
        ).drop("size")
        paths = [unquote(part.file) for part in parts]
        rows_df = _read_shard_files(self.spark, self.schema, paths).join(
            manifest_df, "file"
        )
        return rows_df.withColumn("slot", col("first_slot") + col("row_index"))


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> Shards:
    """Partition documents into ``num_shards`` shards by text hash and write them to a new ``folder``.

    Identical texts are stored contiguously in one shard, and large groups are written by multiple
    tasks. Null text counts as zero bytes. All rows and columns are preserved, regardless of column
    names, IDs or duplicates. Empty input produces a layout with no files.
    """
    if num_shards < 1:
        raise ValueError("count must be positive")
    text_hash = xxhash64("row.text")
    shard = shiftright((shiftright(text_hash, 32) + (1 << 31)) * num_shards, 32).cast(
        "int"
    )
    rows_df = docs.select(struct("*").alias("row")).select(
        shard.alias("shard"), text_hash.alias("text_hash"), "row"
    )
    sort_keys = ["shard", "text_hash", "row.doc_id"]
    written_parts = _write_shard_files(
        rows_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), folder
    )
    return _commit_layout(docs.sparkSession, docs.schema, written_parts, folder)


def reshard(
    layout: Shards,
    capacities: Sequence[int],
    folder: str,
    zones: Mapping[int, str] | None = None,
) -> Shards:
    """Rebalance a layout to the given shard capacities in bytes, writing to a new ``folder``.

    Blocks are moved from the end of each source shard according to ``plan_transfers``. Only files
    that lose a document are rewritten, without a shuffle. Blocks are aligned to document
    boundaries, so a shard can deviate from its capacity by about one document. Identical texts are
    split up only if their combined size exceeds the largest document, or at a file boundary.
    """
    blocks = _assign_blocks(
        layout,
        _plan_split_points(layout, plan_transfers(layout.sizes(), capacities, zones)),
    )
    unchanged_parts = []
    affected_parts = []
    routes = []
    for part in layout.parts:
        first_slot, end_slot = part.first_slot, part.first_slot + part.rows
        moves = [
            (slot, target) for slot, target in blocks[part.shard] if slot < end_slot
        ]
        (affected_parts if moves else unchanged_parts).append(part)
        if moves:
            starts = [
                (first_slot, part.shard),
                *((max(slot, first_slot), target) for slot, target in moves),
            ]
            stops = [slot for slot, _ in starts[1:]] + [end_slot]
            routes += [
                {"file": part.file, "start": start, "stop": stop, "target": target}
                for (start, target), stop in zip(starts, stops)
                if start < stop
            ]
    routed_df = (
        layout._read(affected_parts)
        .join(
            _build_file_lookup(
                layout.spark, routes, "file string, start long, stop long, target int"
            ),
            "file",
        )
        .filter((col("slot") >= col("start")) & (col("slot") < col("stop")))
        .sortWithinPartitions("target", "shard", "slot")
        .select(col("target").alias("shard"), "row")
    )
    return _commit_layout(
        layout.spark,
        layout.schema,
        unchanged_parts + _write_shard_files(routed_df, folder),
        folder,
    )


def _plan_split_points(layout: Shards, transfers: list[Transfer]) -> list[_SplitPoint]:
    """Return split points that map each shard's transfers to consecutive byte ranges at its end."""
    offsets = layout.sizes()
    for transfer in transfers:
        offsets[transfer.source] -= transfer.size
    splits, previous_targets = [], {}
    for source, target, size in transfers:
        splits.append(
            _SplitPoint(
                source, offsets[source], previous_targets.get(source, source), target
            )
        )
        offsets[source], previous_targets[source] = offsets[source] + size, target
    return splits


def _assign_blocks(
    layout: Shards, splits: list[_SplitPoint]
) -> dict[int, list[tuple[int, int]]]:
    """Return the (first slot, target shard) of each outgoing block, keyed by source shard.

    Each split point is rounded down or up to a document boundary, whichever best balances the
    rounding error that earlier splits have accumulated in the shards on either side.
    """
    blocks: dict[int, list[tuple[int, int]]] = defaultdict(list)
    excess_bytes: Counter[int] = Counter()
    for split, boundaries in zip(splits, _find_document_boundaries(layout, splits)):
        shift, slot = min(
            boundaries,
            key=lambda boundary: abs(
                2 * boundary[0] + excess_bytes[split.before] - excess_bytes[split.after]
            ),
        )
        excess_bytes[split.before] += shift
        excess_bytes[split.after] -= shift
        shard_blocks = blocks[split.shard]
        shard_blocks.append(
            (max(slot, shard_blocks[-1][0] if shard_blocks else 0), split.after)
        )
    return blocks


def _find_document_boundaries(
    layout: Shards, splits: list[_SplitPoint]
) -> list[list[tuple[int, int]]]:
    """Return the (byte shift, slot) of the best document boundary below and above each split point.

    Only files that contain a split point are read.
    """
    file_starts = [(part.shard, part.offset) for part in layout.parts]
    containing_parts = [
        layout.parts[bisect_right(file_starts, split[:2]) - 1] for split in splits
    ]
    split_records = [
        {"file": part.file, "cut": index, "at": split.offset}
        for index, (split, part) in enumerate(zip(splits, containing_parts))
    ]
    file_window = Window.partitionBy("file").orderBy("slot")
    text_hash = col("text_hash")
    end_offset = col("offset") + F.sum("size").over(file_window)
    documents_df = (
        layout._read(list(dict.fromkeys(containing_parts)))
        .select(
            "file", "slot", "size", "offset", xxhash64("row.text").alias("text_hash")
        )
        .withColumn("end", end_offset)
        .withColumn("as_last", text_hash.eqNullSafe(lag(text_hash).over(file_window)))
        .withColumn("as_next", text_hash.eqNullSafe(lead(text_hash).over(file_window)))
        .join(
            _build_file_lookup(
                layout.spark, split_records, "file string, cut int, at long"
            ),
            "file",
        )
    )
    tolerance = max((part.largest for part in layout.parts), default=0)

    def pick_best_boundary(
        distance: Column, splits_duplicates_col: str, slot: Column
    ) -> Column:
        is_penalized = col(splits_duplicates_col) | (distance > tolerance)
        boundary = struct(is_penalized, distance.alias("distance"), slot.alias("slot"))
        return F.min(when(distance >= 0, boundary))

    boundaries_df = documents_df.groupBy("cut").agg(
        pick_best_boundary(
            col("at") - col("end") + col("size"), "as_last", col("slot")
        ),
        pick_best_boundary(col("end") - col("at"), "as_next", col("slot") + 1),
    )
    return [
        (
            [(0, below.slot)]
            if below.distance == 0
            else [(-below.distance, below.slot), (above.distance, above.slot)]
        )
        for _, below, above in sorted(boundaries_df.collect())
    ]


def _build_file_lookup(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    lookup_df = create_local_df(spark, records, schema)
    estimated_bytes = sum(
        len(record["file"].encode()) + 8 * len(record) for record in records
    )
    return broadcast(lookup_df) if estimated_bytes <= MAX_BROADCAST_BYTES else lookup_df


def _read_shard_files(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        *map(literal, paths), recursiveFileLookup=True
    )
    metadata = df.metadataColumn("_metadata")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + DOCUMENT_OVERHEAD_BYTES
    return df.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
        size.alias("size"),
        struct("*").alias("row"),
    )


def _write_shard_files(rows_df: DataFrame, folder: str) -> list[ShardFile]:
    """Write each ``row`` partitioned by ``shard``, preserving order, and return per-file statistics."""
    schema = rows_df.schema["row"].dataType
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_no"
    writer = rows_df.select(
        col("shard").alias(partition_col), "row.*"
    ).write.partitionBy(partition_col)
    writer.parquet(f"{folder}/data")
    file_stats_df = (
        _read_shard_files(rows_df.sparkSession, schema, [f"{folder}/data"])
        .groupBy("file")
        .agg(count("*"), F.sum("size"), F.max("size"))
    )
    shard = regexp_extract("file", "=([0-9]+)/[^/]+$", 1).cast("int")
    return sorted(ShardFile(*row) for row in file_stats_df.select(shard, "*").collect())


def _commit_layout(
    spark: SparkSession, schema: StructType, parts: Iterable[ShardFile], folder: str
) -> Shards:
    """Assign slots and offsets to each shard's files in the given order. The manifest is written last."""
    entries, slots, offsets = [], Counter(), Counter()
    for part in sorted(parts, key=lambda part: part.shard):
        entries.append(
            part._replace(first_slot=slots[part.shard], offset=offsets[part.shard])
        )
        slots[part.shard] += part.rows
        offsets[part.shard] += part.size
    create_local_df(spark, [], schema).write.parquet(f"{folder}/schema")
    manifest_df = create_local_df(
        spark, [part._asdict() for part in entries], _MANIFEST_SCHEMA
    )
    manifest_df.coalesce(1).write.parquet(f"{folder}/manifest")
    return Shards(spark, schema, tuple(entries))
