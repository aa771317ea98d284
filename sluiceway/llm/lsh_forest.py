"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree, every text has a *path* of eight one-byte MinHash digits, and the tree is represented
as the texts sorted by path. A *region* is the set of texts whose paths share a prefix; a *root* is
the shortest prefix considered, equivalent to an LSH bucket. Nodes are materialized rows of
``node``, ``n_shingles`` and ``paths``. Searches within a root also require the ``parities`` of
each node's shingle set.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from sluiceway.llm.arrays import (
    parent_indices,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from sluiceway.llm.frames import materialize_to_scratch

PATH_DIGITS = 8
# Number of texts per side of a tile, the unit of work for searching an unresolved root.
TILE_SIDE = 512
# Sentinel tree id for roots that are not path prefixes.
NO_TREE = -1
_PAIRS_PER_STEP = 1 << 13
# How far a true match's signature agreement may fall below the threshold, in standard deviations.
_AGREEMENT_MARGIN = 5


@dataclass(frozen=True)
class Forest:
    """Similarity threshold and LSH forest parameters for finding near-duplicate pairs.

    A pair with similarity ``s`` shares no root with probability ``(1 - s ** root_depth) ** trees``.
    With the defaults, this false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    Regions are split on longer prefixes until they contain at most ``region_size`` texts.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    root_depth: int = 5
    region_size: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.root_depth <= PATH_DIGITS):
            raise ValueError(
                f"min_percent must lie in 1..100 and root_depth in 1..{PATH_DIGITS}"
            )
        if min(self.shingle_words, self.trees, self.region_size) < 1:
            raise ValueError("shingle_words, trees and region_size must be positive")

    @property
    def digits(self) -> int:
        return self.trees * PATH_DIGITS

    def root_of(self, paths: np.ndarray) -> np.ndarray:
        return paths >> 8 * (PATH_DIGITS - self.root_depth)

    def leaves(self, nodes: DataFrame) -> DataFrame:
        """Sort each tree by path and return the entries that may share a root with another.

        Each row has ``tree``, ``root``, ``node``, the preceding ``neighbour`` in its region (if
        any) and ``closeness``, the length of their common prefix. Ties between equal paths are
        broken by a per-tree hash, which also spreads a skewed region across tasks.
        """
        entries = nodes.select("node", posexplode("paths").alias("tree", "path"))
        root = shiftright("path", 8 * (PATH_DIGITS - self.root_depth))
        sort_keys = [root, col("tree"), col("path"), xxhash64("tree", "node")]
        sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_entries.mapInArrow(
            self._find_neighbours,
            "tree int, root long, node long, neighbour long, closeness long",
        )

    def _find_neighbours(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tree, path, node = (
                batch[name].to_numpy() for name in ("tree", "path", "node")
            )
            prefix_length = sum(
                ~run_start_mask(path >> 8 * n_dropped)
                for n_dropped in range(PATH_DIGITS)
            )
            prefix_length[run_start_mask(tree)] = 0
            depth = np.full(len(batch), self.root_depth)
            for level in range(self.root_depth, PATH_DIGITS):
                region = np.cumsum(prefix_length < level)
                depth += np.bincount(region)[region] > self.region_size

            # Keep the first and last entries, which may share a root with an adjacent batch.
            shares_root = np.append(prefix_length >= self.root_depth, True)
            shares_root[0] = True
            neighbour = pa.array(np.roll(node, 1), mask=prefix_length < depth)
            columns = [tree, self.root_of(path), node, neighbour, prefix_length]
            leaves = pa.record_batch(
                columns, ["tree", "root", "node", "neighbour", "closeness"]
            )
            yield leaves.filter(shares_root[:-1] | shares_root[1:])

    def best_partners(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Find each outer node's best ``neighbour`` by ``closeness`` in one random tile per root."""
        tiles = _group_into_tiles(members, nodes, _assign_random_tile())
        return tiles.mapInArrow(
            self._pick_partners, "node long, neighbour long, closeness long"
        )

    def open_pairs(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return all candidate pairs (``left``, ``right``) of an outer node and a node in its root."""
        tiles = _group_into_tiles(members, nodes, _assign_all_tiles())
        return tiles.mapInArrow(self._list_pairs, "left long, right long").distinct()

    def _pick_partners(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pairs in self._compare(batches):
            ranked = pairs.sort_by([("left", "ascending"), ("agreement", "descending")])
            best = ranked.drop_columns("first_meeting").filter(
                run_start_mask(np.array(ranked["left"]))
            )
            yield best.rename_columns(["node", "neighbour", "closeness"])

    def _list_pairs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pairs in self._compare(batches):
            yield pairs.select(["left", "right"]).filter(pairs["first_meeting"])

    def _compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tile's cross-component pairs that pass the size, parity and signature filters.

        ``first_meeting`` is true in the first tree where the pair shares a root, and for ``NO_TREE``.
        """
        threshold = self.min_percent / 100
        stddev = math.sqrt(self.digits * threshold * (1 - threshold))
        min_agreement = self.digits * threshold - _AGREEMENT_MARGIN * stddev
        for batch in rebatch_by_key(batches, "tile"):
            tile, is_probe, is_main, tree, node, component, size = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (
                    "tile",
                    "asks",
                    "is_main",
                    "tree",
                    "node",
                    "component",
                    "n_shingles",
                )
            )
            paths, parities = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("paths", "parities")
            )
            probe_rows = np.flatnonzero(is_probe)
            build_rows = np.flatnonzero(~is_probe)
            starts = np.searchsorted(tile[build_rows], tile[probe_rows])
            counts = (
                np.searchsorted(tile[build_rows], tile[probe_rows], "right") - starts
            )
            for chunk in slice_by_weight(counts, _PAIRS_PER_STEP):
                a = probe_rows[chunk][parent_indices(counts[chunk])]
                b = build_rows[concat_ranges(starts[chunk], counts[chunk])]
                min_size = np.minimum(size[a], size[b])
                max_size = np.maximum(size[a], size[b])
                is_candidate = (component[a] != component[b]) & (
                    is_main[b] | (node[a] > node[b])
                )
                is_candidate &= 100 * min_size >= self.min_percent * max_size
                a, b = a[is_candidate], b[is_candidate]
                hamming_distance = np.bitwise_count(
                    (parities[a] ^ parities[b]).view(np.uint64)
                ).sum(axis=1)
                max_distance = (
                    (100 - self.min_percent)
                    * (size[a] + size[b])
                    // (100 + self.min_percent)
                )
                a = a[hamming_distance <= max_distance]
                b = b[hamming_distance <= max_distance]
                path_xor = paths[a] ^ paths[b]
                first_tree = (self.root_of(path_xor) == 0).argmax(axis=1)
                pairs = {
                    "left": node[a],
                    "right": node[b],
                    "agreement": (path_xor.view(np.uint8) == 0).sum(axis=1),
                    "first_meeting": (tree[a] == first_tree) | (tree[a] == NO_TREE),
                }
                yield pa.record_batch(pairs).filter(pairs["agreement"] >= min_agreement)


def find_unresolved_roots(leaves: DataFrame) -> DataFrame:
    """Materialize and return the roots whose leaves span more than one ``component``.

    A root's largest component is its *main* component and needs no internal comparisons, regardless
    of size. The remaining texts are *outer* nodes. Each row gives the number of blocks that the
    main and outer nodes are split into.
    """
    largest_component = F.max(struct("count", "component"))
    roots = (
        leaves.groupBy("tree", "root", "component")
        .count()
        .groupBy("tree", "root")
        .agg(
            largest_component["component"].alias("main"),
            ceil((F.sum("count") - largest_component["count"]) / TILE_SIDE).alias(
                "outer_blocks"
            ),
            ceil(largest_component["count"] / TILE_SIDE).alias("main_blocks"),
        )
    )
    return materialize_to_scratch(roots.filter(col("outer_blocks") > 0))


def get_root_members(roots: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the leaves of the given unresolved roots, with an ``is_main`` flag."""
    members = leaves.select("tree", "root", "node", "component").join(
        roots, ["tree", "root"]
    )
    return members.withColumn("is_main", col("component") == col("main"))


def _group_into_tiles(
    members: DataFrame, nodes: DataFrame, tile_assignments: Column
) -> DataFrame:
    """Join members to their sketches, then repartition and sort by tile."""
    assigned = members.join(nodes, "node").select(
        "tree",
        "node",
        "component",
        "is_main",
        "n_shingles",
        "paths",
        "parities",
        inline(tile_assignments),
    )
    return assigned.repartition("tile").sortWithinPartitions("tile")


def _tile_assignment(
    probe_block: Column, build_block: Column, is_probe: bool
) -> Column:
    tile = xxhash64("tree", "root", probe_block, build_block)
    return struct(tile.alias("tile"), lit(is_probe).alias("asks"))


def _assign_random_tile() -> Column:
    """Hash each root member to the build side of one tile; outer nodes also probe that tile."""
    block = pmod(xxhash64("tree", "node"), col("outer_blocks") + col("main_blocks") - 1)
    build_side = _tile_assignment(block, block, False)
    probe_side = _tile_assignment(block, block, True)
    return when(col("is_main"), array(build_side)).otherwise(
        array(build_side, probe_side)
    )


def _assign_all_tiles() -> Column:
    """Assign a tile to each pair of an outer block (probe side) and any root block (build side)."""
    is_main = col("is_main")
    n_outer = col("outer_blocks")
    n_main = col("main_blocks")
    node_hash = xxhash64("node")
    zero = lit(0).cast("long")
    block = when(is_main, n_outer + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_outer)
    )
    build_side = transform(
        sequence(zero, n_outer - 1), lambda i: _tile_assignment(i, block, False)
    )
    probe_side = transform(
        sequence(zero, n_outer + n_main - 1), lambda i: _tile_assignment(block, i, True)
    )
    return when(is_main, build_side).otherwise(concat(build_side, probe_side))
