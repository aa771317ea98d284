"""Distributed connected components for graphs of any size or degree distribution."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from sluiceway.llm.frames import materialize_to_scratch

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its connected ``component``.

    ``edges`` (``left``, ``right``) should already be materialized. Each task contracts one
    partition of the edges. A node assigned different roots in different partitions adds edges
    between those roots, and that smaller graph is solved recursively until it fits in a single
    partition. Edges are range-partitioned on both endpoints, which spreads high-degree nodes across
    tasks to avoid skew.
    """
    num_partitions = -(-edges.count() // LINKS_PER_TASK)
    schema = "node long, component long"
    if num_partitions <= 1:
        return materialize_to_scratch(
            edges.repartition(1).mapInArrow(_contract_edges, schema)
        )
    partitioned_edges = edges.select(
        greatest("left", "right").alias("left"), least("left", "right").alias("right")
    ).repartitionByRange(num_partitions, "left", "right")
    local_components = materialize_to_scratch(
        partitioned_edges.mapInArrow(_contract_edges, schema)
    )
    roots = materialize_to_scratch(
        local_components.groupBy("node").agg(F.min("component").alias("root"))
    )
    root_edges = (
        local_components.join(roots, "node")
        .filter(col("component") != col("root"))
        .select(col("component").alias("left"), col("root").alias("right"))
    )
    root_components = connected_components(
        materialize_to_scratch(root_edges.distinct())
    )
    return roots.join(
        root_components.withColumnRenamed("node", "root"), "root", "left"
    ).select("node", coalesce("component", "root").alias("component"))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's components by hooking to the smallest root and pointer jumping."""
    endpoints = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
