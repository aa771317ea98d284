"""Cluster near-duplicate documents by word-shingle similarity and keep one per cluster.

Exact duplicates are collapsed into one node. Three progressively wider searches of the LSH forest
then generate candidate edges: each node's neighbours by longest common prefix, the best matches for
nodes still outside their root's main component, and finally all pairs that share a root but not a
component. The first two passes connect even very large clusters in linear time; the last recovers
any edges they missed. Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sluiceway.llm.arrays import to_list_array, rebatch_by_size
from sluiceway.llm.components import connected_components
from sluiceway.llm.frames import (
    content_digest,
    select_texts_with_digest,
    document_join_condition,
    materialize_for_hash_join,
    materialize_to_scratch,
    exclude_documents,
)
from sluiceway.llm.lsh_forest import (
    NO_TREE,
    Forest,
    get_root_members,
    find_unresolved_roots,
)
from sluiceway.llm.shingles import ShingleSets

# Number of neighbours compared per node in the first two passes. The last pass compares all.
FIRST_NEIGHBOURS = 3
# Roots with more outer blocks than this are searched by prefix filtering on rare shingles.
CROWDED_BLOCKS = 1
PARITY_BITS = 2048
_SIGNATURE_BATCH_BYTES = 1 << 19


def find_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Transitively cluster documents whose Jaccard similarity is at least ``forest.min_percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the document's connected component) and ``kept`` (whether that is the document's own id).

    A text that is null or has no words has no shingles and no edges. Rows with the same id are
    separate documents, and every row with its component's smallest id is marked ``kept``. A null id
    is used as the ``component_id`` only if the component has no other id. Texts are compared in
    full, regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_components(docs, forest).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``find_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by the smallest text digest, then
    arbitrarily among rows with the same id and text. Rows with no words belong to no cluster and
    are always kept.
    """
    members = _assign_components(docs, forest).filter(col("n_shingles") > 0)
    is_canonical = col("doc_id").eqNullSafe(col("component_id")) & (
        col("digest") == col("leader")
    )
    # Grouping by a struct forces a new shuffle, which lets Spark split a skewed join.
    group_key = struct("doc_id", "digest", is_canonical.alias("wins")).alias("verdict")
    doc_counts = materialize_to_scratch(
        members.groupBy(group_key).count().select("verdict.*", "count")
    )
    ties = materialize_to_scratch(doc_counts.filter(col("wins") & (col("count") > 1)))
    deduped_ties = (
        docs.join(ties, document_join_condition(docs, ties), "left_semi")
        .select(
            "doc_id",
            content_digest(col("text")).alias("digest"),
            struct("*").alias("row"),
        )
        .dropDuplicates(["doc_id", "digest"])
        .select("row.*")
    )
    return exclude_documents(
        docs, doc_counts.filter(~col("wins") | (col("count") > 1))
    ).union(deduped_ties)


def _assign_components(docs: DataFrame, forest: Forest) -> DataFrame:
    """Label each row with its ``component_id`` and the canonical document's digest (``leader``)."""
    rows = select_texts_with_digest(docs)
    schema = "doc_id long, digest binary, n_shingles long, paths array<long>"
    signatures = materialize_to_scratch(
        rows.mapInArrow(partial(_compute_signatures, forest=forest), schema)
    )
    nodes = materialize_to_scratch(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("paths").alias("paths"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _compute_node_components(rows, nodes, forest)
    labelled_nodes = _with_component(
        nodes.select("node", "doc_id", "digest"), components
    )
    min_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    canonical_docs = labelled_nodes.groupBy("component").agg(
        min_doc["doc_id"].alias("component_id"), min_doc["digest"].alias("leader")
    )
    digest_labels = labelled_nodes.join(
        materialize_to_scratch(canonical_docs), "component"
    ).select("digest", "component_id", "leader")
    return signatures.join(digest_labels, "digest", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _compute_node_components(
    rows: DataFrame, nodes: DataFrame, forest: Forest
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    leaves = materialize_to_scratch(forest.leaves(nodes))
    candidate_nodes = materialize_for_hash_join(nodes.join(leaves, "node", "left_semi"))
    texts = materialize_to_scratch(_get_candidate_texts(rows, candidate_nodes, forest))
    edges = materialize_to_scratch(
        _verify_pairs(_select_nearest_neighbours(leaves), texts, forest)
    )
    components = connected_components(edges)
    for find_candidates in (
        _find_best_candidate_pairs,
        _find_remaining_candidate_pairs,
    ):
        pairs = find_candidates(leaves, components, texts, forest)
        new_edges = materialize_to_scratch(_verify_pairs(pairs, texts, forest))
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(edges)
    return components


def _find_best_candidate_pairs(
    leaves: DataFrame, components: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    leaves = _with_component(leaves, components)
    members = get_root_members(find_unresolved_roots(leaves), leaves)
    return _select_nearest_neighbours(forest.best_partners(members, texts))


def _find_remaining_candidate_pairs(
    leaves: DataFrame, components: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Return every pair that shares a root and could still connect two components.

    Texts that share only boilerplate collide in the same roots. Comparing all their pairs would be
    quadratic, so oversized roots fall back to prefix filtering on their members' rare shingles.
    """
    leaves = _with_component(leaves, components)
    roots = find_unresolved_roots(leaves)
    is_oversized = col("outer_blocks") > CROWDED_BLOCKS
    members = get_root_members(roots.filter(~is_oversized), leaves)
    if not roots.filter(is_oversized).isEmpty():
        oversized_root_texts = texts.join(
            get_root_members(roots.filter(is_oversized), leaves), "node", "left_semi"
        )
        prefix_leaves = _with_component(
            _build_prefix_filter_leaves(oversized_root_texts, forest), components
        )
        members = members.unionByName(
            get_root_members(find_unresolved_roots(prefix_leaves), prefix_leaves)
        )
    return forest.open_pairs(members, texts)


def _build_prefix_filter_leaves(texts: DataFrame, forest: Forest) -> DataFrame:
    """Build leaves with rare shingles as roots, such that any two matching texts share a root.

    Each text's shingles are ranked by descending document frequency. The rank of the rarest shingle
    shared by two matching texts is at least the size of their overlap. For a threshold ``t``, that
    overlap is at least ``t`` of either text and ``2t / (1 + t)`` of the smaller one.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            row_indices, hashes = ShingleSets(
                batch["text"], forest.shingle_words
            ).hashed_members()
            yield batch.drop_columns("text").take(row_indices).append_column(
                "root", pa.array(hashes)
            )

    node_texts = texts.select("node", "n_shingles", "text")
    shingles = node_texts.mapInArrow(
        explode_shingles, "node long, n_shingles long, root long"
    )
    shared_shingles = materialize_to_scratch(
        shingles.groupBy("root").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "root")
    ranked = shingles.join(shared_shingles, "root").withColumn(
        "rank", row_number().over(frequency_window)
    )
    rank = col("rank").cast("long")
    size = col("n_shingles")
    min_percent = forest.min_percent
    probe_prefix = materialize_to_scratch(
        ranked.filter(100 * rank >= min_percent * size)
    )
    index_prefix = materialize_to_scratch(
        probe_prefix.filter((100 + min_percent) * rank >= 2 * min_percent * size)[
            ["root"]
        ].distinct()
    )
    return probe_prefix.join(index_prefix, "root").select(
        lit(NO_TREE).alias("tree"), "root", "node"
    )


def _get_candidate_texts(
    rows: DataFrame, candidate_nodes: DataFrame, forest: Forest
) -> DataFrame:
    """Return the nodes that share a root, with their ``text`` and ``parities``."""

    def add_parities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            parities = ShingleSets(batch["text"], forest.shingle_words).parities(
                PARITY_BITS
            )
            yield batch.append_column("parities", _to_long_arrays(parities))

    joined = rows.join(candidate_nodes, document_join_condition(rows, candidate_nodes))
    texts = joined.select("node", "n_shingles", "paths", "text").distinct()
    return texts.mapInArrow(
        add_parities, f"{texts.schema.toDDL()}, parities array<long>"
    )


def _select_nearest_neighbours(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with its nearest candidates. A node has at most one candidate per tree."""
    sort_key = struct("closeness", xxhash64("node", "neighbour"), "neighbour")
    neighbours = array_distinct(
        sort_array(collect_set(sort_key), asc=False)["neighbour"]
    )
    nearest = (
        candidates.filter(col("neighbour").isNotNull())
        .groupBy("node")
        .agg(F.slice(neighbours, 1, FIRST_NEIGHBOURS).alias("closest"))
        .select("node", explode("closest").alias("other"))
    )
    endpoints = greatest("node", "other").alias("left"), least("node", "other").alias(
        "right"
    )
    return nearest.select(*endpoints).distinct()


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, defaulting to its own id for nodes with no edges."""
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _verify_pairs(pairs: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""

    def filter_by_jaccard(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "left_text", "right_text"):
            pair_texts = pa.concat_arrays([batch["left_text"], batch["right_text"]])
            pair_texts = pair_texts.dictionary_encode()
            shingle_sets = ShingleSets(pair_texts.dictionary, forest.shingle_words)
            left, right = pair_texts.indices.to_numpy().astype(np.int64).reshape(2, -1)
            intersection = shingle_sets.overlaps(left, right)
            union = shingle_sets.sizes[left] + shingle_sets.sizes[right] - intersection
            yield batch.select(["left", "right"]).filter(
                100 * intersection >= forest.min_percent * union
            )

    for side in ("left", "right"):
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"{side}_text"), side
        )
    return pairs.mapInArrow(filter_by_jaccard, "left long, right long")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", limit=_SIGNATURE_BATCH_BYTES):
        shingle_sets = ShingleSets(batch["text"], forest.shingle_words)
        yield (
            batch.select(["doc_id", "digest"])
            .append_column("n_shingles", pa.array(shingle_sets.sizes))
            .append_column(
                "paths", _to_long_arrays(shingle_sets.signatures(forest.digits))
            )
        )


def _to_long_arrays(byte_matrix: np.ndarray) -> pa.Array:
    """Pack each row of bytes into an int64 array, eight bytes per element."""
    longs = byte_matrix.view(np.int64)
    return to_list_array(longs.ravel(), np.arange(len(longs) + 1) * longs.shape[1])
