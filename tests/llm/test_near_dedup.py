"""Test the LSH forest and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import components, lsh_forest, near_dedup
from sluiceway.llm.lsh_forest import Forest
from sluiceway.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from sluiceway.llm.shingles import ShingleSets
from sluiceway.runtime import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def shingles(text, width):
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_near_dedup(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = itertools.combinations(shingle_sets, 2)
    overlaps = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    edges = [
        pair
        for pair, (intersection, union) in overlaps.items()
        if 5 * intersection >= 4 * union > 0
    ]
    component_ids = connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingle_sets
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \n\xa0", max_size=30), min_size=2, max_size=6),
    st.integers(1, 25),
)
def test_shingle_set_sizes_and_overlaps_are_exact(texts, width):
    shingle_sets = ShingleSets(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    assert list(shingle_sets.sizes) == list(map(len, expected))
    indices = np.arange(len(texts))
    assert list(shingle_sets.overlaps(indices, indices[::-1])) == [
        len(a & b) for a, b in zip(expected, expected[::-1])
    ]
    parities = shingle_sets.parities(64)
    assert np.bitwise_count(parities[0] ^ parities[1]).sum() <= len(
        expected[0] ^ expected[1]
    )


def test_signature_collision_rate_at_threshold_matches_theory():
    ranges = [
        range(200 * n + shift, 200 * n + shift + 90)
        for n in range(500)
        for shift in (0, 10)
    ]
    texts = pa.array(" ".join(map(str, words)) for words in ranges)
    signatures = ShingleSets(texts, 1).signatures(256).reshape(500, 2, 32, 8)
    matches = signatures[:, 0] == signatures[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.sum(axis=(1, 2)).std() == pytest.approx(6.4, rel=0.15)
    assert matches[:, :, 3:].all(axis=2).mean() == pytest.approx(0.8**5, abs=0.015)


@pytest.mark.parametrize("neighbours, crowded", [(3, 1), (0, 1), (0, 1000)])
def test_matches_brute_force_for_dense_clusters_near_threshold(
    spark, monkeypatch, neighbours, crowded
):
    monkeypatch.setattr(near_dedup, "FIRST_NEIGHBOURS", neighbours)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", crowded)
    monkeypatch.setattr(lsh_forest, "TILE_SIDE", 16)
    rng, texts = random.Random(1), []
    for variant in range(300):
        words = generate_text(60, seed=1 if variant % 3 else 2).split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(60)] = f"new{variant}"
        texts.append(" ".join(words))
    texts += [" ".join(map(str, range(shift, shift + 91))) for shift in (0, 10, 20, 31)]
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows, 2)
    assert [row[2] for row in expected[-4:]] == [300, 300, 300, 303]
    assert 20 < sum(row[3] for row in expected) < 200
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows), Forest(shingle_words=2))
    ) == to_multiset(expected)


def test_merges_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 650)),
        (300, 301),
    ]
    edges_df = create_local_df(
        spark, [{"left": a, "right": b} for a, b in edges], "left long, right long"
    )
    expected = connected_components(set(itertools.chain(*edges)), edges)
    assert to_multiset(components.connected_components(edges_df)) == to_multiset(
        expected.items()
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows(" ".join(map(str, range(200_000))))
    )
    assert to_multiset(find_near_duplicates(docs_df)) == to_multiset(
        [
            *[(doc_id, 0, doc_id, True) for doc_id in (1000, 1001, 1002, None)],
            *[(1003, 199_996, 1003, True)] * 2,
            (None, 199_996, 1003, False),
            (1003, 1, 1003, True),
            (1004, 1, 1004, True),
        ]
    )
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_keeps_one_row_per_group_despite_ties(spark):
    tied_rows = [
        (7, generate_text(100, 2)),
        (7, generate_text(101, 2)),
        (8, generate_text(100, 2).replace("k", "K")),
    ]
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(generate_text(50, 1)), *tied_rows]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [7, 1000, 1001, 1002, 1003, 1003, 1004, None]
    assert to_multiset(deduped_df.select("doc_id", "digest")) == to_multiset(
        (doc_id, "extra") for doc_id in expected_ids
    )
