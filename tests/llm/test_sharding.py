"""Test transfer plans against their lower bounds, and shard layouts before and after resharding."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.sharding import Shards, reshard, write_shards
from sluiceway.llm.transfers import FlowNetwork, plan_transfers
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

AMOUNTS = st.lists(st.integers(0, 50), min_size=1, max_size=8)


def get_shard_rows(layout):
    """Return the rows grouped by shard, asserting that each shard's slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in sorted(layout.read().collect(), key=lambda row: row[:2]):
        assert row.slot == len(rows_by_shard[row.shard])
        rows_by_shard[row.shard].append(row.row)
    return rows_by_shard


@settings(max_examples=300, deadline=None, database=None)
@given(AMOUNTS, AMOUNTS, st.lists(st.sampled_from("abc"), min_size=8, max_size=8))
def test_transfer_plan_minimizes_total_and_cross_zone_bytes(sizes, capacities, zones):
    capacities[-1] += max(0, sum(sizes) - sum(capacities))
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones))
    )
    surplus = Counter(dict(enumerate(sizes)))
    zone_surplus = Counter()
    surplus.subtract(dict(enumerate(capacities)))
    for shard, amount in surplus.items():
        zone_surplus[zones[shard]] += amount
    assert sum(size for _, _, size in transfers) == (+surplus).total()
    assert (
        sum(size for src, dst, size in transfers if zones[src] != zones[dst])
        == (+zone_surplus).total()
    )
    for source, target, size in transfers:
        surplus.update({source: -size, target: size})
    assert not +surplus


def test_min_cost_flow_reroutes_greedy_path_to_lower_total_cost():
    network = FlowNetwork()
    for edge, cost in dict(sa=0, sb=0, ax=1, ay=2, bx=2, by=9, xt=0, yt=0).items():
        network.add(*edge, 1, cost)
    network.saturate("s", "t")
    assert sorted("".join(path) for path, _ in network.paths("s", "t")) == [
        "sayt",
        "sbxt",
    ]


def test_transfer_plan_scales_to_many_shards_and_rejects_insufficient_capacity():
    assert (
        len(plan_transfers(dict.fromkeys(range(10_000), 11), [10] * 11_000)) == 10_000
    )
    with pytest.raises(ValueError, match="must hold 11 bytes"):
        plan_transfers({0: 11}, [5, 5])


def test_resharding_up_and_down_preserves_rows_and_balances_sizes(spark, tmp_path):
    texts = [
        "a hot text" if n % 3 == 0 else generate_text(1 + n % 400 % 9, n % 400)
        for n in range(900)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *make_edge_case_rows(generate_text(40, 1000))]
    )
    layout = write_shards(docs_df, f"{tmp_path}/odd [name] 4", 4)
    max_row_size = max(part.largest for part in layout.parts)
    for num_shards in (7, 3):
        capacities = layout.equal_capacities(num_shards)
        reshard(layout, capacities, f"{tmp_path}/odd [name] {num_shards}")
        layout = Shards.open(spark, f"{tmp_path}/odd [name] {num_shards}")
        rows_by_shard = get_shard_rows(layout)
        assert to_multiset(
            row for rows in rows_by_shard.values() for row in rows
        ) == to_multiset(docs_df)
        for shard, capacity in enumerate(capacities):
            size = sum(
                len((row.text or "").encode()) + 16 for row in rows_by_shard[shard]
            )
            assert (
                size == layout.sizes()[shard] and abs(size - capacity) <= max_row_size
            )
        shard_count_by_text = Counter(
            text
            for rows in rows_by_shard.values()
            for text in {row.text for row in rows}
        )
        assert {text for text, n in shard_count_by_text.items() if n > 1} <= {
            "a hot text",
            generate_text(40, 1000),
        }


def test_reshard_rewrites_only_files_with_moved_documents(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", "10")
    old_layout = write_shards(
        make_documents_df(spark, [(n, f"{n:04}") for n in range(100)]),
        f"{tmp_path}/old",
        2,
    )
    new_layout = reshard(
        old_layout,
        [old_layout.sizes()[0] - 20, old_layout.sizes()[1], 20],
        f"{tmp_path}/new",
    )
    before = get_shard_rows(old_layout)
    after = get_shard_rows(new_layout)
    assert (after[0] + after[2], after[1]) == (before[0], before[1]) and len(
        after[2]
    ) == 1
    assert len(set(old_layout.parts) - set(new_layout.parts)) == 1
    assert (
        reshard(new_layout, [10**6] * 3, f"{tmp_path}/same").parts == new_layout.parts
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "x" * 3_000_000), (2, None)]], ids=["empty", "long"]
)
def test_handles_more_shards_than_documents(spark, tmp_path, rows):
    old_layout = write_shards(make_documents_df(spark, rows), f"{tmp_path}/old", 2)
    new_layout = reshard(old_layout, old_layout.equal_capacities(5), f"{tmp_path}/new")
    assert to_multiset(
        row[:2]
        for shard_rows in get_shard_rows(new_layout).values()
        for row in shard_rows
    ) == to_multiset(rows)
