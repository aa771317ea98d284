"""Plan shard rebalancing from current sizes to new capacities as a minimum-cost flow problem."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple

_SOURCE, _SINK = "source", "sink"


class Transfer(NamedTuple):
    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the transfers that fit all data into ``capacities`` while moving the fewest bytes.

    Ties are broken by minimizing the bytes moved between ``zones``, such as racks or regions.
    Transfers are routed through one hub node per zone, so the network size is linear in the
    number of shards.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if sum(capacities) < total_bytes or min(capacities, default=0) < 0:
        raise ValueError(
            f"The capacities must not be negative and must hold {total_bytes:,} bytes"
        )
    network = FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add(_SOURCE, ("old", shard), size, cost=0)
        network.add(("old", shard), ("new", shard), size, cost=0)
        network.add(("old", shard), ("hub", zones.get(shard)), size, cost=1)
    for shard, capacity in enumerate(capacities):
        network.add(("hub", zones.get(shard)), ("new", shard), capacity, cost=0)
        network.add(("new", shard), _SINK, capacity, cost=0)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("hub", zone), "backbone", total_bytes, cost=1)
        network.add("backbone", ("hub", zone), total_bytes, cost=0)
    network.saturate(_SOURCE, _SINK)

    bytes_by_pair: Counter[tuple[int, int]] = Counter()
    for path, size in network.paths(_SOURCE, _SINK):
        bytes_by_pair[path[1][1], path[-2][1]] += size
    return [
        Transfer(*pair, size)
        for pair, size in sorted(bytes_by_pair.items())
        if pair[0] != pair[1]
    ]


class FlowNetwork:
    """A residual flow network.

    Edge ``e ^ 1`` is the reverse of ``e``; its residual capacity (``room``) is the flow on ``e``.
    """

    def __init__(self) -> None:
        self.leaving: dict[Hashable, list[int]] = defaultdict(list)
        self.head: list[Hashable] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        self.leaving[tail].append(len(self.head))
        self.leaving[head].append(len(self.head) + 1)
        self.head += [head, tail]
        self.room += [capacity, 0]
        self.cost += [cost, -cost]

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute a min-cost max flow by repeatedly saturating all shortest augmenting paths."""
        while sink in (distances := self._distances(source)):
            admissible_edges = {
                node: deque(
                    edge
                    for edge in self.leaving[node]
                    if distances.get(self.head[edge])
                    == (cost + self.cost[edge], hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            for path, amount in self._drain(admissible_edges, self.room, source, sink):
                for edge in path:
                    self.room[edge ^ 1] += amount

    def paths(self, source: Hashable, sink: Hashable) -> Iterator[tuple[list, int]]:
        """Decompose the flow into source-to-sink paths, yielding ``(nodes, amount)`` for each."""
        flow = [self.room[edge ^ 1] for edge in range(len(self.room))]
        forward_edges = {
            node: deque(edge for edge in edges if edge % 2 == 0)
            for node, edges in self.leaving.items()
        }
        for path, amount in self._drain(forward_edges, flow, source, sink):
            yield [source, *(self.head[edge] for edge in path)], amount

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return ``(cost, hops)`` of the shortest residual path to each node (Bellman-Ford)."""
        distances, frontier = {source: (0, 0)}, [source]
        while frontier:
            relaxed = {}
            for node in frontier:
                cost, hops = distances[node]
                for edge in self.leaving[node]:
                    head = self.head[edge]
                    candidate = (cost + self.cost[edge], hops + 1)
                    if self.room[edge] and (
                        head not in distances or candidate < distances[head]
                    ):
                        distances[head] = relaxed[head] = candidate
            frontier = list(relaxed)
        return distances

    def _drain(
        self,
        edges: dict[Hashable, deque],
        capacities: list[int],
        source: Hashable,
        sink: Hashable,
    ) -> Iterator[tuple[list[int], int]]:
        """Yield the paths of a blocking flow over acyclic ``edges``, consuming ``capacities``."""
        path: list[int] = []
        while edges[source]:
            node = self.head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(capacities[edge] for edge in path)
                for edge in path:
                    capacities[edge] -= bottleneck
                yield path, bottleneck
                path = []
            elif not edges[node]:
                edges[self.head[path.pop() ^ 1]].popleft()
            elif capacities[edges[node][0]]:
                path.append(edges[node][0])
            else:
                edges[node].popleft()
