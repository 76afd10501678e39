"""In-memory graph algorithms that run within a single task on input of bounded size."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import md5
from itertools import batched, count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_SHARE = 200


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the best-ranked node of its component, per bounded chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_SHARE):
        yield _find_local_leaders(pa.Table.from_batches(chunk))


def _find_local_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[indices], 2)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(label_components(src, dst, len(ranks)))}
    )


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest ID in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def count_hops(members: pa.Table, pairs: pa.Table) -> pa.Table:
    """Count the sets on each pair's shortest path, using the algorithm in ``paths``."""
    adjacency = defaultdict(dict)
    for item, set_id in _rows(members, "item", "set"):
        adjacency["i" + item]["s" + set_id] = adjacency["s" + set_id]["i" + item] = 1
    contraction_passes = _contract_graph(adjacency)
    node_pairs = (("i" + src, "i" + dst) for src, dst in _rows(pairs, "one", "other"))
    hops = pa.array(
        [
            _shortest_distance(adjacency, contraction_passes, *pair) // 2
            for pair in node_pairs
        ],
        pa.int64(),
    )
    return pairs.select(["one", "other", "component"]).append_column("hops", hops)


def _contract_graph(adjacency: dict[str, dict[str, int]]) -> dict[str, int]:
    """Contract nodes of degree at most two in place and return the pass number of each.

    A contracted node keeps its outgoing edges but loses its incoming ones.
    """
    contraction_passes, pending = {}, set(adjacency)
    for pass_number in count():
        if not pending:
            return contraction_passes
        candidates, pending = pending, set()
        for node in candidates:
            if len(adjacency[node]) > 2 or node in pending:
                continue
            contraction_passes[node] = pass_number
            pending.update(adjacency[node])
            for neighbour in adjacency[node]:
                del adjacency[neighbour][node]
            if len(adjacency[node]) == 2:
                (a, b), length = adjacency[node], sum(adjacency[node].values())
                adjacency[a][b] = adjacency[b][a] = min(
                    length, adjacency[a].get(b, inf)
                )


def _shortest_distance(
    adjacency: dict[str, dict[str, int]],
    contraction_passes: dict[str, int],
    *endpoints: str,
) -> int:
    distances, frontiers, shortest = (
        [{endpoint: 0} for endpoint in endpoints],
        [{endpoint} for endpoint in endpoints],
        inf,
    )

    def expand_frontier(side: int, nodes: set[str]) -> None:
        nonlocal shortest
        dist, opposite_dist = distances[side], distances[1 - side]
        frontiers[side] = frontiers[side] - nodes
        for node in nodes:
            for neighbour, length in adjacency[node].items():
                if dist[node] + length < dist.get(neighbour, inf):
                    dist[neighbour] = dist[node] + length
                    frontiers[side].add(neighbour)
                    shortest = min(
                        shortest, dist[neighbour] + opposite_dist.get(neighbour, inf)
                    )

    for side in (0, 1):
        while contracted := [
            node for node in frontiers[side] if node in contraction_passes
        ]:
            expand_frontier(side, {min(contracted, key=contraction_passes.get)})
    while (
        all(frontiers)
        and sum(min(map(distances[s].get, frontiers[s])) for s in (0, 1)) < shortest
    ):
        side = min(
            (0, 1), key=lambda s: sum(len(adjacency[node]) for node in frontiers[s])
        )
        expand_frontier(side, frontiers[side])
    return shortest


def separate(members: pa.Table, barred: pa.Table) -> pa.Table:
    """Split one component in memory, making exactly the same merges as ``separation``."""
    memberships, conflict_pairs = set(_rows(members, "item", "set")), set(
        _rows(barred, "one", "other")
    )
    items = sorted({item for item, _ in memberships})
    merge_history = []
    for seed in count():
        conflicts, parts_by_set = defaultdict(set), defaultdict(set)
        for left, right in conflict_pairs:
            conflicts[left].add(right)
            conflicts[right].add(left)
        for part, set_id in memberships:
            parts_by_set[set_id].add(part)
        memberships = {
            (p, s)
            for p, s in memberships
            if len(conflicts[p] & parts_by_set[s]) < len(parts_by_set[s]) - 1
        }
        if not memberships:
            break
        merges = _find_safe_merges(memberships, conflicts, seed)
        merge_history += merges.items()
        memberships = {(merges.get(part, part), set_id) for part, set_id in memberships}
        conflict_pairs = {
            (merges.get(left, left), merges.get(right, right))
            for left, right in conflict_pairs
        }
    roots = {}
    for part, target in reversed(merge_history):
        roots[part] = roots.get(target, target)
    return pa.table({"item": items, "part": [roots.get(item, item) for item in items]})


def _find_safe_merges(
    memberships: set[tuple], conflicts: dict[str, set], seed: int
) -> dict[str, str]:
    set_counts = Counter(part for part, _ in memberships)
    ranks = {
        p: (-num_sets, md5(f"{seed} {p}".encode()).hexdigest())
        for p, num_sets in set_counts.items()
    }
    target_by_set, proposals = {}, {}
    for part, set_id in memberships:
        target_by_set[set_id] = min(
            target_by_set.get(set_id, part), part, key=ranks.get
        )
    for part, set_id in memberships:
        if (target := target_by_set[set_id]) != part and target not in conflicts[part]:
            proposals[part] = min(proposals.get(part, target), target, key=ranks.get)
    return {
        part: target
        for part, target in proposals.items()
        if target not in proposals
        and not any(
            other < part and proposals.get(other) == target for other in conflicts[part]
        )
    }


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns), strict=True)
