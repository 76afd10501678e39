"""Pure-Python reference implementations for testing the distributed graph algorithms."""

from collections import defaultdict
from itertools import product


def neighbours(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def hops_from(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def components(edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, labels = neighbours(edges), {}
    for node in sorted(adjacency):
        if node not in labels:
            labels |= dict.fromkeys(hops_from(node, adjacency), node)
    return labels


def edges_from_sets(memberships):
    """Return all ordered pairs of items that share a set, including self-loops."""
    return {
        (a, b)
        for (a, set_a), (b, set_b) in product(memberships, repeat=2)
        if set_a == set_b
    }


def assert_valid_split(labels, memberships, cannot_link_pairs):
    """Assert that clusters are connected, hold no cannot-link pair and cannot be merged further."""
    edges = edges_from_sets(memberships)
    assert components((a, b) for a, b in edges if labels[a] == labels[b]) == labels
    conflicts = {
        frozenset((labels[a], labels[b]))
        for a, b in cannot_link_pairs
        if a in labels and b in labels
    }
    assert all(len(pair) == 2 for pair in conflicts)
    assert {
        frozenset((labels[a], labels[b])) for a, b in edges if labels[a] != labels[b]
    } <= conflicts
