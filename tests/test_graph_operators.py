"""Tests that compare task-local and distributed graph operators with reference implementations."""

import random

import pyarrow as pa
import pytest
from homeledger.operators.graph import find_roots, connected_components
from homeledger.operators.graph_tasks import count_hops
from homeledger.operators.paths import compute_hop_counts
from homeledger.operators.separation import split_components
from tests.compare import table, collect_tuples
from tests.graphs import (
    assert_valid_split,
    components,
    hops_from,
    neighbours,
    edges_from_sets,
)

MANY_SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
IN_TASKS, MIXED = 10_000, 12


@pytest.mark.parametrize(
    "settings", [{}, MANY_SMALL_PARTITIONS], ids=["one_pass", "many_passes"]
)
def test_connected_components_on_chain_star_and_random_edges(
    spark, configure, settings
):
    configure(settings)
    rng = random.Random(0)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(1000)]
    edges += [("hub", f"s{n}") for n in range(700)]
    edges += [tuple(f"é{n}" for n in rng.sample(range(900), 2)) for _ in range(400)]
    edges_df = table(
        spark, [*edges, *edges[:9], ("loop", "loop")], "a string, b string"
    )
    assert dict(collect_tuples(connected_components(edges_df))) == components(edges)


def test_find_roots_resolves_chains_of_any_length(spark):
    parents = [(str(n + 1), str(n)) for n in range(20)] + [("branch", "5"), ("b", "a")]
    roots = collect_tuples(
        find_roots(table(spark, parents, "node string, parent string"))
    )
    expected_chain = [(str(n), "0", n) for n in range(1, 21)]
    assert roots == sorted([*expected_chain, ("branch", "0", 6), ("b", "a", 1)])


def build_sample_graph(spark):
    """Build overlapping sets with a hub, a chain and isolated components, plus connected pairs."""
    rng = random.Random(3)
    memberships = {(str(n), "hub") for n in range(12)}
    memberships |= {
        (str(rng.randrange(30)), f"s{rng.randrange(16)}") for _ in range(40)
    }
    memberships |= {
        (f"c{n + step}", f"link{n}") for n in range(3) for step in (0, 1)
    } | {("c0", "hub")}
    memberships |= {
        ("x", "island"),
        ("y", "island"),
        ("z", "island"),
        ("p", "calm"),
        ("q", "calm"),
    }
    component_ids = components(edges_from_sets(memberships))
    pairs = {
        tuple(sorted(rng.sample(sorted(component_ids.keys() - {"p"}), 2)))
        for _ in range(25)
    }
    pairs = sorted(
        (a, b)
        for a, b in pairs | {("x", "y"), ("3", "c3")}
        if component_ids[a] == component_ids[b]
    )
    member_rows = [
        (item, group, component_ids[item]) for item, group in sorted(memberships)
    ]
    members_df = table(spark, member_rows, "i string, s string, c string")
    pairs_df = table(
        spark,
        [(*p, component_ids[p[0]]) for p in pairs],
        "a string, b string, c string",
    )
    return memberships, pairs, members_df, pairs_df


@pytest.mark.parametrize("task_rows", [IN_TASKS, MIXED])
def test_hop_counts(spark, task_rows):
    memberships, pairs, members_df, pairs_df = build_sample_graph(spark)
    adjacency = neighbours(edges_from_sets(memberships))
    actual = collect_tuples(
        compute_hop_counts(members_df, pairs_df, task_rows), "a", "b", "hops"
    )
    assert actual == [(a, b, hops_from(a, adjacency)[b]) for a, b in pairs]


def test_local_hop_counts_across_graph_densities():
    for seed in range(150):
        rng = random.Random(seed)
        memberships = {
            (str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(50 + seed)
        }
        adjacency = neighbours(edges_from_sets(memberships))
        expected = [
            (a, b, n)
            for a in adjacency
            for b, n in hops_from(a, adjacency).items()
            if a < b
        ]
        assert count_hops_locally(memberships, [row[:2] for row in expected]) == [
            row[2] for row in expected
        ]


def test_local_hop_counts_scale_to_large_cycle():
    size = 40_000
    memberships = [
        (str((n + step) % size), str(n)) for n in range(size) for step in (0, 1)
    ]
    pairs = [(n, (7 * n + 1) % size) for n in range(0, size, 4)]
    actual = count_hops_locally(memberships, [(str(a), str(b)) for a, b in pairs])
    assert actual == [min((a - b) % size, (b - a) % size) for a, b in pairs]


def count_hops_locally(memberships, pairs):
    members_table = pa.Table.from_pylist(
        [{"item": item, "set": group} for item, group in memberships]
    )
    pairs_table = pa.Table.from_pylist(
        [{"one": a, "other": b, "component": ""} for a, b in pairs]
    )
    return count_hops(members_table, pairs_table)["hops"].to_pylist()


def test_split_components_is_valid_and_independent_of_task_size(spark):
    memberships, cannot_link_pairs, members_df, pairs_df = build_sample_graph(spark)
    task_local, mixed = (
        collect_tuples(split_components(members_df, pairs_df, limit))
        for limit in (IN_TASKS, MIXED)
    )
    assert task_local == mixed
    assert_valid_split(dict(task_local), memberships, cannot_link_pairs)


def test_split_components_is_independent_of_row_order(spark):
    _, _, members_df, cannot_link_df = build_sample_graph(spark)
    shuffled = split_components(
        members_df.repartition(5), cannot_link_df.repartition(3)
    )
    assert collect_tuples(shuffled) == collect_tuples(
        split_components(members_df, cannot_link_df)
    )
