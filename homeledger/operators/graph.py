"""Connected components and root lookup in forests. Nodes are non-null strings."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators import graph_tasks
from homeledger.operators.joins import join_null_safe, find_hot_keys, join_pair_details
from homeledger.operators.ranking import keep_one_per_key
from homeledger.sources.scratch import materialize

# Maximum number of rows from one component to process in a single task.
MAX_TASK_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each non-isolated node. A component's id is its minimum node.

    Each iteration contracts the graph. Every partition merges its locally connected nodes into
    randomly ranked leaders, and the edges between different leaders form the next graph. Random
    ranks shrink even a long path by a constant fraction per iteration (Bögeholz et al., "In-database
    connected component analysis", 2020). Rebalancing bounds partition size even for high-degree nodes.
    """
    edges = _normalize_edges(edges)
    leader_history = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_history)))
        leader_history.append(leaders)
        edge_leaders = join_pair_details(edges, leaders, "a", "b")
        edges = _normalize_edges(edge_leaders.select("first_leader", "second_leader"))
    if not leader_history:
        return edges.toDF("node", "component")

    labels = leader_history.pop()
    for leaders in reversed(leader_history):
        propagated = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = materialize(
            propagated.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_null_safe(labels, component_ids, ["leader"]).drop("leader")


def overlap_components(members: DataFrame) -> DataFrame:
    """Add ``component`` to (item, set) rows: the minimum set id reachable through shared items.

    Only overlapping sets enter the iteration, and each set is a single node regardless of its size.
    ``members`` is read three times.
    """
    item_column, set_column = members.columns
    item_stats = members.groupBy(item_column).agg(
        F.min(set_column).alias("_least"), F.count("*").alias("_sets")
    )
    edges = join_null_safe(
        members, item_stats.filter(F.col("_sets") > 1), [item_column], "inner"
    )
    components = connected_components(edges.select("_least", set_column)).toDF(
        set_column, "component"
    )
    return members.join(components, set_column, "left").select(
        item_column, set_column, F.coalesce("component", set_column).alias("component")
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return (node, root, depth) for a forest's (node, parent) rows, using pointer jumping."""
    ancestors = materialize(
        parents.toDF("node", "root").withColumn("depth", F.lit(1).cast("long"))
    )
    while True:
        next_hops = ancestors.toDF("root", "further", "further_depth")
        if ancestors.join(next_hops, "root", "left_semi").isEmpty():
            return ancestors
        ancestors = materialize(
            ancestors.join(next_hops, "root", "left").select(
                "node",
                F.coalesce("further", "root").alias("root"),
                (F.col("depth") + F.coalesce("further_depth", F.lit(0))).alias("depth"),
            )
        )


def solve_by_component(
    members: DataFrame,
    pairs: DataFrame,
    local_solver: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    distributed_solver: Callable[[DataFrame, DataFrame], DataFrame],
    max_task_rows: int = MAX_TASK_ROWS,
    pairs_per_task: int | None = None,
) -> DataFrame:
    """Solve each small component within a task, and those over ``max_task_rows`` rows with joins.

    If the pairs are independent, set ``pairs_per_task`` to salt them into buckets of roughly that
    size. Each bucket is solved separately, against its own copy of the component's members.
    """
    component_ids = members.select("component").union(pairs.select("component"))
    large_components = materialize(
        find_hot_keys(component_ids, ["component"], max_task_rows)
    )

    def filter_inputs(how: str) -> list[DataFrame]:
        return [df.join(large_components, "component", how) for df in (members, pairs)]

    small_inputs = filter_inputs("left_anti")
    keys = ["component"]
    if pairs_per_task:
        small_inputs = _salt_components(*small_inputs, pairs_per_task)
        keys = ["component", "slice"]
    solved = (
        small_inputs[0]
        .groupBy(keys)
        .cogroup(small_inputs[1].groupBy(keys))
        .applyInArrow(local_solver, schema)
    )
    if large_components.isEmpty():
        return solved
    return solved.unionByName(distributed_solver(*filter_inputs("left_semi")))


def _salt_components(
    members: DataFrame, pairs: DataFrame, pairs_per_task: int
) -> list[DataFrame]:
    num_salts = F.ceil(F.count("*") / pairs_per_task).alias("slices")
    salt_counts = materialize(pairs.groupBy("component").agg(num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    pair_salt = F.pmod(F.xxhash64(*pairs.columns), "slices")
    return [
        members.join(salt_counts, "component")
        .withColumn("slice", all_salts)
        .drop("slices"),
        pairs.join(salt_counts, "component")
        .withColumn("slice", pair_salt)
        .drop("slices"),
    ]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.toDF("a", "b")
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_column: str) -> Column:
        return F.xxhash64(F.lit(seed), node_column)

    candidate_leaders = (
        edges.union(edges.select("b", "a"))
        .hint("rebalance", "a")
        .withColumns({"a_rank": hash_node("a"), "b_rank": hash_node("b")})
        .mapInArrow(graph_tasks.local_leaders, "node string, leader string")
    )
    return keep_one_per_key(
        candidate_leaders, ["node"], [hash_node("leader"), "leader"]
    )
