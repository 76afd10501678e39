"""Shortest paths between items connected by overlapping sets.

Items and sets form a bipartite graph. Nodes of degree at most two are first contracted into
weighted shortcut edges, many per pass, so chains and trees shrink in a logarithmic number of
passes. A bidirectional search then runs on the remaining graph. It always expands the cheaper
frontier, so the two sides meet at a very large set instead of enumerating its members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators import graph_tasks
from homeledger.operators.graph import MAX_TASK_ROWS, solve_by_component
from homeledger.operators.joins import join_null_safe, union_all
from homeledger.sources.scratch import materialize

_PAIR_COLUMNS = ["one", "other", "component"]
_PAIRS_PER_TASK = 2_000

# Each pass shortens every chain by about a third. The search handles any nodes that remain.
_CONTRACTION_PASSES = 60


def compute_hop_counts(
    members: DataFrame, pairs: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Add ``hops`` to (one, other, component) pairs. Items in the same set are one hop apart.

    ``members`` holds (item, set, component). Both items of a pair must belong to its component.
    """
    memberships = members.toDF("item", "set", "component")
    query_pairs = pairs.toDF(*_PAIR_COLUMNS)
    endpoints = query_pairs.select(F.explode(F.array("one", "other")).alias("item"))
    multi_set_items = (
        memberships.groupBy("item").count().filter(F.col("count") > 1).select("item")
    )
    path_memberships = memberships.join(
        endpoints.union(multi_set_items), "item", "left_semi"
    )
    queried_components = query_pairs.select("component").distinct()
    subgraph = materialize(
        join_null_safe(path_memberships, queried_components, ["component"], "left_semi")
    )
    schema = "one string, other string, component string, hops bigint"
    hops = solve_by_component(
        subgraph,
        query_pairs,
        graph_tasks.count_hops,
        schema,
        _compute_hops_with_joins,
        max_task_rows,
        _PAIRS_PER_TASK,
    )
    return hops.toDF(*pairs.columns, "hops")


def _compute_hops_with_joins(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute hop counts for all pairs at once using distributed joins.

    A label holds the distance from an endpoint to a node and is ``fresh`` until propagated.
    """
    item_node = F.concat(F.lit("i"), "item")
    set_node = F.concat(F.lit("s"), "set")
    symmetric_edges = (
        members.select(item_node, set_node)
        .union(members.select(set_node, item_node))
        .toDF("node", "next")
    )
    edges = materialize(symmetric_edges.withColumn("length", F.lit(1).cast("long")))
    start_nodes = F.posexplode(
        F.array(*(F.concat(F.lit("i"), endpoint) for endpoint in ("one", "other")))
    )
    labels = pairs.select(*_PAIR_COLUMNS, start_nodes.alias("end", "node")).withColumns(
        {"distance": F.lit(0).cast("long"), "fresh": F.lit(True)}
    )
    for seed in range(_CONTRACTION_PASSES):
        contraction_edges = materialize(_select_contraction_edges(edges, seed))
        if contraction_edges.isEmpty():
            break
        labels = _propagate_labels(
            labels,
            labels.join(contraction_edges, "node", "left_semi"),
            contraction_edges,
        )
        edges = materialize(_contract_nodes(edges, contraction_edges))
    return _run_bidirectional_search(labels, edges)


def _select_contraction_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing edges of an independent set of nodes with degree at most two.

    A node is selected if its seeded hash is lower than those of its low-degree neighbours.
    """

    def hash_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col), F.col(node_col).alias("node")
        )

    low_degree_nodes = (
        edges.groupBy("node").count().filter(F.col("count") <= 2).select("node")
    )
    candidate_edges = join_null_safe(edges, low_degree_nodes, ["node"], "left_semi")
    excluded_nodes = (
        candidate_edges.filter(hash_rank("node") < hash_rank("next"))
        .select(F.col("next").alias("node"))
        .distinct()
    )
    return candidate_edges.join(excluded_nodes, "node", "left_anti")


def _contract_nodes(edges: DataFrame, contraction_edges: DataFrame) -> DataFrame:
    shortcuts = (
        contraction_edges.toDF("node", "from", "first_leg")
        .join(contraction_edges, "node")
        .filter(F.col("from") != F.col("next"))
        .selectExpr("`from` AS node", "next", "first_leg + length AS length")
    )
    for endpoint in ("node", "next"):
        edges = edges.join(
            contraction_edges.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_anti",
        )
    return (
        edges.unionByName(shortcuts)
        .groupBy("node", "next")
        .agg(F.min("length").alias("length"))
    )


def _propagate_labels(
    labels: DataFrame, frontier: DataFrame, edges: DataFrame
) -> DataFrame:
    """Relax the edges out of ``frontier``. A label whose distance improves is ``fresh`` again."""
    updates = {"node": F.col("next"), "distance": F.col("distance") + F.col("length")}
    propagated = (
        frontier.join(edges, "node").withColumns(updates).select(labels.columns)
    )
    return materialize(
        union_all([labels, frontier.withColumn("fresh", F.lit(False)), propagated])
        .groupBy(*_PAIR_COLUMNS, "end", "node")
        .agg(F.min(F.struct("distance", "fresh")).alias("best"))
        .select(*_PAIR_COLUMNS, "end", "node", "best.*")
    )


def _run_bidirectional_search(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand each pair's cheaper frontier until no shorter path is possible."""

    def when_in_frontier(side: int, value: Column) -> Column:
        return F.when(F.col("fresh") & (F.col("end") == side), value)

    degrees = materialize(edges.groupBy("node").count())
    expansion_costs = [
        F.sum(when_in_frontier(side, F.coalesce("count", F.lit(0)))) for side in (0, 1)
    ]
    lower_bound = sum(
        F.min(when_in_frontier(side, F.col("distance"))) for side in (0, 1)
    )
    path_length = F.when(F.count("*") == 2, F.sum("distance")).alias("through")
    results = []
    while not (results and labels.isEmpty()):
        path_lengths = labels.groupBy(*_PAIR_COLUMNS, "node").agg(path_length)
        search_state = materialize(
            labels.join(degrees, "node", "left")
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                (expansion_costs[1] < expansion_costs[0]).cast("int").alias("end"),
                lower_bound.alias("bound"),
            )
            .join(
                path_lengths.groupBy(*_PAIR_COLUMNS).agg(
                    F.min("through").alias("best")
                ),
                _PAIR_COLUMNS,
            )
            .withColumn("done", F.expr("bound IS NULL OR (best <= bound) IS TRUE"))
        )
        results.append(
            search_state.filter("done").selectExpr(*_PAIR_COLUMNS, "best DIV 2 AS hops")
        )
        active_pairs = search_state.filter("NOT done")
        frontier = labels.filter("fresh").join(
            active_pairs, [*_PAIR_COLUMNS, "end"], "left_semi"
        )
        labels = _propagate_labels(
            labels.join(active_pairs, _PAIR_COLUMNS, "left_semi"), frontier, edges
        )
    return union_all(results)
