"""Hamming distance search over 64-bit values using a binary trie self-join.

The traversal starts with the root paired with itself and expands each node pair into its child
pairs. A pair is pruned once the Hamming distance between its prefixes exceeds the budget. This
bounds the number of pairs per node regardless of data size or skew.

Spark traverses the upper levels with joins, descending wherever a subtree is still large. Each
remaining pair of small subtrees is then traversed to its leaves within a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.graph_tasks import label_components
from homeledger.operators.joins import prefix_columns, union_all
from homeledger.sources.scratch import materialize

MAX_SUBTREE_LEAVES = 32_768

_BITS = 64
_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 65_536


def find_hamming_edges(
    values: DataFrame, max_distance: int, subtree_leaves: int = MAX_SUBTREE_LEAVES
) -> DataFrame:
    """Return (one, other) edges connecting all ``values`` within Hamming distance ``max_distance``.

    ``values`` must be a single column of distinct, non-null longs and is scanned several times.
    Each task reduces its matching pairs to a spanning forest, which preserves connectivity while
    emitting only one edge per member of a dense cluster.
    """
    subtrees = union_all(
        _iter_subtree_pairs(values.toDF("leaf"), max_distance, subtree_leaves)
    )
    return subtrees.mapInArrow(
        partial(_link_subtrees, max_distance), "one long, other long"
    )


def _iter_subtree_pairs(
    leaves: DataFrame, budget: int, max_leaves: int
) -> Iterator[DataFrame]:
    """For each depth, yield the leaves of candidate subtree pairs small enough for one task."""
    a, b = F.col("a_node"), F.col("b_node")
    is_canonical = (F.col("a_parent") != F.col("b_parent")) | (a <= b)
    is_small = F.greatest("a_count", "b_count") <= max_leaves
    frontier = leaves.sparkSession.range(1).select("id", "id")
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        leaves = leaves.withColumn("node", F.shiftrightunsigned("leaf", _BITS - depth))
        nodes = materialize(leaves.groupBy("node").count())
        nodes = nodes.withColumn(
            "parent", F.shiftrightunsigned("node", _LEVELS_PER_JOIN)
        )
        pairs = materialize(
            frontier.toDF("a_parent", "b_parent")
            .join(prefix_columns(nodes, "a_"), "a_parent")
            .join(prefix_columns(nodes, "b_"), "b_parent")
            .filter((F.bit_count(a.bitwiseXOR(b)) <= budget) & is_canonical)
            .select(a, b, is_small.alias("small"))
        )
        small_pairs = pairs.filter("small").select(a, b)
        frontier = pairs.filter("NOT small").select(a, b)
        subtrees = (
            _filter_leaves_by_pairs(leaves, small_pairs)
            .groupBy("node")
            .agg(F.collect_list("leaf").alias("leaves"))
        )
        yield (
            small_pairs.join(prefix_columns(subtrees, "a_"), "a_node")
            .join(prefix_columns(subtrees, "b_"), "b_node")
            .select(F.lit(depth).alias("depth"), "a_leaves", "b_leaves")
        )
        if frontier.isEmpty():
            return
        leaves = materialize(_filter_leaves_by_pairs(leaves, frontier).select("leaf"))


def _filter_leaves_by_pairs(leaves: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.select(
        F.explode(F.array("a_node", "b_node")).alias("node")
    ).distinct()
    return leaves.join(nodes, "node", "left_semi")


def _link_subtrees(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for depth, *sides in zip(*batch.columns, strict=True):
            left, right = (
                np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
            )
            edges = np.hstack(
                list(_find_close_leaf_pairs(left, right, depth.as_py(), budget))
            )
            vertices, endpoints = np.unique(
                edges.view(np.int64).ravel(), return_inverse=True
            )
            roots = vertices[label_components(*np.split(endpoints, 2), len(vertices))]
            is_non_root = vertices != roots
            yield pa.record_batch(
                {"one": vertices[is_non_root], "other": roots[is_non_root]}
            )


def _find_close_leaf_pairs(
    left: np.ndarray, right: np.ndarray, depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Traverse two subtrees from ``depth`` and yield leaf pairs within Hamming distance ``budget``.

    Leaves are sorted, so each node is an index range. A node pair is stored as an array column
    holding both ranges and their prefix distance. Pairs are processed depth-first in batches to
    bound memory usage.
    """
    distance = (int(left[0] ^ right[0]) >> (_BITS - depth)).bit_count()
    stack = [
        (depth, np.array([[0], [len(left)], [0], [len(right)], [distance]], np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = np.stack([left[pairs[0, is_leaf_pair]], right[pairs[2, is_leaf_pair]]])
        yield leaves[
            :,
            (leaves[0] != leaves[1])
            & (np.bitwise_count(leaves[0] ^ leaves[1]) <= budget),
        ]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distance = pairs[:, ~is_leaf_pair]
        a_split = _find_child_split(left, a_start, a_end, depth)
        b_split = _find_child_split(right, b_start, b_end, depth)
        under_budget = distance < budget
        nodes_differ = left[a_start] != right[b_start]
        children = np.hstack(
            [
                _filter_nonempty_pairs(
                    a_start, a_split, b_start, b_split, distance, True
                ),
                _filter_nonempty_pairs(a_split, a_end, b_split, b_end, distance, True),
                _filter_nonempty_pairs(
                    a_start, a_split, b_split, b_end, distance + 1, under_budget
                ),
                _filter_nonempty_pairs(
                    a_split,
                    a_end,
                    b_start,
                    b_split,
                    distance + 1,
                    under_budget & nodes_differ,
                ),
            ]
        )
        for offset in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, offset : offset + _PAIRS_PER_STEP]))


def _find_child_split(
    leaves: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int
) -> np.ndarray:
    """Return the index that splits each node's range into its 0 child and 1 child."""
    cumulative_ones = np.zeros(len(leaves) + 1, np.int32)
    np.cumsum(
        (leaves >> (_BITS - 1 - depth) & 1).astype(np.int32), out=cumulative_ones[1:]
    )
    return end - (cumulative_ones[end] - cumulative_ones[start])


def _filter_nonempty_pairs(
    a_start, a_end, b_start, b_end, distance, mask
) -> np.ndarray:
    """Return the pairs selected by ``mask`` whose ranges are both non-empty."""
    indices = np.flatnonzero((a_start < a_end) & (b_start < b_end) & mask)
    return np.stack(
        [field[indices] for field in (a_start, a_end, b_start, b_end, distance)]
    )
