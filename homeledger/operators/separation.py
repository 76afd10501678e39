"""Split connected components to satisfy cannot-link constraints."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators import graph_tasks
from homeledger.operators.graph import MAX_TASK_ROWS, solve_by_component
from homeledger.operators.joins import join_null_safe
from homeledger.operators.sets import count_over_group, shared_sets
from homeledger.sources.scratch import materialize


def split_components(
    members: DataFrame, barred: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Assign each item of (item, set, component) to a ``part``, labelled by its smallest item.

    ``barred`` holds cannot-link pairs as (one, other, component). No part contains such a pair,
    each part is connected through its own items' sets, and any two parts that share a set have a
    cannot-link pair between them. Components without constraints therefore stay intact and skip
    the solver. The in-memory and join-based solvers produce the same parts.
    """
    members = members.toDF("item", "set", "component")
    barred = barred.toDF("one", "other", "component")
    constrained_components = barred.select("component").distinct()
    constrained_members = join_null_safe(
        members, constrained_components, ["component"], "left_semi"
    )
    unconstrained_items = join_null_safe(
        members, constrained_components, ["component"], "left_anti"
    ).select("item", "component")
    split_assignments = solve_by_component(
        constrained_members,
        barred,
        graph_tasks.separate,
        "item string, part string",
        _merge_parts,
        max_task_rows,
    )
    assignments = materialize(
        unconstrained_items.distinct().unionByName(
            split_assignments, allowMissingColumns=True
        )
    )
    part_labels = assignments.groupBy("component", "part").agg(
        F.min("item").alias("name")
    )
    return join_null_safe(assignments, part_labels, ["component", "part"]).select(
        "item", F.col("name").alias("part")
    )


def _merge_parts(members: DataFrame, barred: DataFrame) -> DataFrame:
    """Start with one part per item and merge many parts per pass until no valid merge remains."""
    assignments = members.select("item", F.col("item").alias("part")).distinct()
    memberships = materialize(members.select(F.col("item").alias("part"), "set"))
    conflicts = barred.select("one", "other").union(barred.select("other", "one"))
    conflicts = materialize(conflicts.toDF("part", "rival").distinct())
    for seed in count():
        memberships = materialize(_find_mergeable_memberships(memberships, conflicts))
        if memberships.isEmpty():
            return assignments
        merges = materialize(_find_safe_merges(memberships, conflicts, seed))
        assignments = materialize(_apply_merges(assignments, merges, "part"))
        memberships = materialize(_apply_merges(memberships, merges, "part").distinct())
        conflicts = materialize(
            _apply_merges(
                _apply_merges(conflicts, merges, "part"), merges, "rival"
            ).distinct()
        )


def _find_mergeable_memberships(
    memberships: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return the (part, set) rows whose set contains another, non-conflicting part."""
    conflict_counts = (
        shared_sets(conflicts, memberships)
        .groupBy("part", "set")
        .agg(F.count("*").alias("rivals"))
    )
    with_counts = count_over_group(memberships, "set", "parts").join(
        conflict_counts, ["part", "set"], "left"
    )
    is_mergeable = F.coalesce("rivals", F.lit(0)) < F.col("parts") - 1
    return with_counts.filter(is_mergeable).select("part", "set")


def _find_safe_merges(
    memberships: DataFrame, conflicts: DataFrame, seed: int
) -> DataFrame:
    """Return the (part, host) merges that can be applied in the same pass.

    Each set's best-ranked part is its merge target (``host``). A part merges into its best
    non-conflicting target, unless that target has a proposed merge of its own or a conflicting
    part with a smaller ID has the same target. Parts in more sets rank better, so a hub merges
    with its neighbours at once rather than one per pass.
    """
    tiebreaker = F.md5(F.concat(F.lit(f"{seed} "), "part"))
    rank = F.struct(-F.col("sets"), tiebreaker, F.col("part").alias("host"))
    targets = (
        count_over_group(memberships, "part", "sets")
        .groupBy("set")
        .agg(F.min(rank).alias("offer"))
    )
    proposals = materialize(
        join_null_safe(memberships, targets, ["set"])
        .withColumn("rival", F.col("offer.host"))
        .filter(F.col("part") != F.col("rival"))
        .join(conflicts, ["part", "rival"], "left_anti")
        .groupBy("part")
        .agg(F.min("offer")["host"].alias("host"))
    )
    conflicting_proposals = (
        conflicts.filter(F.col("rival") < F.col("part"))
        .join(proposals, "part")
        .join(proposals.toDF("rival", "host"), ["rival", "host"], "left_semi")
    )
    merge_sources = proposals.select(F.col("part").alias("host"))
    return proposals.join(merge_sources, "host", "left_anti").join(
        conflicting_proposals, "part", "left_anti"
    )


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("part", column), column, "left")
    return joined.withColumn(column, F.coalesce("host", column)).select(*df.columns)
