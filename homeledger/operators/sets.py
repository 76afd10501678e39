"""Operators on overlapping sets, represented as distinct, non-null (item, set) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.joins import (
    TILE_ROWS,
    join_null_safe,
    prefix_columns,
    tiled_join,
)
from homeledger.operators.ranking import keep_one_per_key
from homeledger.sources.scratch import materialize


def count_over_group(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add each group's row count to its rows, without sorting the group in a window partition."""
    return join_null_safe(
        df, df.groupBy(group_col).agg(F.count("*").alias(output_col)), [group_col]
    )


def largest_set(members: DataFrame) -> DataFrame:
    """Return the largest set containing each item, breaking ties by the smallest set ID."""
    item_col, set_col = members.columns
    with_sizes = count_over_group(members, set_col, "_size")
    return keep_one_per_key(with_sizes, [item_col], [F.desc("_size"), set_col]).drop(
        "_size"
    )


def shared_sets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per item pair and shared set. ``pairs`` must have only the two item columns.

    Sets are never expanded into pairs. The sets of the item with fewer memberships are scanned and
    probed for the other item, so neither a huge set nor a high-degree item causes a join explosion.
    """
    left_col, right_col = pairs.columns
    item_col, set_col = members.columns
    degrees = members.groupBy(item_col).count()
    for side in (left_col, right_col):
        pairs = join_null_safe(
            pairs, degrees.toDF(side, f"_{side}_sets"), [side], "inner"
        )
    should_scan_left = F.col(f"_{left_col}_sets") <= F.col(f"_{right_col}_sets")
    directed_pairs = pairs.select(
        left_col,
        right_col,
        F.when(should_scan_left, F.col(left_col))
        .otherwise(F.col(right_col))
        .alias("_lists"),
        F.when(should_scan_left, F.col(right_col))
        .otherwise(F.col(left_col))
        .alias("_confirms"),
    )
    return (
        directed_pairs.join(members.toDF("_lists", set_col), "_lists")
        .join(members.toDF("_confirms", set_col), ["_confirms", set_col], "left_semi")
        .select(left_col, right_col, set_col)
    )


def pairs_by_set(
    df: DataFrame, item_col: str, set_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all row pairs in each set as ``first_*`` and ``second_*``, smaller item first.

    Use this only when the pairs themselves are needed. Large sets are salted across many tasks.
    """
    first = prefix_columns(df, "first_", [set_col])
    second = prefix_columns(df, "second_", [set_col])
    pairs = tiled_join(first, second, [set_col], tile_rows)
    return pairs.filter(F.col(f"first_{item_col}") < F.col(f"second_{item_col}"))


def with_largest_set(members: DataFrame) -> DataFrame:
    """Add a ``largest`` column holding the item's ``largest_set`` to each (item, set) row."""
    item_col, _ = members.columns
    return join_null_safe(
        members, largest_set(members).toDF(item_col, "largest"), [item_col]
    )


def pairs_in_several_sets(members: DataFrame) -> DataFrame:
    """Find item pairs that share multiple sets but have different largest sets.

    ``members`` is the materialized output of ``with_largest_set``. The result has the columns
    (smaller item, larger item, sets).

    Within a set, items with the same largest set form a block. Pairs in a block share both sets
    and can be counted from its size, so only cross-block pairs are generated and the overlap of
    two huge sets adds none. A qualifying pair shares a set that is the largest of neither item,
    so largest sets are excluded from candidate generation.
    """
    item_col, set_col, largest_col = members.columns
    secondary_members = members.filter(F.col(set_col) != F.col(largest_col))
    blocks = materialize(secondary_members.select(set_col, largest_col).distinct())
    block_pairs = materialize(pairs_by_set(blocks, largest_col, set_col))
    first, second = (
        prefix_columns(secondary_members, prefix, [set_col])
        for prefix in ("first_", "second_")
    )
    item_block_pairs = materialize(
        tiled_join(first, block_pairs, [set_col, f"first_{largest_col}"])
    )
    pair_cols = f"first_{item_col}", f"second_{item_col}"
    candidate_pairs = (
        tiled_join(item_block_pairs, second, [set_col, f"second_{largest_col}"])
        .select(F.least(*pair_cols), F.greatest(*pair_cols))
        .toDF(*pair_cols)
        .distinct()
    )
    shared_counts = (
        shared_sets(candidate_pairs, members.drop(largest_col))
        .groupBy(*pair_cols)
        .count()
    )
    return shared_counts.filter(F.col("count") > 1).withColumnRenamed("count", "sets")
