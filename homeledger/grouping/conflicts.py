"""Duplicate groups that contradict a "different homes" verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, FIRST, PAIR, SECOND
from homeledger.operators.graph import overlap_components
from homeledger.operators.joins import join_pair_details
from homeledger.operators.paths import compute_hop_counts
from homeledger.operators.separation import split_components
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize


def find_conflicting_pairs(
    non_match_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the non-match pairs whose codes share a ``component``, along with that component."""
    pair_components = join_pair_details(
        non_match_pairs, components.select(CODE, "component").distinct(), *PAIR
    )
    conflicts = pair_components.filter(
        F.col("first_component") == F.col("second_component")
    )
    return conflicts.select(*PAIR, F.col("first_component").alias("component"))


def verdict_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List non-match pairs still connected through groups, with the shortest path length.

    Length is the number of groups on the path. A short path pinpoints the incorrect membership.
    """
    return compute_hop_counts(
        *_merge_groups_and_find_conflicts(Market.open(spark, source))
    ).select(
        F.col(FIRST).alias("property_code_1"),
        F.col(SECOND).alias("property_code_2"),
        "hops",
        F.col("component").alias("merged_group_id"),
    )


def split_conflicting_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Regroup adverts so that no home contains a non-match pair, splitting only as needed."""
    return split_components(
        *_merge_groups_and_find_conflicts(Market.open(spark, source))
    ).toDF(CODE, "home_code")


def _merge_groups_and_find_conflicts(market: Market) -> tuple[DataFrame, DataFrame]:
    components = materialize(overlap_components(market.members))
    return components, materialize(find_conflicting_pairs(market.different, components))
