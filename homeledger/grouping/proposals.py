"""Propose duplicate groups from unreviewed matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP, PAIR, POSITION
from homeledger.grouping.conflicts import find_conflicting_pairs
from homeledger.matching.candidates import matches_over_time
from homeledger.operators.graph import connected_components
from homeledger.operators.joins import join_null_safe, flag_presence
from homeledger.operators.sets import count_over_group, largest_set
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import exclude_distinct_pairs
from homeledger.plans.review_queue import MATCH_COLUMNS, get_matchable_adverts
from homeledger.sources.scratch import materialize


def propose_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster known groups and unreviewed matches into homes; store those with no conflicts."""
    market = Market.open(spark, source)
    members = market.members
    non_match_pairs = materialize(market.different)
    min_codes = members.groupBy(GROUP).agg(F.min(CODE).alias("least_code"))
    group_edges = join_null_safe(members, min_codes, [GROUP]).select(CODE, "least_code")
    match_edges = _build_match_edges(
        get_matchable_adverts(market.snapshots(*MATCH_COLUMNS)),
        members,
        non_match_pairs,
    )
    components = connected_components(group_edges.union(match_edges))
    components = materialize(components.toDF(CODE, "component"))

    homes = flag_presence(
        count_over_group(components, "component", "codes"), members, [CODE], "known"
    )
    homes = flag_presence(
        homes,
        find_conflicting_pairs(non_match_pairs, components),
        ["component"],
        "contradicted",
    )
    home_code = F.col("component").alias("home_code")
    is_new = (~F.col("known")).alias("is_new")
    homes = materialize(homes.select(CODE, home_code, "codes", is_new, "contradicted"))
    proposed_memberships = homes.filter(~F.col("contradicted")).select(
        CODE, "home_code", "is_new"
    )
    market.table("verdicts", "proposed_memberships").replace(
        market.run.stamp(proposed_memberships)
    )
    return homes


def _build_match_edges(
    snapshots: DataFrame, members: DataFrame, non_match_pairs: DataFrame
) -> DataFrame:
    """Build a reduced edge set with the same connected components as all unreviewed matches.

    Adverts with the same date, price and position form a block. If a block spans several agencies,
    all its adverts are connected, and any outside match also matches one of two representatives
    from different agencies. The rest of the block is therefore linked to one representative and
    excluded from the pair search. Adverts with a verdict are never excluded.
    """
    block_keys = [DATE, "price", *POSITION]
    reviewed_codes = non_match_pairs.select(F.explode(F.array(*PAIR)).alias(CODE))
    adverts = materialize(flag_presence(snapshots, reviewed_codes, [CODE], "judged"))
    agency_and_code = F.struct("agency", CODE)
    blocks = materialize(
        adverts.filter(~F.col("judged"))
        .groupBy(*block_keys, "judged")
        .agg(
            F.min(agency_and_code).alias("one"),
            F.max(agency_and_code).alias("other"),
            F.count("*").alias("height"),
        )
        .filter((F.col("one.agency") != F.col("other.agency")) & (F.col("height") > 2))
    )
    adverts_with_blocks = adverts.join(blocks, [*block_keys, "judged"], "left")
    first_rep = F.col("one")[CODE]
    second_rep = F.col("other")[CODE]
    is_redundant = (
        first_rep.isNotNull() & (F.col(CODE) != first_rep) & (F.col(CODE) != second_rep)
    )

    candidates = adverts_with_blocks.filter(~is_redundant).select(snapshots.columns)
    matches = matches_over_time(
        join_null_safe(candidates, largest_set(members), [CODE]), differ_on=[GROUP]
    )
    unreviewed_matches = exclude_distinct_pairs(matches.select(*PAIR), non_match_pairs)
    return (
        adverts_with_blocks.filter(is_redundant)
        .select(CODE, first_rep)
        .union(unreviewed_matches)
    )
