"""Intermediate steps from the live adverts to the review queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, PAIR, POSITION
from homeledger.functions.adverts import price_difference
from homeledger.functions.geo import pair_distance_km, is_valid_position
from homeledger.operators.joins import join_pair_details
from homeledger.operators.spatial import nearby_join
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import exclude_distinct_pairs, exclude_same_group
from homeledger.plans.review_queue import (
    MATCH_COLUMNS,
    MAX_MATCH_KM,
    find_matching_pairs,
    get_matchable_adverts,
    review_queue,
)
from homeledger.sources.scratch import materialize


def live_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live adverts eligible for matching, with only the columns the match rule uses."""
    live_df = Market.open(spark, source).live(*MATCH_COLUMNS)
    return get_matchable_adverts(live_df).select(CODE, "price", "agency", *POSITION)


def equal_price_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return equally priced live pairs within the distance limit, before comparing agencies."""
    adverts_df = materialize(live_offers(spark, source))
    first_code = F.col(f"first_{CODE}")
    second_code = F.col(f"second_{CODE}")
    pairs_df = nearby_join(
        adverts_df,
        adverts_df,
        MAX_MATCH_KM,
        equal_on=["price"],
        condition=first_code < second_code,
    )
    return pairs_df.select(first_code, second_code, "distance_km").toDF(
        *PAIR, "distance_km"
    )


def rule_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live pairs that satisfy every condition of the match rule."""
    return find_matching_pairs(materialize(live_offers(spark, source))).select(*PAIR)


def matches_by_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matching pairs sorted by the first advert's size, rooms and bathrooms."""
    layout_cols = ("size", "rooms", "bathrooms")
    adverts_df = materialize(
        get_matchable_adverts(
            Market.open(spark, source).live(*MATCH_COLUMNS, *layout_cols)
        )
    )
    sort_cols = [*(f"first_{name}" for name in layout_cols), *PAIR]
    return find_matching_pairs(adverts_df).select(sort_cols).orderBy(sort_cols)


def matches_not_judged_different(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matching pairs, excluding those labelled as different homes in either order."""
    market = Market.open(spark, source)
    return exclude_distinct_pairs(rule_matches(spark, market), market.different)


def matches_across_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matching pairs, excluding those already grouped as the same home."""
    market = Market.open(spark, source)
    return exclude_same_group(materialize(rule_matches(spark, market)), market.members)


def queued_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review queue before it is stored: unreviewed matches, reduced to one per group."""
    market = Market.open(spark, source)
    return review_queue(
        market.live(*MATCH_COLUMNS), market.memberships, market.different
    )


def judged_pair_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distance between the latest positions of each scraped pair labelled different.

    The distance is null if either position is unknown or out of range.
    """
    position_cols = (
        F.when(is_valid_position(), F.col(name)).alias(name) for name in POSITION
    )
    pairs_df = _get_distinct_pair_details(Market.open(spark, source), *position_cols)
    return pairs_df.select(*PAIR, pair_distance_km().alias("distance_km"))


def judged_pair_price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the difference between the latest prices of each scraped pair labelled different.

    The difference is the first advert's price minus the second's, or null if either is unknown.
    """
    pairs_df = _get_distinct_pair_details(Market.open(spark, source), F.col("price"))
    return pairs_df.select(*PAIR, price_difference().alias("price_differential"))


def _get_distinct_pair_details(market: Market, *detail_cols: Column) -> DataFrame:
    return join_pair_details(
        market.different, market.latest(*detail_cols).drop(DATE), *PAIR
    )
