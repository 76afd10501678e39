"""Candidate pair generation for adverts that satisfy or nearly satisfy the match rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, FIRST, PAIR, SECOND
from homeledger.functions.adverts import (
    price_band,
    candidate_price_bands,
    price_difference,
)
from homeledger.operators.spatial import nearby_join
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import with_verdict
from homeledger.plans.review_queue import (
    MATCH_COLUMNS,
    MAX_MATCH_KM,
    find_matching_pairs,
    get_matchable_adverts,
)
from homeledger.sources.scratch import materialize


def candidate_pairs(
    spark: SparkSession, source: Source, max_km: float = MAX_MATCH_KM
) -> DataFrame:
    """List all live pairs that meet the match rule, reviewed or not, with distance and verdict."""
    market = Market.open(spark, source)
    pairs = find_matching_pairs(
        materialize(get_matchable_adverts(market.live(*MATCH_COLUMNS))), max_km
    )
    pairs = materialize(pairs.select(*PAIR, "price", "distance_km"))
    return with_verdict(pairs, market.members, market.different)


def find_close_price_pairs(
    adverts: DataFrame,
    tolerance_percent: float,
    max_km: float,
    equal_on: Sequence[str] = (),
    differ_on: Sequence[str] = (),
) -> DataFrame:
    """Pair materialized adverts within ``max_km`` in distance and ``tolerance_percent`` in price."""
    max_price = F.greatest("first_price", "second_price")
    price_diff = F.abs(price_difference())
    within_tolerance = (price_diff == 0) | (
        price_diff * (100 / tolerance_percent) <= max_price
    )
    return nearby_join(
        adverts.withColumn("band", F.explode(candidate_price_bands(tolerance_percent))),
        adverts.withColumn("band", price_band(tolerance_percent)),
        max_km,
        equal_on=["band", *equal_on],
        differ_on=differ_on,
        condition=(F.col(f"first_{CODE}") < F.col(f"second_{CODE}")) & within_tolerance,
    ).withColumnsRenamed({f"first_{CODE}": FIRST, f"second_{CODE}": SECOND})


def near_price_pairs(
    spark: SparkSession,
    source: Source,
    percent: float = 5,
    max_km: float = MAX_MATCH_KM,
) -> DataFrame:
    """List the live pairs that fail the match rule only because of a small price difference."""
    live_adverts = get_matchable_adverts(
        Market.open(spark, source).live(*MATCH_COLUMNS)
    )
    priced_adverts = materialize(live_adverts.filter(F.col("price") > 0))
    return find_close_price_pairs(
        priced_adverts, percent, max_km, differ_on=["agency", "price"]
    ).select(
        *PAIR,
        "first_price",
        "second_price",
        price_difference().alias("price_differential"),
        "distance_km",
    )


def matches_over_time(
    daily_adverts: DataFrame, differ_on: Sequence[str] = ()
) -> DataFrame:
    """Return each pair that ever met the match rule, with its first date, last date and date count.

    Adverts rarely change, so an advert's days in each month are packed into a bitmask in one row.
    The join then runs per month instead of per day, and a bitwise AND gives the common days.
    """
    attribute_columns = [name for name in daily_adverts.columns if name != DATE]
    monthly = daily_adverts.groupBy(
        *attribute_columns, F.trunc(DATE, "month").alias("month")
    ).agg(F.bit_or(F.expr(f"shiftleft(1L, day({DATE}) - 1)")).alias("days"))
    pairs = find_matching_pairs(
        materialize(monthly), equal_on=["month"], differ_on=differ_on
    )
    common_days = F.col("first_days").bitwiseAND(F.col("second_days"))
    lowest_bit = F.bit_count(common_days.bitwiseAND(-common_days) - 1)
    highest_bit = F.length(F.bin(common_days)) - 1
    return (
        pairs.filter(common_days != 0)
        .groupBy(*PAIR)
        .agg(
            F.min(F.date_add("month", lowest_bit)).alias("first_date"),
            F.max(F.date_add("month", highest_bit)).alias("last_date"),
            F.sum(F.bit_count(common_days)).alias("dates_matched"),
        )
    )


def candidate_pair_history(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the match rule within every scrape date, to find pairs delisted before review."""
    market = Market.open(spark, source)
    pairs = materialize(
        matches_over_time(get_matchable_adverts(market.snapshots(*MATCH_COLUMNS)))
    )
    return with_verdict(pairs, market.members, market.different)
