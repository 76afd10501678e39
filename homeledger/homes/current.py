"""Reports on currently listed homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP
from homeledger.functions.adverts import (
    NULL_PLACEHOLDER,
    agency,
    asking_price,
    positive_or_null,
)
from homeledger.operators.joins import flag_presence
from homeledger.operators.quantiles import medians
from homeledger.operators.ranking import keep_one_per_key
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import with_home_id
from homeledger.sources.scratch import materialize


def unique_homes_latest_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """List current homes, representing each group by its highest live code so none is dropped."""
    market = Market.open(spark, source)
    detail_cols = ("price", "size", "rooms", "bathrooms", "municipality")
    live_adverts = materialize(market.live(*detail_cols).drop(DATE).dropna(subset=CODE))
    groups = (
        flag_presence(market.members, live_adverts, [CODE], "live")
        .groupBy(GROUP)
        .agg(
            F.max(F.when(F.col("live"), F.col(CODE))).alias(CODE),
            F.count_if("live").alias("live_listings"),
            F.count("*").alias("all_time_listings"),
        )
    )
    ungrouped_adverts = live_adverts.join(
        market.members, CODE, "left_anti"
    ).withColumns(
        {
            GROUP: F.lit(NULL_PLACEHOLDER),
            "live_listings": F.lit(1),
            "all_time_listings": F.lit(1),
        }
    )
    return groups.join(live_adverts, CODE).unionByName(ungrouped_adverts)


def home_master_record(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each live home's adverts into one master record, since sellers' values often conflict.

    The record has the price range and cheapest advert, the median size, the most frequent number
    of rooms and the longest description.
    """
    market = Market.open(spark, source)
    live_adverts = market.live(
        agency(), asking_price().alias("price"), "size", "rooms", "description"
    )
    adverts = materialize(with_home_id(live_adverts.drop(DATE), market.members))
    home_key = ["home_id"]

    cheapest_advert = F.min(F.when(F.col("price").isNotNull(), F.struct("price", CODE)))
    home_stats = adverts.groupBy(*home_key).agg(
        F.count("*").alias("live_adverts"),
        F.count_distinct("agency").alias("agencies"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        cheapest_advert[CODE].alias("cheapest_code"),
    )
    room_frequencies = (
        adverts.dropna(subset="rooms").groupBy(*home_key, "rooms").count()
    )
    modal_rooms = keep_one_per_key(
        room_frequencies, home_key, [F.desc("count"), "rooms"]
    )
    longest_descriptions = keep_one_per_key(
        adverts, home_key, [F.length("description").desc(), CODE]
    )
    return (
        home_stats.join(
            medians(adverts, home_key, size=positive_or_null("size")), home_key, "left"
        )
        .join(modal_rooms.select(*home_key, "rooms"), home_key, "left")
        .join(longest_descriptions.select(*home_key, "description"), home_key, "left")
    )
