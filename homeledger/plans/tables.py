"""Jobs that publish one staging view or one warehouse table directly from the sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import (
    CODE,
    DATE,
    GROUP,
    PARENT_ID,
    POSITION,
    ROW_ID,
    RUN_ID,
    RUN_TIME,
)
from homeledger.plans import models
from homeledger.plans.flow import flow_from_lifespans
from homeledger.plans.market import Market, Source
from homeledger.plans.staging import MEMBERSHIP_FEEDS

# Wide tables are published with all their columns, but their jobs return only these.
_AUDIT_COLUMNS = (RUN_TIME, RUN_ID)
_OFFER_COLUMNS = (CODE, "price", "operation", "size", "rooms")
_HOME_COLUMNS = (*_OFFER_COLUMNS, "bathrooms", "municipality")
_SNAPSHOT_COLUMNS = (
    *_HOME_COLUMNS,
    *POSITION,
    "description",
    "price_by_area",
    ROW_ID,
    DATE,
    *_AUDIT_COLUMNS,
)


def stage_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish every raw advert row as ``stg_adverts``, with its code cast to string."""
    detail_columns = ("municipality", *POSITION, "description", "drop_date")
    lineage_columns = (PARENT_ID, "_dlt_list_idx", ROW_ID)
    view = Market.open(spark, source).publish_view("adverts")
    return view.select(
        *_OFFER_COLUMNS, *detail_columns, *lineage_columns, *_AUDIT_COLUMNS
    )


def stage_result_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the pagination metadata of every fetched page as ``stg_result_pages``."""
    return Market.open(spark, source).publish_view("result_pages")


def stage_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the load records as ``stg_loads``, each with its UTC scrape date."""
    return Market.open(spark, source).publish_view("loads")


def stage_reviewed_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the manually reviewed memberships as ``stg_reviewed_duplicates``, with a hash key."""
    return Market.open(spark, source).publish_view("reviewed_duplicates")


def stage_additional_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the second feed's memberships as ``stg_additional_duplicates``, with a hash key."""
    return Market.open(spark, source).publish_view("additional_duplicates")


def stage_reviewed_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the "different homes" verdicts as ``stg_reviewed_distinct``, with a hash key."""
    return Market.open(spark, source).publish_view("reviewed_distinct")


def duplicate_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Union the memberships from both feeds, without deduplicating repeated uploads."""
    market = Market.open(spark, source)
    reviewed, additional = map(market.publish_view, MEMBERSHIP_FEEDS)
    return reviewed.unionByName(additional)


def daily_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the fact table: one row per advert and scrape date, from that day's latest load."""
    return models.SNAPSHOTS.publish(Market.open(spark, source)).select(
        *_SNAPSHOT_COLUMNS
    )


def verified_distinct_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the pairs of adverts that were reviewed and found to be different homes."""
    market = Market.open(spark, source)
    market.publish_view("reviewed_distinct")
    return models.DISTINCT_PAIRS.publish(market)


def membership_status(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each membership with its advert's live flag and first and last seen dates."""
    return models.STATUS.publish(Market.open(spark, source))


def duplicate_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Publish unreviewed live advert pairs: same price, different agencies, under 1 km apart."""
    return models.QUEUE.publish(Market.open(spark, source))


def unique_homes_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the daily stock: all ungrouped adverts, plus each group's lowest code that day."""
    return models.DAILY_STOCK.publish(Market.open(spark, source)).select(
        *_SNAPSHOT_COLUMNS
    )


def unique_homes_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the current stock, with each home's live and all-time listing counts."""
    group_columns = (GROUP, "live_listings", "all_time_listings")
    homes = models.LATEST_STOCK.publish(Market.open(spark, source))
    return homes.select(
        *_HOME_COLUMNS, "price_by_area", ROW_ID, DATE, *group_columns, *_AUDIT_COLUMNS
    )


def homes_added(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the adverts for homes that are new to the market, excluding re-listings."""
    return models.ADDED.publish(Market.open(spark, source))


def homes_removed(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the last sightings of delisted adverts whose group, if any, also left the market."""
    return models.REMOVED.publish(Market.open(spark, source))


def daily_market_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Publish counts of homes added and removed per scrape date, and return them newest first."""
    market = Market.open(spark, source)
    counts = flow_from_lifespans(market.spans, market.memberships, market.calendar)
    table = models.FLOW.table(market).replace(market.run.stamp(counts))
    return table.read().orderBy(F.desc(DATE))
