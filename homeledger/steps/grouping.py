"""Intermediate steps from the membership feeds to the deduplicated housing stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP, ROW_ID, UPLOAD_ID
from homeledger.maintenance.verdicts import read_uploads
from homeledger.operators.joins import join_null_safe, flag_presence
from homeledger.operators.sets import count_over_group
from homeledger.plans import stock
from homeledger.plans.market import Market, Source
from homeledger.plans.staging import MEMBERSHIP_FEEDS
from homeledger.sources.scratch import materialize


def uploaded_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows of both membership feeds, including duplicates, tagged with their feed."""
    return read_uploads(Market.open(spark, source).sources.read, MEMBERSHIP_FEEDS)


def distinct_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the uploaded memberships with exact duplicates removed."""
    return uploaded_memberships(spark, source).distinct()


def membership_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each membership row's hash key, which is the same across repeated uploads."""
    return Market.open(spark, source).memberships.select(ROW_ID, "ID")


def bare_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return the memberships without lineage columns, as counted in the reports."""
    return Market.open(spark, source).memberships.drop(UPLOAD_ID, ROW_ID)


def members_with_liveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group member with a flag for whether it appears in the latest scrape."""
    market = Market.open(spark, source)
    return flag_presence(market.members, market.live(ROW_ID), [CODE], "advert_live")


def members_with_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group member with its first and last seen dates, null if never scraped."""
    market = Market.open(spark, source)
    return join_null_safe(market.members, market.spans, [CODE])


def members_with_group_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group member with the number of distinct codes in its group."""
    return count_over_group(Market.open(spark, source).members, GROUP, "group_codes")


def live_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return the membership rows that link a live advert to a group."""
    status_df = Market.open(spark, source).membership_status
    return status_df.filter(F.col("advert_live") & F.col(GROUP).isNotNull())


def snapshots_with_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each snapshot's code and date, once per membership row or once with a null group."""
    market = Market.open(spark, source)
    return market.presence.join(market.memberships, CODE, "left").select(
        CODE, DATE, GROUP
    )


def daily_group_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the advert that represents each group in each day's stock."""
    return stock.group_leaders(snapshots_with_groups(spark, source))


def group_representatives(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group's representative codes and counts for the current stock."""
    return stock.group_representatives(Market.open(spark, source).membership_status)


def hidden_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the member codes excluded from the current stock because they represent no group."""
    status_df = materialize(Market.open(spark, source).membership_status)
    return stock.hidden_members(status_df, stock.group_representatives(status_df)).toDF(
        CODE
    )
