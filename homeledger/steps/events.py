"""Intermediate steps that derive home arrivals and removals from first and last sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP
from homeledger.operators.series import count_by_date, fill_date_spine, lifespans
from homeledger.plans import flow
from homeledger.plans.market import Market, Source


def advert_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each advert's first-seen and last-seen dates."""
    return lifespans(Market.open(spark, source).sightings)


def first_sightings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each advert's first snapshot, with the columns reported for arrival events."""
    return Market.open(spark, source).earliest(*flow.EVENT_COLUMNS)


def new_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Return first sightings, excluding the initial scrape, whose adverts were already listed."""
    market = Market.open(spark, source)
    return first_sightings(spark, market).filter(F.col(DATE) != market.calendar.first)


def new_adverts_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Count new adverts per date, including re-listings. Dates with none are omitted."""
    return count_by_date(new_adverts(spark, source), "new_adverts")


def new_adverts_per_scrape(spark: SparkSession, source: Source) -> DataFrame:
    """Count new adverts for every scrape date, filling missing counts with 0."""
    market = Market.open(spark, source)
    return fill_date_spine(
        market.calendar.frame(spark), [new_adverts_by_date(spark, market)]
    )


def group_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group's size, first date and member states, which drive arrivals and removals."""
    return flow.group_histories(Market.open(spark, source).membership_status)


def member_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member with its group's history.

    The member's two row counts act as multipliers on a reported removal.
    """
    return flow.member_histories(Market.open(spark, source).membership_status)


def opening_sightings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sightings that mark a home's first appearance, including the initial scrape."""
    market = Market.open(spark, source)
    events_df = market.spans.select(CODE, F.col("first_date").alias(DATE))
    arrivals_df = flow.whole_group_events(events_df, member_histories(spark, market))
    return arrivals_df.select(CODE, DATE, GROUP)
