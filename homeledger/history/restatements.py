"""Restatements of historical figures in the flow report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.plans.flow import flow_from_lifespans
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize


def flow_restatements(
    spark: SparkSession, source: Source, days_back: int = 7
) -> DataFrame:
    """Compare the flow report as of ``days_back`` days ago with the current one, by date.

    An advert that reappears is no longer counted as removed, so recent figures are provisional.
    """
    market = Market.open(spark, source)
    calendar = market.calendar
    previous_calendar = calendar.earlier_by(days_back)
    lifespans = materialize(
        market.presence.dropna(subset=CODE)
        .groupBy(CODE)
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.max(F.when(F.col(DATE) <= previous_calendar.last, F.col(DATE))).alias(
                "last_then"
            ),
        )
    )
    previous_lifespans = lifespans.withColumn("last_date", F.col("last_then")).dropna(
        subset="last_date"
    )
    previous_flow = flow_from_lifespans(
        previous_lifespans, market.memberships, previous_calendar
    )
    current_flow = flow_from_lifespans(lifespans, market.memberships, calendar)
    return (
        previous_flow.toDF(DATE, "added_then", "removed_then")
        .join(current_flow.toDF(DATE, "added_now", "removed_now"), DATE)
        .withColumn(
            "restated",
            (F.col("added_then") != F.col("added_now"))
            | (F.col("removed_then") != F.col("removed_now")),
        )
    )
