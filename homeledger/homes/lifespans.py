"""Time on market per home, aggregated across all of its adverts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.functions.dates import days_between
from homeledger.operators.series import get_first_and_last_snapshots
from homeledger.plans.flow import EVENT_COLUMNS
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import with_home_id


def home_spans(market: Market, *columns: str) -> DataFrame:
    """Return one row per home, with ``opening`` and ``closing`` structs for its first and last date.

    Each struct holds the lowest advert code present on that date and that snapshot's ``columns``.
    """
    adverts = get_first_and_last_snapshots(market.snapshots(*columns))
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    return (
        with_home_id(adverts, market.members)
        .groupBy("home_id")
        .agg(
            F.count("*").alias("adverts"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (days_between(first_date, last_date) + 1).alias("days_on_market"),
            (last_date == market.calendar.last).alias("live"),
            F.min_by("opening", F.struct("first_date", CODE)).alias("opening"),
            F.min_by("closing", F.struct(-F.unix_date("last_date"), CODE)).alias(
                "closing"
            ),
        )
    )


def home_lifespans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each home's advert count, first and last dates, and advert codes on those dates."""
    homes = home_spans(Market.open(spark, source), "operation", "province")
    return homes.select(
        "*",
        F.col("opening")[CODE].alias("first_code"),
        F.col("closing")[CODE].alias("last_code"),
        "opening.operation",
        "opening.province",
    ).drop("opening", "closing")


def home_entries_and_exits(spark: SparkSession, source: Source) -> DataFrame:
    """Return home-level added and removed events. A home is removed when its last advert is."""
    market = Market.open(spark, source)
    events = F.stack(
        F.lit(2),
        F.when(F.col("first_date") != market.calendar.first, "added"),
        "first_date",
        "opening",
        F.when(~F.col("live"), "removed"),
        "last_date",
        "closing",
    )
    return (
        home_spans(market, *EVENT_COLUMNS)
        .select("home_id", events.alias("event", DATE, "advert"))
        .dropna(subset="event")
        .select("home_id", "event", DATE, "advert.*")
    )


def time_on_market_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve: the share of homes still listed by days on market.

    Live homes are right-censored at their current age. Homes present in the first scrape are
    excluded because their age is unknown.
    """
    market = Market.open(spark, source)
    durations = (
        home_spans(market, "operation")
        .filter(F.col("first_date") > market.calendar.first)
        .groupBy(F.col("opening.operation").alias("operation"), "days_on_market")
        .agg(
            F.count_if(~F.col("live")).alias("removed"),
            F.count_if("live").alias("still_live"),
        )
    )
    by_operation = Window.partitionBy("operation")
    by_duration_desc = by_operation.orderBy(F.desc("days_on_market"))
    at_risk = F.sum(F.col("removed") + F.col("still_live")).over(by_duration_desc)
    survival_rate = (F.col("at_risk") - F.col("removed")) / F.col("at_risk")
    return durations.select(
        "operation", "days_on_market", at_risk.alias("at_risk"), "removed", "still_live"
    ).withColumn(
        "survival",
        F.product(survival_rate).over(by_operation.orderBy("days_on_market")),
    )
