"""Agencies ranked by market share."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.functions.adverts import agency, asking_price
from homeledger.operators.joins import join_null_safe, flag_presence
from homeledger.operators.quantiles import medians
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize


def agency_league_table(spark: SparkSession, source: Source) -> DataFrame:
    """Rank agencies by live adverts, with coverage, median sale price and known duplicates."""
    market = Market.open(spark, source)
    sale_price = F.when(F.col("operation") == "sale", asking_price()).alias(
        "sale_price"
    )
    snapshots = materialize(
        market.snapshots(agency(), "municipality", sale_price).dropna(subset=CODE)
    )
    adverts = snapshots.groupBy("agency", CODE).agg(
        F.count("*").alias("days"), (F.max(DATE) == market.calendar.last).alias("live")
    )
    agency_stats = materialize(
        flag_presence(adverts, market.members, [CODE], "grouped")
        .groupBy("agency")
        .agg(
            F.sum("days").alias("advert_days"),
            F.count("*").alias("adverts"),
            F.count_if("live").alias("live_adverts"),
            F.count_if("grouped").alias("grouped_adverts"),
        )
    )
    coverage = snapshots.groupBy("agency").agg(
        F.count_distinct("municipality").alias("municipalities")
    )
    median_prices = medians(
        snapshots, ["agency"], median_sale_price=F.col("sale_price")
    )
    report = agency_stats.join(coverage, "agency").join(median_prices, "agency", "left")
    return join_null_safe(report, _rank_by_advert_count(agency_stats), ["live_adverts"])


def _rank_by_advert_count(agency_stats: DataFrame) -> DataFrame:
    """Compute the market share and rank for each distinct live advert count.

    With n live adverts there are at most sqrt(2n) + 1 distinct counts, so the unpartitioned window
    stays small.
    """
    live_adverts = F.col("live_adverts")
    agency_count = F.col("count")
    rank_window = Window.orderBy(live_adverts.desc())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        agency_stats.groupBy("live_adverts")
        .count()
        .select(
            "live_adverts",
            F.try_divide(
                live_adverts, F.sum(live_adverts * agency_count).over(unbounded_window)
            ).alias("live_share"),
            (F.sum(agency_count).over(rank_window) - agency_count + 1).alias(
                "live_rank"
            ),
        )
    )
