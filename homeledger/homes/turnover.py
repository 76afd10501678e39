"""Home additions, removals and stock levels that reconcile from period to period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import DATE
from homeledger.functions.dates import week_start
from homeledger.homes.lifespans import home_spans
from homeledger.operators.series import fill_date_spine
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import with_home_id


def balanced_market_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count homes in stock (including paused ones), seen, added and removed per scrape date.

    Stock equals the previous date's stock, minus that date's removals, plus this date's additions.
    """
    market = Market.open(spark, source)
    calendar = market.calendar
    by_home = Window.partitionBy("home_id")
    daily_counts = (
        with_home_id(market.presence, market.members)
        .select("home_id", DATE)
        .distinct()
        .withColumns(
            {
                "first_date": F.min(DATE).over(by_home),
                "last_date": F.max(DATE).over(by_home),
            }
        )
        .groupBy(DATE)
        .agg(
            F.count("*").alias("seen"),
            F.count_if(F.col(DATE) == F.col("first_date")).alias("opened"),
            F.count_if(F.col(DATE) == F.col("last_date")).alias("closed"),
        )
    )
    opened, closed = F.col("opened"), F.col("closed")
    return fill_date_spine(calendar.frame(spark), [daily_counts]).select(
        DATE,
        (F.sum(opened - closed).over(Window.orderBy(DATE)) + closed).alias("stock"),
        "seen",
        F.when(F.col(DATE) == calendar.first, 0).otherwise(opened).alias("added"),
        F.when(F.col(DATE) == calendar.last, 0).otherwise(closed).alias("removed"),
    )


def market_absorption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute additions, removals and weeks of supply per province, operation and week."""
    market = Market.open(spark, source)
    calendar = market.calendar
    segment_keys = ["province", "operation"]
    cohorts = (
        home_spans(market, *segment_keys)
        .groupBy(
            *(F.col("opening")[name].alias(name) for name in segment_keys),
            week_start("first_date").alias("week_in"),
            F.when(~F.col("live"), week_start("last_date")).alias("week_out"),
        )
        .agg(
            F.count("*").alias("homes"),
            F.count_if(F.col("first_date") > calendar.first).alias("arrivals"),
        )
    )
    weeks = F.sequence(
        week_start(calendar.first), week_start(calendar.last), F.expr("INTERVAL 7 DAYS")
    )
    week = F.col("week_start")
    week_in = F.col("week_in")
    week_out = F.col("week_out")
    is_in_stock = (week_in <= week) & (week_out.isNull() | (week_out > week))
    return (
        cohorts.withColumn("week_start", F.explode(weeks))
        .groupBy(*segment_keys, "week_start")
        .agg(
            F.sum(F.when(week_in == week, F.col("arrivals")).otherwise(0)).alias(
                "added"
            ),
            F.sum(F.when(week_out == week, F.col("homes")).otherwise(0)).alias(
                "removed"
            ),
            F.sum(F.when(is_in_stock, F.col("homes")).otherwise(0)).alias(
                "closing_stock"
            ),
        )
        .withColumn("weeks_of_supply", F.try_divide("closing_stock", "removed"))
    )
