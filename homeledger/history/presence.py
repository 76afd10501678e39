"""Advert lifespans and intervals of continuous presence on the market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.operators.series import advert_history_window
from homeledger.plans.market import Market, Source


def advert_lifespans(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each advert: first and last date and price, and scrapes seen and missed."""
    market = Market.open(spark, source)
    calendar = market.calendar
    scrapes_spanned = F.max("scrape_no") - F.min("scrape_no") + 1
    return (
        calendar.number(market.snapshots("price").dropna(subset=CODE))
        .groupBy(CODE)
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count("*").alias("dates_seen"),
            (scrapes_spanned - F.count("*")).alias("dates_missed"),
            F.min_by("price", DATE).alias("first_price"),
            F.max_by("price", DATE).alias("last_price"),
            (F.max(DATE) == calendar.last).alias("live"),
            (F.min(DATE) == calendar.first).alias("opening_stock"),
        )
    )


def presence_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Split each advert's history into spells of consecutive scrapes, with the gaps between."""
    market = Market.open(spark, source)
    # Gaps and islands: the running count of missed scrapes is constant within a spell and
    # increases between spells.
    cumulative_missed = (
        F.col("scrape_no") - F.row_number().over(advert_history_window())
    ).cast("long")
    spells = (
        market.calendar.number(market.presence.dropna(subset=CODE))
        .withColumn("missed", cumulative_missed)
        .groupBy(CODE, "missed")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            F.count("*").alias("dates_seen"),
        )
    )
    spell_window = Window.partitionBy(CODE).orderBy("start_date")
    return spells.select(
        CODE,
        F.row_number().over(spell_window).cast("long").alias("spell_no"),
        "start_date",
        "end_date",
        "dates_seen",
        (F.col("missed") - F.lag("missed").over(spell_window)).alias(
            "dates_missed_before"
        ),
    )
