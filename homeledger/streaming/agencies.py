"""Sliding-window aggregates of advertising activity per agency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.functions.adverts import agency
from homeledger.operators.series import Calendar
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize
from homeledger.streaming.dating import SightingStream

WINDOW_DAYS = 7

_WINDOW_SCHEMA = "window_start date, agency string, adverts bigint, advert_days bigint, max_price double"


def stream_agency_activity(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Maintain each agency's distinct advert count and maximum price per seven-day window.

    Each batch recomputes only the windows that contain its dates, however late the rows arrive.
    """
    market = Market.open(spark, source)
    advert_days_table = market.table(
        "streaming", "agency_advert_days", partition_by=DATE
    )
    activity_table = market.table(
        "streaming", "agency_activity", partition_by="window_start"
    )

    def process_batch(sightings_df: DataFrame) -> None:
        incoming_df = materialize(
            _get_daily_max_prices(sightings_df.dropna(subset=CODE))
        )
        batch_dates = Calendar.of(incoming_df)
        existing_df = advert_days_table.read(or_empty=incoming_df.schema).filter(
            batch_dates.covers()
        )
        advert_days_table.replace_partitions(
            _get_daily_max_prices(existing_df.unionByName(incoming_df))
        )

        window_starts = batch_dates.spread(before=WINDOW_DAYS - 1)
        in_range_df = advert_days_table.read().filter(
            window_starts.spread(after=WINDOW_DAYS - 1).covers()
        )
        activity_table.replace_partitions(
            _aggregate_windows(in_range_df).filter(window_starts.covers("window_start"))
        )

    SightingStream(market, "agency_activity", agency(), "price").run(
        process_batch, every
    )
    return activity_table.read(or_empty=_WINDOW_SCHEMA)


def _get_daily_max_prices(sightings_df: DataFrame) -> DataFrame:
    return sightings_df.groupBy(DATE, "agency", CODE).agg(F.max("price").alias("price"))


def _aggregate_windows(advert_days_df: DataFrame) -> DataFrame:
    """Aggregate by agency and window, counting each advert on its first date in the window.

    The gap since the advert's previous date identifies that first date. Rows are therefore
    pre-aggregated by gap, and only those aggregates are exploded into their seven windows.
    """
    previous_date = F.lag(DATE).over(Window.partitionBy("agency", CODE).orderBy(DATE))
    by_gap_df = (
        advert_days_df.withColumn(
            "gap", F.least(F.datediff(DATE, previous_date), F.lit(WINDOW_DAYS))
        )
        .groupBy("agency", DATE, "gap")
        .agg(F.count("*").alias("rows"), F.max("price").alias("price"))
    )
    first_seen_count = F.when(F.col("gap") > F.col("days_in"), F.col("rows")).otherwise(
        0
    )
    return (
        by_gap_df.withColumn("days_in", F.explode(F.lit(list(range(WINDOW_DAYS)))))
        .groupBy(F.date_sub(DATE, "days_in").alias("window_start"), "agency")
        .agg(
            F.sum(first_seen_count).alias("adverts"),
            F.sum("rows").alias("advert_days"),
            F.max("price").alias("max_price"),
        )
    )
