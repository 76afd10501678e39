"""Approximate distinct advert counts per period, computed from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.functions.dates import week_start
from homeledger.plans.market import Market, Source

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the snapshot count and a sketch of advert codes per date and operation."""
    return (
        snapshots.dropna(subset=CODE)
        .groupBy(DATE, "operation")
        .agg(
            F.count("*").alias("advert_days"),
            F.hll_sketch_agg(CODE, SKETCH_BITS).alias("codes"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly, monthly and all-time distinct count estimates."""
    period_starts = {
        "day": F.col(DATE),
        "week": week_start(DATE),
        "month": F.trunc(DATE, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "operation")
        .agg(
            F.sum("advert_days").alias("advert_days"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("adverts"),
        )
    )


def approx_distinct_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct adverts per day, week, month and overall from stored daily sketches."""
    market = Market.open(spark, source)
    sketches = build_daily_sketches(market.snapshots("operation"))
    return estimate_distinct_by_period(
        market.table("history", "advert_sketches").replace(sketches).read()
    )
