"""Asking prices over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.functions.adverts import asking_price, default_if_null, positive_or_null
from homeledger.functions.dates import week_start
from homeledger.operators.joins import join_null_safe
from homeledger.operators.quantiles import medians
from homeledger.operators.series import previous_value
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize

BAND_WIDTHS = {"sale": 50_000, "rent": 250}
PERCENTILES = (10, 25, 50, 75, 90)

# Overnight price ratios outside this range are treated as data entry errors, not market moves.
PLAUSIBLE_RATIOS = (0.5, 2.0)


def daily_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily counts, price statistics and weekly change by municipality and operation."""
    segment_keys = ["municipality", "operation"]
    keys = [DATE, *segment_keys]
    homes = materialize(
        Market.open(spark, source).homes(*segment_keys, "price", "price_by_area")
    )
    totals = homes.groupBy(*keys).agg(
        F.count("*").alias("homes"), F.avg(asking_price()).alias("mean_price")
    )
    median_prices = medians(
        homes,
        keys,
        median_price=asking_price(),
        median_price_by_area=positive_or_null("price_by_area"),
    )
    week_ago_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(F.unix_date(DATE))
        .rangeBetween(-7, -7)
    )
    median = F.col("median_price_by_area")
    trend = join_null_safe(totals, median_prices, keys)
    return trend.withColumn("week_ratio", median / F.max(median).over(week_ago_window))


def price_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily distribution of homes across price bands, for sale and for rent."""
    homes = Market.open(spark, source).homes("operation", "price")
    band_width = F.coalesce(
        *(F.when(F.col("operation") == op, w) for op, w in BAND_WIDTHS.items())
    )
    bands = (
        homes.withColumn("band_start", asking_price() - F.col("price") % band_width)
        .dropna(subset="band_start")
        .groupBy(DATE, "operation", "band_start")
        .agg(F.count("*").alias("homes"))
    )
    window = Window.partitionBy(DATE, "operation")
    total = F.sum("homes").over(window)
    return bands.withColumns(
        {
            "share": F.col("homes") / total,
            "cumulative_share": F.sum("homes").over(window.orderBy("band_start"))
            / total,
        }
    )


def repeat_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a chained price index from adverts seen in consecutive scrapes.

    Each advert is compared with itself, so changes in the mix of homes do not affect the index.
    """
    market = Market.open(spark, source)
    segment_keys = ["province", "operation"]
    snapshots = market.calendar.number(
        market.snapshots(*segment_keys, asking_price().alias("price"))
    )
    ratio = F.col("price") / previous_value("price")
    is_consecutive = F.col(CODE).isNotNull() & (
        F.col("scrape_no") - previous_value("scrape_no") == 1
    )
    log_ratio = F.when(is_consecutive & ratio.between(*PLAUSIBLE_RATIOS), F.log(ratio))
    links = (
        snapshots.withColumn("log_ratio", log_ratio)
        .groupBy(*segment_keys, DATE)
        .agg(
            F.count("log_ratio").alias("matched"),
            default_if_null(F.avg("log_ratio"), 0.0).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(Window.partitionBy(*segment_keys).orderBy(DATE))
    index_columns = {"link": F.exp("log_link"), "price_index": 100 * F.exp(log_index)}
    return links.withColumns(index_columns).drop("log_link")


def approx_price_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate weekly price quantiles by province and operation.

    The relative rank error is at most ``1 / accuracy``. The quantiles come from mergeable
    sketches, so each task shuffles a small summary instead of all its prices.
    """
    segment_keys = ["province", "operation"]
    homes = Market.open(spark, source).homes(*segment_keys, "price")
    approx_quantiles = F.percentile_approx(
        "price", [p / 100 for p in PERCENTILES], accuracy
    )
    return (
        homes.filter(asking_price().isNotNull())
        .groupBy(*segment_keys, week_start(DATE).alias("week_start"))
        .agg(F.count("*").alias("observations"), approx_quantiles.alias("prices"))
        .select(
            "*", F.posexplode(F.lit(list(PERCENTILES))).alias("place", "percentile")
        )
        .select(
            *segment_keys,
            "week_start",
            F.col("percentile").cast("long"),
            "observations",
            F.get("prices", "place").alias("price"),
        )
    )
