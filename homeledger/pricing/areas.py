"""Stock and prices by area."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, POSITION
from homeledger.functions.adverts import asking_price, positive_or_null
from homeledger.functions.geo import is_valid_position
from homeledger.operators.density import cluster_by_density
from homeledger.operators.joins import join_null_safe
from homeledger.operators.quantiles import medians
from homeledger.operators.series import get_latest_snapshots
from homeledger.plans.market import Market, Source
from homeledger.plans.stock import latest_stock
from homeledger.sources.scratch import materialize

ROLLUP_COLUMNS = ("operation", "province", "municipality", "property_type")
CELLS_PER_DEGREE = 100
_NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))


def stock_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the current stock at five levels, from the grand total down to property type."""
    market = Market.open(spark, source)
    homes = latest_stock(
        market.live(*ROLLUP_COLUMNS, "price", "size"), market.membership_status
    )
    totals = homes.rollup(*ROLLUP_COLUMNS).agg(
        (len(ROLLUP_COLUMNS) - F.bit_count(F.grouping_id()))
        .cast("long")
        .alias("depth"),
        F.count("*").alias("homes"),
        F.sum("live_listings").alias("live_listings"),
        F.avg(asking_price()).alias("mean_price"),
        F.avg(positive_or_null("size")).alias("mean_size"),
    )
    # Null out the grand total's mean price, which would mix monthly rents with sale prices.
    mean_price = F.when(F.col("depth") > 0, F.col("mean_price")).alias("mean_price")
    return totals.select(
        "depth", *ROLLUP_COLUMNS, "homes", "live_listings", mean_price, "mean_size"
    )


def price_map_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate current prices per square metre for each grid cell and its 3x3 neighbourhood."""
    live_homes = Market.open(spark, source).live_homes(
        "operation", "price_by_area", *POSITION
    )
    homes = materialize(
        live_homes.filter(is_valid_position() & (F.col("price_by_area") > 0)).select(
            "operation",
            F.floor(F.col("latitude") * CELLS_PER_DEGREE).alias("cell_y"),
            F.floor(F.col("longitude") * CELLS_PER_DEGREE).alias("cell_x"),
            "price_by_area",
        )
    )
    cell_keys = ["operation", "cell_y", "cell_x"]
    offsets = [
        F.struct(F.lit(y).alias("dy"), F.lit(x).alias("dx"))
        for y, x in _NEIGHBOUR_OFFSETS
    ]
    is_centre_cell = (F.col("dy") == 0) & (F.col("dx") == 0)
    area_stats = (
        homes.groupBy(*cell_keys)
        .agg(F.count("*").alias("homes"), F.sum("price_by_area").alias("total"))
        .select("*", F.inline(F.array(*offsets)))
        .withColumns(
            {
                "cell_y": F.col("cell_y") + F.col("dy"),
                "cell_x": F.col("cell_x") + F.col("dx"),
            }
        )
        .groupBy(*cell_keys)
        .agg(
            F.max(F.when(is_centre_cell, F.col("homes"))).alias("homes"),
            F.sum("homes").alias("area_homes"),
            (F.sum("total") / F.sum("homes")).alias("area_mean_price_by_area"),
        )
    )
    cell_medians = medians(
        homes, cell_keys, median_price_by_area=F.col("price_by_area")
    )
    return join_null_safe(area_stats, cell_medians, cell_keys, "inner").select(
        *cell_keys,
        "homes",
        "median_price_by_area",
        "area_homes",
        "area_mean_price_by_area"
    )


def rental_yield(spark: SparkSession, source: Source, min_homes: int = 3) -> DataFrame:
    """Compute the gross rental yield by municipality and room count.

    The yield is the median annual rent divided by the median sale price, both per square metre.
    Every home that was ever listed counts once, at its latest price.
    """
    keys = ["municipality", "rooms"]
    homes = get_latest_snapshots(
        Market.open(spark, source).homes(*keys, "operation", "price_by_area")
    )
    priced_homes = materialize(
        homes.dropna(subset=keys).filter(F.col("price_by_area") > 0)
    )
    sale_price = F.when(F.col("operation") == "sale", F.col("price_by_area"))
    rent_price = F.when(F.col("operation") == "rent", F.col("price_by_area"))
    return (
        priced_homes.groupBy(*keys)
        .agg(
            F.count(sale_price).alias("sale_homes"),
            F.count(rent_price).alias("rent_homes"),
        )
        .filter(F.least("sale_homes", "rent_homes") >= min_homes)
        .join(
            medians(priced_homes, keys, sale_median=sale_price, rent_median=rent_price),
            keys,
        )
        .withColumn(
            "gross_yield_percent",
            12 * 100 * F.col("rent_median") / F.col("sale_median"),
        )
    )


def supply_hotspots(
    spark: SparkSession, source: Source, max_km: float = 0.5, min_homes: int = 5
) -> DataFrame:
    """Cluster current homes into hotspots by density, regardless of municipal boundaries.

    A home is a core point if at least ``min_homes`` homes, itself included, are less than
    ``max_km`` away.
    """
    homes = materialize(Market.open(spark, source).live_homes(*POSITION))
    return cluster_by_density(homes, CODE, max_km, min_homes).withColumnRenamed(
        "cluster", "hotspot"
    )
