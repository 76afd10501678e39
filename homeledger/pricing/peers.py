"""Price comparisons between individual homes and their peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, POSITION
from homeledger.operators.joins import join_null_safe, find_hot_keys
from homeledger.operators.quantiles import medians, quantiles
from homeledger.operators.ranking import top_per_key
from homeledger.operators.spatial import nearest_neighbours
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize

LOCAL_MARKET_KEYS = ("municipality", "operation")


def best_value_homes(
    spark: SparkSession, source: Source, shortlist: int = 10, min_peers: int = 5
) -> DataFrame:
    """Return the best-value current homes in each local market.

    Homes are ranked by price per square metre relative to the median for their property type.
    """
    peer_keys = [*LOCAL_MARKET_KEYS, "property_type"]
    price = F.col("price_by_area")
    live_homes = Market.open(spark, source).live_homes(*peer_keys, "price_by_area")
    homes = materialize(live_homes.dropna(subset=peer_keys).filter(price > 0))
    eligible_groups = find_hot_keys(homes, peer_keys, min_peers - 1)
    peer_medians = medians(homes, peer_keys, peer_median=price).join(
        eligible_groups, peer_keys
    )
    scored_homes = join_null_safe(homes, peer_medians, peer_keys, "inner")
    scored_homes = scored_homes.withColumn("value_ratio", price / F.col("peer_median"))
    return top_per_key(
        scored_homes, LOCAL_MARKET_KEYS, ["value_ratio", CODE], shortlist
    ).select(
        *LOCAL_MARKET_KEYS,
        "position",
        CODE,
        "price_by_area",
        "peer_median",
        "value_ratio",
    )


def price_outliers(
    spark: SparkSession, source: Source, fence: float = 3.0
) -> DataFrame:
    """Flag prices per square metre more than ``fence`` IQRs outside the local quartiles.

    These are mostly data entry errors and placeholder prices.
    """
    price = F.col("price_by_area")
    q1 = F.col("q1")
    q3 = F.col("q3")
    snapshots = Market.open(spark, source).snapshots(
        *LOCAL_MARKET_KEYS, "price_by_area"
    )
    priced_snapshots = materialize(snapshots.dropna(subset=[CODE, "price_by_area"]))
    quartiles = quantiles(
        priced_snapshots, LOCAL_MARKET_KEYS, {"q1": (price, 0.25), "q3": (price, 0.75)}
    )
    margin = fence * (q3 - q1)
    side = F.when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    return (
        join_null_safe(
            priced_snapshots, materialize(quartiles), LOCAL_MARKET_KEYS, "inner"
        )
        .select(DATE, CODE, "price_by_area", "q1", "q3", side.alias("side"))
        .dropna(subset="side")
    )


def nearest_comparables(
    spark: SparkSession, source: Source, count: int = 5, max_km: float = 1.0
) -> DataFrame:
    """Compare each current home's price with the nearest homes of the same type and operation."""
    peer_keys = ["operation", "property_type"]
    homes = Market.open(spark, source).live_homes(
        *peer_keys, "price_by_area", *POSITION
    )
    priced_homes = materialize(homes.filter(F.col("price_by_area") > 0))
    neighbours = nearest_neighbours(priced_homes, CODE, count, max_km, peer_keys)
    return neighbours.select(
        CODE,
        "position",
        F.col(f"second_{CODE}").alias("comparable_code"),
        "distance_km",
        (F.col("price_by_area") / F.col("second_price_by_area")).alias("price_ratio"),
    )
