"""K-means segmentation of homes for sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE
from homeledger.functions.adverts import asking_price
from homeledger.learning.training import assign_clusters
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_price", "log_size", "rooms", "bathrooms")


def market_segments(
    spark: SparkSession, source: Source, segments: int = 6
) -> DataFrame:
    """Cluster current homes for sale by price, size and layout; segment 0 is the cheapest."""
    market = Market.open(spark, source)
    homes = materialize(
        market.live_homes("operation", "price", "size", "rooms", "bathrooms")
        .filter(F.col("operation") == "sale")
        .withColumns({"log_price": F.log(asking_price()), "log_size": F.log("size")})
        .select(CODE, *_FEATURE_COLUMNS)
        .dropna()
    )
    points = homes.select(CODE, _standardise_features(homes).alias("point"))
    return assign_clusters(points, segments).select(
        CODE, F.col("cluster").alias("segment")
    )


def _standardise_features(homes: DataFrame) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    aggregations = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
        for c in _FEATURE_COLUMNS
    ]
    feature_stats = zip(_FEATURE_COLUMNS, homes.agg(*aggregations).first(), strict=True)
    return F.array(
        *(
            (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in feature_stats
        )
    )
