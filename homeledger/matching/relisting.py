"""Detection of adverts withdrawn and relisted under a new code, which hides their true age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, POSITION
from homeledger.functions.adverts import agency
from homeledger.functions.dates import days_between
from homeledger.operators.graph import find_roots
from homeledger.operators.joins import join_null_safe, prefix_columns
from homeledger.operators.ranking import keep_one_per_key
from homeledger.operators.series import get_first_and_last_snapshots
from homeledger.operators.spatial import nearby_join_preaggregated
from homeledger.plans.market import Market, Source
from homeledger.plans.review_queue import MAX_MATCH_KM
from homeledger.sources.scratch import materialize

MAX_GAP_DAYS = 14

_MATCH_KEYS = ["operation", "size", "rooms", "agency"]


def relisted_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Link each new advert to a matching nearby one that the same agency withdrew shortly before."""
    return _find_predecessors(_get_advert_endpoints(Market.open(spark, source)))


def relisting_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each relisted advert back to its original, for its true age and total price change."""
    endpoints = _get_advert_endpoints(Market.open(spark, source))
    chains = find_roots(_find_predecessors(endpoints).select(CODE, "previous_code"))
    originals = endpoints.select(CODE, "first_date", "opening.price")
    return (
        chains.toDF(CODE, "original_code", "relistings")
        .join(
            originals.toDF("original_code", "original_date", "original_price"),
            "original_code",
        )
        .join(endpoints, CODE)
        .select(
            CODE,
            "original_code",
            "relistings",
            "original_date",
            "original_price",
            F.col("closing.price").alias("last_price"),
            (days_between("original_date", "last_date") + 1).alias("true_days"),
        )
    )


def _get_advert_endpoints(market: Market) -> DataFrame:
    snapshots = market.snapshots(
        "operation", "size", "rooms", agency(), *POSITION, "price"
    )
    return materialize(get_first_and_last_snapshots(snapshots))


def _find_predecessors(endpoints: DataFrame) -> DataFrame:
    """Find each new code's latest predecessor, deduplicating search keys before the spatial join."""
    search_keys = [*_MATCH_KEYS, *POSITION, DATE]
    first_seen = endpoints.select("opening.*", F.col("first_date").alias(DATE))
    last_seen = endpoints.select("closing.*", F.col("last_date").alias(DATE))
    gap_days = days_between(f"second_{DATE}", f"first_{DATE}")

    # Bucket dates into periods of MAX_GAP_DAYS to avoid comparing adverts far apart in time.
    period = F.floor(F.unix_date(DATE) / MAX_GAP_DAYS)
    advert = F.struct(CODE, "price")
    withdrawn = last_seen.groupBy(*search_keys, period.alias("period")).agg(
        F.min(advert).alias("value")
    )
    pairs = nearby_join_preaggregated(
        first_seen.select(search_keys)
        .distinct()
        .withColumn("period", F.explode(F.array(period - 1, period))),
        materialize(withdrawn.dropna(subset=_MATCH_KEYS)),
        MAX_MATCH_KM,
        F.min,
        equal_on=[*_MATCH_KEYS, "period"],
        condition=gap_days.between(1, MAX_GAP_DAYS),
    )
    join_keys = [
        name if name in _MATCH_KEYS else f"first_{name}" for name in search_keys
    ]
    latest = keep_one_per_key(
        pairs, join_keys, [F.desc(f"second_{DATE}"), "second_value"]
    )
    return join_null_safe(
        prefix_columns(first_seen, "first_", _MATCH_KEYS), latest, join_keys, "inner"
    ).select(
        F.col(f"first_{CODE}").alias(CODE),
        F.col("second_value")[CODE].alias("previous_code"),
        F.col(f"first_{DATE}").alias("first_date"),
        gap_days.alias("gap_days"),
        F.col("second_value.price").alias("old_price"),
        F.col("first_price").alias("new_price"),
    )
