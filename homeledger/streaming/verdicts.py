"""Maintain the review queue from a stream of review verdicts."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.columns import PAIR
from homeledger.maintenance.verdicts import ReviewLoop, read_uploads
from homeledger.plans.market import Market, Source
from homeledger.plans.review_queue import PAIR_GROUP_COLUMNS
from homeledger.sources.schemas import to_ddl
from homeledger.streaming.running import run_foreach_batch


def stream_review_queue(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Update the review queue as verdicts arrive, so that no pair is reviewed twice.

    The job uses the adverts as of startup, so restart it after a new scrape.
    """
    market = Market.open(spark, source)
    review_loop = ReviewLoop(market, "streaming/review")
    run_foreach_batch(
        read_uploads(market.sources.stream),
        review_loop.take_in,
        market,
        "review_queue",
        every,
    )
    return review_loop.queue.read(
        or_empty=to_ddl(dict.fromkeys((*PAIR, *PAIR_GROUP_COLUMNS), "string"))
    )
