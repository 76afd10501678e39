"""Trigger a full refresh from a stream of control messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.text import decode_base64
from homeledger.plans.market import Market, Source
from homeledger.plans.models import QUEUE, SNAPSHOTS
from homeledger.plans.refresh import refresh
from homeledger.sources.scratch import materialize
from homeledger.streaming.running import run_foreach_batch

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "message_id string, publish_time timestamp, payload string, outcome string,"
    " snapshot_rows bigint, queue_rows bigint"
)


def triggered_refresh(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Refresh the warehouse when a message requests it, and record each message's outcome.

    Messages whose data is not Base64-encoded UTF-8 are rejected. Messages in the same batch share
    one refresh. If it fails, a failure notice is stored and the stream stops with the messages
    unprocessed, so they are retried on restart.
    """
    market = Market.open(spark, source)
    processed_table = market.table("operations", "refresh_messages")

    def process_batch(batch_df: DataFrame) -> None:
        unprocessed_df = batch_df.distinct().join(
            processed_table.read(_OUTCOME_SCHEMA), "message_id", "left_anti"
        )
        messages_df = materialize(
            unprocessed_df.withColumn("payload", decode_base64("data")).drop("data")
        )
        row_counts = {}
        if _log_messages(messages_df):
            row_counts = _refresh_and_notify(market.renewed())
        is_accepted = F.col("payload").isNotNull()
        outcome_cols = {
            "outcome": F.when(is_accepted, "refreshed").otherwise("rejected"),
            "snapshot_rows": F.when(is_accepted, row_counts.get(SNAPSHOTS.name)).cast(
                "long"
            ),
            "queue_rows": F.when(is_accepted, row_counts.get(QUEUE.name)).cast("long"),
        }
        processed_table.append(messages_df.withColumns(outcome_cols))

    run_foreach_batch(
        market.sources.stream("refresh_messages"),
        process_batch,
        market,
        "triggers",
        every,
    )
    return processed_table.read(or_empty=_OUTCOME_SCHEMA)


def _log_messages(messages_df: DataFrame) -> bool:
    """Log each control message, one partition at a time, and return whether any was accepted."""
    any_accepted = False
    for message in messages_df.toLocalIterator():
        if message.payload is None:
            log.warning(
                "Rejected message %s: its data is not Base64 of UTF-8",
                message.message_id,
            )
        else:
            log.info("Accepted message %s: %r", message.message_id, message.payload)
            any_accepted = True
    return any_accepted


def _refresh_and_notify(market: Market) -> dict[str, int]:
    try:
        outcomes = refresh(market)
    except Exception as error:
        _store_notice(market, "failure", f"{type(error).__name__}: {error}")
        raise
    _store_notice(market, "success", f"{len(outcomes)} tables replaced")
    return {outcome.table_name: outcome.row_count for outcome in outcomes}


def _store_notice(market: Market, status: str, message: str) -> None:
    notice_df = market.spark.range(0, 1, 1, 1).select(
        F.current_timestamp().alias("noticed_at"),
        F.lit(status).alias("status"),
        F.lit(message).alias("message"),
    )
    market.table("operations", "refresh_notices").append(market.run.stamp(notice_df))
