"""Run streaming queries with checkpoints stored alongside their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from homeledger.plans.market import Market
from homeledger.session import apply_defaults
from homeledger.sources.scratch import scratch_scope
from homeledger.sources.stored import StoredTable

# State grows with the data, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    market: Market,
    checkpoint_name: str,
    every: str | None,
) -> None:
    """Pass each batch's new or updated rows to ``batch_handler``; a restart may replay them."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(market.spark):
            batch_handler(batch_df)

    _run_stream(stream_df, process_batch, market, checkpoint_name, every)


def run_append_stream(
    stream_df: DataFrame,
    table: StoredTable,
    market: Market,
    checkpoint_name: str,
    every: str | None,
) -> None:
    """Append each batch's new or updated rows to ``table`` exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if table.version().label == label:
            # Already committed before a restart. The batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, label)

    _run_stream(stream_df, append_batch, market, checkpoint_name, every)


def _run_stream(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    market: Market,
    checkpoint_name: str,
    every: str | None,
) -> None:
    """Process all available data, or trigger at the interval ``every`` until stopped."""
    apply_defaults(market.spark, _STATE_DEFAULTS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    checkpoint_path = f"{market.output}/streaming/_progress/{checkpoint_name}"
    writer.start(checkpointLocation=checkpoint_path).awaitTermination()
