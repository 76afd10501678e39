"""Reconcile the advert stream with the result page stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import LOAD_ID, PARENT_ID, ROW_ID, UPLOAD_ID
from homeledger.maintenance.merging import KeyedTable
from homeledger.operators.joins import join_null_safe
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize
from homeledger.streaming.running import run_foreach_batch

BATCHES_PER_PERIOD = 16


def stream_page_arrivals(
    spark: SparkSession,
    source: Source,
    every: str | None = None,
    batches_per_period: int = BATCHES_PER_PERIOD,
) -> DataFrame:
    """Track each page's completeness: full, short (missing adverts), empty or orphan (no page row).

    Ids received from either stream are stored in a table rather than the state store. Each batch
    combines its duplicates before any shuffle and recomputes only the affected pages. A page's ids
    are all stored in the partition for the period in which it was first seen, so a batch reads an
    old partition only for late-arriving rows and its cost does not grow with the id history.
    """
    market = Market.open(spark, source)
    arrivals_table = market.table("streaming", "page_arrivals", partition_by="period")
    states_table = KeyedTable(market.table("streaming", "page_states"), ["page_id"])

    def process_batch(batch_df: DataFrame) -> None:
        page_periods_df = states_table.read(or_empty=state_schema).select(
            "page_id", "period"
        )
        current_period = arrivals_table.version().number // batches_per_period
        incoming_df = materialize(
            join_null_safe(batch_df.distinct(), page_periods_df, ["page_id"]).fillna(
                {"period": current_period}
            )
        )
        periods = [
            period for (period,) in incoming_df.select("period").distinct().collect()
        ]
        stored_df = arrivals_table.read(or_empty=incoming_df.schema).filter(
            F.col("period").isin(periods)
        )
        existing_df = join_null_safe(
            stored_df,
            incoming_df.select("page_id").distinct(),
            ["page_id"],
            "left_semi",
        )
        new_df = materialize(
            join_null_safe(
                incoming_df, existing_df, ["page_id", "advert_id"], "left_anti"
            )
        )
        states_table.upsert(_compute_page_states(existing_df.unionByName(new_df)))
        arrivals_table.append(new_df)

    adverts_df = market.sources.stream("adverts").select(
        F.col(PARENT_ID).alias("page_id"), F.col(ROW_ID).alias("advert_id")
    )
    pages_df = market.sources.stream("result_pages").select(
        F.col(ROW_ID).alias("page_id"),
        F.col(UPLOAD_ID).alias(LOAD_ID),
        (F.col("upper_range_position") - F.col("lower_range_position")).alias(
            "expected"
        ),
    )
    combined_df = adverts_df.unionByName(pages_df, allowMissingColumns=True)
    state_schema = _compute_page_states(
        combined_df.withColumn("period", F.lit(0))
    ).schema
    run_foreach_batch(combined_df, process_batch, market, "page_states", every)
    return states_table.read(or_empty=state_schema).drop("period")


def _compute_page_states(arrivals_df: DataFrame) -> DataFrame:
    state = (
        F.when(F.col(LOAD_ID).isNull(), "orphan")
        .when(F.col("received") == 0, "empty")
        .when(F.col("received") < F.col("expected"), "short")
        .otherwise("full")
    )
    counts_df = arrivals_df.groupBy("page_id", "period").agg(
        F.max(LOAD_ID).alias(LOAD_ID),
        F.max("expected").alias("expected"),
        F.count("advert_id").alias("received"),
    )
    return counts_df.withColumn("state", state)
