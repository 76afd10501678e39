"""Rank, deduplicate, number and replicate rows without moving a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.sources.scratch import materialize

Order = Sequence[Column | str]

MAX_UNCHUNKED_COPIES = 100
_REPEAT_CHUNK_SIZE = 10_000


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles few rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = rows.withColumn("position", position).filter(F.col("position") <= limit)
    return ranked.withColumn("position", F.col("position").cast("long"))


def keep_one_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key in ``order``, treating null as a regular key value."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def drop_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, assuming that rows with equal keys are identical.

    This is much cheaper than ``distinct`` on wide rows.
    """
    return keep_one_per_key(rows, keys, keys)


def number_rows(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Assign global row numbers from 1 in ``order``, which must have no ties.

    Each task numbers one range partition, and the partition sizes give the offsets. There is
    only one offset per shuffle partition, so they are safe to broadcast.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_sizes.select(
        "_range", (last_row_number - F.col("last_id")).alias("_offset")
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        (F.col("_id") + F.col("_offset")).alias(output_col), *rows.columns
    )


def repeat_rows(
    rows: DataFrame, count_col: str, at_most: int | None = None
) -> DataFrame:
    """Emit each row ``count_col`` times, in chunks distributed across all shuffle partitions.

    The partition count is explicit because AQE would coalesce the chunks by their small byte size.
    ``at_most`` is an optional known upper bound on the copies per row. If it does not exceed
    ``MAX_UNCHUNKED_COPIES``, the shuffle is skipped.
    """
    rows = rows.filter(F.col(count_col) > 0)
    if at_most is not None and at_most <= MAX_UNCHUNKED_COPIES:
        copy_indices = F.sequence(F.lit(1), F.col(count_col))
        return rows.withColumn("_copy", F.explode(copy_indices)).drop(
            count_col, "_copy"
        )

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_REPEAT_CHUNK_SIZE))
    chunk = F.sequence(
        "_start", F.least(F.col("_start") + (_REPEAT_CHUNK_SIZE - 1), F.col(count_col))
    )
    return (
        rows.withColumn("_start", F.explode(chunk_starts))
        .repartition(num_partitions, *rows.columns, "_start")
        .withColumn("_copy", F.explode(chunk))
        .drop(count_col, "_start", "_copy")
    )
