"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory, so it is used only for
groups with a small row count. For large groups, values are bucketed into a histogram, cumulative
counts identify the buckets containing the target ranks, and only those buckets are sorted.
Oversized buckets are first subdivided until they are small enough.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.joins import join_null_safe, find_hot_keys
from homeledger.sources.scratch import materialize

SMALL_GROUP_ROWS = 100_000

# Each bucket spans about 0.4% of its values' magnitude, so all doubles fit in 400,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256
_SPLITS_PER_BUCKET = 65_536


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, tuple[Column, float]],
    small_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute quantiles per key, with one named column per (value, fraction) in ``specs``.

    Nulls are ignored, and keys with no values are omitted. A quantile that falls between two
    values is interpolated linearly. ``df`` is read more than once.
    """
    value_cols = [
        value.cast("double").alias(name) for name, (value, _) in specs.items()
    ]
    fractions = {name: fraction for name, (_, fraction) in specs.items()}
    df = df.select(*keys, *value_cols).dropna("all", subset=list(specs))

    def compute_in_memory(small_groups: DataFrame) -> DataFrame:
        percentiles = [
            F.percentile(name, fraction).alias(name)
            for name, fraction in fractions.items()
        ]
        return small_groups.groupBy(*keys).agg(*percentiles)

    hot_keys = find_hot_keys(df, keys, small_rows)
    if hot_keys.isEmpty():
        return compute_in_memory(df)
    hot_keys = materialize(hot_keys)
    hot_key_quantiles = _compute_bucketed_quantiles(
        join_null_safe(df, hot_keys, keys, "left_semi"), keys, fractions, small_rows
    )
    return compute_in_memory(
        join_null_safe(df, hot_keys, keys, "left_anti")
    ).unionByName(hot_key_quantiles)


def medians(df: DataFrame, keys: Sequence[str], **values: Column) -> DataFrame:
    """Compute exact medians per key, naming each column after its keyword argument."""
    return quantiles(df, keys, {name: (value, 0.5) for name, value in values.items()})


def _compute_bucketed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    max_bucket_values: int,
) -> DataFrame:
    group_cols = [*keys, "_name"]
    log_bucket = F.floor(
        F.signum("_value") * F.log1p(F.abs("_value")) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = materialize(
        df.unpivot(list(keys), list(fractions), "_name", "_value")
        .dropna(subset="_value")
        .groupBy(*group_cols, "_value")
        .agg(F.count("*").alias("_rows"))
        .withColumns({"_band": F.array(log_bucket), "_before": F.lit(0)})
    )
    fraction = F.coalesce(
        *(F.when(F.col("_name") == name, f) for name, f in fractions.items())
    )
    target_ranks = value_counts.groupBy(*group_cols).agg(
        ((F.sum("_rows") - 1) * fraction).alias("_rank")
    )
    candidates = _get_values_near_ranks(
        join_null_safe(value_counts, target_ranks, group_cols),
        group_cols,
        max(max_bucket_values, 1),
    )

    low, high = (
        F.max(F.when(_contains_rank(round_fn("_rank")), F.col("_value")))
        for round_fn in (F.floor, F.ceil)
    )
    weight = F.max(F.col("_rank") % 1)
    interpolated = F.when(low == high, low).otherwise(
        low * (1 - weight) + high * weight
    )
    with_offsets = _add_cumulative_offsets(candidates, group_cols, "_value")
    return with_offsets.groupBy(*keys).pivot("_name", list(fractions)).agg(interpolated)


def _get_values_near_ranks(
    value_counts: DataFrame, group_cols: Sequence[str], max_bucket_values: int
) -> DataFrame:
    """Return the values in the one or two buckets at each group's rank, with their row offset."""
    while True:
        buckets = value_counts.groupBy(*group_cols, "_band", "_before", "_rank").agg(
            F.sum("_rows").alias("_rows"),
            F.count("*").alias("_values"),
            F.min("_value").alias("_least"),
            F.max("_value").alias("_most"),
        )
        buckets = materialize(
            _add_cumulative_offsets(buckets, group_cols, "_band")
            .filter(_contains_rank(F.floor("_rank")) | _contains_rank(F.ceil("_rank")))
            .withColumn(
                "_before", F.min("_before").over(Window.partitionBy(*group_cols))
            )
        )
        bounds = buckets.select(*group_cols, "_band", "_before", "_least", "_most")
        value_counts = join_null_safe(
            value_counts.drop("_before"), bounds, [*group_cols, "_band"], "inner"
        )
        if buckets.filter(F.col("_values") > max_bucket_values).isEmpty():
            return value_counts
        scaled_value = F.try_divide(
            F.col("_value") - F.col("_least"), F.col("_most") - F.col("_least")
        )
        sub_bucket = F.array_append("_band", F.floor(scaled_value * _SPLITS_PER_BUCKET))
        value_counts = materialize(
            value_counts.withColumn("_band", sub_bucket).drop("_least", "_most")
        )


def _add_cumulative_offsets(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Increase ``_before`` by the sum of ``_rows`` over the preceding rows in the group."""
    running_total = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    return counts.withColumn(
        "_before", F.col("_before") + running_total - F.col("_rows")
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))
