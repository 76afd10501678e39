"""Join helpers that mitigate data skew from hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target rows per salt bucket. A key is salted when its join output exceeds this number squared.
TILE_ROWS = 2_000
_MAX_SALT_BUCKETS = 1_024
_MAX_TILED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add ``prefix`` to every column name not in ``exclude``."""
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))


def join_pair_details(
    pairs: DataFrame, details: DataFrame, first_key: str, second_key: str
) -> DataFrame:
    """Join ``details``, keyed by its first column, to each side as ``first_*`` and ``second_*``."""
    value_cols = details.columns[1:]
    for key, prefix in ((first_key, "first_"), (second_key, "second_")):
        pairs = pairs.join(
            details.toDF(key, *(prefix + name for name in value_cols)), key
        )
    return pairs


def join_null_safe(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup``, usually a per-key aggregate, to ``df``, treating null keys as equal.

    The null-safe comparison also prevents the join from reusing the aggregate's shuffle. Adaptive
    query execution (AQE) can only split a skewed partition when the join has its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int, array_col: str | None = None
) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. ``df`` is read twice.

    If ``array_col`` is given, each of its elements counts as a row.
    """
    rows_to_count = df.select(F.explode_outer(array_col)) if array_col else df
    return F.broadcast(df) if rows_to_count.count() <= max_rows else df


def flag_presence(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's key is in ``keys``. Null keys yield false."""
    flagged_keys = (
        keys.select(*on).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return join_null_safe(df, flagged_keys, on).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def exclude_not_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Apply SQL's ``column NOT IN (keys)``, avoiding the broadcast of ``keys`` Spark would plan.

    Any null in ``keys`` excludes every row, and a null in ``column`` is kept only when ``keys``
    is empty.
    """
    keys = keys.toDF(column)
    counts_expr = F.struct(F.count("*").alias("rows"), F.count(column).alias("filled"))
    key_counts = keys.agg(counts_expr).scalar()
    has_no_nulls = (key_counts["rows"] == key_counts["filled"]) & F.col(
        column
    ).isNotNull()
    return join_null_safe(
        df.filter(has_no_nulls | (key_counts["rows"] == 0)), keys, [column], "left_anti"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys that have more than ``threshold`` rows."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts.filter(F.col("_rows") > threshold).drop("_rows")


def shuffled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Force a sort-merge join for an inner equi-join with high fan-out.

    Broadcasting one side would leave all the work in the few tasks that read the other.
    """
    return left.join(right.hint("merge"), list(on))


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run an inner equi-join, salting the keys that have many rows on both sides.

    These keys are small in bytes but expensive to join, so AQE does not detect the skew. Each
    side is split into salt buckets according to its row count, and each pair of buckets (a tile)
    becomes a separate join key. To bound the broadcast, only the ``_MAX_TILED_KEYS`` keys with
    the largest output are salted; the rest are joined unsalted. Both inputs are read twice.
    """
    tagged_keys = [
        left.select(*on, F.lit(1).alias("_left")),
        right.select(*on, F.lit(1).alias("_right")),
    ]
    output_rows = F.col("_left").cast("double") * F.col("_right")
    hot_keys = F.broadcast(
        union_all(tagged_keys)
        .groupBy(*on)
        .agg(F.count("_left").alias("_left"), F.count("_right").alias("_right"))
        .filter(output_rows > tile_rows**2)
        .orderBy(output_rows.desc(), *on)
        .limit(_MAX_TILED_KEYS)
    )

    def count_salt_buckets(side: str) -> Column:
        return F.least(
            F.coalesce(F.ceil(F.col(side) / tile_rows), F.lit(1)),
            F.lit(_MAX_SALT_BUCKETS),
        )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to a salt bucket and replicate it for every bucket of the other side."""
        return (
            df.join(hot_keys, list(on), "left")
            .withColumn(
                f"{side}_slice",
                F.pmod(F.xxhash64(*df.columns), count_salt_buckets(side)),
            )
            .withColumn(
                f"{other_side}_slice",
                F.explode(F.sequence(F.lit(0), count_salt_buckets(other_side) - 1)),
            )
            .drop(side, other_side)
        )

    salt_cols = ["_left_slice", "_right_slice"]
    salted_left = add_salt(left, "_left", "_right")
    salted_right = add_salt(right, "_right", "_left")
    return shuffled_join(salted_left, salted_right, [*on, *salt_cols]).drop(*salt_cols)
