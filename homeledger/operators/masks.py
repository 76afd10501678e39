"""Bitmaps that store one bit per position, compact enough to broadcast for many rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of consecutive positions covered by one bitmask.
MASK_BITS = 512

# The false positive rate is about 1 in this many, until the Bloom filter hits its ~32 MB cap.
_BLOOM_BITS_PER_KEY = 16
_MAX_BLOOM_MASKS = 250_000


def mask_index(position_col: str) -> Column:
    return F.expr(f"{position_col} DIV {MASK_BITS}")


def build_bitmasks(df: DataFrame, position_col: str) -> DataFrame:
    """Pack positions into ``_mask``, grouped by mask index (``_stretch``) and all other columns."""
    word_index, bit_offset = _word_and_bit(position_col)
    words = [
        F.bit_or(
            F.when(word_index == i, F.expr(f"shiftleft(1L, {bit_offset})")).otherwise(0)
        )
        for i in range(MASK_BITS // 64)
    ]
    # Repartition first, or partial aggregation would build one mask per scattered position.
    keys = [*df.drop(position_col).columns, "_stretch"]
    partitioned = df.repartition(*keys[:-1], mask_index(position_col)).withColumn(
        "_stretch", mask_index(position_col)
    )
    return partitioned.groupBy(*keys).agg(F.array(*words).alias("_mask"))


def is_bit_set(position_col: str) -> Column:
    """Return a join condition that matches a row to the masks in which its bit is set."""
    word_index, bit_offset = _word_and_bit(position_col)
    is_set = F.getbit(F.get("_mask", word_index), F.expr(bit_offset)) == 1
    return (mask_index(position_col) == F.col("_stretch")) & is_set


def count_set_bits(masks: DataFrame) -> int:
    words = masks.select(F.explode("_mask").alias("word"))
    return words.agg(F.sum(F.bit_count("word"))).first()[0] or 0


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on the columns of ``keys`` when few rows match. ``keys`` is read three times.

    A single-hash Bloom filter drops most non-matching rows before the shuffle.
    """
    num_bits = min(
        (keys.count() + 1) * _BLOOM_BITS_PER_KEY, _MAX_BLOOM_MASKS * MASK_BITS
    )
    position = F.pmod(F.xxhash64(*keys.columns), F.lit(num_bits)).alias("_place")
    bloom_filter = F.broadcast(build_bitmasks(keys.select(position), "_place"))
    candidates = df.select("*", position).join(
        bloom_filter, is_bit_set("_place"), "left_semi"
    )
    return candidates.join(keys, keys.columns, "left_semi").select(df.columns)


def _word_and_bit(position_col: str) -> tuple[Column, str]:
    return (
        F.expr(f"int({position_col} % {MASK_BITS} DIV 64)"),
        f"int({position_col} % 64)",
    )
