"""Jaccard similarity search using MinHash LSH banding followed by exact verification."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import digest
from homeledger.operators.joins import tiled_join
from homeledger.operators.ranking import keep_one_per_key
from homeledger.operators.sets import pairs_by_set
from homeledger.operators.wide import WideRows
from homeledger.sources.scratch import materialize

_HASHES_PER_BAND = 7

# False negative rate for a pair exactly at the threshold. It drops sharply for more similar pairs.
_MISS_CHANCE = 0.003


def jaccard(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two non-empty arrays without duplicates."""
    intersection_size = F.array_size(F.array_intersect(left_col, right_col))
    return intersection_size / (
        F.array_size(left_col) + F.array_size(right_col) - intersection_size
    )


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (first, second, similarity) for similar pairs of ``sets``.

    ``sets`` holds (id, sorted non-empty array of hashes). Every returned pair meets the threshold,
    and all pairs of identical sets are returned. Sets are deduplicated before the search, so
    duplicates only add output rows. The search runs on band keys, and only the candidates' hash
    arrays are fetched and shuffled.
    """
    sets = sets.toDF("id", "hashes")
    sets = materialize(
        sets.withColumn("content", digest(F.col("hashes").cast("string")))
    )
    num_bands = int(
        np.ceil(
            np.log(_MISS_CHANCE) / np.log1p(-min(threshold, 0.99) ** _HASHES_PER_BAND)
        )
    )
    with_band_keys = sets.select(
        "id", "content", _band_keys("hashes", num_bands).alias("keys")
    )
    distinct_sets = materialize(keep_one_per_key(with_band_keys, ["content"], ["id"]))
    buckets = distinct_sets.select("id", F.explode("keys").alias("bucket"))
    candidate_pairs = materialize(
        pairs_by_set(buckets, "id", "bucket").drop("bucket").distinct()
    )
    candidate_ids = candidate_pairs.select(
        F.explode(F.array("first_id", "second_id")).alias("id")
    ).distinct()
    sets_by_id = WideRows.of(sets, "id")
    candidate_sets = materialize(
        sets_by_id.whole(sets_by_id.keys.join(candidate_ids, "id", "left_semi"))
    )
    for side in ("first", "second"):
        details = candidate_sets.toDF(f"{side}_id", f"{side}_hashes", f"{side}_content")
        candidate_pairs = candidate_pairs.join(details, f"{side}_id")

    similarity = jaccard("first_hashes", "second_hashes")
    near_matches = candidate_pairs.select(
        "first_content", "second_content", similarity.alias("similarity")
    )
    near_matches = materialize(near_matches.filter(F.col("similarity") >= threshold))
    exact_matches = distinct_sets.select("content", "content", F.lit(1.0))

    id_digests = sets.select("id", "content")
    with_first_ids = near_matches.union(exact_matches).join(
        id_digests.toDF("one", "first_content"), "first_content"
    )
    pairs = tiled_join(
        with_first_ids, id_digests.toDF("other", "second_content"), ["second_content"]
    )
    is_canonical_pair = (F.col("first_content") != F.col("second_content")) | (
        F.col("one") < F.col("other")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("one", "other").alias("first"),
        F.greatest("one", "other").alias("second"),
        "similarity",
    )


def _band_keys(hashes_col: str, num_bands: int) -> Column:
    """Compute one LSH key per band. Two sets share it if all the band's MinHash values match."""
    shape = (num_bands, _HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    @F.arrow_udf("array<bigint>")
    def band_keys(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        start_offsets = offsets[:-1] - offsets[0]
        keys = np.zeros((num_bands, len(sets)), np.uint64)
        for key, band_multipliers in zip(keys, multipliers, strict=True):
            for multiplier in band_multipliers:
                key += np.minimum.reduceat(values * multiplier, start_offsets)
        output_offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(output_offsets, keys.T.ravel().view(np.int64))

    return band_keys(hashes_col)
