"""Pack documents into training sequences using shortest-pack-first histogram packing.

The method is from Krell et al., "Efficient sequence packing without cross-contamination" (2021).
It operates on a length histogram, whose size depends on the sequence length, not the corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.tasks import configure_session_for_text
from homeledger.llm.tokens import Encoder, id_count, id_slice, repeated_id
from homeledger.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


class PackingPattern(NamedTuple):
    """``count`` packs of ``used`` tokens, each filled in order by (length, piece count) runs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int


class _Slot(NamedTuple):
    """Maps a rank range of equal-length pieces to their sequences and offsets."""

    length: int
    first_rank: int
    last_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_documents(
    docs: DataFrame,
    encode: Encoder,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into full sequences and a remainder.

    Returns the id column, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null or empty text
    yields only ``eos_id``. Each row is split independently, even if its id is null or duplicated.
    """
    ids = F.concat(encode(docs[text_column]), repeated_id(eos_id))
    starts = F.sequence(F.lit(0), id_count("ids") - 1, F.lit(capacity))
    length = F.least(id_count("ids") - F.col("start"), F.lit(capacity))
    return (
        docs.select(docs[id_column].alias("id"), ids.alias("ids"))
        .withColumn("start", F.explode(starts))
        .select(
            F.col("id").alias(id_column),
            "start",
            length.alias("length"),
            id_count("ids").alias("doc_tokens"),
            id_slice("ids", F.col("start"), length).alias("ids"),
        )
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only ``length`` is required, and must be from 1 to ``capacity``. Other columns are shuffled
    too, so pass only those needed; existing ``sequence_id`` and ``offset`` columns are replaced.
    Pieces of equal length are placed in row-hash order, regardless of the number of partitions,
    and duplicate rows each get their own position. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    configure_session_for_text(spark)
    # Salt each length into this many buckets for ranking, so common lengths do not cause skew.
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = materialize(
        pieces.drop("sequence_id", "offset")
        .select(F.struct("*").alias("piece"), F.xxhash64("*").alias("hash"), "length")
        .withColumn("salt", F.floor(F.col("hash") * (num_salts / 2**64)))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Each length adds at most three patterns, so the capacity bounds the size of this table.
    slots = spark.createDataFrame(
        pd.DataFrame(
            _iter_slots(shortest_pack_first(histogram, capacity)), columns=_Slot._fields
        ),
        ", ".join(f"{name} long" for name in _Slot._fields),
    )

    rank_in_slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(salted)
        .join(F.broadcast(slots), "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build (sequence_id, ids, lengths) rows from packed pieces that still have their ``ids``.

    ``lengths`` lists the piece lengths in order, for attention masks. A sequence is padded to
    ``capacity`` unless its length is a power of two, which batches well without padding.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces, F.sum("length").alias("n"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    length = F.when(F.bit_count("n") == 1, F.col("n")).otherwise(capacity)
    padded = id_slice(F.concat(ids, repeated_id(pad_id, capacity)), F.lit(0), length)
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack with enough remaining capacity.

    Identical packs are stored as one pattern with a count, so each step places many pieces.
    """
    packs: list[PackingPattern] = []
    for length, unplaced in sorted(histogram.items(), reverse=True):
        while unplaced and packs and packs[0].used + length <= capacity:
            shortest = heapq.heappop(packs)
            placed = min(unplaced, shortest.count)
            unplaced -= placed
            heapq.heappush(packs, _extend_pattern(shortest, length, placed))
            if placed < shortest.count:
                heapq.heappush(packs, shortest._replace(count=shortest.count - placed))
        full_packs, remainder = divmod(unplaced, capacity // length)
        for num_pieces, count in ((capacity // length, full_packs), (remainder, 1)):
            if num_pieces and count:
                heapq.heappush(
                    packs,
                    PackingPattern(num_pieces * length, ((length, num_pieces),), count),
                )
    return sorted(packs, reverse=True)


def _extend_pattern(pattern: PackingPattern, length: int, count: int) -> PackingPattern:
    runs = dict(pattern.runs)
    runs[length] = runs.get(length, 0) + 1
    return PackingPattern(pattern.used + length, tuple(runs.items()), count)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[_Slot]:
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += num_pieces * pattern.count
            yield _Slot(
                length,
                first_rank,
                next_rank[length] - 1,
                num_pieces,
                sequence_id,
                offset,
            )
            offset += num_pieces * length
        sequence_id += pattern.count


def _rank_within_length(salted: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length. No window spans more than one salt bucket's pieces."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", preceding_count)
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("hash")) - 1
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket
    )
