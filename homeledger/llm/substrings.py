"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima.
Boundaries depend only on nearby bytes, so a passage is chunked the same way at any position and an
insertion affects only adjacent chunks. Chunks are then deduplicated by digest, which avoids
pairwise text comparisons even when a passage appears in a million documents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from homeledger.llm.expressions import (
    BROADCAST_DECISIONS,
    unused_column_name,
    let,
    row_key,
    replace_spans,
    total,
    sanitize_text,
)
from homeledger.llm.tasks import configure_session_for_text
from homeledger.operators.joins import join_null_safe, broadcast_if_small
from homeledger.sources.scratch import materialize

CHUNK_BYTES = 40
MIN_PASSAGE_BYTES = 120

# One random number per byte value. With 16 bits, the hash covers the last 16 bytes.
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**16 for byte in range(256)], np.uint16
)
_HASH_WINDOW_BYTES = 16
_INSIDE_WORD = np.uint32(2**16)
_NO_CUT = np.uint32(2**32 - 1)

_CHUNK_SCHEMA = "digest long, byte_start int, byte_end int, again boolean"


def remove_repeated_passages(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_passage_bytes: int = MIN_PASSAGE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_report: bool = False,
) -> DataFrame:
    """Remove duplicate passages from the texts, preserving all rows and columns of ``docs``.

    The first occurrence of a chunk, ordered by id (nulls last) and then position, is always kept.
    Later occurrences are removed only if they form a run of at least ``min_passage_bytes``, which
    preserves common phrases. The defaults detect passages of about 40 words or more. A few words
    remain at each end, in chunks that overlap the surrounding text. Digests are 64-bit, and an
    isolated hash collision does not form a run.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with the
    same id are treated as one document and are not deduplicated against each other, so duplicate
    rows get identical results.

    ``with_report`` adds or replaces ``removed_spans`` (UTF-8 offsets in the original text),
    ``removed_bytes``, and ``repeated_bytes``, which also counts first occurrences.
    """
    configure_session_for_text(docs.sparkSession)
    key = row_key(docs[id_column], docs[text_column])
    text = docs[text_column]
    texts = docs.select(
        key.alias("key"), sanitize_text(text).cast("binary").alias("data")
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_CHUNK_SCHEMA}"
    chunks = materialize(texts.mapInArrow(partial(_chunk_texts, chunk_bytes), schema))

    temp_column = unused_column_name(docs, "passages")
    passages = materialize(_find_repeated_passages(chunks, min_passage_bytes))
    passages = broadcast_if_small(passages, BROADCAST_DECISIONS, "removed")
    passages = passages.select(F.struct("*").alias(temp_column))
    matched = passages[temp_column]
    updates = {
        text_column: replace_spans(text, matched["removed"], lambda span: F.lit(""))
    }
    if with_report:
        updates["removed_spans"] = F.coalesce(matched["removed"], F.array())
        updates["removed_bytes"] = F.coalesce(_size(matched["removed"]), F.lit(0))
        updates["repeated_bytes"] = F.coalesce(matched["repeated_bytes"], F.lit(0))
    return (
        docs.join(passages, key == matched["key"], "left")
        .withColumns(updates)
        .drop(temp_column)
    )


def find_chunk_boundaries(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Return offsets that split UTF-8 text into chunks of about ``chunk_bytes``.

    The start and end offsets are included. Boundaries fall after whitespace if there is any
    nearby, and never inside a multi-byte character.
    """
    byte_values = np.frombuffer(data, np.uint8)
    radius = chunk_bytes // 2
    # Vectorize the gear recurrence h = (h << 1) + gear[byte] by doubling the window each pass.
    hashes = _GEAR_TABLE[byte_values]
    for width in 2 ** np.arange(_HASH_WINDOW_BYTES.bit_length() - 1):
        hashes[width:] += hashes[:-width] << int(width)

    scores = np.full(len(byte_values) + 2 * radius + 1, _NO_CUT)
    scores[radius + 1 : radius + len(byte_values)] = (
        hashes[:-1] + (byte_values[:-1] > ord(" ")) * _INSIDE_WORD
    )
    scores[radius : radius + len(byte_values)][byte_values & 0xC0 == 0x80] = _NO_CUT
    window_min, width = scores, 1
    while step := min(width, radius - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    center_scores = scores[radius:-radius]
    neighbor_min = np.minimum(
        window_min[: len(center_scores)], window_min[radius + 1 :]
    )
    is_boundary = center_scores < neighbor_min
    is_boundary[[0, -1]] = True

    # Text that repeats with a short period produces tied minima; pick one tie per chunk.
    ties = np.flatnonzero(center_scores == neighbor_min)
    i = 0
    while i < len(ties):
        is_boundary[ties[i]] = True
        i = np.searchsorted(ties, ties[i] + chunk_bytes)
    return np.flatnonzero(is_boundary)


def _chunk_texts(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [_hash_chunks(data, chunk_bytes) for data in batch["data"].to_pylist()]
        row_indices = np.repeat(
            np.arange(len(chunks)), [len(digests) for digests, *_ in chunks]
        )
        columns = [
            batch["key"].take(row_indices),
            *map(np.concatenate, zip(*chunks, strict=True)),
        ]
        yield pa.record_batch(
            columns, ["key", "digest", "byte_start", "byte_end", "again"]
        )


def _hash_chunks(data: bytes, chunk_bytes: int) -> tuple[np.ndarray, ...]:
    """Return chunk digests, start and end offsets, and a mask of repeats within the same text."""
    bounds = find_chunk_boundaries(data, chunk_bytes).astype(np.int32)
    hashes = [
        xxh3_64_intdigest(data[start:end]) for start, end in pairwise(bounds.tolist())
    ]
    digests = np.array(hashes, np.uint64).view(np.int64)
    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[np.unique(digests, return_index=True)[1]] = False
    return digests, bounds[:-1], bounds[1:], is_duplicate


def _find_repeated_passages(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans to remove and total repeated bytes for each text with a repeated passage."""
    owners = chunks.groupBy("digest").agg(
        F.min("key.id").alias("owner"), F.count("*").alias("n")
    )
    owners = materialize(owners.filter(F.col("n") > 1).drop("n"))
    is_duplicate = F.col("again") | ~F.col("key.id").eqNullSafe(F.col("owner"))
    chunk = F.struct("byte_start", "byte_end", is_duplicate.alias("later"))
    by_text = join_null_safe(chunks, owners, ["digest"], "inner").groupBy("key")
    repeated = by_text.agg(F.sort_array(F.collect_set(chunk)).alias("chunks"))
    return repeated.select(
        "key",
        let(
            F.filter("chunks", lambda c: c["later"]),
            partial(_merge_adjacent_chunks, min_bytes),
        ).alias("removed"),
        _size(_merge_adjacent_chunks(min_bytes, F.col("chunks"))).alias(
            "repeated_bytes"
        ),
    ).filter(F.col("repeated_bytes") > 0)


def _merge_adjacent_chunks(min_bytes: int, chunks: Column) -> Column:
    """Merge sorted ``chunks`` into contiguous spans, keeping those of at least ``min_bytes``."""

    def find_span_bounds(field: str, offset: int, neighbor_field: str) -> Column:
        return F.filter(
            chunks,
            lambda chunk, i: ~F.get(chunks, i + offset)[neighbor_field].eqNullSafe(
                chunk[field]
            ),
        )[field]

    spans = F.zip_with(
        find_span_bounds("byte_start", -1, "byte_end"),
        find_span_bounds("byte_end", 1, "byte_start"),
        lambda start, end: F.struct(start.alias("byte_start"), end.alias("byte_end")),
    )
    return F.filter(
        spans, lambda span: span["byte_end"] - span["byte_start"] >= min_bytes
    )


def _size(spans: Column) -> Column:
    return total(F.transform(spans, lambda span: span["byte_end"] - span["byte_start"]))
