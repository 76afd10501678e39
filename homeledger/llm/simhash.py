"""Near-duplicate detection with SimHash: similar texts have fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from homeledger.llm.expressions import row_key
from homeledger.llm.tasks import configure_session_for_text
from homeledger.llm.trie import find_hamming_edges
from homeledger.operators.graph import connected_components
from homeledger.operators.joins import join_null_safe
from homeledger.operators.ranking import keep_one_per_key
from homeledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Match Spark's xxhash64 seed so that shingle hashes can be reproduced in SQL.
_HASH_SEED = 42
_SHINGLES_PER_STEP = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a long.

    A bit is set if it is set in more than half of the shingle hashes, counting duplicates. Words
    are split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle. Null texts and texts with no words return zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text or b"", shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(values, pa.int64())

    return fingerprint((F.col(text) if isinstance(text, str) else text).cast("binary"))


def as_hex(fingerprint: Column | str) -> Column:
    return F.format_string("%016x", fingerprint)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, hex ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each connected component
    is labeled with its minimum id, or null if all its ids are null. Texts with no words have
    fingerprint zero and are matched like any other. Identical fingerprints are deduplicated
    before the search.
    """
    grouped = _assign_components(
        docs, docs[id_column], docs[text_column], shingle_words, max_distance
    )
    return grouped.select(
        F.col("key.id").alias(id_column),
        as_hex("fingerprint").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    The row with the minimum id is kept (nulls last). Ties are broken by a hash of the text and
    then by the remaining columns, so exact duplicate rows are also reduced to one.
    """
    doc_id, text = docs[id_column], docs[text_column]
    grouped = _assign_components(docs, doc_id, text, shingle_words, max_distance)
    duplicate_keys = materialize(
        grouped.filter(F.col("key") != F.col("leader")).select("key")
    )
    rows = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("key"))
    tiebreaker = F.to_json(F.col("row").dropFields(text_column))
    deduplicated = keep_one_per_key(rows, ["key"], [tiebreaker])
    return deduplicated.join(duplicate_keys, "key", "left_anti").select("row.*")


def _assign_components(
    docs: DataFrame, doc_id: Column, text: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus the key of its component's representative."""
    configure_session_for_text(docs.sparkSession)
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(row_key(doc_id, text).alias("key"), fingerprint)
    )
    min_key = F.min(F.struct(F.col("key.id").isNull(), "key")).alias("first")
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(min_key))

    edges = find_hamming_edges(nodes.select("fingerprint"), max_distance)
    components = connected_components(edges.select(as_hex("one"), as_hex("other")))
    members = nodes.join(components, as_hex("fingerprint") == F.col("node"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leading"))
    assignments = join_null_safe(members, representatives, ["component"]).select(
        "fingerprint", "leading"
    )
    labels = nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leading", "first")["key"].alias("leader")
    )
    return join_null_safe(fingerprints, labels, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
