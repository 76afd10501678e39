import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from homeledger.llm.fingerprints import fingerprint_similarity, with_order_minhash
from tests.compare import get_query_plan, table, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def spark_hash(*values):
    """Compute Spark's xxhash64 of byte strings, truncated to a signed 32-bit integer."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return (digest + 2**31) % 2**32 - 2**31


def reference_order_minhash(text):
    """Compute Order MinHash by brute force.

    Each of 64 permutations samples its two lowest-ranked word bigrams, indexed by occurrence.
    """
    spaced_text = re.sub("[\\u2e80-\\u9fff]", r" \g<0> ", text or "")
    words = [*spaced_text.encode().split(), b""]
    occurrences = Counter()
    kmers = []
    for position in range(max(len(words) - 1, 1)):
        kmer = spark_hash(*words[position : position + 2])
        indexed_kmer = struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
        kmers.append(
            (position, spark_hash(*indexed_kmer) if occurrences[kmer] else kmer)
        )
        occurrences[kmer] += 1
    samples = []
    for offset in range(-(2**31), 2**31, 2**26):
        min_kmers = (sorted(kmers, key=lambda kmer: (kmer[1] - offset) % 2**32) * 2)[:2]
        samples.append(
            spark_hash(*(struct.pack("<q", kmer) for _, kmer in sorted(min_kmers)))
        )
    return "".join(f"{sample % 2**16:04X}" for sample in samples)


def compute_similarities(spark, pairs, **options):
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string",
    )
    for column in "ab":
        pairs_df = with_order_minhash(pairs_df, column, column, **options)
    return [
        similarity
        for _, similarity in collect_tuples(
            pairs_df, "n", fingerprint_similarity(F.col("a"), F.col("b"))
        )
    ]


def test_fingerprints_match_reference_and_preserve_other_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1),
        generate_text(2, 10_000),
        "to be or not " * 500,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    fingerprinted_df = with_order_minhash(docs_df)
    assert collect_tuples(fingerprinted_df.drop("fingerprint")) == collect_tuples(
        docs_df
    )
    for text, fingerprint in collect_tuples(fingerprinted_df, "text", "fingerprint"):
        assert fingerprint == reference_order_minhash(text)
    assert "Python" not in get_query_plan(with_order_minhash(docs_df.repartition(2)))


def test_similarity_decreases_as_edit_rate_increases(spark):
    words = generate_text(3, 1_000).split()
    rng = random.Random(0)

    def replace_words(rate):
        return " ".join(
            f"x{rng.random()}" if rng.random() < rate else word for word in words
        )

    similarities = compute_similarities(
        spark, [(replace_words(0), replace_words(rate)) for rate in (0, 0.02, 0.15, 1)]
    )
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] == 0
    )


def test_similarity_is_sensitive_to_kmer_order_and_frequency(spark):
    words = sorted(set(generate_text(4, 600).split()))
    pairs = [(" ".join(words), " ".join(reversed(words))), ("a b " * 10, "a b " * 300)]
    assert all(
        similarity < 0.1 for similarity in compute_similarities(spark, pairs, k=1)
    )


@pytest.mark.parametrize("options", [{}, {"by_character": True, "k": 4}])
def test_text_without_spaces_is_compared_by_character(spark, options):
    text = "".join(chr(0x4E00 + n * 37 % 2_000) for n in range(400))
    (similarity,) = compute_similarities(
        spark, [(text, text[:200] + "家" + text[200:])], **options
    )
    assert 0.8 < similarity <= 1


def test_handles_empty_input(spark):
    assert collect_tuples(with_order_minhash(documents(spark, []))) == []
