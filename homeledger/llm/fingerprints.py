"""Order MinHash fingerprints, whose similarity decreases with the edit distance between texts.

The method is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). A
text's k-mers are numbered by occurrence so that repeats stay distinct. Each sample selects the
smallest few under a random permutation, restores their text order and hashes the resulting tuple.
Two texts match on a sample only if it selects the same k-mers in the same order.

The permutations are rotations of one hash ring. Each is individually uniform, and all share a
single sort. The implementation uses only row-level built-in expressions and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.expressions import (
    count_below,
    find_all,
    unused_column_name,
    indices,
    let,
    sorted_ngrams,
    split_words,
    tag,
    tag_hash,
    tag_position,
    sanitize_text,
)
from homeledger.session import prepare_session

# Han and kana are written without spaces, so each of their characters counts as a word.
_CJK_PATTERN = r"[\u2E80-\u9FFF]"


def with_order_minhash(
    docs: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    k: int = 2,
    tuple_size: int = 2,
    num_samples: int = 64,
    by_character: bool = False,
) -> DataFrame:
    """Add or replace ``output_column`` with the full text's fingerprint, four hex digits per sample.

    A k-mer is ``k`` consecutive words (characters if ``by_character``), truncated at the end of the
    text. Identical texts get identical fingerprints. Null texts and texts without words are treated
    as empty. All rows and other columns are preserved.
    """
    prepare_session(docs.sparkSession)
    text = sanitize_text(docs[text_column])
    words = split_words(F.regexp_replace(text, _CJK_PATTERN, " $0 "))
    tokens = F.array_append(F.split(text, "") if by_character else words, "")
    origins = [(2**64 // num_samples) * sample - 2**63 for sample in range(num_samples)]
    ring_col, marked_col, min_indices_col = (
        unused_column_name(docs, f"_{name}") for name in ("circle", "marked", "least")
    )
    # Sorting the origins together with the k-mers locates each rotation's smallest k-mer.
    min_indices = (
        F.array_position(marked_col, origin) - rank
        for rank, origin in enumerate(origins, 1)
    )
    return (
        docs.withColumn(ring_col, tokens)
        .withColumn(
            ring_col, sorted_ngrams(F.col(ring_col), k, _kmer_count(F.col(ring_col)))
        )
        .withColumn(ring_col, _rehash_by_occurrence(F.col(ring_col)))
        .withColumn(marked_col, F.sort_array(F.concat(ring_col, F.lit(origins))))
        .withColumn(min_indices_col, F.array(*min_indices))
        .withColumn(
            output_column,
            _signature(F.col(ring_col), F.col(min_indices_col), tuple_size),
        )
        .drop(ring_col, marked_col, min_indices_col)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples, or null if either fingerprint is null."""
    matches = F.zip_with(
        find_all(left, "...."), find_all(right, "...."), lambda a, b: a == b
    )
    return let(
        matches,
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.size(flags),
    )


def _kmer_count(tokens: Column) -> Column:
    """Count k-mers. The trailing empty sentinel starts one only if there are no other tokens."""
    return F.greatest(F.size(tokens) - 1, F.lit(1))


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash repeated k-mers with their occurrence number, then sort to form the hash ring."""

    def rehash_if_repeated(kmer: Column, i: Column) -> Column:
        is_repeat = tag_hash(F.get(kmers, i - 1)) == tag_hash(kmer)
        occurrence = i - count_below(kmers, tag(tag_hash(kmer), F.lit(0)))
        rehashed = tag(F.xxhash64(tag_hash(kmer), occurrence), tag_position(kmer))
        return F.when(is_repeat, rehashed).otherwise(kmer)

    return F.sort_array(F.transform(kmers, rehash_if_repeated))


def _signature(ring: Column, min_indices: Column, tuple_size: int) -> Column:
    def hash_sample(sample: Column) -> Column:
        kmers = F.array(
            *(ring[(min_indices[sample] + i) % F.size(ring)] for i in range(tuple_size))
        )
        unpacked = F.transform(
            kmers,
            lambda kmer: F.struct(tag_position(kmer), tag_hash(kmer).alias("kmer")),
        )
        return F.lpad(
            F.hex(F.xxhash64(F.sort_array(unpacked)["kmer"]).bitwiseAND(0xFFFF)), 4, "0"
        )

    return F.array_join(F.transform(indices(F.size(min_indices)), hash_sample), "")
