"""Quality rules that reject documents whose distributions are outliers for their language.

Each document gets two histograms: character classes and its language's common words. These are
compared with the per-language corpus medians using Jensen-Shannon distance. The first histogram
detects excessive symbols or uppercase text, and the second detects keyword lists.

Uses only built-in Spark expressions. Evaluation scans the texts, and shuffles them once only if
there are too many groups of exact duplicates to broadcast their counts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.expressions import (
    BROADCAST_DECISIONS,
    let,
    row_key,
    sorted_ngrams,
    split_words,
    tag_hash,
    tag_position,
    total,
    sanitize_text,
)
from homeledger.operators.joins import broadcast_if_small
from homeledger.operators.ranking import keep_one_per_key, top_per_key
from homeledger.session import prepare_session
from homeledger.sources.scratch import materialize

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes. Caseless letters count as lowercase, and unclassified characters as symbols.
_LOWER_CASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_OTHER_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。，、]""",
)
_BASE_SYMBOL_PATTERN = r"[#*$%&|<>]"

_MAX_BROADCAST_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.3
    common_words: int = 20
    min_reference_documents: int = 20
    # Short texts can deviate from any reference through sampling noise or one long number, so the
    # squared limits are raised by these allowances divided by the character and word counts.
    character_allowance: float = 30.0
    word_allowance: float = 7.0


def evaluate_document_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each input row's id, ``BASE_COLUMNS``, ``base_failed``, ``kept`` and two distances.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    words in repeated trigrams. Other texts are kept unless one distance exceeds its limit or both
    come close. A null language, or one with too few documents, has no reference histograms: the
    character reference falls back to that of all languages, and ``word_distance`` is null. A null
    distance never causes rejection. Duplicates count once towards a reference.
    """
    results = _apply_quality_rules(
        docs, rules, docs[id_column], docs[text_column], docs[language_column]
    )
    output_columns = [
        *BASE_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    ]
    return results.select(F.col("key.id").alias(id_column), *output_columns)


def filter_documents_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the full rows that pass ``evaluate_document_quality``. Ids may be null or repeated."""
    columns = docs[id_column], docs[text_column], docs[language_column]
    rejected = materialize(
        _apply_quality_rules(docs, rules, *columns).filter(~F.col("kept")).select("key")
    )
    rejected = broadcast_if_small(rejected, BROADCAST_DECISIONS)
    return docs.join(rejected, row_key(*columns) == rejected["key"], "left_anti")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the base-2 distance between two histograms of any scale; null if either is empty."""

    def normalize(counts: Column) -> Column:
        return let(
            total(counts, "double"),
            lambda total_count: _normalize_counts(counts, total_count),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(total(terms, "double")) / 2)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, doc_id: Column, text: Column, language: Column
) -> DataFrame:
    prepare_session(docs.sparkSession)
    texts = docs.select(
        row_key(doc_id, text, language).alias("key"),
        sanitize_text(text).alias("text"),
        language.alias("language"),
    )
    profiles = materialize(
        _build_text_profiles(
            texts, _find_common_words(texts, rules.common_words), rules
        )
    )
    return (
        _with_reference_histograms(profiles, rules)
        .withColumn("character_distance", _distance_from_reference("characters"))
        .withColumn("word_distance", _distance_from_reference("words"))
        .withColumn("kept", ~F.col("base_failed") & ~_exceeds_distance_limits(rules))
    )


def _with_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the per-language median histograms, counting each group of near duplicates once."""
    passing = profiles.filter(~F.col("base_failed"))
    deduplicated = materialize(
        keep_one_per_key(passing, ["language", "family"], ["key"])
    )
    has_enough_docs = F.count("*") >= rules.min_reference_documents
    char_medians = F.when(
        has_enough_docs,
        _median_shares("characters", len(_OTHER_CHAR_CLASS_PATTERNS) + 3),
    )
    word_medians = F.when(
        has_enough_docs, _median_shares("words", rules.common_words + 1)
    )
    medians = char_medians.alias("usual_characters"), word_medians.alias("usual_words")
    references = materialize(deduplicated.groupBy("language").agg(*medians))
    global_reference = materialize(deduplicated.agg(medians[0])).scalar()
    joined = profiles.join(
        broadcast_if_small(references, _MAX_BROADCAST_LANGUAGES), "language", "left"
    )
    return joined.withColumn(
        "usual_characters", F.coalesce("usual_characters", global_reference)
    )


def _distance_from_reference(histogram_column: str) -> Column:
    return jensen_shannon_distance(
        F.col(histogram_column), F.col(f"usual_{histogram_column}")
    )


def _exceeds_distance_limits(rules: QualityRules) -> Column:
    """Check whether the squared distances, each divided by its squared limit, sum to over one."""

    def limit_ratio(
        distance_column: str, limit: float, allowance: float, length_column: str
    ) -> Column:
        threshold = limit**2 + F.try_divide(F.lit(allowance), F.col(length_column))
        return F.coalesce(F.col(distance_column) ** 2 / threshold, F.lit(0))

    char_ratio = limit_ratio(
        "character_distance",
        rules.max_character_distance,
        rules.character_allowance,
        "n_chars",
    )
    word_ratio = limit_ratio(
        "word_distance", rules.max_word_distance, rules.word_allowance, "n_words"
    )
    return char_ratio + word_ratio > 1


def _find_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return hashes of each language's top words by document frequency over distinct texts."""
    # Weight each of a text's n copies by 1/n. Ids may be duplicated, so no key can select just one.
    texts = texts.withColumn("digest", F.xxhash64("language", "text"))
    copy_counts = texts.groupBy("digest").agg(F.count("*").alias("copies"))
    duplicates = broadcast_if_small(
        materialize(copy_counts.filter(F.col("copies") > 1)), BROADCAST_DECISIONS
    )
    doc_words = texts.join(duplicates, "digest", "left").select(
        "language",
        "copies",
        F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"),
    )
    doc_count = F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("count")
    doc_frequencies = doc_words.groupBy(
        "language", F.xxhash64("word").alias("word")
    ).agg(doc_count)
    top_words = top_per_key(
        doc_frequencies, ["language"], [F.desc("count"), "word"], top_n
    )
    common_words = top_words.groupBy("language").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )
    return broadcast_if_small(materialize(common_words), _MAX_BROADCAST_LANGUAGES)


def _build_text_profiles(
    texts: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each text's base statistics and its normalized character and word histograms."""
    text = F.col("text")
    words = F.col("split")
    non_lowercase = F.col("rarer")
    trigram_count = F.greatest(F.size(words) - 2, F.lit(0))
    stats = (
        texts.join(common_words, "language", "left")
        .withColumn("split", split_words(text))
        .withColumn("letters", F.concat_ws("", words))
        .withColumn("rarer", _remove_lower_case(F.col("letters")))
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("windows", sorted_ngrams(F.col("hashes"), 3, trigram_count))
        .withColumns(
            {
                "n_chars": F.length(text),
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length("letters").cast("long"),
                "n_symbols": _count_matches(non_lowercase, _BASE_SYMBOL_PATTERN),
                "n_dup_lines": _count_duplicate_lines(text),
                "n_repeat_words": _count_repeated_words(words, F.col("windows")),
                "by_class": F.array(
                    *(
                        _count_matches(non_lowercase, pattern)
                        for pattern in _OTHER_CHAR_CLASS_PATTERNS
                    )
                ),
                "by_word": F.array(*map(_count_common_word, range(rules.common_words))),
            }
        )
    )
    lowercase_count = F.col("word_chars") - F.length(non_lowercase)
    space_count = F.col("n_chars") - F.col("word_chars")
    symbol_count = F.length(non_lowercase) - total(F.col("by_class"))
    char_counts = F.concat(
        F.array(lowercase_count, space_count, symbol_count), "by_class"
    )
    word_counts = F.array_append("by_word", F.col("n_words") - total(F.col("by_word")))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    # MinHash signature: near duplicates usually share the two trigrams with the smallest hashes.
    signature = F.transform(
        F.slice("windows", 1, 2), lambda tag: F.slice(words, tag_position(tag) + 1, 3)
    )
    return stats.select(
        "key",
        "language",
        F.xxhash64(signature).alias("family"),
        "n_chars",
        *BASE_COLUMNS,
        ((F.col("n_words") < rules.min_words) | is_repetitive).alias("base_failed"),
        _normalize_counts(char_counts, F.col("n_chars")).alias("characters"),
        _normalize_counts(word_counts, F.col("n_words")).alias("words"),
    )


def _remove_lower_case(text: Column) -> Column:
    """Remove lowercase letters. A cheap ASCII pass first reduces the Unicode pattern's work."""
    return F.regexp_replace(
        F.regexp_replace(text, "[a-z]+", ""), _LOWER_CASE_PATTERN, ""
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _normalize_counts(counts: Column, total_count: Column) -> Column:
    return F.transform(counts, lambda count: F.try_divide(count, total_count))


def _count_common_word(rank: int) -> Column:
    other_hashes = F.array_remove("hashes", F.get("common", rank))
    return F.coalesce(F.size("hashes") - F.array_size(other_hashes), F.lit(0)).cast(
        "long"
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    duplicate_count = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return duplicate_count.cast("long")


def _count_repeated_words(words: Column, trigrams: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Hash order identifies the few candidates, which are then sorted by text to rule out collisions.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        next_items = F.slice(items, 2, F.size(items))
        adjacent_pairs = F.arrays_zip(items.alias("one"), next_items.alias("other"))
        equal_pairs = F.filter(
            adjacent_pairs, lambda pair: key(pair["one"]) == key(pair["other"])
        )
        return F.flatten(
            F.transform(equal_pairs, lambda pair: F.array(pair["one"], pair["other"]))
        )

    def resolve_trigram(tag: Column) -> Column:
        trigram = F.array_join(
            F.array(*(words[tag_position(tag) + i] for i in range(3))), " "
        )
        return F.struct(trigram.alias("text"), tag_position(tag).alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(3))))

    candidates = F.sort_array(
        F.transform(
            F.array_distinct(find_duplicates(trigrams, tag_hash)), resolve_trigram
        )
    )
    repeated = let(
        candidates,
        lambda items: find_duplicates(items, lambda trigram: trigram["text"]),
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def _median_shares(histogram_column: str, num_bins: int) -> Column:
    """Compute each bin's exact median. Rounding to at most 10,001 distinct values bounds memory."""
    return F.array(
        *(F.median(F.round(F.get(histogram_column, i), 4)) for i in range(num_bins))
    )
