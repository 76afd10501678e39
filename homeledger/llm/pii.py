"""Detect and mask personal data (PII) by bootstrapping from high-confidence matches.

Seeds are values identified as PII by their format, a credential key or a known-values list; the
last two may have any length and format. Seeds and identifier-like strings (7 or more characters
with a digit or an @) are instances, and an instance's context words and shape are its lexical
patterns. On this bipartite graph, patterns and instances are alternately scored from each other.
A pattern that mostly occurs with PII, such as "call me at _", thus reveals identifiers in formats
that no rule covers, which in turn provide evidence for further patterns.

Uses only built-in Spark expressions. Intermediate tables hold hashes, never the raw values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.expressions import (
    BROADCAST_DECISIONS,
    find_all,
    unused_column_name,
    let,
    row_key,
    replace_spans,
    sanitize_text,
)
from homeledger.llm.mentions import (
    find_high_confidence_mentions,
    find_identifier_mentions,
    mentions_at,
    token_count,
    token_ngrams,
)
from homeledger.operators.joins import broadcast_if_small
from homeledger.session import prepare_session
from homeledger.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

_SPAN_FIELDS = ("start", "precedence", "end", "byte_start", "byte_end", "kind")


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far bootstrapping expands beyond the seeds."""

    iterations: int = 3
    min_confidence: float = 0.7
    min_known_instances: int = 3
    # A single column of additional known PII values, such as customer numbers. Values are matched
    # exactly, and never inside a longer word or number.
    known_values: DataFrame | None = None


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and PII ``spans``, sorted by start and then by kind precedence.

    A span has ``start`` and ``end`` in code points and a ``kind``: email, ip, card or phone, which
    may overlap each other; secret; or identifier, for matches from patterns and known values. Null
    and empty texts have no spans. Repeated values count once in scoring, and rows with null or
    duplicate ids each get the spans of their own text.
    """
    row_mentions = _mentions_by_row(docs, docs[id_column], docs[text_column], config)
    joined = row_mentions.select("key").join(
        _detect_spans(row_mentions, config), "key", "left"
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    return joined.select(F.col("key.id").alias(id_column), spans)


def mask_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``docs`` with each span from ``find_personal_data`` replaced by ``[KIND]``.

    Overlapping spans merge into one mask. Texts without spans, including nulls, are unchanged.
    """
    doc_id = docs[id_column]
    text = docs[text_column]
    temp_column = unused_column_name(docs, "found")
    spans = materialize(
        _detect_spans(_mentions_by_row(docs, doc_id, text, config), config)
    )
    spans = broadcast_if_small(spans, BROADCAST_DECISIONS, "spans")
    spans = spans.select(F.struct("*").alias(temp_column))
    masked = replace_spans(text, spans[temp_column]["spans"], _mask)
    joined = docs.join(
        spans, row_key(doc_id, text) == spans[temp_column]["key"], "left"
    )
    return joined.withColumn(text_column, masked).drop(temp_column)


def find_reliable_patterns(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Compute (pattern, confidence) from distinct (pattern, instance) ``edges`` and seed instances.

    Seeds score 1, and other instances take the confidence of their best reliable pattern. A
    pattern's confidence is the mean score of its instances, smoothed with one extra zero-score
    instance to penalize patterns with low support. Scores never decrease between iterations.
    """
    scores = seed_scores = seeds.select("instance", F.lit(1.0).alias("score"))
    confidence = (F.sum("score") / (F.count("*") + 1)).alias("confidence")
    for _ in range(config.iterations):
        max_scores = scores.groupBy("instance").agg(F.max("score").alias("score"))
        patterns = materialize(
            edges.join(materialize(max_scores), "instance", "left")
            .groupBy("pattern")
            .agg(confidence, F.count("score").alias("known"))
            .filter(F.col("confidence") >= config.min_confidence)
            .filter(F.col("known") >= config.min_known_instances)
            .drop("known")
        )
        scores = seed_scores.union(
            edges.join(patterns, "pattern").select("instance", "confidence")
        )
    return patterns


def _mask(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def _mentions_by_row(
    docs: DataFrame, doc_id: Column, text: Column, config: BootstrapConfig
) -> DataFrame:
    def add_candidates(doc_text: Column, seeds: Column) -> Column:
        mention_arrays = [seeds, find_identifier_mentions(doc_text, seeds)]
        if config.known_values is not None:
            mention_arrays.append(
                mentions_at(doc_text, F.coalesce("places", F.array()), seeds)
            )
        return F.concat(*mention_arrays)

    def find_all_mentions(doc_text: Column) -> Column:
        return let(
            find_high_confidence_mentions(doc_text),
            lambda seeds: add_candidates(doc_text, seeds),
        )

    def hash_mention(mention: Column) -> Column:
        return F.struct(
            *(mention[field].alias(field) for field in _SPAN_FIELDS),
            F.xxhash64(mention["value"]).alias("instance"),
            _mention_pattern_hashes(mention).alias("patterns"),
        )

    prepare_session(docs.sparkSession)
    texts = docs.select(
        row_key(doc_id, text).alias("key"), sanitize_text(text).alias("text")
    )
    if config.known_values is not None:
        texts = texts.join(
            _find_value_positions(config.known_values, texts), "key", "left"
        )
    mentions = F.transform(let(F.col("text"), find_all_mentions), hash_mention)
    return materialize(texts.select("key", mentions.alias("mentions")))


def _hash_values(values: DataFrame) -> DataFrame:
    """Return each value's ``digest`` and ``length`` in tokens, after trimming whitespace."""
    value = F.btrim(sanitize_text(F.col("value").cast("string")), F.lit(" \t\n\v\f\r"))
    columns = F.xxhash64(value).alias("digest"), token_count(value).alias("length")
    return values.toDF("value").select(*columns).filter(F.col("length") > 0)


def _find_value_positions(values: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (key, places) for texts containing any of the values, by joining on n-gram hashes."""
    known_hashes = materialize(_hash_values(values).distinct())
    lengths = F.broadcast(known_hashes.select("length").distinct())
    ngrams = token_ngrams(F.col("text"), F.col("length"))
    positions = (
        texts.crossJoin(lengths)
        .select("key", F.inline_outer(ngrams))
        .join(
            broadcast_if_small(known_hashes, BROADCAST_DECISIONS), "digest", "left_semi"
        )
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
    )
    return broadcast_if_small(materialize(positions), BROADCAST_DECISIONS, "places")


def _mention_pattern_hashes(mention: Column) -> Column:
    """Hash a mention's one- and two-word context patterns and its shape."""

    def build_contexts(left: Column, right: Column) -> Column:
        prev_word = F.try_element_at(left, F.lit(-1))
        next_word = F.get(right, 0)
        space, placeholder = F.lit(" "), F.lit(" _ ")
        return F.array(
            F.concat(prev_word, placeholder),
            F.concat(F.try_element_at(left, F.lit(-2)), space, prev_word, placeholder),
            F.concat(prev_word, placeholder, next_word),
            F.concat(placeholder, next_word),
            F.concat(placeholder, next_word, space, F.get(right, 1)),
        )

    before, after = (
        find_all(F.lower(mention[side]), r"\p{L}+") for side in ("before", "after")
    )
    contexts = let(
        before, lambda left: let(after, lambda right: build_contexts(left, right))
    )
    patterns = F.array_append(
        F.filter(contexts, lambda x: x.isNotNull()), _value_shape(mention["value"])
    )
    return F.transform(patterns, lambda pattern: F.xxhash64(pattern))


def _value_shape(value: Column) -> Column:
    """Encode a value's length, letter casing and punctuation as a string."""
    case_flags = (value.rlike(letters).cast("string") for letters in ("[a-z]", "[A-Z]"))
    punctuation = F.regexp_replace(value, "[A-Za-z0-9]+", "")
    return F.concat_ws(":", F.length(value).cast("string"), *case_flags, punctuation)


def _detect_spans(row_mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return (key, spans) for rows with PII. Non-seed mentions must match a reliable pattern."""
    mentions = row_mentions.select("key", F.inline("mentions"))
    seeds = mentions.filter(F.col("kind").isNotNull())
    candidates = mentions.filter(F.col("kind").isNull()).withColumn(
        "kind", F.lit(DISCOVERED_KIND)
    )
    if config.known_values is not None:
        known_hashes = _hash_values(config.known_values)
        is_known = F.col("instance") == F.col("digest")
        seeds = seeds.union(candidates.join(known_hashes, is_known, "left_semi"))

    pattern = F.explode("patterns").alias("pattern")
    edges = materialize(mentions.select("instance", pattern).distinct())
    patterns = find_reliable_patterns(edges, seeds, config)
    discovered = candidates.select("*", pattern).join(patterns, "pattern", "left_semi")
    pii_mentions = seeds.unionByName(discovered.drop("pattern"))
    return pii_mentions.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(*_SPAN_FIELDS))).alias("spans")
    )
