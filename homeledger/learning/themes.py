"""Extraction of marketing themes from advert descriptions."""

import re

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE
from homeledger.functions.text import lower_words, single_line
from homeledger.learning.training import KMEANS_STARTS, indicator, run_concurrently
from homeledger.operators.joins import join_null_safe
from homeledger.operators.ranking import keep_one_per_key, top_per_key
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize

# Document frequency bounds: drop rare phrases (by home count) and boilerplate (by share of homes).
MIN_HOMES = 3
MAX_SHARE = 0.5

# A phrase counts as a noun phrase if at least this share of its mentions are short chunks that
# follow a word in the first list or precede one in the second.
_NOUN_SHARE_THRESHOLD = 0.5
_BEFORE_THINGS = ("a", "an", "the", "with")
_AFTER_THINGS = ("is", "are")

# A phrase is distinctive for a cluster that contains at least this share of the homes using it,
# with a count at least this many standard deviations above that expected by chance.
_MARKING_SHARE, _MARKING_DEVIATIONS = 0.3, 5

_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"
_NUM_HASH_FEATURES = 2**15


def description_themes(
    spark: SparkSession, source: Source, themes: int = 16
) -> DataFrame:
    """Tag each current home with the marketing themes in its description and the matching phrases.

    Descriptions are split into chunks at English stop words and punctuation, and the recurring noun
    phrases that end those chunks are extracted. Descriptions are then clustered by k-means on the
    TF-IDF of those phrases, using feature hashing to avoid capping a vocabulary. A cluster's
    distinctive phrases form a theme, named after the most frequent ones; every other phrase is its
    own theme. A home is tagged with a theme if it uses any of that theme's phrases. The catalogue of
    themes and phrases is stored for the dashboard's filters.
    """
    market = Market.open(spark, source)
    entity_names = F.concat_ws(
        " ", "province", "municipality", "contact_info__commercial_name"
    )
    mentions = materialize(
        _extract_phrase_mentions(
            market.live_homes("description", entity_names.alias("names"))
        )
    )
    home_count = mentions.select(F.count_distinct(CODE)).scalar()
    keyphrases = (
        mentions.groupBy("phrase")
        .agg(F.count("*").alias("homes"), F.avg("as_thing").alias("as_thing"))
        .filter(F.col("homes").between(MIN_HOMES, home_count * MAX_SHARE))
        .filter(F.col("as_thing") >= _NOUN_SHARE_THRESHOLD)
    )
    home_phrases = materialize(
        join_null_safe(mentions, keyphrases.drop("as_thing"), ["phrase"], "inner")
    )
    phrase_themes = _name_themes(
        _find_distinctive_phrases(home_phrases, _cluster_homes(home_phrases, themes))
    )
    catalogue = join_null_safe(
        home_phrases.select("phrase", "homes").distinct(), phrase_themes, ["phrase"]
    ).select(F.coalesce("theme", "phrase").alias("theme"), "phrase", "homes")
    catalogue = market.table("models", "description_themes").replace(catalogue).read()
    return (
        home_phrases.join(catalogue, "phrase")
        .groupBy(CODE, "theme")
        .agg(
            F.array_join(F.sort_array(F.collect_list("phrase")), ", ").alias("phrases"),
            F.sum("mentions").alias("mentions"),
        )
    )


def _extract_phrase_mentions(homes: DataFrame) -> DataFrame:
    """Return the mention count and share of noun-like mentions per home and phrase.

    A chunk's phrase is its last word (the head), or its final bigram if that accounts for most of
    the head's occurrences, as in "bus stop".
    """
    chunks = materialize(_extract_word_run_endings(homes))
    ending_counts = materialize(chunks.groupBy("head", "ending").count())
    head_counts = ending_counts.groupBy("head").agg(F.sum("count").alias("all"))
    collocation = F.when(2 * F.col("count") > F.col("all"), F.col("ending"))
    phrases = join_null_safe(ending_counts, head_counts, ["head"]).select(
        "ending", F.coalesce(collocation, "head")
    )
    return (
        join_null_safe(chunks, phrases.toDF("ending", "phrase"), ["ending"])
        .groupBy(CODE, "phrase")
        .agg(F.count("*").alias("mentions"), F.avg("as_thing").alias("as_thing"))
    )


def _extract_word_run_endings(homes: DataFrame) -> DataFrame:
    """Extract each chunk's final word and bigram, skipping chunks containing place or seller names."""
    stop_words = "|".join(
        map(re.escape, StopWordsRemover.loadDefaultStopWords("english"))
    )
    letter = r"[\p{L}\p{M}]"
    word = rf"(?!(?:{stop_words})(?!{letter})){letter}{{3,}}+"
    text = single_line(F.regexp_replace(F.lower("description"), _MARKUP_PATTERN, " "))
    token = rf"{word}(?: {word})*+|{letter}+|\S"
    token_contexts = F.arrays_zip(
        F.concat(F.lit([".", "."]), "tokens").alias("left"),
        F.concat(F.lit(["."]), "tokens").alias("run"),
        F.col("tokens").alias("right"),
    )
    words = F.split("run", " ")
    has_noun_context = F.col("left").isin(*_BEFORE_THINGS) | F.col("right").isin(
        *_AFTER_THINGS
    )
    return (
        homes.withColumn("tokens", F.regexp_extract_all(text, F.lit(token), 0))
        .select(CODE, lower_words("names").alias("names"), "tokens")
        .select(CODE, "names", F.inline(token_contexts))
        .filter(F.col("run").rlike(f"^{word}") & ~F.arrays_overlap(words, "names"))
        .select(
            CODE,
            F.substring_index("run", " ", -1).alias("head"),
            F.substring_index("run", " ", -2).alias("ending"),
            indicator(has_noun_context & (F.size(words) <= 2)).alias("as_thing"),
        )
    )


def _cluster_homes(home_phrases: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each home a ``cluster`` using the lowest-cost of several spherical k-means restarts."""
    homes = materialize(
        home_phrases.groupBy(CODE).agg(F.collect_list("phrase").alias("phrases"))
    )
    if len(homes.take(2)) < 2:
        return homes.select(CODE, F.lit(0).alias("cluster"))
    stages = [
        HashingTF(
            inputCol="phrases",
            outputCol="uses",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        IDF(inputCol="uses", outputCol="features"),
    ]
    # Add an empty document so that a phrase used by every home still has a positive IDF.
    empty_document = homes.sparkSession.range(0, 1, 1, 1).select(F.lit(""), F.array())
    tfidf_model = Pipeline(stages=stages).fit(homes.union(empty_document))
    points = tfidf_model.transform(homes).select(CODE, "features")
    points = materialize(points.sortWithinPartitions(CODE))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=12, distanceMeasure="cosine"
        ).fit(points)

    model = min(
        run_concurrently(fit, range(KMEANS_STARTS)),
        key=lambda m: m.summary.trainingCost,
    )
    return materialize(
        model.transform(points).select(CODE, F.col("prediction").alias("cluster"))
    )


def _find_distinctive_phrases(
    home_phrases: DataFrame, home_clusters: DataFrame
) -> DataFrame:
    """Return the phrases overrepresented in the cluster that uses them most, with that cluster."""
    home_count = home_clusters.select(F.count("*")).scalar()
    cluster_shares = home_clusters.groupBy("cluster").agg(
        (F.count("*") / home_count).alias("share")
    )
    counts = (
        home_phrases.join(home_clusters, CODE)
        .groupBy("phrase", "homes", "cluster")
        .count()
    )
    expected_count = F.col("homes") * F.col("share")
    stddev = F.sqrt(expected_count * (1 - F.col("share")))
    top_clusters = keep_one_per_key(counts, ["phrase"], [F.desc("count"), "cluster"])
    return (
        join_null_safe(top_clusters, cluster_shares, ["cluster"])
        .filter(F.col("count") >= _MARKING_SHARE * F.col("homes"))
        .filter(F.col("count") >= expected_count + _MARKING_DEVIATIONS * stddev)
    )


def _name_themes(distinctive_phrases: DataFrame) -> DataFrame:
    top_phrases = top_per_key(
        distinctive_phrases, ["cluster"], [F.desc("count"), "phrase"], 3
    )
    sorted_phrases = F.sort_array(F.collect_list(F.struct("position", "phrase")))[
        "phrase"
    ]
    theme_names = top_phrases.groupBy("cluster").agg(
        F.array_join(sorted_phrases, " / ").alias("theme")
    )
    return join_null_safe(distinctive_phrases, theme_names, ["cluster"]).select(
        "theme", "phrase"
    )
