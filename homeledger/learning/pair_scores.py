"""Duplicate probabilities for candidate pairs, from a classifier trained on past verdicts."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, PAIR, POSITION
from homeledger.functions.geo import pair_distance_km
from homeledger.functions.text import hashed_runs, lower_words
from homeledger.learning import training
from homeledger.matching.candidates import candidate_pair_history
from homeledger.matching.descriptions import SHINGLE_SIZE
from homeledger.operators.joins import join_pair_details
from homeledger.operators.similarity import jaccard
from homeledger.plans.market import Market, Source
from homeledger.sources.schemas import AMENITIES
from homeledger.sources.scratch import materialize

MODEL_NAME = "duplicate_pairs"

_COMPARISON_COLUMNS = (
    "size",
    "rooms",
    "bathrooms",
    "floor",
    "property_type",
    "status",
    "has_lift",
    "location_id",
    "address",
    "thumbnail",
    *AMENITIES.values(),
)


def duplicate_pair_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score all historical candidate pairs so that uncertain ones can be reviewed first.

    Labelled pairs form the training set and receive out-of-fold scores. Unlabelled pairs are scored
    by the saved model. Features are derived only from the two adverts, never from verdicts.
    """
    market = Market.open(spark, source)
    candidates = materialize(candidate_pair_history(spark, market))
    adverts = materialize(
        market.latest(*_COMPARISON_COLUMNS, *POSITION, "description")
        .join(
            candidates.select(F.explode(F.array(*PAIR)).alias(CODE)), CODE, "left_semi"
        )
        .withColumn("words", lower_words("description"))
        .withColumn(
            "runs",
            F.when(F.size("words") >= SHINGLE_SIZE, hashed_runs("words", SHINGLE_SIZE)),
        )
        .drop(DATE, "description", "words")
    )
    features = _build_pair_features()
    label = F.when(F.col("verdict") == "same", 1.0).when(
        F.col("verdict") == "distinct", 0.0
    )
    pairs = materialize(
        join_pair_details(candidates, adverts, *PAIR)
        .withColumns({"label": label, **features})
        .select(*PAIR, "verdict", "label", *features)
    )
    model, holdout_scores = training.cross_fit(
        pairs.filter(F.col("label").isNotNull()),
        PAIR,
        lambda examples: training.fit_classifier(examples, list(features)),
        training.classify,
    )
    holdout_scores = materialize(holdout_scores)
    path = training.new_model_path(market, MODEL_NAME)
    model.save(path)
    training.record_model(
        market, MODEL_NAME, path, training.evaluate_classifier(holdout_scores)
    )

    saved_model = PipelineModel.load(training.current_model_path(market, MODEL_NAME))
    unlabelled_scores = training.classify(
        saved_model, pairs.filter(F.col("label").isNull())
    )
    return holdout_scores.unionByName(unlabelled_scores).select(
        *PAIR, "verdict", "score"
    )


def _build_pair_features() -> dict[str, Column]:
    """Build pair features. Comparisons encode match as 1, mismatch as -1 and null as a neutral 0."""
    features = {}
    for name in _COMPARISON_COLUMNS:
        is_equal = F.col(f"first_{name}") == F.col(f"second_{name}")
        features[f"same_{name}"] = (
            F.when(is_equal, 1.0).when(~is_equal, -1.0).otherwise(0.0)
        )
    log_size_diff = F.abs(F.log("first_size") - F.log("second_size"))
    return features | {
        "size_gap": training.clip(log_size_diff, 0, 0.3, missing=0.1),
        "distance": F.sqrt(training.clip(pair_distance_km(), 0, 2, missing=0.5)),
        "text_overlap": training.clip(jaccard("first_runs", "second_runs"), 0, 1),
    }
