"""Shared training utilities: cross-validation, classification, k-means and the model registry."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions.adverts import default_if_null
from homeledger.operators.joins import union_all
from homeledger.plans.market import Market
from homeledger.session import with_thread_context
from homeledger.sources.scratch import materialize

T = TypeVar("T")
Fitted = TypeVar("Fitted")

FOLDS = 3
KMEANS_STARTS = 4


def indicator(condition: Column | str) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return default_if_null(condition, False).cast("double")


def clip(value: Column, low: float, high: float, missing: float = 0.0) -> Column:
    """Fill nulls with ``missing`` and clip to the bounds so data entry errors cannot skew a model."""
    imputed = default_if_null(value, missing).cast("double")
    return F.least(F.greatest(imputed, F.lit(low)), F.lit(high))


def run_concurrently(task: Callable[[T], Fitted], inputs: Iterable[T]) -> list[Fitted]:
    """Run independent fits concurrently, since a single fit leaves the cluster idle between steps."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(with_thread_context(SparkSession.active(), task), item)
            for item in inputs
        ]
    return [future.result() for future in futures]


def cross_fit(
    rows: DataFrame,
    fold_keys: Sequence[str],
    fit: Callable[[DataFrame], Fitted],
    predict: Callable[[Fitted, DataFrame], DataFrame],
) -> tuple[Fitted, DataFrame]:
    """Return a model fitted on all rows and out-of-fold predictions, split by ``fold_keys``."""
    fold = F.pmod(F.xxhash64(*fold_keys), F.lit(FOLDS))
    final_model, *fold_models = run_concurrently(
        fit, [rows, *(rows.filter(fold != n) for n in range(FOLDS))]
    )
    fold_predictions = [
        predict(model, rows.filter(fold == n)) for n, model in enumerate(fold_models)
    ]
    return final_model, union_all(fold_predictions)


def fit_classifier(
    examples: DataFrame, features: Sequence[str], weight: Column | float = 1.0
) -> PipelineModel:
    """Fit a logistic regression of ``label`` on numeric features.

    One example per class with all-zero features is added as a prior, so that a model can be fitted
    even before both classes have been observed.
    """
    zeros = [F.lit(0.0).alias(name) for name in features]
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), *zeros
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4, weightCol="weight"),
    ]
    weighted = examples.select("label", *features, F.lit(weight).alias("weight"))
    return Pipeline(stages=stages).fit(
        weighted.union(prior.withColumn("weight", F.lit(1.0)))
    )


def classify(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability of the positive class."""
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(rows).select(*rows.columns, score)


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, positive rate, mean score and ROC AUC.

    Scores are rounded to four decimals for ranking, so the window never exceeds 10,001 rows.
    """
    score_bins = predictions.groupBy(F.round("score", 4).alias("level")).agg(
        F.sum("label").alias("positives"),
        F.sum(1 - F.col("label")).alias("negatives"),
        F.sum("score").alias("scores"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        default_if_null(positives + negatives, 0)
        .cast("long")
        .alias("held_out_examples"),
        (positives / (positives + negatives)).alias("positive_share"),
        (F.sum("scores") / (positives + negatives)).alias("mean_score"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
    )


def assign_clusters(rows: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means on ``point`` and add ``cluster``, numbered by each centroid's first coordinate.

    Uses the lowest-cost of several restarts, since a single run can reach a poor local optimum.
    """
    features = array_to_vector("point")
    points = rows.groupBy("point").count().sortWithinPartitions("point")
    points = materialize(points).withColumn("features", features)
    if len(points.take(2)) < 2:
        return rows.withColumn("cluster", F.lit(0).cast("long"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=60, tol=0.01
        ).fit(points)

    model = min(
        run_concurrently(fit, range(KMEANS_STARTS)),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    sorted_ids = sorted(
        range(len(centroids)), key=lambda cluster_id: centroids[cluster_id][0]
    )
    cluster = F.array_position(F.lit(sorted_ids), F.col("prediction")) - 1
    predictions = model.transform(rows.withColumn("features", features))
    return predictions.select(*rows.columns, cluster.alias("cluster"))


def new_model_path(market: Market, name: str) -> str:
    return f"{market.output}/models/{name}/fit-{uuid4().hex}"


def record_model(market: Market, name: str, path: str, metrics: DataFrame) -> None:
    """Record a saved model's holdout metrics, which also registers it as the current model."""
    report = market.run.stamp(metrics.withColumn("model_path", F.lit(path)))
    market.table("models", name).append(report, label=path)


def current_model_path(market: Market, name: str) -> str:
    """Return the path of the latest registered model with this name."""
    path = market.table("models", name).version().label
    if path is None:
        raise FileNotFoundError(
            f"No {name} model has been trained under {market.output}"
        )
    return path
