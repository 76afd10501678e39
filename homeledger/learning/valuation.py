"""Estimate a fair asking price from a home's attributes and location."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE
from homeledger.functions.adverts import asking_price, default_if_null
from homeledger.learning import training
from homeledger.learning.training import clip, indicator
from homeledger.operators.joins import join_null_safe
from homeledger.plans.market import Market, Source
from homeledger.sources.schemas import AMENITIES
from homeledger.sources.scratch import materialize

MODEL = "asking_price"

_AREA_COLUMNS = ("province", "municipality", "location_id")
_CATEGORY_COLUMNS = ("property_type", "status")
_FLAG_COLUMNS = (*AMENITIES.values(), "has_lift", "parking_space__has_parking_space")
ATTRIBUTES = (
    "operation",
    "size",
    "rooms",
    "bathrooms",
    *_CATEGORY_COLUMNS,
    *_FLAG_COLUMNS,
    *_AREA_COLUMNS,
)

# Sizes outside this range (in m²) are typos or refer to the whole plot.
_PLAUSIBLE_SIZE_RANGE = (10, 800)
# Prior weight, in homes, used to shrink an area's effect towards its parent area's.
_PRIOR_HOMES = 2
# Absolute log-price residual at which a price is treated as an outlier.
_OUTLIER_THRESHOLD = 1.2


@dataclass(frozen=True)
class PriceModel:
    """Model log price as a linear function of the attributes plus a per-area effect.

    The number of areas grows with the data, so their effects are joined from a lookup table
    instead of being regression features. Neither component uses the price of the home being scored.
    """

    attributes: PipelineModel
    areas: DataFrame

    @classmethod
    def fit(cls, homes: DataFrame) -> "PriceModel | None":
        """Fit on the homes with a valid price, or return None if there are none.

        The first pass estimates area effects and identifies outliers. The second refits the
        attribute regression with the influence of both removed.
        """
        priced_df = _with_features(homes.filter(asking_price().isNotNull()))
        if priced_df.isEmpty():
            return None
        initial_model = cls._fit_once(
            priced_df.withColumn("label", F.log("price")), priced_df
        )
        scored_df = initial_model._log_estimate(priced_df)
        residual = F.log("price") - F.col("prediction") - F.col("area_effect")
        label = F.col("prediction") + F.when(
            F.abs(residual) < _OUTLIER_THRESHOLD, residual
        ).otherwise(0)
        return cls._fit_once(
            scored_df.select(*priced_df.columns, label.alias("label")), priced_df
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        return cls(
            PipelineModel.load(f"{path}/attributes"),
            spark.read.parquet(f"{path}/areas"),
        )

    def save(self, path: str) -> None:
        self.attributes.save(f"{path}/attributes")
        self.areas.write.parquet(f"{path}/areas")

    def estimate(self, homes: DataFrame) -> DataFrame:
        """Add the predicted price as ``estimate``. ``homes`` must have the ``ATTRIBUTES`` columns."""
        estimate = F.exp(F.col("prediction") + F.col("area_effect")).alias("estimate")
        return self._log_estimate(_with_features(homes)).select(
            *homes.columns, estimate
        )

    @classmethod
    def _fit_once(cls, train_df: DataFrame, priced_df: DataFrame) -> "PriceModel":
        stages = [
            FeatureHasher(
                inputCols=list(_CATEGORY_COLUMNS), outputCol="kinds", numFeatures=128
            ),
            VectorAssembler(
                inputCols=[*_build_features(), "kinds"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.001),
        ]
        attribute_model = Pipeline(stages=stages).fit(train_df)
        residual = clip(
            F.log("price") - F.col("prediction"),
            -_OUTLIER_THRESHOLD,
            _OUTLIER_THRESHOLD,
        )
        area_stats_df = (
            attribute_model.transform(priced_df)
            .rollup(*_AREA_COLUMNS)
            .agg(
                (len(_AREA_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
                F.sum(residual).alias("residuals"),
                F.count("*").alias("homes"),
            )
        )
        return cls(attribute_model, materialize(area_stats_df))

    def _log_estimate(self, homes: DataFrame) -> DataFrame:
        df = self.attributes.transform(homes).withColumn("area_effect", F.lit(0.0))
        smoothed_sum = default_if_null("residuals", 0) + _PRIOR_HOMES * F.col(
            "area_effect"
        )
        effect = smoothed_sum / (default_if_null("homes", 0) + _PRIOR_HOMES)
        for depth in range(1, len(_AREA_COLUMNS) + 1):
            join_keys = _AREA_COLUMNS[:depth]
            level_df = self.areas.filter(F.col("depth") == depth).select(
                *join_keys, "residuals", "homes"
            )
            df = (
                join_null_safe(df, level_df, join_keys)
                .withColumn("area_effect", effect)
                .select(df.columns)
            )
        return df


def asking_price_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save a price model, and return out-of-fold estimates for the current homes."""
    market = Market.open(spark, source)
    live_df = market.live_homes("price", *ATTRIBUTES)
    homes = materialize(live_df.filter(F.col("operation").isin("sale", "rent")))
    model, held_out_df = training.cross_fit(
        homes, [CODE], PriceModel.fit, _estimate_prices
    )
    estimates_df = materialize(
        held_out_df.select(CODE, "operation", "price", "estimate")
    )
    if model is not None:
        path = training.new_model_path(market, MODEL)
        model.save(path)
        relative_error = F.abs(F.col("estimate") / asking_price() - 1)
        metrics_df = estimates_df.agg(
            F.count(relative_error).alias("held_out_homes"),
            F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        )
        training.record_model(market, MODEL, path, metrics_df)
    return estimates_df


def _estimate_prices(model: PriceModel | None, homes: DataFrame) -> DataFrame:
    if model is None:
        return homes.withColumn("estimate", F.lit(None).cast("double"))
    return model.estimate(homes)


def _build_features() -> dict[str, Column]:
    size_known = indicator(F.col("size").between(*_PLAUSIBLE_SIZE_RANGE))
    rooms = clip(F.col("rooms"), 0, 10, missing=3)
    return {
        "x_rent": indicator(F.col("operation") == "rent"),
        "x_size_known": size_known,
        "x_log_size": size_known * clip(F.log(F.col("size") / 100), -5, 5),
        "x_rooms": rooms,
        "x_rooms_for_size": (1 - size_known) * F.log1p(rooms),
        "x_bathrooms": clip(F.col("bathrooms"), 0, 6, missing=2),
        **{f"x_{flag}": indicator(flag) for flag in _FLAG_COLUMNS},
    }


def _with_features(homes: DataFrame) -> DataFrame:
    return homes.withColumns(_build_features())
