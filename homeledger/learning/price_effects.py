"""Hedonic regression of asking price on size and amenities."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.adverts import asking_price
from homeledger.learning.training import indicator
from homeledger.plans.market import Market, Source
from homeledger.sources.schemas import AMENITIES
from homeledger.sources.scratch import materialize

REGRESSION_TERMS = ("log_size", *AMENITIES)


def feature_price_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Regress log sale price on log size and amenities, with municipality fixed effects.

    Least squares with one intercept per municipality is equivalent to least squares on data demeaned
    by municipality. Spark therefore aggregates the within-municipality covariances, leaving six
    normal equations to solve on the driver regardless of the number of municipalities.
    """
    columns = ("operation", "municipality", "price", "size", *AMENITIES.values())
    homes = (
        Market.open(spark, source)
        .live_homes(*columns)
        .filter(F.col("operation") == "sale")
        .select(
            "municipality",
            F.log("size").alias("log_size"),
            *(indicator(column).alias(name) for name, column in AMENITIES.items()),
            F.log(asking_price()).alias("log_price"),
        )
        .dropna()
    )
    column_pairs = list(
        combinations_with_replacement((*REGRESSION_TERMS, "log_price"), 2)
    )
    covariances = homes.groupBy("municipality").agg(
        F.count("*").alias("homes"),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in column_pairs),
    )
    scatter = F.array(
        *(F.sum(F.col(f"{a}_{b}") * F.col("homes")) for a, b in column_pairs)
    )
    totals = materialize(
        covariances.agg(
            F.coalesce(F.sum("homes"), F.lit(0)).alias("homes"),
            scatter.alias("scatter"),
        )
    )
    coefficients = zip(
        REGRESSION_TERMS, _solve_normal_equations(totals.first().scatter), strict=True
    )
    terms = [
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in coefficients
    ]
    return totals.select(F.inline(F.array(*terms)), "homes")


def _solve_normal_equations(upper_triangle: list[float | None]) -> list[float | None]:
    """Return the coefficients, or all None if any term is constant or collinear with the others."""
    scatter = np.zeros((len(REGRESSION_TERMS) + 1,) * 2)
    scatter[np.triu_indices_from(scatter)] = [value or 0.0 for value in upper_triangle]
    scatter += np.triu(scatter, 1).T
    xtx, xty = scatter[:-1, :-1], scatter[:-1, -1]
    norms = np.sqrt(np.abs(xtx.diagonal()))
    if (
        norms.min() < 1e-9
        or np.linalg.eigvalsh(xtx / np.outer(norms, norms))[0] < 1e-10
    ):
        return [None] * len(REGRESSION_TERMS)
    return np.linalg.solve(xtx, xty).tolist()
