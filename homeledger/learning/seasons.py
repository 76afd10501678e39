"""Seasonality and trend per local market, fitted on the weekly archive of the stock report."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import DATE
from homeledger.functions.adverts import asking_price, default_if_null
from homeledger.functions.dates import utc_date
from homeledger.operators.joins import join_null_safe
from homeledger.operators.quantiles import medians
from homeledger.operators.series import Calendar
from homeledger.plans.market import Market, Source
from homeledger.pricing.peers import LOCAL_MARKET_KEYS
from homeledger.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_YEAR = 365.25
HARMONICS = 5
BACKTEST_DAYS = 91

# Seasonality can only be separated from trend once a series is well into its second year.
_MIN_SEASONAL_SPAN_DAYS = 1.25 * DAYS_PER_YEAR
_REWEIGHTING_ITERATIONS = 25

_SERIES_KEYS = [*LOCAL_MARKET_KEYS, "measure"]
_FIT_SCHEMA = (
    f"{' string, '.join(_SERIES_KEYS)} string,"
    " outlook array<double>, season array<double>, miss double, no_change_miss double"
)


def seasonal_outlook(spark: SparkSession, source: Source, weeks: int = 52) -> DataFrame:
    """Forecast each market's stock and median price, with seasonality, from the end of the archive.

    Each series is modelled on a log scale as a linear trend plus smooth annual seasonality, fitted
    by least absolute deviations for robustness to truncated snapshots. ``stock_season`` is the stock
    relative to an average week. Municipality matching ignores case and leading or trailing spaces.
    Errors on the held-out last quarter are stored alongside those of a naive no-change baseline.
    """
    market = Market.open(spark, source)
    snapshots = materialize(
        market.sources.read("stock_archive")
        .distinct()
        .withColumn("municipality", F.initcap(F.trim("municipality")))
        .select(*LOCAL_MARKET_KEYS, "price", utc_date("scraped_at").alias(DATE))
    )
    calendar = Calendar.of(snapshots)
    by_series = _build_weekly_series(snapshots, calendar).groupBy(_SERIES_KEYS)
    fits = materialize(
        by_series.applyInArrow(lambda table: _fit_series(table, weeks), _FIT_SCHEMA)
    )
    metrics = fits.groupBy("measure").agg(
        F.avg("miss").alias("mean_log_error"),
        F.avg("no_change_miss").alias("no_change_log_error"),
    )
    market.table("models", "seasonal_outlook").replace(market.run.stamp(metrics))

    horizon = F.col("pos") + 1
    return (
        fits.select(*_SERIES_KEYS, "season", F.posexplode("outlook"))
        .groupBy(*LOCAL_MARKET_KEYS, "pos")
        .pivot("measure", ["homes", "price"])
        .agg(F.max("col").alias("log"), F.max(F.get("season", "pos")).alias("season"))
        .select(
            *LOCAL_MARKET_KEYS,
            horizon.cast("long").alias("weeks_ahead"),
            F.date_add(calendar.last, 7 * horizon).alias("forecast_date"),
            F.greatest(F.expm1("homes_log"), F.lit(0.0)).alias("homes"),
            F.exp("homes_season").alias("stock_season"),
            F.exp("price_log").alias("median_price"),
        )
    )


def _build_weekly_series(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a log-scale ``value`` per series and ``day`` offset from the last snapshot."""
    keys = [*LOCAL_MARKET_KEYS, DATE]
    date_spine = (
        snapshots.select(*LOCAL_MARKET_KEYS)
        .distinct()
        .withColumn(DATE, F.explode(calendar.array))
    )
    weekly = join_null_safe(date_spine, snapshots.groupBy(keys).count(), keys)
    return (
        join_null_safe(weekly, medians(snapshots, keys, price=asking_price()), keys)
        .select(
            *LOCAL_MARKET_KEYS,
            F.datediff(DATE, calendar.last).alias("day"),
            F.log1p(default_if_null("count", 0)).alias("homes"),
            F.log("price").alias("price"),
        )
        .unpivot([*LOCAL_MARKET_KEYS, "day"], None, "measure", "value")
        .dropna(subset="value")
    )


def _fit_series(series: pa.Table, weeks: int) -> pa.Table:
    """Return the forecast and backtest errors for a single series with one row per snapshot."""
    days, values = (series.sort_by("day")[name].to_numpy() for name in ("day", "value"))
    trend, seasonality = _forecast_components(
        days, values, 7.0 * np.arange(1, weeks + 1)
    )
    errors, is_train = [None, None], days <= -BACKTEST_DAYS
    if is_train.any() and not is_train.all():
        forecasts = (
            sum(
                _forecast_components(days[is_train], values[is_train], days[~is_train])
            ),
            values[is_train][-1],
        )
        errors = [np.abs(forecast - values[~is_train]).mean() for forecast in forecasts]
    results = [
        [trend + seasonality],
        [seasonality],
        *(pa.array([error], pa.float64()) for error in errors),
    ]
    keys = [series[name][:1] for name in _SERIES_KEYS]
    return pa.table(
        [*keys, *results],
        [*_SERIES_KEYS, "outlook", "season", "miss", "no_change_miss"],
    )


def _forecast_components(
    days: np.ndarray, values: np.ndarray, target_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forecast trend and seasonality on ``target_days``. Short series use an intercept-only model."""
    use_seasonality = (
        np.ptp(days) >= _MIN_SEASONAL_SPAN_DAYS and len(days) >= 8 * HARMONICS
    )

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        angles = (
            np.outer(offsets, np.arange(1, HARMONICS + 1)) * 2 * np.pi / DAYS_PER_YEAR
        )
        matrix = np.column_stack(
            [
                np.ones(len(offsets)),
                offsets / DAYS_PER_YEAR,
                np.sin(angles),
                np.cos(angles),
            ]
        )
        return matrix if use_seasonality else matrix[:, :1]

    design = build_design_matrix(days)
    sqrt_weights = np.ones(len(days))
    for _ in range(_REWEIGHTING_ITERATIONS):
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], values * sqrt_weights
        )[0]
        sqrt_weights = np.maximum(np.abs(values - design @ coefficients), 1e-4) ** -0.5
    components = build_design_matrix(target_days) * coefficients
    return components[:, :2].sum(axis=1), components[:, 2:].sum(axis=1)
