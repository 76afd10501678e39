"""Stock and asking price forecasts for each local market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import DATE
from homeledger.functions.adverts import asking_price, default_if_null
from homeledger.operators.joins import join_null_safe
from homeledger.operators.quantiles import medians
from homeledger.operators.series import Calendar
from homeledger.plans.market import Market, Source
from homeledger.pricing.peers import LOCAL_MARKET_KEYS
from homeledger.quality.scrapes import compute_scrape_confidence
from homeledger.sources.scratch import materialize

TREND_HALF_LIFE_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 2
BACKTEST_DAYS = 7

# Candidate fractions of the recent trend to extrapolate; 0 gives a flat forecast.
TREND_DAMPING_FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0)

_SERIES_KEYS = [*LOCAL_MARKET_KEYS, "measure"]
_FIT_KEYS = [*_SERIES_KEYS, "trend_share"]


def stock_forecast(spark: SparkSession, source: Source, weeks: int = 4) -> DataFrame:
    """Forecast weekly unique home counts and median prices per municipality and operation.

    Each forecast is the recent level plus a damped trend. The damping factor minimises the error
    across all municipalities in a backtest on the last week; the backtest errors are stored. Level
    and trend are weighted medians over all dates, so they track sustained changes but are robust to
    a single incomplete scrape. Weights decay with age, and are reduced for scrapes that collected
    fewer adverts than their pages reported.

    Prices are modelled on a log scale. The ``_error`` columns hold each series' typical error, in
    homes and as a fraction of the price, growing with the horizon as in a random walk.
    """
    market = Market.open(spark, source)
    homes = materialize(market.homes(*LOCAL_MARKET_KEYS, "price"))
    confidence = compute_scrape_confidence(market, market.calendar.last)
    series = materialize(_build_daily_series(homes, market.calendar, confidence))

    errors = materialize(_backtest(series))
    metrics = errors.groupBy("measure", "trend_share").agg(
        F.avg("miss").alias("mean_absolute_error")
    )
    metrics = (
        market.table("models", "stock_forecast")
        .replace(market.run.stamp(metrics))
        .read()
    )
    best_factor = F.min_by(
        "trend_share", F.struct("mean_absolute_error", "trend_share")
    )
    damping = metrics.groupBy("measure").agg(best_factor.alias("trend_share"))

    trends = _fit_trends(
        join_null_safe(series, damping, ["measure"]).fillna({"trend_share": 0.0}),
        as_of=0,
    )
    horizon = F.col("weeks_ahead")
    forecasts = (
        join_null_safe(trends, errors, [*_SERIES_KEYS, "trend_share"])
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .withColumns(
            {
                "value": _project_trend(7 * horizon),
                "miss": F.col("miss") * F.sqrt(2 * horizon),
            }
        )
        .groupBy(*LOCAL_MARKET_KEYS, "weeks_ahead")
        .pivot("measure", ["homes", "log_price"])
        .agg(F.max("value").alias("value"), F.max("miss").alias("miss"))
    )
    return forecasts.select(
        *LOCAL_MARKET_KEYS,
        horizon.cast("long"),
        F.date_add(market.calendar.last, 7 * horizon).alias("forecast_date"),
        F.greatest("homes_value", F.lit(0.0)).alias("homes"),
        F.col("homes_miss").alias("homes_error"),
        F.exp("log_price_value").alias("median_price"),
        F.expm1("log_price_miss").alias("median_price_error"),
    )


def _build_daily_series(
    homes: DataFrame, calendar: Calendar, confidence: DataFrame
) -> DataFrame:
    """Return a ``value`` per series and ``day`` offset from the last scrape, zero-filling stock."""
    keys = [*LOCAL_MARKET_KEYS, DATE]
    date_spine = (
        homes.select(*LOCAL_MARKET_KEYS)
        .distinct()
        .withColumn(DATE, F.explode(calendar.array))
    )
    daily = join_null_safe(date_spine, homes.groupBy(keys).count(), keys)
    daily = join_null_safe(daily, medians(homes, keys, price=asking_price()), keys)
    return (
        daily.join(confidence, DATE, "left")
        .select(
            *LOCAL_MARKET_KEYS,
            F.datediff(DATE, calendar.last).alias("day"),
            default_if_null("trust", 1.0).alias("trust"),
            default_if_null("count", 0.0).alias("homes"),
            F.log("price").alias("log_price"),
        )
        .unpivot([*LOCAL_MARKET_KEYS, "day", "trust"], None, "measure", "value")
        .dropna(subset="value")
    )


def _fit_trends(series: DataFrame, as_of: int) -> DataFrame:
    """Fit ``slope`` and day-0 ``level`` per series and damping factor on data up to ``as_of``."""

    def decay_weight(half_life: int) -> Column:
        return F.col("trust") * F.pow(2.0, (F.col("day") - as_of) / half_life)

    def lag_diff(name: str) -> Column:
        return F.col(name) - F.lag(name).over(
            Window.partitionBy(_FIT_KEYS).orderBy("day")
        )

    slope = _weighted_median("daily_change", decay_weight(TREND_HALF_LIFE_DAYS))
    return (
        series.filter(F.col("day") <= as_of)
        .withColumn("daily_change", lag_diff("value") / lag_diff("day"))
        .withColumn("slope", default_if_null(slope, 0.0) * F.col("trend_share"))
        .withColumn("carried_forward", F.col("value") - F.col("slope") * F.col("day"))
        .withColumn(
            "level",
            _weighted_median("carried_forward", decay_weight(LEVEL_HALF_LIFE_DAYS)),
        )
        .select(*_FIT_KEYS, "slope", "level")
        .distinct()
    )


def _weighted_median(column: str, weight: Column) -> Column:
    """Return the weighted median over each fit's rows (at most one per day), ignoring nulls."""
    by_fit = Window.partitionBy(_FIT_KEYS)
    weight = F.when(F.col(column).isNotNull(), weight)
    is_upper_half = 2 * F.sum(weight).over(by_fit.orderBy(column)) >= F.sum(
        weight
    ).over(by_fit)
    return F.min(F.when(is_upper_half, F.col(column))).over(by_fit)


def _project_trend(day: Column) -> Column:
    return F.col("level") + F.col("slope") * day


def _backtest(series: DataFrame) -> DataFrame:
    """Return the weighted MAE (``miss``) per series and damping factor on the held-out last week."""
    candidates = series.withColumn(
        "trend_share", F.explode(F.lit(list(TREND_DAMPING_FACTORS)))
    )
    holdout = series.filter(F.col("day") > -BACKTEST_DAYS)
    abs_error = F.abs(_project_trend(F.col("day")) - F.col("value"))
    return (
        join_null_safe(
            holdout, _fit_trends(candidates, -BACKTEST_DAYS), _SERIES_KEYS, "inner"
        )
        .groupBy(_FIT_KEYS)
        .agg((F.sum(abs_error * F.col("trust")) / F.sum("trust")).alias("miss"))
    )
