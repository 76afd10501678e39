"""Advert removal prediction over a one-week horizon."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import AGENCY, CODE, DATE
from homeledger.functions.adverts import asking_price, default_if_null
from homeledger.learning import training
from homeledger.learning.training import clip, indicator
from homeledger.operators.joins import flag_presence
from homeledger.operators.series import Calendar, advert_history_window
from homeledger.plans.market import Market, Source
from homeledger.quality.scrapes import compute_scrape_confidence
from homeledger.sources.scratch import materialize

MODEL_NAME = "removal_risk"
HORIZON_DAYS = 7


def removal_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return the removal probability and actual outcome for each advert that was live a week ago.

    The model is trained only on history up to that cutoff, so the last week is a valid holdout.
    No date is excluded for being incomplete; labels are instead down-weighted according to how many
    reported adverts their scrape is missing.
    """
    market = Market.open(spark, source)
    train_dates = market.calendar.earlier_by(HORIZON_DAYS)
    columns = ("price", "size", "num_photos", *_build_compact_flags())
    snapshots = train_dates.number(
        market.snapshots(*columns).filter(F.col(DATE) <= train_dates.last)
    )
    history = materialize(
        _build_features(
            snapshots.dropna(subset=CODE), _is_present_at_horizon().alias("stayed")
        )
    )
    features = [name for name in history.columns if name not in (CODE, DATE, "stayed")]
    examples = _build_training_examples(
        history, train_dates, compute_scrape_confidence(market, train_dates.last)
    )
    model = training.fit_classifier(
        examples, features, weight=default_if_null("trust", 1.0)
    )

    scored = training.classify(model, history.filter(F.col(DATE) == train_dates.last))
    live_adverts = market.presence.filter(F.col(DATE) == market.calendar.last)
    predictions = materialize(
        flag_presence(scored, live_adverts, [CODE], "live").select(
            CODE,
            F.col(DATE).alias("cutoff_date"),
            (~F.col("live")).alias("gone"),
            F.col("score").alias("risk"),
        )
    )
    path = training.new_model_path(market, MODEL_NAME)
    model.save(path)
    holdout_scores = predictions.select(
        indicator("gone").alias("label"), F.col("risk").alias("score")
    )
    training.record_model(
        market, MODEL_NAME, path, training.evaluate_classifier(holdout_scores)
    )
    return predictions


def _build_compact_flags() -> list[Column]:
    """Encode three columns as boolean flags to reduce shuffle size."""
    return [
        (F.col("price_drop_value") > 0).alias("advertises_drop"),
        (F.col("operation") == "rent").alias("rent"),
        F.col(AGENCY).isNull().alias("private_seller"),
    ]


def _is_present_at_horizon() -> Column:
    """Return whether the advert has a snapshot exactly one week later."""
    window = Window.partitionBy(CODE).orderBy(F.unix_date(DATE))
    return F.count("*").over(window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS)) > 0


def _build_features(snapshots: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build point-in-time features for each advert snapshot, using only data up to its date."""
    window = advert_history_window()
    first_scrape_no = F.min("scrape_no").over(window)
    age_known = indicator(first_scrape_no > 0)
    log_price = F.log(asking_price())
    return snapshots.select(
        CODE,
        DATE,
        age_known.alias("age_known"),
        (age_known * F.log1p(F.datediff(DATE, F.min(DATE).over(window)))).alias(
            "log_age"
        ),
        indicator(
            F.col("scrape_no") - first_scrape_no >= F.count("*").over(window)
        ).alias("has_paused"),
        indicator(log_price < F.max(log_price).over(window)).alias("below_top_price"),
        *(
            indicator(name).alias(name)
            for name in ("advertises_drop", "rent", "private_seller")
        ),
        clip(F.log(F.col("size") / 100), -2, 2).alias("log_size"),
        F.log1p(clip(F.col("num_photos"), 0, 100)).alias("log_photos"),
        *extra_columns,
    )


def _build_training_examples(
    history: DataFrame, calendar: Calendar, confidence: DataFrame
) -> DataFrame:
    """Return snapshots with a scrape exactly one week later, labelled 1 if absent from it."""
    with_check_date = history.withColumn("check_date", F.date_add(DATE, HORIZON_DAYS))
    eligible = with_check_date.filter(calendar.covers("check_date"))
    weighted = eligible.join(
        confidence.withColumnRenamed(DATE, "check_date"), "check_date", "left"
    )
    return weighted.withColumn("label", indicator(~F.col("stayed")))
