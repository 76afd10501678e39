"""Tests for the ML models: holdout accuracy, data leakage and insufficient training data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from homeledger.catalog import jobs
from homeledger.columns import CODE
from homeledger.learning import removal, valuation
from homeledger.learning.forecast import stock_forecast
from homeledger.learning.price_effects import feature_price_effects
from homeledger.learning.seasons import seasonal_outlook
from homeledger.learning.themes import description_themes
from homeledger.learning.training import current_model_path
from homeledger.plans.market import Market
from homeledger.quality.scrapes import compute_scrape_confidence
from homeledger.sources.schemas import AMENITIES
from tests.compare import run_sql, collect_tuples
from tests.markets import SourceTableBuilder, day, make_timestamp


@pytest.fixture
def sample(data_dir):
    return f"{data_dir}/sf0.01"


def area_under_roc(scores, is_positive):
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def load_sale_listings(folder):
    query = """-- uses: home_snapshots
        SELECT * FROM home_snapshots WHERE live AND operation = 'sale' AND price > 1 AND size > 0
    """
    return run_sql(folder, query).to_pandas()


def test_price_model_halves_median_baseline_error_and_can_be_reloaded(spark, sample):
    market = Market.open(spark, sample)
    homes = valuation.asking_price_model(spark, market).toPandas()
    assert (homes.estimate > 0).all() and homes[CODE].is_unique
    priced = homes[homes.price > 1]
    median_price = priced.groupby("operation").price.transform("median")
    error = (priced.estimate / priced.price - 1).abs().median()
    baseline_error = (median_price / priced.price - 1).abs().median()
    assert error <= baseline_error / 2
    metrics = market.table("models", valuation.MODEL).read().first()
    assert metrics.median_relative_error == pytest.approx(error, abs=0.005)

    model = valuation.PriceModel.load(
        spark, current_model_path(market, valuation.MODEL)
    )
    features = market.live_homes(*valuation.ATTRIBUTES)
    rescored = model.estimate(features).toPandas().merge(homes, on=CODE)
    assert (rescored.estimate_x / rescored.estimate_y - 1).abs().median() < 0.1


def test_price_estimate_has_no_target_leakage(spark, tmp_path):
    def estimate_prices(own_price):
        builder = SourceTableBuilder().advert(
            1, [1], operation="sale", size=70, price=own_price
        )
        builder.advert(2, [1], operation="rent")
        for code in range(10, 50):
            builder.advert(
                code, [1], operation="sale", size=40 + code, price=2000 * (40 + code)
            )
        folder = builder.write(tmp_path / str(own_price))
        return dict(
            collect_tuples(
                valuation.asking_price_model(spark, folder), CODE, "estimate"
            )
        )

    baseline = estimate_prices(140_000)
    overpriced = estimate_prices(400_000)
    assert (
        baseline["1"]
        == pytest.approx(overpriced["1"])
        == pytest.approx(140_000, rel=0.02)
    )
    assert baseline["2"] > 0


def test_removal_risk_auc_and_calibration_on_holdout_week(spark, sample):
    market = Market.open(spark, sample)
    adverts = removal.removal_risk(spark, market).toPandas()
    assert set(adverts.cutoff_date) == {day(23)}
    assert area_under_roc(adverts.risk, adverts.gone) >= 0.6
    assert adverts.risk.mean() == pytest.approx(adverts.gone.mean(), abs=0.1)
    assert market.table(
        "models", removal.MODEL_NAME
    ).read().first().held_out_examples == len(adverts)


def test_removal_risk_ignores_data_after_cutoff(spark, tmp_path):
    def predict_risks(active_code):
        builder = SourceTableBuilder().advert(active_code, [16, 22], price=5)
        for code in range(30):
            days = [1, 8, 15][code % 2 : 3 if code % 5 else 2]
            builder.advert(
                code, days, operation="rent" if code % 3 else "sale", price=1000
            )
        return removal.removal_risk(spark, builder.write(tmp_path / str(active_code)))

    risks_a = predict_risks(1)
    risks_b = predict_risks(2)
    assert dict(collect_tuples(risks_a, CODE, "risk")) == pytest.approx(
        dict(collect_tuples(risks_b, CODE, "risk"))
    )
    assert collect_tuples(risks_a.where("NOT gone"), CODE, "cutoff_date") == [
        ("1", day(15))
    ]


@pytest.mark.parametrize("pool_follows", ["municipality", "features__has_garden"])
def test_price_effects_are_null_when_features_are_collinear(
    spark, tmp_path, pool_follows
):
    rng = random.Random(0)
    builder = SourceTableBuilder()
    for code in range(60):
        home = {
            name: rng.random() < 0.5 for name in [*AMENITIES.values(), "municipality"]
        }
        home |= {"features__has_swimming_pool": home[pool_follows]}
        home |= {
            "municipality": str(home["municipality"]),
            "size": rng.uniform(40, 200),
        }
        builder.advert(code, [1], operation="sale", price=rng.uniform(1e5, 1e6), **home)
    effects = feature_price_effects(spark, builder.write(tmp_path))
    assert collect_tuples(effects, "coefficient", "homes") == [(None, 60)] * 6


def test_forecast_extrapolates_trend_and_ignores_incomplete_scrape(spark, tmp_path):
    builder = SourceTableBuilder()
    for code in range(1, 91):
        days = [n for n in range(max(1, code - 60), 31) if n != 28 or code < 5]
        for day_number in days:
            price = 100_000 * math.exp(day_number / 1000)
            builder.advert(
                code, [day_number], municipality="Avel", operation="sale", price=price
            )
    forecast = stock_forecast(spark, builder.write(tmp_path), weeks=2)
    assert collect_tuples(forecast, "forecast_date", "homes", "median_price") == [
        (day(n), pytest.approx(60 + n), pytest.approx(100_000 * math.exp(n / 1000)))
        for n in (37, 44)
    ]


def test_forecast_handles_shrinking_and_new_markets(spark, tmp_path):
    builder = SourceTableBuilder()
    sale = {"operation": "sale", "price": 90_000}
    for code in range(100):
        builder.advert(
            code, range(1, 31 if code < 70 else 19), municipality="Avel", **sale
        )
    for code in range(100, 105):
        builder.advert(code, range(19, 31), municipality="Brun", **sale)
    builder.advert(200, [1], municipality="Cora", **sale)
    forecast = stock_forecast(spark, builder.write(tmp_path))
    assert collect_tuples(forecast, "municipality", "homes", "median_price") == [
        (town, pytest.approx(home_count), pytest.approx(90_000))
        for town, home_count in (("Avel", 70), ("Brun", 5), ("Cora", 0))
        for _ in range(4)
    ]


def test_scrape_confidence_depends_on_reported_totals_not_size(spark, tmp_path):
    builder = SourceTableBuilder()
    for day_number, reported_count, received_count in [
        (1, 40, 40),
        (2, 40, 20),
        (3, 5, 5),
    ]:
        for code in range(received_count):
            builder.advert(code, [day_number])
        builder.rows["result_pages"][-1]["total"] = reported_count
    market = Market.open(spark, builder.write(tmp_path))
    confidence = dict(
        collect_tuples(compute_scrape_confidence(market, market.calendar.last))
    )
    assert (
        confidence[day(1)] == confidence[day(3)] == 1 and 0 < confidence[day(2)] < 0.01
    )


def test_removal_risk_trains_on_early_low_volume_dates_of_growing_market(
    spark, tmp_path
):
    builder = SourceTableBuilder()
    for code in range(400):
        days = [1] if code < 30 else [1, 8] if code < 60 else [17, 18, 19, 26]
        is_rental = code < 30 or code >= 300
        builder.advert(
            code, days, operation="rent" if is_rental else "sale", price=1_000
        )
    risk = dict(
        collect_tuples(
            removal.removal_risk(spark, builder.write(tmp_path)), CODE, "risk"
        )
    )
    assert risk["100"] < 0.2 and risk["300"] > 0.8


def test_outlook_recovers_seasonality_and_trend_despite_incomplete_snapshot(
    spark, tmp_path
):
    def expected_stock(day_number):
        return 200 * math.exp(
            day_number / 3_000 + 0.3 * math.sin(2 * math.pi * day_number / 365.25)
        )

    builder = SourceTableBuilder()
    for day_number in range(-728, 1, 7):
        for code in range(
            20 if day_number == -203 else round(expected_stock(day_number))
        ):
            home = {
                "municipality": ["Avel", "AVEL "][code % 2],
                "price": 1e5 * 1.0001**day_number,
            }
            builder.add(
                "stock_archive",
                property_code=code,
                scraped_at=make_timestamp(day_number),
                **home,
            )
    market = Market.open(spark, builder.write(tmp_path))
    assert collect_tuples(
        seasonal_outlook(spark, market), "forecast_date", "homes", "median_price"
    ) == [
        (
            day(n),
            pytest.approx(expected_stock(n), rel=0.01),
            pytest.approx(1e5 * 1.0001**n, rel=0.001),
        )
        for n in range(7, 365, 7)
    ]


def test_outlook_beats_naive_baseline_on_holdout_quarter(spark, data_dir):
    market = Market.open(spark, f"{data_dir}/sf0.1")
    seasonal_outlook(spark, market)
    backtest = (
        market.table("models", "seasonal_outlook")
        .read()
        .where("measure = 'homes'")
        .first()
    )
    assert backtest.mean_log_error < backtest.no_change_log_error


def test_known_themes_are_recovered_despite_shared_boilerplate(spark, tmp_path):
    expected_themes = [
        {"sandy beach", "marina", "sea view", "promenade"},
        {"primary school", "playground", "nursery", "quiet street"},
        {"vineyard", "stables", "olive grove", "old well"},
    ]
    rng = random.Random(0)
    builder = SourceTableBuilder().advert(999, [1])
    for code in range(120):
        town = ["Avel", "Brun", "Cora"][code % 3]
        phrases = rng.sample(sorted(expected_themes[code % 3]), 3)
        text = "The {} home has a {}.<br>Enjoy the {} and the {}!".format(
            town, *phrases
        )
        text += " Call the office to book a viewing." + " Hurry, apply today." * (
            code % 4 == 0
        )
        builder.advert(code, [1], municipality=town, description=text)
    market = Market.open(spark, builder.write(tmp_path))
    tags = collect_tuples(description_themes(spark, market, themes=3), CODE, "theme")
    catalogue = collect_tuples(
        market.table("models", "description_themes").read(), "theme", "phrase"
    )
    assert len(tags) == 120
    for code, theme in tags:
        assert {
            phrase for name, phrase in catalogue if name == theme
        } == expected_themes[int(code) % 3]


def test_unclustered_amenity_phrases_are_also_tagged(spark, tmp_path):
    base_descriptions = [
        "It has a marina, a promenade and a sandy beach.",
        "It has a playground, a nursery and a primary school.",
        "It has a vineyard, an orchard and an olive grove.",
    ]
    codes_by_amenity = {
        "private terrace": {code for code in range(105) if code % 7 < 3},
        "air conditioning": {code for code in range(105) if code % 5 < 2},
        "sauna": {0, 1, 2},
    }
    builder = SourceTableBuilder()
    for code in range(105):
        sentences = [
            f"It comes with {amenity}."
            for amenity, codes in codes_by_amenity.items()
            if code in codes
        ]
        builder.advert(
            code, [1], description=" ".join([base_descriptions[code % 3], *sentences])
        )
    market = Market.open(spark, builder.write(tmp_path))
    tags = collect_tuples(description_themes(spark, market, themes=3), CODE, "phrases")
    for amenity, codes in codes_by_amenity.items():
        assert {
            int(code) for code, phrases in tags if amenity in phrases.split(", ")
        } == codes
    catalogue = collect_tuples(market.table("models", "description_themes").read())
    assert {
        (amenity, amenity, len(codes)) for amenity, codes in codes_by_amenity.items()
    } <= set(catalogue)


def test_each_theme_covers_less_than_half_of_homes(spark, sample):
    market = Market.open(spark, sample)
    theme_counts = description_themes(spark, market).toPandas().theme.value_counts()
    assert (
        len(theme_counts) >= 8
        and theme_counts.max() < market.live_homes("price").count() / 2
    )


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if ".learning." in job.__module__]
)
def test_ml_jobs_handle_dataset_of_two_near_identical_adverts(name, spark, tmp_path):
    home = {"operation": "sale", "price": 9e4, "size": 50, "rooms": 1, "bathrooms": 1}
    builder = SourceTableBuilder()
    for code in (1, 2):
        builder.advert(code, [1, 9], agency=str(code), latitude=1, longitude=1, **home)
    rows = jobs()[name](spark, builder.write(tmp_path)).collect()
    assert rows or name in ("description_themes", "seasonal_outlook")
