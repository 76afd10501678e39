import math
import random

import pytest
from pyspark.sql import functions as F

from homeledger.functions.adverts import (
    price_band,
    candidate_price_bands,
    surrogate_key,
)
from homeledger.functions.dates import utc_date, week_start
from homeledger.functions.geo import Grid, haversine_km
from tests.compare import table
from tests.markets import day, make_timestamp


def evaluate(spark, expression, schema, rows):
    return [row[0] for row in table(spark, rows, schema).select(expression).collect()]


def test_surrogate_key_is_order_sensitive_and_propagates_nulls(spark):
    keys = evaluate(
        spark, surrogate_key("a", "b"), "a long, b long", [(1, 2), (2, 1), (1, None)]
    )
    assert keys[0] != keys[1] and keys[2] is None


def test_utc_date_and_week_start_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Anchorage"})
    timestamps = [
        (make_timestamp(8, 0),),
        (make_timestamp(7, 23.99),),
        (make_timestamp(-20_000, 1),),
        (None,),
    ]
    dates = evaluate(spark, utc_date("t"), "t timestamp", timestamps)
    assert dates == [day(8), day(7), day(-20_000), None]
    assert evaluate(
        spark, week_start(utc_date("t")), "t timestamp", timestamps[:2]
    ) == [day(8), day(1)]


def test_haversine_edge_cases(spark):
    rows = [(0, 179.5, 0, -179.5), (10, 20, -10, -160), (5, 5, 5, 5), (None, 0, 0, 0)]
    schema = "a double, b double, c double, d double"
    distances = evaluate(spark, haversine_km(*"abcd"), schema, rows)
    assert distances == [
        pytest.approx(111.19493),
        pytest.approx(6371 * math.pi),
        0,
        None,
    ]


def compute_destination_point(latitude, longitude, bearing, km):
    phi, arc = math.radians(latitude), km / 6371
    x = math.cos(phi) * math.cos(arc) - math.sin(phi) * math.sin(arc) * math.cos(
        bearing
    )
    y = math.sin(arc) * math.sin(bearing)
    z = math.sin(phi) * math.cos(arc) + math.cos(phi) * math.sin(arc) * math.cos(
        bearing
    )
    dest_longitude = longitude + math.degrees(math.atan2(y, x))
    return (
        math.degrees(math.atan2(z, math.hypot(x, y))),
        (dest_longitude + 180) % 360 - 180,
    )


@pytest.mark.parametrize("km", [0.001, 1.0, 300.0])
def test_candidate_grid_cells_cover_points_at_max_distance(spark, km):
    rng, rows = random.Random(0), []
    for _ in range(20_000):
        near_pole = rng.choice([-1, 1]) * (90 - rng.uniform(0, km / 10))
        latitude = rng.choice([rng.uniform(-90, 90), near_pole, 90.0, 0.0])
        longitude = rng.choice([rng.uniform(-180, 180), -180.0, 180.0])
        rows.append(
            (
                latitude,
                longitude,
                *compute_destination_point(latitude, longitude, rng.uniform(0, 7), km),
            )
        )
    unmatched = (
        table(
            spark, rows, "latitude double, longitude double, lat2 double, lon2 double"
        )
        .withColumn("reach", Grid(km).cells_in_reach())
        .withColumns({"latitude": F.col("lat2"), "longitude": F.col("lon2")})
        .filter(~F.array_contains("reach", Grid(km).cell()))
    )
    assert unmatched.count() == 0


def test_candidate_price_bands_cover_prices_within_tolerance(spark):
    rng = random.Random(0)
    prices = [10 ** rng.uniform(-2, 9) for _ in range(10_000)]
    rows = (
        [(p, 0.95 * p) for p in prices]
        + [(0.95 * p, p) for p in prices]
        + [(0, 0), (-1, -1)]
    )
    unmatched = (
        table(spark, rows, "price double, other double")
        .withColumn("reach", candidate_price_bands(5))
        .withColumn("price", F.col("other"))
        .filter(~F.array_contains("reach", price_band(5)))
    )
    assert unmatched.count() == 0
