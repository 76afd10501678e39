"""Compare spatial operators with brute force on both the default and dense-area code paths."""

import random

import pytest
from pyspark.sql import functions as F

from homeledger.operators.density import cluster_by_density
from homeledger.operators.spatial import (
    nearby_join_preaggregated,
    nearby_join,
    nearest_neighbours,
)
from tests.compare import table, collect_tuples
from tests.graphs import components
from tests.markets import distance_km

SCHEMA = "id string, kind string, seller string, latitude double, longitude double"
INVALID_POINTS = [
    ("x", "flat", "a", None, 0),
    ("y", "flat", "b", 90.001, 0),
    ("z", "flat", "c", 0, 181),
]


def scatter():
    """Generate points near a town (with a dense core and duplicate coordinates), the antimeridian and a pole."""
    rng = random.Random(0)
    coordinates = [(45.0, 7.0)] * 12
    for _ in range(70):
        coordinates.append((45 + rng.gauss(0, 0.015), 7 + rng.gauss(0, 0.02)))
        coordinates.append((45.003 + rng.gauss(0, 0.0005), 7 + rng.gauss(0, 0.0005)))
        coordinates.append((-17 + rng.gauss(0, 0.01), rng.gauss(0, 0.01) % 360 - 180))
        coordinates.append((90 - abs(rng.gauss(0, 0.015)), rng.uniform(-180, 180)))
    kinds = ["flat", "flat", "house", None]
    sellers = ["a", "a", "b", None]
    return [
        (str(n), rng.choice(kinds), rng.choice(sellers), *lat_lon)
        for n, lat_lon in enumerate(coordinates)
    ]


POINTS = scatter()


def find_points_within_radius(point, radius_km):
    return [
        (d, other)
        for other in POINTS
        if (d := distance_km(point[3:], other[3:])) < radius_km
    ]


@pytest.fixture
def points(spark):
    return table(spark, POINTS + INVALID_POINTS, SCHEMA)


@pytest.mark.parametrize("tile_rows", [1000, 7])
def test_nearby_join(points, tile_rows):
    pairs_df = nearby_join(
        points, points, 1.0, ["kind"], ["seller"], tile_rows=tile_rows
    )
    assert collect_tuples(pairs_df, "first_id", "second_id") == sorted(
        (a[0], b[0])
        for a in POINTS
        for _, b in find_points_within_radius(a, 1.0)
        if a[1] is not None and a[1] == b[1] and (a[2] is None or a[2] != b[2])
    )


@pytest.mark.parametrize("crowd_rows", [1000, 10])
def test_preaggregation_applies_only_to_dense_areas_and_preserves_results(
    points, crowd_rows
):
    pairs = [
        (a[0], b[2], b[0])
        for a in POINTS
        for _, b in find_points_within_radius(a, 1.0)
        if a[1] and a[1] == b[1]
    ]
    pairs = [pair for pair in pairs if pair[1] != "b"]
    targets_df = points.withColumnRenamed("id", "value")
    seller_filter = "second_seller IS DISTINCT FROM 'b'"
    preaggregated_df = nearby_join_preaggregated(
        points, targets_df, 1.0, F.min, ["kind"], seller_filter, crowd_rows
    )
    actual = collect_tuples(
        preaggregated_df, "first_id", "second_seller", "second_value"
    )

    def get_min_ids(rows):
        return {
            (a, seller): b
            for a, seller, b in sorted(rows, key=lambda row: row[2])[::-1]
        }

    assert get_min_ids(actual) == get_min_ids(pairs)
    assert (len(actual) < len(pairs)) == (crowd_rows == 10)


@pytest.mark.parametrize("crowd_rows", [1000, 10])
def test_nearest_neighbours(points, crowd_rows):
    expected = []
    for a in POINTS:
        candidates = [
            (d, b[0])
            for d, b in find_points_within_radius(a, 1.0)
            if b != a and a[1] and a[1] == b[1]
        ]
        expected += [
            (a[0], rank, b) for rank, (_, b) in enumerate(sorted(candidates)[:3], 1)
        ]
    nearest_df = nearest_neighbours(points, "id", 3, 1.0, ["kind"], crowd_rows)
    assert collect_tuples(nearest_df, "id", "position", "second_id") == sorted(expected)


@pytest.mark.parametrize("crowd_rows", [1000, 10])
def test_cluster_by_density(points, crowd_rows):
    neighbours = {
        a[0]: [b[0] for _, b in find_points_within_radius(a, 0.5)] for a in POINTS
    }
    core_ids = {a for a in neighbours if len(neighbours[a]) >= 5}
    cluster_labels = components(
        (a, b) for a in core_ids for b in neighbours[a] if b in core_ids
    )
    expected = []
    for a, neighbour_ids in neighbours.items():
        cluster = min(
            (cluster_labels[b] for b in neighbour_ids if b in core_ids), default=None
        )
        role = "core" if a in core_ids else "border" if cluster else "noise"
        expected.append((a, len(neighbour_ids), role, cluster))
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert collect_tuples(
        cluster_by_density(points, "id", 0.5, 5, crowd_rows)
    ) == sorted(expected)


def test_nearby_join_skips_same_seller_comparisons_in_dense_area(spark):
    dense_df = spark.range(200_000).selectExpr(
        "id",
        "if(id = 0, 'other', 'one') AS seller",
        "45 + id / 1e9 AS latitude",
        "7D AS longitude",
    )
    assert (
        nearby_join(dense_df, dense_df, 1.0, differ_on=["seller"]).count()
        == 2 * 199_999
    )
