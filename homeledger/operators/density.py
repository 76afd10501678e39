"""Density-based clustering (DBSCAN) of geographic points.

Points at the same position are aggregated, and space is divided into cubes small enough that all
positions in a cube are neighbours. Clustering then runs on the graph of cubes, which stays sparse
regardless of point density.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.columns import POSITION
from homeledger.functions.geo import (
    ROUNDING_MARGIN,
    cartesian_km,
    chord_km,
    is_valid_position,
)
from homeledger.operators.graph import connected_components
from homeledger.operators.joins import join_null_safe
from homeledger.operators.spatial import DENSE_CELL_ROWS, nearby_join_preaggregated
from homeledger.sources.scratch import materialize


def cluster_by_density(
    points: DataFrame,
    id_column: str,
    max_km: float,
    min_points: int,
    dense_cell_rows: int = DENSE_CELL_ROWS,
) -> DataFrame:
    """Return each point with its ``neighbours`` count (itself included), ``role`` and ``cluster``.

    A cluster is labelled with its minimum core point id. Border points take the minimum label in
    range, and noise points get null. Invalid positions are dropped. ``points`` is read twice.
    """
    points = points.filter(is_valid_position())
    positions = materialize(
        _count_neighbours_per_position(points, id_column, max_km, dense_cell_rows)
    )
    is_core = F.col("neighbours") >= min_points
    edge_km = chord_km(max_km) / math.sqrt(3) / ROUNDING_MARGIN
    cube_id = F.concat_ws(
        " ", *(F.floor(coordinate / edge_km) for coordinate in cartesian_km().values())
    )

    query_points = positions.select(*POSITION, F.when(is_core, cube_id).alias("cube"))
    core_points = positions.filter(is_core).select(
        *POSITION, cube_id.alias("cube"), F.col(id_column).alias("id")
    )
    targets = core_points.drop("id").withColumn("value", F.lit(True))
    adjacency = nearby_join_preaggregated(
        query_points, targets, max_km, F.bool_or, crowd_rows=dense_cell_rows
    )
    adjacency = adjacency.drop("second_value").toDF(*POSITION, "own_cube", "cube")
    clusters = _find_reachable_clusters(materialize(adjacency.distinct()), core_points)

    role = (
        F.when(is_core, "core")
        .when(F.col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    labelled = positions.drop(id_column).join(clusters, list(POSITION), "left")
    return join_null_safe(points, labelled, POSITION).select(
        id_column, "neighbours", role.alias("role"), "cluster"
    )


def _count_neighbours_per_position(
    points: DataFrame, id_column: str, max_km: float, dense_cell_rows: int
) -> DataFrame:
    """Return each distinct position with its minimum id and the point count within ``max_km``."""
    positions = points.groupBy(*POSITION).agg(
        F.min(id_column).alias("id"), F.count("*").alias("value")
    )
    positions = materialize(positions)
    return (
        nearby_join_preaggregated(
            positions.drop("value"),
            positions.drop("id"),
            max_km,
            F.sum,
            crowd_rows=dense_cell_rows,
        )
        .toDF(*POSITION, id_column, "points")
        .groupBy(*POSITION, id_column)
        .agg(F.sum("points").alias("neighbours"))
    )


def _find_reachable_clusters(adjacency: DataFrame, core_points: DataFrame) -> DataFrame:
    """Return each position's minimum cluster label among the cubes with a core point in range."""
    components = connected_components(adjacency.select("own_cube", "cube").dropna())
    cubes = (
        core_points.groupBy("cube")
        .agg(F.min("id").alias("id"))
        .join(components.toDF("cube", "component"), "cube", "left")
        .withColumn("component", F.coalesce("component", "cube"))
    )
    cluster_labels = cubes.groupBy("component").agg(F.min("id").alias("cluster"))
    labelled = adjacency.join(
        join_null_safe(cubes, cluster_labels, ["component"]), "cube"
    )
    return labelled.groupBy(*POSITION).agg(F.min("cluster").alias("cluster"))
