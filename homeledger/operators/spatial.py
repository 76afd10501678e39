"""Distance joins between rows that have a ``latitude`` and a ``longitude``.

Only rows in adjacent grid cells are compared. Each operator first checks for dense cells, and if
there are any, uses a skew-aware plan that avoids comparing all of their rows with each other.
Rows without a valid position never match. Inputs are read more than once, so materialize them first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.columns import POSITION
from homeledger.functions.geo import (
    ROUNDING_MARGIN,
    Grid,
    cartesian_km,
    chord_km,
    pair_distance_km,
    is_valid_position,
)
from homeledger.operators.joins import (
    TILE_ROWS,
    join_null_safe,
    find_hot_keys,
    prefix_columns,
    shuffled_join,
    tiled_join,
)
from homeledger.operators.ranking import top_per_key
from homeledger.operators.sets import count_over_group
from homeledger.sources.scratch import materialize

# Row count above which a cell is treated as dense, when only a summary per row is needed.
DENSE_CELL_ROWS = 500

_RADIUS_SHRINK_FACTOR = 8
_MIN_RADIUS_KM = 0.0001
_AXES = ("x", "y", "z")


def nearby_join(
    first: DataFrame,
    second: DataFrame,
    max_km: float,
    equal_on: Sequence[str] = (),
    differ_on: Sequence[str] = (),
    condition: Column | str = "true",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all pairs of a ``first`` and a ``second`` row strictly under ``max_km`` apart.

    The rows must match on ``equal_on``, share no non-null value in ``differ_on`` and satisfy
    ``condition``. Columns other than ``equal_on`` are prefixed with ``first_`` and ``second_``,
    and ``distance_km`` is added.

    If any cell is dense, rows are first joined to each cell's distinct ``differ_on`` values. A
    tiled join then matches them only to the rows whose values passed that filter.
    """
    probes, targets, join_keys = _prepare_grid_join(first, second, max_km, equal_on)
    values_differ = F.lit(True)
    for name in differ_on:
        values_differ &= F.expr(f"(first_{name} = second_{name}) IS NOT TRUE")

    if find_hot_keys(targets, join_keys, tile_rows).isEmpty():
        pairs = shuffled_join(probes, targets, join_keys).filter(values_differ)
    else:
        if differ_on:
            differ_cols = [f"second_{name}" for name in differ_on]
            targets = targets.withColumn("_kind", F.struct(*differ_cols))
            distinct_values = targets.select(
                *join_keys, *differ_cols, "_kind"
            ).distinct()
            probes = (
                tiled_join(probes, distinct_values, join_keys, tile_rows)
                .filter(values_differ)
                .drop(*differ_cols)
            )
            join_keys = [*join_keys, "_kind"]
        pairs = tiled_join(probes, targets, join_keys, tile_rows)
    return _filter_by_distance(pairs.filter(condition), max_km).drop("_cell", "_kind")


def nearby_join_preaggregated(
    first: DataFrame,
    second: DataFrame,
    max_km: float,
    agg_func: Callable[[str], Column],
    equal_on: Sequence[str] = (),
    condition: Column | str = "true",
    crowd_rows: int = DENSE_CELL_ROWS,
) -> DataFrame:
    """Like ``nearby_join``, for a caller that then aggregates ``second_value`` with ``agg_func``.

    The second position is not returned, and one row may represent many ``second`` rows that match
    on their other columns. If any cell is dense, those rows are split into spatial blocks. A block
    entirely within the radius is returned as one pre-aggregated row, and only blocks that cross
    the boundary are compared row by row.
    """
    probes, targets, join_keys = _prepare_grid_join(first, second, max_km, equal_on)
    group_cols = [
        f"second_{c}"
        for c in second.columns
        if c not in (*equal_on, *POSITION, "value")
    ]
    output_cols = [*probes.drop("_cell").columns, *group_cols, "second_value"]
    if find_hot_keys(targets, join_keys, crowd_rows).isEmpty():
        pairs = shuffled_join(probes, targets, join_keys).filter(condition)
        return _filter_by_distance(pairs, max_km).select(output_cols)

    targets = materialize(
        _assign_spatial_blocks(targets, [*join_keys, *group_cols], max_km)
    )
    bounds = [
        F.expr(f"{bound}({axis}) AS {axis}_{bound}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    blocks = targets.groupBy(*join_keys, *group_cols, "_block").agg(
        agg_func("second_value").alias("second_value"), *bounds
    )
    gaps = [(F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max")) for a in _AXES]
    min_distance = F.sqrt(sum(F.greatest(*gap, F.lit(0.0)) ** 2 for gap in gaps))
    max_distance = F.sqrt(sum(F.least(*gap) ** 2 for gap in gaps))
    is_contained = max_distance * ROUNDING_MARGIN < chord_km(max_km)

    candidates = tiled_join(
        probes.withColumns(cartesian_km("first_")), blocks, join_keys
    ).filter(condition)
    candidates = candidates.filter(min_distance < chord_km(max_km) * ROUNDING_MARGIN)
    boundary_probes = candidates.filter(~is_contained).select(*probes.columns, "_block")
    boundary_pairs = _filter_by_distance(
        tiled_join(boundary_probes, targets.drop(*join_keys), ["_block"]), max_km
    )
    return (
        candidates.filter(is_contained)
        .select(output_cols)
        .union(boundary_pairs.select(output_cols))
    )


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    k: int,
    max_km: float,
    equal_on: Sequence[str] = (),
    crowd_rows: int = DENSE_CELL_ROWS,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours under ``max_km``, breaking ties by lowest id.

    The result has the point's columns, the neighbour's prefixed with ``second_``, ``distance_km``
    and ``position``. Points at the same location share one search, and only the ``k + 1`` lowest
    ids at a location are candidates, so duplicate coordinates do not increase the search cost.

    Locations in dense cells search a much smaller radius first. Any that find too few neighbours
    are locally sparse, so at every radius a target is compared with a bounded number of locations.
    """
    location_keys = [*equal_on, *POSITION]
    cell_keys = [*equal_on, "_cell"]
    order_by = ["distance_km", f"second_{id_col}"]
    points = points.filter(is_valid_position()).dropna(subset=location_keys)
    ranked = materialize(top_per_key(points, location_keys, [id_col], k + 1))

    def search_within_radius(probes: DataFrame, radius_km: float) -> DataFrame:
        pairs = nearby_join(probes, ranked.drop("position"), radius_km, equal_on)
        pairs = pairs.withColumnsRenamed({f"first_{name}": name for name in POSITION})
        return top_per_key(pairs, location_keys, order_by, k + 1)

    def search_adaptively(probes: DataFrame, radius_km: float) -> DataFrame:
        gridded = probes.withColumn("_cell", Grid(radius_km).cell())
        dense_cells = find_hot_keys(gridded, cell_keys, crowd_rows)
        if radius_km / _RADIUS_SHRINK_FACTOR < _MIN_RADIUS_KM or dense_cells.isEmpty():
            return search_within_radius(probes, radius_km)
        dense_probes = materialize(
            join_null_safe(gridded, dense_cells, cell_keys, "left_semi").drop("_cell")
        )
        close_pairs = materialize(
            search_adaptively(dense_probes, radius_km / _RADIUS_SHRINK_FACTOR)
        )
        resolved = close_pairs.filter(F.col("position") == k + 1).select(*location_keys)
        remaining_pairs = search_within_radius(
            probes.join(resolved, location_keys, "left_anti"), radius_km
        )
        return remaining_pairs.unionByName(
            close_pairs.join(resolved, location_keys, "left_semi")
        )

    locations = ranked.filter(F.col("position") == 1).select(*location_keys)
    neighbours = join_null_safe(
        points,
        search_adaptively(locations, max_km).drop("position"),
        location_keys,
        "inner",
    )
    neighbours = neighbours.filter(F.col(id_col) != F.col(f"second_{id_col}"))
    return top_per_key(neighbours, [id_col], order_by, k)


def _prepare_grid_join(
    first: DataFrame, second: DataFrame, max_km: float, equal_on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return ``first`` exploded by cells in range, ``second`` with its cell, and the join keys."""
    grid = Grid(max_km)
    join_keys = [*equal_on, "_cell"]
    first, second = (df.filter(is_valid_position()) for df in (first, second))
    probes = first.withColumn("_cell", F.explode(grid.cells_in_reach()))
    targets = second.withColumn("_cell", grid.cell())
    return (
        prefix_columns(probes, "first_", join_keys),
        prefix_columns(targets, "second_", join_keys),
        join_keys,
    )


def _filter_by_distance(pairs: DataFrame, max_km: float) -> DataFrame:
    return pairs.withColumn("distance_km", pair_distance_km()).filter(
        F.col("distance_km") < max_km
    )


def _assign_spatial_blocks(
    targets: DataFrame, group_cols: Sequence[str], max_km: float
) -> DataFrame:
    """Add x, y, z and ``_block``, a 3D spatial bucket that is smaller in denser areas."""
    scaled = [F.col(axis) / (max_km / 2) for axis in _AXES]
    with_coords = targets.withColumns(cartesian_km("second_"))
    with_coords = with_coords.withColumn(
        "_area", F.xxhash64(*group_cols, *map(F.floor, scaled))
    )
    num_bins = F.ceil(F.cbrt(F.col("_area_rows")) / 2)
    box_id = F.xxhash64(
        num_bins, *(F.floor(coordinate * num_bins) for coordinate in scaled)
    ).alias("box")
    with_counts = count_over_group(with_coords, "_area", "_area_rows")
    return with_counts.withColumn("_block", F.struct(box_id, *group_cols))
