"""Geospatial distances, and a spatial grid that turns a distance join into an equi-join."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Search bounds are widened by this factor so that rounding errors never drop a matching pair.
ROUNDING_MARGIN = 1.001


def is_valid_position() -> Column:
    """Check that latitude and longitude are in range; null if either is null."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def normalize_position() -> dict[str, Column]:
    """Wrap out-of-range coordinates across the poles and antimeridian into the valid range."""
    from_south_pole = F.pmod(F.col("latitude") + 90, F.lit(360))
    lon_offset = F.when(from_south_pole > 180, 180).otherwise(0)
    wrapped = {
        "latitude": 90 - F.abs(from_south_pole - 180),
        "longitude": F.pmod(F.col("longitude") + lon_offset + 180, F.lit(360)) - 180,
    }
    return {
        key: F.when(is_valid_position(), F.col(key)).otherwise(wrapped[key])
        for key in wrapped
    }


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the great-circle distance between two positions given in degrees."""
    lat_term = F.pow(F.sin(F.radians(F.col(lat1) - F.col(lat2)) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(F.col(lon1) - F.col(lon2)) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Rounding can push the haversine outside [0, 1], so it is clamped. Check for nulls first, as
    # least() skips them and would return the upper bound.
    has_coords = (F.col(lat1) + F.col(lon1) + F.col(lat2) + F.col(lon2)).isNotNull()
    return F.when(
        has_coords,
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))),
    )


def pair_distance_km() -> Column:
    """Compute the distance between the coordinates prefixed ``first_`` and ``second_``."""
    return haversine_km(
        "first_latitude", "first_longitude", "second_latitude", "second_longitude"
    )


def cartesian_km(prefix: str = "") -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates."""
    lat = F.radians(f"{prefix}latitude")
    lon = F.radians(f"{prefix}longitude")
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


class Grid:
    """Spatial grid in which a search radius overlaps at most four cells.

    Cells are at least twice ``radius_km`` across. Rows are latitude bands, each split into as many
    columns as fit at its poleward edge, down to a single column around a pole. Columns wrap at the
    antimeridian.
    """

    def __init__(self, radius_km: float):
        self._reach = math.degrees(radius_km / EARTH_RADIUS_KM) * ROUNDING_MARGIN
        self._height = 2 * self._reach * ROUNDING_MARGIN

    def cell(self) -> Column:
        """Return the id of the cell that contains the row's position."""
        return F.expr(self._cell_at(0.0, 0.0))

    def cells_in_reach(self) -> Column:
        """Return the ids of all cells that may overlap the search radius around the position."""
        half_cell = 0.5 / ROUNDING_MARGIN
        corners = [
            self._cell_at(lat_offset, lon_offset)
            for lat_offset, lon_offset in product((-half_cell, half_cell), repeat=2)
        ]
        return F.array_distinct(F.array(*map(F.expr, corners)))

    def _cell_at(self, lat_offset: float, lon_offset: float) -> str:
        """Build SQL for the cell id at an offset from the position, in fractions of a cell."""
        row_index = f"floor(latitude / {self._height}D + {lat_offset}D)"
        poleward_lat = (
            f"radians(least((abs({row_index} + 0.5D) + 0.5D) * {self._height}D, 90D))"
        )
        # Sine of the maximum longitude difference within the search radius at that latitude.
        sin_lon_delta = f"(sin(radians({self._reach}D)) / cos({poleward_lat}))"
        num_columns = f"if({sin_lon_delta} < 1, floor(pi() / asin({sin_lon_delta}) / {ROUNDING_MARGIN}D), 1)"
        column_index = f"pmod(floor((longitude + 180) / 360 * {num_columns} + {lon_offset}D), {num_columns})"
        return f"shiftleft({row_index}, 32) + {column_index}"
