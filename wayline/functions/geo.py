"""Geospatial functions for a spherical Earth. Coordinates are in degrees, latitude first unless named otherwise."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.functions.columns import ColumnOrName, as_column, all_not_null

EARTH_RADIUS_KM = 6371
METRES_PER_DEGREE = 111_195

# Approximate latitude limit of the Web Mercator projection.
MAX_TILE_LATITUDE = 85.05


def has_valid_coordinates() -> Column:
    """Return true where `latitude` and `longitude` are in range. NaN is out of range; nulls propagate."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def geo_point(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> Column:
    """Return `[longitude, latitude]`, the order maps and search indexes expect, or null if either is null."""
    return F.when(all_not_null(longitude, latitude), F.array(longitude, latitude))


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(lon2) - as_column(lon1)) / 2)
    h = sin_half_dlat * sin_half_dlat + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * (sin_half_dlon * sin_half_dlon)
    # Floating-point error can push h slightly above 1 for antipodal points.
    return EARTH_RADIUS_KM * (
        2 * F.atan2(F.sqrt(h), F.sqrt(F.greatest(F.lit(0.0), 1 - h)))
    )


def distance_to_km(point: ColumnOrName) -> Column:
    """Return the distance from the row's coordinates to `point`, a struct of `latitude` and `longitude`."""
    point_col = as_column(point)
    return haversine_km(
        point_col["latitude"], point_col["longitude"], "latitude", "longitude"
    )


def to_hundredths(km: ColumnOrName) -> Column:
    """Convert `km` to integer hundredths, rounding half to even, so that sums are order-independent."""
    return F.rint(as_column(km) * 100).cast("bigint")


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the `cell_y` and `cell_x` columns for a regular latitude/longitude grid."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def web_tile(zoom: int) -> dict[str, Column]:
    """Return the `tile_x` and `tile_y` columns of the Web Mercator tile containing the row's point."""
    n = 2**zoom
    x = F.floor((F.col("longitude") + 180) / 360 * n)
    y = F.floor((1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2 * n)
    return {"tile_x": F.least(x, F.lit(n - 1)).cast("int"), "tile_y": y.cast("int")}


def in_polygon(vertices: Sequence[tuple[float, float]]) -> Column:
    """Return true where the row's point is inside or on a polygon of `(longitude, latitude)` vertices.

    Uses ray casting. The polygon may be concave, and its edges are straight in longitude/latitude
    space. The predicate starts with a bounding-box check, which file scans can use for data skipping.
    """
    if len(vertices) < 3:
        raise ValueError("A polygon needs at least three vertices.")
    coords = [(float(lon), float(lat)) for lon, lat in vertices]
    edges = F.lit([[*a, *b] for a, b in zip(coords, coords[1:] + coords[:1])])
    lons, lats = zip(*coords)
    x, y = F.col("longitude"), F.col("latitude")

    def cross_product(edge: Column) -> Column:
        return (edge[2] - edge[0]) * (y - edge[1]) - (edge[3] - edge[1]) * (x - edge[0])

    def is_on_edge(edge: Column) -> Column:
        return (
            x.between(F.least(edge[0], edge[2]), F.greatest(edge[0], edge[2]))
            & y.between(F.least(edge[1], edge[3]), F.greatest(edge[1], edge[3]))
            & (cross_product(edge) == 0)
        )

    def crosses_eastward_ray(edge: Column) -> Column:
        return ((edge[1] > y) != (edge[3] > y)) & (
            (cross_product(edge) > 0) == (edge[3] > edge[1])
        )

    in_bbox = x.between(min(lons), max(lons)) & y.between(min(lats), max(lats))
    odd_crossings = F.size(F.filter(edges, crosses_eastward_ray)) % 2 == 1
    return in_bbox & (odd_crossings | F.exists(edges, is_on_edge))
