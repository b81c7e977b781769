"""Geospatial expressions for distances, speeds, grid cells and map tiles.

The ``endpoint`` parameter selects the trip's ``pickup`` or ``dropoff`` coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, floor, least, lit, try_divide

from cabstand.schemas import COORDINATE_COLUMNS

EARTH_RADIUS_KM = 6371
CELLS_PER_DEGREE = 100
LAST_KM_BIN = 30
MERCATOR_MAX_LATITUDE = 85.05
ROUTE = ("from_x", "from_y", "to_x", "to_y")


def arc_km_sql(haversine: str) -> str:
    """Build SQL converting a haversine to km, tolerating rounding errors just outside [0, 1]."""
    return f"nanvl(asin(sqrt(abs({haversine}))), pi() / 2) * {2 * EARTH_RADIUS_KM}"


def haversine_km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Build SQL for the great-circle distance in km. Coordinates must be finite or null."""
    lat_term = f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
    lon_term = f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    return arc_km_sql(
        f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    )


def trip_km() -> Column:
    """Return the unrounded haversine distance in km from pickup to dropoff."""
    return expr(haversine_km_sql(*COORDINATE_COLUMNS))


def km_from(reference_point: tuple[float, float], endpoint: str) -> Column:
    """Return the distance in km from a fixed (longitude, latitude) to the endpoint."""
    longitude, latitude = (f"{float(degrees)}D" for degrees in reference_point)
    return expr(
        haversine_km_sql(
            longitude, latitude, f"{endpoint}_longitude", f"{endpoint}_latitude"
        )
    )


def distance_field() -> Column:
    """Return the trip distance cast to float, as used by search documents and models."""
    return trip_km().cast("float").alias("haversine_distance_km")


def km_bin(distance_km: Column) -> Column:
    """Bucket a non-null distance into 1 km bins. The last bin has no upper bound."""
    return least(floor(distance_km), lit(LAST_KM_BIN)).cast("int")


def travel_speed(distance_km: Column, duration_seconds: Column) -> Column:
    """Return the speed in metres per second, or null if the duration is zero."""
    return try_divide(distance_km.cast("double") * 1000, duration_seconds)


def point(endpoint: str) -> tuple[Column, Column]:
    """Return the endpoint's longitude and latitude columns."""
    return col(f"{endpoint}_longitude"), col(f"{endpoint}_latitude")


def geo_point(endpoint: str) -> Column:
    """Return the endpoint as the ``[longitude, latitude]`` array that search indexes expect."""
    return array(*point(endpoint))


def is_in_coordinate_range(endpoint: str) -> Column:
    """Return whether both coordinates are in range. NaN and infinite values are out of range."""
    return expr(
        f"{endpoint}_longitude BETWEEN -180 AND 180 AND {endpoint}_latitude BETWEEN -90 AND 90"
    )


def is_valid_point(endpoint: str) -> Column:
    """Return whether the point is in range and not (0, 0), which meters send without a GPS fix."""
    return is_in_coordinate_range(endpoint) & expr(
        f"{endpoint}_longitude != 0 OR {endpoint}_latitude != 0"
    )


def valid_route() -> Column:
    """Return whether both the pickup and the dropoff are valid points."""
    return is_valid_point("pickup") & is_valid_point("dropoff")


def grid_cell(
    endpoint: str, prefix: str = "cell", cells_per_degree: int = CELLS_PER_DEGREE
) -> list[Column]:
    """Return the grid cell indices of a valid point as ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        expr(
            f"try_cast(floor({endpoint}_{coordinate} * {cells_per_degree}) AS INT) AS {prefix}_{axis}"
        )
        for coordinate, axis in (("longitude", "x"), ("latitude", "y"))
    ]


def route_cells() -> list[Column]:
    """Return the pickup and dropoff grid cell columns, named as in ``ROUTE``."""
    return grid_cell("pickup", "from") + grid_cell("dropoff", "to")


def map_tile(endpoint: str, zoom: int) -> list[Column]:
    """Return ``tile_x`` and ``tile_y`` for a valid point within Web Mercator latitude bounds."""
    tiles_per_axis = 2**zoom
    x = f"least(floor(({endpoint}_longitude + 180) * {tiles_per_axis} / 360), {tiles_per_axis - 1})"
    y = f"floor((1 - asinh(tan(radians({endpoint}_latitude))) / pi()) * {tiles_per_axis} / 2)"
    return [
        expr(f"try_cast({x} AS INT) AS tile_x"),
        expr(f"try_cast({y} AS INT) AS tile_y"),
    ]
