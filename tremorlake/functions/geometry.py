"""Euclidean and great-circle distances, and geographic coordinate conversion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

Point = Sequence[float]

EARTH_RADIUS_KM = 6371


def point_sql(point: Point) -> list[str]:
    """Return a point's coordinates as full-precision SQL double literals."""
    return [f"{float(coordinate)!r}D" for coordinate in point]


def squared_distance_sql(features: Sequence[str], centre: Sequence[str]) -> str:
    """Build SQL for a row's squared Euclidean distance to a point given as SQL expressions."""
    offsets = [
        f"(`{name}` - {coord})" for name, coord in zip(features, centre, strict=True)
    ]
    return "(" + " + ".join(f"{offset} * {offset}" for offset in offsets) + ")"


def to_unit_sphere(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert a position in degrees to Cartesian `x`, `y` and `z` columns on the unit sphere."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def great_circle_km(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Return the haversine distance in kilometres between two positions in degrees."""
    lat = radians(latitude)
    to_lat = radians(to_latitude)
    delta_lon = radians(to_longitude) - radians(longitude)
    lon_term = cos(lat) * cos(to_lat) * sin(delta_lon / 2) ** 2
    haversine = sin((to_lat - lat) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
