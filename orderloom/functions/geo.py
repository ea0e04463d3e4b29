"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    lat_col: str = "latitude", lng_col: str = "longitude"
) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return col(lat_col).between(-90, 90) & col(lng_col).between(-180, 180)


def distance_km(origin: tuple[str, str], destination: tuple[str, str]) -> Column:
    """Great-circle distance between two (latitude, longitude) column pairs; null off the globe."""
    lat_a, lng_a, lat_b, lng_b = (radians(name) for name in (*origin, *destination))
    lat_term = sin((lat_b - lat_a) / 2) ** 2
    lng_term = cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    angle = 2 * asin(sqrt(least(lat_term + lng_term, lit(1.0))))
    return when(
        is_valid_coordinate(*origin) & is_valid_coordinate(*destination),
        EARTH_RADIUS_KM * angle,
    )
