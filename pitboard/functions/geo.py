"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Return whether latitude and longitude are both non-null and in range."""
    return F.coalesce(
        F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False)
    )


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the great-circle distance in km. The atan2 formula is accurate from identical to antipodal points."""
    lat_a_rad = F.radians(lat_a)
    lat_b_rad = F.radians(lat_b)
    delta_lng = F.radians(F.col(lng_b) - F.col(lng_a))
    east = F.cos(lat_b_rad) * F.sin(delta_lng)
    north = F.cos(lat_a_rad) * F.sin(lat_b_rad) - F.sin(lat_a_rad) * F.cos(
        lat_b_rad
    ) * F.cos(delta_lng)
    cos_angle = F.sin(lat_a_rad) * F.sin(lat_b_rad) + F.cos(lat_a_rad) * F.cos(
        lat_b_rad
    ) * F.cos(delta_lng)
    return EARTH_RADIUS_KM * F.atan2(F.hypot(east, north), cos_angle)
