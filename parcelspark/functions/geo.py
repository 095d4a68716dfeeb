"""Planar distances using an equirectangular projection with a fixed reference latitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, radians, sqrt

# The length of one degree of latitude.
KM_PER_DEGREE = 111.32


def has_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether both coordinates are non-null."""
    return col(lat).isNotNull() & col(lon).isNotNull()


def longitude_scale(lat: Column) -> Column:
    """Return the length of a degree of longitude at ``lat``, relative to a degree of latitude."""
    return F.abs(cos(radians(lat)))


def offset_km(delta_lat: Column, delta_lon: Column, lon_scale: Column) -> Column:
    """Convert a latitude/longitude offset in degrees to a distance in km."""
    scaled_delta_lon = delta_lon * lon_scale
    return KM_PER_DEGREE * sqrt(
        delta_lat * delta_lat + scaled_delta_lon * scaled_delta_lon
    )


def planar_distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the planar distance in km, using the longitude scale of the first point.

    There is no range validation or antimeridian wraparound. Decimal coordinates are subtracted
    exactly, so equal offsets give equal distances.
    """
    delta_lat = (other_lat - lat).cast("double")
    delta_lon = (other_lon - lon).cast("double")
    return offset_km(delta_lat, delta_lon, longitude_scale(lat))
