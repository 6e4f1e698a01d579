"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine distance, which is accurate for nearby points and 0 for equal ones."""
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Cartesian ``x``, ``y`` and ``z`` on the unit sphere.

    This avoids discontinuities at the poles and the antimeridian.
    """
    phi = F.radians(latitude)
    lam = F.radians(longitude)
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}


def grid_floor(degrees: Column, cell_degrees: float) -> Column:
    """Return the southern or western edge of the grid cell containing the coordinate."""
    return F.floor(degrees / cell_degrees) * float(cell_degrees)
