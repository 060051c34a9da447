"""Geospatial expressions using a spherical earth model. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6378.137


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    haversine = _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    # Floating-point error can push the value just outside the domain of sqrt or asin.
    clamped = when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def to_cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to earth-centred Cartesian coordinates, which are continuous across the poles and the antimeridian."""
    axis_distance_km = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        axis_distance_km * cos(radians(lon)),
        axis_distance_km * sin(radians(lon)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )


def _haversine(angle: Column) -> Column:
    return F.pow(sin(radians(angle) / 2), 2)
