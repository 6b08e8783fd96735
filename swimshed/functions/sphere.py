"""Distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def great_circle_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Compute the haversine distance in metres. The result is symmetric, and null if any coordinate is null."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return F.expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def walk_seconds(distance_m: str, speed_m_per_sec: float) -> Column:
    """Compute the walking time, rounded up to a whole second."""
    return F.expr(f"int(ceil({distance_m} / {float(speed_m_per_sec)}D))")
