"""Convert coordinates between WGS84 degrees and UTM metres.

Uses Krüger's series as given in C. F. F. Karney, "Transverse Mercator with an accuracy of a few
nanometers" (2011). The error stays far below a millimetre, even well outside a zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = 4326
NAD83 = 4269

# WGS84 ellipsoid and UTM grid parameters.
_EQUATOR_RADIUS_M = 6378137.0
_FLATTENING = 1 / 298.257223563
_MERIDIAN_SCALE = 0.9996
_FALSE_EASTING_M = 500_000
_FALSE_NORTHING_SOUTH_M = 10_000_000
_NORTH_SRID, _SOUTH_SRID = 32600, 32700

# One row per harmonic: the coefficients of n, n², ... n⁵, where n is the third flattening.
_TO_GRID_COEFFS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880),
    (0, 0, 0, 49561 / 161280, -179 / 168),
    (0, 0, 0, 0, 34729 / 80640),
)
_FROM_GRID_COEFFS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512),
    (0, 1 / 48, 1 / 15, -437 / 1440, 46 / 105),
    (0, 0, 17 / 480, -37 / 840, -209 / 4480),
    (0, 0, 0, 4397 / 161280, -11 / 504),
    (0, 0, 0, 0, 4583 / 161280),
)
_TO_LATITUDE_COEFFS = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = f"{math.sqrt(_FLATTENING * (2 - _FLATTENING))}D"
_GRID_RADIUS = (
    f"{_MERIDIAN_SCALE * _EQUATOR_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)}D"
)


def utm_srid(lon: str, lat: str) -> Column:
    """Return the EPSG code of the WGS84 UTM zone that contains a point."""
    zone = f"least(floor((({lon}) + 180) / 6) + 1, 60)"
    return F.expr(f"int({zone} + if(({lat}) < 0, {_SOUTH_SRID}, {_NORTH_SRID}))")


def utm_srid_of_box() -> Column:
    """Return the EPSG code of the UTM zone at the centre of the row's bounding box."""
    return utm_srid("(xmin + xmax) / 2", "(ymin + ymax) / 2")


def is_utm(srid: str) -> Column:
    return F.expr(
        f"{srid} - {_NORTH_SRID} BETWEEN 1 AND 60 OR {srid} - {_SOUTH_SRID} BETWEEN 1 AND 60"
    )


def utm_m2_per_deg2(lon: str, lat: str, srid: str) -> Column:
    """Approximate the square metres per square degree at a point in the given UTM zone."""
    equator_scale = f"{math.radians(_MERIDIAN_SCALE * _EQUATOR_RADIUS_M) ** 2}D * (1 - pow({_ECCENTRICITY}, 2))"
    latitude_factor = f"cos(radians({lat})) / pow(1 - pow({_ECCENTRICITY} * sin(radians({lat})), 2), 2)"
    meridian_offset = (
        f"cos(radians({lat})) * sin(radians({lon} - {_central_meridian(srid)}))"
    )
    return F.expr(
        f"{equator_scale} * {latitude_factor} / (1 - pow({meridian_offset}, 2))"
    )


def to_utm(shape: str, srid: str) -> Column:
    """Project a shape's vertices from WGS84 degrees to the given UTM zone."""
    sin_lat = "sin(radians(p[1]))"
    isometric_latitude = (
        f"atanh({sin_lat}) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * {sin_lat})"
    )
    easting_terms, northing_terms = _grid_terms(_TO_GRID_COEFFS)
    return _map_vertices(
        shape,
        f"radians(p[0] - {_central_meridian(srid)}), sinh({isometric_latitude})",
        "atanh(sin(p[0]) / sqrt(1 + p[1] * p[1])), atan2(p[1], cos(p[0]))",
        f"{_FALSE_EASTING_M} + {_GRID_RADIUS} * (p[0] + {easting_terms}),"
        f"{_false_northing(srid)} + {_GRID_RADIUS} * (p[1] + {northing_terms})",
    )


def from_utm(shape: str, srid: str) -> Column:
    """Convert a shape's vertices from the given UTM zone to WGS84 degrees."""
    easting_terms, northing_terms = _grid_terms(_FROM_GRID_COEFFS)
    latitude_terms = _series_sql(_TO_LATITUDE_COEFFS, "sin({k} * p[1])")
    return _map_vertices(
        shape,
        f"(p[0] - {_FALSE_EASTING_M}) / {_GRID_RADIUS}, (p[1] - {_false_northing(srid)}) / {_GRID_RADIUS}",
        f"p[0] - {easting_terms}, p[1] - {northing_terms}",
        "atan2(sinh(p[0]), cos(p[1])), asin(sin(p[1]) / cosh(p[0]))",
        f"{_central_meridian(srid)} + degrees(p[0]), degrees(p[1] + {latitude_terms})",
    )


def _central_meridian(srid: str) -> str:
    return f"({srid} % 100 * 6 - 183)"


def _false_northing(srid: str) -> str:
    return f"if({srid} > {_SOUTH_SRID}, {_FALSE_NORTHING_SOUTH_M}, 0)"


def _grid_terms(coeffs: tuple) -> tuple[str, str]:
    easting_terms = _series_sql(coeffs, "cos({k} * p[1]) * sinh({k} * p[0])")
    return easting_terms, _series_sql(coeffs, "sin({k} * p[1]) * cosh({k} * p[0])")


def _series_sql(coeffs: tuple, term_template: str) -> str:
    amplitudes = [
        sum(coeff * _N**power for power, coeff in enumerate(row, 1)) for row in coeffs
    ]
    terms = [
        f"{amplitude}D * {term_template.format(k=2 * j)}"
        for j, amplitude in enumerate(amplitudes, 1)
    ]
    return f"({' + '.join(terms)})"


def _map_vertices(shape: str, *steps: str) -> Column:
    """Apply SQL steps to every vertex in order. Each step maps a position `p` to a new coordinate pair."""
    ring_sql = "ring"
    for step in steps:
        ring_sql = f"transform({ring_sql}, p -> array({step}))"
    return F.expr(f"transform({shape}, rings -> transform(rings, ring -> {ring_sql}))")
