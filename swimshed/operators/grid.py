"""A spatial grid index for finding nearby points. `cell_m` is the cell height in metres."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from swimshed.functions.sphere import EARTH_RADIUS_M

CELL_COLUMNS = ["cell_lon", "cell_lat"]
REACH_COLUMNS = ["reach_lon", "reach_lat"]

_MIN_CELL_M = 0.01
_TOLERANCE_M = 0.001


def cell_degrees(cell_m: float) -> float:
    return math.degrees(max(cell_m, _MIN_CELL_M) / EARTH_RADIUS_M)


def with_grid_cell(points: DataFrame, cell_m: float) -> DataFrame:
    """Add the grid cell that contains `lon`, `lat`."""
    return points.selectExpr(
        "*",
        *(f"{_cell_index_sql(axis, cell_m)} AS cell_{axis}" for axis in ("lon", "lat")),
    )


def explode_to_overlapping_cells(
    centres: DataFrame, radius_m: float | str, cell_m: float
) -> DataFrame:
    """Explode each centre to the cells its circle's bounding box overlaps, adding the box's half-extents in degrees."""
    angle = f"((({radius_m}) + {_TOLERANCE_M}D) / {EARTH_RADIUS_M})"
    half_width = f"asin(least(sin({angle}) / cos(radians(lat)), 1))"
    centres = centres.selectExpr(
        "*", f"degrees({half_width}) AS reach_lon", f"degrees({angle}) AS reach_lat"
    )
    for axis in ("lon", "lat"):
        first_cell, last_cell = (
            _cell_index_sql(f"{axis} {sign} reach_{axis}", cell_m) for sign in "-+"
        )
        centres = centres.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return centres


def _cell_index_sql(degrees_sql: str, cell_m: float) -> str:
    return f"floor(({degrees_sql}) / {cell_degrees(cell_m)}D)"
