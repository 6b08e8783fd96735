"""Web Mercator (XYZ) tile grid: 2^z columns by 2^z rows, with the origin in the north-west corner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE = ("z", "x", "y")


def tile_box() -> Column:
    """Return the `west`, `south`, `east` and `north` bounds, in degrees, of the tile in columns z, x and y."""
    west, east = (f"360 * ({tile_x}) / pow(2, z) - 180" for tile_x in ("x", "x + 1"))
    north, south = (
        f"degrees(atan(sinh(pi() * (1 - 2 * ({tile_y}) / pow(2, z)))))"
        for tile_y in ("y", "y + 1")
    )
    return F.expr(
        f"named_struct('west', {west}, 'south', {south}, 'east', {east}, 'north', {north})"
    )


def tile_and_ancestors(min_zoom: int) -> Column:
    """Explode the tile in columns z, x and y into rows for itself and each ancestor down to `min_zoom`."""
    return F.expr(f"""
        inline(transform(sequence({min_zoom}, z), zoom -> named_struct(
            'z', zoom, 'x', shiftright(x, z - zoom), 'y', shiftright(y, z - zoom))))""")
