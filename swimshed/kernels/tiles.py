"""Split shapes at Web Mercator tile boundaries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from swimshed.kernels.overlay import polygons_by_coverage_depth
from swimshed.kernels.rings import X_AXIS, Y_AXIS, Rings, extent


def world_x(lon: np.ndarray) -> np.ndarray:
    """Convert longitude to normalized Web Mercator x, from 0 (west) to 1 (east)."""
    return (lon + 180) / 360


def world_y(lat: np.ndarray) -> np.ndarray:
    """Convert latitude to normalized Web Mercator y, from 0 (north) to 1 (south)."""
    return (1 - np.arcsinh(np.tan(np.radians(lat))) / np.pi) / 2


def _longitude(x: np.ndarray) -> np.ndarray:
    return 360 * x - 180


def _latitude(y: np.ndarray) -> np.ndarray:
    return np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * y))))


class _Parts(NamedTuple):
    """Shape parts, each with its rings, its source row, and its first and last tile (x and y)."""

    rings: Rings
    source: np.ndarray
    first: np.ndarray
    last: np.ndarray


# For tile x and y: the coordinate axis, the conversion to degrees, and the sign (1 if both increase together).
_AXES = ((X_AXIS, _longitude, 1), (Y_AXIS, _latitude, -1))


def split_into_tiles(
    rings: Rings, zoom: np.ndarray, margin: float
) -> tuple[Rings, np.ndarray, np.ndarray, np.ndarray]:
    """Split shapes by tile, returning the pieces and each piece's source row, tile x and tile y.

    Tiles are buffered by `margin` tile widths. Each shape's tile range is bisected repeatedly,
    so a long outline is traversed once per bisection level rather than once per tile.
    """
    grid_size = 2.0**zoom
    bbox = extent(rings.points, rings.per_point(rings.row), len(zoom))
    xmin, ymin, xmax, ymax = np.nan_to_num(bbox, posinf=0, neginf=0)
    first_tile = np.floor(
        np.stack([world_x(xmin), world_y(ymax)]) * grid_size - margin
    ).clip(0, grid_size - 1)
    last_tile = np.floor(
        np.stack([world_x(xmax), world_y(ymin)]) * grid_size + margin
    ).clip(0, grid_size - 1)
    parts = _Parts(rings, np.arange(len(zoom)), first_tile, last_tile)
    for axis in range(len(_AXES)):
        while (needs_split := (parts.first < parts.last)[axis, parts.rings.row]).any():
            parts = _bisect_parts(parts, needs_split, axis, grid_size, margin)
    was_split = (first_tile < last_tile).any(axis=0)[parts.source[parts.rings.row]]
    pieces = Rings.concat(
        [
            parts.rings.take(~was_split),
            *polygons_by_coverage_depth(parts.rings.take(was_split)),
        ]
    )
    part_ids, piece_ids = np.unique(pieces.row, return_inverse=True)
    return (
        pieces._replace(row=piece_ids),
        parts.source[part_ids],
        *parts.first[:, part_ids].astype(np.int32),
    )


def _bisect_parts(
    parts: _Parts,
    needs_split: np.ndarray,
    axis: int,
    grid_size: np.ndarray,
    margin: float,
) -> _Parts:
    """Split the rings selected by `needs_split` at their tile range's midpoint. The upper halves become new parts."""
    coordinate, to_degrees, side = _AXES[axis]
    rows, local_row = np.unique(parts.rings.row[needs_split], return_inverse=True)
    selected = parts.rings.take(needs_split)._replace(row=local_row)
    scale = grid_size[parts.source[rows]]
    midpoint = np.ceil((parts.first[axis, rows] + parts.last[axis, rows]) / 2)
    lower = selected.clipped(coordinate, to_degrees((midpoint + margin) / scale), -side)
    upper = selected.clipped(coordinate, to_degrees((midpoint - margin) / scale), side)
    new_rows = len(parts.source) + np.arange(len(rows))
    source, first_tile, last_tile = (
        np.concatenate([values, values[..., rows]], axis=-1) for values in parts[1:]
    )
    last_tile[axis, rows], first_tile[axis, new_rows] = midpoint - 1, midpoint
    halves = [
        lower._replace(row=rows[lower.row]),
        upper._replace(row=new_rows[upper.row]),
    ]
    return _Parts(
        Rings.concat([parts.rings.take(~needs_split), *halves]),
        source,
        first_tile,
        last_tile,
    )
