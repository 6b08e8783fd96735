"""Rasterize shapes into bitmaps by sampling them on a lattice of points."""

from __future__ import annotations

import numpy as np

from swimshed.kernels.rings import Rings, expand_ranges

LINES = 64
POINTS_PER_LINE = 64

# Each scanline's points are offset by the golden ratio, so that sampling errors along a straight edge cancel.
_LINE_SHIFTS = np.arange(LINES) * (5**0.5 - 1) / 2 % 1
_PREFIX_MASKS = np.array(
    [2**count - 1 for count in range(POINTS_PER_LINE + 1)], np.uint64
)


def sample(rings: Rings, bbox: list[np.ndarray]) -> np.ndarray:
    """Rasterize each row over its bounding box into one 64-bit word per scanline, with bits set for interior points.

    Uses the even-odd rule: each edge that crosses a scanline toggles the points to its west.
    """
    row = rings.per_point(rings.row)
    successors = rings.successors()
    xmin, ymin, xmax, ymax = (bound[row] for bound in bbox)
    x = (rings.points.real - xmin) / (xmax - xmin) * POINTS_PER_LINE
    y = (rings.points.imag - ymin) / (ymax - ymin) * LINES - 0.5
    next_line = np.ceil(y).clip(0, LINES).astype(np.int64)
    edge, line = expand_ranges(
        np.minimum(next_line, next_line[successors]),
        np.abs(next_line[successors] - next_line),
    )
    dy = y[successors] - y
    inverse_slope = (x[successors] - x) / np.where(dy == 0, 1, dy)
    crossing_x = x[edge] + (line - y[edge]) * inverse_slope[edge]
    prefix_length = (
        np.ceil(crossing_x - _LINE_SHIFTS[line])
        .clip(0, POINTS_PER_LINE)
        .astype(np.int64)
    )
    words = np.zeros(len(bbox[0]) * LINES, np.uint64)
    np.bitwise_xor.at(words, row[edge] * LINES + line, _PREFIX_MASKS[prefix_length])
    return words.reshape(-1, LINES)
