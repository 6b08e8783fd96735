"""Douglas-Peucker simplification of a shape column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from swimshed.functions.geometry import SHAPE
from swimshed.kernels.rings import Rings, run_starts


def simplify_shape(shape: str, tolerance: float) -> Column:
    """Simplify a shape so that each removed vertex lies within `tolerance` of the edge that replaces it.

    Polygons and rings keep their order, and each ring keeps at least three vertices.
    """

    def simplify_batch(shapes: pa.Array) -> pa.Array:
        return _douglas_peucker(Rings.from_arrow(shapes), tolerance).to_arrow(
            len(shapes)
        )

    return F.arrow_udf(simplify_batch, SHAPE)(shape)


def _douglas_peucker(rings: Rings, tolerance: float) -> Rings:
    """Split the segments of all rings at their farthest vertex until every vertex is within `tolerance`."""
    points = rings.points
    ring_idx = rings.ring_of_point()
    point_idx = np.arange(len(rings.points))
    ring_start = rings.per_point(rings.starts())
    ring_end = rings.per_point(np.cumsum(rings.sizes))
    keep_mask = point_idx == ring_start
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.append(np.flatnonzero(keep_mask), len(points))
        segment_idx = np.searchsorted(anchors, candidates)
        segment_end = np.where(
            anchors[segment_idx] < ring_end[candidates],
            anchors[segment_idx],
            ring_start[candidates],
        )
        distance = _distance_to_segment(
            points[candidates], points[anchors[segment_idx - 1]], points[segment_end]
        )
        farthest = _argmax_per_run(distance, segment_idx)
        # A ring with fewer than three retained vertices keeps its farthest candidate regardless of tolerance.
        farthest_in_ring = _argmax_per_run(distance, ring_idx[candidates])
        is_degenerate = np.bincount(ring_idx[keep_mask])[ring_idx[candidates]] < 3
        selected = np.union1d(
            farthest[distance[farthest] > tolerance],
            farthest_in_ring[is_degenerate[farthest_in_ring]],
        )
        keep_mask[candidates[selected]] = True
        candidates = candidates[
            (np.isin(segment_idx, segment_idx[selected]) | is_degenerate)
            & ~keep_mask[candidates]
        ]
    return rings.with_points(points[keep_mask], ring_idx[keep_mask])


def _argmax_per_run(values: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    return np.lexsort((-values, run_ids))[run_starts(run_ids)]


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction = end - start
    fraction = ((point - start) / np.where(direction == 0, 1, direction)).real.clip(
        0, 1
    )
    return np.abs(point - start - fraction * direction)
