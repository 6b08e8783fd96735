"""Flat NumPy representation of a batch of shapes, with conversion to and from Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

ARROW_SHAPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
X_AXIS, Y_AXIS = "real", "imag"


def cross(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the cross product of vectors stored as complex numbers; positive for a left turn."""
    return first.real * second.imag - first.imag * second.real


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into (range index, value) pairs."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) + (starts - np.cumsum(counts) + counts)[index]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def to_list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


class Rings(NamedTuple):
    """The rings of a batch of shapes, with each shell followed by its holes.

    `points` stores longitude + 1j * latitude in ring order, without closing points. The other arrays
    have one entry per ring: its point count, whether it is a shell, and its shape's row index.
    """

    points: np.ndarray
    sizes: np.ndarray
    shell: np.ndarray
    row: np.ndarray

    @classmethod
    def from_arrow(cls, shapes: pa.Array) -> Rings:
        polygons = shapes.flatten()
        rings = polygons.flatten()
        positions = rings.flatten()
        coords = positions.flatten().to_numpy(zero_copy_only=False)
        dims = _list_lengths(positions)
        sizes = _list_lengths(rings)
        ring_counts = _list_lengths(polygons)
        x_index = np.delete(np.cumsum(dims) - dims, np.cumsum(sizes)[sizes > 0] - 1)
        polygon, ring_index = expand_ranges(np.zeros_like(ring_counts), ring_counts)
        row = np.repeat(np.arange(len(shapes)), _list_lengths(shapes))[polygon]
        points = coords[x_index] + 1j * coords[x_index + 1]
        non_empty = sizes > 1
        return cls(
            points, sizes[non_empty] - 1, ring_index[non_empty] == 0, row[non_empty]
        )

    @classmethod
    def concat(cls, batches: list[Rings]) -> Rings:
        return cls(*(np.concatenate(arrays) for arrays in zip(*batches)))

    def to_arrow(self, row_count: int) -> pa.Array:
        """Convert to an Arrow array of one shape per row, with closed rings. Rows without rings become empty shapes."""
        rings = self.take(np.argsort(self.row, kind="stable"))
        closed = np.insert(
            rings.points, np.cumsum(rings.sizes), rings.points[rings.starts()]
        )
        positions = to_list_array(
            pa.array(closed.view(np.float64)), np.full(len(closed), 2)
        )
        ring_counts = np.diff(np.flatnonzero(rings.shell), append=len(rings.shell))
        polygons = to_list_array(to_list_array(positions, rings.sizes + 1), ring_counts)
        return to_list_array(
            polygons, np.bincount(rings.row[rings.shell], minlength=row_count)
        )

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def per_point(self, ring_values: np.ndarray) -> np.ndarray:
        return np.repeat(ring_values, self.sizes)

    def ring_of_point(self) -> np.ndarray:
        return self.per_point(np.arange(len(self.sizes)))

    def successors(self) -> np.ndarray:
        """For each point, return the index of the next point in its ring."""
        next_index = np.arange(1, len(self.points) + 1)
        next_index[np.cumsum(self.sizes) - 1] = self.starts()
        return next_index

    def areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive if it is counter-clockwise."""
        relative_points = self.points - self.per_point(self.points[self.starts()])
        cross_products = cross(relative_points, relative_points[self.successors()])
        return np.bincount(self.ring_of_point(), cross_products, len(self.sizes)) / 2

    def take(self, index: np.ndarray) -> Rings:
        """Select rings by index array or boolean mask."""
        _, point_index = expand_ranges(self.starts()[index], self.sizes[index])
        return Rings(
            self.points[point_index],
            self.sizes[index],
            self.shell[index],
            self.row[index],
        )

    def with_points(self, points: np.ndarray, ring: np.ndarray) -> Rings:
        """Return the rings with their points replaced, dropping any that become empty."""
        sizes = np.bincount(ring, minlength=len(self.sizes))
        non_empty = sizes > 0
        return Rings(
            points, sizes[non_empty], self.shell[non_empty], self.row[non_empty]
        )

    def reversed(self, ring_mask: np.ndarray | bool = True) -> Rings:
        index = np.arange(len(self.points))
        reversed_index = self.per_point(2 * self.starts() + self.sizes - 1) - index
        point_mask = self.per_point(np.broadcast_to(ring_mask, self.sizes.shape))
        return self._replace(
            points=self.points[np.where(point_mask, reversed_index, index)]
        )

    def oriented(self) -> Rings:
        """Orient shells counter-clockwise and holes clockwise, so the interior is always on the left."""
        return self.reversed((self.areas() > 0) != self.shell)

    def clipped(self, axis: str, bound: np.ndarray, side: int) -> Rings:
        """Clip to the half-plane above (`side` 1) or below (-1) each row's `bound` on one axis.

        Uses Sutherland-Hodgman clipping: areas are correct, but a ring split into several parts stays
        connected by coincident edges along the clip line until an overlay cancels them.
        """
        ring = self.ring_of_point()
        successors = self.successors()
        clip_line = bound[self.row][ring]
        signed_distance = side * (getattr(self.points, axis) - clip_line)
        edge = np.flatnonzero(signed_distance * signed_distance[successors] < 0)
        fraction = signed_distance[edge] / (
            signed_distance[edge] - signed_distance[successors[edge]]
        )
        intersections = self.points[edge] + fraction * (
            self.points[successors[edge]] - self.points[edge]
        )
        setattr(intersections, axis, clip_line[edge])
        keep = np.insert(signed_distance >= 0, edge + 1, True)
        points = np.insert(self.points, edge + 1, intersections)
        return self.with_points(
            points[keep], np.insert(ring, edge + 1, ring[edge])[keep]
        )


def extent(points: np.ndarray, row: np.ndarray, row_count: int) -> list[np.ndarray]:
    """Return each row's bounding box as xmin, ymin, xmax, ymax. Rows without points get an inverted, infinite box."""
    bounds = []
    for ufunc, initial in ((np.minimum, np.inf), (np.maximum, -np.inf)):
        for values in (points.real, points.imag):
            bounds.append(np.full(row_count, initial))
            ufunc.at(bounds[-1], row, values)
    return bounds
