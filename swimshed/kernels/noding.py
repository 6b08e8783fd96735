"""Node overlapping rings into a planar graph whose edges intersect only at their endpoints.

Points within a few micrometres are snapped to one vertex, and an edge that passes that close to a
vertex is snapped to it. The remaining geometry is far enough apart to be ordered in double precision,
so shared borders, duplicate shapes and vertices lying on edges need no special handling.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from swimshed.kernels.rings import Rings, cross, expand_ranges, run_starts

TOLERANCE_DEG = 1e-11
BOTH_SOURCES = 3

_VERTEX_TOLERANCES = 4
_STRIP_EDGE_HEIGHTS = 4
_MIN_STRIP_DEG = 1e-6


class Graph(NamedTuple):
    """A planar graph with vertices grouped by row and sorted by (x, y), and edges in ring order.

    `weight` is the net number of rings that run from `tail` to `head`. `source` is a bitmask
    recording which of the two operands the edge belongs to.
    """

    points: np.ndarray
    row: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    weight: np.ndarray
    source: np.ndarray


def build_planar_graph(rings: Rings, source: np.ndarray | int = 1) -> Graph:
    """Node the rings into a planar graph, processing each row independently."""
    point_count = len(rings.points)
    sources = rings.per_point(np.broadcast_to(source, rings.sizes.shape))
    edges = (
        np.arange(point_count),
        rings.successors(),
        np.ones(point_count, np.int64),
        sources,
    )
    graph = Graph(rings.points, rings.per_point(rings.row), *edges)
    noded = _filter_rows(graph, rings.row[:0])
    tolerance = TOLERANCE_DEG
    while len(graph.tail):
        graph = _merge_edges(_merge_vertices(graph, _VERTEX_TOLERANCES * tolerance))
        edge, points = _find_split_points(
            graph, *_find_candidate_edge_pairs(graph, tolerance), tolerance
        )
        pending_rows = graph.row[graph.tail[edge]]
        noded = _concat_graphs(noded, _filter_rows(graph, pending_rows, invert=True))
        graph = _filter_rows(_split_edges(graph, edge, points), pending_rows)
        # Snapping an edge can create new intersections; increase the tolerance so the loop converges.
        tolerance *= 1.25
    return noded


def build_graph_from_edges(
    tail: np.ndarray, head: np.ndarray, row: np.ndarray
) -> Graph:
    """Build a graph from unordered edges that already intersect only at their endpoints."""
    edge_ids = np.arange(len(row))
    ones = np.ones(len(row), np.int64)
    graph = Graph(
        np.append(tail, head),
        np.append(row, row),
        edge_ids,
        edge_ids + len(row),
        ones,
        ones,
    )
    return (
        _merge_edges(_merge_vertices(graph, _VERTEX_TOLERANCES * TOLERANCE_DEG))
        if len(row)
        else graph
    )


def _filter_rows(graph: Graph, rows: np.ndarray, *, invert: bool = False) -> Graph:
    vertex_mask = np.isin(graph.row, rows, invert=invert)
    new_ids = np.cumsum(vertex_mask) - 1
    edge_mask = vertex_mask[graph.tail]
    ends = new_ids[graph.tail[edge_mask]], new_ids[graph.head[edge_mask]]
    return Graph(
        graph.points[vertex_mask],
        graph.row[vertex_mask],
        *ends,
        graph.weight[edge_mask],
        graph.source[edge_mask],
    )


def _concat_graphs(graph: Graph, other: Graph) -> Graph:
    other = other._replace(
        tail=other.tail + len(graph.points), head=other.head + len(graph.points)
    )
    return Graph(*map(np.concatenate, zip(graph, other)))


def _merge_vertices(graph: Graph, tolerance: float) -> Graph:
    """Cluster each row's vertices by x, then y. Snap to each cluster's first point to preserve input vertices."""
    cluster = graph.row
    for values in (graph.points.real, graph.points.imag):
        order = np.argsort(cluster + 1j * values, kind="stable")
        is_cluster_start = _find_cluster_breaks(
            cluster[order], values[order], tolerance
        )
        cluster = np.empty_like(order)
        cluster[order] = np.cumsum(is_cluster_start) - 1
    snap_targets = np.minimum.reduceat(order, np.flatnonzero(is_cluster_start))
    snap_targets = snap_targets[
        np.argsort(
            graph.row[snap_targets] + 1j * graph.points.real[snap_targets],
            kind="stable",
        )
    ]
    vertex_ids = np.empty_like(snap_targets)
    vertex_ids[cluster[snap_targets]] = np.arange(len(snap_targets))
    ends = vertex_ids[cluster[graph.tail]], vertex_ids[cluster[graph.head]]
    return Graph(
        graph.points[snap_targets],
        graph.row[snap_targets],
        *ends,
        graph.weight,
        graph.source,
    )


def _find_cluster_breaks(
    group: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the sorted values that start a new group or follow a gap larger than `tolerance`."""
    return np.concatenate(
        [[True], (np.diff(group) != 0) | (np.diff(values) > tolerance)]
    )


def _merge_edges(graph: Graph) -> Graph:
    """Merge edges between the same vertices by summing their weights; opposite directions cancel."""
    tail, head = graph.tail, graph.head
    key = np.minimum(tail, head) * len(graph.points) + np.maximum(tail, head)
    order = np.argsort(key)
    starts = run_starts(key[order])
    first = np.minimum.reduceat(order, starts)
    direction = np.sign(head - tail)
    weight = np.zeros_like(graph.weight)
    source = np.zeros_like(graph.source)
    weight[first] = (
        np.add.reduceat((graph.weight * direction)[order], starts) * direction[first]
    )
    source[first] = np.bitwise_or.reduceat(graph.source[order], starts)
    keep = (weight != 0) | ((source == BOTH_SOURCES) & (direction != 0))
    return Graph(
        graph.points, graph.row, tail[keep], head[keep], weight[keep], source[keep]
    )


def _find_candidate_edge_pairs(
    graph: Graph, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find edge pairs whose bounding boxes intersect, using a west-to-east sweep within horizontal strips."""
    tail, head = graph.tail, graph.head
    x = graph.points.real
    y = graph.points.imag
    row = graph.row[tail]
    x_rank = np.cumsum(_find_cluster_breaks(graph.row, x, tolerance)) - 1
    ymin = np.minimum(y[tail], y[head])
    ymax = np.maximum(y[tail], y[head]) + tolerance
    mean_height = np.bincount(row, ymax - ymin)[row] / np.bincount(row)[row]
    strip_height = np.maximum(_STRIP_EDGE_HEIGHTS * mean_height, _MIN_STRIP_DEG)
    first_strip, last_strip = (
        np.floor(bound / strip_height).astype(np.int64) for bound in (ymin, ymax)
    )
    edge, strip = expand_ranges(first_strip, last_strip - first_strip + 1)
    start_key = strip * len(x) + x_rank[np.minimum(tail, head)][edge]
    end_key = strip * len(x) + x_rank[np.maximum(tail, head)][edge]
    order = np.argsort(start_key)
    edge = edge[order]
    strip = strip[order]
    next_index = np.arange(1, len(order) + 1)
    edge_a, edge_b = expand_ranges(
        next_index,
        np.searchsorted(start_key[order], end_key[order], "right") - next_index,
    )
    strip = strip[edge_a]
    edge_a = edge[edge_a]
    edge_b = edge[edge_b]
    is_candidate = (ymin[edge_a] <= ymax[edge_b]) & (ymin[edge_b] <= ymax[edge_a])
    is_candidate &= np.maximum(first_strip[edge_a], first_strip[edge_b]) == strip
    return edge_a[is_candidate], edge_b[is_candidate]


def _find_split_points(
    graph: Graph, edge_a: np.ndarray, edge_b: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (edge, point) wherever one edge of a pair is crossed by the other or touched by its endpoint."""
    start = graph.points[graph.tail]
    vector = graph.points[graph.head] - start
    length = np.abs(vector)
    edges, points, crosses = [], [], True
    for edge, other_edge in ((edge_a, edge_b), (edge_b, edge_a)):
        origin = start[edge]
        direction = vector[edge]
        cross_tolerance = tolerance * length[edge]
        sides = []
        for end in (graph.tail[other_edge], graph.head[other_edge]):
            offset = graph.points[end] - origin
            sides.append(cross(direction, offset))
            on_line = np.abs(sides[-1]) <= cross_tolerance
            touching = np.flatnonzero(
                on_line & (end != graph.tail[edge]) & (end != graph.head[edge])
            )
            projection = (offset[touching] / direction[touching]).real
            touching = touching[(projection > 0) & (projection < 1)]
            edges.append(edge[touching])
            points.append(graph.points[end[touching]])
            crosses = crosses & ~on_line
        crosses &= (sides[0] > 0) != (sides[1] > 0)
    fraction = sides[0][crosses] / (sides[0][crosses] - sides[1][crosses])
    intersections = start[edge_a[crosses]] + fraction * vector[edge_a[crosses]]
    edges += [edge_a[crosses], edge_b[crosses]]
    return np.concatenate(edges), np.concatenate(
        [*points, intersections, intersections]
    )


def _split_edges(graph: Graph, edge: np.ndarray, points: np.ndarray) -> Graph:
    order = np.lexsort((np.abs(points - graph.points[graph.tail[edge]]), edge))
    edge, new_vertex_ids = edge[order], len(graph.points) + np.arange(len(edge))
    segment_counts = np.bincount(edge, minlength=len(graph.tail)) + 1
    return Graph(
        points=np.concatenate([graph.points, points[order]]),
        row=np.concatenate([graph.row, graph.row[graph.tail[edge]]]),
        tail=np.insert(graph.tail, edge + 1, new_vertex_ids),
        head=np.insert(graph.head, edge, new_vertex_ids),
        weight=np.repeat(graph.weight, segment_counts),
        source=np.repeat(graph.source, segment_counts),
    )
