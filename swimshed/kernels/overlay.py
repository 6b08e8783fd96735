"""Polygon overlay built on a single primitive: finding the area covered by at least k shapes.

A union is coverage depth 1 and the intersection of two shapes is depth 2. A shape with reversed rings
contributes -1 to the depth, which is how differences are computed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from swimshed.kernels.noding import (
    BOTH_SOURCES,
    Graph,
    build_graph_from_edges,
    build_planar_graph,
)
from swimshed.kernels.rings import (
    X_AXIS,
    Y_AXIS,
    Rings,
    cross,
    extent,
    expand_ranges,
    run_starts,
)

_COLLINEAR_TOLERANCE_RAD = 1e-8
_CLIP_MARGIN_DEG = 1e-6


def polygons_by_coverage_depth(
    rings: Rings, depths: Iterable[int] = (1,)
) -> list[Rings]:
    """For each depth, return the valid polygons covered by at least that many of a row's shapes."""
    graph = build_planar_graph(rings)
    right_depth = _right_side_depth(graph)
    return [_trace_boundary(graph, right_depth, depth) for depth in depths]


def intersect(
    first: Rings, second: Rings, row_count: int
) -> tuple[Rings, list[np.ndarray]]:
    """Return the intersection of two shapes and the bounding box of all shared points, including boundary contact.

    If the first shape covers the second's bounding box, the second is returned without running an overlay.
    """
    clipped, covers_bbox = _clip_to_bbox(first, second, row_count)
    contained = _drop_redundant_vertices(second.take(covers_bbox[second.row]))
    clipped = clipped.take(~covers_bbox[clipped.row])
    second = second.take(np.isin(second.row, clipped.row))
    source = np.repeat([1, 2], [len(clipped.sizes), len(second.sizes)])
    graph = build_planar_graph(Rings.concat([clipped, second]), source)
    intersection = Rings.concat(
        [contained, _trace_boundary(graph, _right_side_depth(graph), 2)]
    )
    vertex_sources = np.zeros(len(graph.points), np.int64)
    for ends in (graph.tail, graph.head):
        np.bitwise_or.at(vertex_sources, ends, graph.source)
    is_shared = vertex_sources == BOTH_SOURCES
    points = np.concatenate([intersection.points, graph.points[is_shared]])
    rows = np.concatenate(
        [intersection.per_point(intersection.row), graph.row[is_shared]]
    )
    return intersection, extent(points, rows, row_count)


def touch(first: Rings, second: Rings, row_count: int) -> np.ndarray:
    """Return whether two shapes share any point. A point-in-polygon test resolves most pairs without an overlay."""
    vertex_inside = _contains_vertex(first, second, row_count) | _contains_vertex(
        second, first, row_count
    )
    _, intersection_bbox = intersect(
        first.take(~vertex_inside[first.row]), second, row_count
    )
    return vertex_inside | np.isfinite(intersection_bbox[0])


def polygonize(tail: np.ndarray, head: np.ndarray, row: np.ndarray) -> Rings:
    """Build the polygons to the left of non-crossing edges, skipping rows whose edges don't form disjoint cycles."""
    graph = build_graph_from_edges(tail, head, row)
    out_degree, in_degree = (
        np.bincount(ends, minlength=len(graph.points))
        for ends in (graph.tail, graph.head)
    )
    invalid_rows = np.append(
        graph.row[(out_degree != in_degree) | (out_degree > 1)],
        graph.row[graph.tail[graph.weight != 1]],
    )
    weight = np.where(np.isin(graph.row[graph.tail], invalid_rows), 0, 1)
    return _trace_boundary(graph._replace(weight=weight), np.zeros_like(weight), 1)


def assemble_polygons(rings: Rings) -> Rings:
    """Reorder rings so that each hole follows its smallest enclosing shell.

    A hole with no enclosing shell is promoted to a shell.
    """
    candidates = np.flatnonzero(np.isin(rings.row, rings.row[~rings.shell]))
    hole, enclosing_shell = (
        candidates[ring] for ring in _find_enclosing_shells(rings.take(candidates))
    )
    area_order = np.lexsort((np.abs(rings.areas())[enclosing_shell], hole))
    smallest = area_order[run_starts(hole[area_order])]
    parent = np.arange(len(rings.sizes))
    parent[hole[smallest]] = enclosing_shell[smallest]
    is_shell = parent == np.arange(len(parent))
    return rings._replace(shell=is_shell).take(np.lexsort((~is_shell, parent)))


def _find_enclosing_shells(rings: Rings) -> tuple[np.ndarray, np.ndarray]:
    """Return (hole, shell) pairs where the shell has an odd number of edges south of the hole's first edge."""
    ring = rings.ring_of_point()
    ring_count = len(rings.sizes)
    order = np.lexsort((rings.points.imag, rings.points.real, rings.row[ring]))
    is_new_vertex = np.ones(len(order), bool)
    is_new_vertex[1:] = (np.diff(rings.points[order]) != 0) | (
        np.diff(rings.row[ring][order]) != 0
    )
    tail = np.empty_like(order)
    tail[order] = np.cumsum(is_new_vertex) - 1
    head = tail[rings.successors()]
    holes = np.flatnonzero(~rings.shell)
    probe, edge = _edges_below(
        rings.points[order][is_new_vertex], tail, head, rings.starts()[holes]
    )
    pair_keys, crossings = np.unique(
        holes[probe] * ring_count + ring[edge], return_counts=True
    )
    return np.divmod(
        pair_keys[(crossings % 2 == 1) & rings.shell[pair_keys % ring_count]],
        ring_count,
    )


def _contains_vertex(rings: Rings, other: Rings, row_count: int) -> np.ndarray:
    """Test whether each row's shape contains one chosen vertex of `other`, by even-odd ray casting to the east."""
    test_point = np.full(row_count, complex(np.nan, np.nan))
    test_point[other.row] = other.points[other.starts()]
    row = rings.per_point(rings.row)
    tail = rings.points - test_point[row]
    head = tail[rings.successors()]
    crosses_ray = ((tail.imag > 0) != (head.imag > 0)) & (
        (cross(tail, head) > 0) == (head.imag > 0)
    )
    return np.bincount(row[crosses_ray], minlength=row_count) % 2 == 1


def _clip_to_bbox(
    rings: Rings, other: Rings, row_count: int
) -> tuple[Rings, np.ndarray]:
    """Clip to the bounding box of `other` to keep large shapes cheap, and return whether each box is fully covered."""
    xmin, ymin, xmax, ymax = extent(other.points, other.per_point(other.row), row_count)
    sides = (X_AXIS, xmin, 1), (X_AXIS, xmax, -1), (Y_AXIS, ymin, 1), (Y_AXIS, ymax, -1)
    sides = [
        (axis, bound - side * _CLIP_MARGIN_DEG, side) for axis, bound, side in sides
    ]
    for side in sides:
        rings = rings.clipped(*side)
    row = rings.per_point(rings.row)
    successors = rings.successors()
    on_side = np.array(
        [getattr(rings.points, axis) == bound[row] for axis, bound, _ in sides]
    )
    has_interior_edge = (
        np.bincount(row, ~(on_side & on_side[:, successors]).any(axis=0), row_count) > 0
    )
    return rings, ~has_interior_edge & _contains_vertex(rings, other, row_count)


def _drop_redundant_vertices(rings: Rings) -> Rings:
    """Drop consecutive duplicates and collinear vertices to match overlay output."""
    is_distinct = rings.points != rings.points[rings.successors()]
    rings = rings.with_points(
        rings.points[is_distinct], rings.ring_of_point()[is_distinct]
    )
    successors = rings.successors()
    is_corner = _changes_direction(rings.points[successors] - rings.points, successors)
    return rings.with_points(rings.points[is_corner], rings.ring_of_point()[is_corner])


def _changes_direction(direction: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return whether each edge's direction differs from its predecessor's."""
    turn = np.empty_like(direction)
    turn[successors] = direction[successors] / direction
    return np.abs(turn.imag) > _COLLINEAR_TOLERANCE_RAD * turn.real


def _edges_below(
    points: np.ndarray, tail: np.ndarray, head: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe, edge) for each edge that passes south of a probe edge's west endpoint."""
    west = np.minimum(tail, head)
    east = np.maximum(tail, head)
    order = np.argsort(west[probes])
    probe_offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(west[probes], minlength=len(points)))]
    )
    edge, position = expand_ranges(
        probe_offsets[west], probe_offsets[east] - probe_offsets[west]
    )
    probe = order[position]
    origin = points[west[edge]]
    direction = points[east[edge]] - origin
    side = cross(direction, points[west[probes]][probe] - origin)
    collinear = np.flatnonzero(side == 0)
    side[collinear] = cross(
        direction[collinear], points[east[probes]][probe[collinear]] - origin[collinear]
    )
    return probe[side > 0], edge[side > 0]


def _right_side_depth(graph: Graph) -> np.ndarray:
    """Count the shapes covering the right side of each edge. The count changes only at junctions."""
    tail, head = graph.tail, graph.head
    degree = np.bincount(np.concatenate([tail, head]))
    is_chain_start = (degree[tail] != 2) | (tail != np.concatenate([[-1], head[:-1]]))
    probes = np.flatnonzero(is_chain_start)
    probe, edge = _edges_below(graph.points, tail, head, probes)
    eastward_weight = graph.weight * np.sign(head - tail)
    depth_below = np.bincount(probe, eastward_weight[edge], len(probes)).astype(
        np.int64
    )
    right_depth = np.where(
        tail[probes] < head[probes], depth_below, depth_below + eastward_weight[probes]
    )
    return right_depth[np.cumsum(is_chain_start) - 1]


def _trace_boundary(graph: Graph, right_depth: np.ndarray, min_depth: int) -> Rings:
    """Trace the edges that reach `min_depth` on exactly one side into rings, with the interior on the left."""
    inside_left = right_depth + graph.weight >= min_depth
    is_boundary = inside_left != (right_depth >= min_depth)
    tail = np.where(inside_left, graph.tail, graph.head)[is_boundary]
    head = np.where(inside_left, graph.head, graph.tail)[is_boundary]
    direction = graph.points[head] - graph.points[tail]
    is_junction = np.bincount(tail)[tail] > 1
    # Taking left turns separates polygons that touch at a point. Within each resulting cycle, taking
    # right turns then separates a hole from the shell that it touches.
    successors = _find_next_edges(tail, head, direction)
    cycle_ids, steps_to_root = _find_cycles(successors)
    if is_junction.any():
        cycle_offset = cycle_ids * len(graph.points)
        successors = _find_next_edges(
            cycle_offset + tail, cycle_offset + head, direction.conj()
        )
        cycle_ids, steps_to_root = _find_cycles(successors)
    corners = np.flatnonzero(is_junction | _changes_direction(direction, successors))
    corners = corners[
        np.argsort(cycle_ids[corners] * len(cycle_ids) - steps_to_root[corners])
    ]
    starts = run_starts(cycle_ids[corners])
    sizes = np.diff(starts, append=len(corners))
    rings = Rings(
        graph.points[tail[corners]], sizes, sizes > 0, graph.row[tail[corners[starts]]]
    )
    return assemble_polygons(rings._replace(shell=rings.areas() > 0).take(sizes >= 3))


def _find_next_edges(
    tail: np.ndarray, head: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """For each edge, find the outgoing edge at its head that makes the sharpest left turn."""
    out_angle = np.angle(direction)
    in_angle = np.angle(-direction)
    outgoing = np.argsort(tail + 1j * out_angle, kind="stable")
    incoming = np.argsort(head + 1j * in_angle, kind="stable")
    starts = run_starts(tail[outgoing])
    counts = np.diff(starts, append=len(tail))
    vertex, position = expand_ranges(np.zeros_like(starts), counts)
    # Incoming and outgoing edges alternate around a vertex, so the two orders are offset by at most one.
    shift = out_angle[outgoing[starts]] > in_angle[incoming[starts]]
    successors = np.empty_like(outgoing)
    successors[incoming] = outgoing[
        starts[vertex] + (position - shift[vertex]) % counts[vertex]
    ]
    return successors


def _find_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the root (lowest index) of each edge's cycle and the number of steps to it, using pointer doubling."""
    root = np.arange(len(successors))
    steps = np.zeros_like(successors)
    stride = 1
    while (has_lower_root := root[successors] < root).any():
        steps = np.where(has_lower_root, steps[successors] + stride, steps)
        root = np.minimum(root, root[successors])
        successors = successors[successors]
        stride = 2 * stride
    return root, steps
