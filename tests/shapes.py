"""Geometry builders and brute-force reference implementations for tests."""

import json
import math
from itertools import pairwise


def box(xmin, ymin, xmax, ymax):
    return close_ring([(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)])


def close_ring(vertices):
    return [[float(x), float(y)] for x, y in [*vertices, vertices[0]]]


def polygon_geojson(*rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


def point_geojson(lon, lat):
    return json.dumps({"type": "Point", "coordinates": [lon, lat]})


def parse_polygons(geojson):
    geometry = json.loads(geojson)
    return (
        geometry["coordinates"]
        if geometry["type"] == "MultiPolygon"
        else [geometry["coordinates"]]
    )


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def signed_area(ring):
    return sum(cross_product(ring[0], a, b) for a, b in pairwise(ring)) / 2


def area(shape):
    return sum(
        abs(signed_area(ring)) * (-1 if ring_index else 1)
        for rings in shape
        for ring_index, ring in enumerate(rings)
    )


def contains_point(shape, x, y):
    edges = [edge for rings in shape for ring in rings for edge in pairwise(ring)]
    return (
        sum(
            (a[1] > y) != (b[1] > y)
            and (cross_product(a, b, (x, y)) > 0) == (b[1] > a[1])
            for a, b in edges
        )
        % 2
        == 1
    )


def haversine_metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def find_connected_components(nodes, are_adjacent):
    """Return the connected components of the graph as a set of frozensets of nodes."""
    components = []
    for node in nodes:
        adjacent_components = [
            component
            for component in components
            if any(are_adjacent(node, member) for member in component)
        ]
        components = [
            component
            for component in components
            if component not in adjacent_components
        ] + [frozenset({node}).union(*adjacent_components)]
    return set(components)


def assert_valid_geometry(shape):
    """Assert that rings are closed, simple and correctly oriented, holes lie within their shell, and no edges cross."""
    for rings in shape:
        for ring_index, ring in enumerate(rings):
            assert (
                ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1 >= 3
            )
            assert (signed_area(ring) > 0) == (ring_index == 0)
            assert not ring_index or contains_point(
                [rings[:1]], *((a + b) / 2 for a, b in zip(*ring[:2]))
            )
    active_edges = []
    for c, d in sorted(
        sorted(edge) for rings in shape for ring in rings for edge in pairwise(ring)
    ):
        active_edges = [(a, b) for a, b in active_edges if c[0] <= b[0]]
        for a, b in active_edges:
            assert (a, b) != (c, d)
            assert (
                cross_product(a, b, c) * cross_product(a, b, d) >= 0
                or cross_product(c, d, a) * cross_product(c, d, b) >= 0
            )
        active_edges.append((c, d))
