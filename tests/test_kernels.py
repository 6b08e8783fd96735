"""Test polygon kernels on degenerate overlay inputs: shared boundaries, duplicates and vertices on edges."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from swimshed.kernels.overlay import (
    polygons_by_coverage_depth,
    intersect,
    assemble_polygons,
)
from swimshed.kernels.rings import ARROW_SHAPE, Rings
from tests import shapes
from tests.shapes import box, close_ring

property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
corners = st.tuples(st.integers(0, 6), st.integers(0, 6))
rectangles = st.tuples(corners, st.integers(1, 3), st.integers(1, 3)).map(
    lambda sample: (*sample[0], sample[0][0] + sample[1], sample[0][1] + sample[2])
)
triangles = st.lists(corners, min_size=3, max_size=3).filter(
    lambda points: shapes.cross_product(*points) != 0
)


def polygons_to_rings(*polygons):
    """Convert polygons to a single-row batch of oriented rings."""
    return Rings.from_arrow(pa.array([list(polygons)], ARROW_SHAPE)).oriented()


def rings_to_shape(rings):
    return rings.to_arrow(1).to_pylist()[0]


@property_test_settings
@given(st.lists(rectangles, max_size=14), st.integers(1, 3))
def test_rectangle_overlay_matches_brute_force_cell_count(boxes, depth):
    cells = {
        (x, y)
        for x, y in product(range(10), repeat=2)
        if sum(
            xmin <= x < xmax and ymin <= y < ymax for xmin, ymin, xmax, ymax in boxes
        )
        >= depth
    }
    shape = rings_to_shape(
        polygons_by_coverage_depth(
            polygons_to_rings(*([box(*bounds)] for bounds in boxes)), [depth]
        )[0]
    )
    shapes.assert_valid_geometry(shape)
    polygons = {
        frozenset(
            cell
            for cell in cells
            if shapes.contains_point([rings], cell[0] + 0.5, cell[1] + 0.5)
        )
        for rings in shape
    }
    assert shapes.area(shape) == pytest.approx(len(cells))
    assert polygons == shapes.find_connected_components(
        cells, lambda a, b: abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1
    )


@property_test_settings
@given(
    st.lists(triangles, min_size=1, max_size=7),
    st.sampled_from([0, 1e-13, 1e-11, 1e-10]),
    st.randoms(),
)
def test_depth_layers_sum_to_input_with_near_coincident_vertices(
    input_triangles, jitter, rng
):
    def to_jittered_lon_lat(x, y):
        return (
            -161.7 + x / 100 + jitter * rng.random(),
            35.3 + y / 100 + jitter * rng.random(),
        )

    polygons = [
        [close_ring([to_jittered_lon_lat(*vertex) for vertex in triangle])]
        for triangle in input_triangles
    ]
    layers = [
        rings_to_shape(layer)
        for layer in polygons_by_coverage_depth(
            polygons_to_rings(*polygons), range(1, len(input_triangles) + 1)
        )
    ]
    assert sum(map(shapes.area, layers)) == pytest.approx(
        shapes.area(polygons), rel=1e-5
    )
    for point in (
        to_jittered_lon_lat(x + 0.3137, y + 0.7219)
        for x, y in product(range(6), repeat=2)
    ):
        depth = sum(shapes.contains_point([polygon], *point) for polygon in polygons)
        assert [shapes.contains_point(layer, *point) for layer in layers] == [
            k < depth for k in range(len(input_triangles))
        ]


@pytest.mark.parametrize("jitter", [1e-11, 6e-11, 1e-9])
def test_batch_overlay_preserves_area_per_row_with_jitter_near_tolerance(jitter):
    rng = np.random.default_rng(5)
    row_count = 150
    rings_per_row = 22
    ring_count = row_count * rings_per_row
    x, y = rng.integers(0, 7, (2, 3 * ring_count)) / 100 + rng.normal(
        0, jitter, (2, 3 * ring_count)
    )
    rings = Rings(
        100 + x + 1j * (79 + y),
        np.full(ring_count, 3),
        np.ones(ring_count, bool),
        np.arange(ring_count) // rings_per_row,
    )
    layers = Rings.concat(
        polygons_by_coverage_depth(rings.oriented(), range(1, rings_per_row + 1))
    )
    expected = np.bincount(rings.row, np.abs(rings.areas()))
    assert np.bincount(layers.row, layers.areas()) == pytest.approx(expected, rel=1e-7)


@property_test_settings
@given(st.lists(triangles, max_size=7))
def test_unions_of_triangles_are_valid(input_triangles):
    shapes.assert_valid_geometry(
        rings_to_shape(
            polygons_by_coverage_depth(
                polygons_to_rings(
                    *([close_ring(triangle)] for triangle in input_triangles)
                )
            )[0]
        )
    )


@property_test_settings
@given(rectangles, rectangles)
def test_intersection_bounds_include_touching_boundaries(a, b):
    intersection, bounds = intersect(
        polygons_to_rings([box(*a)]), polygons_to_rings([box(*b)]), 1
    )
    xmin, ymin, xmax, ymax = *np.maximum(a[:2], b[:2]), *np.minimum(a[2:], b[2:])
    assert shapes.area(rings_to_shape(intersection)) == pytest.approx(
        max(xmax - xmin, 0) * max(ymax - ymin, 0)
    )
    if xmin <= xmax and ymin <= ymax:
        assert np.ravel(bounds) == pytest.approx([xmin, ymin, xmax, ymax])
    else:
        assert np.isinf(bounds).all()


def test_shape_inside_hole_has_empty_intersection():
    _, bounds = intersect(
        polygons_to_rings([box(0, 0, 10, 10), box(4, 4, 6, 6)]),
        polygons_to_rings([box(4.5, 4.5, 5.5, 5.5)]),
        1,
    )
    assert np.isinf(bounds).all()


def test_union_removes_collinear_vertices():
    (rings,) = rings_to_shape(
        polygons_by_coverage_depth(
            polygons_to_rings(
                [box(0, 0, 1, 1)], [box(1, 0, 2, 1)[::-1]], [box(0.5, 0, 1.5, 1)]
            )
        )[0]
    )
    assert sorted(rings[0][1:]) == sorted(box(0, 0, 2, 1)[1:])


def test_holes_are_assigned_to_smallest_enclosing_shell():
    touching_hole = close_ring([(0, 1), (1, 0.5), (1, 1.5)])
    rings = polygons_to_rings(
        [box(0, 0, 10, 10), box(2, 2, 8, 8), touching_hole],
        [box(3, 3, 7, 7), box(4, 4, 5, 5)],
    )
    assert rings_to_shape(
        assemble_polygons(rings.take(np.array([4, 0, 3, 1, 2])))
    ) == rings_to_shape(rings)
