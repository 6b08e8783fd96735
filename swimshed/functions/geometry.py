"""Geometry measurements and conversions.

A shape is nested like the coordinates of a GeoJSON MultiPolygon: polygons, closed rings, positions.
A polygon's first ring is its shell and the others are holes; rings may use either winding order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

POLYGON = ArrayType(ArrayType(ArrayType(DoubleType())))
SHAPE = ArrayType(POLYGON)
BOX = ("xmin", "ymin", "xmax", "ymax")


def expand_struct(struct: Column) -> Column:
    """Select a struct's fields as columns.

    Unlike `struct.*`, this evaluates the struct only once because it blocks predicate pushdown.
    """
    return F.inline(F.array(struct))


def shape_from_geojson(geojson: str) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into a shape; null and empty geometries yield an empty array."""
    return F.expr(f"""
        coalesce(filter(
            if(contains({geojson}, '"MultiPolygon"'),
               from_json({geojson}, 'coordinates {SHAPE.simpleString()}').coordinates,
               array(from_json({geojson}, 'coordinates {POLYGON.simpleString()}').coordinates)),
            rings -> size(get(rings, 0)) > 0), array())""")


def point_from_geojson(geojson: str) -> Column:
    """Parse a GeoJSON Point into a struct of `lon` and `lat`, ignoring any third coordinate."""
    return F.expr(f"""
        transform(array(from_json({geojson}, 'coordinates array<double>').coordinates),
                  xy -> named_struct('lon', get(xy, 0), 'lat', get(xy, 1)))[0]""")


def to_geojson(shape: str) -> Column:
    """Serialize a shape as a GeoJSON MultiPolygon at full precision; a null shape yields null."""
    return _format_multipolygon(f"to_json({shape})")


def collect_geojson(shape: str) -> Column:
    """Aggregate a group's shapes into one GeoJSON MultiPolygon. The shapes must not overlap."""
    polygons = f"flatten(collect_list(transform({shape}, rings -> to_json(rings))))"
    return _format_multipolygon(
        f"'[' || array_join(sort_array({polygons}), ',') || ']'"
    )


def has_shape(shape: str) -> Column:
    """Return whether the shape is non-null and has coordinates."""
    return F.expr(f"coalesce(exists({shape}, rings -> size(get(rings, 0)) > 0), false)")


def polygon_count(shape: str) -> Column:
    return F.expr(_sum_over_rings(shape, "if(place = 0 AND size(ring) > 0, 1, 0)", "0"))


def hole_count(shape: str) -> Column:
    return F.expr(_sum_over_rings(shape, "if(place > 0, 1, 0)", "0"))


def vertex_count(shape: str) -> Column:
    """Count the vertices of all rings, including each ring's closing vertex."""
    return F.expr(_sum_over_rings(shape, "size(ring)", "0"))


def area(shape: str) -> Column:
    """Compute the planar area, excluding holes, in squared coordinate units."""
    twice_signed_area = _sum_over_edges(
        "(a[0] - b[0]) * ((a[1] - ring[0][1]) + (b[1] - ring[0][1]))"
    )
    return F.expr(
        _sum_over_rings(shape, f"if(place = 0, 0.5D, -0.5D) * abs({twice_signed_area})")
    )


def perimeter(shape: str) -> Column:
    """Compute the total planar length of all rings, including holes."""
    return F.expr(
        _sum_over_rings(shape, _sum_over_edges("hypot(a[0] - b[0], a[1] - b[1])"))
    )


def bounds(shape: str) -> Column:
    """Return the bounding box as `xmin`, `ymin`, `xmax` and `ymax`; all null if the shape has no coordinates."""
    fields = []
    for name, agg_func, axis in zip(BOX, ("min", "min", "max", "max"), (0, 1, 0, 1)):
        shell_bound = f"array_{agg_func}(transform(get(rings, 0), xy -> xy[{axis}]))"
        fields.append(
            f"'{name}', array_{agg_func}(transform({shape}, rings -> {shell_bound}))"
        )
    return F.expr(f"named_struct({', '.join(fields)})")


def total_bounds() -> list[Column]:
    """Return aggregate expressions that combine the bounding box columns into a group's overall bounds."""
    return [F.expr(f"{name[1:]}({name}) AS {name}") for name in BOX]


def centroid(shape: str) -> Column:
    """Compute the planar centroid as `lon` and `lat`, excluding holes; both null if the shape has no area."""
    ring_moments = """
        aggregate(
            transform(ring, xy -> named_struct('x', xy[0] - base[0], 'y', xy[1] - base[1])),
            named_struct('x', 0D, 'y', 0D, 'mass', 0D, 'mx', 0D, 'my', 0D),
            (s, p) -> named_struct(
                'x', p.x, 'y', p.y,
                'mass', s.mass + (s.x * p.y - p.x * s.y),
                'mx', s.mx + (s.x * p.y - p.x * s.y) * (s.x + p.x),
                'my', s.my + (s.x * p.y - p.x * s.y) * (s.y + p.y)),
            s -> transform(array(s.mass, s.mx, s.my), m -> m * sign(s.mass) * if(place = 0, 1, -1)))"""
    return F.expr(
        f"""
        transform(array(get(get(get({shape}, 0), 0), 0)), base -> aggregate(
            flatten(transform(coalesce({shape}, array()), rings -> transform(rings, (ring, place) -> {ring_moments}))),
            array(0D, 0D, 0D),
            (total, moments) -> zip_with(total, moments, (t, m) -> t + m),
            total -> named_struct('lon', base[0] + try_divide(total[1], 3 * total[0]),
                                  'lat', base[1] + try_divide(total[2], 3 * total[0]))))[0]"""
    )


def extract_edges(shape: str) -> Column:
    """Return the edges of all rings as structs with endpoints `a` and `b`."""
    vertex_pairs = "zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> named_struct('a', a, 'b', b))"
    return F.expr(
        f"filter(flatten(transform(flatten({shape}), ring -> {vertex_pairs})), edge -> edge.b IS NOT NULL)"
    )


def covers_point(edges: str, x: str, y: str) -> Column:
    """Test by ray casting whether a point is in a shape or on its boundary. Only `edges` at or due east of it matter."""
    cross_product = (
        f"((e.b[0] - e.a[0]) * ({y} - e.a[1]) - (e.b[1] - e.a[1]) * ({x} - e.a[0]))"
    )
    # Count ray crossings east of the point; an edge through the point sets the count to NaN.
    crossing = f"""
        CASE WHEN (e.a[1] - {y}) * (e.b[1] - {y}) > 0 THEN 0D
             WHEN {cross_product} = 0 THEN if((e.a[0] - {x}) * (e.b[0] - {x}) <= 0, double('NaN'), 0D)
             WHEN (e.a[1] > {y}) != (e.b[1] > {y}) AND ({cross_product} > 0) = (e.b[1] > e.a[1]) THEN 1D
             ELSE 0D END"""
    return F.expr(
        f"nanvl(aggregate({edges}, 0D, (count, e) -> count + {crossing}), 1D) % 2 <=> 1"
    )


def _format_multipolygon(coordinates: str) -> Column:
    return F.expr(
        f"""concat('{{"type":"MultiPolygon","coordinates":', {coordinates}, '}}')"""
    )


def _sum_over_rings(shape: str, term: str, zero: str = "0D") -> str:
    """Build SQL summing `term` over each `ring`, with `place` as its index in the polygon; null shapes yield zero."""
    terms = f"flatten(transform({shape}, rings -> transform(rings, (ring, place) -> {term})))"
    return (
        f"coalesce(aggregate({terms}, {zero}, (total, term) -> total + term), {zero})"
    )


def _sum_over_edges(term: str) -> str:
    """Build SQL summing `term` over the edges of `ring`, with `a` and `b` as each edge's endpoints."""
    terms = f"zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> if(b IS NULL, 0D, {term}))"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"
