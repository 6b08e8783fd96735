"""Dissolve shapes by group, for groups of any size or spatial extent.

Shapes are clipped to map tiles and unioned per tile. A polygon that touches no other at its tile's border is then
final. The rest are unioned per connected component, so no task receives a group's entire input, and the most a task
must hold is a single output polygon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions import geometry
from swimshed.functions.geometry import expand_struct
from swimshed.functions.tiles import TILE, tile_box
from swimshed.operators.components import connected_components
from swimshed.operators.overlay import split_polygons, union_by
from swimshed.operators.tiling import clip_to_tiles
from swimshed.workspace import materialize

MERGE_ZOOM = 10

_BORDER_TOLERANCE_DEG = 1e-9


def union_by_tile(
    shapes: DataFrame, keys: Sequence[str], zoom: int = MERGE_ZOOM
) -> DataFrame:
    """Return each group's union as one `shape` per tile, which is sufficient to measure or intersect it."""
    clipped = clip_to_tiles(split_polygons(shapes.select(*keys, "shape")), [zoom])
    return union_by(clipped, [*keys, *TILE])


def group_polygons_across_tiles(
    shapes: DataFrame, keys: Sequence[str], zoom: int = MERGE_ZOOM
) -> DataFrame:
    """Return the polygons of `union_by_tile`. Those touching across tiles share a `component`; the rest get null."""
    polygons = split_polygons(union_by_tile(shapes, keys, zoom))
    polygons_with_ids = polygons.select("*", expand_struct(tile_box())).select(
        *keys,
        "shape",
        F.monotonically_increasing_id().alias("node"),
        _tile_border_edges().alias("seams"),
    )
    tile_polygons = materialize(polygons_with_ids, "tile-polygons")
    # Along each tile border, link every segment to the preceding one with the greatest `high`, if they overlap.
    preceding = (
        Window.partitionBy(*keys, "border")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = tile_polygons.select(*keys, "node", F.inline("seams"))
    overlaps = segments.withColumn(
        "other", F.max(F.struct("high", "node")).over(preceding)
    ).filter("other.high >= low")
    components = connected_components(
        overlaps.selectExpr("node AS a", "other.node AS b")
    )
    return tile_polygons.join(components, "node", "left").drop("node", "seams")


def dissolve_parts(
    shapes: DataFrame, keys: Sequence[str], zoom: int = MERGE_ZOOM
) -> DataFrame:
    """Return each group's union as complete polygons, spread over multiple rows."""
    polygons = group_polygons_across_tiles(shapes, keys, zoom)
    merged = union_by(
        polygons.filter("component IS NOT NULL"), [*keys, "component"], combine=False
    )
    return polygons.filter("component IS NULL").unionByName(merged).drop("component")


def dissolve(
    shapes: DataFrame, keys: Sequence[str], zoom: int = MERGE_ZOOM
) -> DataFrame:
    """Return one row per group with non-zero area: its union as GeoJSON `geometry`, plus summary metrics.

    The GeoJSON string is the only value that grows with group size, and Spark prunes it unless it is selected.
    """
    parts = dissolve_parts(shapes, keys, zoom).select(
        "*", expand_struct(geometry.bounds("shape"))
    )
    return parts.groupBy(*keys).agg(
        geometry.collect_geojson("shape").alias("geometry"),
        F.sum(F.size("shape")).cast("int").alias("polygon_count"),
        F.sum(geometry.hole_count("shape")).cast("int").alias("hole_count"),
        F.sum(geometry.area("shape")).alias("area_deg2"),
        F.sum(geometry.perimeter("shape")).alias("boundary_deg"),
        *geometry.total_bounds(),
    )


def _tile_border_edges() -> Column:
    """Return the edges of a polygon's shell that lie on a `border` of its tile, as intervals from `low` to `high`."""
    # Map each side to its constant axis and the tile that has it as its west or north border.
    sides = {
        "west": (0, "x, y"),
        "east": (0, "x + 1, y"),
        "north": (1, "x, y"),
        "south": (1, "x, y + 1"),
    }
    cases = (
        f"""WHEN abs(a[{axis}] - {side}) + abs(b[{axis}] - {side}) < {_BORDER_TOLERANCE_DEG}D THEN named_struct(
            'border', array({axis}, {tile}),
            'low', least(a[{1 - axis}], b[{1 - axis}]), 'high', greatest(a[{1 - axis}], b[{1 - axis}]))"""
        for side, (axis, tile) in sides.items()
    )
    endpoints_sql = "shape[0][0], slice(shape[0][0], 2, size(shape[0][0]))"
    return F.expr(
        f"array_compact(zip_with({endpoints_sql}, (a, b) -> CASE {' '.join(cases)} END))"
    )
