"""Joins between points by great-circle distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.geometry import expand_struct
from swimshed.functions.sphere import great_circle_m
from swimshed.operators.components import with_component
from swimshed.operators.grid import (
    CELL_COLUMNS,
    REACH_COLUMNS,
    with_grid_cell,
    explode_to_overlapping_cells,
)
from swimshed.operators.joins import skewed_many_to_many_join
from swimshed.operators.ordering import top_k
from swimshed.workspace import materialize, repartition_by_keys

# Just under 1 / sqrt(2), so that a cell's diagonal is shorter than the radius.
_CLIQUE_CELL_RADII = 0.7

_SEARCH_LEVELS = 7
_BITS_PER_LEVEL = 2
_FINEST_CELL_DEG = 90 / 2 ** (_BITS_PER_LEVEL * (_SEARCH_LEVELS - 1))
# From this level up, the globe has fewer than 34,000 cells regardless of point count, so it is safe to broadcast.
_COARSE_LEVEL = 3
_UNIT_VECTOR = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def distance_join(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float | str,
    cell_m: float,
    on: Sequence[str] = (),
    *,
    dense: bool = False,
) -> DataFrame:
    """Join each centre to the points within `radius_m` that match on the `on` columns.

    Both sides have `lon` and `lat`; the result replaces them with `distance_m`. The radius is a number
    or a SQL expression over the centre's columns. Each point is assigned to one grid cell of height
    `cell_m` and each centre probes the cells its circle overlaps, so there are no duplicate pairs.
    Circles must not cross the antimeridian or a pole. Skewed cells are split across tasks; see
    `skewed_many_to_many_join` for `dense`.
    """
    centre_cells = explode_to_overlapping_cells(centres, radius_m, cell_m)
    pairs = skewed_many_to_many_join(
        centre_cells,
        _index_target_points(points, cell_m),
        [*on, *CELL_COLUMNS],
        dense=dense,
    )
    candidates = pairs.filter(
        "abs(lat - point_lat) <= reach_lat AND abs(lon - point_lon) <= reach_lon"
    )
    distance = great_circle_m("lon", "lat", "point_lon", "point_lat").alias(
        "distance_m"
    )
    matches = candidates.select("*", expand_struct(F.struct(distance))).filter(
        f"distance_m <= {radius_m}"
    )
    return matches.drop(
        "lon", "lat", "point_lon", "point_lat", *CELL_COLUMNS, *REACH_COLUMNS
    )


def distance_semi_join(
    centres: DataFrame, points: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct centres with a point within the radius. No pairs are generated, even in dense areas."""
    return (
        _find_matching_cells(centres, points, radius_m, 2 * radius_m, on)
        .select(*centres.columns)
        .distinct()
    )


def cluster_by_distance(
    points: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Add a `component` label by single-linkage clustering, connecting points at most `radius_m` apart.

    Cells are small enough that all points in a cell are connected, so the graph's nodes are cells. A semi-join
    checks only whether a point has a neighbour in a nearby cell, so point pairs are never enumerated.
    """
    cell_m = radius_m * _CLIQUE_CELL_RADII
    cell_id = F.to_json(F.struct(*on, *CELL_COLUMNS))
    indexed_points = with_grid_cell(points, cell_m).withColumn("a", cell_id)
    probes = indexed_points.selectExpr(
        *on, "lon", "lat", "a", "struct(cell_lon, cell_lat) AS own_cell"
    )
    matches = _find_matching_cells(probes, points, radius_m, cell_m, on).filter(
        "struct(cell_lon, cell_lat) > own_cell"
    )
    edges = matches.select("a", cell_id.alias("b"))
    return with_component(indexed_points, "a", edges).drop("a", *CELL_COLUMNS)


def knn_join(
    centres: DataFrame, points: DataFrame, centre_id: str, point_id: str, k: int
) -> DataFrame:
    """Return each centre's k nearest points at any distance: both ids, `distance_m` and the 1-based rank `nearness`.

    The points are indexed by a pyramid of grid cells. All centres traverse it level by level, pruning
    cells that lie beyond an upper bound on the distance to their k-th nearest point. Each centre thus
    visits only a few cells per level, regardless of local point density. Ties go to the lower point id.
    """
    unit_vector = [f"{expr} AS {axis}" for axis, expr in _UNIT_VECTOR.items()]
    indexed_points = top_k(
        points.select(point_id, "lon", "lat"), ["lon", "lat"], [point_id], k
    ).selectExpr(
        point_id,
        "lon AS point_lon",
        "lat AS point_lat",
        f"floor((lon + 180) / {_FINEST_CELL_DEG}D) AS cell_x",
        f"floor((lat + 90) / {_FINEST_CELL_DEG}D) AS cell_y",
        *unit_vector,
    )
    pyramid = materialize(_build_cell_pyramid(indexed_points), "point-pyramid")
    initial_frontier = centres.selectExpr(
        centre_id, "lon", "lat", *unit_vector, "0L AS cell_x", "0L AS cell_y"
    )
    frontier = repartition_by_keys(
        materialize(initial_frontier, "search-centres"), centre_id
    )
    for level in reversed(range(_SEARCH_LEVELS)):
        children = pyramid.filter(f"level = {level}")
        frontier = _refine_candidate_cells(
            frontier,
            F.broadcast(children) if level >= _COARSE_LEVEL else children,
            centre_id,
            k,
        )
    candidates = frontier.join(
        indexed_points.drop(*_UNIT_VECTOR), ["cell_x", "cell_y"]
    ).select(
        centre_id,
        point_id,
        great_circle_m("lon", "lat", "point_lon", "point_lat").alias("distance_m"),
    )
    return top_k(candidates, [centre_id], ["distance_m", point_id], k, "nearness")


def _index_target_points(points: DataFrame, cell_m: float) -> DataFrame:
    return with_grid_cell(points, cell_m).withColumnsRenamed(
        {"lon": "point_lon", "lat": "point_lat"}
    )


def _find_matching_cells(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    cell_m: float,
    on: Sequence[str],
) -> DataFrame:
    """Return one row per centre for each cell that contains a point within the radius."""
    join_keys = {name: f"point_{name}" for name in (*on, *CELL_COLUMNS)}
    locations = _index_target_points(
        points.select(*on, "lon", "lat").distinct(), cell_m
    ).withColumnsRenamed(join_keys)
    same_cell = F.expr(
        " AND ".join(
            f"{centre_key} = {point_key}" for centre_key, point_key in join_keys.items()
        )
    )
    in_radius = great_circle_m("lon", "lat", "point_lon", "point_lat") <= radius_m
    return explode_to_overlapping_cells(centres, radius_m, cell_m).join(
        locations, same_cell & in_radius, "left_semi"
    )


def _build_cell_pyramid(points: DataFrame) -> DataFrame:
    """For each level and non-empty cell, return its parent cell, point count and the points' 3D bounding box."""
    levels = points.selectExpr(
        "*", f"explode(sequence(0, {_SEARCH_LEVELS - 1})) AS level"
    )
    child_cols = [
        F.expr(f"shiftright(cell_{axis}, {_BITS_PER_LEVEL} * level) AS child_{axis}")
        for axis in "xy"
    ]
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _UNIT_VECTOR
        for agg in ("min", "max")
    ]
    parent_cols = [
        f"if(level = {_SEARCH_LEVELS - 1}, 0, shiftright(child_{axis}, {_BITS_PER_LEVEL})) AS cell_{axis}"
        for axis in "xy"
    ]
    return (
        levels.groupBy("level", *child_cols)
        .agg(F.count("*").alias("points"), *bounds)
        .selectExpr("*", *parent_cols)
    )


def _refine_candidate_cells(
    frontier: DataFrame, children: DataFrame, centre_id: str, k: int
) -> DataFrame:
    """Replace each centre's candidate cells with the child cells that could contain one of its k nearest points."""
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _UNIT_VECTOR
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)"
        for axis in _UNIT_VECTOR
    )
    max_dist_window = Window.partitionBy(centre_id).orderBy("far")
    unbounded_window = max_dist_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        frontier.join(children, ["cell_x", "cell_y"])
        .selectExpr("*", f"sqrt({min_dist_sq}) AS near", f"sqrt({max_dist_sq}) AS far")
        .withColumn("certain", F.sum("points").over(max_dist_window))
        .withColumn(
            "horizon", F.expr(f"min(if(certain >= {k}, far, 2))").over(unbounded_window)
        )
        .filter("near <= horizon + 1e-12")
        .selectExpr(
            centre_id,
            "lon",
            "lat",
            *_UNIT_VECTOR,
            "child_x AS cell_x",
            "child_y AS cell_y",
        )
    )
