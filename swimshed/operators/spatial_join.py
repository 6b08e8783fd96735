"""Spatial joins between shapes, and between shapes and points.

Both sides are keyed by the grid cells that their bounding boxes overlap. A skew-aware equi-join on
the cell produces candidate pairs, which are then filtered with the exact geometric predicate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from swimshed.functions.geometry import (
    BOX,
    SHAPE,
    bounds,
    covers_point,
    extract_edges,
    expand_struct,
)
from swimshed.kernels.overlay import intersect, touch
from swimshed.kernels.rings import Rings
from swimshed.operators.joins import skewed_many_to_many_join
from swimshed.operators.overlay import split_batches, split_polygons
from swimshed.operators.tiling import subdivide_polygons
from swimshed.sources.tables import write_table
from swimshed.workspace import (
    materialize_lookup,
    is_input_below_broadcast_threshold,
    scratch_path,
    repartition_by_keys,
)

CELL_DEG = 0.1

# A region is 32 cells across, so there are fewer than 7,000 regions worldwide.
_REGION_SQL = "int(1000 * shiftright(cell_x, 5) + shiftright(cell_y, 5))"


class ShapeIndex:
    """Spatial index for repeated joins. Shapes are written once with their grid cells, partitioned by region."""

    def __init__(self, shapes: DataFrame):
        cells = _explode_to_cells(split_polygons(shapes), CELL_DEG).withColumn(
            "region", F.expr(_REGION_SQL)
        )
        self._cells = write_table(
            cells, scratch_path(shapes.sparkSession, "shape-index"), ["region"]
        )

    def candidates(self, left: DataFrame) -> DataFrame:
        """Like `find_candidate_pairs`, but read only the regions and shuffle only the cells that `left` overlaps."""
        cells = _build_cell_lookup(left)
        regions = [
            region for (region,) in cells.selectExpr(_REGION_SQL).distinct().collect()
        ]
        pruned_index = self._cells.filter(F.col("region").isin(regions)).drop("region")
        pruned_index = (
            pruned_index.join(cells, cells.columns, "left_semi")
            if is_input_below_broadcast_threshold(cells)
            else pruned_index
        )
        return _repartition_pairs(
            _join_cells(
                _explode_to_cells(subdivide_polygons(left), CELL_DEG),
                pruned_index,
                (),
                CELL_DEG,
            )
        )


def box_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Join rows with equal `on` columns and intersecting bounding boxes, returning each pair once.

    Both sides must have a `shape` column; the right one is renamed to `other_shape`.
    """
    return _join_cells(
        _explode_to_cells(left, cell_deg),
        _explode_to_cells(right, cell_deg),
        on,
        cell_deg,
    )


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    where: str = "true",
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Pair subdivided left shapes with the right polygons they may intersect, balanced across partitions."""
    return _repartition_pairs(
        box_join(subdivide_polygons(left), split_polygons(right), on, cell_deg).filter(
            where
        )
    )


def intersection_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    where: str = "true",
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Join intersecting left and right shapes, returning their intersection and both sides' other columns.

    `shape` is the overlapping area, empty if the shapes only touch, and the bounding box columns cover all
    shared points. Shapes are subdivided before the join, so a pair can produce several non-overlapping rows.
    Pass the side with the larger shapes as `left`.
    """
    return intersect_pairs(find_candidate_pairs(left, right, on, where, cell_deg))


def intersect_pairs(pairs: DataFrame) -> DataFrame:
    """Replace `shape` and `other_shape` with their intersection, dropping disjoint pairs."""
    added_fields = [
        StructField("shape", SHAPE),
        *(StructField(name, DoubleType()) for name in BOX),
    ]
    schema = StructType([*pairs.drop("shape", "other_shape").schema, *added_fields])
    return pairs.mapInArrow(_intersect_batches, schema)


def filter_intersecting_pairs(pairs: DataFrame) -> DataFrame:
    """Keep rows whose `shape` and `other_shape` intersect and drop both columns, without building new geometry."""
    return pairs.mapInArrow(
        _filter_intersecting_batches, pairs.drop("shape", "other_shape").schema
    )


def point_in_polygon_join(
    points: DataFrame, shapes: DataFrame, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Return one row per point (`lon`, `lat`) and polygon of `shape` that covers it, boundary included.

    Each cell keeps only the edges that an eastward ray from inside it could cross. Edges are not clipped,
    so the test stays exact.
    """
    max_cell_x, min_cell_y, max_cell_y = (
        _cell_index_sql(f"{sql_func}(e.a[{axis}], e.b[{axis}])", cell_deg)
        for sql_func, axis in (("greatest", 0), ("least", 1), ("greatest", 1))
    )
    candidate_edges = F.expr(
        f"filter(edges, e -> {max_cell_x} >= cell_x AND {min_cell_y} <= cell_y AND {max_cell_y} >= cell_y) AS ahead"
    )
    polygon_cells = _explode_to_cells(
        split_polygons(shapes).withColumn("edges", extract_edges("shape")), cell_deg
    )
    cell_columns = {
        "cell_x": F.expr(_cell_index_sql("lon", cell_deg)),
        "cell_y": F.expr(_cell_index_sql("lat", cell_deg)),
    }
    pairs = skewed_many_to_many_join(
        polygon_cells.select("*", expand_struct(F.struct(candidate_edges))),
        points.withColumns(cell_columns),
        list(cell_columns),
    )
    within_bbox = pairs.filter(
        "lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax"
    )
    flagged_pairs = within_bbox.select(
        "*",
        expand_struct(F.struct(covers_point("ahead", "lon", "lat").alias("covered"))),
    )
    return flagged_pairs.filter("covered").drop(
        "covered", "shape", "edges", "ahead", *cell_columns, *BOX
    )


def _join_cells(
    left: DataFrame, right: DataFrame, on: Sequence[str], cell_deg: float
) -> DataFrame:
    right_aliases = {name: f"other_{name}" for name in ("shape", *BOX)}
    if is_input_below_broadcast_threshold(
        right
    ) and not is_input_below_broadcast_threshold(left):
        left = repartition_by_keys(left, *left.drop("shape").columns)
    pairs = skewed_many_to_many_join(
        left, right.withColumnsRenamed(right_aliases), [*on, "cell_x", "cell_y"]
    )
    # A pair can match in several cells; deduplicate by keeping the cell containing the overlap's south-west corner.
    return pairs.filter(f"""
        xmin <= other_xmax AND other_xmin <= xmax AND ymin <= other_ymax AND other_ymin <= ymax
        AND cell_x = {_cell_index_sql("greatest(xmin, other_xmin)", cell_deg)}
        AND cell_y = {_cell_index_sql("greatest(ymin, other_ymin)", cell_deg)}
    """).drop("cell_x", "cell_y", *BOX, *(right_aliases[name] for name in BOX))


def _build_cell_lookup(shapes: DataFrame) -> DataFrame:
    cells = _explode_to_cells(split_polygons(shapes.select("shape")), CELL_DEG)
    return materialize_lookup(
        cells.select("cell_x", "cell_y").distinct(), "reached-cells"
    )


def _repartition_pairs(pairs: DataFrame) -> DataFrame:
    """Repartition the output of small joins, which run in few tasks. Large joins are already well distributed."""
    return (
        repartition_by_keys(pairs, *pairs.drop("shape", "other_shape").columns)
        if is_input_below_broadcast_threshold(pairs)
        else pairs
    )


def _cell_index_sql(coordinate: str, cell_deg: float) -> str:
    return f"floor({coordinate} / {float(cell_deg)}D)"


def _explode_to_cells(shapes: DataFrame, cell_deg: float) -> DataFrame:
    cells = shapes.select("*", expand_struct(bounds("shape")))
    for axis in "xy":
        min_cell = _cell_index_sql(f"{axis}min", cell_deg)
        max_cell = _cell_index_sql(f"{axis}max", cell_deg)
        cells = cells.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS cell_{axis}"
        )
    return cells


def _intersect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        left_rings, right_rings = (
            Rings.from_arrow(batch[name]).oriented()
            for name in ("shape", "other_shape")
        )
        intersection, bbox = intersect(left_rings, right_rings, batch.num_rows)
        result = batch.drop_columns(["shape", "other_shape"])
        for name, values in (
            ("shape", intersection.to_arrow(batch.num_rows)),
            *zip(BOX, map(pa.array, bbox)),
        ):
            result = result.append_column(name, values)
        yield result.filter(np.isfinite(bbox[0]))


def _filter_intersecting_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        left_rings, right_rings = (
            Rings.from_arrow(batch[name]).oriented()
            for name in ("shape", "other_shape")
        )
        yield batch.drop_columns(["shape", "other_shape"]).filter(
            touch(left_rings, right_rings, batch.num_rows)
        )
