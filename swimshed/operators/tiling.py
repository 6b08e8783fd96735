"""Clip a DataFrame of shapes to Web Mercator tiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from swimshed.functions.geometry import SHAPE
from swimshed.kernels.rings import Rings
from swimshed.kernels.tiles import split_into_tiles
from swimshed.operators.overlay import split_batches, split_polygons

_LONG_OUTLINE_VERTICES = 64
# Tiles at this zoom are about 10 km wide, or a few tracts across.
_SUBDIVISION_ZOOM = 12


def clip_to_tiles(
    shapes: DataFrame, zooms: Iterable[int], margin: float = 0.0
) -> DataFrame:
    """Return one row per input row and tile (`z`, `x`, `y`) that overlap with positive area.

    `shape` is clipped to the tile, and `whole` is true if it overlaps no other tile at that zoom
    level. `margin` buffers each tile on all sides, measured in tile widths.
    """
    shapes_by_zoom = shapes.withColumn(
        "z", F.expr(f"explode(array({', '.join(map(str, zooms))}))")
    )
    added_fields = {
        "x": IntegerType(),
        "y": IntegerType(),
        "whole": BooleanType(),
        "shape": SHAPE,
    }
    schema = StructType(
        [
            *shapes_by_zoom.drop("shape").schema,
            *(StructField(*field) for field in added_fields.items()),
        ]
    )
    return shapes_by_zoom.mapInArrow(partial(_clip_batches, margin=margin), schema)


def subdivide_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per polygon of `shape`, splitting polygons with many vertices into tile-sized pieces.

    A join copies a polygon for every matching row. After subdivision, each match carries only the nearby piece.
    """
    schema = StructType([*shapes.drop("shape").schema, StructField("shape", SHAPE)])
    return split_polygons(shapes).mapInArrow(_subdivide_batches, schema)


def _subdivide_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rings = Rings.from_arrow(batch["shape"]).oriented()
        exceeds_vertex_limit = (
            np.bincount(rings.row, rings.sizes, batch.num_rows) > _LONG_OUTLINE_VERTICES
        )
        pieces, source_idx, _, _ = split_into_tiles(
            rings, np.where(exceeds_vertex_limit, _SUBDIVISION_ZOOM, 0), 0
        )
        yield batch.drop_columns("shape").take(source_idx).append_column(
            "shape", pieces.to_arrow(len(source_idx))
        )


def _clip_batches(
    batches: Iterable[pa.RecordBatch], margin: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rings = Rings.from_arrow(batch["shape"]).oriented()
        pieces, source_idx, x, y = split_into_tiles(
            rings, batch["z"].to_numpy(), margin
        )
        result = batch.drop_columns("shape").take(source_idx)
        for name, values in (
            ("x", x),
            ("y", y),
            ("whole", np.bincount(source_idx)[source_idx] == 1),
        ):
            result = result.append_column(name, pa.array(values))
        yield result.append_column("shape", pieces.to_arrow(len(source_idx)))
