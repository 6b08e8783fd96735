"""Unions and differences of shapes as DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from swimshed.functions.geometry import SHAPE
from swimshed.kernels.overlay import polygons_by_coverage_depth
from swimshed.kernels.rings import ARROW_SHAPE, Rings, expand_ranges
from swimshed.workspace import repartition_by_keys

_SHAPES_PER_OVERLAY = 8
_SLICE_BYTES = 1 << 20


def split_polygons(shapes: DataFrame) -> DataFrame:
    """Explode `shape` to one row per polygon. Parts can be far apart, so splitting gives tighter bounding boxes."""
    polygons = shapes.withColumn("shape", F.explode_outer("shape")).filter(
        "shape IS NOT NULL"
    )
    return polygons.withColumn("shape", F.array("shape"))


def union_by(
    shapes: DataFrame, keys: Sequence[str], *, combine: bool = True
) -> DataFrame:
    """Return the union of `shape` per key, which is empty if the group has only null or empty shapes.

    Suitable for groups with any number of shapes within a bounded spatial extent. Use `dissolve` for
    groups whose extent is unbounded.
    """
    return layers_by(shapes, keys, 1, combine=combine).drop("depth")


def layers_by(
    shapes: DataFrame, keys: Sequence[str], max_depth: int, *, combine: bool = True
) -> DataFrame:
    """For each key and `depth` up to `max_depth`, return the region covered by at least that many shapes.

    Layers can be merged again like shapes, so this uses partial aggregation: after a map-side combine,
    a hot key shuffles only one merged result per task. Pass `combine=False` when groups are known to be
    small. Empty layers other than the first are omitted.
    """
    df = shapes.select(*keys, "shape")
    schema = layer_schema(shapes, keys)
    merge_partition = partial(merge_sorted, max_depth=max_depth)
    if combine:
        df = (
            df.sortWithinPartitions(*keys)
            .mapInArrow(merge_partition, schema)
            .drop("depth")
        )
    return (
        repartition_by_keys(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partition, schema)
    )


@F.arrow_udf(SHAPE)
def union_without(
    covered_once: pa.Array, covered_twice: pa.Array, excluded: pa.Array
) -> pa.Array:
    """Return a group's union without one member, given the regions it covers at least once and at least twice."""
    layers = [
        Rings.from_arrow(shapes).oriented()
        for shapes in (covered_once, covered_twice, excluded)
    ]
    return polygons_by_coverage_depth(
        Rings.concat([*layers[:2], layers[2].reversed()])
    )[0].to_arrow(len(covered_once))


def layer_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    layer_fields = [StructField("shape", SHAPE), StructField("depth", IntegerType())]
    return StructType([*(df.schema[key] for key in keys), *layer_fields])


def find_key_run_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of equal keys. Nulls compare equal."""
    is_run_start = np.arange(keys.num_rows) == 0
    for column in keys.columns:
        is_run_start[1:] |= (
            np.diff(column.dictionary_encode("encode").indices.to_numpy()) != 0
        )
    return np.flatnonzero(is_run_start)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to keep an overlay's intermediate arrays small."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def merge_sorted(
    batches: Iterable[pa.RecordBatch], max_depth: int
) -> Iterator[pa.RecordBatch]:
    """Merge each run of equal keys in a stream of (keys..., shape) rows into its coverage layers.

    For an incomplete run, only the merged result is carried over to the next batch.
    """
    pending, remaining_bytes = [], _SLICE_BYTES // 2
    for batch in split_batches(batches):
        pending.append(
            batch.set_column(
                batch.num_columns - 1, "shape", batch["shape"].cast(ARROW_SHAPE)
            )
        )
        remaining_bytes -= batch.nbytes
        if remaining_bytes < 0:
            merged = _merge_runs(pa.concat_batches(pending), max_depth)
            last_run_start = np.flatnonzero(merged["depth"].to_numpy() == 1)[-1]
            yield merged.slice(0, last_run_start)
            pending = [merged.slice(last_run_start).drop_columns("depth")]
            remaining_bytes = _SLICE_BYTES // 2 + pending[0].nbytes
    if pending:
        yield _merge_runs(pa.concat_batches(pending), max_depth)


def _merge_runs(batch: pa.RecordBatch, max_depth: int) -> pa.RecordBatch:
    keys = batch.drop_columns("shape")
    run_starts = find_key_run_starts(keys)
    rings = Rings.from_arrow(batch["shape"]).oriented()
    rings = _cascaded_union(
        rings, np.diff(run_starts, append=batch.num_rows), max_depth
    )
    layer_ids = np.union1d(rings.row, np.arange(len(run_starts)) * max_depth)
    shapes = rings._replace(row=np.searchsorted(layer_ids, rings.row)).to_arrow(
        len(layer_ids)
    )
    merged = keys.take(run_starts[layer_ids // max_depth]).append_column(
        "shape", shapes
    )
    return merged.append_column(
        "depth", pa.array(layer_ids % max_depth + 1, pa.int32())
    )


def _cascaded_union(rings: Rings, group_sizes: np.ndarray, max_depth: int) -> Rings:
    """Union each group a few rows at a time, removing interior edges early to limit edge intersections.

    `group_sizes` holds the row count of each group. The output row index is group * max_depth + depth - 1.
    """
    results, layers = [], [rings]
    while True:
        group_ids, positions = expand_ranges(np.zeros_like(group_sizes), group_sizes)
        is_singleton = group_sizes[group_ids] == 1
        for offset, layer in enumerate(layers):
            completed = layer.take(is_singleton[layer.row])
            results.append(
                completed._replace(row=group_ids[completed.row] * max_depth + offset)
            )
        if is_singleton.all():
            return Rings.concat(results)
        remaining = Rings.concat(
            [layer.take(~is_singleton[layer.row]) for layer in layers]
        )
        group_sizes = -(-group_sizes // _SHAPES_PER_OVERLAY)
        merged_row = (np.cumsum(group_sizes) - group_sizes)[
            group_ids
        ] + positions // _SHAPES_PER_OVERLAY
        layers = polygons_by_coverage_depth(
            remaining._replace(row=merged_row[remaining.row]), range(1, max_depth + 1)
        )
