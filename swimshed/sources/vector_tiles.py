"""Encode polygons as Mapbox Vector Tiles (MVT 2).

Tiles at low zoom levels contain nearly all features, so each tile is stored as numbered parts of bounded size. Part n
holds one layer, `<layer>_n`. Concatenating a tile's parts yields one valid tile with all its features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from swimshed.functions.tiles import TILE
from swimshed.kernels.rings import Rings, to_list_array, run_starts
from swimshed.kernels.tiles import world_x, world_y
from swimshed.operators.tiling import clip_to_tiles
from swimshed.workspace import materialize, repartition_by_keys

EXTENT = 4096
BUFFER = 64
PART_BYTES = 4 << 20

# Command IDs, geometry type and protobuf field numbers from the vector tile specification.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON = 3
_TILE_LAYERS_FIELD = 3
_LAYER_NAME = 1
_LAYER_FEATURES = 2
_LAYER_KEYS = 3
_LAYER_VALUES = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_ID = 1
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_STRING_VALUE = 1
_DOUBLE_VALUE = 3
_INTEGER_VALUE = 4
_BOOLEAN_VALUE = 7


def encode_tiles(
    features: DataFrame, zooms: Sequence[int], layer: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Encode rows of `id`, `shape` and attributes as `z`, `x`, `y`, `part`, `feature_count` and `tile`.

    Each part is limited to roughly `part_bytes`. No features are dropped.
    """
    attribute_cols = features.drop("id", "shape").columns
    tile_features = clip_to_tiles(
        repartition_by_keys(features, "id", "shape"), zooms, BUFFER / EXTENT
    ).select(
        *TILE,
        "id",
        _encode_geometries("shape", *TILE).alias("commands"),
        F.struct(*attribute_cols).alias("attributes"),
    )
    tile_features = materialize(tile_features, "tile-features")
    size_expr = "length(commands) + length(to_json(attributes))"
    part_counts = tile_features.groupBy(*TILE).agg(
        F.expr(f"ceil(sum({size_expr}) / {part_bytes}) AS parts")
    )
    bucketed = tile_features.join(part_counts, list(TILE)).withColumn(
        "part", F.expr("int(pmod(xxhash64(id, commands), parts))")
    )
    sorted_features = F.expr(
        "sort_array(collect_list(struct(id, commands, attributes)))"
    )
    grouped = repartition_by_keys(bucketed, *TILE, "part").groupBy(*TILE, "part")
    layer_name = F.concat_ws("_", F.lit(layer), "part")
    return grouped.agg(
        F.count("*").alias("feature_count"),
        _serialize_tiles(sorted_features, layer_name).alias("tile"),
    )


def read_tile(parts: DataFrame, z: int, x: int, y: int) -> bytes:
    """Concatenate a tile's parts for serving. A tile with no features yields empty bytes, which is still valid MVT."""
    tile_parts = parts.filter(f"z = {z:d} AND x = {x:d} AND y = {y:d}").orderBy("part")
    return b"".join(row.tile for row in tile_parts.select("tile").collect())


@F.arrow_udf(BinaryType())
def _encode_geometries(
    shapes: pa.Array, z: pa.Array, x: pa.Array, y: pa.Array
) -> pa.Array:
    """Encode each shape as MVT geometry commands in tile-local coordinates."""
    rings = Rings.from_arrow(shapes).oriented().reversed()
    zoom, tile_x, tile_y = (
        values.to_numpy()[rings.per_point(rings.row)] for values in (z, x, y)
    )
    local_x = world_x(rings.points.real) * 2.0**zoom - tile_x
    local_y = world_y(rings.points.imag) * 2.0**zoom - tile_y
    rings = _drop_degenerate_rings(
        rings._replace(points=np.round((local_x + 1j * local_y) * EXTENT))
    )
    return _encode_packed_varints(*_encode_ring_commands(rings), len(shapes))


def _encode_ring_commands(rings: Rings) -> tuple[np.ndarray, np.ndarray]:
    """Return the command and parameter integers with their row indices. The cursor resets to the origin per row."""
    deltas = np.diff(rings.points, prepend=0)
    row_starts = run_starts(rings.per_point(rings.row))
    deltas[row_starts] = rings.points[row_starts]
    xy_deltas = deltas.view(np.float64).astype(np.int64)
    zigzag = (xy_deltas << 1) ^ (xy_deltas >> 63)
    command_offsets = 2 * np.column_stack(
        [rings.starts(), rings.starts() + 1, np.cumsum(rings.sizes)]
    )
    command_counts = np.column_stack(
        [np.ones_like(rings.sizes), rings.sizes - 1, np.ones_like(rings.sizes)]
    )
    commands = (command_counts << 3) | np.array([_MOVE_TO, _LINE_TO, _CLOSE_PATH])
    return np.insert(zigzag, command_offsets.ravel(), commands.ravel()), np.repeat(
        rings.row, 2 * rings.sizes + 3
    )


def _encode_packed_varints(
    values: np.ndarray, row_idx: np.ndarray, row_count: int
) -> pa.Array:
    """Encode each row's values as packed varints: seven data bits and one continuation bit per byte."""
    unsigned = values.astype(np.uint64)
    shifts = np.arange(0, int(unsigned.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    septets = unsigned[:, None] >> shifts
    byte_mask = (septets > 0) | (shifts == 0)
    data = np.where(septets > 0x7F, septets | 0x80, septets)[byte_mask].astype(np.uint8)
    offsets = np.cumsum(
        [0, *np.bincount(row_idx, byte_mask.sum(axis=1), row_count)]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), row_count, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _drop_degenerate_rings(rings: Rings) -> Rings:
    """Drop vertices and rings collapsed by quantization. A fully collapsed shape is replaced by a unit square."""
    differs_from_next = rings.points != rings.points[rings.successors()]
    has_area = rings.areas() * np.where(rings.shell, 1, -1) > 0
    has_area &= has_area[rings.shell][np.cumsum(rings.shell) - 1]
    point_mask = differs_from_next & rings.per_point(has_area)
    valid_rings = rings.with_points(
        rings.points[point_mask], rings.ring_of_point()[point_mask]
    )
    row_starts = run_starts(rings.row)
    collapsed = row_starts[~np.isin(rings.row[row_starts], valid_rings.row)]
    squares = rings.points[rings.starts()[collapsed]][:, None] + np.array(
        [0, 1, 1 + 1j, 1j]
    )
    combined = Rings.concat(
        [
            valid_rings,
            Rings(
                squares.ravel(),
                np.full(len(collapsed), 4),
                rings.shell[collapsed],
                rings.row[collapsed],
            ),
        ]
    )
    return combined.take(np.argsort(combined.row, kind="stable"))


@F.arrow_udf(BinaryType())
def _serialize_tiles(tiles: pa.Array, names: pa.Array) -> pa.Array:
    """Serialize a batch of tiles to protobuf using vectorized column operations."""
    features = tiles.flatten()
    feature_counts = tiles.value_lengths().to_numpy()
    attributes = features.field("attributes")
    tags, values = _encode_attributes(
        attributes, np.repeat(np.arange(len(tiles)), feature_counts), len(tiles)
    )
    encoded = _concat_bytes(
        _encode_varint_field(_FEATURE_ID, features.field("id").to_numpy()),
        _encode_length_delimited_field(_FEATURE_TAGS, tags),
        _encode_varint_field(_FEATURE_TYPE, np.full(len(features), _POLYGON)),
        _encode_length_delimited_field(_FEATURE_GEOMETRY, features.field("commands")),
    )
    layers = _concat_bytes(
        _encode_length_delimited_field(_LAYER_NAME, names),
        pc.binary_join(
            to_list_array(
                _encode_length_delimited_field(_LAYER_FEATURES, encoded), feature_counts
            ),
            b"",
        ),
        b"".join(
            _encode_length_delimited_field(
                _LAYER_KEYS, pa.array(attributes.type.names)
            ).to_pylist()
        ),
        values,
        _encode_varint_field(_LAYER_EXTENT, np.full(len(tiles), EXTENT)),
        _encode_varint_field(_LAYER_VERSION, np.full(len(tiles), 2)),
    )
    return _encode_length_delimited_field(_TILE_LAYERS_FIELD, layers)


def _encode_attributes(
    attributes: pa.StructArray, tile_idx: np.ndarray, tile_count: int
) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode attributes into per-feature tags (key/value index pairs) and per-tile distinct values."""
    encoded = pa.concat_arrays(
        [_encode_value(column) for column in attributes.flatten()]
    ).dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy().reshape(-1, len(attributes)).T
    feature_idx, key_idx = np.nonzero(codes >= 0)
    unique_entries, entry_idx = np.unique(
        tile_idx[feature_idx] * len(encoded) + codes[feature_idx, key_idx],
        return_inverse=True,
    )
    entry_tiles, entry_codes = np.divmod(unique_entries, len(encoded))
    tags = np.column_stack(
        [key_idx, entry_idx - np.searchsorted(entry_tiles, tile_idx[feature_idx])]
    )
    values = to_list_array(
        _encode_length_delimited_field(
            _LAYER_VALUES, encoded.dictionary.take(entry_codes)
        ),
        np.bincount(entry_tiles, minlength=tile_count),
    )
    return _encode_packed_varints(
        tags.ravel(), np.repeat(feature_idx, 2), len(attributes)
    ), pc.binary_join(values, b"")


def _encode_value(column: pa.Array) -> pa.Array:
    if pa.types.is_floating(column.type):
        doubles = column.cast(pa.float64()).view(pa.binary(8)).cast(pa.binary())
        encoded = _concat_bytes(bytes([_DOUBLE_VALUE << 3 | 1]), doubles)
    elif pa.types.is_integer(column.type) or pa.types.is_boolean(column.type):
        field_number = (
            _BOOLEAN_VALUE if pa.types.is_boolean(column.type) else _INTEGER_VALUE
        )
        encoded = _encode_varint_field(
            field_number, column.cast(pa.int64()).fill_null(0).to_numpy()
        )
    else:
        encoded = _encode_length_delimited_field(
            _STRING_VALUE, column.cast(pa.string()).fill_null("")
        )
    return pc.if_else(column.is_valid(), encoded, None)


def _encode_varint_field(
    field_number: int, values: np.ndarray, wire_type: int = 0
) -> pa.Array:
    return _concat_bytes(
        bytes([field_number << 3 | wire_type]),
        _encode_packed_varints(values, np.arange(len(values)), len(values)),
    )


def _encode_length_delimited_field(field_number: int, payloads: pa.Array) -> pa.Array:
    return _concat_bytes(
        _encode_varint_field(
            field_number, pc.binary_length(payloads).to_numpy(), wire_type=2
        ),
        payloads.cast(pa.binary()),
    )


def _concat_bytes(*columns: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*columns, b"")
