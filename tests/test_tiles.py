import math
import struct
from collections import defaultdict
from itertools import pairwise, product

import pytest
from swimshed.sources.schemas import SHAPE_TYPE
from swimshed.sources.tables import read_table
from swimshed.sources.vector_tiles import encode_tiles, read_tile
from tests import shapes
from tests.shapes import box, close_ring
from tests.support import collect_tuples

TRIANGLE_WITH_HOLE = [
    close_ring([(-2.1, -1.9), (2.3, -1.7), (0.2, 2.6)]),
    box(-0.8, -0.9, 0.85, 0.5),
]


def tile_box(z, x, y):
    west, east = (360 * column / 2**z - 180 for column in (x, x + 1))
    north, south = (
        math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * row / 2**z))))
        for row in (y, y + 1)
    )
    return box(west, south, east, north)


def overlaps(rings, tile):
    edges_cross = any(
        shapes.cross_product(a, b, c) * shapes.cross_product(a, b, d) < 0
        and shapes.cross_product(c, d, a) * shapes.cross_product(c, d, b) < 0
        for ring in rings
        for (a, b), (c, d) in product(pairwise(ring), pairwise(tile))
    )
    return (
        edges_cross
        or shapes.contains_point([rings], *tile[0])
        or shapes.contains_point([[tile]], *rings[0][0])
    )


def find_overlapping_tiles(rings):
    central_ranges = {
        z: range(max(2**z // 2 - 10, 0), min(2**z // 2 + 10, 2**z)) for z in range(11)
    }
    candidates = [
        (z, x, y)
        for z, tile_range in central_ranges.items()
        for x in tile_range
        for y in tile_range
    ]
    return [tile for tile in candidates if overlaps(rings, tile_box(*tile))]


def read_varint(stream):
    byte = next(stream)
    return byte if byte < 128 else byte - 128 + (read_varint(stream) << 7)


def decode_packed_varints(content):
    stream = iter(content)
    return [read_varint(stream) for _ in range(sum(byte < 128 for byte in content))]


def message(content):
    """Decode a protobuf message into lists of values keyed by field number."""
    stream, fields = iter(content), defaultdict(list)
    for tag in stream:
        field_number, wire_type = divmod(tag, 8)
        value = 8 if wire_type == 1 else read_varint(stream)
        fields[field_number].append(
            value if wire_type == 0 else bytes(next(stream) for _ in range(value))
        )
    return fields


def decode_tile_features(tile):
    """Return each feature's attributes and rings, keyed by feature ID. Layers must be numbered from 0."""
    features = {}
    for layer_index, layer in enumerate(map(message, message(tile)[3])):
        assert (layer[1], layer[5], layer[15]) == (
            [b"layer_%d" % layer_index],
            [4096],
            [2],
        )
        features |= decode_layer_features(layer)
    return features


def decode_layer_features(layer):
    decoders = {1: bytes.decode, 3: lambda raw: struct.unpack("<d", raw)[0], 4: int}
    values = [
        decoders[value_type](raw)
        for value in layer[4]
        for value_type, (raw,) in message(value).items()
    ]
    features = {}
    for feature in map(message, layer[2]):
        tags, geometry_ints, rings, cursor = (
            decode_packed_varints(feature[2][0]),
            iter(decode_packed_varints(feature[4][0])),
            [],
            (0, 0),
        )
        for command_int in geometry_ints:
            count, command = divmod(command_int, 8)
            if command == 1:
                rings.append([])
            for _ in range(0 if command == 7 else count):
                zigzag_deltas = next(geometry_ints), next(geometry_ints)
                cursor = tuple(
                    coord + (delta >> 1 ^ -(delta & 1))
                    for coord, delta in zip(cursor, zigzag_deltas)
                )
                rings[-1].append(cursor)
        attributes = {
            layer[3][key].decode(): values[value]
            for key, value in zip(tags[::2], tags[1::2])
        }
        assert feature[3] == [3]
        features[feature[1][0]] = attributes, [close_ring(ring) for ring in rings]
    return features


def test_vector_tile_features_round_trip(spark):
    shape_with_hole = [[tile_box(4, 9, 5), tile_box(6, 37, 21)]]
    tiny_shape = [[box(30, 50, 30.0001, 50.0001)]]
    rows = [(1, "泳", 300, 2.5, shape_with_hole), (2, None, 300, None, tiny_shape)]
    features = spark.createDataFrame(
        rows, f"id long, name string, people long, pct double, shape {SHAPE_TYPE}"
    )
    ((*metadata, tile),) = collect_tuples(encode_tiles(features, [2], "layer"))
    decoded = decode_tile_features(tile)
    assert metadata == [2, 2, 1, 0, 2]
    assert [decoded[feature_id][0] for feature_id in (1, 2)] == [
        {"name": "泳", "people": 300, "pct": 2.5},
        {"people": 300},
    ]
    assert sorted(decoded[1][1][0][1:]) == sorted(box(1024, 1024, 2048, 2048)[1:])
    assert [
        list(map(shapes.signed_area, decoded[feature_id][1])) for feature_id in (1, 2)
    ] == [[1024**2, -(256**2)], [1]]


def test_multipart_tile_decodes_to_same_features_as_single_part_tile(spark):
    rows = [
        (
            feature_id,
            feature_id % 7 or None,
            2**40 + feature_id % 3,
            [[box(1, 1, 9, 9)]],
        )
        for feature_id in range(200)
    ]
    features = spark.createDataFrame(
        rows, f"id long, people long, large long, shape {SHAPE_TYPE}"
    )
    single_part_df, multipart_df = (
        encode_tiles(features, [0, 1], "layer", part_bytes)
        for part_bytes in (10**6, 2000)
    )
    assert (
        single_part_df.filter("z = 0").count() == 1
        and multipart_df.filter("z = 0").count() > 3
    )
    decoded = decode_tile_features(read_tile(multipart_df, 0, 0, 0))
    assert decoded == decode_tile_features(
        read_tile(single_part_df, 0, 0, 0)
    ) and sorted(decoded) == list(range(200))
    assert [decoded[feature_id][0] for feature_id in (7, 8)] == [
        {"large": 2**40 + 1},
        {"people": 1, "large": 2**40 + 2},
    ]
    assert read_tile(multipart_df, 2, 0, 0) == b""
