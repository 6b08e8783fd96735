"""Test the generic operators against brute-force results, with skewed keys and broadcast joins disabled."""

import math
import random
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import functions as F

from swimshed.functions.geometry import area
from swimshed.operators.components import connected_components
from swimshed.operators.dissolve import dissolve, group_polygons_across_tiles
from swimshed.operators.joins import join_on_prefix, salted_join
from swimshed.operators.ordering import running_total
from swimshed.operators.overlay import layers_by, union_by
from swimshed.operators.proximity import (
    cluster_by_distance,
    distance_semi_join,
    knn_join,
    distance_join,
)
from swimshed.operators.spatial_join import (
    find_candidate_pairs,
    intersection_join,
    point_in_polygon_join,
    filter_intersecting_pairs,
)
from swimshed.sources.schemas import SHAPE_TYPE
from swimshed.workspace import materialize_lookup
from tests import shapes
from tests.shapes import box, close_ring, haversine_metres
from tests.support import collect_tuples


@pytest.fixture(autouse=True)
def as_on_large_tables(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


def generate_random_points(seed, count, lon, lat, spread):
    rng = random.Random(seed)
    return [
        (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
        for _ in range(count)
    ]


def create_points_df(spark, id_col, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return spark.createDataFrame(rows, f"{id_col} long, lon double, lat double")


def collect_components(df, member_col):
    return {
        frozenset(row[1])
        for row in df.groupBy("component").agg(F.collect_list(member_col)).collect()
    }


@pytest.mark.parametrize("cell_deg", [0.7, 2, 50])
def test_intersection_join_finds_each_pair_once_at_any_cell_size(spark, cell_deg):
    rng = random.Random(1)
    boxes = [
        (x, y, x + rng.randint(1, 4), y + rng.randint(1, 4))
        for x, y in product(range(-6, 6, 2), repeat=2)
    ]
    rows = [
        *((box_id, [[box(*bounds)]]) for box_id, bounds in enumerate(boxes)),
        (98, None),
        (99, []),
    ]
    left_df, right_df = (
        spark.createDataFrame(rows, f"{id_col} int, shape {SHAPE_TYPE}")
        for id_col in "ab"
    )
    expected = []
    for (i, a), (j, b) in product(enumerate(boxes), repeat=2):
        width, height = (
            min(a[axis + 2], b[axis + 2]) - max(a[axis], b[axis]) for axis in (0, 1)
        )
        if width >= 0 and height >= 0:
            expected.append((i, j, pytest.approx(width * height)))
    assert (
        collect_tuples(
            intersection_join(left_df, right_df, cell_deg=cell_deg).select(
                "a", "b", area("shape")
            )
        )
        == expected
    )


def test_intersection_join_splits_complex_polygon_into_parts_that_union_without_seams(
    spark,
):
    circle = close_ring(
        [(0.2 * math.cos(step / 50), 0.2 * math.sin(step / 50)) for step in range(314)]
    )
    inner_triangle = close_ring([(-0.1, -0.11), (0.13, -0.07), (0.01, 0.15)])
    left_df = spark.createDataFrame([(1, [[circle]])], f"a int, shape {SHAPE_TYPE}")
    right_df = spark.createDataFrame(
        [(1, [[inner_triangle]]), (2, [[box(-1, -1, 1, 1)]])],
        f"b int, shape {SHAPE_TYPE}",
    )
    intersections_df = intersection_join(left_df, right_df)
    assert intersections_df.count() > 20
    for (_, [[ring]]), expected_ring in zip(
        collect_tuples(union_by(intersections_df, ["b"])),
        (inner_triangle, circle),
        strict=True,
    ):
        assert sorted(ring[1:]) == sorted(expected_ring[1:])


def test_union_by_merges_hot_key_across_batches_and_tasks(spark):
    rectangle_expr = "array(array(array(array(x, 0D), array(x + 3, 0D), array(x + 3, 1D), array(x, 1D), array(x, 0D))))"
    hot_key_df = (
        spark.range(0, 40_000, 1, 2)
        .selectExpr("double(id % 20) AS x", "'hot' AS k", f"{rectangle_expr} AS shape")
        .drop("x")
    )
    other_keys_df = spark.createDataFrame(
        [(None, [[box(0, 0, 2, 2)]]), ("void", None)], f"k string, shape {SHAPE_TYPE}"
    )
    unions_df = union_by(hot_key_df.union(other_keys_df), ["k"]).select(
        "k", F.size("shape"), area("shape")
    )
    assert collect_tuples(unions_df) == [(None, 1, 4), ("hot", 1, 22), ("void", 0, 0)]


def test_layers_by_counts_overlap_depth_across_partitions(spark):
    rows = [(1, [[box(x, 0, x + 3, 1)]]) for x in range(30)]
    layers_df = layers_by(
        spark.createDataFrame(rows, f"k int, shape {SHAPE_TYPE}").repartition(2),
        ["k"],
        5,
    )
    assert collect_tuples(layers_df.select("depth", area("shape"))) == [
        (1, 32),
        (2, 30),
        (3, 28),
    ]


@pytest.mark.parametrize("zoom", [10, 8, 0])
def test_dissolve_leaves_no_seams_between_tiles(spark, zoom):
    hollow_square = [
        box(-2, -2, 2, -1),
        box(-2, 1, 2, 2),
        box(-2, -2, -1, 2),
        box(1, -2, 2, 2)[::-1],
    ]
    island = close_ring([(-0.6, 0.1), (0.7, -0.4), (0.1, 0.6)])
    corner_box = box(2, 2, 2.01, 2.01)
    tile_border_boxes = [box(-0.1, 5, 0, 5.2), box(0, 5.1, 0.1, 5.3)]
    rows = [
        ("m", [[ring]])
        for ring in (*hollow_square, island, corner_box, *tile_border_boxes)
    ] + [("none", None)]
    (dissolved,) = dissolve(
        spark.createDataFrame(rows, f"k string, shape {SHAPE_TYPE}"), ["k"], zoom
    ).collect()
    shape = shapes.parse_polygons(dissolved.geometry)
    shapes.assert_valid_geometry(shape)
    assert sorted([len(ring) - 1 for ring in rings] for rings in shape) == [
        [3],
        [4],
        [4, 4],
        [8],
    ]
    assert (dissolved.polygon_count, dissolved.hole_count) == (4, 1)
    assert dissolved.area_deg2 == pytest.approx(
        12.0401 + shapes.area([[island]]), rel=1e-12
    )


def test_only_connected_polygons_are_grouped_across_tiles(spark):
    border_crossing_boxes = [
        box(-0.1, 0.01 * row, 0.1, 0.01 * row + 0.005) for row in range(1, 21)
    ]
    rows = [
        ("m", [[ring]])
        for ring in (
            *border_crossing_boxes,
            box(0.2, 0.1, 0.3, 0.2),
            box(0, 0.3, 0.1, 0.31),
        )
    ]
    groups_df = group_polygons_across_tiles(
        spark.createDataFrame(rows, f"k string, shape {SHAPE_TYPE}"), ["k"]
    )
    group_sizes = collect_tuples(
        groups_df.groupBy("component").count(), "component IS NULL", "count"
    )
    assert group_sizes == [(False, 2)] * 20 + [(True, 2)]


def test_filter_intersecting_pairs_matches_intersection_join(spark):
    rng = random.Random(9)

    def create_triangles_df(id_col):
        triangle_specs = [
            (rng.randrange(9), rng.randrange(9), rng.choice([-3, 1, 2, 6]))
            for _ in range(40)
        ]
        rings = [
            close_ring([(x, y), (x + size, y), (x, y + size)])
            for x, y, size in triangle_specs
        ]
        rows = [
            *enumerate([[ring]] for ring in rings),
            (40, [[box(-9, -9, 20, 20), box(-1, -1, 7, 7)]]),
        ]
        return spark.createDataFrame(rows, f"{id_col} int, shape {SHAPE_TYPE}")

    left_df = create_triangles_df("a")
    right_df = create_triangles_df("b")
    expected = collect_tuples(
        intersection_join(left_df, right_df, cell_deg=5).select("a", "b")
    )
    assert (
        collect_tuples(
            filter_intersecting_pairs(
                find_candidate_pairs(left_df, right_df, cell_deg=5)
            )
        )
        == expected
        and 200 < len(expected) < 800
    )


def test_intersection_join_drops_redundant_vertices_and_excludes_shape_in_concavity(
    spark,
):
    concave_ring = close_ring(
        [(0, 0), (9, 0), (9, 9), (8, 9), (8, 4), (4, 4), (4, 9), (0, 9)]
    )
    redundant_vertex_ring = close_ring([(1, 1), (2, 1), (3, 1), (3, 3), (3, 3), (1, 3)])
    left_df = spark.createDataFrame([([[concave_ring]],)], f"shape {SHAPE_TYPE}")
    right_df = spark.createDataFrame(
        [(1, [[redundant_vertex_ring]]), (2, [[box(5, 5, 7, 7)]])],
        f"b int, shape {SHAPE_TYPE}",
    )
    columns = "b", "size(shape[0][0])", "xmin", "ymax"
    assert collect_tuples(
        intersection_join(left_df, right_df, cell_deg=20), *columns
    ) == [(1, 5, 1, 3)]


def test_point_in_polygon_join_matches_brute_force_across_many_cells(spark):
    star = close_ring(
        [
            ((2 + k % 2) * math.cos(k / 8), (2 + k % 2) * math.sin(k / 8))
            for k in range(50)
        ]
    )
    shape = [[star, box(-1, -1, 1, 0.5)]]
    points = generate_random_points(9, 500, 0, 0, 3)
    matched_df = point_in_polygon_join(
        create_points_df(spark, "a", points),
        spark.createDataFrame([(shape,)], f"shape {SHAPE_TYPE}"),
        0.4,
    )
    assert collect_tuples(matched_df, "a") == [
        (point_id,)
        for point_id, point in enumerate(points)
        if shapes.contains_point(shape, *point)
    ]


def test_dense_distance_join_distributes_colocated_pairs_across_tasks(spark):
    left_df, right_df = (
        create_points_df(spark, id_col, [(5.0, 5.0)] * 2000) for id_col in "ab"
    )
    pairs_df = distance_join(left_df, right_df, 400, 1200, dense=True)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000**2 and max(partition_sizes) < 0.6 * 2000**2


def test_distance_join_matches_brute_force_at_any_latitude(spark):
    points = (
        generate_random_points(1, 60, 0, 0, 0.01)
        + generate_random_points(2, 60, -170, 79.5, 0.02)
        + [(0.0, 0.0)] * 3
    )
    pairs_df = distance_join(
        create_points_df(spark, "a", points),
        create_points_df(spark, "b", [*points, (None, 1.0)]),
        500,
        300,
    )
    distances = {
        (i, j): haversine_metres(a, b)
        for (i, a), (j, b) in product(enumerate(points), repeat=2)
    }
    assert collect_tuples(pairs_df) == [
        (*pair, pytest.approx(distance_m))
        for pair, distance_m in distances.items()
        if distance_m <= 500
    ]


def test_distance_semi_join_returns_each_matching_centre_once(spark):
    centres = generate_random_points(7, 80, 5, 60, 0.02)
    points = generate_random_points(8, 6, 5, 60, 0.02) * 50
    matched_df = distance_semi_join(
        create_points_df(spark, "c", centres), create_points_df(spark, "p", points), 600
    )
    expected = [
        (c,)
        for c, centre in enumerate(centres)
        if any(haversine_metres(centre, point) <= 600 for point in points)
    ]
    assert (
        0 < len(expected) < len(centres) and collect_tuples(matched_df, "c") == expected
    )


@pytest.mark.parametrize(
    "points",
    [
        generate_random_points(3, 150, 10, 50, 0.3)
        + [(10.0, 50.0)] * 80
        + [(179.9, 0.0), (-30.0, -79.0)],
        [(5.0, 5.0), (6.0, 6.0)],
        [],
    ],
    ids=["crowded", "too few", "none"],
)
def test_knn_join_matches_brute_force_at_any_distance(spark, points):
    centres = (
        generate_random_points(4, 40, 10, 50, 0.4)
        + generate_random_points(5, 20, 0, 0, 79)
        + [(10.0, 50.0), (-179.9, 0.0), (150.0, -79.0)]
    )
    neighbours_df = knn_join(
        create_points_df(spark, "c", centres),
        create_points_df(spark, "p", points),
        "c",
        "p",
        3,
    )
    expected = [
        (centre_id, rank, point_id)
        for centre_id, centre in enumerate(centres)
        for rank, point_id in enumerate(
            sorted(
                range(len(points)), key=lambda p: haversine_metres(centre, points[p])
            )[:3],
            1,
        )
    ]
    assert collect_tuples(neighbours_df, "c", "nearness", "p") == expected


def test_cluster_by_distance_matches_brute_force(spark):
    chain = [(1 + step * 0.0035, 0.0) for step in range(60)]
    points = generate_random_points(6, 150, 20, -60, 0.03) + chain + [chain[9]] * 100
    expected = shapes.find_connected_components(
        range(len(points)), lambda a, b: haversine_metres(points[a], points[b]) <= 400
    )
    assert (
        collect_components(
            cluster_by_distance(create_points_df(spark, "id", points), 400), "id"
        )
        == expected
    )


def test_connected_components_handles_long_chain_and_hub_with_small_chunks(spark):
    edges = [
        *pairwise(range(2000)),
        *((5000, leaf) for leaf in range(5001, 6000)),
        (7000, 7000),
        (7002, 7001),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8, "b")
    expected = {
        frozenset(nodes)
        for nodes in (range(2000), range(5000, 6000), [7000], [7001, 7002])
    }
    assert (
        collect_components(connected_components(edges_df, edges_per_chunk=64), "node")
        == expected
    )


def test_running_total_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values_by_key = {None: [1, None, 2], "hot": list(range(500)), "small": [5]}
    rows = [
        (key, position, value)
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    totals_df = running_total(
        spark.createDataFrame(rows, "k string, o int, v int"),
        ["k"],
        ["o"],
        "v",
        "total",
    )
    expected = [
        total
        for values in values_by_key.values()
        for total in accumulate(value or 0 for value in values)
    ]
    assert [row[2] for row in collect_tuples(totals_df, "k", "o", "total")] == expected


def test_join_on_prefix_matches_literally(spark):
    names_df = spark.createDataFrame(
        [("Port A",), ("port a",), ("",), (None,)], "name string"
    )
    prefixes_df = spark.createDataFrame(
        [("Port",), ("Port A",), ("P_rt",), ("",)], "prefix string"
    )
    expected = [
        ("", ""),
        ("Port A", ""),
        ("Port A", "Port"),
        ("Port A", "Port A"),
        ("port a", ""),
    ]
    assert (
        collect_tuples(join_on_prefix(names_df, prefixes_df, "name", "prefix"))
        == expected
    )


@pytest.mark.parametrize(
    "threshold, is_broadcast", [("10MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, configure, capsys, threshold, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    spark.range(10**9).join(
        materialize_lookup(spark.range(1000), "numbers"), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 8000, -1, id) AS k")
    lookup_df = (
        skewed_df.groupBy("k").count().withColumn("copy", F.explode(F.lit([1, 2])))
    )
    joined_df = salted_join(skewed_df, lookup_df, "k", "count")
    assert collect_tuples(joined_df, "id", "copy") == [
        (row_id, copy) for row_id in range(9000) for copy in (1, 2)
    ]
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9000
    )
