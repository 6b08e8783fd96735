from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swimshed.functions import estimates, geometry, gtfs, labels, projection
from swimshed.operators.reproject import assign_srid, to_wgs84
from swimshed.sources.schemas import SHAPE_TYPE
from tests.shapes import box, close_ring

MULTIPOLYGON_WITH_HOLE = [
    [box(0, 0, 10, 10)[::-1], box(1, 1, 3, 3)[::-1]],
    [box(20, 0, 22, 2)],
]


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema)
            .coalesce(1)
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_measures_ignore_ring_orientation_and_handle_null_or_empty_shapes(evaluate):
    functions = (
        geometry.polygon_count,
        geometry.hole_count,
        geometry.vertex_count,
        geometry.area,
        geometry.perimeter,
    )
    measures = F.struct(
        *(measure("s") for measure in (*functions, geometry.bounds, geometry.centroid))
    )
    result, *empty_results = evaluate(
        measures, f"s {SHAPE_TYPE}", MULTIPOLYGON_WITH_HOLE, None, [], [[]], [[[]]]
    )
    assert result[:6] == (2, 1, 15, 100, 56, (0, 0, 22, 10))
    assert tuple(result[6]) == pytest.approx((5.76, 4.96))
    assert empty_results == [(0, 0, 0, 0, 0, (None,) * 4, (None,) * 2)] * 4


def test_geojson_is_parsed_regardless_of_formatting(evaluate):
    geojson_strings = [
        '{ "coordinates" : [[[0,0],[1,0],[1e0,1],[0,1],[0,0]]],\n"type":"Polygon"}',
        '{"type":"MultiPolygon","coordinates":[]}',
        '{"type":"Polygon","coordinates":[]}',
        None,
    ]
    assert evaluate(geometry.shape_from_geojson("t"), "t string", *geojson_strings) == [
        [[box(0, 0, 1, 1)]],
        [],
        [],
        [],
    ]


def test_covers_point_includes_boundaries_and_excludes_holes(spark):
    shape = [*MULTIPOLYGON_WITH_HOLE, [close_ring([(30, 0), (34, 0), (32, 2)])]]
    inside = [
        (5, 5),
        (0, 0),
        (10, 4),
        (5, 10),
        (1, 2),
        (3, 3),
        (21, 1),
        (0.5, 1),
        (31, 1),
        (32, 2),
    ]
    outside = [(2, 2), (-1, 0), (15, 0), (15, 2), (11, 10), (31, 2), (10, 11)]
    rows = [(shape, float(x), float(y)) for x, y in inside + outside]
    points = spark.createDataFrame(
        rows, f"s {SHAPE_TYPE}, x double, y double"
    ).withColumn("s", geometry.extract_edges("s"))
    covered = [
        row[0] for row in points.select(geometry.covers_point("s", "x", "y")).collect()
    ]
    assert covered == [True] * len(inside) + [False] * len(outside)


def test_utm_zones(evaluate):
    points = (
        (-119.79, 36.74),
        (-122.68, 45.52),
        (151.2, -33.9),
        (0.0, 0.0),
        (180.0, 1.0),
    )
    zones = evaluate(projection.utm_srid("x", "y"), "x double, y double", *points)
    assert zones == [32611, 32610, 32756, 32631, 32660]


def test_northing_on_central_meridian_equals_scaled_meridian_arc(evaluate):
    latitudes = np.linspace(0, np.radians(45), 200_001)
    eccentricity_sq = 0.0066943799901413165
    arc = np.trapezoid(
        6378137
        * (1 - eccentricity_sq)
        / (1 - eccentricity_sq * np.sin(latitudes) ** 2) ** 1.5,
        latitudes,
    )
    rows = ([[[[-117.0, 45.0]]]], 32611), ([[[[-117.0, -45.0]]]], 32711)
    projected = evaluate(
        projection.to_utm("s", "srid"), f"s {SHAPE_TYPE}, srid int", *rows
    )
    assert np.ravel(projected) == pytest.approx(
        [500_000, 0.9996 * arc, 500_000, 1e7 - 0.9996 * arc], abs=1e-4
    )


def test_projection_round_trip_stays_within_a_micrometre_far_outside_the_zone(spark):
    ring = [
        [3.0 + lon_offset, float(lat)]
        for lon_offset in (-12, -3, 0.1, 9)
        for lat in (-80, -33, 0, 12, 80)
    ]
    shapes = spark.createDataFrame(
        [([[ring]], 32631), ([[ring]], 32731)], f"shape {SHAPE_TYPE}, srid int"
    )
    for row in to_wgs84(
        shapes.withColumn("shape", projection.to_utm("shape", "srid"))
    ).collect():
        assert row.srid == 4326
        assert np.ravel(row.shape) == pytest.approx(np.ravel(ring), abs=1e-11)


def test_unsupported_coordinate_systems_are_rejected(spark):
    shapes = spark.createDataFrame(
        [(MULTIPOLYGON_WITH_HOLE, 3857)], f"shape {SHAPE_TYPE}, srid int"
    )
    with pytest.raises(PySparkException, match="unsupported coordinate system 3857"):
        to_wgs84(shapes).collect()
    with pytest.raises(PySparkException, match="cannot relabel"):
        assign_srid(shapes, 4326).collect()


def test_apportion_by_area_rounds_half_to_even_and_caps_at_total(evaluate):
    rows = (
        (1, 1.0, 2),
        (3, 1.0, 2),
        (5, 1.0, 2),
        (5, 9.0, 2),
        (5, 0.0, 0),
        (None, 1.0, 2),
        (None, 1.0, 0),
    )
    apportioned = evaluate(
        estimates.apportion_by_area("n", "area", "land"),
        "n long, area double, land long",
        *rows,
    )
    assert apportioned == [0, 2, 2, 5, 5, None, None]


def test_round_two_decimals_matches_numpy_near_ties(evaluate):
    values = np.arange(5, 20_000, 10) / 1000
    assert (
        evaluate(estimates.round_two_decimals("v"), "v double", *values.tolist())
        == values.round(2).tolist()
    )


def test_metro_short_names(evaluate):
    rows = [
        ("k", "Alpha-Beta, AA", None),
        ("éTÉ falls", "Été, BB", None),
        ("k", "Gamma, AA-BB", None),
    ]
    rows.append(("k", "Overridden-Name", ""))
    names = evaluate(
        labels.metro_short_name("k", "t", "o"), "k string, t string, o string", *rows
    )
    assert names == ["Alpha", "Été falls", "Gamma, AA", ""]


def test_gtfs_time_parsing_and_range_filter(evaluate):
    valid = {"18:05:09": 65109, " 8:05:00": 29100, "25:10:00  ": 90600, "00:00:00": 0}
    # Synthetic test data: intentionally malformed times.
    malformed = [
        "18:75:00",
        "18:05",
        "n/a",
        "",
        None,
        "6:00:00 PM",
        "18:00:00\n",
        "\t8:00:00",
        "118:00:00",
        "١٨:00:00",
    ]
    assert evaluate(gtfs.parse_time_seconds("t"), "t string", *valid, *malformed) == [
        *valid.values()
    ] + [None] * len(malformed)
    assert evaluate(
        gtfs.may_be_in_time_range("t", 29100, 65109), "t string", *valid
    ) == [True, True, False, False]


def test_gtfs_date_parsing(evaluate):
    # Synthetic test data: all but the first date are intentionally invalid.
    date_strings = (
        "20240229",
        "20250229",
        "20250631",
        "2025-06-30",
        "2025063",
        " 20250630",
        "20251301",
        None,
    )
    assert (
        evaluate(gtfs.parse_date("t"), "t string", *date_strings)
        == [date(2024, 2, 29)] + [None] * 7
    )
