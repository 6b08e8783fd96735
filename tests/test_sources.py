"""Test readers against hand-written files and writers against the standard library's parsers."""

import csv
import json
import logging
import struct
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from swimshed.jobs import ingest
from swimshed.plans.audits import build_feed_inventory
from swimshed.sources.conversion import UNREADABLE_COLUMN
from swimshed.sources.gtfs import Feeds, read_feeds
from swimshed.sources.schemas import SHAPE_TYPE, TRACT_DEMOGRAPHICS_SCHEMA, to_ddl
from swimshed.sources.shapefile import read_shapefiles
from swimshed.sources.tables import read_table
from tests.shapes import box, point_geojson
from tests.support import collect_tuples

NAME_SCHEMA = {"id": "bigint", "name": "string"}
EDGE_CASE_NAMES = [
    'a,"b"',
    " outer ",
    "two\nlines",
    "crlf\r\nend",
    "cr\r",
    "a\\b\\",
    "泳 é 😀",
    "#1",
    "007",
    "",
    None,
]


@pytest.fixture
def odd_rows(spark, configure):
    """Return sorted edge-case rows that span multiple files when written."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.createDataFrame(
        list(enumerate(EDGE_CASE_NAMES * 3, 1)), to_ddl(NAME_SCHEMA)
    ).orderBy("id")


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_feature_collection(*properties, **members):
    features = [
        {"geometry": json.loads(point_geojson(1.5, 2.5)), "properties": values}
        for values in properties
    ]
    return json.dumps(
        {"features": features, "type": "FeatureCollection", **members},
        indent=1,
        ensure_ascii=False,
    )


def test_pools_without_ids_are_numbered_in_file_order(spark, tmp_path):
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}}
    text = make_feature_collection(
        {"NAME": "Z, AA", "pool_name": "é"}, {"pool_name": "a", "NAME": None}, crs=crs
    )
    write(tmp_path / "pools.geojson", "\ufeff" + text)
    pools = ingest.ingest_facilities(
        spark, str(tmp_path / "pools.geojson"), str(tmp_path / "table")
    )
    expected = [(1, "Z, AA", "é", 4326), (2, None, "a", 4326)]
    assert (
        collect_tuples(pools, "facility_id", "metro_name", "pool_name", "srid")
        == expected
    )


def test_ingest_facilities_preserves_existing_ids_and_fills_missing_ids(
    spark, tmp_path
):
    write(
        tmp_path / "pools.geojson",
        make_feature_collection(
            *({"facility_id": n, "pool_name": str(n)} for n in (700, None, 900))
        ),
    )
    pools = ingest.ingest_facilities(
        spark, str(tmp_path / "pools.geojson"), str(tmp_path / "table")
    )
    assert collect_tuples(pools, "facility_id", "pool_name") == [
        (700, "700"),
        (900, "900"),
        (901, "None"),
    ]


def test_census_sentinel_values_become_nulls(spark, tmp_path):
    records = [
        "01,,7,1,1,1,1,1,1,1,0,-666666666",
        "02,,8,1,1,1,1,1,1,1,0,0",
        "03,,7,,1,1,1,1,1,1,-1,250001",
    ]
    write(
        tmp_path / "raw.csv", "\n".join([",".join(TRACT_DEMOGRAPHICS_SCHEMA), *records])
    )
    stored_df = ingest.ingest_demographics(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "table")
    )
    columns = (
        "geoidfq",
        "population_hispanic_latino",
        "median_household_income",
        "races_add_up",
    )
    assert collect_tuples(stored_df, *columns) == [
        ("01", 0, None, True),
        ("02", 0, 0, False),
        ("03", None, 250_001, None),
    ]


def test_projected_shapes_are_stored_in_degrees(spark, tmp_path):
    rows = [
        (32631, [[box(500_000, 0, 500_001, 1)]]),
        (32719, [[box(500_000, 10**7, 500_001, 10**7 + 1)]]),
    ]
    stored_df = ingest.ingest_projected_shapes(
        spark.createDataFrame(rows, f"srid int, shape {SHAPE_TYPE}"), str(tmp_path)
    )
    corner_exprs = (f"round(shape[0][0][0][{axis}], 9)" for axis in (0, 1))
    assert collect_tuples(stored_df, "source_srid", "srid", *corner_exprs) == [
        (32631, 4326, 3, 0),
        (32719, 4326, -69, 0),
    ]


def test_ingest_catchments_reads_all_geojson_files_for_listed_metros(spark, tmp_path):
    names = [
        "ñ a/_lead.geojson",
        "ñ a/.dot: 50%.geojson",
        "b/x.geojson",
        "unlisted/y.geojson",
    ]
    for index, name in enumerate(names):
        write(
            tmp_path / "raw" / name,
            make_feature_collection(
                {"pool_name": name}, {"lat": index, "pool_name": None}
            ),
        )
    write(tmp_path / "raw/b/notes.txt", "no features")
    write(
        tmp_path / "raw/b/deeper.geojson/z.geojson",
        make_feature_collection({"pool_name": "nested"}),
    )
    (tmp_path / "raw/empty").mkdir()
    metros = spark.createDataFrame(
        [("ñ a",), ("b",), ("empty",), ("missing",)], "metro_key string"
    )
    catchments = ingest.ingest_catchments(
        spark, str(tmp_path / "raw"), str(tmp_path / "table"), metros
    )
    assert collect_tuples(
        catchments.filter("written_at IS NOT NULL"),
        "catchment_id",
        "metro_key",
        "pool_name",
        "lat",
    ) == [
        (1, "b", "b/x.geojson", None),
        (2, "b", None, 2),
        (3, "ñ a", "ñ a/.dot: 50%.geojson", None),
        (4, "ñ a", None, 1),
        (5, "ñ a", "ñ a/_lead.geojson", None),
        (6, "ñ a", None, 0),
    ]


def test_ingest_crosswalk_preserves_leading_zeros_and_quarantines_malformed_rows(
    spark, tmp_path
):
    # Synthetic rows: a valid county, a short FIPS code, an extra field and a footnote.
    county = '00100,,,"A, B",Metro,,,County,State,06,019,Central'
    lines = [
        "a,b,c,d,e,f,g,h,i,j,k,l",
        county,
        county.replace("06", "6"),
        f"{county},surplus",
        "Note: invented",
    ]
    write(tmp_path / "raw.csv", "\r\n".join(lines))
    counties = ingest.ingest_crosswalk(
        spark, *(str(tmp_path / name) for name in ("raw.csv", "table", "aside"))
    )
    columns = (
        "cbsa_code",
        "cbsa_title",
        "statefp",
        "countyfp",
        "central_outlying_county",
    )
    assert collect_tuples(counties, *columns) == [
        ("00100", "A, B", "06", "019", "Central")
    ]
    assert (
        read_table(spark, str(tmp_path / "aside"), {"cbsa_code": "string"}).count() == 3
    )


def test_gtfs_columns_are_matched_by_each_file_header(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "200")
    stop_time_rows = "".join(f"{sequence},t_id,  8:00:00\n" for sequence in range(60))
    write(
        tmp_path / "st é+/07/stop_times.txt",
        "stop_sequence,trip_id,arrival_time\n" + stop_time_rows,
    )
    write(
        tmp_path / "st é+/07/stops.txt",
        '\ufeff"stop_name", stop_id,zone,stop_lat\r\n"A, ""1""",007,z,1.5\r\n',
    )
    write(
        tmp_path / "b/_feed/stops.txt",
        'stop_lon,stop_id,stop_name\n2.5,s,"two\nlines"\n,,\n',
    )
    write(
        tmp_path / "b/_feed/calendar_dates.txt",
        "date,exception_type,service_id\n20250402,1,x",
    )
    write(tmp_path / "b/stops.txt", "stop_id\nnot in a feed\n")
    feeds = Feeds(
        *(table.drop(UNREADABLE_COLUMN) for table in read_feeds(spark, str(tmp_path)))
    )
    assert collect_tuples(feeds.stops) == [
        ("b", "_feed", None, None, None, None),
        ("b", "_feed", "s", "two\nlines", None, 2.5),
        ("st é+", "07", "007", 'A, "1"', 1.5, None),
    ]
    assert collect_tuples(feeds.stop_times) == [
        ("st é+", "07", "t_id", "  8:00:00", None, None, n) for n in range(60)
    ]
    assert collect_tuples(feeds.calendar_dates) == [("b", "_feed", "x", "20250402", 1)]
    assert feeds.calendar.count() == 0


def make_stops_csv(**names):
    return "stop_id,stop_name,stop_lat\n" + "".join(
        f"s{n},{names.get(f's{n}', 'Stop')},1.5\n" for n in range(100)
    )


def test_only_multiline_csv_files_are_read_in_a_single_partition(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    write(
        tmp_path / "m/broken é/stops.txt", make_stops_csv(s1='"two ""whole""\nlines"')
    )
    write(tmp_path / "m/plain/stops.txt", make_stops_csv(s1='5" Pipe', s2='"A, B"'))
    stops = read_feeds(spark, str(tmp_path)).stops.withColumn(
        "task", F.spark_partition_id()
    )
    feed_stats = stops.groupBy("feed_id").agg(
        F.count("stop_lat"), F.count_distinct("task") > 1
    )
    assert collect_tuples(feed_stats) == [
        ("broken é", 100, False),
        ("plain", 100, True),
    ]


def test_ingested_feeds_preserve_unparseable_values_and_appear_in_inventory(
    spark, tmp_path, caplog
):
    write(
        tmp_path / "raw/m/f/stops.txt",
        "stop_id,stop_lat,stop_lon\n9,north, \n10,1.5,2\n10,1.5,2\n",
    )
    with caplog.at_level(logging.WARNING, "swimshed"):
        feeds = ingest.ingest_feeds(spark, str(tmp_path / "raw"), str(tmp_path))
    assert collect_tuples(build_feed_inventory(feeds)) == [
        ("m", "f", "stops.txt", 3, 2, 7, "10", "9")
    ]
    stored_df = read_table(
        spark, str(tmp_path / "gtfs_stops.parquet"), {UNREADABLE_COLUMN: "string"}
    )
    assert (
        collect_tuples(stored_df.dropna()) == [("stop_lat=north",)]
        and "1 rows have values of the wrong type" in caplog.text
    )


def write_shapefile(stem, records, row_count=None):
    """Write (name, number, rings) records as a shapefile. `row_count` limits only the DBF rows."""
    contents = []
    for _, _, rings in records:
        coordinates = [value for ring in rings for point in ring for value in point]
        ring_offsets = [0, *accumulate(map(len, rings))][:-1]
        struct_format = f"<i32x{len(rings) + 2}i{len(coordinates)}d"
        polygon = struct.pack(
            struct_format,
            5,
            len(rings),
            len(coordinates) // 2,
            *ring_offsets,
            *coordinates,
        )
        contents.append(polygon if rings else struct.pack("<i", 0))
    offsets = accumulate((len(content) + 8 for content in contents), initial=100)
    bodies = {
        ".shp": [
            struct.pack(">2i", number, len(content) // 2) + content
            for number, content in enumerate(contents, 1)
        ],
        ".shx": [
            struct.pack(">2i", offset // 2, len(content) // 2)
            for offset, content in zip(offsets, contents)
        ],
    }
    for suffix, parts in bodies.items():
        body = b"".join(parts)
        stem.with_suffix(suffix).write_bytes(
            struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body
        )
    widths = {
        b"GEOID": 8,
        b"ALAND": 6,
        b"GEOIDFQ": 1,
        b"STATEFP": 1,
        b"COUNTYFP": 1,
        b"STATE_NAME": 1,
        b"AWATER": 1,
    }
    rows = [
        b" " + name.encode().ljust(8) + number.encode().rjust(6) + b"    *"
        for name, number, _ in records
    ]
    rows = rows[:row_count]
    fields = b"".join(
        struct.pack("11sc4xB15x", name, b"C", width) for name, width in widths.items()
    )
    header = (
        struct.pack(
            "<B3xIHH20x", 3, len(rows), 33 + len(fields), 1 + sum(widths.values())
        )
        + fields
        + b"\r"
    )
    stem.with_suffix(".dbf").write_bytes(header + b"".join(rows))


LAND = box(0, 0, 9, 9)[::-1]
LAKE = box(1, 1, 8, 8)
ISLAND = box(2, 2, 7, 7)[::-1]
POND = box(3, 3, 4, 4)
SHAPEFILE_RECORDS = [
    ("06é", "12", [POND, LAND, ISLAND, LAKE]),
    ("07", "", []),
    ("08", "0", [LAND]),
]
ATTRIBUTE_SCHEMA = {"geoid": "string", "aland": "bigint"}


@pytest.mark.parametrize("records_per_range", [1, 1000])
def test_shapefile_holes_are_assigned_to_enclosing_shells(
    spark, tmp_path, records_per_range
):
    write_shapefile(tmp_path / "my tracts", SHAPEFILE_RECORDS)
    assert collect_tuples(
        read_shapefiles(spark, str(tmp_path), ATTRIBUTE_SCHEMA, records_per_range).drop(
            UNREADABLE_COLUMN
        )
    ) == [
        ("06é", 12, [[LAND, LAKE], [ISLAND, POND]]),
        ("07", None, None),
        ("08", 0, [[LAND]]),
    ]


def test_ingest_tract_shapes_preserves_unparseable_values(spark, tmp_path):
    write_shapefile(tmp_path / "tracts", SHAPEFILE_RECORDS)
    stored_df = ingest.ingest_tract_shapes(
        spark, str(tmp_path / "tracts.shp"), str(tmp_path / "table")
    )
    assert collect_tuples(stored_df, "geoid", "aland", "awater") == [
        ("06é", 12, None),
        ("07", None, None),
        ("08", 0, None),
    ]
    assert (
        collect_tuples(
            read_table(spark, str(tmp_path / "table"), {UNREADABLE_COLUMN: "string"})
        )
        == [("awater=*",)] * 3
    )


@pytest.mark.parametrize("suffix", [".shp", ".shx", ".dbf"])
def test_truncated_shapefile_is_rejected(spark, tmp_path, suffix):
    write_shapefile(tmp_path / "tracts", SHAPEFILE_RECORDS)
    file = tmp_path / f"tracts{suffix}"
    file.write_bytes(file.read_bytes()[:-8])
    with pytest.raises(Exception, match="truncated"):
        read_shapefiles(spark, str(tmp_path), ATTRIBUTE_SCHEMA).collect()


def test_shapefile_with_mismatched_record_counts_is_rejected(spark, tmp_path):
    write_shapefile(tmp_path / "tracts", SHAPEFILE_RECORDS, row_count=2)
    with pytest.raises(Exception, match="unequal record counts"):
        read_shapefiles(spark, str(tmp_path / "tracts.shp"), ATTRIBUTE_SCHEMA).collect()
