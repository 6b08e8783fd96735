"""Test each streaming job with out-of-order input, one mid-batch failure and a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swimshed.dataset import Dataset
from swimshed.operators.spatial_join import ShapeIndex, filter_intersecting_pairs
from swimshed.plans.report import METRIC_COLUMNS
from swimshed.queries.coverage import metro_coverage
from swimshed.sources.schemas import INPUT_SCHEMAS, SHAPE_TYPE
from swimshed.sources.tables import Table
from swimshed.streaming.catchment_ingest import CatchmentIngest
from swimshed.streaming.job import read_parquet_stream
from swimshed.streaming.metro_coverage import MetroCoverage
from swimshed.streaming.pool_routing import PoolRouting
from swimshed.streaming.routing_progress import RoutingProgress
from swimshed.streaming.tract_access import TractAccess
from swimshed.workspace import scratch_path, scratch_scope
from tests import town
from tests.shapes import box
from tests.support import (
    create_arrow_table,
    create_input_df,
    collect_tuples,
    write_input_tables,
)

CATCHMENTS = town.TABLES["catchments"]
OUT_OF_ORDER_BATCHES = [CATCHMENTS[0::2], CATCHMENTS[1::2]]


@pytest.fixture
def data(spark, town_dir):
    return Dataset(spark, town_dir)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    original_commit, failures = Table.commit, []

    def fail_after_first_write_of_second_batch(table, df, number):
        original_commit(table, df, number)
        if number == 1 and not failures:
            failures.append(number)
            raise OSError("made-up failure")

    def run_batches(job, table_name, batches):
        input_dir = tmp_path / "inbox"
        schema = INPUT_SCHEMAS[table_name]
        input_dir.mkdir()
        stream = read_parquet_stream(spark, str(input_dir), schema)
        pq.write_table(
            create_arrow_table(schema, batches[0]), input_dir / "first.parquet"
        )
        job.start(stream).awaitTermination()
        pq.write_table(
            create_arrow_table(schema, batches[1]), input_dir / "second.parquet"
        )
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job.start(stream).awaitTermination()
        job.start(stream).awaitTermination()

    monkeypatch.setattr(Table, "commit", fail_after_first_write_of_second_batch)
    return run_batches


def test_ingest_stores_each_feature_once(data, feed, tmp_path):
    job = CatchmentIngest(data.metros, str(tmp_path / "out"))
    feed(job, "catchments", OUT_OF_ORDER_BATCHES)
    assert collect_tuples(job.features.read(), "pool_name") == [
        ("",),
        ("p1",),
        ("p2",),
        ("p3",),
        ("p4",),
        ("p5",),
        ("p6",),
    ]
    assert collect_tuples(job.quarantine.read(), "catchment_id", "reason") == [
        (5, "no_shape"),
        (10, "unlisted_metro"),
    ]


def test_tract_access_counts_distinct_names_and_includes_late_rows(
    data, feed, tmp_path
):
    job = TractAccess(data.metros, data.outlines, str(tmp_path / "out"))
    feed(job, "catchments", OUT_OF_ORDER_BATCHES)
    assert collect_tuples(
        job.access.read(), "geoid", "club_count", "pool_count", "hour(first_reached_at)"
    ) == [
        ("t1", 2, 2, 0),
        ("t2", 1, 2, 1),
        ("t3", 2, 2, 0),
        ("t4", 2, 2, 0),
        ("t5", 1, 1, 5),
        ("t6", 1, 2, 1),
    ]


def test_metro_coverage_matches_batch_result_when_utm_zone_changes(
    spark, feed, tmp_path
):
    far_east_bounds = 4_000_000, 0, 4_001_000, 1000
    late_row = town.make_catchment_row(11, "ñeta", "W", "far", far_east_bounds)
    tract = (
        "USfar",
        "far",
        "06",
        "003",
        "State",
        1,
        0,
        [[town.square(*far_east_bounds)]],
    )
    tables = {
        "catchments": [*CATCHMENTS, late_row],
        "tract_shapes": [*town.TABLES["tract_shapes"], tract],
    }
    data = Dataset(
        spark, write_input_tables(tmp_path / "data", **{**town.TABLES, **tables})
    )
    job = MetroCoverage(data.metros, data.tracts, str(tmp_path / "out"))
    feed(job, "catchments", [CATCHMENTS[1:], [CATCHMENTS[0], late_row]])
    expected = collect_tuples(
        metro_coverage(spark, data.data_dir), "metro_key", *METRIC_COLUMNS
    )
    assert collect_tuples(job.figures.read(), "metro_key", *METRIC_COLUMNS) == expected
    assert collect_tuples(job.figures.read(), "metro_key", "feature_count") == [
        ("alpha bay", 7),
        ("ñeta", 3),
    ]


def test_late_row_reassigns_pool_to_earlier_hourly_window(data, feed, tmp_path):
    job = RoutingProgress(data.pools, str(tmp_path / "out"))
    feed(job, "catchments", OUT_OF_ORDER_BATCHES)
    alpha_progress = job.progress.read().filter("metro_key = 'alpha bay'")
    assert collect_tuples(
        alpha_progress,
        "hour(hour_start)",
        "feature_count",
        "new_pools",
        "pools_done",
        "pools_listed",
    ) == [
        (0, 2, 2, 2, 2),
        (1, 2, 2, 4, 2),
        (3, 1, 1, 5, 2),
        (5, 1, 1, 6, 2),
        (7, 1, 0, 6, 2),
    ]


def test_each_pool_is_routed_once(data, feed, tmp_path):
    job = PoolRouting(data.metros, data.network, str(tmp_path / "out"))
    facilities = town.TABLES["facilities"]
    feed(job, "facilities", [facilities[0::2], facilities[1::2]])
    assert collect_tuples(job.reached.read(), "facility_id", "stop_id") == [
        (2, "east"),
        (2, "west"),
        (3, "east"),
    ]
    summary = collect_tuples(
        job.pools.read(),
        "facility_id",
        "stop_count",
        "walk_stops",
        "direct_stops",
        "transfer_stops",
    )
    assert summary == [
        (1, 0, 0, 0, 0),
        (2, 2, 1, 1, 0),
        (3, 1, 1, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def corrupt_files(files):
    """Overwrite files with invalid bytes so that any job reading them fails."""
    assert [file.write_bytes(b"spoilt on purpose") for file in files]


@pytest.mark.parametrize("kind", [MetroCoverage, TractAccess, RoutingProgress])
def test_batch_reads_state_only_for_affected_metros(spark, data, tmp_path, kind):
    inputs = (data.pools,) if kind is RoutingProgress else (data.metros, data.tracts)
    job = kind(*inputs, str(tmp_path))
    job.apply(job.changes(data.table("catchments")), 0)
    corrupt_files(tmp_path.rglob("*=alpha+bay/*.parquet"))
    late_row = town.make_catchment_row(11, "ñeta", "W", "late", (3600, 100, 3700, 200))
    job.apply(job.changes(create_input_df(spark, "catchments", [late_row])), 1)
    assert len(list(tmp_path.glob("*/commit=0000000001-*"))) == 2


def test_shape_index_prunes_region_partitions(spark):
    def create_squares_df(id_column, *west_edges):
        rows = [(west, [[box(west, 1, west + 0.2, 1.2)]]) for west in west_edges]
        return spark.createDataFrame(rows, f"{id_column} int, shape {SHAPE_TYPE}")

    with scratch_scope(spark):
        index = ShapeIndex(create_squares_df("tract", 1, -50))
        corrupt_files(
            Path(scratch_path(spark, "here").removeprefix("file:")).parent.rglob(
                "region=-*/*.parquet"
            )
        )
        assert collect_tuples(
            filter_intersecting_pairs(
                index.candidates(create_squares_df("catchment", 1, 90))
            )
        ) == [(1, 1)]
