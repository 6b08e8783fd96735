"""Test shuffle volume and scratch disk usage of joins and long-running jobs."""

import time
from pathlib import Path
from swimshed.operators.spatial_join import (
    ShapeIndex,
    find_candidate_pairs,
    filter_intersecting_pairs,
)
from swimshed.plans.census import select_listed_tracts
from swimshed.sources.schemas import SHAPE_TYPE
from swimshed.workspace import (
    job_stage,
    materialize,
    scratch_path,
    repartition_if_few_files,
)
from tests import town
from tests.shapes import box
from tests.support import create_input_df, collect_tuples
from tests.traffic import shuffled


def test_large_overlay_does_not_shuffle_candidate_pairs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (shape_id, [[box(0.01, 0.01, 0.02 + shape_id / 1000, 0.02)]])
        for shape_id in range(50)
    ]
    left, right = (
        spark.createDataFrame(rows, f"{name} int, shape {SHAPE_TYPE}") for name in "ab"
    )
    with shuffled(spark) as shuffle_metrics:
        assert (
            filter_intersecting_pairs(find_candidate_pairs(left, right)).count() == 2500
        )
    assert shuffle_metrics.most_rows <= 50


def test_job_stage_cleans_up_scratch_tables_and_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with job_stage(spark):
        scratch_dir = Path(scratch_path(spark, "here").removeprefix("file:")).parent
        assert (
            len(materialize(spark.range(100).repartition(4, "id"), "numbers").collect())
            == 100
        )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not scratch_dir.exists() and not list_shuffle_files() - initial_files


def test_metro_lookup_does_not_shuffle_tracts(spark):
    tracts = create_input_df(
        spark,
        "tract_shapes",
        town.make_tract_tables([(box(0, 0, 1, 1), 1, 1)] * 200)["tract_shapes"],
    )
    counties, metros = (
        create_input_df(spark, name, town.TABLES[name])
        for name in ("county_metro", "metros")
    )
    # Round-trip through an RDD to drop size statistics, simulating derived tables of unknown size.
    tracts, counties = (df.rdd.toDF(df.schema) for df in (tracts, counties))
    with shuffled(spark) as shuffle_metrics:
        assert select_listed_tracts(tracts, counties, metros).count() == 200
    assert shuffle_metrics.most_rows < 200


def test_shape_index_shuffles_only_queried_cells(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "5k")
    corners = [(0.01 + x / 10, 0.01 + y / 10) for x in range(30) for y in range(30)]
    rows = [
        (shape_id, [[box(x, y, x + 0.05, y + 0.05)]])
        for shape_id, (x, y) in enumerate(corners)
    ]
    index = ShapeIndex(spark.createDataFrame(rows, f"tract int, shape {SHAPE_TYPE}"))
    with shuffled(spark) as shuffle_metrics:
        pairs = index.candidates(
            spark.createDataFrame(rows[:1], f"catchment int, shape {SHAPE_TYPE}")
        )
        assert collect_tuples(filter_intersecting_pairs(pairs)) == [(0, 0)]
    assert shuffle_metrics.most_rows < 100


def test_large_table_with_one_file_per_core_is_not_repartitioned(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = materialize(
        spark.range(0, 100_000, 1, spark.sparkContext.defaultParallelism), "numbers"
    )
    with shuffled(spark) as shuffle_metrics:
        repartition_if_few_files(df, "id").write.format("noop").mode("append").save()
    assert shuffle_metrics.bytes == 0
