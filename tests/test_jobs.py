"""Test jobs end to end, from input paths to output files, including stops and restarts."""

import csv
import json
import logging
from dataclasses import replace
from itertools import permutations
from pathlib import Path

import pytest

from swimshed import cli
from swimshed.dataset import Dataset
from swimshed.jobs import updates
from swimshed.plans.catchments import select_listed_catchments
from swimshed.plans.network import TravelRules
from swimshed.plans.pieces import catchment_tract_pairs
from swimshed.plans.report import METRIC_COLUMNS, REPORT_KEYS
from swimshed.sources.commits import CommitLog
from swimshed.sources.schemas import CATCHMENTS_SCHEMA, REPORT_ATTRIBUTES_SCHEMA
from swimshed.sources.tables import read_table
from tests import town
from tests.support import create_input_df, collect_tuples, write_input_tables
from tests.town import QUOTED_CLUB, GRID_UNIT_DEGREES, make_catchment_row


def list_latest_commit_files(spark, output, pattern):
    return sorted(
        Path(CommitLog(spark, str(output)).latest_path().removeprefix("file:")).glob(
            pattern
        )
    )


@pytest.fixture
def run(spark, configure):
    for key, value in cli.DEFAULT_SPARK_CONF.items():
        configure(key, value)
    return lambda command, **paths: cli.main(
        [*command.split(), *(f"--{name}={path}" for name, path in paths.items())]
    )


def test_cli_writes_sorted_report_in_three_formats(spark, run, town_dir, tmp_path):
    tracts_dir = tmp_path / "tracts"
    report_dir = tmp_path / "report"
    for _ in range(2):
        run("tracts", data=town_dir, output=tracts_dir)
    run(
        "report",
        data=town_dir,
        tracts=tracts_dir,
        catchments=f"{town_dir}/catchments.parquet",
        output=report_dir,
    )
    tract_features = [
        f
        for file in list_latest_commit_files(spark, tracts_dir, "*.geojson")
        for f in json.loads(file.read_bytes())["features"]
    ]
    assert [len(feature["properties"]) for feature in tract_features] == [17] * 8

    files = list_latest_commit_files(spark, report_dir, "geojson/*.geojson")
    features = [
        feature
        for file in files
        for feature in json.loads(file.read_bytes())["features"]
    ]
    summary = [
        row
        for file in list_latest_commit_files(spark, report_dir, "json/*.json")
        for row in json.loads(file.read_bytes())
    ]
    with list_latest_commit_files(spark, report_dir, "csv/*.csv")[0].open(
        newline="", encoding="utf-8"
    ) as stream:
        records = list(csv.DictReader(stream))
    clubs = [
        None,
        "Y",
        "Y",
        None,
        QUOTED_CLUB,
        "Y",
        "Z",
        QUOTED_CLUB,
        QUOTED_CLUB,
        "Y",
        "Y",
        "Z",
    ]
    assert [
        (feature["id"], feature["properties"]["club_name"]) for feature in features
    ] == list(enumerate(clubs, 1))
    assert (
        list(features[0]["properties"])
        == list(records[0])
        == list(REPORT_ATTRIBUTES_SCHEMA)
    )
    assert (
        [row["club_name"] for row in records]
        == [row["club_name"] for row in summary]
        == [c or "" for c in clubs]
    )
    expected_estimate = pytest.approx(
        50 * (GRID_UNIT_DEGREES * 111_303) * (GRID_UNIT_DEGREES * 110_575), rel=1e-3
    )
    assert list(summary[0].values()) == ["cbsa", "", "", "Ñeta", expected_estimate]


@pytest.fixture
def half_routed(tmp_path, spark):
    existing_catchments = [
        make_catchment_row(1, "ñeta", None, None, (9000, 0, 9100, 100)),
        make_catchment_row(2, "ñeta", None, None, (9000, 0, 9100, 100)),
        make_catchment_row(3, "ñeta", None, None, (90_000, 0, 90_300, 100)),
        make_catchment_row(4, "alpha bay", "a_b", "c", None),
    ]
    return write_input_tables(
        tmp_path, **{**town.TABLES, "catchments": existing_catchments}
    )


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    small_bounds = (0, 0, 1, 1)
    large_bounds = (0, 0, 2, 2)
    unnamed_key = ("m", None, "p")
    named_key = ("m", "c", "p")
    batches = [
        [
            make_catchment_row(1, *unnamed_key, small_bounds, 1),
            make_catchment_row(5, *unnamed_key, large_bounds, 2),
            make_catchment_row(6, *named_key, None),
        ],
        [
            make_catchment_row(2, *unnamed_key, large_bounds, 2),
            make_catchment_row(3, *unnamed_key, None, 2),
            make_catchment_row(7, *named_key, None),
        ],
    ]
    table = updates.latest_catchments_table(spark, str(tmp_path))
    for batch_index in (*order, order[0]):
        updates.upsert_catchments(
            table, create_input_df(spark, "catchments", batches[batch_index])
        )
    assert collect_tuples(table.read(), "catchment_id") == [(2,), (3,), (6,)]
    assert collect_tuples(
        read_table(spark, str(tmp_path), CATCHMENTS_SCHEMA), "catchment_id"
    ) == [(2,), (3,), (6,)]


def test_refresh_recomputes_only_metros_with_new_catchments(spark, town_dir, tmp_path):
    coverage = Dataset(spark, town_dir).coverage
    table = updates.report_table(spark, str(tmp_path))
    updates.refresh_report(
        table,
        replace(coverage, catchments=coverage.catchments.filter("catchment_id != 2")),
    )
    assert collect_tuples(updates.refresh_report(table, coverage)) == [("alpha bay",)]
    assert collect_tuples(updates.refresh_report(table, coverage)) == []
    assert collect_tuples(
        updates.read_report_metrics(table), *REPORT_KEYS, *METRIC_COLUMNS
    ) == collect_tuples(coverage.figures, *REPORT_KEYS, *METRIC_COLUMNS)


def test_refresh_detects_updated_shape_and_removed_metro(spark, town_dir, tmp_path):
    dataset = Dataset(spark, town_dir)
    table = updates.report_table(spark, str(tmp_path))

    def refresh_with_catchments(*rows):
        catchments = select_listed_catchments(
            create_input_df(spark, "catchments", rows), dataset.metros
        )
        return collect_tuples(
            updates.refresh_report(
                table, replace(dataset.coverage, catchments=catchments)
            )
        )

    refresh_with_catchments(
        make_catchment_row(1, "alpha bay", None, None, (0, 0, 9, 9)),
        make_catchment_row(2, "ñeta", None, None, (0, 0, 9, 9)),
    )
    updated_row = make_catchment_row(1, "alpha bay", None, None, (100, 1100, 200, 1200))
    assert (
        refresh_with_catchments(updated_row) == [("alpha bay",), ("ñeta",)]
        and refresh_with_catchments(updated_row) == []
    )
    assert collect_tuples(
        updates.read_report_metrics(table), "metro_key", "population_est"
    ) == [("alpha bay", 10)]
