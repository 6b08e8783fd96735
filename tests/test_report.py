"""Test the report and its variants on a town dataset small enough to verify by hand."""

import pytest

from swimshed.dataset import Dataset
from swimshed.functions.geometry import area
from swimshed.plans import attribution, pieces
from swimshed.plans.report import METRIC_COLUMNS, REPORT_KEYS, build_report_shapes
from swimshed.queries import equity, pools
from tests.support import assert_same_table, collect_tuples
from tests.town import QUOTED_CLUB, GRID_UNIT_DEGREES

ALPHA_METRO_FILTER = "metro_key = 'alpha bay'"


@pytest.fixture
def coverage(spark, town_dir, monkeypatch):
    """Return the town's coverage overlay with areas in exact grid units, so that rounding ties are exact."""
    monkeypatch.setattr(
        pieces,
        "with_area_m2",
        lambda df: df.withColumn("area_m2", area("shape") / GRID_UNIT_DEGREES**2),
    )
    return Dataset(spark, town_dir).coverage


def test_coverage_piece_areas_and_population_estimates(coverage):
    expected_areas = [
        ("t1", 510_000),
        ("t2", 500_000),
        ("t3", 500_000),
        ("t4", 250_000),
        ("t5", 100_000),
        ("t6", 50_000),
    ]
    assert (
        collect_tuples(coverage.pieces.filter(ALPHA_METRO_FILTER), "geoid", "area_m2")
        == expected_areas
    )
    assert collect_tuples(
        coverage.estimates, "metro_key", "geoid", "population_est", "above_cbsa_mhi"
    ) == [
        ("alpha bay", "t1", 510, 1),
        ("alpha bay", "t2", 1000, 0),
        ("alpha bay", "t3", 600, 0),
        ("alpha bay", "t4", 1000, 1),
        ("alpha bay", "t5", 10, 0),
        ("alpha bay", "t6", None, 0),
        ("ñeta", "t3", 0, 0),
        ("ñeta", "t4", 2000, 1),
    ]


def test_report_metrics(coverage):
    empty_metrics = (0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0, None)
    assert collect_tuples(
        coverage.figures,
        "cbsa_name",
        "layer_name",
        "club_name",
        "pool_name",
        *METRIC_COLUMNS,
    ) == [
        (
            "Alpha",
            "cbsa",
            None,
            None,
            3120,
            31.2,
            1367,
            27.34,
            803,
            40.15,
            551,
            110.2,
            48.4,
        ),
        (
            "Alpha",
            "club",
            QUOTED_CLUB,
            None,
            1520,
            15.2,
            767,
            15.34,
            353,
            17.65,
            51,
            10.2,
            33.55,
        ),
        (
            "Alpha",
            "club",
            "Y",
            None,
            2110,
            21.1,
            855,
            17.1,
            603,
            30.15,
            551,
            110.2,
            71.56,
        ),
        ("Alpha", "club", "Z", None, *empty_metrics),
        (
            "Alpha",
            "pool",
            QUOTED_CLUB,
            "p1",
            1520,
            15.2,
            767,
            15.34,
            353,
            17.65,
            51,
            10.2,
            33.55,
        ),
        (
            "Alpha",
            "pool",
            QUOTED_CLUB,
            "p2",
            1000,
            10.0,
            502,
            10.04,
            200,
            10.0,
            0,
            0.0,
            0.0,
        ),
        (
            "Alpha",
            "pool",
            "Y",
            "p3",
            1600,
            16.0,
            600,
            12.0,
            450,
            22.5,
            500,
            100.0,
            62.5,
        ),
        ("Alpha", "pool", "Y", "p4", 510, 5.1, 255, 5.1, 153, 7.65, 51, 10.2, 100.0),
        ("Alpha", "pool", "Z", "p5", *empty_metrics),
        (
            "Ñeta",
            "cbsa",
            None,
            None,
            2000,
            50.0,
            1000,
            50.0,
            500,
            50.0,
            400,
            50.0,
            100.0,
        ),
        (
            "Ñeta",
            "club",
            "Y",
            None,
            2000,
            50.0,
            1000,
            50.0,
            500,
            50.0,
            400,
            50.0,
            100.0,
        ),
        (
            "Ñeta",
            "pool",
            "Y",
            "",
            4000,
            100.0,
            2000,
            100.0,
            1000,
            100.0,
            800,
            100.0,
            100.0,
        ),
    ]


def test_report_shape_part_areas_sum_to_whole_shape_area(spark, data_dir):
    catchments = Dataset(spark, data_dir).catchments
    whole_df, parts_df = (
        build_report_shapes(catchments, in_parts=in_parts).select(
            *REPORT_KEYS, "area_deg2"
        )
        for in_parts in (False, True)
    )
    assert parts_df.count() > whole_df.count()
    assert_same_table(
        parts_df.groupBy(*REPORT_KEYS).sum().toDF(*whole_df.columns).toArrow(),
        whole_df.toArrow(),
    )


def test_exact_attribution_uses_each_club_and_pool_geometry(coverage):
    attribution_df = attribution.compute_exact_attribution(coverage)
    rows = collect_tuples(
        attribution_df,
        "metro_key",
        "layer_name",
        "club_name",
        "pool_name",
        "population_est",
    )
    assert [row[-1] for row in rows] == [
        1510,
        1610,
        0,
        1010,
        800,
        1600,
        10,
        0,
        2000,
        2000,
    ]


def test_pool_closure_loss_counts_only_exclusively_covered_area(coverage):
    losses = collect_tuples(
        attribution.compute_pool_closure_loss(coverage), "pool_name", "lost_est"
    )
    assert losses == [
        ("", 2000),
        ("p1", 710),
        ("p2", 500),
        ("p3", 1600),
        ("p4", 0),
        ("p5", 0),
    ]


def test_club_choice_depth_counts_club_with_overlapping_pools_once(coverage):
    depths_df = attribution.compute_club_choice_depth(coverage, 2).filter(
        ALPHA_METRO_FILTER
    )
    assert collect_tuples(depths_df, "min_clubs", "tract_count", "population_est") == [
        (1, 6, 3120),
        (2, 0, 0),
    ]


def test_pool_on_tract_corner_is_assigned_lowest_geoid(spark, town_dir):
    host_tracts = collect_tuples(
        pools.pool_host_tracts(spark, town_dir), "facility_id", "geoid", "name_matches"
    )
    assert [geoid for _, geoid, _ in host_tracts] == [
        "t1",
        None,
        "t1",
        None,
        None,
        "t1",
    ]
    assert [name_matches for _, _, name_matches in host_tracts] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_single_uncovered_tract_is_access_desert(spark, town_dir):
    assert collect_tuples(equity.access_deserts(spark, town_dir)) == [
        ("t7", "alpha bay", 1, 6389, 1_000_000)
    ]
