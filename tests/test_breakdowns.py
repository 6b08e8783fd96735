"""Test audits, breakdowns and equity metrics against hand-computed values for the town dataset."""

from itertools import product

import pytest

from swimshed.cli import QUERIES
from swimshed.dataset import Dataset
from swimshed.functions.geometry import area
from swimshed.plans import pieces
from swimshed.plans.equity import select_new_pool_sites
from tests import town
from tests.shapes import box, close_ring, polygon_geojson
from tests.support import collect_tuples, write_input_tables
from tests.town import GRID_UNIT_DEGREES, make_catchment_row

ALPHA, NETA = "alpha bay", "ñeta"


@pytest.fixture
def exact_areas(monkeypatch):
    """Measure intersection areas in the town's grid units, where a tract is 1,000 units wide."""
    monkeypatch.setattr(
        pieces,
        "with_area_m2",
        lambda df: df.withColumn("area_m2", area("shape") / GRID_UNIT_DEGREES**2),
    )


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the town dataset with optional table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_input_tables(tmp_path / name, **{**town.TABLES, **overrides})
    )


def test_metro_eligibility_requires_two_named_clubs(ask):
    assert collect_tuples(ask("eligible_metros")) == [
        ("Alpha-Bay, AA", 10_000, 1, 2, True, True),
        ("Unlisted, EE", 77, 3, 0, False, False),
        ("Ñeta, BB", 4000, 2, 1, False, True),
    ]


def test_tract_audit_reports_all_issues_per_tract(ask):
    assert collect_tuples(ask("audit_tract_inputs")) == [
        ("USt3", "unknown_income"),
        ("USt5", "people_without_land"),
        ("USt6", "no_demographics"),
        ("USt8", "missing_count"),
        ("USt8", "no_geometry"),
        ("USt8", "unknown_income"),
    ]


def test_top_pools_breaks_ties_by_name_and_keeps_top_five(ask, exact_areas):
    rows = [
        *town.TABLES["catchments"],
        make_catchment_row(11, ALPHA, "Y", "P0", (100, 100, 200, 200)),
    ]
    ranked = collect_tuples(
        ask("top_pools", catchments=rows),
        "metro_key",
        "place",
        "pool_name",
        "population_est",
    )
    expected_pools = [
        ("p3", 1600),
        ("p1", 1520),
        ("p2", 1000),
        ("P0", 510),
        ("p4", 510),
    ]
    assert ranked == [
        *((ALPHA, rank, *pool) for rank, pool in enumerate(expected_pools, 1)),
        (NETA, 1, "", 4000),
    ]


def test_spillover_counts_intersections_with_zero_area_or_population(ask, exact_areas):
    assert collect_tuples(ask("cross_metro_spillover")) == [
        (ALPHA, ALPHA, 5, 2120, pytest.approx(100 * 2120 / 3120)),
        (ALPHA, NETA, 1, 1000, pytest.approx(100 * 1000 / 3120)),
        (NETA, ALPHA, 1, 0, 0),
        (NETA, NETA, 1, 2000, 100),
    ]


def test_county_coverage_counts_only_same_metro_catchments(ask, exact_areas):
    columns = (
        "countyfp",
        "tract_count",
        "tracts_reached",
        "population",
        "population_est",
        "population_pct",
    )
    expected = [("001", 6, 5, 10_000, 2120, 21.2), ("003", 2, 1, 4000, 2000, 50)]
    assert collect_tuples(ask("county_coverage"), *columns) == expected


def test_group_share_is_null_for_zero_population(ask, exact_areas):
    groups = {
        row[1]: row[2:]
        for row in collect_tuples(ask("coverage_by_group"))
        if row[0] == ALPHA
    }
    assert len(groups) == 9 and groups["population"] == (10_000, 3120, 31.2, 1)
    assert groups["population_hispanic_latino"] == pytest.approx(
        (500, 551, 110.2, 110.2 / 31.2)
    )
    assert groups["population_asian"] == (0, 0, None, None)


def test_unknown_incomes_get_a_separate_bucket(ask, exact_areas):
    assert collect_tuples(ask("coverage_by_income")) == [
        (ALPHA, 0, 2, 600, 600, 100),
        (ALPHA, 1, 1, 10, 10, 100),
        (ALPHA, 2, 1, 6389, 0, 0),
        (ALPHA, 3, 1, 2001, 1000, pytest.approx(100_000 / 2001)),
        (ALPHA, 4, 1, 1000, 510, 51),
        (NETA, 0, 1, 0, 0, None),
        (NETA, 1, 1, 4000, 2000, 50),
    ]


def test_underserved_tracts_include_income_equal_to_metro_income(ask, exact_areas):
    expected = [
        (ALPHA, 1, "t7", 6389, 60_000, 6389),
        (ALPHA, 2, "t2", 2001, 80_000, 1001),
    ]
    assert collect_tuples(ask("underserved_tracts")) == expected


def test_gini_coefficient_matches_pairwise_formula(ask):
    tracts = [
        (1000, 100),
        (2001, 100_000 / 2001),
        (600, 100_000 / 600),
        (10, 0),
        (6389, 0),
    ]
    gini = sum(a * b * abs(x - y) for (a, x), (b, y) in product(tracts, repeat=2)) / (
        2 * 30 * 10_000**2
    )
    rows = collect_tuples(ask("access_inequality"), "metro_key", "mean_score", "gini")
    assert rows == [(ALPHA, pytest.approx(30), pytest.approx(gini)), (NETA, 25, 0)]


def test_greedy_site_selection_stops_at_full_coverage(
    spark, ask, town_dir, exact_areas
):
    assert collect_tuples(ask("site_new_pools")) == [
        (ALPHA, 1, "t1", 7880, 7880),
        (NETA, 1, "t4", 2000, 2000),
    ]
    small_radius_sites = select_new_pool_sites(
        Dataset(spark, town_dir).coverage.covered_tracts, picks=3, radius_m=900
    )
    assert collect_tuples(small_radius_sites)[:-1] == [
        (ALPHA, 1, "t7", 6389, 6389),
        (ALPHA, 2, "t1", 1491, 7880),
    ]


def make_single_catchment(ring):
    return [
        (1, ALPHA, "club", "pool", None, None, polygon_geojson(ring), town.at_hour(0))
    ]


@pytest.mark.parametrize("extra_corners", [0, 79])
def test_centroids_on_sloped_edge_are_covered_regardless_of_vertex_count(
    ask, extra_corners
):
    west_side = [(-100, 40.125 - k / 1024) for k in range(1, extra_corners + 1)]
    triangle = close_ring([(-100, 40), (-99.625, 40.125), (-100, 40.125), *west_side])
    centroids = [(-100 + 3 * k / 256, 40 + k / 256) for k in range(1, 31)]
    half_width = 1 / 1024
    tables = town.make_tract_tables(
        [
            (
                box(x - half_width, y - half_width, x + half_width, y + half_width),
                1,
                100,
            )
            for x, y in centroids
        ]
    )
    scores = ask(
        "floating_catchment_score", catchments=make_single_catchment(triangle), **tables
    )
    assert collect_tuples(scores, "pool_count") == [(1,)] * 30


@pytest.mark.parametrize(
    "outline, land",
    [
        (box(1, 1, 1.5, 1.5), 1_000_000),
        (close_ring([(1, 1), (1.0005, 1), (1.5005, 1.5), (1.5, 1.5)]), 3_000_000),
    ],
    ids=["mostly water", "thin and diagonal"],
)
def test_sampled_coverage_meets_error_bound_when_grid_is_too_coarse(ask, outline, land):
    tables = {"catchments": make_single_catchment(box(1.2465, 1.2465, 1.2535, 1.2535))}
    tables |= town.make_tract_tables([(outline, land, 4000)])
    exact = ask("metro_coverage", **tables).first().population_est
    assert exact > 40
    assert abs(
        ask("approx_metro_coverage", **tables).first().population_approx - exact
    ) <= max(0.02 * exact, 20)
