"""Synthetic data for two adjacent metros that covers edge cases and is small enough to verify by hand.

Coordinates use units of 2^-17 degrees (0.85 m), so all areas are exactly representable as doubles.
"""

from datetime import datetime, timedelta, timezone

from tests.shapes import box, point_geojson, polygon_geojson

GRID_UNIT_DEGREES = 2**-17
QUOTED_CLUB = ' X, "the\r\nbest" \\ 泳 '


def square(*bounds):
    return box(*(1 + value * GRID_UNIT_DEGREES for value in bounds))


def point(x, y):
    return 1 + x * GRID_UNIT_DEGREES, 1 + y * GRID_UNIT_DEGREES


def at_hour(hours):
    return datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_catchment_row(catchment_id, metro, club, pool, bounds, hours=0):
    return (
        catchment_id,
        metro,
        club,
        pool,
        None,
        None,
        bounds and polygon_geojson(square(*bounds)),
        at_hour(hours),
    )


def make_tract_tables(tracts):
    """Build replacement census tables for the first metro from (ring, land area, population) tuples."""
    tracts_with_ids = [(f"t{index}", *tract) for index, tract in enumerate(tracts)]
    return {
        "tract_shapes": [
            (geoid, geoid, "06", "001", "State", land_area, 0, [[ring]])
            for geoid, ring, land_area, _ in tracts_with_ids
        ],
        "tract_demographics": [
            {"geoidfq": geoid, "population": population}
            for geoid, *_, population in tracts_with_ids
        ],
    }


# Tract ID, county FIPS, bounds, land area, then total, white, Black and Latino population and median income.
_TRACTS = [
    ("t1", "001", (0, 0, 1000, 1000), 1_000_000, (1000, 500, 300, 100, 90_000)),
    ("t2", "001", (1000, 0, 2000, 1000), 1_000_000, (2001, 1003, 401, 0, 80_000)),
    ("t3", "001", (2000, 0, 3000, 1000), 250_000, (600, 100, 200, 300, None)),
    ("t4", "003", (3000, 0, 4000, 1000), 1_000_000, (4000, 2000, 1000, 800, 120_000)),
    ("t5", "001", (0, 1000, 1000, 2000), 0, (10, 10, 0, 0, 50_000)),
    ("t6", "001", (1000, 1000, 2000, 2000), 1_000_000, None),
    ("t7", "001", (0, 5000, 1000, 6000), 1_000_000, (6389, 3387, 1099, 100, 60_000)),
    ("t8", "003", None, 5, (0, None, None, None, -666_666_666)),
    ("t9", "005", (0, -1000, 1000, 0), 1_000_000, (77, 7, 7, 7, 7)),
]
_DEMOGRAPHIC_COLUMNS = (
    "population",
    "population_white",
    "population_black",
    "population_hispanic_latino",
    "median_household_income",
)
_FEED_KEY = ("alpha bay", "07")

TABLES = {
    "metros": [
        ("alpha bay", "Alpha-Bay, AA", 80_000, 2, None, "Alpha"),
        ("ñeta", "Ñeta, BB", 70_000, 1, None, "Ñeta"),
        ("empty", "Empty, CC-DD", 60_000, 3, "Empty", "Empty"),
    ],
    "county_metro": [
        {
            "statefp": "06",
            "countyfp": county,
            "cbsa_title": title,
            "cbsa_type": "Metropolitan Statistical Area",
        }
        for county, title in (
            ("001", "Alpha-Bay, AA"),
            ("003", "Ñeta, BB"),
            ("005", "Unlisted, EE"),
        )
    ],
    "tract_shapes": [
        (
            f"US{geoid}",
            geoid,
            "06",
            county,
            "State",
            land_area,
            0,
            bounds and [[square(*bounds)[::-1]]],
        )
        for geoid, county, bounds, land_area, _ in _TRACTS
    ],
    "tract_demographics": [
        dict(zip(_DEMOGRAPHIC_COLUMNS, demographics), geoidfq=f"US{geoid}")
        for geoid, *_, demographics in _TRACTS
        if demographics
    ],
    "catchments": [
        make_catchment_row(1, "alpha bay", QUOTED_CLUB, "p1", (500, 0, 1250, 1200), 5),
        make_catchment_row(
            2, "alpha bay", QUOTED_CLUB, "p2", (1100, 0, 1500, 1000), 1.5
        ),
        make_catchment_row(3, "alpha bay", "Y", "p3", (2500, 0, 3250, 1000), 1),
        make_catchment_row(4, "alpha bay", "Y", "p4", (100, 100, 200, 200)),
        make_catchment_row(5, "alpha bay", "Z", "p5", None, 7),
        make_catchment_row(6, "alpha bay", "Z", "p5", (9000, 9000, 9500, 9500), 3),
        make_catchment_row(7, "alpha bay", None, "p6", (100, 100, 200, 200)),
        make_catchment_row(8, "ñeta", "Y", "", (3000, 0, 3500, 1000)),
        make_catchment_row(9, "ñeta", "Y", "", (3000, 0, 3500, 1000)),
        make_catchment_row(10, "elsewhere", "Y", "p3", (0, 0, 9000, 9000)),
    ],
    "facilities": [
        (1, "Alpha-Bay, AA", "a_b", "c", point_geojson(*point(500, 500))),
        (2, "Alpha-Bay, AA", "a", "b_c", point_geojson(*point(-20_000, 500))),
        (3, "Alpha-Bay, AA", "a", "b_c", point_geojson(*point(700, 700))),
        (4, "Ñeta, BB", None, None, point_geojson(*point(9000, 500))),
        (5, "Ñeta, BB", "no", "point", None),
        (6, None, "no", "metro", point_geojson(*point(1000, 1000))),
    ],
    "gtfs_routes": [(*_FEED_KEY, "r", "1", "Line", 3)],
    "gtfs_stops": [
        (*_FEED_KEY, name, name, *point(x, 500)[::-1])
        for name, x in (("west", -20_100), ("east", 2500))
    ],
    "gtfs_trips": [(*_FEED_KEY, "r", "daily", "t", 0)],
    "gtfs_stop_times": [
        (*_FEED_KEY, "t", "18:10:00", "18:10:00", "west", 1),
        (*_FEED_KEY, "t", "18:55:00", None, "east", 2),
    ],
    "gtfs_calendar": [
        (*_FEED_KEY, "daily", 1, 1, 1, 1, 1, 1, 1, "20250301", "20250630")
    ],
}
