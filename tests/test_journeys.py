"""Test journeys on a synthetic network against hand-computed values. Coordinates are in walking minutes."""

import math

import pytest

from swimshed.cli import QUERIES
from tests import town
from tests.shapes import box, point_geojson
from tests.support import collect_tuples, write_input_tables

FEED_KEY = ("alpha bay", "f")
# Slightly under 84 m, so that walk times are not rounded up by a second.
DEGREES_PER_WALK_MINUTE = math.degrees(84 / 6_371_000) * (1 - 1e-7)
STOPS = {"A": (5, 0), "B": (100, 0), "C": (100, 2), "D": (200, 0), "E": (0, -100)}
ROUTE_TYPES = {"slow": 3, "rail": 2, "link": 3, "twin": 3}
TRIPS = [
    "slow A 18:05 B 18:40",
    "rail A 18:10 B 18:20",
    "link C 18:22 D 19:00",
    "twin C 18:22 D 19:00",
    "slow E 17:00 A 17:55",
    "slow D 17:30 A 17:56",
    "slow B 16:59 A 17:10",
]
TRACT_POPULATIONS = {
    (0, 15): 1,
    (100, 10): 10,
    (0, 60): None,
    (0, 61): 100,
    (200, 20): 1000,
    (0, -100): 8889,
}


def time_to_seconds(text):
    hours, minutes = text.split(":")
    return 3600 * int(hours) + 60 * int(minutes)


def make_timetable_tables(trips):
    parsed_trips = [(str(index), *text.split()) for index, text in enumerate(trips)]
    return {
        "gtfs_trips": [
            (*FEED_KEY, route, "weekdays", trip, None)
            for trip, route, *_ in parsed_trips
        ],
        "gtfs_stop_times": [
            (*FEED_KEY, trip, f"{time}:00", f"{time}:00", stop, sequence)
            for trip, _, *stop_times in parsed_trips
            for sequence, (stop, time) in enumerate(
                zip(stop_times[::2], stop_times[1::2])
            )
        ],
    }


TABLES = {
    **town.TABLES,
    **make_timetable_tables(TRIPS),
    **town.make_tract_tables(
        [
            (
                box(
                    *(
                        DEGREES_PER_WALK_MINUTE * bound
                        for bound in (x - 0.25, y - 0.25, x + 0.25, y + 0.25)
                    )
                ),
                1,
                population,
            )
            for (x, y), population in TRACT_POPULATIONS.items()
        ]
    ),
    "facilities": [
        (1, "Alpha", "club", "central", point_geojson(0, 0)),
        (2, "Alpha", "club", "remote", point_geojson(0, 1)),
    ],
    "gtfs_routes": [
        (*FEED_KEY, route, None, None, route_type)
        for route, route_type in ROUTE_TYPES.items()
    ],
    "gtfs_stops": [
        (
            *FEED_KEY,
            name,
            name,
            y * DEGREES_PER_WALK_MINUTE,
            x * DEGREES_PER_WALK_MINUTE,
        )
        for name, (x, y) in STOPS.items()
    ],
    "gtfs_calendar": [
        (*FEED_KEY, "weekdays", 1, 1, 1, 1, 1, 0, 0, "20250301", "20250404")
    ],
    "gtfs_calendar_dates": [(*FEED_KEY, "weekdays", "20250401", 2)],
}


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **overrides: QUERIES[name](
        spark, write_input_tables(tmp_path, **{**TABLES, **overrides})
    )


def test_direct_ride_uses_later_departure_that_arrives_earlier(ask):
    assert collect_tuples(ask("direct_ride_arrivals")) == [
        ("alpha bay", 1, "f", "B", time_to_seconds("18:20"), 2)
    ]


def test_travel_times_include_tract_reached_at_deadline(ask):
    times = collect_tuples(
        ask("pool_tract_travel_times"), "geoid", "travel_sec / 60", "walk_only"
    )
    assert times == [("t0", 15, True), ("t1", 30, False), ("t2", 60, True)]


def test_time_budget_upper_bound_is_inclusive(ask):
    df = ask("population_by_time_budget")
    columns = "budget_min", "tracts_reached", "population", "population_pct"
    expected = [
        (15, 1, 1, 0.01),
        (30, 2, 11, 0.11),
        (45, 2, 11, 0.11),
        (60, 3, 11, 0.11),
    ]
    assert collect_tuples(df.filter("metro_key = 'alpha bay'"), *columns) == expected
    assert collect_tuples(df.filter("metro_key = 'empty'"), *columns) == [
        (minutes, 0, 0, None) for minutes, *_ in expected
    ]


def test_population_near_stops_counts_only_stops_with_evening_service(ask):
    expected = [
        ("alpha bay", 3, 1011, 10.11),
        ("empty", 0, 0, None),
        ("ñeta", 0, 0, None),
    ]
    assert collect_tuples(ask("population_near_stops")) == expected


def test_deadline_is_relative_to_departure_time(ask):
    rows = collect_tuples(
        ask("reach_by_departure_time"),
        "facility_id",
        "depart_sec",
        "stop_count",
        "mean_travel_sec",
    )
    assert [row[2] for row in rows] == [1, 1, 2, 3, 3, 3, 4, 1, 1, 1, 1, 1, 1] + [
        0
    ] * 13
    assert rows[2] == (1, time_to_seconds("17:20"), 2, 1950) and rows[-1] == (
        2,
        time_to_seconds("19:00"),
        0,
        None,
    )


def test_only_walkable_stops_are_reached_on_days_without_service(ask):
    rows = collect_tuples(
        ask("reach_by_weekday").filter("facility_id = 1"),
        "service_date",
        "stop_count",
        "mean_travel_sec",
    )
    with_transit, walk_only = (4, 1605), (1, 300)
    assert [row[1:] for row in rows] == [
        with_transit,
        walk_only,
        with_transit,
        with_transit,
        with_transit,
        walk_only,
        walk_only,
    ]


def test_arrive_by_reach_includes_only_departures_within_time_budget(ask):
    rows = collect_tuples(
        ask("arrive_by_reach"), "facility_id", "stop_id", "leave_sec", "rides"
    )
    assert rows == [
        (1, "A", time_to_seconds("17:55"), 0),
        (1, "E", time_to_seconds("17:00"), 1),
    ]


def test_bus_only_reach_misses_transfer(ask):
    assert collect_tuples(ask("reach_bus_only")) == [
        ("alpha bay", 1, 4, 3, 2, 2400),
        ("alpha bay", 2, 0, 0, 0, 0),
    ]


def test_route_closure_has_no_impact_when_equivalent_route_exists(ask):
    assert collect_tuples(ask("route_closure_impact")) == [
        (*FEED_KEY, "rail", 1, 1, 2, 2400)
    ]


def test_headways_include_simultaneous_departures_and_exclude_final_stops(ask):
    trips = [
        f"slow A {time} B 22:00"
        for time in ("17:00", "18:00", "18:00", "19:00", "19:30")
    ] + TRIPS[1:2]
    assert [
        row[2:]
        for row in collect_tuples(ask("stop_headways", **make_timetable_tables(trips)))
    ] == [
        (
            "A",
            "rail",
            None,
            1,
            time_to_seconds("18:10"),
            time_to_seconds("18:10"),
            1,
            None,
            None,
        ),
        (
            "A",
            "slow",
            None,
            5,
            time_to_seconds("17:00"),
            time_to_seconds("19:30"),
            3,
            2700,
            3600,
        ),
    ]


def test_feed_validation_counts_issues_once_per_distinct_row(ask):
    # Synthetic test data: intentionally invalid rows.
    tables = make_timetable_tables(["gone A 9:00 B 8:59", "slow nowhere 9:75"])
    tables["gtfs_stop_times"] += [(*FEED_KEY, "no trip", " ", None, None, 1)] * 3
    tables["gtfs_trips"] += [(*FEED_KEY, "slow", "Weekdays", "no calls", None)] * 2
    tables["gtfs_stops"] = [*TABLES["gtfs_stops"], (*FEED_KEY, "F", None, 1.0, None)]
    tables["gtfs_calendar"] = [
        (*FEED_KEY, "weekdays", *[1] * 7, "20250230", "20250401")
    ]
    single_count_issues = "backward_trip bad_date_range bad_time stop_without_position trip_without_calls unknown_route"
    expected = dict.fromkeys(
        [
            *single_count_issues.split(),
            "unknown_service",
            "unknown_trip",
            "untimed_call",
        ],
        1,
    )
    issues = dict(
        collect_tuples(ask("validate_gtfs_feeds", **tables), "issue", "issue_count")
    )
    assert issues == {**expected, "repeated_call": 2, "unknown_stop": 2}
