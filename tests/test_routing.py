"""Test timetable construction and routing on small synthetic feeds."""

import math
import random
from dataclasses import replace
from datetime import date
from itertools import pairwise, product

import pytest

from swimshed.cli import QUERIES
from swimshed.operators.street_walks import build_street_edges, find_reachable_junctions
from swimshed.plans import reach, timetable, trips
from swimshed.plans.network import TravelRules, build_network
from swimshed.plans.streets import (
    Streets,
    audit_street_links,
    build_street_catchments,
    street_walks,
)
from swimshed.queries.journeys import fastest_itineraries
from swimshed.sources.gtfs import Feeds
from swimshed.sources.schemas import STREETS_SCHEMA, to_ddl
from tests import shapes
from tests.support import assert_same_table, create_input_df, collect_tuples

FEED_KEY = ("m", "f")
SERVICE_DATE = date(2025, 4, 2)
# Slightly less than one metre, so that a 600 m walk at 1 m/s takes 600 s rather than rounding up to 601.
DEGREES_PER_METRE = math.degrees(1 / 6_371_000) * (1 - 1e-9)
SLOW_WALK_RULES = TravelRules(walk_m_per_sec=1)
STOPS = {
    "A": (600, 0),
    "B": (10_000, 0),
    "C": (10_000, 120),
    "D": (20_000, 0),
    "E": (30_000, 0),
    "F": (0, 1500),
    "G": (0, 20_000),
    "H": (25_000, 0),
}
TRIPS = {
    "too early": "A 18:05 B 18:15",
    "just caught": "A 18:10 B 18:25",
    "after a walk": "C 18:30 D 18:45 H 19:05",
    "third ride": "D 18:47 E 18:55",
    "too far to walk to": "F 18:30 G 18:40",
    "after midnight": "A 25:10 B 25:25",
}


def create_feeds(spark, stops, stop_times):
    tables = {
        "routes": [],
        "stops": [
            (*FEED_KEY, name, name, y * DEGREES_PER_METRE, x * DEGREES_PER_METRE)
            for name, (x, y) in stops.items()
        ],
        "trips": [
            (*FEED_KEY, "route", "once", stop_time[0], None) for stop_time in stop_times
        ],
        "stop_times": [(*FEED_KEY, *stop_time) for stop_time in stop_times],
        "calendar": [],
        "calendar_dates": [(*FEED_KEY, "once", "20250402", 1)],
    }
    return Feeds(
        *(create_input_df(spark, f"gtfs_{name}", rows) for name, rows in tables.items())
    )


def create_network(spark, stops, trip_schedules):
    stop_times = [
        (trip, f"{time}:00", f"{time}:00", stop, sequence)
        for trip, schedule in trip_schedules.items()
        for sequence, (stop, time) in enumerate(
            zip(schedule.split()[::2], schedule.split()[1::2])
        )
    ]
    return build_network(create_feeds(spark, stops, stop_times), SLOW_WALK_RULES)


@pytest.fixture(scope="module")
def origin(spark):
    return spark.sql("SELECT 'm' AS metro_key, 1L AS facility_id, 0D AS lon, 0D AS lat")


@pytest.fixture(scope="module")
def network(spark):
    return create_network(spark, STOPS, TRIPS)


def collect_stop_arrivals(origin, network):
    return collect_tuples(
        reach.find_reachable_stops(origin, network),
        "stop_id",
        "(arrival_sec - 64800) / 60",
        "rides",
    )


@pytest.mark.parametrize("transfers, count", [(0, 2), (1, 4), (2, 5), (None, 5)])
def test_reachable_stops_increase_with_transfer_limit(
    origin, network, transfers, count
):
    arrivals = collect_stop_arrivals(
        origin, replace(network, rules=replace(SLOW_WALK_RULES, transfers=transfers))
    )
    assert (
        arrivals
        == [("A", 10, 0), ("B", 25, 1), ("C", 27, 1), ("D", 45, 2), ("E", 55, 3)][
            :count
        ]
    )


def test_transfer_walks_only_follow_first_ride_and_end_by_deadline(spark, origin):
    stops = {
        "A": (60, 0),
        "B": (1140, 0),
        "by B": (1440, 0),
        "C": (9000, 0),
        "by C": (9060, 0),
    }
    stops |= {"last": (0, 9000), "by last": (60, 9000)}
    trip_schedules = {
        "slower than walking": "A 18:20 B 18:30 last 19:00",
        "second": "B 18:31 A 18:32",
    }
    arrivals = collect_stop_arrivals(
        origin,
        create_network(
            spark, stops, {**trip_schedules, "onward": "last 19:00 C 19:00"}
        ),
    )
    assert arrivals == [
        ("A", 1, 0),
        ("B", 19, 0),
        ("C", 60, 2),
        ("by B", 35, 1),
        ("last", 60, 1),
    ]


def test_unserved_stops_add_no_transfers(spark, network):
    unserved_stops = {f"unserved {i}": (0, 90_000) for i in range(3000)}
    assert (
        create_network(spark, STOPS | unserved_stops, TRIPS).changes.count()
        == network.changes.count()
    )


@pytest.mark.parametrize("name", ["direct_ride_arrivals", "population_near_stops"])
def test_queries_without_transfers_do_not_build_footpaths(
    spark, town_dir, monkeypatch, name
):
    monkeypatch.delattr("swimshed.plans.network._short_walks")
    assert QUERIES[name](spark, town_dir).count() > 0


def test_catchment_is_union_of_remaining_walk_distance_buffers(origin, network):
    (catchment,) = reach.build_catchment_shapes(origin, network, sides=4).collect()
    expected_area_m2 = 2 * (3600**2 + 2100**2 + 900**2)
    assert catchment.stop_count == 4 and len(catchment.shape) == 3
    assert shapes.area(catchment.shape) * 111_195**2 == pytest.approx(expected_area_m2)


def test_every_itinerary_leg_is_feasible(spark, data_dir, sql):
    journeys = fastest_itineraries(spark, data_dir).toArrow()
    assert_same_table(journeys.drop_columns("legs"), sql("FROM $reach_with_transfers"))
    access_walks, footpaths, rides = (
        {tuple(row.values()) for row in sql.rows(query)}
        for query in (
            "SELECT * EXCLUDE (distance_m, walk_sec) FROM $walk_access",
            "SELECT * EXCLUDE (distance_m) FROM $stop_footpaths",
            "WITH calls AS (SELECT *, 0 AS timetable FROM $day_timetable) "
            "SELECT * EXCLUDE (timetable, route_id) FROM $ride_options",
        )
    )
    for journey in journeys.to_pylist():
        metro, legs = journey["metro_key"], [
            tuple(leg.values()) for leg in journey["legs"]
        ]
        assert (legs[0][0], *legs[0][3:5]) == ("walk", None, 64800)
        assert (
            metro,
            journey["facility_id"],
            *legs[0][1:3],
            legs[0][5],
        ) in access_walks
        for (_, from_feed, from_stop, _, _, prev_end_sec), (
            kind,
            feed,
            stop,
            trip,
            start_sec,
            end_sec,
        ) in pairwise(legs):
            assert start_sec >= prev_end_sec
            if kind == "ride":
                assert (
                    feed == from_feed
                    and (metro, feed, trip, from_stop, start_sec, stop, end_sec)
                    in rides
                )
            else:
                assert (
                    trip is None
                    and (metro, from_feed, from_stop, feed, stop, end_sec - start_sec)
                    in footpaths
                )
        leg_kinds = "".join(leg[0][0] for leg in legs)
        assert (
            leg_kinds in ("w", "wr", "wrw", "wrr", "wrwr")
            and leg_kinds.count("r") == journey["rides"]
        )
        assert (*legs[-1][1:3], legs[-1][5]) == (
            journey["feed_id"],
            journey["stop_id"],
            journey["arrival_sec"],
        )


def test_timetable_drops_invalid_stop_times_then_trips_with_decreasing_times(spark):
    # Synthetic stop times with deliberate errors. Sequence numbers are far enough apart to fall in separate chunks.
    stop_times = [
        *[("mended", " 8:00:00", None, "A", -5)] * 3,
        ("mended", "7:00:00", "7:00:00", "unknown", 2),
        ("mended", "n/a", "", "B", 3000),
        ("mended", "8:75:00", "08:20:00", "C", 9000),
        ("backward far apart", "9:00:00", "9:00:00", "A", 1),
        ("backward far apart", None, None, "B", 2000),
        ("backward far apart", "8:59:59", "9:30:00", "C", 5000),
        ("leaves before it arrives", "9:00:01", "9:00:00", "A", 1),
    ]
    timetable_df = timetable.build_timetable(
        create_feeds(spark, STOPS, stop_times), SERVICE_DATE
    )
    columns = (
        "trip_id",
        "stop_sequence",
        "arrival_sec",
        "departure_sec",
        "last_sequence",
    )
    assert collect_tuples(timetable_df, *columns) == [
        ("mended", -5, 28800, 28800, 9000),
        ("mended", 9000, 30000, 30000, 9000),
    ]


def test_interpolation_uses_stop_position_on_long_trip(spark):
    known_times = {1: "1:00:00", 2001: "1:50:01", 2500: "1:00:00"}
    rows = [
        (*FEED_KEY, "t", known_times.get(position), None, None, 3 * position)
        for position in range(2502)
    ]
    stop_times_df = create_input_df(spark, "gtfs_stop_times", rows * 2)
    interpolated = collect_tuples(
        trips.interpolate_missing_times(stop_times_df), "stop_sequence", "time_sec"
    )
    expected = {
        position: 3600 + 3001 * (position - 1) // 2000 for position in range(2, 2001)
    }
    assert interpolated == [
        (3 * position, expected.get(position))
        for position in range(2502)
        if position not in known_times
    ]


def test_service_date_removal_overrides_addition(spark):
    calendar = [
        (*FEED_KEY, "weekdays", 1, 1, 1, None, 0, 0, 0, "20250331", "20250407"),
        (*FEED_KEY, "backward", 1, 1, 1, 1, 1, 1, 1, "20250402", "20250401"),
    ]
    exceptions = [("weekdays", "20250401", 1), ("weekdays", "20250401", 2)]
    exceptions += [("extra", "20250405", 1), ("unknown type", "20250405", 3)]
    service_dates_df = timetable.expand_service_dates(
        create_input_df(spark, "gtfs_calendar", calendar),
        create_input_df(
            spark, "gtfs_calendar_dates", [(*FEED_KEY, *row) for row in exceptions]
        ),
    )
    expected = [("extra", 5), ("weekdays", 2), ("weekdays", 7), ("weekdays", 31)]
    assert (
        collect_tuples(service_dates_df, "service_id", "day(service_date)") == expected
    )


def create_streets_df(spark, segments):
    rows = [
        [segment_id, *(coord * DEGREES_PER_METRE for coord in (*a, *b))]
        for segment_id, (a, b) in enumerate(segments)
    ]
    return spark.createDataFrame(rows, to_ddl(STREETS_SCHEMA))


def test_reachable_junctions_match_iterative_edge_relaxation(spark, monkeypatch):
    monkeypatch.setattr("swimshed.operators.street_walks._MAX_LABELS", 5000)
    rng = random.Random(2)
    junctions = list(product(range(-500, 501, 100), repeat=2))
    segments = [
        ((x, y), end)
        for x, y in junctions
        for end in ((x + 100, y), (x, y + 100))
        if rng.random() < 0.7
    ]
    origins = [
        (walker_id, rng.choice(junctions), rng.choice([150, 450]))
        for walker_id in [*range(1200), 0, 1, 2]
    ]
    expected = {}
    queue = list(origins)
    for walker_id, junction, remaining_m in queue:
        if remaining_m > expected.get((walker_id, *junction), -1):
            expected[walker_id, *junction] = remaining_m
            queue += [
                (walker_id, b if a == junction else a, remaining_m - 100)
                for a, b in segments
                if junction in (a, b)
            ]
    rows = [
        (walker_id, x * DEGREES_PER_METRE, y * DEGREES_PER_METRE, float(remaining_m))
        for walker_id, (x, y), remaining_m in origins
    ]
    origins_df = spark.createDataFrame(
        rows, "walker int, lon double, lat double, left_m double"
    )
    reachable_df = find_reachable_junctions(
        origins_df,
        build_street_edges(create_streets_df(spark, segments)),
        ["walker"],
        450,
    )
    actual = collect_tuples(
        reachable_df,
        "walker",
        f"round(lon / {DEGREES_PER_METRE})",
        f"round(lat / {DEGREES_PER_METRE})",
        "round(left_m)",
    )
    assert actual == sorted(
        (*key, remaining_m) for key, remaining_m in expected.items()
    )


def test_street_catchment_is_constrained_to_street_network(spark, origin, network):
    detour_path = [(0, 0), (0, 200), (600, 200), (600, 0)]
    direct_path = [(0, 0), (600, 0)]
    downtown_segments = list(pairwise([(10_000, 0), (10_000, 120), (10_000, 3000)]))
    detour_catchment, direct_catchment = (
        build_street_catchments(
            origin,
            network,
            Streets(create_streets_df(spark, [*pairwise(path), *downtown_segments])),
        ).first()
        for path in (detour_path, direct_path)
    )
    assert (detour_catchment.stop_count, direct_catchment.stop_count) == (1, 4)
    expected = {
        (300, 0): True,
        (300, 300): False,
        (10_000, 2000): True,
        (10_000, 2200): False,
        (10_500, 0): False,
    }
    assert {
        point: shapes.contains_point(
            direct_catchment.shape,
            point[0] * DEGREES_PER_METRE,
            point[1] * DEGREES_PER_METRE,
        )
        for point in expected
    } == expected


def test_missing_street_lengthens_access_and_transfer_walks(spark, origin, network):
    paths = [
        [(0, 0), (0, 200), (600, 200), (600, 0)],
        [(10_000, 0), (10_110, 0), (10_110, 120), (10_000, 120)],
    ]
    detours = [segment for path in paths for segment in pairwise(path)]
    shortcuts = [(path[0], path[-1]) for path in paths]

    def collect_walk_times(segments):
        _, access_walks_df, transfers_df = street_walks(
            origin, network, Streets(create_streets_df(spark, segments))
        )
        return collect_tuples(access_walks_df, "walk_sec"), collect_tuples(
            transfers_df.filter("stop_no != to_stop_no"), "walk_sec"
        )

    assert collect_walk_times(detours + shortcuts) == ([(600,)], [(120,)] * 2)
    assert collect_walk_times(detours) == ([(1000,)], [(340,)] * 2)


def test_street_audit_connects_only_identical_endpoints_and_links_to_nearest_junction(
    spark, origin, network
):
    self_loop = ((0, 0), (0, 0))
    crossing = ((300, -50), (300, 50))
    disconnected = ((650.5, 0), (9950, 0))
    main_segments = [((0, 99), (300, 0)), ((650, 0), (300, 0)), ((300, 0), (0, 99))]
    streets = Streets(
        create_streets_df(spark, [self_loop, crossing, *main_segments, disconnected])
    )
    audit_df = audit_street_links(
        origin, network.stops.filter("stop_id <= 'C'"), streets
    )
    assert collect_tuples(
        audit_df, "stop_id", "kind", "round(link_m)", "network_id", "network_junctions"
    ) == [
        (None, "pool", 99, 2, 3),
        ("A", "stop", 50, 2, 3),
        ("B", "stop", 50, 5, 2),
        ("C", "stop", None, None, None),
    ]
