"""Test the earliest-arrival search on synthetic timetables."""

import random

import pytest

from swimshed.operators.routing import compute_earliest_arrivals
from tests.support import collect_tuples
from tests.traffic import shuffled


def test_search_does_not_shuffle_reached_stops(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stop_time_exprs = (
        "int(id) AS stop_sequence",
        "int(id) AS arrival_sec",
        "int(id) AS departure_sec",
    )
    stop_times_df = spark.range(100).selectExpr(
        "0L AS trip_no", "id AS stop_no", *stop_time_exprs
    )
    transfers_df = spark.range(100).selectExpr(
        "id AS stop_no", "id AS to_stop_no", "0 AS walk_sec"
    )
    origins_df = spark.range(3000).selectExpr(
        "id AS who", "0L AS stop_no", "0 AS arrival_sec", "99 AS deadline_sec"
    )
    with shuffled(spark) as shuffle_metrics:
        assert (
            compute_earliest_arrivals(
                origins_df, stop_times_df, transfers_df, ["who"], 1
            ).count()
            == 300_000
        )
    assert shuffle_metrics.most_rows <= 3000


@pytest.mark.parametrize("max_rides", [2, None])
def test_search_across_districts_matches_brute_force(spark, max_rides):
    rng = random.Random(4)
    stops = [
        (district << 32) + position
        for district in range(-2, 3)
        for position in range(1, 9)
    ]
    trips = [(rng.randrange(60), rng.sample(stops, 5)) for _ in range(40)]
    trips = [
        [
            (stop, start_sec + 5 * n, start_sec + 5 * n + 1)
            for n, stop in enumerate(trip_stops)
        ]
        for start_sec, trip_stops in trips
    ]
    transfers = [(stop, stop, 0) for stop in stops] + [
        (*rng.sample(stops, 2), rng.randrange(6)) for _ in range(20)
    ]
    origins = [
        (traveller_id, 30 + traveller_id, rng.choice(stops), rng.randrange(30))
        for traveller_id in range(30)
        for _ in range(2)
    ]
    origins.append((30, 60, 99 << 32, 0))
    best_arrivals, labels, rides = {}, set(origins), 0
    while labels:
        for traveller_id, _, stop, time in labels:
            best_arrivals[traveller_id, stop] = min(
                best_arrivals.get((traveller_id, stop), (time, rides)), (time, rides)
            )
        if rides == max_rides:
            break
        rides += 1
        labels = {
            (traveller_id, deadline, to_stop, arrival_sec + walk_sec)
            for traveller_id, deadline, stop, time in labels
            for trip in trips
            for position, (from_stop, _, departure_sec) in enumerate(trip)
            if from_stop == stop and departure_sec >= time
            for alight_stop, arrival_sec, _ in trip[position + 1 :]
            for from_stop, to_stop, walk_sec in (
                [(alight_stop, alight_stop, 0)] if rides == max_rides else transfers
            )
            if from_stop == alight_stop and arrival_sec + walk_sec <= deadline
        }
    stop_times = [
        (trip_no, position, *stop_time)
        for trip_no, trip in enumerate(trips)
        for position, stop_time in enumerate(trip)
    ]
    stop_times_schema = "trip_no long, stop_sequence int, stop_no long, arrival_sec int, departure_sec int"
    arrivals_df = compute_earliest_arrivals(
        spark.createDataFrame(
            origins, "who int, deadline_sec int, stop_no long, arrival_sec int"
        ),
        spark.createDataFrame(stop_times, stop_times_schema),
        spark.createDataFrame(transfers, "stop_no long, to_stop_no long, walk_sec int"),
        ["who"],
        max_rides,
    )
    assert collect_tuples(
        arrivals_df, "who", "stop_no", "arrival_sec", "rides"
    ) == sorted(key + best_arrivals[key] for key in best_arrivals)


def create_chained_lines(spark, num_lines, trips_per_line):
    """Return the origin, stop times and transfers for 20-stop lines joined end to end, with one traveller at the first stop."""
    trip_stops_df = spark.range(num_lines * trips_per_line * 20).selectExpr(
        "id div 20 AS trip_no",
        "int(id % 20) AS stop_sequence",
        f"id div {20 * trips_per_line} * 19 + id % 20 AS stop_no",
    )
    stop_times_df = trip_stops_df.selectExpr(
        "*", "int(stop_no) AS arrival_sec", "int(stop_no) AS departure_sec"
    )
    transfers_df = spark.range(19 * num_lines + 1).selectExpr(
        "id AS stop_no", "id AS to_stop_no", "0 AS walk_sec"
    )
    return (
        spark.sql(
            "SELECT 0 AS who, 0L AS stop_no, 0 AS arrival_sec, 50 AS deadline_sec"
        ),
        stop_times_df,
        transfers_df,
    )


def test_scenario_search_does_not_shuffle_unreachable_stop_times(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    origins_df, stop_times_df, transfers_df = create_chained_lines(spark, 50, 10)
    scenario_origins_df = origins_df.selectExpr("*", "explode(array(0, 1)) AS scenario")
    trips_df = spark.range(500).selectExpr(
        "id AS trip_no", "if(id < 10, array(0, 1), array(0)) AS scenarios"
    )
    with shuffled(spark) as shuffle_metrics:
        actual = collect_tuples(
            compute_earliest_arrivals(
                scenario_origins_df,
                stop_times_df,
                transfers_df,
                ["scenario"],
                2,
                trips=trips_df,
            ),
            "scenario",
            "stop_no",
        )
    assert actual == [
        (scenario, stop)
        for scenario, num_stops in enumerate([39, 20])
        for stop in range(num_stops)
    ]
    assert shuffle_metrics.most_rows < 1000


def test_legs_use_ids_from_trip_and_stop_lookup_tables(spark):
    origins_df, stop_times_df, transfers_df = create_chained_lines(spark, 2, 1)
    stops_df = spark.range(39).selectExpr(
        "id AS stop_no", "'f' AS feed_id", "'s' || id AS stop_id"
    )
    trips_df = spark.range(2).selectExpr("id AS trip_no", "'t' || id AS trip_id")
    enriched_origins_df = origins_df.join(stops_df, "stop_no").selectExpr(
        "*", "0 AS start_sec"
    )
    arrivals_df = compute_earliest_arrivals(
        enriched_origins_df,
        stop_times_df,
        transfers_df,
        ["who"],
        2,
        trips=trips_df,
        stops=stops_df,
    )
    assert list(map(tuple, arrivals_df.filter("stop_no = 25").first().legs)) == [
        ("walk", "f", "s0", None, 0, 0),
        ("ride", "f", "s19", "t0", 0, 19),
        ("ride", "f", "s25", "t1", 19, 25),
    ]


def test_additional_rides_do_not_reshuffle_full_timetable(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    with shuffled(spark) as shuffle_metrics:
        actual = collect_tuples(
            compute_earliest_arrivals(
                *create_chained_lines(spark, 50, 10), ["who"], None
            ),
            "stop_no",
            "rides",
        )
    assert actual == [(stop, (stop + 18) // 19) for stop in range(51)]
    assert shuffle_metrics.most_rows < 1000
