"""Test that stop times are packed by trip before shuffling. The feeds and their data errors are synthetic."""

import random

import pytest

from swimshed.plans import audits, timetable
from swimshed.plans.trips import build_trip_chunks
from swimshed.workspace import materialize
from tests.support import collect_tuples
from tests.test_routing import SERVICE_DATE, create_feeds
from tests.traffic import shuffled

STOPS = {f"s{i}": (100 * i, 0) for i in range(20)}


def make_stop_times(num_trips, stops_per_trip):
    times = [
        f"{8 + sequence // 60}:{sequence % 60:02}:00"
        for sequence in range(stops_per_trip)
    ]
    return [
        (f"t{trip}", time, time, f"s{sequence % 20}", sequence)
        for trip in range(num_trips)
        for sequence, time in enumerate(times)
    ]


@pytest.fixture
def long_feeds(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    stop_times = make_stop_times(50, 200)
    return create_feeds(spark, STOPS, [stop_times[0], *stop_times])


@pytest.fixture
def scrambled_feeds(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    stop_times = make_stop_times(3, 30) * 2 + [
        ("t0", "7:00:00", None, "s0", 30),
        ("t1", "x", "", None, 30),
    ]
    random.Random(1).shuffle(stop_times)
    return create_feeds(spark, STOPS, stop_times)


def test_timetable_shuffles_trips_instead_of_stop_times(spark, long_feeds):
    with shuffled(spark) as shuffle_metrics:
        assert timetable.build_timetable(long_feeds, SERVICE_DATE).count() == 10_000
    assert shuffle_metrics.most_rows < 2000


def test_timetable_deduplicates_and_groups_unordered_stop_times_by_trip(
    scrambled_feeds,
):
    stop_times = collect_tuples(
        timetable.build_timetable(scrambled_feeds, SERVICE_DATE),
        "trip_id",
        "stop_sequence",
        "last_sequence",
    )
    assert stop_times == [
        (trip, sequence, 29) for trip in ("t1", "t2") for sequence in range(30)
    ]


def test_partition_size_stays_bounded_as_timetable_grows(spark, configure):
    def get_max_trips_per_partition(num_trips):
        trip_exprs = (
            "'m' AS metro_key",
            "'f' AS feed_id",
            "string(id div 20) AS trip_id",
            "int(id % 20) AS stop_sequence",
        )
        stop_time_exprs = (
            "sha2(string(id), 512) AS stop_id",
            "'8:00:00' AS arrival_time",
            "'8:00:00' AS departure_time",
        )
        chunks_df = build_trip_chunks(
            materialize(
                spark.range(20 * num_trips).selectExpr(*trip_exprs, *stop_time_exprs),
                "calls",
            )
        )
        partition_sizes = chunks_df.select("trip_id").rdd.glom().map(len).collect()
        assert sum(partition_sizes) == num_trips
        return max(partition_sizes)

    configure("spark.sql.shuffle.partitions", "1")
    assert get_max_trips_per_partition(6000) < 1.5 * get_max_trips_per_partition(1500)


def test_feed_audit_shuffles_trips_instead_of_stop_times(spark, long_feeds):
    with shuffled(spark) as shuffle_metrics:
        assert (
            collect_tuples(
                audits.find_feed_issues(long_feeds), "issue", "occurrences"
            ).count(("repeated_call", 1))
            == 1
        )
    assert shuffle_metrics.most_rows < 2000


def test_feed_audit_detects_duplicates_in_unordered_input(scrambled_feeds):
    issue_counts = dict(
        collect_tuples(
            audits.count_feed_issues(audits.find_feed_issues(scrambled_feeds)),
            "issue",
            "issue_count",
        )
    )
    assert issue_counts == {
        "backward_trip": 1,
        "bad_time": 1,
        "repeated_call": 90,
        "unknown_route": 3,
        "unknown_stop": 1,
    }


def test_feed_inventory_shuffles_trips_instead_of_stop_times(spark, long_feeds):
    with shuffled(spark) as shuffle_metrics:
        file_stats = collect_tuples(
            audits.build_feed_inventory(long_feeds),
            "file_name",
            "row_count",
            "distinct_rows",
        )
    assert (
        "stop_times.txt",
        10_001,
        10_000,
    ) in file_stats and shuffle_metrics.most_rows < 2000


def test_feed_inventory_counts_distinct_rows_in_unordered_input(scrambled_feeds):
    file_stats = collect_tuples(
        audits.build_feed_inventory(scrambled_feeds),
        "file_name",
        "row_count",
        "distinct_rows",
        "filled_values",
    )
    assert ("stop_times.txt", 182, 92, 908) in file_stats


def test_compute_headways_shuffles_departures_once(spark):
    key_exprs = (
        "'m' AS metro_key",
        "'f' AS feed_id",
        "string(id % 4) AS stop_id",
        "'r' AS route_id",
        "0 AS direction_id",
    )
    stop_times_df = materialize(
        spark.range(40_000).selectExpr(*key_exprs, "int(id) AS departure_sec"), "calls"
    )
    with shuffled(spark) as baseline_metrics:
        stop_times_df.repartition(8, "stop_id").write.format("noop").mode(
            "append"
        ).save()
    with shuffled(spark) as shuffle_metrics:
        headways_df = timetable.compute_headways(
            stop_times_df.selectExpr("*", "0 AS stop_sequence", "1 AS last_sequence"),
            0,
            0,
        )
        assert (
            collect_tuples(headways_df, "departures", "median_gap_sec")
            == [(10_000, 4)] * 4
        )
    assert shuffle_metrics.bytes < 1.3 * baseline_metrics.bytes
