"""Travel rules and routing tables. All feeds of a metro are combined into one transit network."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.gtfs import may_be_in_time_range
from swimshed.functions.sphere import walk_seconds
from swimshed.operators.joins import salted_join, prefilter_by_bloom
from swimshed.operators.proximity import cluster_by_distance, distance_join
from swimshed.operators.routing import with_stop_numbers
from swimshed.plans.timetable import (
    filter_calls_at_known_stops,
    select_located_stops,
    find_active_trips,
)
from swimshed.plans.trips import build_valid_trip_chunks
from swimshed.sources.gtfs import Feeds
from swimshed.sources.schemas import FEED_KEYS, STOP_KEYS, TRIP_KEYS
from swimshed.workspace import (
    materialize_lookup,
    materialize,
    materialize_with_ids,
    run_concurrently,
)


@dataclass(frozen=True)
class TravelRules:
    """Routing parameters.

    Defaults: depart at 18:00 on a Wednesday, with at most a 20-minute first walk, one transfer and an hour in total.
    """

    service_date: date = date(2025, 4, 2)
    depart_sec: int = 18 * 3600
    budget_sec: int = 60 * 60
    transfers: int | None = 1
    first_walk_sec: int = 20 * 60
    change_walk_m: int = 400
    walk_m_per_sec: float = 1.4

    def __post_init__(self) -> None:
        if self.budget_sec <= 0 or self.walk_m_per_sec <= 0:
            raise ValueError("the time budget and the walking speed must be positive")
        if (
            min(
                self.depart_sec,
                self.transfers or 0,
                self.first_walk_sec,
                self.change_walk_m,
            )
            < 0
        ):
            raise ValueError("departure, transfers and walks cannot be negative")

    @property
    def deadline_sec(self) -> int:
        return self.depart_sec + self.budget_sec

    @property
    def max_rides(self) -> int | None:
        return None if self.transfers is None else self.transfers + 1

    @property
    def label(self) -> str:
        """An identifier that distinguishes results computed under different rules."""
        values = {**asdict(self), "walk_m_per_sec": float(self.walk_m_per_sec)}
        return " ".join(f"{name}={value}" for name, value in values.items())


@dataclass(frozen=True)
class Network:
    """Materialized routing tables, reusable across searches.

    `stops` and `trips` assign the surrogate keys `stop_no` and `trip_no`. The large tables, `calls` (stop times)
    and `changes` (walking transfers), are all numeric, which makes them several times cheaper to join and shuffle.
    For repeated searches, `scouted` can also hold timetables precomputed by district.
    """

    rules: TravelRules
    stops: DataFrame
    trips: DataFrame
    calls: DataFrame
    given_changes: DataFrame | None = None
    scouted: DataFrame | None = None

    @property
    def served_stops(self) -> DataFrame:
        """Stops with at least one stop time, which are the only stops where a ride can end."""
        return self.stops.join(
            self.calls.select("stop_no").distinct(), "stop_no", "left_semi"
        )

    @cached_property
    def changes(self) -> DataFrame:
        """Walking transfers available after a ride. Computed on first access unless `given_changes` is set."""
        if self.given_changes is not None:
            return self.given_changes
        walks = _short_walks(self.served_stops, self.stops, self.rules)
        return materialize_lookup(
            walks.select("stop_no", "to_stop_no", "walk_sec"), "changes"
        )


def build_network(
    feeds: Feeds,
    rules: TravelRules,
    seconds: tuple[int, int] | None = None,
    days: tuple[date, date] | None = None,
) -> Network:
    """Build the routing network for the rules' date and time window, or a wider range of `seconds` or `days`.

    Trips that do not run in the range are filtered out, mostly before their stop times are parsed or shuffled.
    """
    spark = feeds.stops.sparkSession
    start, end = seconds or (rules.depart_sec, rules.deadline_sec)
    maybe_in_range = may_be_in_time_range(
        "arrival_time", start, end
    ) | may_be_in_time_range("departure_time", start, end)
    candidate_trip_keys = (
        feeds.stop_times.filter(maybe_in_range).select(*TRIP_KEYS).distinct()
    )
    filtered_feeds = feeds._replace(
        trips=feeds.trips.join(candidate_trip_keys, TRIP_KEYS, "left_semi")
    )
    active_trips = find_active_trips(
        filtered_feeds, *(days or (rules.service_date, rules.service_date))
    )

    def prepare_stop_tables() -> tuple[DataFrame, DataFrame]:
        stops = materialize_lookup(
            with_stop_numbers(select_located_stops(feeds.stops)), "stops"
        )
        return stops, filter_calls_at_known_stops(feeds.stop_times, stops)

    trips, (stops, stop_times) = run_concurrently(
        spark,
        lambda: materialize_with_ids(active_trips, "trip_no"),
        prepare_stop_tables,
    )
    chunks = build_valid_trip_chunks(
        prefilter_by_bloom(stop_times, trips, TRIP_KEYS),
        trips.select(*TRIP_KEYS, "trip_no"),
    )
    calls = chunks.selectExpr(*FEED_KEYS, "trip_no", "inline(timed)")
    calls = calls.filter(f"departure_sec >= {start} AND arrival_sec <= {end}").join(
        stops, STOP_KEYS
    )
    calls = calls.select(
        "trip_no", "stop_sequence", "stop_no", "arrival_sec", "departure_sec"
    )
    return Network(rules, stops, trips, materialize_lookup(calls, "calls"))


def build_footpaths(stops: DataFrame, rules: TravelRules) -> DataFrame:
    """Return walking transfers between distinct stops of a metro, in both directions."""
    walks = _short_walks(stops, stops, rules).filter(
        "feed_id != to_feed_id OR stop_id != to_stop_id"
    )
    return walks.withColumnsRenamed(
        {"feed_id": "from_feed_id", "stop_id": "from_stop_id"}
    )


def cluster_stops(stops: DataFrame, rules: TravelRules) -> DataFrame:
    """Assign each stop to its connected component of footpaths, identified by its lowest (`feed_id`, `stop_id`)."""
    clustered = materialize(
        cluster_by_distance(stops, rules.change_walk_m, ["metro_key"]), "stop-groups"
    )
    per_feed = clustered.groupBy("component", "feed_id").agg(
        F.min("stop_id").alias("stop_id"), F.count("*").alias("stops")
    )
    clusters = per_feed.groupBy("component").agg(
        F.min("feed_id").alias("group_feed_id"),
        F.min_by("stop_id", "feed_id").alias("group_stop_id"),
        F.sum("stops").alias("group_size"),
        F.count("*").alias("feed_count"),
    )
    labelled = salted_join(
        clustered.select(*STOP_KEYS, "component"),
        materialize(clusters, "groups"),
        "component",
        "group_size",
    )
    return labelled.drop("component")


def _short_walks(
    from_stops: DataFrame, stops: DataFrame, rules: TravelRules
) -> DataFrame:
    """Pair each origin stop with every stop of its metro within transfer walking distance, including itself."""
    to_stops = stops.withColumnsRenamed(
        {column: f"to_{column}" for column in ("feed_id", "stop_id", "stop_no")}
    )
    pairs = distance_join(
        from_stops,
        to_stops,
        rules.change_walk_m,
        3 * rules.change_walk_m,
        ["metro_key"],
        dense=True,
    )
    return pairs.withColumn(
        "walk_sec", walk_seconds("distance_m", rules.walk_m_per_sec)
    )
