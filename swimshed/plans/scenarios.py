"""Pool reachability by departure time, service date, travel direction and available routes.

The scenario is an extra column in the traveller key, so all scenarios run in a single search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.estimates import total
from swimshed.operators.ordering import top_k
from swimshed.operators.routing import (
    find_alightings,
    apply_transfers,
    earliest,
    compute_earliest_arrivals,
    reverse_timetable,
)
from swimshed.plans.network import Network, TravelRules, build_network
from swimshed.plans.pools import ORIGIN_KEYS
from swimshed.plans.reach import (
    ORIGIN_STOP_KEYS,
    TRAVELLER_KEYS,
    build_initial_labels,
    build_access_walks,
)
from swimshed.sources.gtfs import Feeds
from swimshed.sources.schemas import ROUTE_KEYS
from swimshed.workspace import materialize_lookup, materialize, materialize_with_ids

BUS_ROUTE_TYPE = 3

_STOP_TRAVELLER_KEYS = ["stop_no", *TRAVELLER_KEYS]


def find_direct_rides(origins: DataFrame, network: Network) -> DataFrame:
    """Return the earliest arrival and the number of trips within the time budget for each stop reachable in one ride."""
    initial_labels = build_initial_labels(
        build_access_walks(origins, network), network.rules
    )
    arrivals = (
        find_alightings(initial_labels, network.calls, TRAVELLER_KEYS)
        .groupBy(*_STOP_TRAVELLER_KEYS)
        .agg(
            F.min("arrival_sec").alias("arrival_sec"),
            F.count_distinct("trip_no").alias("trip_count"),
        )
    )
    return arrivals.join(network.stops, "stop_no").select(
        *ORIGIN_STOP_KEYS, "arrival_sec", "trip_count"
    )


def summarize_by_departure_time(
    origins: DataFrame, feeds: Feeds, rules: TravelRules, departures: Sequence[int]
) -> DataFrame:
    """Return the reachable stop count and mean travel time per origin and departure time in seconds."""
    network = build_network(
        feeds, rules, seconds=(min(departures), max(departures) + rules.budget_sec)
    )
    departure_col = F.explode(F.lit(list(departures))).alias("depart_sec")
    initial_labels = build_initial_labels(
        build_access_walks(origins, network, ORIGIN_KEYS).select("*", departure_col),
        rules,
        "depart_sec",
    )
    return _summarize_searches(
        origins.select(*ORIGIN_KEYS, departure_col),
        _search_scenarios(initial_labels, network, "depart_sec"),
        network,
    )


def summarize_by_day(
    origins: DataFrame,
    feeds: Feeds,
    rules: TravelRules,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the reachable stop count and mean travel time per origin and service date."""
    network = build_network(feeds, rules, days=(start_date, end_date))
    day_offsets_expr = f"transform(service_dates, day -> datediff(day, DATE '{start_date}')) AS scenarios"
    trips = network.trips.selectExpr("trip_no", day_offsets_expr)
    date_col = F.expr(
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS service_date"
    )
    walks = build_access_walks(origins, network, ORIGIN_KEYS).select("*", date_col)
    initial_labels = build_initial_labels(
        walks.withColumn("scenario", F.datediff("service_date", F.lit(start_date))),
        rules,
    )
    return _summarize_searches(
        origins.select(*ORIGIN_KEYS, date_col),
        _search_scenarios(initial_labels, network, "service_date", trips),
        network,
    )


def get_week_bounds(day: date) -> tuple[date, date]:
    monday = day - timedelta(days=day.weekday())
    return monday, monday + timedelta(days=6)


def compute_latest_departures(
    origins: DataFrame, feeds: Feeds, rules: TravelRules
) -> DataFrame:
    """Return the latest `leave_sec` from each stop that reaches the pool by `rules.depart_sec`."""
    network = build_network(
        feeds, rules, seconds=(rules.depart_sec - rules.budget_sec, rules.depart_sec)
    )
    initial_labels = build_initial_labels(
        build_access_walks(origins, network), rules, -rules.depart_sec
    )
    reversed_calls = reverse_timetable(network.calls)
    arrivals = compute_earliest_arrivals(
        initial_labels, reversed_calls, network.changes, TRAVELLER_KEYS, rules.max_rides
    )
    return arrivals.join(network.stops, "stop_no").selectExpr(
        *ORIGIN_STOP_KEYS, "-arrival_sec AS leave_sec", "rides"
    )


def compare_bus_only_reach(
    origins: DataFrame, network: Network, routes: DataFrame
) -> DataFrame:
    """Return each origin's all-mode and bus-only stop counts, and the delay from using only buses."""
    bus_routes = (
        routes.filter(f"route_type = {BUS_ROUTE_TYPE}")
        .selectExpr(*ROUTE_KEYS, "true AS is_bus")
        .distinct()
    )
    trip_modes = network.trips.join(bus_routes, ROUTE_KEYS, "left")
    trips = trip_modes.selectExpr(
        "trip_no", "if(is_bus, array(0, 1), array(0)) AS scenarios"
    )
    scenario_expr = "posexplode(array(false, true)) AS (scenario, by_bus)"
    walks = build_access_walks(origins, network, ORIGIN_KEYS).selectExpr(
        "*", scenario_expr
    )
    arrivals = _search_scenarios(
        build_initial_labels(walks, network.rules), network, "by_bus", trips
    )
    delay = F.expr("min(if(by_bus, arrival_sec, NULL)) - min(arrival_sec) AS delay_sec")
    counts = (
        arrivals.groupBy("stop_no", *ORIGIN_KEYS)
        .agg(delay)
        .groupBy(*ORIGIN_KEYS)
        .agg(
            F.count("*").alias("stop_count"),
            F.count("delay_sec").alias("bus_stop_count"),
            F.expr("count_if(delay_sec > 0) AS delayed_stops"),
            total("delay_sec"),
        )
    )
    return origins.select(*ORIGIN_KEYS).join(counts, ORIGIN_KEYS, "left").fillna(0)


def route_closure_impact(origins: DataFrame, network: Network) -> DataFrame:
    """Count the origin-stop pairs that would be lost or delayed by closing each route individually.

    A single search keeps the earliest arrival per route combination. Only routes on a pair's fastest
    journey affect it, and the fallback is the fastest combination that excludes the closed route.
    """
    if network.rules.transfers != 1:
        raise ValueError("route closures are worked out for journeys with one transfer")
    routes = materialize_with_ids(
        network.trips.filter("route_id IS NOT NULL").select(*ROUTE_KEYS).distinct(),
        "route_no",
    )
    network = _with_trip_attributes(
        network, network.trips.join(routes, ROUTE_KEYS).select("trip_no", "route_no")
    )
    candidates = _compute_arrivals_by_routes(origins, network)
    arrival_window = Window.partitionBy(*_STOP_TRAVELLER_KEYS).orderBy(
        "arrival_sec", "first_route", "second_route"
    )
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    route_cols = ("first_route", "second_route")
    with_best_routes = candidates.withColumns(
        {f"best_{name}": F.first(name).over(full_window) for name in route_cols}
    )
    fallbacks = {
        f"without_{name}": _earliest_arrival_excluding(f"best_{name}").over(full_window)
        for name in route_cols
    }
    stack_args = ", ".join(
        f"{name}, without_{name} - arrival_sec" for name in route_cols
    )
    impacts = (
        with_best_routes.withColumns(
            {**fallbacks, "place": F.row_number().over(arrival_window)}
        )
        .filter("place = 1")
        .withColumn("second_route", F.nullif("second_route", "first_route"))
        .selectExpr(*TRAVELLER_KEYS, f"stack(2, {stack_args}) AS (route_no, delay_sec)")
        .filter("route_no IS NOT NULL AND NOT delay_sec <=> 0")
        .groupBy("route_no")
        .agg(
            F.count_distinct("facility_id").alias("pools_affected"),
            F.expr("count_if(delay_sec IS NULL) AS lost_pairs"),
            F.count("delay_sec").alias("delayed_pairs"),
            total("delay_sec"),
        )
    )
    return routes.join(impacts, "route_no").drop("route_no")


def _compute_arrivals_by_routes(origins: DataFrame, network: Network) -> DataFrame:
    """Return candidate arrivals, including the earliest per origin, stop and route pair. Unused rides have null routes."""
    one_route_keys = [*TRAVELLER_KEYS, "first_route"]
    two_route_keys = [*TRAVELLER_KEYS, "first_route", "second_route"]
    initial_labels = build_initial_labels(
        build_access_walks(origins, network), network.rules
    )
    first_rides = find_alightings(
        initial_labels, network.calls, TRAVELLER_KEYS
    ).withColumnRenamed("route_no", "first_route")
    transferred = materialize(
        apply_transfers(
            earliest(first_rides, one_route_keys), network.changes, one_route_keys
        ),
        "first-rides",
    )
    # Keep only the two earliest arrivals per traveller and stop: closing one route cannot eliminate both.
    boarding_labels = top_k(
        transferred, _STOP_TRAVELLER_KEYS, ["arrival_sec", "first_route"], 2
    ).drop("place")
    second_rides = find_alightings(
        boarding_labels, network.calls, one_route_keys
    ).withColumnRenamed("route_no", "second_route")
    candidates = second_rides.select(
        "stop_no", *two_route_keys, "arrival_sec"
    ).unionByName(transferred, allowMissingColumns=True)
    return candidates.unionByName(initial_labels, allowMissingColumns=True)


def _with_trip_attributes(network: Network, trip_attributes: DataFrame) -> Network:
    """Join trip attributes onto the network's calls so that they are available during a search."""
    return replace(
        network,
        calls=materialize_lookup(
            network.calls.join(trip_attributes, "trip_no", "left"), "calls"
        ),
    )


def _earliest_arrival_excluding(route_col: str) -> Column:
    return F.expr(
        f"min(if(first_route <=> {route_col} OR second_route <=> {route_col}, NULL, arrival_sec))"
    )


def _search_scenarios(
    initial_labels: DataFrame,
    network: Network,
    scenario_col: str,
    trips: DataFrame | None = None,
) -> DataFrame:
    traveller_keys = [*ORIGIN_KEYS, scenario_col]
    return compute_earliest_arrivals(
        initial_labels,
        network.calls,
        network.changes,
        traveller_keys,
        network.rules.max_rides,
        trips=trips,
    )


def _summarize_searches(
    searches: DataFrame, arrivals: DataFrame, network: Network
) -> DataFrame:
    summary = arrivals.groupBy(*searches.columns).agg(
        F.count("*").alias("stop_count"),
        F.expr(
            f"avg(arrival_sec - deadline_sec + {network.rules.budget_sec}) AS mean_travel_sec"
        ),
    )
    return searches.join(summary, searches.columns, "left").fillna(0, "stop_count")
