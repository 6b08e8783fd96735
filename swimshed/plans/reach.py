"""Reachability from each pool: stops, catchment areas and census tracts.

Origins are rows from `assign_pools_to_metros` that have coordinates. Walks use straight-line distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.estimates import percent, total
from swimshed.functions.sphere import walk_seconds
from swimshed.operators.discs import union_of_discs
from swimshed.operators.packing import pack_by_key
from swimshed.operators.proximity import distance_semi_join, distance_join
from swimshed.operators.routing import (
    build_district_timetables,
    compute_earliest_arrivals,
)
from swimshed.plans.census import (
    compute_tract_centroids,
    group_sum_columns,
    compute_metro_totals,
)
from swimshed.plans.network import Network, TravelRules
from swimshed.plans.pools import ORIGIN_KEYS
from swimshed.sources.schemas import STOP_KEYS
from swimshed.workspace import materialize_lookup, materialize, run_concurrently

# No metro key is needed, even for a facility listed under two metros, because their networks share no stops.
TRAVELLER_KEYS = ["facility_id"]
ORIGIN_STOP_KEYS = [*ORIGIN_KEYS, "feed_id", "stop_id"]
DISC_SIDES = 32

_QUANTILE_ACCURACY = 1000


def compute_walk_access(
    origins: DataFrame, stops: DataFrame, rules: TravelRules
) -> DataFrame:
    """Return same-metro stops within the access walk limit of each origin, with arrival times."""
    limit_sec, radius_m = _get_access_walk_limits(rules)
    return (
        distance_join(
            origins.select(*ORIGIN_KEYS, "lon", "lat"),
            stops,
            radius_m,
            radius_m,
            ["metro_key"],
        )
        .withColumn("walk_sec", walk_seconds("distance_m", rules.walk_m_per_sec))
        .filter(f"walk_sec <= {limit_sec}")
        .withColumn("arrival_sec", F.expr(f"{rules.depart_sec} + walk_sec"))
    )


def build_access_walks(
    origins: DataFrame, network: Network, traveller_keys: Sequence[str] = TRAVELLER_KEYS
) -> DataFrame:
    """Materialize the `walk_sec` from each traveller's origin to each nearby `stop_no`."""
    walks = compute_walk_access(origins, network.stops, network.rules)
    return materialize(
        walks.select(*traveller_keys, "stop_no", "walk_sec"), "first-walks"
    )


def prepare_walks_and_transfers(origins: DataFrame, network: Network) -> DataFrame:
    """Return the access walks, concurrently computing the transfers that the subsequent search needs."""
    return run_concurrently(
        origins.sparkSession,
        lambda: build_access_walks(origins, network),
        lambda: network.changes,
    )[0]


def build_initial_labels(
    access_walks: DataFrame, rules: TravelRules, departure: int | str | None = None
) -> DataFrame:
    """Build routing labels for the end of each access walk, leaving at `departure` (default: `rules.depart_sec`)."""
    departure = rules.depart_sec if departure is None else departure
    time_exprs = (
        f"{departure} + {rules.budget_sec} AS deadline_sec",
        f"{departure} + walk_sec AS arrival_sec",
    )
    return access_walks.selectExpr("* EXCEPT (walk_sec)", *time_exprs)


def search(access_walks: DataFrame, network: Network) -> DataFrame:
    """Return the earliest arrival, ride count and stop attributes for each stop reachable from the access walks."""
    return _compute_arrivals(access_walks, network).join(network.stops, "stop_no")


def precompute_network(network: Network) -> Network:
    """Precompute origin-independent routing data so that searches do not have to join the calls again."""
    rules, transfers = network.rules, network.changes
    _, radius_m = _get_access_walk_limits(rules)
    time_range = rules.depart_sec, rules.deadline_sec
    timetables = build_district_timetables(
        network.stops,
        network.calls,
        transfers,
        rules.max_rides,
        time_range,
        2 * radius_m,
    )
    return replace(network, given_changes=transfers, scouted=timetables)


def find_reachable_stops(origins: DataFrame, network: Network) -> DataFrame:
    """Return the earliest `arrival_sec` per origin and reachable stop, and the fewest `rides` that achieve it."""
    return search(prepare_walks_and_transfers(origins, network), network).select(
        *ORIGIN_STOP_KEYS, "arrival_sec", "rides"
    )


def build_itineraries(origins: DataFrame, network: Network) -> DataFrame:
    """Return the same arrivals as `find_reachable_stops`, each with the `legs` of one journey that achieves it."""
    rules = network.rules
    stop_lookup = network.stops.select("stop_no", *STOP_KEYS)
    initial_labels = build_initial_labels(
        prepare_walks_and_transfers(origins, network), rules
    ).join(stop_lookup, "stop_no")
    arrivals = compute_earliest_arrivals(
        initial_labels.withColumn("start_sec", F.lit(rules.depart_sec)),
        network.calls,
        network.changes,
        ORIGIN_KEYS,
        rules.max_rides,
        trips=network.trips.select("trip_no", "trip_id"),
        stops=stop_lookup.drop("metro_key"),
    )
    # Read the destination stop from the last leg to avoid a join.
    destination_exprs = (
        f"element_at(legs, -1).{name} AS {name}" for name in ("feed_id", "stop_id")
    )
    return arrivals.selectExpr(
        *ORIGIN_KEYS, *destination_exprs, "arrival_sec", "rides", "legs"
    )


def find_egress_starts(
    origins: DataFrame, access_walks: DataFrame, network: Network
) -> DataFrame:
    """Return egress walk start points (each origin and its reachable stops) with the remaining walk `radius_m`."""
    rules = network.rules
    location_cols = [*ORIGIN_KEYS, "lon", "lat"]
    at_origin = origins.selectExpr(
        *location_cols, f"{rules.depart_sec} AS arrival_sec", "true AS is_origin"
    )
    at_stops = search(access_walks, network).selectExpr(
        *location_cols, "arrival_sec", "false AS is_origin"
    )
    radius = F.expr(
        f"{float(rules.walk_m_per_sec)}D * ({rules.deadline_sec} - arrival_sec)"
    )
    return at_origin.unionByName(at_stops).withColumn("radius_m", radius)


def build_catchment_shapes(
    origins: DataFrame, network: Network, sides: int = DISC_SIDES
) -> DataFrame:
    """Return each origin with its `stop_count` and the `shape` of the area reachable within the time budget."""
    egress_starts = materialize(
        find_egress_starts(
            origins, prepare_walks_and_transfers(origins, network), network
        ),
        "walk-starts",
    )
    return with_catchment(
        origins, egress_starts, union_of_discs(egress_starts, ORIGIN_KEYS, sides)
    )


def with_catchment(
    origins: DataFrame, egress_starts: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Add each origin's catchment shape and `stop_count`, the number of stops among its egress start points."""
    stop_counts = egress_starts.groupBy(*ORIGIN_KEYS).agg(
        F.expr("count_if(NOT is_origin) AS stop_count")
    )
    return materialize_lookup(
        origins.join(stop_counts, ORIGIN_KEYS), "counted-origins"
    ).join(shapes.hint("merge"), ORIGIN_KEYS)


def compute_travel_times(
    origins: DataFrame, network: Network, tracts: DataFrame
) -> DataFrame:
    """Compute door-to-door `travel_sec` from each origin to each reachable tract centroid, in any metro."""
    rules = network.rules
    remaining_sec = f"{rules.deadline_sec} - first_sec"
    radius_m = f"{float(rules.walk_m_per_sec)}D * ({remaining_sec}) + 1"
    cell_m = 2 * rules.budget_sec * rules.walk_m_per_sec
    centroids = materialize_lookup(
        compute_tract_centroids(tracts, "geoid"), "tract-centres"
    )
    egress_walks = (
        distance_join(
            _collect_arrivals_by_place(origins, network),
            centroids,
            radius_m,
            cell_m,
            dense=True,
        )
        .withColumn("walk_sec", walk_seconds("distance_m", rules.walk_m_per_sec))
        .filter(f"first_sec + walk_sec <= {rules.deadline_sec}")
        .selectExpr(
            "metro_key",
            "geoid",
            "is_origin",
            "walk_sec",
            "inline(arrays_zip(facility_id, arrival_sec))",
        )
        .withColumn(
            "travel_sec", F.expr(f"arrival_sec - {rules.depart_sec} + walk_sec")
        )
    )
    return (
        egress_walks.filter(f"travel_sec <= {rules.budget_sec}")
        .groupBy(*ORIGIN_KEYS, "geoid")
        .agg(
            F.min("travel_sec").alias("travel_sec"),
            F.expr(
                "min(if(is_origin, travel_sec, NULL)) <=> min(travel_sec) AS walk_only"
            ),
        )
    )


def compute_travel_time_quantiles(travel_times: DataFrame) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles per metro and overall (null `metro_key`)."""
    with_overall = travel_times.withColumn(
        "metro_key", F.expr("explode(array(metro_key, NULL))")
    )
    summary = with_overall.groupBy("metro_key").agg(
        F.count("*").alias("pair_count"),
        F.percentile_approx("travel_sec", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "p"
        ),
    )
    return summary.selectExpr(
        "* EXCEPT (p)", "p[0] AS p10_sec", "p[1] AS p50_sec", "p[2] AS p90_sec"
    )


def compute_population_by_budget(
    travel_times: DataFrame,
    tracts: DataFrame,
    metros: DataFrame,
    budgets_min: Sequence[int] = (15, 30, 45, 60),
) -> DataFrame:
    """Sum the population of tracts reachable from a pool in the same metro, for each time budget."""
    budgets = F.explode(F.lit(list(budgets_min))).alias("budget_min")
    min_times = travel_times.groupBy("metro_key", "geoid").agg(
        F.min("travel_sec").alias("travel_sec")
    )
    reached = (
        min_times.join(tracts, ["metro_key", "geoid"])
        .select("*", budgets)
        .filter("travel_sec <= 60 * budget_min")
        .groupBy("metro_key", "budget_min")
        .agg(F.count("*").alias("tracts_reached"), *group_sum_columns())
    )
    metro_budgets = compute_metro_totals(tracts, metros).select(
        "metro_key", budgets, F.col("population").alias("everyone")
    )
    coverage = metro_budgets.join(reached, ["metro_key", "budget_min"], "left").fillna(
        0
    )
    return coverage.withColumn(
        "population_pct", percent("population", "everyone")
    ).drop("everyone")


def compute_population_near_service(
    tracts: DataFrame, metros: DataFrame, network: Network
) -> DataFrame:
    """Sum the population within an access walk of a same-metro stop that has a departure in the travel window."""
    rules = network.rules
    departures = network.calls.filter(
        f"departure_sec BETWEEN {rules.depart_sec} AND {rules.deadline_sec}"
    )
    served_stops = network.stops.join(
        departures.select("stop_no").distinct(), "stop_no", "left_semi"
    )
    radius_m = rules.first_walk_sec * rules.walk_m_per_sec
    centroids = compute_tract_centroids(tracts, "metro_key", "geoid", "population")
    nearby_totals = (
        distance_semi_join(centroids, served_stops, radius_m, ["metro_key"])
        .groupBy("metro_key")
        .agg(F.count("*").alias("tracts_near"), total("population", "population_near"))
    )
    coverage = (
        compute_metro_totals(tracts, metros)
        .join(nearby_totals, "metro_key", "left")
        .fillna(0)
    )
    population_pct = percent("population_near", "population").alias("population_pct")
    return coverage.select(
        "metro_key", "tracts_near", "population_near", population_pct
    )


def _get_access_walk_limits(rules: TravelRules) -> tuple[int, float]:
    """Return the maximum access walk duration in seconds and an upper bound on its distance in metres."""
    limit_sec = min(rules.first_walk_sec, rules.budget_sec)
    return limit_sec, (limit_sec + 1) * rules.walk_m_per_sec


def _compute_arrivals(access_walks: DataFrame, network: Network) -> DataFrame:
    initial_labels = build_initial_labels(access_walks, network.rules)
    max_rides = network.rules.max_rides
    return compute_earliest_arrivals(
        initial_labels,
        network.calls,
        network.changes,
        TRAVELLER_KEYS,
        max_rides,
        scouted=network.scouted,
    )


def _collect_arrivals_by_place(origins: DataFrame, network: Network) -> DataFrame:
    """Return origins and reachable stops with facility and arrival arrays, and the earliest arrival as `first_sec`.

    Search output is packed into arrays directly, so arrivals are never sorted or shuffled individually and all origins
    in a row share its egress walks. A stop may span several rows, so row size stays bounded however many origins reach it.
    """
    location_cols = ["metro_key", "lon", "lat"]
    arrival_cols = ["facility_id", "arrival_sec"]
    packed_arrivals = pack_by_key(
        _compute_arrivals(prepare_walks_and_transfers(origins, network), network),
        ["stop_no"],
        arrival_cols,
    )
    at_stops = packed_arrivals.join(network.stops, "stop_no").selectExpr(
        *location_cols, *arrival_cols, "false AS is_origin"
    )
    at_origins = origins.selectExpr(
        *location_cols,
        "array(facility_id)",
        f"array({network.rules.depart_sec})",
        "true",
    )
    return at_stops.union(at_origins).withColumn(
        "first_sec", F.array_min("arrival_sec")
    )
