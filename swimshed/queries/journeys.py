"""Queries on journeys between pools, stops and tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swimshed.dataset import Dataset
from swimshed.plans import reach, scenarios
from swimshed.plans.network import TravelRules

EVENING_DEPARTURES = range(17 * 3600, 19 * 3600 + 1, 600)


def walk_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops within the initial walking limit of each pool, with arrival times."""
    dataset = Dataset(spark, data_dir)
    return reach.compute_walk_access(dataset.origins, dataset.stops, dataset.rules)


def direct_ride_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at each stop reachable from a pool by a single ride within an hour."""
    dataset = Dataset(spark, data_dir)
    return scenarios.find_direct_rides(dataset.origins, dataset.network)


def reach_with_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at every stop within an hour of each pool, with at most one transfer."""
    dataset = Dataset(spark, data_dir)
    return reach.find_reachable_stops(dataset.origins, dataset.network)


def reach_unlimited_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at every stop within an hour of each pool, with unlimited transfers."""
    dataset = Dataset(spark, data_dir, TravelRules(transfers=None))
    return reach.find_reachable_stops(dataset.origins, dataset.network)


def fastest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of a fastest itinerary from each pool to each reachable stop."""
    dataset = Dataset(spark, data_dir)
    return reach.build_itineraries(dataset.origins, dataset.network)


def pool_tract_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute door-to-door travel times from each pool to every tract reachable within an hour."""
    dataset = Dataset(spark, data_dir)
    return reach.compute_travel_times(
        dataset.origins, dataset.network, dataset.outlines
    )


def approx_travel_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of pool-to-tract travel times, per metro and nationwide."""
    return reach.compute_travel_time_quantiles(pool_tract_travel_times(spark, data_dir))


def population_by_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population within 15, 30, 45 and 60 minutes of a pool."""
    dataset = Dataset(spark, data_dir)
    travel_times = reach.compute_travel_times(
        dataset.origins, dataset.network, dataset.outlines
    )
    return reach.compute_population_by_budget(
        travel_times, dataset.tracts, dataset.metros
    )


def population_near_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population within walking distance of evening service, to distinguish transit gaps from pool gaps."""
    dataset = Dataset(spark, data_dir)
    return reach.compute_population_near_service(
        dataset.tracts, dataset.metros, dataset.network
    )


def reach_by_departure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reachability from each pool for departures every ten minutes from 17:00 to 19:00."""
    dataset = Dataset(spark, data_dir)
    return scenarios.summarize_by_departure_time(
        dataset.origins, dataset.feeds, dataset.rules, EVENING_DEPARTURES
    )


def reach_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reachability from each pool for all seven days of the service date's week."""
    dataset = Dataset(spark, data_dir)
    return scenarios.summarize_by_day(
        dataset.origins,
        dataset.feeds,
        dataset.rules,
        *scenarios.get_week_bounds(dataset.rules.service_date),
    )


def arrive_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest departure from each stop that arrives at the pool by 18:00."""
    dataset = Dataset(spark, data_dir)
    return scenarios.compute_latest_departures(
        dataset.origins, dataset.feeds, dataset.rules
    )


def reach_bus_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bus-only reachability from each pool with that of the full network."""
    dataset = Dataset(spark, data_dir)
    return scenarios.compare_bus_only_reach(
        dataset.origins, dataset.network, dataset.feeds.routes
    )


def route_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reachability that pools would lose if a single route closed."""
    dataset = Dataset(spark, data_dir)
    return scenarios.route_closure_impact(dataset.origins, dataset.network)
