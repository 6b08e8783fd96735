"""Catchments with walks routed along streets. Straight-line walks cross rivers and rail yards, overstating reach.

A street is a segment with two distinct endpoints, called junctions. Each pool or stop is snapped to the nearest
junction within `off_street_m`. If there is none, it is unreachable on foot, though a ride can still end there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.sphere import walk_seconds
from swimshed.operators.components import connected_components
from swimshed.operators.corridors import land_beside_streets
from swimshed.operators.joins import with_group_aggregates
from swimshed.operators.ordering import top_k
from swimshed.operators.proximity import distance_join
from swimshed.operators.street_walks import build_street_edges, find_reachable_junctions
from swimshed.plans.network import Network
from swimshed.plans.pools import ORIGIN_KEYS
from swimshed.plans.reach import (
    DISC_SIDES,
    TRAVELLER_KEYS,
    find_egress_starts,
    with_catchment,
)
from swimshed.sources.schemas import STOP_KEYS
from swimshed.workspace import materialize_lookup, materialize, run_concurrently

OFF_STREET_M = 100

_COORDINATE_COLUMNS = ["lon", "lat"]


class Streets:
    """A street graph for walk routing. Walks may start or end up to `off_street_m` from the network."""

    def __init__(self, segments: DataFrame, off_street_m: float = OFF_STREET_M):
        self.off_street_m = off_street_m
        located = segments.dropna(subset=["from_lon", "from_lat", "to_lon", "to_lat"])
        self.segments = located.filter("from_lon != to_lon OR from_lat != to_lat")

    @cached_property
    def steps(self) -> DataFrame:
        return materialize(build_street_edges(self.segments), "street-steps")

    @property
    def junctions(self) -> DataFrame:
        """Distinct junctions, each with the lowest `segment_id` among its incident segments."""
        endpoints = self.segments.selectExpr(
            "segment_id", "stack(2, from_lon, from_lat, to_lon, to_lat) AS (lon, lat)"
        )
        return endpoints.groupBy(*_COORDINATE_COLUMNS).agg(
            F.min("segment_id").alias("segment_id")
        )

    def links(self, locations: DataFrame) -> DataFrame:
        """Snap each distinct point to the nearest `junction` in range, `link_m` away. Break ties by lowest lon, then lat."""
        junctions = self.junctions.selectExpr(
            *_COORDINATE_COLUMNS, "struct(lon, lat) AS junction"
        )
        points = (
            locations.select(*_COORDINATE_COLUMNS)
            .distinct()
            .selectExpr("*", "lon AS spot_lon", "lat AS spot_lat")
        )
        candidates = distance_join(
            points, junctions, self.off_street_m, 4 * self.off_street_m
        )
        nearest = top_k(
            candidates, ["spot_lon", "spot_lat"], ["distance_m", "junction"], 1
        )
        links = nearest.selectExpr(
            "spot_lon AS lon", "spot_lat AS lat", "junction", "distance_m AS link_m"
        )
        return materialize_lookup(links, "street-links")

    def networks(self) -> DataFrame:
        """Return each `junction` with the lowest segment ID and the junction count of its connected component."""
        endpoint_exprs = (
            f"{_junction_key_sql(prefix)} AS {alias}"
            for prefix, alias in (("from_", "a"), ("to_", "b"))
        )
        # Range-partition by location so that most connections fall within a single partition.
        edges = self.segments.repartitionByRange("from_lon", "from_lat").selectExpr(
            *endpoint_exprs
        )
        nodes = self.junctions.selectExpr(
            "struct(lon, lat) AS junction",
            "segment_id",
            f"{_junction_key_sql('')} AS node",
        )
        members = nodes.join(connected_components(edges), "node").drop("node")
        with_stats = with_group_aggregates(
            members,
            "component",
            "network_junctions",
            F.min("segment_id").alias("network_id"),
        )
        return with_stats.drop("component", "segment_id")

    def walk(
        self,
        starts: DataFrame,
        links: DataFrame,
        traveller_keys: Sequence[str],
        max_m: float,
    ) -> DataFrame:
        """Return the junctions within a `left_m`-metre walk of the start points, with the remaining distance."""
        entries = starts.join(links, _COORDINATE_COLUMNS).filter("link_m <= left_m")
        start_junctions = entries.selectExpr(
            *traveller_keys, "junction.*", "left_m - link_m AS left_m"
        )
        return find_reachable_junctions(
            start_junctions, self.steps, traveller_keys, max_m
        )


def street_walks(
    origins: DataFrame, network: Network, streets: Streets
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the street links for all origins and stops, the access walks, and the transfer walks."""
    spark, rules = origins.sparkSession, network.rules
    locations = origins.select(*_COORDINATE_COLUMNS).union(
        network.stops.select(*_COORDINATE_COLUMNS)
    )
    links, _ = run_concurrently(
        spark, partial(streets.links, locations), lambda: streets.steps
    )
    stop_links = network.stops.join(links, _COORDINATE_COLUMNS).selectExpr(
        "metro_key", "stop_no AS to_stop_no", "junction.*", "link_m"
    )

    def find_walks_to_stops(points: DataFrame, key: str, max_m: float) -> DataFrame:
        reached = streets.walk(
            points.withColumn("left_m", F.lit(float(max_m))),
            links,
            ["metro_key", key],
            max_m,
        )
        walk_sec = walk_seconds(
            f"({max_m}D - left_m + link_m)", rules.walk_m_per_sec
        ).alias("walk_sec")
        return (
            reached.join(stop_links, ["metro_key", *_COORDINATE_COLUMNS])
            .filter("link_m <= left_m")
            .select(key, "to_stop_no", walk_sec)
        )

    def compute_access_walks() -> DataFrame:
        walks = find_walks_to_stops(
            origins,
            *TRAVELLER_KEYS,
            min(rules.first_walk_sec, rules.budget_sec) * rules.walk_m_per_sec,
        )
        return materialize(
            walks.withColumnRenamed("to_stop_no", "stop_no"), "first-walks"
        )

    def compute_transfers() -> DataFrame:
        walks = find_walks_to_stops(
            network.served_stops, "stop_no", rules.change_walk_m
        ).filter("stop_no != to_stop_no")
        return materialize_lookup(
            walks.union(network.served_stops.selectExpr("stop_no", "stop_no", "0")),
            "changes",
        )

    return links, *run_concurrently(spark, compute_access_walks, compute_transfers)


def build_street_catchments(
    origins: DataFrame, network: Network, streets: Streets
) -> DataFrame:
    """Build catchments like `reach.build_catchment_shapes`, routing access, transfer and egress walks along streets."""
    links, access_walks, transfers = street_walks(origins, network, streets)
    rules = network.rules
    with_street_transfers = replace(network, given_changes=transfers)
    egress_starts = materialize(
        find_egress_starts(origins, access_walks, with_street_transfers), "walk-starts"
    )
    starts = egress_starts.selectExpr(
        *ORIGIN_KEYS, *_COORDINATE_COLUMNS, "radius_m AS left_m"
    )
    reached = materialize(
        streets.walk(
            starts, links, ORIGIN_KEYS, rules.budget_sec * rules.walk_m_per_sec
        ),
        "junctions",
    )
    shapes = land_beside_streets(
        reached, starts, streets.steps, ORIGIN_KEYS, streets.off_street_m, DISC_SIDES
    )
    return with_catchment(origins, egress_starts, shapes)


def audit_street_links(
    origins: DataFrame, stops: DataFrame, streets: Streets
) -> DataFrame:
    """Return each pool and stop with its `link_m` and connected street component, or nulls if it is unlinked."""
    pools = origins.selectExpr("'pool' AS kind", *ORIGIN_KEYS, *_COORDINATE_COLUMNS)
    locations = pools.unionByName(
        stops.selectExpr("'stop' AS kind", *STOP_KEYS, *_COORDINATE_COLUMNS),
        allowMissingColumns=True,
    )
    links, components = run_concurrently(
        origins.sparkSession, partial(streets.links, locations), streets.networks
    )
    linked = locations.join(
        links.join(components, "junction"), _COORDINATE_COLUMNS, "left"
    )
    return linked.select(
        "kind",
        *ORIGIN_KEYS,
        "feed_id",
        "stop_id",
        "link_m",
        "network_id",
        "network_junctions",
    )


def _junction_key_sql(prefix: str) -> str:
    """Return SQL for a string key that uniquely identifies a point. Adding zero normalizes negative zero."""
    return f"concat_ws(' ', {prefix}lon + 0D, {prefix}lat + 0D)"
