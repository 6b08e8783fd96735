"""Pool preparation: metro assignment, location and routing status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.geometry import expand_struct, point_from_geojson
from swimshed.functions.labels import build_caption
from swimshed.operators.joins import join_null_safe, join_on_prefix
from swimshed.operators.ordering import top_k
from swimshed.operators.proximity import knn_join
from swimshed.operators.spatial_join import point_in_polygon_join
from swimshed.plans.census import COUNTY_KEYS, compute_tract_centroids

POOL_KEYS = ["metro_key", "club_name", "pool_name"]
ORIGIN_KEYS = ["metro_key", "facility_id"]


def with_coordinates(facilities: DataFrame) -> DataFrame:
    return facilities.select("*", expand_struct(point_from_geojson("geometry"))).drop(
        "geometry"
    )


def drop_missing_coordinates(pools: DataFrame) -> DataFrame:
    return pools.filter("lon IS NOT NULL AND lat IS NOT NULL")


def assign_pools_to_metros(facilities: DataFrame, metros: DataFrame) -> DataFrame:
    """Assign each facility to every metro whose `name_prefix` is a prefix of the facility's `metro_name`."""
    prefixes = metros.select("metro_key", "name_prefix")
    matched = join_on_prefix(
        with_coordinates(facilities), prefixes, "metro_name", "name_prefix"
    )
    return matched.select(*ORIGIN_KEYS, "club_name", "pool_name", "lon", "lat")


def deduplicate_pools(pools: DataFrame) -> DataFrame:
    """Drop rows without coordinates, then keep the row with the lowest `facility_id` for each pool."""
    return top_k(drop_missing_coordinates(pools), POOL_KEYS, ["facility_id"], 1).drop(
        "place"
    )


def find_pending_pools(pools: DataFrame, catchments: DataFrame) -> DataFrame:
    """Return pools with no stored catchment, adding a display `label`. Expects deduplicated pools."""
    pending = join_null_safe(
        pools, catchments.select(*POOL_KEYS).distinct(), POOL_KEYS, "left_anti"
    )
    return pending.withColumn("label", build_caption("club_name", "pool_name"))


def summarize_routing_status(pools: DataFrame, catchments: DataFrame) -> DataFrame:
    """Count total pools and pools with a stored catchment per metro. Expects deduplicated pools."""
    status = join_null_safe(
        pools,
        catchments.selectExpr(*POOL_KEYS, "true AS done").distinct(),
        POOL_KEYS,
        "left",
    )
    return status.groupBy("metro_key").agg(
        F.count("done").alias("pools_done"), F.count("*").alias("pools_total")
    )


def find_host_tracts(
    facilities: DataFrame,
    tract_shapes: DataFrame,
    demographics: DataFrame,
    county_metro: DataFrame,
) -> DataFrame:
    """Return each facility's containing tract, its median income, and whether its CBSA matches `metro_name`."""
    points = drop_missing_coordinates(
        with_coordinates(facilities.select("facility_id", "geometry"))
    )
    shapes = tract_shapes.selectExpr(
        "geoid", "geoidfq", *COUNTY_KEYS, "geometry AS shape"
    )
    host_tracts = (
        top_k(point_in_polygon_join(points, shapes), ["facility_id"], ["geoid"], 1)
        .join(county_metro, COUNTY_KEYS, "left")
        .join(demographics.filter("median_household_income >= 0"), "geoidfq", "left")
    )
    return facilities.join(host_tracts, "facility_id", "left").selectExpr(
        "facility_id",
        "geoid",
        "cbsa_title",
        "median_household_income",
        "coalesce(metro_name = cbsa_title, false) AS name_matches",
    )


def find_nearest_pools(
    tracts: DataFrame, facilities: DataFrame, k: int = 3
) -> DataFrame:
    """Return the k facilities nearest to each tract centroid by straight-line distance."""
    return knn_join(
        compute_tract_centroids(tracts, "geoid"),
        drop_missing_coordinates(with_coordinates(facilities)),
        "geoid",
        "facility_id",
        k,
    )
