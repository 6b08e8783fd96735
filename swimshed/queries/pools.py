"""Queries on pool locations and routing status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swimshed.dataset import Dataset
from swimshed.plans import pools


def pools_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured metro's pools with their origin coordinates for routing."""
    return Dataset(spark, data_dir).pools


def pending_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools that have no stored catchment yet."""
    dataset = Dataset(spark, data_dir)
    pending = pools.find_pending_pools(
        pools.deduplicate_pools(dataset.pools), dataset.table("catchments")
    )
    return pending.select(
        *pools.ORIGIN_KEYS, "club_name", "pool_name", "label", "lon", "lat"
    )


def routing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metro's total pools and those with a stored catchment."""
    dataset = Dataset(spark, data_dir)
    return pools.summarize_routing_status(
        pools.deduplicate_pools(dataset.pools), dataset.table("catchments")
    )


def pool_host_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tract containing each pool and flag whether it is in the pool's declared metro."""
    table_names = ("facilities", "tract_shapes", "tract_demographics", "county_metro")
    return pools.find_host_tracts(*map(Dataset(spark, data_dir).table, table_names))


def nearest_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three pools nearest to each tract by straight-line distance."""
    dataset = Dataset(spark, data_dir)
    nearest = pools.find_nearest_pools(dataset.outlines, dataset.table("facilities"))
    return nearest.select("geoid", "nearness", "facility_id", "distance_m")
