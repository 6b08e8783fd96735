"""Access the input tables in a data directory and the derived tables shared by most analyses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from swimshed.plans import census, pools
from swimshed.plans.catchments import select_listed_catchments
from swimshed.plans.coverage import Coverage
from swimshed.plans.network import Network, TravelRules, build_network
from swimshed.plans.streets import Streets
from swimshed.plans.timetable import select_located_stops
from swimshed.sources.gtfs import Feeds
from swimshed.sources.schemas import INPUT_SCHEMAS
from swimshed.sources.tables import check_table, read_table
from swimshed.workspace import run_concurrently


@dataclass
class Dataset:
    """Lazily loaded tables stored at `<data_dir>/<name>.parquet`."""

    spark: SparkSession
    data_dir: str
    rules: TravelRules = TravelRules()

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def check(self, *names: str) -> None:
        """Validate that the named tables exist and have the columns declared in their schemas."""
        checks = (
            partial(check_table, self.spark, self.path(name), INPUT_SCHEMAS[name])
            for name in names
        )
        run_concurrently(self.spark, *checks)

    @cached_property
    def metros(self) -> DataFrame:
        return self.table("metros")

    @cached_property
    def outlines(self) -> DataFrame:
        """Census tracts in the listed metros, without demographics."""
        return census.select_listed_tracts(
            self.table("tract_shapes"), self.table("county_metro"), self.metros
        )

    @cached_property
    def tracts(self) -> DataFrame:
        return census.with_demographics(self.outlines, self.table("tract_demographics"))

    @cached_property
    def catchments(self) -> DataFrame:
        """Stored catchments for the listed metros."""
        return select_listed_catchments(self.table("catchments"), self.metros)

    @cached_property
    def coverage(self) -> Coverage:
        return Coverage(self.metros, self.catchments, self.tracts, self.outlines)

    @cached_property
    def pools(self) -> DataFrame:
        return pools.assign_pools_to_metros(self.table("facilities"), self.metros)

    @cached_property
    def origins(self) -> DataFrame:
        """Pools with coordinates, used as routing origins."""
        return pools.drop_missing_coordinates(self.pools)

    @cached_property
    def feeds(self) -> Feeds:
        return Feeds(*(self.table(f"gtfs_{name}") for name in Feeds._fields))

    @cached_property
    def stops(self) -> DataFrame:
        return select_located_stops(self.table("gtfs_stops"))

    @cached_property
    def network(self) -> Network:
        return build_network(self.feeds, self.rules)

    @cached_property
    def streets(self) -> Streets:
        return Streets(self.table("street_segments"))
