"""Queries on metro areas and their census tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swimshed.dataset import Dataset
from swimshed.functions.geometry import area, bounds, expand_struct, perimeter
from swimshed.jobs.tracts import CENSUS_TABLES, build_tracts, read_tracts
from swimshed.plans import audits, census
from swimshed.sources.tables import write_table
from swimshed.workspace import scratch_path


def build_metro_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the configured metros' tracts with demographics and return them as stored in GeoJSON."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "tracts")
    build_tracts(spark, dataset.metros, *map(dataset.path, CENSUS_TABLES), output_path)
    return read_tracts(spark, output_path).withColumnRenamed("shape", "geometry")


def metro_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's display name, income and sort order for the report."""
    return census.select_metro_labels(Dataset(spark, data_dir).metros)


def metro_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's total, white, Black and Latino population, the denominators for all percentages."""
    dataset = Dataset(spark, data_dir)
    return census.compute_metro_totals(dataset.tracts, dataset.metros)


def eligible_metros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which of the 50 largest metro areas meet the study's two-club minimum."""
    dataset = Dataset(spark, data_dir)
    tracts = census.with_demographics(
        dataset.table("tract_shapes"), dataset.table("tract_demographics")
    )
    return census.eligible_metros(
        tracts,
        dataset.table("county_metro"),
        dataset.table("facilities"),
        dataset.metros,
    )


def audit_tract_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and inconsistent data across tract shapes and demographics."""
    dataset = Dataset(spark, data_dir)
    return audits.find_tract_issues(
        dataset.table("tract_shapes"), dataset.table("tract_demographics")
    )


def project_tracts_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each tract to its metro's UTM zone and return its bounds, area and perimeter in metres."""
    projected = census.project_tracts(Dataset(spark, data_dir).outlines)
    measures = (
        expand_struct(bounds("shape")),
        area("shape").alias("area_m2"),
        perimeter("shape").alias("perimeter_m"),
    )
    return write_table(projected, scratch_path(spark, "utm-tracts")).select(
        "geoid", "metro_key", "srid", *measures
    )


def metro_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each metro's tracts into one outline for use as a map background."""
    return census.build_metro_outlines(Dataset(spark, data_dir).outlines)
