"""Queries on the population covered by the stored catchments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swimshed.dataset import Dataset
from swimshed.functions.geometry import to_geojson
from swimshed.plans import attribution, breakdowns, pieces, report, sampling
from swimshed.workspace import materialize


def catchment_tract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catchment to the tracts it intersects, keeping unmatched catchments."""
    dataset = Dataset(spark, data_dir)
    return pieces.catchment_tract_pairs(dataset.catchments, dataset.outlines)


def clip_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip tracts to the union of each metro's catchments and measure them in the metro's UTM zone."""
    dataset = Dataset(spark, data_dir)
    clipped = pieces.build_tract_pieces(
        materialize(
            pieces.intersect_tracts(dataset.catchments, dataset.outlines), "cuts"
        )
    )
    return clipped.select(
        *pieces.PIECE_KEYS, "srid", "area_m2", to_geojson("shape").alias("geometry")
    )


def apportion_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion population to each clipped tract by its share of land area, weighted by neighbourhood income."""
    return Dataset(spark, data_dir).coverage.estimates.drop("home_metro_key")


def metro_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metros by the share of their population living inside any catchment."""
    coverage = Dataset(spark, data_dir).coverage
    return report.metro_coverage(
        coverage.catchments, coverage.estimates, coverage.totals
    )


def approx_metro_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each metro's covered population from sample points."""
    dataset = Dataset(spark, data_dir)
    return sampling.approximate_coverage(
        dataset.catchments, dataset.tracts, dataset.coverage.totals
    )


def top_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pools in each metro by covered population."""
    return report.top_pools(Dataset(spark, data_dir).coverage.figures)


def exact_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per club and pool from its own catchments, alongside the report's whole-piece estimate."""
    return attribution.compute_exact_attribution(Dataset(spark, data_dir).coverage)


def pool_closure_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each pool, the population that would lose all access if it closed."""
    return attribution.compute_pool_closure_loss(Dataset(spark, data_dir).coverage)


def club_choice_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population covered by at least N clubs, for N from one to five."""
    return attribution.compute_club_choice_depth(Dataset(spark, data_dir).coverage)


def cross_metro_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each metro's covered population by metro of residence."""
    return breakdowns.summarize_by_home_metro(Dataset(spark, data_dir).coverage)


def county_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage by county, labelling each as central or outlying."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.summarize_by_county(
        dataset.coverage, dataset.table("county_metro")
    )


def coverage_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each demographic group's coverage with that of the total population."""
    return breakdowns.summarize_by_group(Dataset(spark, data_dir).coverage)


def coverage_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage by neighbourhood income quintile."""
    return breakdowns.summarize_by_income_quintile(Dataset(spark, data_dir).coverage)


def underserved_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lower-income tracts in each metro with the largest uncovered population."""
    return breakdowns.underserved_tracts(Dataset(spark, data_dir).coverage)
