"""Clip tracts to catchments and estimate the population of the resulting pieces.

A cut is the intersection of one catchment part with a tract. A piece is the union of a metro's cuts
for one tract, equivalent to clipping the tract to the union of all the metro's catchments. This avoids
building the metro-wide union, and the same cuts table identifies which clubs and pools intersect a piece.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.estimates import exceeds_threshold, apportion_by_area
from swimshed.operators.overlay import union_by
from swimshed.operators.reproject import select_utm_zones, with_area_m2
from swimshed.operators.spatial_join import (
    find_candidate_pairs,
    intersect_pairs,
    filter_intersecting_pairs,
)
from swimshed.plans.census import REPORTED_GROUPS
from swimshed.plans.pools import POOL_KEYS
from swimshed.workspace import repartition_if_few_files

PIECE_KEYS = ["metro_key", "geoid"]
ESTIMATE_COLUMNS = [f"{group}_est" for group in REPORTED_GROUPS]


def intersect_tracts(catchments: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return all catchment-tract intersections (cuts).

    `metro_key` comes from the catchment and may differ from the tract's `home_metro_key`.
    """
    return intersect_pairs(_find_candidate_tracts(catchments, tracts))


def touched_tracts(catchments: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return the rows of `intersect_tracts` without computing their shapes, which is much cheaper."""
    return filter_intersecting_pairs(_find_candidate_tracts(catchments, tracts))


def catchment_tract_pairs(catchments: DataFrame, tracts: DataFrame) -> DataFrame:
    """Pair each catchment with the tracts it intersects; unmatched catchments get one row with a null tract."""
    pairs = (
        touched_tracts(catchments, tracts)
        .select("catchment_id", "geoid", "home_metro_key")
        .distinct()
    )
    return catchments.join(pairs, "catchment_id", "left").selectExpr(
        "catchment_id", "metro_key", "geoid", "metro_key = home_metro_key AS own_metro"
    )


def with_utm_area(shapes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add `area_m2`, measured in the UTM zone (`srid`) at the centre of all the metro's cuts."""
    return with_area_m2(shapes.join(select_utm_zones(cuts, ["metro_key"]), "metro_key"))


def build_tract_pieces(cuts: DataFrame) -> DataFrame:
    """Union cuts into one piece per metro and tract and add its area; boundary-only contact has no area."""
    return with_utm_area(union_by(cuts, PIECE_KEYS), cuts)


def with_population_estimates(
    areas: DataFrame, tracts: DataFrame, groups: Mapping[str, str] = REPORTED_GROUPS
) -> DataFrame:
    """Add `<group>_est` (tract population apportioned by `area_m2`), the tract's income and `home_metro_key`."""
    tract_attrs = tracts.selectExpr(
        "geoid",
        "metro_key AS home_metro_key",
        "median_household_income",
        "aland",
        *groups.values(),
    )
    estimates = {
        f"{group}_est": apportion_by_area(column, "area_m2", "aland")
        for group, column in groups.items()
    }
    return (
        areas.drop("shape")
        .join(tract_attrs, "geoid")
        .withColumns(estimates)
        .drop("aland", *groups.values())
    )


def estimate_piece_populations(
    pieces: DataFrame, tracts: DataFrame, metros: DataFrame
) -> DataFrame:
    """Estimate each piece's population, and how much of it is in a tract above the piece's metro median income."""
    return (
        with_population_estimates(pieces, tracts)
        .join(metros.select("metro_key", "cbsa_mhi"), "metro_key")
        .withColumn(
            "above_cbsa_mhi", exceeds_threshold("median_household_income", "cbsa_mhi")
        )
        .withColumn("population_mhi_weight", F.expr("population_est * above_cbsa_mhi"))
        .select(
            *PIECE_KEYS,
            *ESTIMATE_COLUMNS,
            "above_cbsa_mhi",
            "population_mhi_weight",
            "home_metro_key",
        )
    )


def with_home_metro_coverage(tracts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add each tract's `reached` flag and covered `population_est`, counting only its own metro's catchments."""
    reached = F.col("area_m2").isNotNull()
    estimate = F.coalesce(
        F.when(reached, apportion_by_area("population", "area_m2", "aland")), F.lit(0)
    )
    joined = tracts.join(pieces.select(*PIECE_KEYS, "area_m2"), PIECE_KEYS, "left")
    return joined.withColumns({"reached": reached, "population_est": estimate}).drop(
        "area_m2"
    )


def _find_candidate_tracts(catchments: DataFrame, tracts: DataFrame) -> DataFrame:
    tract_shapes = repartition_if_few_files(tracts, "geoid").selectExpr(
        "geoid", "metro_key AS home_metro_key", "shape"
    )
    return find_candidate_pairs(
        catchments.select(*POOL_KEYS, "catchment_id", "shape"), tract_shapes
    )
