"""Attribute a metro's coverage to individual clubs and pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.estimates import total
from swimshed.operators.joins import join_null_safe
from swimshed.operators.overlay import layers_by, union_by, union_without
from swimshed.plans.catchments import filter_club_catchments, filter_pool_catchments
from swimshed.plans.coverage import Coverage
from swimshed.plans.pieces import (
    ESTIMATE_COLUMNS,
    PIECE_KEYS,
    with_population_estimates,
    with_utm_area,
)
from swimshed.plans.pools import POOL_KEYS
from swimshed.plans.report import REPORT_KEYS, explode_layers
from swimshed.workspace import materialize, repartition_by_keys


def compute_exact_attribution(coverage: Coverage) -> DataFrame:
    """Estimate the population within each club's and pool's own catchments, alongside the reported estimate."""
    catchment_pieces = union_by(
        explode_layers(coverage.cuts, ["club", "pool"]), [*REPORT_KEYS, "geoid"]
    )
    exact = (
        _estimate_covered_population(catchment_pieces, coverage)
        .groupBy(*REPORT_KEYS)
        .agg(*map(total, ESTIMATE_COLUMNS))
    )
    reported = coverage.figures.filter("layer_name != 'cbsa'").selectExpr(
        *REPORT_KEYS, "population_est AS reported_est"
    )
    return (
        join_null_safe(reported, exact, REPORT_KEYS, "left")
        .fillna(0)
        .select(*REPORT_KEYS, *ESTIMATE_COLUMNS, "reported_est")
    )


def compute_pool_closure_loss(coverage: Coverage) -> DataFrame:
    """Estimate, for each pool, the population that would lose all coverage if only that pool closed.

    Areas covered at least twice are unaffected by a single closure. Two shapes per tract (covered at least once
    and at least twice) therefore suffice for all its pools, which avoids recomputing the union for each closure.
    """
    pool_pieces = materialize(
        union_by(coverage.cuts, [*POOL_KEYS, "geoid"]), "pool-pieces"
    )
    layers = (
        layers_by(pool_pieces, PIECE_KEYS, 2)
        .groupBy(*PIECE_KEYS)
        .agg(
            F.expr("first(shape) FILTER (WHERE depth = 1) AS once"),
            F.expr("first(shape) FILTER (WHERE depth = 2) AS twice"),
        )
    )
    baseline = _estimate_covered_population(
        layers.withColumn("shape", F.col("once")), coverage
    )
    baseline = materialize(
        baseline.selectExpr(
            *PIECE_KEYS, "once", "twice", "population_est AS before_est"
        ),
        "layers",
    )
    member_counts = pool_pieces.groupBy(*PIECE_KEYS).agg(
        F.count("*").alias("member_count")
    )
    closures = repartition_by_keys(
        filter_pool_catchments(pool_pieces).join(
            baseline.join(member_counts, PIECE_KEYS), PIECE_KEYS
        ),
        *POOL_KEYS,
        "geoid",
    )
    after_closure = _estimate_covered_population(
        closures.withColumn("shape", union_without("once", "twice", "shape")), coverage
    )
    losses = after_closure.groupBy(*POOL_KEYS).agg(
        total("before_est - if(member_count > 1, population_est, 0)", "lost_est")
    )
    return (
        filter_pool_catchments(coverage.catchments)
        .select(*POOL_KEYS)
        .distinct()
        .join(losses, POOL_KEYS, "left")
        .join(
            baseline.groupBy("metro_key").agg(total("before_est", "metro_est")),
            "metro_key",
            "left",
        )
        .fillna(0)
        .selectExpr(
            *POOL_KEYS, "metro_est", "metro_est - lost_est AS remaining_est", "lost_est"
        )
    )


def compute_club_choice_depth(coverage: Coverage, max_clubs: int = 5) -> DataFrame:
    """Compute the area and population covered by at least `min_clubs` distinct clubs, per metro and threshold."""
    club_pieces = union_by(
        filter_club_catchments(coverage.cuts), [*PIECE_KEYS, "club_name"]
    )
    layers = layers_by(club_pieces, PIECE_KEYS, max_clubs).filter("size(shape) > 0")
    totals = (
        _estimate_covered_population(layers, coverage)
        .groupBy("metro_key", F.col("depth").alias("min_clubs"))
        .agg(
            F.count("*").alias("tract_count"), total("area_m2"), total("population_est")
        )
    )
    metros = coverage.catchments.select("metro_key").distinct()
    thresholds = metros.selectExpr(
        "metro_key", f"explode(sequence(1, {max_clubs})) AS min_clubs"
    )
    return thresholds.join(totals, ["metro_key", "min_clubs"], "left").fillna(0)


def _estimate_covered_population(shapes: DataFrame, coverage: Coverage) -> DataFrame:
    return with_population_estimates(
        with_utm_area(shapes, coverage.cuts), coverage.tracts
    )
