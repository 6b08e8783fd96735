"""Access inequality, access deserts and site selection for new pools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.estimates import total
from swimshed.functions.geometry import has_shape
from swimshed.operators.components import with_component
from swimshed.operators.ordering import running_total, top_k
from swimshed.operators.proximity import distance_join
from swimshed.operators.spatial_join import point_in_polygon_join
from swimshed.plans.catchments import filter_pool_catchments
from swimshed.plans.census import REPORTED_GROUPS, compute_tract_centroids
from swimshed.plans.pools import POOL_KEYS
from swimshed.workspace import materialize

SCORE_POPULATION_BASE = 100_000
HOUR_WALK_M = 5040


def with_floating_catchment_scores(
    tracts: DataFrame, catchments: DataFrame
) -> DataFrame:
    """Add each tract's `pool_count` and `score` (reachable pools per 100,000 people).

    Uses the two-step floating catchment area method (2SFCA; Luo and Wang, 2003). Each pool's supply is divided
    by the population of all tracts whose centroids it covers, and each tract sums the ratios of its pools.
    """
    covered = point_in_polygon_join(
        compute_tract_centroids(tracts, "geoid", "population"),
        filter_pool_catchments(catchments).select(*POOL_KEYS, "shape"),
    )
    served = materialize(
        covered.select(*POOL_KEYS, "geoid", "population").distinct(), "served"
    )
    pool_demand = served.groupBy(*POOL_KEYS).agg(total("population", "demand"))
    scores = (
        served.join(pool_demand, POOL_KEYS)
        .groupBy("geoid")
        .agg(
            F.count("*").alias("pool_count"),
            total(f"try_divide({SCORE_POPULATION_BASE}, demand)", "score"),
        )
    )
    return tracts.join(scores, "geoid", "left").fillna(0, ["pool_count", "score"])


def compute_inequality(scored_tracts: DataFrame) -> DataFrame:
    """Compute each metro's population-weighted mean score per group and its overall Gini coefficient.

    Sorting by score fixes the sign of every pairwise difference, so their sum can be derived from a
    single running total without a self-join.
    """
    population_by_score = scored_tracts.groupBy("metro_key", "score").agg(
        *(
            total(f"double({column})", group)
            for group, column in REPORTED_GROUPS.items()
        )
    )
    weighted_means = (
        F.expr(
            f"try_divide(sum({group} * score), sum({group})) AS {group.replace('population', 'mean_score')}"
        )
        for group in REPORTED_GROUPS
    )
    gini = """
        try_divide(sum(population * score * (2 * people_so_far - population)),
                   sum(population * score) * sum(population)) - 1"""
    cumulative = running_total(
        population_by_score, ["metro_key"], ["score"], "population", "people_so_far"
    )
    return cumulative.groupBy("metro_key").agg(
        *weighted_means, F.expr(f"if({gini} < 0, 0, {gini}) AS gini")
    )


def find_access_deserts(tracts: DataFrame, reached_tracts: DataFrame) -> DataFrame:
    """Group each metro's tracts that intersect no catchment into components connected by shared border segments."""
    unreached = tracts.filter(has_shape("shape")).join(
        reached_tracts.select("geoid").distinct(), "geoid", "left_anti"
    )
    unreached = materialize(
        unreached.select("geoid", "metro_key", "population", "aland", "shape"),
        "unreached",
    )
    rings = unreached.selectExpr(
        "metro_key", "geoid AS a", "explode(flatten(shape)) AS ring"
    )
    endpoints_expr = "inline(zip_with(ring, slice(ring, 2, size(ring)), (p, q) -> named_struct('p', p, 'q', q)))"
    segment_key = {
        f"{func}_{axis}": F.expr(f"{func}(p, q)[{axis}]")
        for func in ("least", "greatest")
        for axis in (0, 1)
    }
    segments = (
        rings.selectExpr("metro_key", "a", endpoints_expr)
        .filter("p != q")
        .withColumns(segment_key)
    )
    edges = segments.select(
        "a", F.min("a").over(Window.partitionBy(*segment_key, "metro_key")).alias("b")
    )
    labelled = with_component(unreached, "geoid", edges.filter("a != b").distinct())
    return (
        labelled.groupBy("component", "metro_key")
        .agg(
            F.min("geoid").alias("desert_id"),
            F.count("*").alias("tract_count"),
            total("population"),
            total("aland"),
        )
        .select("desert_id", "metro_key", "tract_count", "population", "aland")
    )


def select_new_pool_sites(
    covered_tracts: DataFrame, picks: int = 5, radius_m: float = HOUR_WALK_M
) -> DataFrame:
    """Greedily select tracts as sites, each maximizing the remaining uncovered population within `radius_m`.

    Each iteration handles all metros at once. Tracts do not overlap, so the radius bounds the pairs per site.
    """
    demand = covered_tracts.selectExpr(
        "*", "coalesce(population, 0) - population_est AS need"
    )
    centroids = materialize(
        compute_tract_centroids(demand, "metro_key", "geoid", "need"), "needs"
    )
    demand_points = centroids.filter("need > 0").withColumnRenamed("geoid", "served")
    pairs = distance_join(
        centroids.drop("need"), demand_points, radius_m, radius_m, ["metro_key"]
    )
    pairs = remaining_pairs = materialize(pairs.drop("distance_m"), "site-pairs")
    selected = []
    for pick in range(1, picks + 1):
        gains = remaining_pairs.groupBy("metro_key", "geoid").agg(
            F.sum("need").alias("gain")
        )
        best = top_k(gains, ["metro_key"], [F.desc("gain"), "geoid"], 1)
        selected.append(
            materialize(
                best.selectExpr("metro_key", f"{pick} AS pick", "geoid", "gain"),
                "sites",
            )
        )
        sites = reduce(DataFrame.unionByName, selected)
        served = pairs.join(sites, "geoid", "left_semi").select("served")
        remaining_pairs = pairs.join(served, "served", "left_anti")
    return sites.withColumn(
        "total_gain",
        F.sum("gain").over(Window.partitionBy("metro_key").orderBy("pick")),
    )
