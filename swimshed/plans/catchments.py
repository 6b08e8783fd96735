"""Version selection, geometric unions and overlap analysis for stored catchments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.geometry import (
    area,
    expand_struct,
    shape_from_geojson,
    to_geojson,
    vertex_count,
)
from swimshed.functions.tiles import TILE
from swimshed.operators.components import connected_components
from swimshed.operators.dissolve import dissolve, union_by_tile
from swimshed.operators.joins import join_null_safe, with_group_aggregates
from swimshed.operators.ordering import top_k
from swimshed.operators.simplify import simplify_shape
from swimshed.operators.spatial_join import (
    find_candidate_pairs,
    intersection_join,
    intersect_pairs,
    filter_intersecting_pairs,
)
from swimshed.plans.pools import ORIGIN_KEYS, POOL_KEYS
from swimshed.workspace import materialize, run_concurrently, repartition_if_few_files

CLUB_KEYS = ["metro_key", "club_name"]

# Tiles at this zoom are roughly catchment-sized, which keeps vertex counts low in spatial joins.
_REGION_ZOOM = 12


def with_shape(features: DataFrame) -> DataFrame:
    return features.withColumn("shape", shape_from_geojson("geometry"))


def select_listed_catchments(catchments: DataFrame, metros: DataFrame) -> DataFrame:
    """Filter catchments to the listed metros and add their parsed `shape`."""
    repartitioned = repartition_if_few_files(catchments, "catchment_id")
    return with_shape(
        repartitioned.join(metros.select("metro_key"), "metro_key", "left_semi")
    )


def select_latest_versions(catchments: DataFrame) -> DataFrame:
    """Return the features in each pool's latest file, deduplicated by geometry, keeping the first one read."""
    latest = catchments.groupBy(*POOL_KEYS).agg(F.max("written_at").alias("written_at"))
    current = join_null_safe(
        catchments, latest, [*POOL_KEYS, "written_at"], "left_semi"
    )
    return top_k(current, [*POOL_KEYS, "geometry"], ["catchment_id"], 1).drop("place")


def dissolve_by(catchments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dissolve catchments by `keys`, with feature counts and geometry metrics (zero if there is no geometry)."""
    counts = catchments.groupBy(*keys).agg(F.count("*").alias("feature_count"))
    dissolved = counts.join(dissolve(catchments, keys), list(keys), "left").drop(
        "boundary_deg"
    )
    return dissolved.fillna(0, ["polygon_count", "hole_count", "area_deg2"])


def simplify_outlines(
    catchments: DataFrame, tolerance_deg: float = 0.0005
) -> DataFrame:
    """Simplify each non-empty catchment geometry and report its vertex counts before and after."""
    shapes = with_shape(
        repartition_if_few_files(
            catchments.select("catchment_id", "geometry"), "catchment_id"
        )
    )
    vertices_before, vertices_after = (
        vertex_count("shape").alias(f"vertices_{suffix}")
        for suffix in ("before", "after")
    )
    simplified = F.struct(
        simplify_shape("shape", tolerance_deg).alias("shape"), vertices_before
    )
    return (
        shapes.select("catchment_id", expand_struct(simplified))
        .filter("vertices_before > 0")
        .select(
            "catchment_id",
            to_geojson("shape").alias("geometry"),
            "vertices_before",
            vertices_after,
        )
    )


def filter_club_catchments(catchments: DataFrame) -> DataFrame:
    return catchments.filter("club_name IS NOT NULL")


def filter_pool_catchments(catchments: DataFrame) -> DataFrame:
    return catchments.filter("club_name IS NOT NULL AND pool_name IS NOT NULL")


def compute_club_overlap(catchments: DataFrame) -> DataFrame:
    """Compute the intersection area and overlap ratios for each pair of overlapping clubs in a metro."""
    unions = union_by_tile(filter_club_catchments(catchments), CLUB_KEYS, _REGION_ZOOM)
    clubs = materialize(unions.withColumn("area", area("shape")), "clubs")
    areas = clubs.groupBy(*CLUB_KEYS).agg(F.sum("area"))
    left, right = (
        clubs.selectExpr("metro_key", *TILE, f"club_name AS club_{side}", "shape")
        for side in "ab"
    )
    return (
        intersection_join(left, right, ["metro_key", *TILE], where="club_a < club_b")
        .filter("size(shape) > 0")
        .groupBy("metro_key", "club_a", "club_b")
        .agg(F.sum(area("shape")).alias("shared"))
        .join(areas.toDF("metro_key", "club_a", "area_a"), ["metro_key", "club_a"])
        .join(areas.toDF("metro_key", "club_b", "area_b"), ["metro_key", "club_b"])
        .withColumn("shared_deg2", F.least("shared", "area_a", "area_b"))
        .selectExpr(
            "metro_key",
            "club_a",
            "club_b",
            "shared_deg2",
            "shared_deg2 / area_a AS share_of_a",
            "shared_deg2 / area_b AS share_of_b",
            "shared_deg2 / (area_a + (area_b - shared_deg2)) AS jaccard",
        )
    )


def compare_routed_to_stored(routed: DataFrame, catchments: DataFrame) -> DataFrame:
    """Compute routed, stored and intersection areas and the Jaccard index for pools present in both inputs."""
    pools = routed.select(
        *POOL_KEYS,
        "facility_id",
        F.col("shape").alias("other_shape"),
        area("shape").alias("routed_deg2"),
    )
    stored = union_by_tile(catchments, POOL_KEYS).withColumn("area", area("shape"))
    pools, stored = run_concurrently(
        routed.sparkSession,
        partial(materialize, pools, "routed"),
        partial(materialize, stored, "stored"),
    )
    intersections = intersect_pairs(
        join_null_safe(stored, pools, POOL_KEYS).select(
            *ORIGIN_KEYS, "shape", "other_shape"
        )
    )
    stored_areas = catchments.select(*POOL_KEYS).unionByName(
        stored.select(*POOL_KEYS, "area"), allowMissingColumns=True
    )
    return (
        join_null_safe(
            pools,
            stored_areas.groupBy(*POOL_KEYS).agg(F.sum("area").alias("stored_deg2")),
            POOL_KEYS,
        )
        .join(
            intersections.groupBy(*ORIGIN_KEYS).agg(
                F.sum(area("shape")).alias("shared")
            ),
            ORIGIN_KEYS,
            "left",
        )
        .fillna(0, ["stored_deg2", "shared"])
        .selectExpr(
            *ORIGIN_KEYS,
            "routed_deg2",
            "stored_deg2",
            "least(shared, routed_deg2, stored_deg2) AS shared_deg2",
        )
        .withColumn(
            "jaccard",
            F.expr(
                "try_divide(shared_deg2, routed_deg2 + (stored_deg2 - shared_deg2))"
            ),
        )
    )


def find_overlap_clusters(catchments: DataFrame) -> DataFrame:
    """Cluster each metro's catchments into service areas: the connected components of their overlaps.

    Edges link each catchment to the polygons it intersects in the metro's union, rather than to other
    catchments, so the edge count grows linearly when many catchments overlap in one place.
    """
    union = union_by_tile(catchments, ["metro_key"], _REGION_ZOOM)
    polygons = union.selectExpr("*", "posexplode(shape) AS (part, rings)")
    region_id_expr = "concat_ws('/', z, x, y, part, metro_key) AS region"
    regions = materialize(
        polygons.selectExpr("metro_key", region_id_expr, "array(rings) AS shape"),
        "regions",
    )
    id_columns = ["catchment_id", *CLUB_KEYS]
    intersecting = filter_intersecting_pairs(
        find_candidate_pairs(
            catchments.select(*id_columns, "shape"), regions, ["metro_key"]
        )
    )
    edges = materialize(
        intersecting.selectExpr(*id_columns, "string(catchment_id) AS node", "region"),
        "links",
    )
    components = connected_components(edges.selectExpr("node AS a", "region AS b"))
    labelled = edges.drop("region").distinct().join(components, "node")
    cluster_aggs = F.min("catchment_id").alias("cluster_id"), F.count_distinct(
        "club_name"
    ).alias("club_count")
    return with_group_aggregates(
        labelled, "component", "cluster_size", *cluster_aggs
    ).drop("component", "node", "club_name")
