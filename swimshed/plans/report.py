"""Access report: covered population per metro, club and pool.

The layers are not additive. Every piece that a club or pool intersects is attributed to it in full, and a
metro's catchments also include residents of neighbouring metros, so percentages can exceed 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.estimates import total, round_two_decimals
from swimshed.functions.geometry import area, to_geojson
from swimshed.operators.dissolve import dissolve, union_by_tile
from swimshed.operators.joins import join_null_safe
from swimshed.operators.ordering import top_k
from swimshed.plans.catchments import with_shape
from swimshed.plans.census import REPORTED_GROUPS, select_metro_labels
from swimshed.plans.pieces import ESTIMATE_COLUMNS, PIECE_KEYS

REPORT_KEYS = ["metro_key", "layer_name", "club_name", "pool_name"]
# Layers in report order, mapped to the name columns that identify their rows.
LAYERS = {"cbsa": (), "club": ("club_name",), "pool": ("club_name", "pool_name")}
METRIC_COLUMNS = [
    *(f"{group}_{suffix}" for group in REPORTED_GROUPS for suffix in ("est", "pct")),
    "pct_over_cbsa_mhi",
]

_SUM_COLUMNS = [*ESTIMATE_COLUMNS, "population_mhi_weight"]


def explode_layers(df: DataFrame, layers: Sequence[str] = tuple(LAYERS)) -> DataFrame:
    """Emit each row once per report layer, skipping layers for which a required name column is null."""
    layer_exprs = []
    for layer in layers:
        has_names = " AND ".join(
            ["true", *(f"{name} IS NOT NULL" for name in LAYERS[layer])]
        )
        layer_exprs.append(f"if({has_names}, '{layer}', NULL)")
    exploded = df.withColumn(
        "layer_name", F.expr(f"explode(array({', '.join(layer_exprs)}))")
    )
    return exploded.filter("layer_name IS NOT NULL").withColumns(
        {
            "club_name": F.expr("if(layer_name != 'cbsa', club_name, NULL)"),
            "pool_name": F.expr("if(layer_name = 'pool', pool_name, NULL)"),
        }
    )


def aggregate_metrics(
    estimates: DataFrame, report_rows: DataFrame, totals: DataFrame
) -> DataFrame:
    """Sum estimates per distinct row of `report_rows` and compute percentages of the metro totals."""
    keys = report_rows.columns
    padded_estimates = estimates.select(*keys, *_SUM_COLUMNS).unionByName(
        report_rows, allowMissingColumns=True
    )
    pct_cols = {
        f"{group}_pct": round_two_decimals(f"100 * try_divide({group}_est, {group})")
        for group in REPORTED_GROUPS
    }
    pct_cols["pct_over_cbsa_mhi"] = round_two_decimals(
        "try_divide(100 * population_mhi_weight, population_est)"
    )
    sums = padded_estimates.groupBy(*keys).agg(*map(total, _SUM_COLUMNS))
    return (
        sums.join(totals, "metro_key")
        .withColumns(pct_cols)
        .select(*keys, *METRIC_COLUMNS)
    )


def metro_coverage(
    catchments: DataFrame, estimates: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute metro-level metrics, ranked by coverage. The unpartitioned window holds only one row per metro."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("population_pct")))
    coverage = aggregate_metrics(estimates, catchments.select("metro_key"), totals)
    return coverage.withColumn(
        "coverage_rank", F.when(F.col("population_pct").isNotNull(), rank)
    )


def compute_report_metrics(
    catchments: DataFrame,
    intersections: DataFrame,
    estimates: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Compute metrics for the metro, club and pool layers.

    Metros and clubs count each piece once. Pools count it once per intersecting catchment feature.
    """
    feature_expr = "if(layer_name = 'pool', catchment_id, NULL) AS feature"
    attributions = (
        explode_layers(intersections)
        .selectExpr(*REPORT_KEYS, "geoid", feature_expr)
        .distinct()
    )
    return aggregate_metrics(
        attributions.join(estimates, PIECE_KEYS),
        explode_layers(catchments).select(*REPORT_KEYS),
        totals,
    )


def build_report_shapes(catchments: DataFrame, *, in_parts: bool = False) -> DataFrame:
    """Build `geometry` and `area_deg2` per report row: the union for a metro or club, or the first shape for a pool.

    With `in_parts`, each union is split into one row per map tile so that value size does not grow with metro size.
    """
    layer_catchments = explode_layers(catchments, ["cbsa", "club"])
    if in_parts:
        geometry_cols = to_geojson("shape").alias("geometry"), area("shape").alias(
            "area_deg2"
        )
        unions = union_by_tile(layer_catchments, REPORT_KEYS).select(
            *REPORT_KEYS, *geometry_cols
        )
    else:
        unions = dissolve(layer_catchments, REPORT_KEYS).select(
            *REPORT_KEYS, "geometry", "area_deg2"
        )
    features = explode_layers(catchments.filter("geometry IS NOT NULL"), ["pool"])
    pool_shapes = with_shape(
        top_k(
            features.select(*REPORT_KEYS, "catchment_id", "geometry"),
            REPORT_KEYS,
            ["catchment_id"],
            1,
        )
    )
    return unions.unionByName(
        pool_shapes.select(*REPORT_KEYS, "geometry", area("shape").alias("area_deg2"))
    )


def with_metro_labels(metrics: DataFrame, metros: DataFrame) -> DataFrame:
    """Add the metro's display name, income and sort order."""
    return metrics.join(select_metro_labels(metros).drop("cbsa_title"), "metro_key")


def with_shapes(metrics: DataFrame, shapes: DataFrame) -> DataFrame:
    return join_null_safe(metrics, shapes, REPORT_KEYS, "left").fillna(0, "area_deg2")


def report_sort_columns() -> list[Column]:
    layer_order = F.array_position(F.lit(list(LAYERS)), F.col("layer_name"))
    return [F.col("metro_ord"), layer_order, F.col("club_name"), F.col("pool_name")]


def top_pools(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k pools in each metro by covered population."""
    order_by = [F.desc("population_est"), "club_name", "pool_name"]
    return top_k(
        metrics.filter("layer_name = 'pool'"), ["metro_key"], order_by, k
    ).select(
        "metro_key",
        "place",
        "club_name",
        "pool_name",
        "population_est",
        "population_pct",
        "pct_over_cbsa_mhi",
    )
