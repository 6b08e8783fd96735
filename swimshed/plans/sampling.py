"""Fast approximation of metro coverage by point sampling, for exploring scenarios."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.estimates import apportion_by_area, percent, total
from swimshed.functions.geometry import BOX, area
from swimshed.functions.projection import utm_m2_per_deg2
from swimshed.functions.sphere import METRES_PER_DEGREE
from swimshed.kernels.overlay import intersect
from swimshed.kernels.raster import LINES, sample
from swimshed.kernels.rings import Rings, extent
from swimshed.operators.overlay import split_batches, union_by
from swimshed.operators.reproject import select_utm_zones
from swimshed.operators.spatial_join import box_join
from swimshed.operators.tiling import subdivide_polygons
from swimshed.plans.pieces import PIECE_KEYS
from swimshed.sources.schemas import SHAPE_TYPE, to_ddl, columns_of_type
from swimshed.workspace import materialize, repartition_if_few_files

_TRACT_SCHEMA = {
    **columns_of_type("string", *PIECE_KEYS),
    **columns_of_type("bigint", "population", "aland"),
}
_LATTICE_SCHEMA = {
    **_TRACT_SCHEMA,
    "part": "int",
    **columns_of_type("double", *BOX, "deg2_per_point"),
}

# A lattice is too coarse if a single line represents more than this share of the metro population,
# or if the ratio of its bounding box area to the tract's land area exceeds this limit.
_MAX_SHARE_PER_LINE = 0.0025
_MAX_BOX_TO_LAND_RATIO = 4


def approximate_coverage(
    catchments: DataFrame, tracts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Estimate each metro's covered population while avoiding most polygon unions.

    Each tract polygon is sampled on a fixed lattice, and the points a catchment covers are recorded in a bitmap.
    Bitmaps are merged with OR, map-side before the shuffle, so overlaps count once. Where a point would represent
    too many people, such as in an elongated or mostly water tract, the exact intersection is used instead.
    """
    tracts = repartition_if_few_files(tracts, "geoid")
    tract_parts = tracts.selectExpr(
        "geoid", "population", "aland", "posexplode(shape) AS (part, shape)"
    )
    with_population = catchments.join(
        totals.selectExpr("metro_key", "population AS metro_population"), "metro_key"
    )
    polygons = subdivide_polygons(
        with_population.select("metro_key", "metro_population", "shape")
    )
    pairs = box_join(polygons, tract_parts.withColumn("shape", F.array("shape")))
    overlaps = pairs.mapInArrow(
        _sample_batches,
        to_ddl({**_LATTICE_SCHEMA, "hits": "binary", "shape": SHAPE_TYPE}),
    )
    overlaps = materialize(overlaps, "marked-points")
    hit_count = F.bitmap_count(F.bitmap_or_agg("hits"))
    lattices = overlaps.filter("hits IS NOT NULL").groupBy(*reversed(_LATTICE_SCHEMA))
    sampled_areas = lattices.agg((hit_count * F.col("deg2_per_point")).alias("deg2"))
    exact_areas = union_by(
        overlaps.filter("hits IS NULL"), list(_LATTICE_SCHEMA)
    ).select(*_LATTICE_SCHEMA, area("shape").alias("deg2"))
    m2_per_deg2 = utm_m2_per_deg2("(xmin + xmax) / 2", "(ymin + ymax) / 2", "srid")
    covered = (
        sampled_areas.unionByName(exact_areas)
        .join(select_utm_zones(overlaps, ["metro_key"]), "metro_key")
        .withColumn("area_m2", F.col("deg2") * m2_per_deg2)
        .groupBy(*_TRACT_SCHEMA)
        .agg(apportion_by_area("population", "sum(area_m2)", "aland").alias("people"))
        .groupBy("metro_key")
        .agg(total("double(people)", "population_approx"))
    )
    metros = totals.select("metro_key", "population").join(
        catchments.select("metro_key").distinct(), "metro_key"
    )
    estimates = metros.join(covered, "metro_key", "left").fillna(0)
    return estimates.withColumn(
        "pct_approx", percent("population_approx", "population")
    )


def _sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        catchment, tract = (
            Rings.from_arrow(batch[name]).oriented()
            for name in ("shape", "other_shape")
        )
        bbox = extent(tract.points, tract.per_point(tract.row), batch.num_rows)
        in_tract = sample(tract, bbox)
        is_coarse = _is_too_coarse(batch, bbox)
        hits = sample(catchment.take(~is_coarse[catchment.row]), bbox) & in_tract
        intersections, contact = intersect(
            catchment.take(is_coarse[catchment.row]), tract, batch.num_rows
        )
        areas = np.bincount(tract.row, tract.areas(), batch.num_rows)
        bitmaps = pa.array(
            hits.view(f"S{hits[0].nbytes}").ravel(),
            pa.binary(hits[0].nbytes),
            mask=is_coarse,
        )
        columns = {
            **{name: batch[name] for name in (*_TRACT_SCHEMA, "part")},
            **dict(zip(BOX, bbox)),
            "deg2_per_point": areas / np.bitwise_count(in_tract).sum(axis=1).clip(1),
            "hits": bitmaps.cast(pa.binary()),
            "shape": intersections.to_arrow(batch.num_rows),
        }
        yield pa.record_batch(columns).filter(
            hits.any(axis=1) | np.isfinite(contact[0])
        )


def _is_too_coarse(pairs: pa.RecordBatch, bbox: list[np.ndarray]) -> np.ndarray:
    population, land_m2, metro_population = (
        pairs[name].fill_null(0).to_numpy().astype(float)
        for name in ("population", "aland", "metro_population")
    )
    xmin, ymin, xmax, ymax = bbox
    bbox_m2 = (
        (xmax - xmin) * (ymax - ymin) * np.cos(np.radians(ymin)) * METRES_PER_DEGREE**2
    )
    exceeds_line_share = (
        population * bbox_m2 / LINES > _MAX_SHARE_PER_LINE * metro_population * land_m2
    )
    return exceeds_line_share | (bbox_m2 > _MAX_BOX_TO_LAND_RATIO * land_m2)
