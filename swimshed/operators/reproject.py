"""Reproject shapes between WGS84 degrees and UTM metres. The `srid` column identifies the CRS of `shape`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.functions.geometry import area, total_bounds
from swimshed.functions.projection import (
    NAD83,
    WGS84,
    from_utm,
    is_utm,
    to_utm,
    utm_srid_of_box,
)


def select_utm_zones(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one `srid` per group: the UTM zone at the centre of its combined bounding box."""
    return (
        boxes.groupBy(*keys)
        .agg(*total_bounds())
        .select(*keys, utm_srid_of_box().alias("srid"))
    )


def with_area_m2(shapes: DataFrame) -> DataFrame:
    """Add `area_m2`, the area of each shape after projecting it from degrees to the UTM zone `srid`."""
    projected = shapes.withColumn("_projected", to_utm("shape", "srid"))
    return projected.withColumn("area_m2", area("_projected")).drop("_projected")


def assign_srid(
    features: DataFrame, srid: int, geometry_col: str = "shape"
) -> DataFrame:
    """Set the SRID of geometries without reprojecting them. A row that already has a different SRID fails the job."""
    new_srid = F.when(F.col(geometry_col).isNotNull(), F.lit(srid))
    if "srid" in features.columns:
        new_srid = F.when(
            F.col("srid") != srid,
            _raise_srid_error(f"cannot relabel as {srid} the srid"),
        ).otherwise(new_srid)
    return features.withColumn("srid", new_srid)


def to_wgs84(shapes: DataFrame) -> DataFrame:
    """Reproject shapes from any mix of UTM zones to WGS84. Unsupported coordinate systems fail the job.

    NAD83 coordinates, which differ from WGS84 by about a metre, are passed through unchanged.
    """
    is_geographic = F.col("srid").isin(WGS84, NAD83)
    srid_error = _raise_srid_error("unsupported coordinate system")
    shape = F.when(is_geographic, F.col("shape")).when(
        is_utm("srid"), from_utm("shape", "srid")
    )
    srid = F.when(is_geographic | is_utm("srid"), F.lit(WGS84))
    return shapes.withColumns(
        {"shape": shape.otherwise(srid_error), "srid": srid.otherwise(srid_error)}
    )


def _raise_srid_error(message: str) -> Column:
    return F.raise_error(F.expr(f"'{message} ' || coalesce(string(srid), 'null')"))
