"""Load the study's raw files into Parquet tables. Each job returns the rows it wrote."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.functions.projection import WGS84
from swimshed.operators.ordering import with_position
from swimshed.operators.reproject import assign_srid, to_wgs84
from swimshed.plans import census
from swimshed.sources import schemas
from swimshed.sources.conversion import UNREADABLE_COLUMN
from swimshed.sources.csv_files import UNPARSED, read_csv, read_csv_by_position
from swimshed.sources.geojson import read_feature_folders, read_features
from swimshed.sources.gtfs import Feeds, read_feeds
from swimshed.sources.shapefile import read_shapefiles
from swimshed.sources.tables import write_table
from swimshed.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


def ingest_metros(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the manually maintained CSV of metros included in the study."""
    return write_table(read_csv(spark, source, schemas.METROS_SCHEMA), output)


def ingest_crosswalk(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine_path: str,
    metros: DataFrame | None = None,
) -> DataFrame:
    """Load the county crosswalk CSV by column position, quarantining footnotes and other malformed rows.

    If `metros` is given, keep only the counties in those metros.
    """
    crosswalk = read_csv_by_position(spark, source, schemas.COUNTY_METRO_SCHEMA)
    crosswalk = materialize(
        crosswalk.withColumn(
            "sound", census.is_well_formed_county() & F.isnull(UNPARSED)
        ),
        "crosswalk",
    )
    write_table(crosswalk.filter("NOT sound").drop("sound"), quarantine_path)
    counties = crosswalk.filter("sound").select(*schemas.COUNTY_METRO_SCHEMA)
    if metros is not None:
        counties = census.with_metro_key(counties, metros).select(
            "metro_key", *schemas.COUNTY_METRO_SCHEMA
        )
    return write_table(counties, output)


def ingest_demographics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the tract demographics CSV, replacing census missing-value codes with nulls."""
    return write_table(
        census.clean_demographics(
            read_csv(spark, source, schemas.TRACT_DEMOGRAPHICS_SCHEMA)
        ),
        output,
    )


def ingest_tract_shapes(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a census tract shapefile or a directory of shapefiles."""
    return _write_converted(
        read_shapefiles(
            spark, source, schemas.omit_columns(schemas.TRACT_SHAPES_SCHEMA, "geometry")
        ),
        output,
    )


def ingest_projected_shapes(shapes: DataFrame, output: str) -> DataFrame:
    """Reproject shapes from UTM to WGS84 and write them, recording the original SRID in `source_srid`."""
    return write_table(
        to_wgs84(shapes.withColumn("source_srid", F.col("srid"))), output
    )


def ingest_facilities(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the pool list from GeoJSON. A missing `metro_name` falls back to the census field NAME."""
    properties_schema = {
        **schemas.omit_columns(schemas.FACILITIES_SCHEMA, "geometry"),
        "NAME": "string",
    }
    features = read_features(spark, source, properties_schema).withColumn(
        "metro_name", F.coalesce("metro_name", "NAME")
    )
    facilities = _assign_missing_ids(features, "facility_id", ["file", "place"]).select(
        *schemas.FACILITIES_SCHEMA
    )
    return write_table(assign_srid(facilities, WGS84, "geometry"), output)


def ingest_catchments(
    spark: SparkSession, source: str, output: str, metros: DataFrame
) -> DataFrame:
    """Load the per-pool GeoJSON files from each listed metro's directory; `written_at` is the file timestamp."""
    properties_schema = schemas.omit_columns(
        schemas.CATCHMENTS_SCHEMA, "metro_key", "geometry", "written_at"
    )
    features = read_feature_folders(
        metros.select("metro_key"), source, properties_schema
    )
    features = _assign_missing_ids(
        features, "catchment_id", ["metro_key", "file", "place"]
    )
    return write_table(
        features.select(*schemas.CATCHMENTS_SCHEMA), output, ["metro_key"]
    )


def ingest_feeds(spark: SparkSession, source: str, data_dir: str) -> Feeds:
    """Load all GTFS feeds under source/metro_key/feed_id into the six timetable tables in `data_dir`."""
    write_tasks = [
        partial(_write_converted, df, f"{data_dir}/gtfs_{name}.parquet", ["metro_key"])
        for name, df in read_feeds(spark, source)._asdict().items()
    ]
    return Feeds(*run_concurrently(spark, *write_tasks))


def _write_converted(
    df: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows, including raw values that failed type conversion, and log how many rows are affected."""
    written_df = write_table(df, output, partition_by)
    if invalid_count := written_df.filter(F.isnotnull(UNREADABLE_COLUMN)).count():
        log.warning(
            "%s: %d rows have values of the wrong type; see their column %s",
            output,
            invalid_count,
            UNREADABLE_COLUMN,
        )
    return written_df.drop(UNREADABLE_COLUMN)


def _assign_missing_ids(
    features: DataFrame, id_column: str, order_by: list[str]
) -> DataFrame:
    """Fill null ids sequentially after the maximum existing id, in `order_by` order. Existing ids are preserved."""
    materialized_df = materialize(features, "features")
    max_id, missing_count = materialized_df.agg(
        F.max(id_column), F.count_if(F.isnull(id_column))
    ).first()
    if not missing_count:
        return materialized_df
    numbered_df = with_position(materialized_df.filter(F.isnull(id_column)), order_by)
    assigned_df = numbered_df.withColumn(
        id_column, F.col("position") + (max_id or 0)
    ).drop("position")
    return materialized_df.filter(F.isnotnull(id_column)).unionByName(assigned_df)
