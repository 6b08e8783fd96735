"""Census tracts of the listed metro areas, and the totals used as percentage denominators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions import geometry
from swimshed.functions.estimates import total
from swimshed.functions.geometry import expand_struct
from swimshed.functions.labels import metro_short_name
from swimshed.functions.projection import to_utm
from swimshed.operators.dissolve import dissolve
from swimshed.operators.reproject import select_utm_zones
from swimshed.sources.schemas import POPULATION_COLUMNS, RACE_COLUMNS
from swimshed.workspace import materialize_lookup, repartition_if_few_files

COUNTY_KEYS = ["statefp", "countyfp"]
# Maps each group in the report to its source census column.
REPORTED_GROUPS = {
    "population": "population",
    "population_white": "population_white",
    "population_black": "population_black",
    "population_latino": "population_hispanic_latino",
}


def select_metro_labels(metros: DataFrame) -> DataFrame:
    """Select each metro's display name, median household income and sort order."""
    display_name = metro_short_name("metro_key", "cbsa_title", "name_override").alias(
        "cbsa_name"
    )
    return metros.select(
        "metro_key", "cbsa_title", display_name, "cbsa_mhi", "metro_ord"
    )


def with_metro_key(df: DataFrame, metros: DataFrame) -> DataFrame:
    """Add `metro_key` by joining on `cbsa_title`, dropping rows that match no listed metro."""
    return df.join(metros.select("cbsa_title", "metro_key"), "cbsa_title")


def is_well_formed_county() -> Column:
    """Check that a crosswalk row has well-formed FIPS codes and a CBSA title, which excludes footnote rows."""
    fips_predicate = r"statefp RLIKE r'\A\d{2}\z' AND countyfp RLIKE r'\A\d{3}\z'"
    return F.expr(f"coalesce({fips_predicate} AND cbsa_title != '', false)")


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Replace negative "not available" sentinels with nulls and flag whether race counts sum to the total."""
    numeric_columns = (*POPULATION_COLUMNS, "median_household_income")
    cleaned = demographics.withColumns(
        {
            column: F.expr(f"if({column} >= 0, {column}, NULL)")
            for column in numeric_columns
        }
    )
    return cleaned.withColumn(
        "races_add_up", F.expr(f"{' + '.join(RACE_COLUMNS)} = population")
    )


def select_listed_tracts(
    tract_shapes: DataFrame, county_metro: DataFrame, metros: DataFrame
) -> DataFrame:
    """Return the tracts in counties of the listed metros, with their `metro_key` and `shape`."""
    counties = materialize_lookup(
        with_metro_key(county_metro.select(*COUNTY_KEYS, "cbsa_title"), metros),
        "counties",
    )
    return tract_shapes.join(counties, COUNTY_KEYS).withColumnRenamed(
        "geometry", "shape"
    )


def with_demographics(tracts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join census demographics, keeping unmatched tracts."""
    return tracts.join(demographics, "geoidfq", "left")


def compute_tract_centroids(tracts: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the centroid (`lon`, `lat`) of each tract that has a shape."""
    centroids = repartition_if_few_files(tracts, "geoid").select(
        *columns, expand_struct(geometry.centroid("shape"))
    )
    return centroids.filter("lon IS NOT NULL")


def group_sum_columns() -> list[Column]:
    return [total(column, group) for group, column in REPORTED_GROUPS.items()]


def compute_metro_totals(tracts: DataFrame, metros: DataFrame) -> DataFrame:
    """Compute each listed metro's total tract and population counts, with zeros for metros without tracts."""
    totals = tracts.groupBy("metro_key").agg(
        F.count("*").alias("tract_count"), *group_sum_columns()
    )
    return metros.select("metro_key").join(totals, "metro_key", "left").fillna(0)


def project_tracts(tracts: DataFrame) -> DataFrame:
    """Reproject tract shapes to metres, using one UTM zone per metro."""
    tract_shapes = tracts.filter(geometry.has_shape("shape")).select(
        "geoid", "metro_key", "shape"
    )
    zones = select_utm_zones(
        tract_shapes.select("metro_key", expand_struct(geometry.bounds("shape"))),
        ["metro_key"],
    )
    return (
        repartition_if_few_files(tract_shapes, "geoid")
        .join(zones, "metro_key")
        .withColumn("shape", to_utm("shape", "srid"))
    )


def build_metro_outlines(tracts: DataFrame) -> DataFrame:
    """Dissolve each metro's tracts into its outline."""
    tract_shapes = tracts.filter(geometry.has_shape("shape"))
    counts = tract_shapes.groupBy("metro_key").agg(F.count("*").alias("tract_count"))
    return counts.join(dissolve(tract_shapes, ["metro_key"]), "metro_key").drop(
        "hole_count"
    )


def eligible_metros(
    tracts: DataFrame,
    county_metro: DataFrame,
    facilities: DataFrame,
    metros: DataFrame,
    top_n: int = 50,
    min_clubs: int = 2,
) -> DataFrame:
    """Rank the `top_n` metropolitan areas by tract population and flag those with at least `min_clubs` clubs."""
    counties = county_metro.filter(
        "cbsa_type = 'Metropolitan Statistical Area' AND cbsa_title IS NOT NULL"
    )
    populations = (
        tracts.join(counties, COUNTY_KEYS)
        .groupBy("cbsa_title")
        .agg(total("population"))
    )
    sort_order = [F.desc("population"), "cbsa_title"]
    top_metros = populations.orderBy(*sort_order).limit(top_n)
    club_counts = facilities.groupBy(F.col("metro_name").alias("cbsa_title")).agg(
        F.count_distinct("club_name").alias("club_count")
    )
    return (
        top_metros.withColumn(
            "size_rank", F.row_number().over(Window.orderBy(*sort_order))
        )
        .join(club_counts, "cbsa_title", "left")
        .fillna(0, "club_count")
        .join(metros.select("cbsa_title", "metro_key"), "cbsa_title", "left")
        .selectExpr(
            "* EXCEPT (metro_key)",
            f"club_count >= {min_clubs} AS eligible",
            "metro_key IS NOT NULL AS listed",
        )
    )
