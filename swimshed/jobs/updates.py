"""Incrementally update the catchment and report tables as new files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.operators.joins import join_null_safe
from swimshed.plans.catchments import select_latest_versions
from swimshed.plans.coverage import Coverage
from swimshed.plans.pools import POOL_KEYS
from swimshed.plans.report import with_shapes
from swimshed.sources.schemas import CATCHMENTS_SCHEMA, REPORT_ATTRIBUTES_SCHEMA
from swimshed.sources.tables import Table
from swimshed.workspace import materialize


def latest_catchments_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, CATCHMENTS_SCHEMA, key=POOL_KEYS)


def upsert_catchments(table: Table, updates: DataFrame) -> None:
    """Upsert the latest version, existing or incoming, of each pool in `updates`. Other pools are not rewritten."""
    existing = join_null_safe(
        table.read(), updates.select(*POOL_KEYS).distinct(), POOL_KEYS, "left_semi"
    )
    table.commit(
        select_latest_versions(existing.unionByName(updates.select(*CATCHMENTS_SCHEMA)))
    )


def report_table(spark: SparkSession, path: str) -> Table:
    """Return the report table, with one row per shape and tile. A deleted metro has a tombstone with a null layer."""
    shape = {"geometry": "string", "area_deg2": "double"}
    schema = {
        "metro_key": "string",
        "metro_ord": "int",
        **REPORT_ATTRIBUTES_SCHEMA,
        **shape,
        "fingerprint": "bigint",
    }
    return Table(spark, path, schema, key=["metro_key"])


def read_report_metrics(table: Table) -> DataFrame:
    """Read deduplicated report rows from a `report_table`, excluding tombstones and geometry columns."""
    return (
        table.read()
        .filter("layer_name IS NOT NULL")
        .drop("geometry", "area_deg2")
        .distinct()
    )


def refresh_report(table: Table, coverage: Coverage) -> DataFrame:
    """Recompute the report for metros whose catchments changed since the last refresh, and return their keys.

    Change detection uses a fingerprint of each metro's catchments rather than timestamps, since files can
    arrive days late, be corrected or be withdrawn. On an empty table this builds the full report.
    """
    fingerprint = F.bit_xor(
        F.xxhash64("catchment_id", "written_at", "geometry", *POOL_KEYS)
    ).alias("fingerprint")
    current = coverage.catchments.groupBy("metro_key").agg(fingerprint)
    stored = (
        table.read()
        .filter("layer_name = 'cbsa'")
        .selectExpr("metro_key", "fingerprint AS stored")
        .distinct()
    )
    mismatched = current.join(stored, "metro_key", "full").filter(
        "NOT fingerprint <=> stored"
    )
    changed_metros = materialize(mismatched, "changed-metros")
    if not changed_metros.isEmpty():
        affected = replace(
            coverage,
            catchments=coverage.catchments.join(
                changed_metros, "metro_key", "left_semi"
            ),
        )
        recomputed = with_shapes(*affected.stored_report(in_parts=True)).join(
            changed_metros, "metro_key"
        )
        table.commit(
            recomputed.unionByName(
                changed_metros.filter("fingerprint IS NULL"), allowMissingColumns=True
            )
        )
    return changed_metros.select("metro_key")
