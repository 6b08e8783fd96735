"""Data quality checks for missing or inconsistent inputs that would silently distort the report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.geometry import has_shape
from swimshed.functions.gtfs import parse_date, parse_time_seconds, is_blank
from swimshed.operators.joins import join_null_safe
from swimshed.operators.packing import pack_by_key
from swimshed.operators.proximity import distance_semi_join
from swimshed.plans.catchments import with_shape
from swimshed.plans.census import REPORTED_GROUPS
from swimshed.plans.pools import POOL_KEYS, drop_missing_coordinates
from swimshed.plans.timetable import find_unknown_stops
from swimshed.plans.trips import build_trip_chunks, summarize_trips
from swimshed.sources.gtfs import Feeds
from swimshed.sources.json_arrays import json_object
from swimshed.sources.schemas import (
    FEED_KEYS,
    GROUP_COLUMNS,
    GTFS_SCHEMAS,
    STOP_KEYS,
    TRIP_KEYS,
    omit_columns,
)
from swimshed.workspace import repartition_by_keys

MOVED_THRESHOLD_M = 100


def find_tract_issues(tract_shapes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Validate all tracts nationwide and return one row per `geoidfq` and `issue`."""
    shapes = tract_shapes.select(
        "geoidfq", "aland", has_shape("geometry").alias("shaped")
    )
    joined = shapes.join(
        demographics.withColumn("counted", F.lit(True)), "geoidfq", "full"
    )
    checks = {
        "no_demographics": "counted IS NULL",
        "no_shape": "shaped IS NULL",
        "no_geometry": "NOT shaped",
        "people_without_land": "aland = 0 AND population > 0",
        "missing_count": f"counted AND ({' OR '.join(f'{column} IS NULL' for column in REPORTED_GROUPS.values())})",
        "unknown_income": "counted AND coalesce(median_household_income < 0, true)",
        "group_exceeds_total": f"greatest({', '.join(GROUP_COLUMNS)}) > population",
    }
    return _explode_issues(joined, checks).select("geoidfq", "issue")


def find_catchment_issues(
    catchments: DataFrame, pools: DataFrame, metros: DataFrame
) -> DataFrame:
    """Return one row per `catchment_id` and `issue`: invalid, duplicate, stale or inconsistent with the pool list."""
    catchment_attrs = with_shape(catchments).select(
        "catchment_id",
        *POOL_KEYS,
        "written_at",
        F.expr("lat IS NOT NULL AND lon IS NOT NULL AS has_point"),
        has_shape("shape").alias("shaped"),
        F.sha2("geometry", 256).alias("digest"),
    )
    first_ids = catchment_attrs.groupBy(*POOL_KEYS, "digest").agg(
        F.min("catchment_id").alias("first_id")
    )
    latest = catchments.groupBy(*POOL_KEYS).agg(F.max("written_at").alias("latest"))
    point_counts = pools.groupBy(*POOL_KEYS).agg(F.count("lon").alias("listed_points"))
    pool_stats = join_null_safe(latest, point_counts, POOL_KEYS, "left")
    enriched = (
        join_null_safe(
            join_null_safe(catchment_attrs, first_ids, [*POOL_KEYS, "digest"]),
            pool_stats,
            POOL_KEYS,
        )
        .join(_filter_near_listed_pool(catchments, pools), "catchment_id", "left")
        .join(metros.selectExpr("metro_key", "true AS listed"), "metro_key", "left")
    )
    checks = {
        "unlisted_metro": "listed IS NULL",
        "missing_name": "club_name IS NULL OR pool_name IS NULL",
        "no_shape": "NOT shaped",
        "repeat": "catchment_id > first_id",
        "superseded": "written_at < latest",
        "unknown_pool": "listed_points IS NULL",
        "moved": "has_point AND listed_points > 0 AND in_place IS NULL",
    }
    return _explode_issues(enriched, checks).select("catchment_id", "issue")


def find_feed_issues(feeds: Feeds) -> DataFrame:
    """Return one row per invalid GTFS `record` and `issue`, with its number of `occurrences`."""
    stop_issues = _explode_issues(
        feeds.stops.distinct(),
        {"stop_without_position": "stop_lat IS NULL OR stop_lon IS NULL"},
    )
    is_valid_range = parse_date("start_date") <= parse_date("end_date")
    calendar_issues = _explode_issues(
        feeds.calendar.distinct(), {"bad_date_range": ~is_valid_range.eqNullSafe(True)}
    )
    issues_by_file = {
        "stop_times": _find_call_issues(feeds),
        "trips": _find_trip_issues(feeds),
        "stops": stop_issues,
        "calendar": calendar_issues,
    }
    records = (
        issues.select(
            *FEED_KEYS,
            "issue",
            F.lit(f"{name}.txt").alias("file_name"),
            json_object(omit_columns(GTFS_SCHEMAS[name], *FEED_KEYS)).alias("record"),
            F.expr("occurrences" if "occurrences" in issues.columns else "1L").alias(
                "occurrences"
            ),
        )
        for name, issues in issues_by_file.items()
    )
    return reduce(DataFrame.unionByName, records)


def count_feed_issues(issues: DataFrame) -> DataFrame:
    return issues.groupBy(*FEED_KEYS, "issue").agg(
        F.sum("occurrences").alias("issue_count")
    )


def build_feed_inventory(feeds: Feeds) -> DataFrame:
    """Profile each feed's files: row count, distinct row count, non-null value count and ID range."""
    id_columns = {
        "routes": "route_id",
        "stops": "stop_id",
        "trips": "trip_id",
        "stop_times": "trip_id",
    }
    profiles = []
    for name, table in feeds._asdict().items():
        id_column = id_columns.get(name, "service_id")
        non_null_count = " + ".join(
            f"int({column} IS NOT NULL)"
            for column in omit_columns(GTFS_SCHEMAS[name], *FEED_KEYS)
        )
        copy_count = F.count("*").alias("copies")
        records = (
            _count_call_copies(table)
            if name == "stop_times"
            else table.groupBy(*GTFS_SCHEMAS[name]).agg(copy_count)
        )
        profile_exprs = (
            f"'{name}.txt' AS file_name",
            f"{non_null_count} AS filled",
            f"{id_column} AS id",
        )
        profiles.append(records.selectExpr(*FEED_KEYS, "copies", *profile_exprs))
    return (
        reduce(DataFrame.unionByName, profiles)
        .groupBy(*FEED_KEYS, "file_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.expr("sum(copies * filled) AS filled_values"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _explode_issues(df: DataFrame, checks: Mapping[str, str | Column]) -> DataFrame:
    """Emit each row once per matching check, with the check's name in `issue`."""
    predicates = {
        issue: F.expr(check) if isinstance(check, str) else check
        for issue, check in checks.items()
    }
    flagged = df.withColumns(
        {f"is_{issue}": predicate for issue, predicate in predicates.items()}
    )
    issue_exprs = ", ".join(f"if(is_{issue}, '{issue}', NULL)" for issue in checks)
    return flagged.selectExpr(
        *df.columns, f"explode(array({issue_exprs})) AS issue"
    ).filter("issue IS NOT NULL")


def _filter_near_listed_pool(catchments: DataFrame, pools: DataFrame) -> DataFrame:
    """Return catchments whose routing origin is within `MOVED_THRESHOLD_M` of a listed location of their pool."""
    pool_key = F.struct(*POOL_KEYS).alias("pool")
    origins = drop_missing_coordinates(catchments).select(
        "catchment_id", pool_key, "lon", "lat"
    )
    matched = distance_semi_join(
        origins,
        drop_missing_coordinates(pools).select(pool_key, "lon", "lat"),
        MOVED_THRESHOLD_M,
        ["pool"],
    )
    return matched.selectExpr("catchment_id", "true AS in_place")


def _with_exists_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a flag that is true if the row's `key` exists in `lookup` for the same feed, and null otherwise."""
    return df.join(
        lookup.selectExpr(*FEED_KEYS, key, f"true AS {flag_column}").distinct(),
        [*FEED_KEYS, key],
        "left",
    )


def _repartition_calls_by_trip(stop_times: DataFrame) -> DataFrame:
    """Shuffle stop times by trip as packed arrays, then unpack them with their `copies` counts.

    Duplicate rows can remain only for trips that span multiple chunks (`is_split`).
    """
    value_columns = list(omit_columns(GTFS_SCHEMAS["stop_times"], *TRIP_KEYS))
    is_split = F.count("*").over(Window.partitionBy(*reversed(TRIP_KEYS))) > 1
    chunks = repartition_by_keys(
        pack_by_key(stop_times, TRIP_KEYS, value_columns), *TRIP_KEYS
    ).withColumn("is_split", is_split)
    return chunks.select(
        *TRIP_KEYS, "is_split", F.inline(F.arrays_zip(*value_columns, "copies"))
    )


def _count_call_copies(stop_times: DataFrame) -> DataFrame:
    """Deduplicate stop times, keeping each row's occurrence count in `copies`."""
    calls = _repartition_calls_by_trip(stop_times)
    merged = (
        calls.filter("is_split")
        .groupBy(*GTFS_SCHEMAS["stop_times"])
        .agg(F.sum("copies").alias("copies"))
    )
    return calls.filter("NOT is_split").drop("is_split").unionByName(merged)


def _find_call_issues(feeds: Feeds) -> DataFrame:
    """Validate stop times with one full shuffle, then aggregate only invalid or potentially duplicate rows."""
    trips = (
        feeds.trips.select(*TRIP_KEYS).distinct().withColumn("has_trip", F.lit(True))
    )
    unknown_stops = find_unknown_stops(feeds.stop_times, feeds.stops).withColumn(
        "lacks_stop", F.lit(True)
    )
    calls = _repartition_calls_by_trip(feeds.stop_times).join(
        trips.hint("shuffle_hash"), TRIP_KEYS, "left"
    )
    calls = join_null_safe(calls, unknown_stops, STOP_KEYS, "left")
    malformed = [
        ~is_blank(column) & parse_time_seconds(column).isNull()
        for column in ("arrival_time", "departure_time")
    ]
    checks = {
        "repeated_call": "copies > 1",
        "unknown_trip": "has_trip IS NULL",
        "unknown_stop": "lacks_stop IS NOT NULL",
        "untimed_call": is_blank("arrival_time") & is_blank("departure_time"),
        "bad_time": malformed[0] | malformed[1],
    }
    predicates = (
        F.expr(check) if isinstance(check, str) else check for check in checks.values()
    )
    candidates = calls.filter(reduce(or_, predicates, F.col("is_split")))
    calls = candidates.groupBy(
        *GTFS_SCHEMAS["stop_times"], "has_trip", "lacks_stop"
    ).agg(F.sum("copies").alias("copies"))
    return _explode_issues(calls, checks).withColumn(
        "occurrences", F.expr("if(issue = 'repeated_call', copies - 1, 1)")
    )


def _find_trip_issues(feeds: Feeds) -> DataFrame:
    services = feeds.calendar.select(*FEED_KEYS, "service_id").union(
        feeds.calendar_dates.select(*FEED_KEYS, "service_id")
    )
    trips = _with_exists_flag(
        feeds.trips.distinct(), feeds.routes, "route_id", "has_route"
    )
    trips = _with_exists_flag(trips, services, "service_id", "has_service")
    checks = {
        "unknown_route": "has_route IS NULL",
        "unknown_service": "has_service IS NULL",
        "trip_without_calls": "backward IS NULL",
        "backward_trip": "backward",
    }
    return _explode_issues(
        trips.join(
            summarize_trips(build_trip_chunks(feeds.stop_times)), TRIP_KEYS, "left"
        ),
        checks,
    )
