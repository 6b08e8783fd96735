"""Build a validated service-day timetable from raw GTFS tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.gtfs import parse_date
from swimshed.plans.trips import build_valid_trip_chunks
from swimshed.sources.gtfs import Feeds
from swimshed.sources.schemas import SERVICE_KEYS, STOP_KEYS, TRIP_KEYS, WEEKDAYS
from swimshed.workspace import materialize_lookup, repartition_by_keys

# GTFS `exception_type` values.
_DAY_ADDED, _DAY_REMOVED = 1, 2
_SKETCH_BITS = 14


def expand_service_dates(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return each service's active dates in the inclusive range. Removals take precedence over additions."""
    start_sql = f"DATE '{start_date}'"
    end_sql = f"DATE '{end_date}'"
    weekly = (
        calendar.withColumns(
            {"starts": parse_date("start_date"), "ends": parse_date("end_date")}
        )
        .filter(f"starts <= ends AND starts <= {end_sql} AND ends >= {start_sql}")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(starts, {start_sql}), least(ends, {end_sql}))) AS service_date",
        )
        .filter(f"array({', '.join(WEEKDAYS)})[weekday(service_date)] = 1")
        .selectExpr(*SERVICE_KEYS, "service_date", "false AS removed")
    )
    exceptions = (
        calendar_dates.withColumn("service_date", parse_date("exception_date"))
        .filter(
            f"service_date BETWEEN {start_sql} AND {end_sql} AND exception_type IN ({_DAY_ADDED}, {_DAY_REMOVED})"
        )
        .selectExpr(
            *SERVICE_KEYS, "service_date", f"exception_type = {_DAY_REMOVED} AS removed"
        )
    )
    by_service_date = weekly.unionByName(exceptions).groupBy(
        *SERVICE_KEYS, "service_date"
    )
    return (
        by_service_date.agg(F.bool_or("removed").alias("removed"))
        .filter("NOT removed")
        .drop("removed")
    )


def select_located_stops(stops: DataFrame) -> DataFrame:
    """Return distinct stops with valid `lon` and `lat` coordinates."""
    coordinates = stops.selectExpr(*STOP_KEYS, "stop_lon AS lon", "stop_lat AS lat")
    return coordinates.filter(
        "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"
    ).distinct()


def find_unknown_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return a lookup table of stop IDs referenced in `stop_times` but missing from `stops`."""
    # Use a left join: Spark would push an anti-join below the `distinct` and shuffle every stop time.
    referenced_stops = (
        stop_times.select(*STOP_KEYS)
        .distinct()
        .join(stops.selectExpr(*STOP_KEYS, "true AS known"), STOP_KEYS, "left")
    )
    return materialize_lookup(
        referenced_stops.filter("known IS NULL").drop("known"), "unknown-stops"
    )


def filter_calls_at_known_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep calls at known stops by anti-joining the unknown stops, which are usually few enough to broadcast."""
    keyed_calls = stop_times.dropna(subset=STOP_KEYS)
    return keyed_calls.join(
        find_unknown_stops(keyed_calls, stops), STOP_KEYS, "left_anti"
    )


def find_active_trips(feeds: Feeds, start_date: date, end_date: date) -> DataFrame:
    """Return distinct trips active in the inclusive date range, with their `service_dates` in that range."""
    service_dates = expand_service_dates(
        feeds.calendar, feeds.calendar_dates, start_date, end_date
    )
    services = service_dates.groupBy(*SERVICE_KEYS).agg(
        F.collect_list("service_date").alias("service_dates")
    )
    return feeds.trips.distinct().join(services, SERVICE_KEYS).drop("service_id")


def build_timetable(feeds: Feeds, service_date: date) -> DataFrame:
    """Return valid calls for trips active on `service_date`, with their route, direction and `last_sequence`.

    Calls without a valid time or stop location are dropped first, followed by trips whose times decrease.
    """
    trips = find_active_trips(feeds, service_date, service_date).drop("service_dates")
    trip_chunks = build_valid_trip_chunks(
        filter_calls_at_known_stops(
            feeds.stop_times, select_located_stops(feeds.stops)
        ),
        trips,
    )
    return trip_chunks.selectExpr("* EXCEPT (timed)", "inline(timed)")


def compute_headways(
    calls: DataFrame, evening_start_sec: int, evening_end_sec: int
) -> DataFrame:
    """Compute departure counts and headways per stop, route and direction.

    Departures are pre-aggregated per second, which bounds the input to the window and the median at busy stops.
    The count, window and summary share a single shuffle on the grouping keys.
    """
    group_keys = [*reversed(STOP_KEYS), "route_id", "direction_id"]
    departures = calls.filter("stop_sequence < last_sequence").select(
        *group_keys, "departure_sec"
    )
    counts_per_second = (
        repartition_by_keys(departures, *group_keys)
        .groupBy(*group_keys, "departure_sec")
        .count()
    )
    previous_departure = F.lag("departure_sec").over(
        Window.partitionBy(*group_keys).orderBy("departure_sec")
    )
    headways = (
        counts_per_second.withColumn("gap", F.col("departure_sec") - previous_departure)
        .selectExpr(
            *group_keys,
            "departure_sec",
            "stack(2, gap, 1L, 0, count - 1) AS (gap, departures)",
        )
        .filter("departures > 0")
    )
    in_evening = f"departure_sec BETWEEN {evening_start_sec} AND {evening_end_sec}"
    summary = headways.groupBy(*group_keys).agg(
        F.sum("departures").alias("departures"),
        F.min("departure_sec").alias("first_sec"),
        F.max("departure_sec").alias("last_sec"),
        F.expr(f"sum(if({in_evening}, departures, 0)) AS evening_departures"),
        F.expr("percentile(gap, 0.5, departures) AS median_gap_sec"),
        F.max("gap").alias("max_gap_sec"),
    )
    return summary.select(*STOP_KEYS, *summary.drop(*STOP_KEYS).columns)


def summarize_hourly_service(calls: DataFrame) -> DataFrame:
    """Count calls and approximate distinct trips and stops per metro and hour. A null hour marks the daily total.

    Daily totals merge the hourly HyperLogLog sketches, so the calls are scanned only once.
    """
    id_columns = {"trips": "trip_id", "stops": "stop_id"}
    hourly = calls.groupBy(
        "metro_key", F.expr("int(departure_sec div 3600) AS service_hour")
    ).agg(
        F.count("*").alias("calls"),
        *(
            F.hll_sketch_agg(F.xxhash64("feed_id", key), _SKETCH_BITS).alias(name)
            for name, key in id_columns.items()
        ),
    )
    with_daily_rows = hourly.withColumn(
        "service_hour", F.expr("explode(array(service_hour, NULL))")
    )
    return with_daily_rows.groupBy("metro_key", "service_hour").agg(
        F.sum("calls").alias("call_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_approx")
            for name in id_columns
        ),
    )
