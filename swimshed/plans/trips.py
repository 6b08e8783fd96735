"""Ordered stop times for each trip.

Stop times are packed into chunks (the `stretch` column) of at most 1,024 sequence numbers. This deduplicates
them before the shuffle, avoids shuffling the trip key with every stop time, and bounds row size for any trip length.
Chunks are shuffled once, by trip key, and all trip-level values are computed within those partitions. That requires
several sorts, so the partition count scales with the input size to avoid spills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.gtfs import parse_time_seconds
from swimshed.operators.packing import pack_by_key
from swimshed.sources.schemas import TRIP_KEYS
from swimshed.workspace import repartition_by_keys, estimate_sort_partitions

_CHUNK_KEYS = [*TRIP_KEYS, "stretch"]
_CHUNK_BITS = 10


def build_trip_chunks(
    stop_times: DataFrame, trips: DataFrame | None = None
) -> DataFrame:
    """Return one row per chunk, with sorted, deduplicated stop times in `calls` and the timed subset in `timed`.

    A stop time with only one valid time uses it for both `arrival_sec` and `departure_sec`. If `trips` is
    given, it is inner-joined to filter the chunks and add its columns.
    """
    # Downstream joins would infer these filters on one side only, preventing Spark from reusing the shuffle.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in _CHUNK_KEYS)
    parsed = stop_times.withColumns(
        {
            "stretch": F.shiftright("stop_sequence", _CHUNK_BITS),
            "arrives": parse_time_seconds("arrival_time"),
            "departs": F.when(
                F.expr("NOT departure_time <=> arrival_time"),
                parse_time_seconds("departure_time"),
            ),
        }
    )
    time_exprs = {
        "arrival_sec": F.coalesce("arrives", "departs"),
        "dwell_sec": F.expr("zeroifnull(departs - arrives)"),
    }
    value_columns = ["stop_sequence", "stop_id", *time_exprs]
    partial_chunks = (
        pack_by_key(parsed.withColumns(time_exprs), _CHUNK_KEYS, value_columns)
        .filter(keys_not_null)
        .drop("copies")
    )
    num_partitions = estimate_sort_partitions(stop_times)
    partial_chunks = repartition_by_keys(
        partial_chunks, *TRIP_KEYS, min_tasks=num_partitions
    )
    if trips is not None:
        # Packed rows are far wider than the planner estimates, so force a shuffle hash join to avoid broadcasting them.
        partial_chunks = partial_chunks.join(
            repartition_by_keys(trips, *TRIP_KEYS, min_tasks=num_partitions).hint(
                "shuffle_hash"
            ),
            TRIP_KEYS,
        )
    calls_expr = """transform(stop_sequence, (number, at) -> named_struct(
        'stop_sequence', number, 'stop_id', stop_id[at],
        'arrival_sec', arrival_sec[at], 'departure_sec', arrival_sec[at] + dwell_sec[at]))"""
    # The aggregation is sort-based, which is fastest with the highest-cardinality key first.
    group_keys = [
        *reversed(TRIP_KEYS),
        *partial_chunks.drop(*TRIP_KEYS, *value_columns).columns,
    ]
    merge_expr = "if(size(pieces) = 1, pieces[0], sort_array(array_distinct(flatten(pieces)))) AS calls"
    chunks = (
        partial_chunks.groupBy(*group_keys)
        .agg(F.expr(f"collect_set({calls_expr}) AS pieces"))
        .selectExpr(*group_keys, merge_expr)
    )
    return chunks.withColumn(
        "timed", F.expr("filter(calls, call -> call.arrival_sec IS NOT NULL)")
    )


def summarize_trips(chunks: DataFrame) -> DataFrame:
    """Return whether each trip's times ever decrease (`backward`) and its last timed stop (`last_sequence`)."""
    return (
        _with_trip_summary(chunks)
        .select(*TRIP_KEYS, "backward", "last_sequence")
        .distinct()
    )


def build_valid_trip_chunks(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the chunks of trips with non-decreasing times, with `last_sequence` and the `timed` array."""
    chunks = _with_trip_summary(build_trip_chunks(stop_times, trips))
    return chunks.filter("NOT backward").select(
        "last_sequence", *trips.columns, "timed"
    )


def interpolate_missing_times(stop_times: DataFrame) -> DataFrame:
    """Interpolate `time_sec` for untimed stops, spacing them evenly between the previous and next timed stops."""
    chunks = build_trip_chunks(stop_times).withColumn(
        "anchors",
        F.expr("""
            filter(transform(calls, (call, place) -> struct(place AS place, call.arrival_sec, call.departure_sec)),
                   anchor -> anchor.arrival_sec IS NOT NULL)"""),
    )
    untimed_stops = (
        chunks.filter("size(timed) < size(calls)")
        .join(_find_interpolation_anchors(chunks), _CHUNK_KEYS)
        .selectExpr("*", "posexplode(calls) AS (place, call)")
        .filter("call.arrival_sec IS NULL")
        .selectExpr(
            *TRIP_KEYS,
            "call.stop_sequence",
            "call.stop_id",
            "place",
            "coalesce(array_max(filter(anchors, anchor -> anchor.place < place)), earlier) AS left_at",
            "coalesce(array_min(filter(anchors, anchor -> anchor.place > place)), later) AS due_at",
        )
    )
    running_time = "bigint(due_at.arrival_sec - left_at.departure_sec)"
    time_expr = f"left_at.departure_sec + {running_time} * (place - left_at.place) div (due_at.place - left_at.place)"
    return untimed_stops.selectExpr(
        *TRIP_KEYS,
        "stop_sequence",
        "stop_id",
        f"int(if({running_time} >= 0, {time_expr}, NULL)) AS time_sec",
    )


def _with_trip_summary(chunks: DataFrame) -> DataFrame:
    """Add the trip-level `backward` and `last_sequence` columns to each chunk."""
    last_time_expr = """aggregate(timed, 0, (so_far, call) ->
        if(call.arrival_sec BETWEEN so_far AND call.departure_sec, call.departure_sec, NULL))"""
    trip_window = Window.partitionBy(*reversed(TRIP_KEYS)).orderBy("stretch")
    preceding_window = trip_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_end_times = chunks.withColumn("last_sec", F.expr(last_time_expr)).withColumn(
        "earlier_sec", F.max("last_sec").over(preceding_window)
    )
    is_out_of_order = (
        "last_sec IS NULL OR (get(timed, 0).arrival_sec < earlier_sec) IS TRUE"
    )
    return with_end_times.withColumns(
        {
            "backward": F.expr(f"bool_or({is_out_of_order})").over(full_window),
            "last_sequence": F.expr(
                "max(try_element_at(timed, -1).stop_sequence)"
            ).over(full_window),
        }
    )


def _find_interpolation_anchors(chunks: DataFrame) -> DataFrame:
    """Find the nearest timed stops in `earlier` and `later` chunks, with positions relative to the current chunk."""
    trip_window = Window.partitionBy(*TRIP_KEYS).orderBy("stretch")
    preceding_window, following_window = (
        Window.partitionBy(*TRIP_KEYS)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("stretch"), F.desc("stretch"))
    )
    boundary_anchors = chunks.selectExpr(
        *_CHUNK_KEYS,
        "size(calls) AS length",
        "array_max(anchors) AS earlier",
        "array_min(anchors) AS later",
    ).withColumn("start", F.sum("length").over(trip_window) - F.col("length"))
    fill_exprs = {
        "earlier": F.max("earlier").over(preceding_window),
        "later": F.min("later").over(following_window),
    }
    nearest_anchors = _shift_anchor_positions(boundary_anchors, 1).withColumns(
        fill_exprs
    )
    return _shift_anchor_positions(nearest_anchors, -1).select(
        *_CHUNK_KEYS, "earlier", "later"
    )


def _shift_anchor_positions(anchors: DataFrame, sign: int) -> DataFrame:
    return anchors.withColumns(
        {
            name: F.col(name).withField(
                "place", F.expr(f"{name}.place + {sign} * start")
            )
            for name in ("earlier", "later")
        }
    )
