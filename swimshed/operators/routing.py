"""Compute earliest arrival times on a transit timetable for all travellers at once.

The search adds one ride per round, as in RAPTOR (Delling, Pajor and Werneck, 2012). Travellers are grouped by origin
district. A multi-source search per district, implemented with equi-joins and seeded with its travellers' origin stops
and times, first prunes the timetable to the trips they could board. Each group then receives that packed timetable and
is searched in one pass, so intermediate traveller labels are never shuffled. Nothing is grouped by metro or feed.

    labels     the traveller's key columns, deadline_sec, stop_no, arrival_sec
    calls      trip_no, stop_sequence, stop_no, arrival_sec, departure_sec (GTFS stop times)
    transfers  stop_no, to_stop_no, walk_sec

If the initial labels have a zero-based `scenario`, they can only board calls that list it in `scenarios`.
If they have the `start_sec` of their access walk, journeys are recorded in `legs`. Origins, calls and transfers must
then also have the `feed_id` and `stop_id` they lead to, and calls their `trip_id`. These columns can be supplied once
per trip or stop instead, which avoids shuffling them with the calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimshed.kernels.rides import (
    Labels,
    Legs,
    AdjacencyIndex,
    reconstruct_journeys,
    find_earliest_arrivals,
)
from swimshed.kernels.rings import to_list_array
from swimshed.operators.grid import (
    CELL_COLUMNS,
    with_grid_cell,
    explode_to_overlapping_cells,
)
from swimshed.operators.joins import skewed_many_to_many_join, prefilter_by_bitmap
from swimshed.operators.overlay import find_key_run_starts
from swimshed.workspace import (
    materialize,
    is_input_below_broadcast_threshold,
    repartition_by_keys,
)

_DISTRICT_M = 40_000
_DISTRICT_SHIFT = 32
_DISTRICT_OF_CELL = "shiftleft(cell_lat, 16) + cell_lon"
_TRAVELLERS_PER_SEARCH_GROUP = 1024
_MAX_LABELS = 2_000_000
_LEG_ID_COLUMNS = ["feed_id", "stop_id", "trip_id"]
_LEGS_TYPE = "array<struct<kind:string,feed_id:string,stop_id:string,trip_id:string,start_sec:int,end_sec:int>>"


def with_stop_numbers(stops: DataFrame) -> DataFrame:
    """Add a unique `stop_no` whose high bits encode the district containing the stop's `lon` and `lat`."""
    district_prefix = F.shiftleft(F.expr(_DISTRICT_OF_CELL), _DISTRICT_SHIFT)
    row_number = F.row_number().over(
        Window.partitionBy(*CELL_COLUMNS).orderBy(*stops.columns)
    )
    return (
        with_grid_cell(stops, _DISTRICT_M)
        .withColumn("stop_no", district_prefix + row_number)
        .drop(*CELL_COLUMNS)
    )


def compute_earliest_arrivals(
    origins: DataFrame,
    calls: DataFrame,
    transfers: DataFrame,
    traveller_keys: Sequence[str],
    max_rides: int | None,
    *,
    trips: DataFrame | None = None,
    stops: DataFrame | None = None,
    scouted: DataFrame | None = None,
) -> DataFrame:
    """Return each traveller's earliest `arrival_sec` at every reachable stop, and the fewest `rides` that achieve it.

    One transfer may follow each ride except the last allowed one. If `max_rides` is None, the search
    runs until convergence. Stops should be numbered by `with_stop_numbers`.
    `trips` holds additional call columns keyed by `trip_no`, and `stops` holds the IDs of each `stop_no`.
    Pass the output of `build_district_timetables` as `scouted` to skip pruning; the origins must be within its bounds.
    """
    keys = [*traveller_keys, "deadline_sec"]
    group_keys = ["district", "salt"]
    district = F.shiftright(
        F.min("stop_no").over(Window.partitionBy(*keys)), _DISTRICT_SHIFT
    )
    keyed_origins = materialize(origins.withColumn("district", district), "starts")
    num_salts = F.greatest(
        F.ceil(
            F.approx_count_distinct(F.xxhash64(*keys)) / _TRAVELLERS_PER_SEARCH_GROUP
        ),
        F.lit(1),
    )
    districts = keyed_origins.groupBy("district").agg(
        num_salts.alias("salts"), F.max("deadline_sec").alias("deadline_sec")
    )
    districts = materialize(districts, "districts")
    district_keys = ["district", "salts"]
    if scouted is None:
        seed_labels = keyed_origins.groupBy("district", "stop_no").agg(
            F.min("arrival_sec").alias("arrival_sec")
        )
        boardings = _find_boarded_trips(
            seed_labels.join(districts, "district"),
            calls,
            transfers,
            district_keys,
            max_rides,
        )
        timetables = _pack_timetables(
            boardings, calls, transfers, district_keys, trips, stops
        )
    else:
        # Safe to broadcast: the global grid bounds the number of districts.
        timetables = scouted.join(
            F.broadcast(districts.select(*district_keys)), "district"
        )
    salted_timetables = timetables.withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    ).drop("salts")
    salted_origins = keyed_origins.join(districts.drop("deadline_sec"), "district")
    salted_origins = salted_origins.withColumn(
        "salt", F.pmod(F.xxhash64(*keys), "salts")
    ).drop("salts")
    leg_columns = (
        [F.lit(None).cast(_LEGS_TYPE).alias("legs")]
        if "start_sec" in origins.columns
        else []
    )
    schema = keyed_origins.select(
        "stop_no",
        *keys,
        F.col("arrival_sec").cast("int"),
        F.lit(0).alias("rides"),
        *leg_columns,
    ).schema
    # Both sides derive from the origins, so re-alias their columns to avoid ambiguous references in Spark.
    origin_groups, timetable_groups = (
        repartition_by_keys(df.toDF(*df.columns), *group_keys).groupBy(*group_keys)
        for df in (salted_origins, salted_timetables)
    )
    return origin_groups.cogroup(timetable_groups).applyInArrow(
        lambda labels, timetable: _search_group(labels, timetable, keys, max_rides),
        schema,
    )


def build_district_timetables(
    stops: DataFrame,
    calls: DataFrame,
    transfers: DataFrame,
    max_rides: int | None,
    time_window_sec: tuple[int, int],
    max_origin_spread_m: float,
) -> DataFrame:
    """Materialize a packed timetable of everything reachable from each district, for reuse across searches.

    Valid for journeys within `time_window_sec` whose origin stops are at most `max_origin_spread_m` apart.
    """
    districts_with_stops = stops.select(
        F.shiftright("stop_no", _DISTRICT_SHIFT).alias("district")
    ).distinct()
    seed_labels = explode_to_overlapping_cells(
        stops, max_origin_spread_m, _DISTRICT_M
    ).selectExpr(
        f"{_DISTRICT_OF_CELL} AS district",
        "stop_no",
        f"{time_window_sec[0]} AS arrival_sec",
        f"{time_window_sec[1]} AS deadline_sec",
    )
    seed_labels = materialize(
        seed_labels.join(F.broadcast(districts_with_stops), "district"), "scouts"
    )
    boardings = _find_boarded_trips(
        seed_labels, calls, transfers, ["district"], max_rides
    )
    return materialize(
        _pack_timetables(boardings, calls, transfers, ["district"], None, None),
        "district-timetables",
    )


def find_alightings(
    labels: DataFrame, calls: DataFrame, traveller_keys: Sequence[str]
) -> DataFrame:
    """Return every call at which a traveller can alight by the deadline after one more ride.

    A trip is boarded once, at the first call the traveller can catch, so the cost is linear in trip length.
    If the calls are small enough to broadcast, each traveller stays in one partition with no further shuffles.
    """
    return _join_downstream_calls(
        _find_first_boardings(labels, calls, traveller_keys), calls
    )


def apply_transfers(
    labels: DataFrame, transfers: DataFrame, traveller_keys: Sequence[str]
) -> DataFrame:
    """Return the earliest labels after one transfer. Each stop needs a self-transfer so travellers can stay there."""
    transferred = skewed_many_to_many_join(labels, transfers, ["stop_no"]).withColumn(
        "arrival_sec", F.expr("arrival_sec + walk_sec")
    )
    within_deadline = transferred.filter("arrival_sec <= deadline_sec")
    return earliest(
        within_deadline.withColumn("stop_no", F.col("to_stop_no")), traveller_keys
    )


def earliest(labels: DataFrame, traveller_keys: Sequence[str]) -> DataFrame:
    """Return the earliest label per traveller and stop."""
    return labels.groupBy("stop_no", *traveller_keys, "deadline_sec").agg(
        F.expr("min(arrival_sec) AS arrival_sec")
    )


def reverse_timetable(calls: DataFrame) -> DataFrame:
    """Reverse the stop order and negate the times, so that an earliest-arrival search finds latest departures."""
    return calls.selectExpr(
        "trip_no",
        "stop_no",
        "~stop_sequence AS stop_sequence",
        "-departure_sec AS arrival_sec",
        "-arrival_sec AS departure_sec",
    )


def _find_first_boardings(
    labels: DataFrame, calls: DataFrame, traveller_keys: Sequence[str]
) -> DataFrame:
    """Return the first call at which each traveller can board each trip, as `boarded_sequence`."""
    ready_labels = labels.withColumnRenamed("arrival_sec", "ready_sec")
    ready_labels = (
        repartition_by_keys(ready_labels, *traveller_keys)
        if is_input_below_broadcast_threshold(calls)
        else ready_labels
    )
    boardable = skewed_many_to_many_join(ready_labels, calls, ["stop_no"]).filter(
        "departure_sec BETWEEN ready_sec AND deadline_sec"
    )
    first_call = F.expr("min(stop_sequence) AS boarded_sequence")
    return boardable.groupBy("trip_no", *traveller_keys, "deadline_sec").agg(first_call)


def _join_downstream_calls(boardings: DataFrame, calls: DataFrame) -> DataFrame:
    downstream = boardings.join(calls, "trip_no").filter(
        "stop_sequence > boarded_sequence AND arrival_sec <= deadline_sec"
    )
    return downstream.drop("boarded_sequence")


def _find_boarded_trips(
    origins: DataFrame,
    calls: DataFrame,
    transfers: DataFrame,
    district_keys: Sequence[str],
    max_rides: int | None,
) -> DataFrame:
    """Return the first boardings from all rounds of the search.

    Each round shuffles only the calls of the stops and trips that improved in the previous round.
    """

    def find_boardings(labels: DataFrame) -> DataFrame:
        return _find_first_boardings(
            labels, prefilter_by_bitmap(calls, labels, "stop_no"), district_keys
        )

    known_labels = origins
    boardings = new_boardings = materialize(find_boardings(origins), "boarded-trips")
    for ride_count in count(1):
        if ride_count == max_rides or (max_rides is None and new_boardings.isEmpty()):
            break
        arrivals = earliest(
            _join_downstream_calls(
                new_boardings, prefilter_by_bitmap(calls, new_boardings, "trip_no")
            ),
            district_keys,
        )
        arrivals = (
            arrivals
            if is_input_below_broadcast_threshold(transfers)
            else materialize(arrivals, "alightings")
        )
        transferred = apply_transfers(
            arrivals, prefilter_by_bitmap(transfers, arrivals, "stop_no"), district_keys
        )
        frontier = materialize(
            _filter_improved_labels(
                transferred, known_labels, [*district_keys, "stop_no"], "arrival_sec"
            ),
            "improved-stops",
        )
        improved_boardings = _filter_improved_labels(
            find_boardings(frontier),
            boardings,
            [*district_keys, "trip_no"],
            "boarded_sequence",
        )
        new_boardings = materialize(improved_boardings, "boarded-trips")
        known_labels = known_labels.unionByName(frontier)
        boardings = boardings.unionByName(new_boardings)
    return boardings


def _filter_improved_labels(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Keep candidates with a lower value than all existing rows for their key; only these can extend the search."""
    known = existing.selectExpr(
        *(f"{name} AS known_{name}" for name in (*keys, value_column))
    )
    key_condition = " AND ".join(f"{key} = known_{key}" for key in keys)
    return candidates.join(
        known,
        F.expr(f"{key_condition} AND known_{value_column} <= {value_column}"),
        "left_anti",
    )


def _pack_timetables(
    boardings: DataFrame,
    calls: DataFrame,
    transfers: DataFrame,
    district_keys: Sequence[str],
    trips: DataFrame | None,
    stops: DataFrame | None,
) -> DataFrame:
    """Pack each district's timetable into one `calls` row per boarded trip and one `changes` row per served stop.

    If `stops` is given, also add a row of IDs for each served stop and transfer destination.
    """
    first_boardings = boardings.groupBy("trip_no", *district_keys, "deadline_sec").agg(
        F.min("boarded_sequence").alias("first_sequence")
    )
    usable_calls = first_boardings.join(
        prefilter_by_bitmap(calls, boardings, "trip_no"), "trip_no"
    ).filter(
        "stop_sequence >= first_sequence AND least(arrival_sec, departure_sec) <= deadline_sec"
    )
    trip_rows = _pack_rows(
        usable_calls,
        ["trip_no", *district_keys],
        calls.drop("trip_no").columns,
        "calls",
    )
    trip_rows = materialize(
        trip_rows if trips is None else trip_rows.join(trips, "trip_no", "left"),
        "rides",
    )
    served_stops = trip_rows.selectExpr(
        "explode(calls.stop_no) AS stop_no", *district_keys
    ).distinct()
    stop_rows = _pack_rows(
        served_stops.join(transfers, "stop_no"),
        ["stop_no", *district_keys],
        transfers.drop("stop_no").columns,
        "changes",
    )
    if stops is not None:
        stop_rows = materialize(stop_rows, "walks")
        reachable_stops = served_stops.unionByName(
            stop_rows.selectExpr(
                "explode(changes.to_stop_no) AS stop_no", *district_keys
            )
        ).distinct()
        stop_rows = stop_rows.unionByName(
            reachable_stops.join(stops, "stop_no"), allowMissingColumns=True
        )
    return trip_rows.unionByName(stop_rows, allowMissingColumns=True)


def _pack_rows(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], output_column: str
) -> DataFrame:
    """Aggregate to one row per key, with a struct holding one array per value column."""
    grouped = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*values))).alias(output_column)
    )
    return grouped.withColumn(
        output_column,
        F.struct(*(F.col(output_column)[value].alias(value) for value in values)),
    )


def _unpack_timetable(timetable: pa.Table) -> pa.Table:
    """Flatten one district's `_pack_timetables` output into one row per call and transfer."""
    flat_table = timetable.drop_columns(["calls", "changes"])
    parts = []
    for name in ("calls", "changes"):
        is_present = timetable[name].is_valid()
        arrays = timetable[name].filter(is_present).combine_chunks()
        parent_rows = flat_table.filter(is_present).take(
            pc.list_parent_indices(arrays.field(0))
        )
        exploded_columns = {
            field.name: arrays.field(field.name).flatten() for field in arrays.type
        }
        parts.append(
            pa.table(
                dict(zip(parent_rows.column_names, parent_rows.columns))
                | exploded_columns
            )
        )
    legs = pa.concat_tables(parts, promote_options="permissive")
    stops = flat_table.filter(
        pc.and_(timetable["calls"].is_null(), timetable["changes"].is_null())
    )
    if stops.num_rows:
        destinations = stops.take(
            pc.index_in(
                pc.coalesce(legs["to_stop_no"], legs["stop_no"]), stops["stop_no"]
            )
        )
        for name in ("feed_id", "stop_id"):
            legs = legs.drop_columns(name).append_column(name, destinations[name])
    return legs


def _search_group(
    origins: pa.Table,
    packed_timetable: pa.Table,
    keys: list[str],
    max_rides: int | None,
) -> pa.Table:
    """Encode one group's travellers and stops as dense indices, run the search, and restore the original keys."""
    origins = _to_sorted_batch(origins, [*keys, "stop_no"])
    timetable = _to_sorted_batch(
        _unpack_timetable(packed_timetable),
        ["trip_no", "stop_sequence", "stop_no", "to_stop_no"],
    )
    traveller_offsets = find_key_run_starts(origins.select(keys))
    traveller_idx = (
        np.searchsorted(traveller_offsets, np.arange(origins.num_rows), "right") - 1
    )
    stop_columns = (
        origins["stop_no"],
        timetable["stop_no"],
        timetable["to_stop_no"].fill_null(timetable["stop_no"]),
    )
    stops, stop_idx = np.unique(
        np.concatenate([column.to_numpy() for column in stop_columns]),
        return_inverse=True,
    )
    origin_idx, from_idx, to_idx = np.split(
        stop_idx, np.cumsum([origins.num_rows, timetable.num_rows])
    )
    legs = _build_legs(timetable, from_idx, to_idx, len(stops))
    boardable_mask = _build_boardable_mask(origins, timetable)
    leg_ids = (
        _build_leg_ids(origins, timetable)
        if "start_sec" in origins.column_names
        else None
    )
    legs = legs if leg_ids is None else legs._replace(rank=_dense_rank(leg_ids))
    times = _column_to_int_array(origins, "arrival_sec"), _column_to_int_array(
        origins, "start_sec"
    )
    initial_labels = Labels(
        traveller_idx,
        origin_idx,
        *times,
        timetable.num_rows + np.arange(len(traveller_idx)),
        np.full(len(traveller_idx), -1),
    )

    # Process travellers in batches to bound the label count, however much of the timetable they reach.
    batch_size = max(_MAX_LABELS // max(len(stops), timetable.num_rows), 1)
    results = []
    for batch_start in range(0, len(traveller_offsets), batch_size):
        batch_labels = initial_labels._replace(who=traveller_idx - batch_start).take(
            (traveller_idx >= batch_start) & (traveller_idx < batch_start + batch_size)
        )
        travellers = origins.take(
            traveller_offsets[batch_start : batch_start + batch_size]
        )
        may_board = boardable_mask[_column_to_int_array(travellers, "scenario")]
        labels, best_idx, ride_counts = find_earliest_arrivals(
            batch_labels,
            legs,
            _column_to_int_array(travellers, "deadline_sec"),
            may_board,
            max_rides,
        )
        columns = {
            "stop_no": stops[labels.stop[best_idx]],
            **{key: travellers[key].take(labels.who[best_idx]) for key in keys},
        }
        columns |= {"arrival_sec": labels.time[best_idx], "rides": ride_counts}
        if leg_ids is not None:
            path_idx, leg_counts = reconstruct_journeys(labels.previous, best_idx)
            leg_times = pa.array(labels.since[path_idx]), pa.array(
                labels.time[path_idx]
            )
            leg_fields = [*leg_ids.take(labels.leg[path_idx]).columns, *leg_times]
            journey_legs = pa.StructArray.from_arrays(
                leg_fields, [*leg_ids.column_names, "start_sec", "end_sec"]
            )
            columns["legs"] = to_list_array(journey_legs, leg_counts)
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _build_legs(
    timetable: pa.RecordBatch, from_idx: np.ndarray, to_idx: np.ndarray, stop_count: int
) -> Legs:
    def find_run_ends(*key_columns: str) -> np.ndarray:
        boundaries = np.append(
            find_key_run_starts(timetable.select(key_columns)), timetable.num_rows
        )
        return np.repeat(boundaries[1:], np.diff(boundaries))

    adjacency_indexes = (
        AdjacencyIndex.of(np.flatnonzero(mask), from_idx, stop_count)
        for mask in (_is_call(timetable), ~_is_call(timetable))
    )
    times = (
        _column_to_int_array(timetable, name)
        for name in ("arrival_sec", "departure_sec", "walk_sec")
    )
    return Legs(
        *adjacency_indexes,
        to_idx,
        *times,
        find_run_ends("trip_no", "stop_sequence"),
        find_run_ends("trip_no"),
    )


def _build_boardable_mask(
    origins: pa.RecordBatch, timetable: pa.RecordBatch
) -> np.ndarray:
    """Return a boolean mask, indexed by scenario and timetable row, of where boarding is allowed."""
    if "scenario" not in origins.column_names:
        return np.ones((1, timetable.num_rows), bool)
    scenario_idx = timetable["scenarios"].flatten().to_numpy()
    row_idx = np.repeat(
        np.arange(timetable.num_rows),
        timetable["scenarios"].value_lengths().fill_null(0).to_numpy(),
    )
    is_boardable = np.zeros(
        (
            scenario_idx.max(initial=_column_to_int_array(origins, "scenario").max())
            + 1,
            timetable.num_rows,
        ),
        bool,
    )
    is_boardable[scenario_idx, row_idx] = True
    return is_boardable


def _build_leg_ids(
    origins: pa.RecordBatch, timetable: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the leg kind and IDs of each call and transfer, followed by those of each access walk."""
    origins = origins.append_column(
        "trip_id", pa.nulls(origins.num_rows, timetable["trip_id"].type)
    )
    kind = np.where(
        np.append(_is_call(timetable), np.zeros(origins.num_rows, bool)), "ride", "walk"
    )
    ids = {
        name: pa.concat_arrays([timetable[name], origins[name]])
        for name in _LEG_ID_COLUMNS
    }
    return pa.record_batch({"kind": pa.array(kind, timetable["trip_id"].type), **ids})


def _dense_rank(batch: pa.RecordBatch) -> np.ndarray:
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in batch.column_names]
    ).to_numpy()
    return np.searchsorted(
        find_key_run_starts(batch.take(order)), np.argsort(order), "right"
    )


def _is_call(timetable: pa.RecordBatch) -> np.ndarray:
    return timetable["trip_no"].is_valid().to_numpy(zero_copy_only=False)


def _column_to_int_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to an int32 array, using zeros for nulls or a missing column."""
    if name not in batch.column_names:
        return np.zeros(batch.num_rows, np.int32)
    return batch[name].fill_null(0).cast(pa.int32()).to_numpy()


def _to_sorted_batch(table: pa.Table, keys: Sequence[str]) -> pa.RecordBatch:
    sorted_table = table.sort_by([(key, "ascending") for key in keys])
    return pa.record_batch(
        [column.combine_chunks() for column in sorted_table.columns], table.column_names
    )
