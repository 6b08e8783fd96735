"""Round-based transit routing for a small batch of travellers over the reachable subset of a timetable."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from swimshed.kernels.rings import expand_ranges, run_starts


class Labels(NamedTuple):
    """Routing labels, each recording that traveller `who` reaches `stop` at `time`.

    `leg` is the leg taken, `since` is its start time, and `previous` is the predecessor label (-1 if none).
    """

    who: np.ndarray
    stop: np.ndarray
    time: np.ndarray
    since: np.ndarray
    leg: np.ndarray
    previous: np.ndarray

    def take(self, index: np.ndarray) -> Labels:
        return Labels(*(values[index] for values in self))

    def earliest(self, stop_count: int) -> Labels:
        """Return the earliest label per traveller and stop, preserving input order and keeping the first on ties."""
        key = self.who * stop_count + self.stop
        order = np.lexsort((self.time, key))
        return self.take(np.sort(order[run_starts(key[order])]))


class AdjacencyIndex(NamedTuple):
    """A CSR-style index of each stop's outgoing `rows`: `degree` entries starting at offset `first`."""

    rows: np.ndarray
    first: np.ndarray
    degree: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, stop: np.ndarray, stop_count: int) -> AdjacencyIndex:
        degree = np.bincount(stop[rows], minlength=stop_count)
        return cls(
            rows[np.argsort(stop[rows], kind="stable")],
            np.cumsum(degree) - degree,
            degree,
        )

    def leaving(self, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        source, position = expand_ranges(self.first[stops], self.degree[stops])
        return source, self.rows[position]


class Legs(NamedTuple):
    """Timetable legs, with one row per stop time (`calls`) or transfer (`changes`), each ending at `to_stop`.

    The rest of a stop time's trip spans rows `onward` to `end` (exclusive). If a per-row `rank` is given,
    ties between equally fast journeys are broken in favour of the one whose legs rank first.
    """

    calls: AdjacencyIndex
    changes: AdjacencyIndex
    to_stop: np.ndarray
    arrival: np.ndarray
    departure: np.ndarray
    walk: np.ndarray
    onward: np.ndarray
    end: np.ndarray
    rank: np.ndarray | None = None


def find_earliest_arrivals(
    initial_labels: Labels,
    legs: Legs,
    deadline: np.ndarray,
    can_board: np.ndarray,
    max_rides: int | None,
) -> tuple[Labels, np.ndarray, np.ndarray]:
    """Return all recorded labels, the ids of the best ones per traveller and stop, and their ride counts.

    `deadline` is indexed by traveller, and `can_board` by traveller and leg.
    """
    stop_count = len(legs.calls.first)
    best_times = np.full((len(deadline), stop_count), np.iinfo(np.int64).max)
    best_ids = np.full(best_times.shape, -1)
    ride_counts = np.zeros(best_times.shape, np.int32)
    history: list[Labels] = []

    def record_labels(labels: Labels) -> np.ndarray:
        history.append(labels)
        return np.arange(len(labels.who)) + sum(
            len(batch.who) for batch in history[:-1]
        )

    candidates = _sort_by_journey(initial_labels, initial_labels.who, legs)
    for ride_count in count():
        frontier = candidates.take(
            candidates.time < best_times[candidates.who, candidates.stop]
        ).earliest(stop_count)
        label_ids = record_labels(frontier)
        index = (frontier.who, frontier.stop)
        best_times[index], best_ids[index], ride_counts[index] = (
            frontier.time,
            label_ids,
            ride_count,
        )
        if ride_count == max_rides or not len(label_ids):
            break
        candidates = _scan_trips(frontier, label_ids, legs, deadline, can_board)
        if ride_count + 1 != max_rides:
            arrivals = candidates.earliest(stop_count)
            candidates = _relax_transfers(
                arrivals, record_labels(arrivals), legs, deadline
            )
    return (
        Labels(*map(np.concatenate, zip(*history))),
        best_ids[best_ids >= 0],
        ride_counts[best_ids >= 0],
    )


def reconstruct_journeys(
    predecessors: np.ndarray, final_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack from `final_ids`, returning the label ids in travel order and the label count of each journey."""
    steps = [final_ids]
    while (steps[-1] >= 0).any():
        steps.append(np.where(steps[-1] >= 0, predecessors[steps[-1]], -1))
    paths = np.stack(steps[::-1], axis=1)
    return paths[paths >= 0], (paths >= 0).sum(axis=1)


def _scan_trips(
    frontier: Labels,
    label_ids: np.ndarray,
    legs: Legs,
    deadline: np.ndarray,
    can_board: np.ndarray,
) -> Labels:
    source, leg = legs.calls.leaving(frontier.stop)
    traveller = frontier.who[source]
    departure = legs.departure[leg]
    boardable = np.flatnonzero(
        (departure >= frontier.time[source])
        & (departure <= deadline[traveller])
        & can_board[traveller, leg]
    )
    offset = traveller * (len(legs.end) + 1)
    boardable = boardable[np.argsort((offset + leg)[boardable])]
    first = boardable[run_starts((offset + legs.end[leg])[boardable])]
    trip, alight = expand_ranges(
        legs.onward[leg[first]], legs.end[leg[first]] - legs.onward[leg[first]]
    )
    board = first[trip]
    arrivals = Labels(
        traveller[board],
        legs.to_stop[alight],
        legs.arrival[alight],
        departure[board],
        alight,
        label_ids[source[board]],
    )
    arrivals = arrivals.take(arrivals.time <= deadline[arrivals.who])
    return _sort_by_journey(arrivals, arrivals.previous, legs)


def _relax_transfers(
    arrivals: Labels, label_ids: np.ndarray, legs: Legs, deadline: np.ndarray
) -> Labels:
    source, leg = legs.changes.leaving(arrivals.stop)
    inbound = arrivals.take(source)
    walking = Labels(
        inbound.who,
        legs.to_stop[leg],
        inbound.time + legs.walk[leg],
        inbound.time,
        leg,
        label_ids[source],
    )
    # A same-stop transfer is not recorded as a separate leg.
    same_stop = inbound._replace(time=walking.time)
    transfers = Labels(
        *(
            np.where(walking.stop == inbound.stop, *values)
            for values in zip(same_stop, walking)
        )
    )
    transfers = _sort_by_journey(
        transfers, 2 * source + (walking.stop != inbound.stop), legs
    )
    return transfers.take(transfers.time <= deadline[transfers.who])


def _sort_by_journey(labels: Labels, prefix_rank: np.ndarray, legs: Legs) -> Labels:
    if legs.rank is None:
        return labels
    return labels.take(
        np.lexsort((labels.time, labels.since, legs.rank[labels.leg], prefix_rank))
    )
