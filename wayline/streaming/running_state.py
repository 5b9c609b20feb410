"""Stateful processors that merge time-slice summaries into running results.

A changed slice affects only adjacent slices, so each processor reads those rather than the key's full history.
Times are microseconds since the epoch, and leg distances are integer hundredths of a kilometre.

The processors are pickled by value for the workers, so this module must not import from the rest of the library.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

PATH_SEGMENT_SCHEMA = """
    n_points bigint, inner_legs bigint, last_time bigint,
    start_lat double, start_lon double, end_lat double, end_lon double
"""
TRIP_TOTAL_SCHEMA = "n_points bigint, last_time bigint, legs bigint"

POINT_SCHEMA = "report_time bigint, msg_partition int, msg_offset bigint, item_pos int, trip string, is_inside boolean"
SLICE_START_SCHEMA = f"{POINT_SCHEMA}, ends_inside boolean"

BURST_SCHEMA = "start bigint, end bigint, n_reports bigint, trip string"
SESSION_SCHEMA = "start bigint, end bigint, n_reports bigint, n_trips bigint"


class PathSegment(NamedTuple):
    """The part of a trip's path that lies in one slice."""

    n_points: int
    inner_legs: int
    last_time: int
    start_lat: float
    start_lon: float
    end_lat: float
    end_lon: float


class SliceStart(NamedTuple):
    """A vehicle's first point in a slice, and whether the vehicle ends that slice inside the zone."""

    report_time: int
    msg_partition: int
    msg_offset: int
    item_pos: int
    trip: str | None
    is_inside: bool
    ends_inside: bool

    def point(self) -> tuple:
        return self[:-1]


class Session(NamedTuple):
    """A period of service. Its trips are keyed by `tag`, an ID that stays stable when the start time changes."""

    start: int
    end: int
    n_reports: int
    n_trips: int
    tag: int


class LinkedSliceState:
    """A time-ordered doubly linked list in map state, with one summary of type `kind` per slice of the current key."""

    def __init__(
        self, handle: StatefulProcessorHandle, kind: type, schema: str
    ) -> None:
        self.kind = kind
        self.links = handle.getMapState(
            "links", "slice bigint", f"earlier bigint, later bigint, {schema}"
        )
        self.last_added = handle.getValueState("last_added", "slice bigint")

    def update(self, rows: Iterable[Row]) -> Iterator[tuple]:
        """Upsert the latest row for each slice, in time order.

        Yields the (previous, replaced, new, next) summaries for each slice, with None for any that do not exist.
        """
        latest_by_slice = {
            row.slice: row
            for row in sorted(rows, key=lambda row: (row.slice, row.batch_id))
        }
        for slice_id, row in latest_by_slice.items():
            summary = self.kind(*(row[name] for name in self.kind._fields))
            prev_summary, replaced, next_summary = (
                node and self.kind(*node[2:]) for node in self._put(slice_id, summary)
            )
            yield prev_summary, replaced, summary, next_summary

    def _get(self, slice_id: int | None) -> tuple | None:
        return None if slice_id is None else self.links.getValue((slice_id,))

    def _put(self, slice_id: int, summary: tuple) -> tuple:
        replaced = self._get(slice_id)
        prev_id, next_id = replaced[:2] if replaced else self._neighbours(slice_id)
        prev_node = self._get(prev_id)
        next_node = self._get(next_id)
        self.links.updateValue((slice_id,), (prev_id, next_id, *summary))
        if not replaced:
            self.last_added.update((slice_id,))
            if prev_node:
                self.links.updateValue(
                    (prev_id,), (prev_node[0], slice_id, *prev_node[2:])
                )
            if next_node:
                self.links.updateValue((next_id,), (slice_id, *next_node[1:]))
        return prev_node, replaced, next_node

    def _neighbours(self, slice_id: int) -> tuple[int | None, int | None]:
        """Return the slice IDs before and after a new slice. Only an out-of-order slice scans the key's slice IDs."""
        (last_id,) = self.last_added.get() or (None,)
        if last_id is None:
            return None, None
        next_id = self._get(last_id)[1]
        if last_id < slice_id and (next_id is None or slice_id < next_id):
            return last_id, next_id
        slice_ids = sorted(stored_id for (stored_id,) in self.links.keys())
        insert_index = bisect_right(slice_ids, slice_id)
        return [None, *slice_ids][insert_index], [*slice_ids, None][insert_index]


class DistanceAccumulator(StatefulProcessor):
    """Emits a trip's updated `TRIP_TOTAL_SCHEMA` row by replacing each changed segment and its two connecting legs."""

    def __init__(self, earth_radius_km: float) -> None:
        self.earth_radius_km = earth_radius_km

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stretches = LinkedSliceState(handle, PathSegment, PATH_SEGMENT_SCHEMA)
        self.total = handle.getValueState("total", TRIP_TOTAL_SCHEMA)

    def leg(self, earlier: PathSegment, later: PathSegment) -> int:
        """Return the haversine distance from the end of one segment to the start of the next, rounded half to even."""
        sin_half_dlat = math.sin(math.radians(later.start_lat - earlier.end_lat) / 2)
        sin_half_dlon = math.sin(math.radians(later.start_lon - earlier.end_lon) / 2)
        cos_lat_product = math.cos(math.radians(earlier.end_lat)) * math.cos(
            math.radians(later.start_lat)
        )
        h = sin_half_dlat * sin_half_dlat + cos_lat_product * (
            sin_half_dlon * sin_half_dlon
        )
        return round(
            self.earth_radius_km
            * (2 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h))))
            * 100
        )

    def _length(self, *segments: PathSegment | None) -> int:
        path = list(filter(None, segments))
        return sum(segment.inner_legs for segment in path) + sum(
            self.leg(*pair) for pair in pairwise(path)
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        n_points, last_time, distance = self.total.get() or (0, None, 0)
        for prev_segment, replaced, segment, next_segment in self.stretches.update(
            rows
        ):
            n_points += segment.n_points - (replaced.n_points if replaced else 0)
            last_time = last_time if next_segment else segment.last_time
            distance += self._length(
                prev_segment, segment, next_segment
            ) - self._length(prev_segment, replaced, next_segment)
        self.total.update((n_points, last_time, distance))
        yield Row(trip=key[0], n_points=n_points, last_time=last_time, legs=distance)


class SliceCrossingDetector(StatefulProcessor):
    """Emits a slice's first point (`POINT_SCHEMA`) when its `is_crossing` changes. Vehicles start outside the zone.

    A point is no longer evaluated here once a late point precedes it in the same slice.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.openings = LinkedSliceState(handle, SliceStart, SLICE_START_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        crossing_updates = {}
        for prev_slice, replaced, current, next_slice in self.openings.update(rows):
            was_inside = bool(prev_slice and prev_slice.ends_inside)
            replaced_point = replaced and replaced.point()
            if replaced_point != current.point():
                crossing_updates.pop(replaced_point, None)
                if current.is_inside != was_inside:
                    crossing_updates[current.point()] = True
            if next_slice and current.ends_inside != (
                replaced.ends_inside if replaced else was_inside
            ):
                crossing_updates[next_slice.point()] = (
                    next_slice.is_inside != current.ends_inside
                )
        for point, is_crossing in crossing_updates.items():
            yield Row(
                id=key[0],
                **dict(zip(SliceStart._fields, point)),
                is_crossing=is_crossing,
            )


class SessionMerger(StatefulProcessor):
    """Merges bursts of new reports (`BURST_SCHEMA`) into a vehicle's sessions and emits the changes (`SESSION_SCHEMA`).

    A burst contains no gap longer than `max_gap_micros`. A late burst can merge two sessions or change a start time,
    and each obsolete start time gets a tombstone row (`is_void`). Closed sessions are read only for late bursts.
    """

    def __init__(self, max_gap_micros: int) -> None:
        self.max_gap_micros = max_gap_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getValueState("open", f"{SESSION_SCHEMA}, tag bigint")
        self.closed = handle.getMapState(
            "closed", "start bigint", f"{SESSION_SCHEMA}, tag bigint"
        )
        self.trips = handle.getMapState(
            "trips", "tag bigint, trip string", "is_known boolean"
        )

    def _closed_near(self, bursts: list[Row]) -> list[Session]:
        """Return the closed sessions that may merge with any of `bursts`."""
        starts = sorted(start for (start,) in self.closed.keys())
        candidate_starts = set()
        for burst in bursts:
            first_index = max(0, bisect_right(starts, burst.start) - 1)
            candidate_starts.update(
                starts[
                    first_index : bisect_right(starts, burst.end + self.max_gap_micros)
                ]
            )
        return [Session(*self.closed.getValue((start,))) for start in candidate_starts]

    def _periods(self, intervals: Iterable[Session | Row]) -> list[list[Session | Row]]:
        groups, cutoff = [], -math.inf
        for interval in sorted(intervals, key=lambda interval: interval.start):
            if interval.start > cutoff:
                groups.append([])
            groups[-1].append(interval)
            cutoff = max(cutoff, interval.end + self.max_gap_micros)
        return groups

    def _joined(self, intervals: list[Session | Row]) -> Session:
        """Merge `intervals` into one session, moving all trips to the tag of the session that has the most."""
        sessions = sorted(
            (item for item in intervals if isinstance(item, Session)),
            key=lambda item: item.n_trips,
        )
        trips = {item.trip for item in intervals if not isinstance(item, Session)} - {
            None
        }
        n_trips, tag = sessions.pop()[-2:] if sessions else (0, intervals[0].start)
        if merged_tags := {session.tag for session in sessions}:
            for trip_key in [
                trip_key for trip_key in self.trips.keys() if trip_key[0] in merged_tags
            ]:
                self.trips.removeKey(trip_key)
                trips.add(trip_key[1])
        for trip in trips:
            if not self.trips.containsKey((tag, trip)):
                self.trips.updateValue((tag, trip), (True,))
                n_trips += 1
        end = max(item.end for item in intervals)
        n_reports = sum(item.n_reports for item in intervals)
        return Session(intervals[0].start, end, n_reports, n_trips, tag)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        bursts, open_session = list(rows), self.open.get()
        old_sessions = [Session(*open_session)] if open_session else []
        if late_bursts := [
            burst
            for burst in bursts
            if old_sessions and burst.start < old_sessions[-1].start
        ]:
            old_sessions = self._closed_near(late_bursts) + old_sessions
        new_sessions = [
            self._joined(group) for group in self._periods([*old_sessions, *bursts])
        ]

        for session in {*old_sessions[:-1]} - {*new_sessions[:-1]}:
            self.closed.removeKey((session.start,))
        for session in {*new_sessions[:-1]} - {*old_sessions[:-1]}:
            self.closed.updateValue((session.start,), tuple(session))
        self.open.update(tuple(new_sessions[-1]))

        changes = {
            session.start: (session, True)
            for session in {*old_sessions} - {*new_sessions}
        }
        changes |= {
            session.start: (session, False)
            for session in {*new_sessions} - {*old_sessions}
        }
        for session, is_void in changes.values():
            yield Row(
                id=key[0], **dict(zip(Session._fields, session[:-1])), is_void=is_void
            )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
