"""Compare the stateful processors of the incremental jobs with a full recomputation after each batch."""

from __future__ import annotations

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.building import great_circle_km
from tests.stores import FakeStateStore
from wayline.functions.geo import EARTH_RADIUS_KM
from wayline.streaming.running_state import (
    DistanceAccumulator,
    SliceStart,
    SliceCrossingDetector,
    SessionMerger,
    PathSegment,
)

SLICE_LENGTH = 10


def _triggers_strategy(value_strategy):
    """Generate triggers of the stateful query, each holding a few upstream micro-batches of (time, value) pairs."""
    batches = st.lists(
        st.tuples(st.integers(-30, 60), value_strategy), min_size=1, max_size=4
    )
    return st.lists(st.lists(batches, min_size=1, max_size=3), max_size=6)


def _update_slices(points, batch):
    """Insert `batch` into the sorted `points` with new offsets, and yield each affected slice with all its points."""
    points[:] = sorted(
        [
            *points,
            *((time, len(points) + i, value) for i, (time, value) in enumerate(batch)),
        ]
    )
    for slice_id in {time // SLICE_LENGTH for time, _ in batch}:
        yield slice_id, [
            point for point in points if point[0] // SLICE_LENGTH == slice_id
        ]


def _sum_leg_distances(points) -> int:
    coordinates = [
        {"latitude": latitude, "longitude": longitude}
        for *_, (latitude, longitude) in points
    ]
    return sum(round(100 * great_circle_km(*leg)) for leg in pairwise(coordinates))


def _make_segment_rows(points, batch):
    for slice_id, slice_points in _update_slices(points, batch):
        segment = PathSegment(
            len(slice_points),
            _sum_leg_distances(slice_points),
            slice_points[-1][0],
            *slice_points[0][2],
            *slice_points[-1][2],
        )
        yield Row(trip="t", slice=slice_id, **segment._asdict(), batch_id=len(points))


@settings(max_examples=300, deadline=None)
@given(
    _triggers_strategy(
        st.sampled_from(
            [(0.0, 0.0), (0.0, 180.0), (47.3, -31.5), (47.30003, -31.5), (47.4, -31.2)]
        )
    )
)
def test_total_distance_matches_full_path_for_any_arrival_order(triggers):
    store = FakeStateStore(DistanceAccumulator(EARTH_RADIUS_KM))
    points = []
    for batches in triggers:
        rows = [row for batch in batches for row in _make_segment_rows(points, batch)]
        assert list(store.run(reversed(rows), 1)) == [
            ("t", len(points), points[-1][0], _sum_leg_distances(points))
        ]


def test_stuck_or_future_timestamps_do_not_cause_state_scan_per_trigger():
    store = FakeStateStore(DistanceAccumulator(EARTH_RADIUS_KM))
    points = []

    def count_state_accesses(*times):
        store.accesses.clear()
        list(
            store.run(
                _make_segment_rows(points, [(time, (0.0, 0.0)) for time in times]), 1
            )
        )
        return store.accesses.copy()

    count_state_accesses(-10_000, 0, 10_000)
    access_counts = [
        count_state_accesses(-10_000, time) for time in range(10, 1_000, SLICE_LENGTH)
    ]
    assert (
        access_counts[1] == access_counts[-1] and not access_counts[-1]["list", "links"]
    )


@settings(max_examples=500, deadline=None)
@given(_triggers_strategy(st.booleans()))
def test_slice_start_is_crossing_when_previous_point_is_on_other_side(triggers):
    store, points, crossings = FakeStateStore(SliceCrossingDetector()), [], {}
    for batches in triggers:
        rows = []
        for batch in batches:
            for slice_id, slice_points in _update_slices(points, batch):
                slice_start = SliceStart(
                    slice_points[0][0],
                    0,
                    slice_points[0][1],
                    0,
                    None,
                    slice_points[0][2],
                    slice_points[-1][2],
                )
                rows.append(
                    Row(
                        id="v",
                        slice=slice_id,
                        **slice_start._asdict(),
                        batch_id=len(points),
                    )
                )
        expected = {
            offset: is_inside != was_inside
            for (prev_time, _, was_inside), (time, offset, is_inside) in pairwise(
                [(-100, None, False), *points]
            )
            if prev_time // SLICE_LENGTH != time // SLICE_LENGTH
        }
        updates = {
            row.msg_offset: row.is_crossing for row in store.run(reversed(rows), 1)
        }
        crossings |= updates
        assert updates.keys() <= expected.keys()
        assert {offset: crossings.get(offset, False) for offset in expected} == expected


def _make_session_row(time, trip):
    return Row(id="v", start=time, end=time, n_reports=1, trip=trip)


def _recompute_sessions(reports, gap):
    sessions = []
    for time, trip in sorted(reports, key=lambda report: report[0]):
        if not sessions or time - sessions[-1][-1][0] > gap:
            sessions.append([])
        sessions[-1].append((time, trip))
    return {
        session[0][0]: (
            session[-1][0],
            len(session),
            len({trip for _, trip in session} - {None}),
        )
        for session in sessions
    }


@settings(max_examples=500, deadline=None)
@given(
    _triggers_strategy(st.sampled_from([None, "", "a", "b", "c"])),
    st.sampled_from([3, 10]),
)
def test_sessions_match_recomputation_for_any_arrival_order(triggers, gap):
    store = FakeStateStore(SessionMerger(gap))
    reports = []
    sessions = {}
    for batches in triggers:
        new_reports = [report for batch in batches for report in batch]
        reports += new_reports
        changes = list(
            store.run([_make_session_row(*report) for report in new_reports], 1)
        )
        assert len({row.start for row in changes}) == len(changes)
        for row in changes:
            if row.is_void:
                del sessions[row.start]
            else:
                sessions[row.start] = (row.end, row.n_reports, row.n_trips)
        assert sessions == _recompute_sessions(reports, gap)


def test_in_order_reports_do_not_read_closed_sessions():
    store = FakeStateStore(SessionMerger(10))
    for time in (start + n for start in range(0, 1_000, 100) for n in range(3)):
        list(store.run([_make_session_row(time, f"t{time % 2}")], 1))
    assert store.accesses["write", "closed"] == 9
    assert (
        not store.accesses["read", "closed"]
        + store.accesses["list", "closed"]
        + store.accesses["list", "trips"]
    )
