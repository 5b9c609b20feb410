"""Compare the live map's stateful operators with a full recompute, using both fake and Spark state stores."""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import at, message, make_messages_df, place, values, vehicle
from tests.stores import FakeStateStore
from wayline.functions.times import DAY, HOUR
from wayline.schemas import MESSAGES_SCHEMA
from wayline.sources.indexes import FolderIndex
from wayline.streaming.line_state import ChunkBuilder, LineAssembler, bundled
from wayline.streaming.replay import deliver_batch
from wayline.streaming.trajectories import TrajectoryIndexer

GAP = 10


class _LineStateHarness:
    def __init__(self) -> None:
        self.drawer = FakeStateStore(ChunkBuilder())
        self.joiner = FakeStateStore(LineAssembler(GAP))
        self.lines = {}

    def add(self, points):
        rows = [
            ("v", None, 0, time // GAP, time, 0, offset, 0, x, 0.0)
            for time, offset, x in points
        ]
        for line in self.joiner.run(list(self.drawer.run(rows, 4)), 3):
            self.lines[line.start_time] = (
                line.end_time,
                [x for x, _ in line.coordinates],
            )
        return {start: line for start, line in self.lines.items() if line[1]}


def _recompute_lines(points):
    segments = []
    for point in sorted(points):
        if not segments or point[0] - segments[-1][-1][0] > GAP:
            segments.append([])
        segments[-1].append(point)
    lines = {
        segment[0][0]: (segment[-1][0], [x for x, _ in groupby(x for *_, x in segment)])
        for segment in segments
    }
    return {start: line for start, line in lines.items() if len(line[1]) > 1}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-30, 60), st.sampled_from([0.0, -0.0, 1.0, 2.0])),
            max_size=6,
        ),
        max_size=6,
    )
)
def test_lines_match_full_recompute_after_each_batch_in_any_order(batches):
    harness, seen_points = _LineStateHarness(), []
    for batch in batches:
        points = [
            (time, (len(seen_points) + n) * 7 % 37, x)
            for n, (time, x) in enumerate(batch)
        ]
        assert harness.add(points + seen_points[:1]) == _recompute_lines(
            seen_points + points
        )
        seen_points += points


def test_in_order_point_reads_no_stored_points_and_writes_only_open_chunk():
    harness = _LineStateHarness()
    for time in range(0, 300, 3):
        harness.add([(time, 0, float(time))])
    assert (
        harness.drawer.accesses["read", "points"] == 0
        and harness.joiner.accesses["write", "chunks"] == 100
    )
    assert harness.add([(1, 0, -5.0)])[0][1][:3] == [0, -5, 3]
    assert (
        harness.drawer.accesses["read", "points"] == 1
        and harness.joiner.accesses["write", "chunks"] == 101
    )


def test_finalized_day_evicts_state_without_losing_lines_or_late_reports(
    narrow, tmp_path
):
    index = FolderIndex(narrow, f"{tmp_path}/index")
    job = TrajectoryIndexer(narrow, str(tmp_path), index, settle_seconds=HOUR)

    def process_batch(batch_id, *timestamps):
        rows = [
            message(
                "update",
                vehicle(
                    updated_at=at(report_time).isoformat(), **place(report_time % 1_000)
                ),
                msg_time,
                msg_offset=report_time,
            )
            for report_time, msg_time in timestamps
        ]
        deliver_batch(
            job, make_messages_df(narrow, rows), f"{tmp_path}/inbox", batch_id
        )
        return values(index.read(), "start_time", "n_vertices")

    def get_days_in_state(operator_id, state_var):
        state_df = (
            narrow.read.format("statestore")
            .options(operatorId=operator_id, stateVarName=state_var)
            .load(job.checkpoint_dir())
        )
        return {day for (day,) in values(state_df, "key.day")}

    midnight = 16 * HOUR
    assert process_batch(0, (0, 0), (20, 20), (midnight, midnight + HOUR - 1)) == [
        (at(0), 2)
    ]
    lines = process_batch(1, (10, midnight + HOUR), (midnight + 10, midnight + HOUR))
    assert lines == [(at(0), 3), (at(midnight), 2)]
    # These messages have record timestamps older than the watermark.
    assert process_batch(2, (5, 5), (6, midnight), (midnight + 5, midnight + 5)) == [
        (at(0), 3),
        (at(midnight), 3),
    ]
    assert values(job.overdue.read(), "report_time", "msg_offset") == [
        (at(5), 5),
        (at(6), 6),
    ]
    for variable in [(0, "spans"), (0, "chunks"), (1, "chunk"), (1, "points")]:
        assert get_days_in_state(*variable) == {at(midnight).timestamp() // DAY}


class _BundledLineStateHarness:
    """Like `_LineStateHarness`, but with bundled input points and time slices longer than the maximum gap."""

    ROWS = pa.schema(
        {
            "id": "string",
            "trip": "string",
            "day": "int32",
            "slice": "int32",
            "time": "int64",
        }
        | {
            "partition": "int32",
            "offset": "int64",
            "item": "int32",
            "x": "double",
            "y": "double",
        }
    )

    def __init__(self) -> None:
        self.drawer = FakeStateStore(ChunkBuilder(max_gap_micros=GAP))
        self.joiner = FakeStateStore(LineAssembler(GAP))
        self.lines = {}

    def add(self, points):
        rows = [
            ("v", None, 0, time // (5 * GAP), time, 0, offset, 0, x, 0.0)
            for time, offset, x in points
        ]
        table = pa.Table.from_pylist(
            [dict(zip(self.ROWS.names, row)) for row in rows], self.ROWS
        )
        batches = bundled(table.to_batches(max_chunksize=2), rows_at_once=3)
        bundles = [
            tuple(bundle.values()) for batch in batches for bundle in batch.to_pylist()
        ]
        self.written = list(self.joiner.run(list(self.drawer.run(bundles, 4)), 3))
        for line in self.written:
            self.lines[line.start_time] = (
                line.end_time,
                [x for x, _ in line.coordinates],
            )
        return {start: line for start, line in self.lines.items() if line[1]}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-30, 70), st.sampled_from([0.0, -0.0, 1.0, 2.0])),
            max_size=6,
        ),
        max_size=6,
    )
)
def test_lines_ending_mid_slice_match_full_recompute_after_each_batch(batches):
    harness, seen_points = _BundledLineStateHarness(), []
    for batch in batches:
        points = [
            (time, (len(seen_points) + n) * 7 % 37, x)
            for n, (time, x) in enumerate(batch)
        ]
        assert harness.add(points + seen_points[:1]) == _recompute_lines(
            seen_points + points
        )
        seen_points += points


def test_new_point_emits_only_affected_line_and_deletes_merged_chunk():
    harness = _BundledLineStateHarness()
    harness.add(
        [
            (0, 0, 0.0),
            (1, 0, 1.0),
            (20, 0, 2.0),
            (21, 0, 3.0),
            (40, 0, 4.0),
            (41, 0, 5.0),
        ]
    )
    for time, start_time in [(42, 40), (2, 0)]:
        harness.add([(time, 0, 6.0)])
        assert [line.start_time for line in harness.written] == [start_time]
    assert harness.add([(11, 0, 7.0)]) == {
        0: (21, [0, 1, 6, 7, 2, 3]),
        40: (42, [4, 5, 6]),
    }
    assert set(harness.joiner.held["chunks", ("v", None, 0)]) == {(0,), (40,)}


def test_backlog_state_writes_scale_with_hours_not_points(narrow, tmp_path):
    index = FolderIndex(narrow, f"{tmp_path}/index")
    job = TrajectoryIndexer(narrow, str(tmp_path), index, settle_seconds=HOUR)
    times = [time for time in range(0, 2 * HOUR, 20) if not 600 < time < 1_200]
    rows = [
        message("update", vehicle(**place(time)), time, msg_offset=time)
        for time in times
    ]
    deliver_batch(job, make_messages_df(narrow, rows), f"{tmp_path}/inbox", 0)
    assert values(index.read(), "start_time", "n_vertices") == [
        (at(0), 31),
        (at(1_200), 300),
    ]
    state_reader = narrow.read.format("statestore")
    for operator_id, state_var, n_entries in [
        (1, "chunk", 2),
        (1, "points", 2),
        (0, "chunks", 3),
    ]:
        assert (
            state_reader.options(operatorId=operator_id, stateVarName=state_var)
            .load(job.checkpoint_dir())
            .count()
            == n_entries
        )


def test_trigger_shuffles_once_per_stateful_operator_and_only_after_bundling(
    narrow, tmp_path, capsys
):
    rows = [message("update", vehicle(**place(time)), time) for time in range(3)]
    make_messages_df(narrow, rows).write.parquet(f"{tmp_path}/topic")
    job = TrajectoryIndexer(
        narrow, str(tmp_path), FolderIndex(narrow, f"{tmp_path}/index")
    )
    (query,) = job.start(
        narrow.readStream.schema(MESSAGES_SCHEMA).parquet(f"{tmp_path}/topic"),
        every=None,
    )
    query.explain()
    after_bundling, before_bundling = capsys.readouterr().out.split("MapInArrow")
    assert (before_bundling.count("Exchange"), after_bundling.count("Exchange")) == (
        0,
        2,
    )


def test_slice_split_across_tasks_yields_one_line_despite_duplicates_and_nulls(
    narrow, tmp_path
):
    index = FolderIndex(narrow, f"{tmp_path}/index")
    job = TrajectoryIndexer(narrow, str(tmp_path), index)
    keys = [("v1", "t1"), ("v1", None), ("v1", ""), (None, "t1")]
    invalid_rows = [
        message("update", vehicle(latitude=None), 5),
        message("update", [], 6),
    ]
    for batch_id, times in enumerate([range(0, 120, 20), range(10, 120, 20)]):
        rows = [
            message("update", vehicle(*key, **place(time)), time)
            for key in keys
            for time in times
        ]
        deliver_batch(
            job,
            make_messages_df(narrow, rows + rows + invalid_rows).repartition(5),
            f"{tmp_path}/inbox",
            batch_id,
        )
    path = [
        [place(time)["longitude"], place(time)["latitude"]]
        for time in range(0, 120, 10)
    ]
    assert values(index.read(), "id", "trip", "shape.coordinates") == [
        ("v1", trip, path) for trip in (None, "", "t1")
    ]
