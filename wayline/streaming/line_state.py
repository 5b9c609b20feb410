"""Two stateful processors that incrementally build lines from points.

`ChunkBuilder` processes each time slice of a trajectory's day independently, which spreads the sorting of a large
trajectory across tasks. It splits a slice into chunks at time gaps. While points arrive in order, only the latest
(open) chunk changes. `LineAssembler` concatenates a trajectory's chunks wherever no gap separates them. Times are
microseconds since the epoch.

Spark passes rows to a processor one value at a time, and every state access is a JVM call. Both cost far more than
processing a point. To amortize this, `bundled` packs a task's points into one row per slice, and each slice covers
many points.

A day can optionally be finalized ("settled") some time after it ends. Timers then evict its state from both
processors. Its lines can no longer be rebuilt, so any later point is overdue and passes through both processors
without joining a line.

The processors are pickled by value for the workers, so they must not import anything from this library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf
from struct import calcsize, iter_unpack, pack, unpack, unpack_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

BUNDLES_SCHEMA = "id string, trip string, day int, slice int, points binary"
CHUNKS_SCHEMA = "id string, trip string, day int, start_time bigint, end_time bigint, vertices binary"
LINES_SCHEMA = """
    id string, trip string, day int, start_time bigint, end_time bigint, coordinates array<array<double>>,
    overdue_report array<bigint>
"""

_TRAJECTORY_KEY = ("id", "trip", "day")
_SLICE_KEY = (*_TRAJECTORY_KEY, "slice")
_MILLIS_PER_DAY = 86_400_000

# A point is its path sort key followed by its vertex, so tuple comparison gives path order.
_POINT_FORMAT = "<qiqidd"
_N_POINT_FIELDS = 6
_VERTEX_FORMAT = "<dd"
_VERTEX_BYTES = calcsize(_VERTEX_FORMAT)
_SPAN_FORMAT = "<qq"

# Maps each chunk's start time to its end time.
Spans = dict[int, int]


def _pack_point_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    fields = [
        column.combine_chunks().to_numpy()
        for column in table.columns[-_N_POINT_FIELDS:]
    ]
    packed = np.rec.fromarrays(
        fields, formats=[f"<{code}" for code in _POINT_FORMAT[1:]]
    )
    points = pa.Array.from_buffers(
        pa.binary(packed.itemsize), len(packed), [None, pa.py_buffer(packed)]
    )
    keyed_points = table.select(_SLICE_KEY).append_column(
        "point", points.cast(pa.binary())
    )
    slices = keyed_points.group_by(_SLICE_KEY, use_threads=False).aggregate(
        [("point", "list")]
    )
    return (
        slices.select(_SLICE_KEY)
        .append_column("points", pc.binary_join(slices["point_list"], b""))
        .to_batches()
    )


def bundled(
    batches: Iterable[pa.RecordBatch], rows_at_once: int = 100_000
) -> Iterator[pa.RecordBatch]:
    """Pack points into one `BUNDLES_SCHEMA` row per slice, for `mapInArrow`. The point columns must come last.

    A task buffers about `rows_at_once` rows regardless of input size. Each flush emits one bundle per slice.
    """
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= rows_at_once:
            yield from _pack_point_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield from _pack_point_batches(buffer)


def _unpack_points(row: Row) -> Iterable[tuple]:
    return (
        iter_unpack(_POINT_FORMAT, row[-1])
        if isinstance(row[-1], bytes)
        else [row[-_N_POINT_FIELDS:]]
    )


def _concat_chunk_vertices(chunks: Iterable[bytes]) -> bytes:
    """Concatenate the vertices of `chunks` in order, deduplicating vertices shared at chunk boundaries."""
    line = bytearray()
    for chunk in chunks:
        # Compare numerically, since 0.0 and -0.0 have different byte representations.
        is_duplicate = line and unpack(
            _VERTEX_FORMAT, line[-_VERTEX_BYTES:]
        ) == unpack_from(_VERTEX_FORMAT, chunk)
        line += chunk[_VERTEX_BYTES:] if is_duplicate else chunk
    return bytes(line)


def _make_chunk_row(key: tuple, start_time: int, end_time: int, vertices: bytes) -> Row:
    return Row(
        **dict(zip(_TRAJECTORY_KEY, key)),
        start_time=start_time,
        end_time=end_time,
        vertices=vertices,
    )


def _make_line_row(
    key: tuple,
    start_time: int,
    end_time: int,
    coordinates: tuple,
    overdue_report: list | None = None,
) -> Row:
    """Build a `LINES_SCHEMA` row. Pass `coordinates` as tuples, since Spark copies lists element by element."""
    span = {"start_time": start_time, "end_time": end_time}
    return Row(
        **dict(zip(_TRAJECTORY_KEY, key)),
        **span,
        coordinates=coordinates,
        overdue_report=overdue_report,
    )


class _DailyStateProcessor(StatefulProcessor):
    """Clears a key's state `variables` once the watermark passes the end of its day by `settle_millis`, if set."""

    handle: StatefulProcessorHandle
    variables: tuple

    def __init__(self, settle_millis: int | None = None) -> None:
        self.settle_millis = settle_millis

    def _settles_at(self, key: tuple) -> int:
        return (
            key[_TRAJECTORY_KEY.index("day")] + 1
        ) * _MILLIS_PER_DAY + self.settle_millis

    def is_settled(self, key: tuple, timer_values: TimerValues) -> bool:
        return (
            self.settle_millis is not None
            and self._settles_at(key) <= timer_values.getCurrentWatermarkInMs()
        )

    def clear_when_settled(self, key: tuple) -> None:
        if self.settle_millis is not None:
            self.handle.registerTimer(self._settles_at(key))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        for state_variable in self.variables:
            state_variable.clear()
        return iter(())


class ChunkBuilder(_DailyStateProcessor):
    """Emits a `CHUNKS_SCHEMA` row for each chunk that receives points.

    Input rows end with either a packed bundle or the columns of a single point. In-order points extend the open
    chunk or start a new one, and are only appended to the stored points. The stored points are read only when an
    out-of-order point requires rebuilding the slice. For a finalized day, each slice emits one row whose
    `vertices` field holds the overdue points instead.
    """

    def __init__(
        self, settle_millis: int | None = None, max_gap_micros: float = inf
    ) -> None:
        super().__init__(settle_millis)
        self.max_gap_micros = max_gap_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunk = handle.getValueState(
            "chunk", "start_time bigint, last_point binary, vertices binary"
        )
        self.points = handle.getListState("points", "points binary")
        self.handle, self.variables = handle, (self.chunk, self.points)

    def _cut(self, points: list[tuple]) -> list[list[tuple]]:
        """Split sorted `points` wherever the time gap exceeds `max_gap_micros`."""
        split_indices = [
            i
            for i in range(1, len(points))
            if points[i][0] - points[i - 1][0] > self.max_gap_micros
        ]
        return [
            points[start:end]
            for start, end in zip([0, *split_indices], [*split_indices, None])
        ]

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        new_points = {point for row in rows for point in _unpack_points(row)}
        points = sorted(new_points)
        packed_new_points = b"".join(pack(_POINT_FORMAT, *point) for point in points)
        if self.is_settled(key, timerValues):
            yield _make_chunk_row(key, points[0][0], points[-1][0], packed_new_points)
            return
        start_time, packed_last_point, vertices = self.chunk.get() or (None, None, b"")
        if not packed_last_point:
            self.clear_when_settled(key)
        elif points[0] <= (last_point := unpack(_POINT_FORMAT, packed_last_point)):
            points = sorted(
                {
                    *points,
                    *(
                        point
                        for (bundle,) in self.points.get()
                        for point in iter_unpack(_POINT_FORMAT, bundle)
                    ),
                }
            )
            vertices = b""
        elif points[0][0] - last_point[0] > self.max_gap_micros:
            vertices = b""
        for i, chunk_points in enumerate(self._cut(points)):
            if i or not vertices:
                start_time, vertices = chunk_points[0][0], b""
            vertex_groups = groupby(point[-2:] for point in chunk_points)
            vertices = _concat_chunk_vertices(
                [
                    vertices,
                    b"".join(
                        pack(_VERTEX_FORMAT, *vertex) for vertex, _ in vertex_groups
                    ),
                ]
            )
            if not new_points.isdisjoint(chunk_points):
                yield _make_chunk_row(key, start_time, chunk_points[-1][0], vertices)
        self.points.appendValue((packed_new_points,))
        self.chunk.update((start_time, pack(_POINT_FORMAT, *points[-1]), vertices))


class LineAssembler(_DailyStateProcessor):
    """Emits a `LINES_SCHEMA` row for each line that has a changed chunk and at least two vertices.

    A late point can merge two lines or move a line's start. Each obsolete start time gets a tombstone row
    with no coordinates. Completed chunks are stored separately and rewritten only if they change. An overdue
    point gets a single-vertex row, with its partition, offset and item position in `overdue_report`.
    """

    def __init__(self, max_gap_micros: int, settle_millis: int | None = None) -> None:
        super().__init__(settle_millis)
        self.max_gap_micros = max_gap_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spans = handle.getValueState("spans", "spans binary")
        self.chunks = handle.getMapState(
            "chunks", "start_time bigint", "vertices binary"
        )
        self.handle, self.variables = handle, (self.spans, self.chunks)

    def _lines(self, spans: Spans) -> dict[int, list[int]]:
        """Group chunks into lines, mapping each line's start time to the start times of its chunks."""
        lines, chunk_starts = {}, []
        for start in sorted(spans):
            if (
                not chunk_starts
                or start - spans[chunk_starts[-1]] > self.max_gap_micros
            ):
                chunk_starts = lines[start] = []
            chunk_starts.append(start)
        return lines

    def _drop_absorbed(self, spans: Spans) -> None:
        """Remove merged chunks. Chunks only grow, so one that starts inside another has been merged into it."""
        max_end = -inf
        for start, end in sorted(spans.items()):
            if start <= max_end:
                del spans[start]
                self.chunks.removeKey((start,))
            max_end = max(max_end, end)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        if self.is_settled(key, timerValues):
            for row in rows:
                for time, *report_key, longitude, latitude in iter_unpack(
                    _POINT_FORMAT, row.vertices
                ):
                    yield _make_line_row(
                        key, time, time, ((longitude, latitude),), report_key
                    )
            return
        (packed_spans,) = self.spans.get() or (b"",)
        if not packed_spans:
            self.clear_when_settled(key)
        spans = dict(iter_unpack(_SPAN_FORMAT, packed_spans))
        old_line_starts = self._lines(spans).keys()
        changed_chunks = {}
        for row in rows:
            spans[row.start_time], changed_chunks[row.start_time] = (
                row.end_time,
                row.vertices,
            )
            self.chunks.updateValue((row.start_time,), (row.vertices,))
        self._drop_absorbed(spans)
        self.spans.update(
            (b"".join(pack(_SPAN_FORMAT, *span) for span in spans.items()),)
        )

        lines = self._lines(spans)
        for start_time in old_line_starts - lines.keys():
            yield _make_line_row(key, start_time, start_time, ())
        for start_time, chunk_starts in lines.items():
            if changed_chunks.keys().isdisjoint(chunk_starts):
                continue
            vertices = _concat_chunk_vertices(
                changed_chunks.get(start) or self.chunks.getValue((start,))[0]
                for start in chunk_starts
            )
            if len(vertices) > _VERTEX_BYTES:
                yield _make_line_row(
                    key,
                    start_time,
                    spans[chunk_starts[-1]],
                    tuple(iter_unpack(_VERTEX_FORMAT, vertices)),
                )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
