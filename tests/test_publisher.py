"""Test that window counts are published on clock ticks, regardless of how the topic is split into micro-batches."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import at, make_df, message, make_messages_df, values, vehicle
from wayline.cli import main
from wayline.schemas import MESSAGES_SCHEMA
from wayline.sources.indexes import FolderIndex
from wayline.sources.topics import FolderTopic
from wayline.sources.windows import STATUS_COUNTS_SCHEMA, WindowTable
from wayline.streaming.publisher import Completeness, TickPublisher
from wayline.streaming.replay import deliver_batches, deliver_batch

DOCUMENT_COLUMNS = (
    "window_end",
    "current_status",
    "count",
    "first_tick",
    "last_tick",
    "n_ticks",
    "is_complete",
)

# (time in seconds, partition, status) of a report.
SentMessage = tuple[int, int, str]


def _make_status_messages(spark, messages: list[SentMessage]):
    rows = [
        message("update", vehicle(current_status=status), second, msg_partition=n)
        for second, n, status in messages
    ]
    return make_messages_df(spark, rows)


def _simulate_ticks(
    messages: list[SentMessage], now: int, tick_seconds: int
) -> list[tuple]:
    counts = Counter(
        (second // 15 * 15 + end_offset, status)
        for second, _, status in messages
        for end_offset in (15, 30)
    )
    watermark = min(
        max(second for second, n, _ in messages if n == partition)
        for _, partition, _ in messages
    )
    ticks_by_end = {}
    for tick in range(0, now + 1, tick_seconds):
        ticks_by_end.setdefault(
            max((end for end, _ in counts if end < tick), default=None), []
        ).append(at(tick))
    published = (
        (end, status, n, ticks_by_end[end])
        for (end, status), n in counts.items()
        if end in ticks_by_end
    )
    return sorted(
        (at(end), status, n, ticks[0], ticks[-1], len(ticks), end <= watermark)
        for end, status, n, ticks in published
    )


def test_backlog_counts_do_not_depend_on_batch_boundaries(narrow, tmp_path):
    index = FolderIndex(narrow, f"{tmp_path}/index")
    batches = [
        _make_status_messages(narrow, [(second, 0, "MOVING")]) for second in (1, 2)
    ]
    deliver_batches(
        TickPublisher(narrow, str(tmp_path), index, clock=at(120)),
        batches,
        f"{tmp_path}/inbox",
    )
    assert values(index.read(), "window_end", "count", "n_ticks") == [
        (at(15), 2, 1),
        (at(30), 2, 6),
    ]


def test_output_is_correct_after_each_batch_and_recovers_from_failure(narrow, tmp_path):
    rng = random.Random(4)
    messages = [
        (rng.randrange(3_000), rng.randrange(3), rng.choice("AB")) for _ in range(60)
    ]
    messages.sort(key=lambda report: report[0] + 2_000 * report[1])
    index = FolderIndex(narrow, f"{tmp_path}/index")
    snapshots = []
    for batch_id, now in enumerate([700, 1_900, 2_500, 4_000]):
        job = TickPublisher(
            narrow, str(tmp_path), index, at(now), tick_seconds=60, period_seconds=90
        )
        batch_df = _make_status_messages(
            narrow, messages[15 * batch_id : 15 * batch_id + 15]
        )
        if batch_id == 2:
            job.index = None
            with pytest.raises(AttributeError):
                deliver_batch(job, batch_df, f"{tmp_path}/inbox", batch_id)
            continue
        deliver_batch(job, batch_df, f"{tmp_path}/inbox", batch_id)
        snapshots.append(values(index.read(), *DOCUMENT_COLUMNS))
        assert snapshots[-1] == _simulate_ticks(messages[: 15 * batch_id + 15], now, 60)
    assert {row[0] for row in snapshots[1]} - {
        row[0] for row in snapshots[2]
    }, "no window was withdrawn"


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 50), st.integers(0, 20)),
        max_size=30,
    )
)
def test_messages_within_allowed_lateness_never_precede_watermark(steps):
    completeness = Completeness(3, disorder_seconds=20)
    clocks = Counter()
    max_times = {}
    watermarks = []
    for partition, elapsed, lateness in steps:
        watermarks.append(completeness.complete_until(max_times))
        clocks[partition] += elapsed
        micros = (1_000 + clocks[partition] - lateness) * 10**6
        assert micros >= watermarks[-1]
        max_times[partition] = max(micros, max_times.get(partition, micros))
    assert watermarks == sorted(watermarks)


def test_idle_partition_keeps_windows_incomplete_until_message_or_timeout(
    narrow, tmp_path
):
    index = FolderIndex(narrow, f"{tmp_path}/index")
    completeness = Completeness(
        n_partitions=2, disorder_seconds=10, patience_seconds=1_000
    )
    job = TickPublisher(
        narrow, str(tmp_path), index, at(5_000), completeness=completeness
    )
    steps = [
        ([(1, 0, "A"), (700, 0, "A")], [(1, False), (1, False)]),
        ([(2, 1, "A"), (35, 1, "A")], [(2, True), (2, False)]),
        ([(1_040, 0, "A")], [(2, True), (2, True)]),
        ([(3, 1, "A")], [(3, True), (3, True)]),
    ]
    for batch_id, (messages, expected) in enumerate(steps):
        deliver_batch(
            job, _make_status_messages(narrow, messages), f"{tmp_path}/inbox", batch_id
        )
        assert [
            row[1:]
            for row in values(index.read(), "window_end", "count", "is_complete")[:2]
        ] == expected


def test_late_message_and_idle_tick_republish_only_nearby_windows(narrow, tmp_path):
    index = FolderIndex(narrow, f"{tmp_path}/index")
    job = TickPublisher(narrow, str(tmp_path), index, at(12_000))
    messages = [(second, 0, "A") for second in (*range(1, 12_000, 600), 3_002)]
    deliver_batches(
        job,
        [
            _make_status_messages(narrow, messages[:-1]),
            _make_status_messages(narrow, messages[-1:]),
        ],
        f"{tmp_path}/inbox",
    )
    assert values(index.table.changes.latest(), "window_end") == [
        (at(end),) for end in (2_415, 2_430, 3_015, 3_030)
    ]
    job.clock = at(90_000)
    job.tick()
    assert values(index.table.changes.latest(), "window_end") == [
        (at(11_415),),
        (at(11_430),),
    ]
    assert values(index.read(), *DOCUMENT_COLUMNS) == _simulate_ticks(
        messages, 90_000, 15
    )


def test_latest_closed_window_reads_single_period_partition(narrow, tmp_path):
    def make_counts_df(count: int):
        rows = (
            {"window_start": at(end - 30), "window_end": at(end), "count": count}
            for end in (15, 630, 6_000, 6_615)
        )
        return make_df(narrow, rows, STATUS_COUNTS_SCHEMA)

    for count in (1, 2, 1):
        WindowTable(narrow, str(tmp_path), 600).add(make_counts_df(count))
    table = WindowTable(narrow, str(tmp_path), 600)
    for now, end in [
        (630, 15),
        (631, 630),
        (6_000, 630),
        (6_610, 6_000),
        (99_000, 6_615),
    ]:
        latest_df = table.latest_closed(int(at(now).timestamp()) * 10**6)
        assert values(latest_df, "window_end", "count") == [(at(end), 2)]
        assert (
            len({re.search(r"period=\d+", path)[0] for path in latest_df.inputFiles()})
            == 1
        )
    assert table.latest_closed(int(at(15).timestamp()) * 10**6).count() == 0


def test_cli_publishes_and_timer_keeps_ticking_without_new_messages(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    index = FolderIndex(spark, f"{tmp_path}/index")
    topic.send(
        make_df(
            spark, [message("update", vehicle())], f"{MESSAGES_SCHEMA}, origin string"
        )
    )
    main(
        f"publish --topic {tmp_path}/topic --index {tmp_path}/index --work {tmp_path} --tick-seconds 1 --once".split()
    )
    before = values(index.read(), "window_end", "n_ticks")
    assert before[0] == (at(15), 15)

    job = TickPublisher(spark, str(tmp_path), index, tick_seconds=1)
    queries = job.start(topic.stream(), every="1 second")
    deadline = time.monotonic() + 120
    try:
        while job.marks.newest() < 1:
            assert time.monotonic() < deadline and not queries[-1].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    after = values(index.read(), "window_end", "n_ticks")
    assert after[0] == before[0] and after[1] > before[1]
