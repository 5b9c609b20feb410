"""Tests for live feed conditions: old and misnamed files, backlogs, idle periods and late data. Input is synthetic."""

from __future__ import annotations

import json
import os
import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, message, make_messages_df, place, values, vehicle
from wayline.jobs.producer import publish_files
from wayline.schemas import MESSAGES_SCHEMA
from wayline.sources.files import read_capture_files
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import FolderIndex
from wayline.sources.topics import FolderTopic
from wayline.streaming.consumer import PositionIndexer, StatusCounter
from wayline.streaming.job import await_queries
from wayline.streaming.producer import CapturePublisher
from wayline.streaming.publisher import TickPublisher
from wayline.streaming.replay import deliver_batches, deliver_batch
from wayline.streaming.trajectories import TrajectoryIndexer


def test_every_landed_file_is_published_or_quarantined(spark, tmp_path):
    (folder := tmp_path / "captures" / "c1").mkdir(parents=True)

    def write_capture(name, payload, days_old=0):
        (folder / name).write_text(f"event: update\ndata: {payload}\n")
        os.utime(folder / name, (time.time() - days_old * 86_400,) * 2)

    def run_stream():
        publisher = CapturePublisher(
            spark, f"{tmp_path}/live", FolderTopic(spark, f"{tmp_path}/live/topic")
        )
        await_queries(
            publisher.start(
                read_capture_files(spark, str(folder.parent), streaming=True),
                every=None,
            )
        )

    write_capture("1.sse", 1)
    run_stream()
    for args in (("0.sse", 0, 8), ("2.sse", 2), ("notes.sse", 3), ("12.sse.tmp", 4)):
        write_capture(*args)
    run_stream()
    files_df = read_capture_files(spark, str(folder.parent))
    publish_files(
        files_df, FolderTopic(spark, f"{tmp_path}/batch/topic"), f"{tmp_path}/batch"
    )
    for job in ("live", "batch"):
        published = values(
            FolderTopic(spark, f"{tmp_path}/{job}/topic").read(), "msg_value"
        )
        assert [json.loads(value)["data"] for (value,) in published] == [0, 1, 2]
        assert values(
            spark.read.parquet(f"{tmp_path}/{job}/stray_files"), "file_name", "reason"
        ) == [("c1/12.sse.tmp", "bad_file_name"), ("c1/notes.sse", "bad_file_name")]


def test_window_is_published_while_feed_is_idle_and_failures_propagate(spark, tmp_path):
    inbox = BatchFolder(spark, f"{tmp_path}/inbox", MESSAGES_SCHEMA)
    index = FolderIndex(spark, f"{tmp_path}/index")
    inbox.write(make_messages_df(spark, [message("update", vehicle())]))
    job = StatusCounter(spark, str(tmp_path), index, clock=at(0), view="silent_counts")
    queries = job.start(inbox.stream(), every="1 second")
    try:
        queries[0].processAllAvailable()
        job.clock = datetime.now(UTC)
        deadline = time.monotonic() + 120
        while not (index.table.changes.batches() and index.read().count()):
            assert time.monotonic() < deadline
        assert values(index.read(), "window_start", "count") == [(at(0), 1)]
    finally:
        job.index = None
        with pytest.raises(StreamingQueryException, match="write"):
            await_queries(queries)


def test_ticks_are_recorded_across_restarts(spark, tmp_path):
    index = FolderIndex(spark, f"{tmp_path}/index")
    for batch_id, (msg_time, now) in enumerate([(1, 45), (100, 134), (400, 150)]):
        job = TickPublisher(spark, str(tmp_path), index, clock=at(now))
        deliver_batch(
            job,
            make_messages_df(spark, [message("update", vehicle(), msg_time)]),
            f"{tmp_path}/inbox",
            batch_id,
        )
    assert values(index.read(), "window_end", "first_tick", "last_tick", "n_ticks") == [
        (at(15), at(30), at(30), 1),
        (at(30), at(45), at(105), 5),
        (at(105), at(120), at(120), 1),
        (at(120), at(135), at(150), 2),
    ]


def test_backlog_is_processed_in_batches_and_read_back_without_shuffle(
    spark, tmp_path, capsys
):
    inbox = BatchFolder(spark, f"{tmp_path}/inbox", MESSAGES_SCHEMA)
    index = FolderIndex(spark, f"{tmp_path}/index")
    for id in "abc":
        inbox.write(
            make_messages_df(spark, [message("update", vehicle(id))]).coalesce(1)
        )
    job = PositionIndexer(spark, f"{tmp_path}/first", index)
    await_queries(job.start(inbox.stream(maxFilesPerTrigger="1"), every=None))
    assert job.quarantine.batches() == [0, 1, 2]
    index.read().explain()
    assert "Exchange" not in capsys.readouterr().out

    inbox.write(make_messages_df(spark, [message("update", vehicle("d"))]))
    await_queries(
        PositionIndexer(spark, f"{tmp_path}/second", index).start(
            inbox.stream(), every=None
        )
    )
    assert values(index.read(), "id") == [(id,) for id in "abcd"]


def test_late_report_merges_two_lines_and_deletes_superseded_line(spark, tmp_path):
    def make_batch(*points):
        return make_messages_df(
            spark,
            [
                message("update", vehicle(trip=None, **place(metres)), time)
                for time, metres in points
            ],
        )

    index = FolderIndex(spark, f"{tmp_path}/index")
    job = TrajectoryIndexer(spark, str(tmp_path), index)
    batches = [
        make_batch((0, 0), (300, 10), (601, 20), (602, 20), (603, 30)),
        make_batch((450, 10)),
    ]
    deliver_batches(job, batches[:1], f"{tmp_path}/inbox")
    assert values(index.read(), "start_time", "end_time", "n_vertices") == [
        (at(0), at(300), 2),
        (at(601), at(603), 2),
    ]
    deliver_batches(job, batches, f"{tmp_path}/inbox")
    assert values(index.read(), "start_time", "end_time", "n_vertices") == [
        (at(0), at(603), 4)
    ]
