"""Tests for streaming jobs under restarts, replayed micro-batches and out-of-order input."""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward
from tests.building import (
    at,
    make_capture_file,
    make_capture_files_df,
    make_df,
    message,
    make_messages_df,
    positions,
    raw_message,
    report,
    values,
    vehicle,
)
from tests.comparing import assert_same_rows, run_query
from wayline.operators import activity
from wayline.operators.documents import from_trajectory_documents
from wayline.plans import consumer as consumer_plans
from wayline.plans import live
from wayline.schemas import MESSAGES_SCHEMA, POSITIONS_SCHEMA
from wayline.sources.files import read_capture_files
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex
from wayline.sources.topics import FolderTopic
from wayline.streaming import consumer, paths, vehicles, windows
from wayline.streaming.board import BOARD_SORT_COLUMNS, DepartureBoard
from wayline.streaming.producer import CapturePublisher
from wayline.streaming.publisher import TickPublisher
from wayline.streaming.replay import deliver_batches
from wayline.streaming.trajectories import TrajectoryIndexer

HALF_DAY_SECONDS = 43_200


def _build_distances_job(spark, work_dir):
    index = FolderIndex(spark, f"{work_dir}/index")
    job = paths.DistanceTracker(spark, work_dir, index, HALF_DAY_SECONDS)
    return job, lambda: index.read().drop(DOC_ID_COLUMN).where(
        F.col("total_distance_km") != 0
    )


def _build_publications_job(spark, work_dir):
    index = FolderIndex(spark, f"{work_dir}/index")
    clock = max(
        row["msg_time"] for row in awkward.generate_tables()["topic_messages"]
    ) + timedelta(seconds=120)
    return TickPublisher(spark, work_dir, index, clock), lambda: index.read().drop(
        DOC_ID_COLUMN, "is_complete"
    )


def _build_trajectories_job(spark, work_dir):
    index = FolderIndex(spark, f"{work_dir}/index")
    return TrajectoryIndexer(spark, work_dir, index), lambda: from_trajectory_documents(
        index.read(), "shape"
    )


def _build_board_job(spark, work_dir):
    index = FolderIndex(spark, f"{work_dir}/index", BOARD_SORT_COLUMNS)
    job = DepartureBoard(
        spark,
        work_dir,
        index,
        positions(spark, awkward.generate_tables()["vehicle_positions"]),
    )
    return job, lambda: index.read().drop(DOC_ID_COLUMN)


def _make_table_job_builder(job_cls, table_attr: str, **job_kwargs):
    def build(spark, work_dir):
        job = job_cls(spark, work_dir, **job_kwargs)
        return job, getattr(job, table_attr).read

    return build


# Job name -> (builder returning the job and its result reader, input table, SQL for the expected result).
JOBS = {
    "publications": (
        _build_publications_job,
        "topic_messages",
        consumer_plans.STREAM_CLOCK_PUBLICATIONS_SQL,
    ),
    "trajectories": (
        _build_trajectories_job,
        "topic_messages",
        consumer_plans.STREAM_TRAJECTORIES_TO_INDEX_SQL,
    ),
    "board": (_build_board_job, "topic_messages", live.STREAM_DEPARTURE_BOARD_SQL),
    "distances": (
        _build_distances_job,
        "vehicle_positions",
        live.STREAM_TRIP_DISTANCES_SQL,
    ),
    "geofence": (
        _make_table_job_builder(
            paths.GeofenceWatcher, "crossings", zone=live.TOWN_CENTRE
        ),
        "vehicle_positions",
        live.STREAM_GEOFENCE_EVENTS_SQL,
    ),
    "arrivals": (
        _make_table_job_builder(paths.ArrivalMatcher, "matches"),
        "vehicle_positions",
        live.STREAM_ARRIVAL_MATCHES_SQL,
    ),
    "sessions": (
        _make_table_job_builder(vehicles.SessionTracker, "sessions"),
        "vehicle_positions",
        live.STREAM_VEHICLE_SESSIONS_SQL,
    ),
    "vehicle counts": (
        _make_table_job_builder(windows.VehicleStatusCounter, "counts"),
        "vehicle_positions",
        live.STREAM_VEHICLE_STATUS_COUNTS_SQL,
    ),
    "fleet": (
        _make_table_job_builder(vehicles.FleetTracker, "fleet"),
        "topic_messages",
        live.STREAM_FLEET_STATE_SQL,
    ),
    "silences": (
        _make_table_job_builder(vehicles.InactivityMonitor, "alerts"),
        "topic_messages",
        live.STREAM_SILENT_VEHICLES_SQL,
    ),
    "visits": (
        lambda spark, work_dir: (
            job := consumer.VisitCounter(spark, work_dir),
            job.read,
        ),
        "topic_messages",
        consumer_plans.STREAM_VISIT_COUNTS_TO_CSV_SQL,
    ),
}


def _inject_failure_once(job, failing_batch_id: int):
    """Make `job` fail once, after it writes the given micro-batch but before Spark commits it."""
    original_process = job.process
    pending_failures = {failing_batch_id}

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id in pending_failures:
            pending_failures.clear()
            raise RuntimeError("stopped on purpose")

    job.process = process_then_fail
    return job


def _run_with_shuffle_and_failure(spark, name: str, work_dir: str):
    """Run a job on three micro-batches of shuffled rows, restarting after a failure in the second."""
    build_job, input_table, _ = JOBS[name]
    rows = awkward.generate_tables()[input_table]
    random.Random(11).shuffle(rows)
    batches = [
        make_df(spark, rows[start::3], awkward.TABLE_SCHEMAS[input_table])
        for start in range(3)
    ]
    job, read_result = build_job(spark, work_dir)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver_batches(_inject_failure_once(job, 1), batches, f"{work_dir}/inbox")
    deliver_batches(job, batches, f"{work_dir}/inbox")
    return read_result().toArrow()


@pytest.fixture(scope="module")
def rough_results(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                _run_with_shuffle_and_failure,
                spark,
                name,
                str(tmp_path_factory.mktemp("job")),
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_arrival_order_and_restart(
    rough_results, awkward_dir, name
):
    assert_same_rows(
        rough_results[name].result(), run_query(awkward_dir, JOBS[name][2])
    )


def test_replayed_batch_produces_no_duplicates(spark, tmp_path):
    def make_update(vehicle_id, updated_at):
        return message("update", vehicle(vehicle_id, updated_at=updated_at))

    first = [
        make_update("a", "2025-03-04T08:00:00Z"),
        make_update("a", "2025-03-04T08:00:00Z"),
        make_update("a", None),
    ]
    second = [
        make_update("a", "2025-03-04T09:00:00+01:00"),
        make_update("b", "2025-03-04T08:00:00Z"),
    ]
    job = _inject_failure_once(vehicles.ReportDeduplicator(spark, str(tmp_path)), 1)
    for _ in range(2):
        with suppress(StreamingQueryException):
            deliver_batches(
                job,
                [make_messages_df(spark, first), make_messages_df(spark, second)],
                f"{tmp_path}/inbox",
            )
    assert values(job.reports.read(), "id", "updated_at") == [
        ("a", at(0)),
        ("b", at(0)),
    ]
    assert values(job.unkeyed.read(), "id", "updated_at") == [("a", None)]


def test_consumer_writes_outputs_exactly_once_and_propagates_failure(spark, tmp_path):
    indexes = [
        FolderIndex(spark, f"{tmp_path}/{name}")
        for name in ("position_index", "window_index")
    ]
    job = consumer.Consumer(
        spark, consumer.ConsumerConfig(str(tmp_path), *indexes, clock=at(40))
    )
    # The truncated message is synthetic test data.
    batches = [
        make_messages_df(
            spark,
            [
                message("reset", [vehicle("a", 'x,"y"'), vehicle("b", None)]),
                raw_message(b'{"ev'),
            ],
        ),
        make_messages_df(
            spark,
            [
                message("update", vehicle("a", 'x,"y"'), 1),
                message("remove", {"id": "b"}, 2),
            ],
        ),
    ]
    _inject_failure_once(job.statuses, 1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver_batches(job, batches, f"{tmp_path}/inbox")
    deliver_batches(job, batches, f"{tmp_path}/inbox")

    assert values(indexes[0].read(), "id", "coordinates") == [
        (vehicle_id, [-31.512, 47.292]) for vehicle_id in "aab"
    ]
    assert values(job.positions.quarantine.read(), "msg_value", "reason") == [
        (b'{"ev', "bad_json")
    ]
    assert values(indexes[1].read(), "window_start", "count") == [(at(0), 3)]
    assert values(
        spark.table("status_counts"), "window_start", "count", "is_closed"
    ) == [(at(-15), 3, True), (at(0), 3, True)]
    assert values(spark.table("visit_counts"), "trip", "count") == [
        (None, 1),
        ('x,"y"', 2),
    ]
    exported = [
        sorted(
            row.value
            for row in spark.read.text(
                job.visits.exports.batch_path(batch_id)
            ).collect()
        )
        for batch_id in (0, 1)
    ]
    assert exported == [
        [f'"x,\\"y\\"",-31.512,47.292,{count}', ",-31.512,47.292,1"] for count in (1, 2)
    ]


def test_data_line_is_buffered_until_file_with_its_event_name_arrives(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publisher = CapturePublisher(spark, str(tmp_path), topic)
    batches = [
        make_capture_files_df(
            spark,
            [
                make_capture_file(0, b"event: a\ndata: 0"),
                make_capture_file(2, b"data: 2\nevent: c\ndata: 22"),
            ],
        ),
        make_capture_files_df(
            spark,
            [
                make_capture_file(1, b"event: b\n: note"),
                make_capture_file(4, b"data: 4"),
            ],
        ),
    ]

    def read_published_events() -> dict:
        envelopes = [
            json.loads(value) for (value,) in values(topic.read(), "msg_value")
        ]
        assert len({envelope["data"] for envelope in envelopes}) == len(envelopes)
        return {envelope["data"]: envelope["event"] for envelope in envelopes}

    deliver_batches(publisher, batches[:1], f"{tmp_path}/inbox")
    assert read_published_events() == {0: "a", 22: "c"}
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver_batches(
            _inject_failure_once(publisher, 1), batches, f"{tmp_path}/inbox"
        )
    deliver_batches(publisher, batches, f"{tmp_path}/inbox")
    assert read_published_events() == {0: "a", 22: "c", 2: "b"}
    for _ in range(2):
        publisher.flush()
    assert read_published_events() == {0: "a", 22: "c", 2: "b", 4: "c"}
    assert values(publisher.rejects.read(), "line", "reason") == [
        (": note", "not_data")
    ]


def test_new_files_are_indexed_while_producer_and_consumer_run(spark, tmp_path):
    def write_segment(segment: int, text: str) -> None:
        (tmp_path / "landing").write_text(text)
        (tmp_path / "landing").rename(tmp_path / "captures" / "c1" / f"{segment}.sse")

    (tmp_path / "captures" / "c1").mkdir(parents=True)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    index = FolderIndex(spark, f"{tmp_path}/index")
    topic.send(
        make_df(
            spark,
            [message("update", vehicle("earlier")) | {"origin": "x"}],
            f"{MESSAGES_SCHEMA}, origin string",
        )
    )
    captures_df = read_capture_files(spark, f"{tmp_path}/captures", streaming=True)
    queries = [
        *CapturePublisher(spark, f"{tmp_path}/producer", topic).start(
            captures_df, every="1 second"
        ),
        *consumer.PositionIndexer(spark, f"{tmp_path}/consumer", index).start(
            topic.stream(), every="1 second"
        ),
    ]
    try:
        for segment, text in enumerate(
            ['event: update\ndata: {"id": "a"}\n', 'data: {"id": "b"}\n']
        ):
            write_segment(segment, text)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(index.read(), "id") == [("a",), ("b",), ("earlier",)]


def test_window_is_finalized_ten_minutes_after_its_end(spark, tmp_path):
    job = windows.FinalStatusCounter(spark, str(tmp_path))
    clock_skewed_report = report(5, updated_at=at(9_000))
    batch_rows = [
        [report(0), clock_skewed_report, report(614)],
        [report(614, updated_at=at(14)), report(615, updated_at=at(9_000))],
    ]
    batches = [make_df(spark, rows, POSITIONS_SCHEMA) for rows in batch_rows]
    deliver_batches(job, batches[:1], f"{tmp_path}/inbox")
    assert job.windows.read().count() == 0
    deliver_batches(job, batches, f"{tmp_path}/inbox")
    assert values(job.windows.read(), *activity.WINDOW_BOUNDS, "count") == [
        (at(-15), at(15), 2)
    ]
    assert job.set_aside.read().count() == 2


def test_inactivity_alert_fires_without_new_message_from_vehicle(spark, tmp_path):
    job = vehicles.InactivityMonitor(spark, str(tmp_path))
    initial_messages = [
        message("update", vehicle(vehicle_id), 0)
        for vehicle_id in ("silent", "removed", "punctual")
    ]
    later_messages = [
        message("remove", {"id": "removed"}, 120),
        message("update", vehicle("punctual"), 120),
        message("ping", None, 121),
    ]
    deliver_batches(
        job,
        [
            make_messages_df(spark, initial_messages),
            make_messages_df(spark, later_messages),
        ],
        f"{tmp_path}/inbox",
    )
    assert values(job.alerts.read(), "id", "last_seen", "resumed_at") == [
        ("silent", at(0), None)
    ]


def test_late_report_merges_two_sessions(spark, tmp_path):
    job = vehicles.SessionTracker(spark, str(tmp_path))
    batches = [
        positions(spark, [report(0), report(1_200, trip="t2")]),
        positions(spark, [report(600, trip=None)]),
    ]
    deliver_batches(job, batches[:1], f"{tmp_path}/inbox")
    assert job.sessions.read().count() == 2
    deliver_batches(job, batches, f"{tmp_path}/inbox")
    assert values(
        job.sessions.read(), "session_start", "session_end", "n_reports", "n_trips"
    ) == [(at(0), at(1_200), 3, 2)]
