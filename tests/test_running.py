"""Spark tests for the incremental jobs: data read per trigger, and failure recovery of each job's two queries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import BASE_LOCATION, at, place, positions, report, values
from wayline.schemas import POSITIONS_SCHEMA
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import FolderIndex
from wayline.streaming.paths import DistanceTracker, GeofenceWatcher, Zone
from wayline.streaming.replay import deliver_batches
from wayline.streaming.vehicles import SessionTracker

ZONE = Zone(**BASE_LOCATION, radius_m=100)


def test_in_order_reports_do_not_read_files_from_earlier_slices(narrow, tmp_path):
    vehicle_ids = [f"v{i}" for i in range(1_100)]
    batches = [
        positions(
            narrow,
            [
                report(seconds, id=vehicle_id, trip=vehicle_id, **place(north_m))
                for vehicle_id in vehicle_ids
            ],
        )
        for seconds, north_m in ((590, 0), (610, 1_000))
    ]
    index = FolderIndex(narrow, f"{tmp_path}/index")
    jobs = _, geofence_job, session_job = (
        DistanceTracker(narrow, f"{tmp_path}/distances", index),
        GeofenceWatcher(narrow, f"{tmp_path}/fence", ZONE),
        SessionTracker(narrow, f"{tmp_path}/sessions"),
    )

    def deliver_to_all(dfs):
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda job: deliver_batches(job, dfs, f"{job.work_dir}/inbox"), jobs
                )
            )

    deliver_to_all(batches[:1])
    # Corrupt the existing files so that any attempt to read them fails.
    old_files = [
        *tmp_path.glob("*/history/*/*.parquet"),
        *tmp_path.glob("*/summaries/*/*.parquet"),
    ]
    for path in old_files:
        path.write_bytes(b"not Parquet")
    deliver_to_all(batches)

    def count_by(df, *columns):
        return values(df.groupBy(*columns).count(), *columns, "count")

    assert len(old_files) >= 6
    assert count_by(index.read(), "n_points", "total_distance_km") == [
        (2, 1.0, len(vehicle_ids))
    ]
    assert count_by(geofence_job.crossings.read(), "crossing") == [
        ("enter", len(vehicle_ids)),
        ("exit", len(vehicle_ids)),
    ]
    assert count_by(session_job.sessions.read(), "session_start", "session_end") == [
        (at(590), at(610), len(vehicle_ids))
    ]


def test_trigger_caches_each_point_once_along_with_affected_slices(
    narrow, tmp_path, monkeypatch
):
    df_class = type(narrow.range(0))
    persisted_dfs = []
    cached_counts = []
    original_persist = df_class.persist

    def spy_persist(df):
        persisted_dfs.append(df)
        return original_persist(df)

    class CacheCountingTracker(DistanceTracker):
        def summarize(self, rows):
            cached_counts.append([df.count() for df in persisted_dfs if df.is_cached])
            return super().summarize(rows)

    monkeypatch.setattr(df_class, "persist", spy_persist)
    job = CacheCountingTracker(
        narrow, str(tmp_path), FolderIndex(narrow, f"{tmp_path}/index")
    )
    for batch_id, times in enumerate([range(10), range(10, 30)]):
        job.process(job.transform(positions(narrow, map(report, times))), batch_id)
    assert cached_counts == [[10, 0], [20, 1, 10]]
    assert not any(df.is_cached for df in persisted_dfs)


def test_summaries_skip_invalid_rows_duplicates_and_empty_batches(narrow, tmp_path):
    start = report(0)
    end = report(20, **place(north_m=1_000))
    invalid_reports = [
        report(5, trip=None),
        report(6, latitude=None),
        report(7, longitude=float("nan")),
    ]
    no_timestamp_report = report(10, updated_at=None, **place(north_m=2_000))
    job = DistanceTracker(
        narrow, str(tmp_path), FolderIndex(narrow, f"{tmp_path}/index")
    )
    for batch_id, rows in enumerate(
        [
            [],
            [start, start, end, report(trip="")],
            [end, no_timestamp_report, *invalid_reports],
        ]
    ):
        job.process(job.transform(positions(narrow, rows)), batch_id)
    assert values(
        job.summaries.read(), "batch_id", "trip", "n_points", "inner_legs"
    ) == [(1, "", 1, 0), (1, "t1", 2, 100), (2, "t1", 3, 300)]


def test_failure_after_publish_does_not_double_count_reports(narrow, tmp_path):
    class FailOnceTracker(SessionTracker):
        has_failed = False

        def publish(self, changes, batch_id):
            super().publish(changes, batch_id)
            if not self.has_failed:
                self.has_failed = True
                raise RuntimeError("stopped on purpose")

    job = FailOnceTracker(narrow, str(tmp_path))
    first_report = report(10)
    batches = [
        positions(narrow, [first_report]),
        positions(narrow, [first_report, report(0, trip="t2")]),
    ]
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver_batches(job, batches, f"{tmp_path}/inbox")
    deliver_batches(job, batches, f"{tmp_path}/inbox")
    assert values(job.sessions.read(), "session_start", "n_reports", "n_trips") == [
        (at(0), 2, 2)
    ]


def test_late_points_retract_crossings_while_both_queries_run(narrow, tmp_path):
    source = BatchFolder(narrow, f"{tmp_path}/inbox", POSITIONS_SCHEMA)
    job = GeofenceWatcher(narrow, str(tmp_path), ZONE)
    source.write(positions(narrow, [report(610), report(630, **place(500))]))
    queries = job.start(source.stream(), every="1 second")

    def await_crossings():
        for query in queries:
            query.processAllAvailable()
        return values(job.crossings.read(), "report_time", "crossing")

    try:
        assert await_crossings() == [(at(610), "enter"), (at(630), "exit")]
        source.write(positions(narrow, [report(590), report(620, **place(500))]))
        assert await_crossings() == [(at(590), "enter"), (at(620), "exit")]
    finally:
        for query in queries:
            query.stop()
