"""Tests that batch jobs quarantine rejected input and are idempotent. The malformed input is synthetic."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import date

import pytest

from tests.building import (
    at,
    make_capture_file,
    make_capture_files_df,
    feed_lines,
    message,
    make_messages_df,
    place,
    point_lines,
    positions,
    raw_message,
    report,
    values,
    vehicle,
)
from tests.comparing import assert_same_rows
from wayline.jobs import distances, producer, tables
from wayline.operators import quality
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import FolderIndex
from wayline.sources.topics import FolderTopic


def _read_quarantined(spark, path):
    return spark.read.parquet(str(path)).where("verdict = 'quarantined'")


def _snapshot_parquet_files(path) -> set:
    return {(file, file.stat().st_mtime_ns) for file in path.rglob("*.parquet")}


def test_producer_rerun_publishes_only_new_lines(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    lines = ["event: update", "data: 1", "data: 1", ": note", "", "data: 2"]
    for n_lines in (4, 6, 6):
        producer.publish_lines(
            feed_lines(spark, c=lines[:n_lines]), topic, str(tmp_path)
        )
    published = values(
        topic.read(), "msg_time", "msg_value", "msg_partition", "msg_offset"
    )
    assert [json.loads(value)["data"] for _, value, *_ in published] == [1, 1, 2]
    assert len({tuple(partition_offset) for _, _, *partition_offset in published}) == 3
    assert values(_read_quarantined(spark, tmp_path / "lines"), "line", "reason") == [
        (": note", "not_data")
    ]
    assert values(
        BatchFolder(spark, f"{tmp_path}/volume").latest(), "n_lines", "bytes_received"
    ) == [(5, 40)]


def test_replay_reads_topic_only_after_interrupted_send(spark, tmp_path):
    class InterruptibleTopic(FolderTopic):
        n_reads, stops = 0, False

        def read(self):
            self.n_reads += 1
            return super().read()

        def send(self, messages):
            super().send(messages)
            if self.stops:
                raise RuntimeError("stopped on purpose")

    topic = InterruptibleTopic(spark, f"{tmp_path}/topic")
    reports = [report(second) for second in range(4)]
    for n_reports, should_fail, n_reads in [
        (2, False, 0),
        (2, False, 0),
        (3, True, 0),
        (4, False, 1),
        (4, False, 1),
    ]:
        topic.stops = should_fail
        with suppress(RuntimeError):
            producer.replay_positions(
                positions(spark, reports[:n_reports]), topic, str(tmp_path)
            )
        assert topic.n_reads == n_reads
    assert values(topic.read(), "msg_time") == [(at(second),) for second in range(4)]


def test_backfill_rerun_writes_no_duplicates(spark, tmp_path):
    first, second = (
        json.dumps(vehicle(**place(north_m=metres))).encode() for metres in (0, 2_000)
    )
    files_df = make_capture_files_df(
        spark,
        [
            make_capture_file(1, b"data: " + second + b"\n\xff"),
            make_capture_file(0, b"event: update\ndata: " + first),
        ],
    )
    index = FolderIndex(spark, f"{tmp_path}/index")
    for _ in range(2):
        distances.distances_from_captures(files_df, index, str(tmp_path))
    assert values(index.read(), "trip", "n_points", "total_distance_km") == [
        ("t1", 2, 2.0)
    ]
    assert FolderTopic(spark, f"{tmp_path}/topic").read().count() == 2
    assert values(_read_quarantined(spark, tmp_path / "lines"), "reason") == [
        ("bad_utf8",)
    ]
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("lines", "positions")
    ] == [3, 2]


class _SpyTopic(FolderTopic):
    """Topic spy that counts reads and can raise immediately after a send."""

    n_reads, fails = 0, False

    def read(self):
        self.n_reads += 1
        return super().read()

    def send(self, messages):
        super().send(messages)
        if self.fails:
            raise RuntimeError("stopped on purpose")


def test_producer_preserves_line_order_and_reads_topic_only_after_failure(
    strained, tmp_path
):
    topic = _SpyTopic(strained, f"{tmp_path}/topic")
    lines = ["event: update", *(f"data: {n}" for n in range(1, 120))]
    read_counts = []
    for n_lines, topic.fails in (
        (30, False),
        (60, False),
        (80, True),
        (100, False),
        (120, False),
    ):
        with suppress(RuntimeError):
            producer.publish_lines(
                feed_lines(strained, c=lines[:n_lines]), topic, str(tmp_path)
            )
        read_counts.append(topic.n_reads)
    assert read_counts == [0, 0, 0, 1, 1]
    published = values(topic.read(), "msg_partition", "msg_offset", "msg_value")
    in_offset_order = [
        (partition, json.loads(value)["data"]) for partition, _, value in published
    ]
    assert in_offset_order == sorted(in_offset_order)
    assert sorted(n for _, n in in_offset_order) == list(range(1, 120))


def test_zero_distance_and_missing_trips_are_deleted_from_index(spark, tmp_path):
    index = FolderIndex(spark, f"{tmp_path}/index")
    moving_lines = [f"{trip},0,{latitude},1" for trip in "abc" for latitude in (0, 1)]

    def index_snapshots(snapshots):
        distances.distances_from_point_files(
            point_lines(spark, snapshots), index, str(tmp_path)
        )
        return values(index.read(), "snapshot_id", "trip")

    assert len(index_snapshots({1: moving_lines[:2], 2: moving_lines})) == 4
    assert index_snapshots({2: ["a,0,0,1", "a,0,0,2", *moving_lines[4:]]}) == [
        (1, "a"),
        (2, "c"),
    ]
    assert index_snapshots({2: moving_lines[:2]}) == [(1, "a"), (2, "a")]


def test_distance_rerun_overwrites_existing_documents(spark, tmp_path):
    index = FolderIndex(spark, f"{tmp_path}/index")
    for lines in (["t,0,0,1", "t,0,1,1"], ["t,0,0,1", "t,0,1,1", "t,0,x,1", "t,0,0,1"]):
        distances.distances_from_point_files(
            point_lines(spark, {1: lines}), index, str(tmp_path)
        )
    assert values(index.read(), "trip", "total_distance_km") == [("t", 222.38)]
    assert values(_read_quarantined(spark, tmp_path / "points"), "line") == [
        ("t,0,x,1",)
    ]


def test_daily_load_inserts_only_new_reports_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    table = tables.PositionsTable(spark, str(tmp_path))
    existing_rows = [report(-86_400), report(0, id="stored")]
    table.insert(positions(spark, existing_rows * 2), "first")
    previous_day_files = _snapshot_parquet_files(tmp_path / "days" / "day=2025-03-03")

    duplicate = message(
        "update", vehicle("changed"), msg_offset=existing_rows[1]["msg_offset"]
    )
    messages_df = make_messages_df(
        spark, [duplicate, message("update", vehicle("new")), raw_message(b"{")]
    )
    for load_id in ("second", "third"):
        table.load_messages(messages_df, load_id)
    assert values(table.read(), "day", "id", "load_id") == [
        (date(2025, 3, 3), "v1", "first"),
        (date(2025, 3, 4), "new", "second"),
        (date(2025, 3, 4), "stored", "first"),
    ]
    assert (
        previous_day_files
        and _snapshot_parquet_files(tmp_path / "days" / "day=2025-03-03")
        == previous_day_files
    )
    assert values(
        _read_quarantined(spark, tmp_path / "incoming"), "msg_value", "reason"
    ) == [(b"{", "bad_json")]


def test_stale_update_does_not_overwrite_vehicle_or_undo_delete(spark, tmp_path):
    table = tables.FleetTable(spark, str(tmp_path))
    table.apply_positions(
        positions(spark, [report(50, id="stays"), report(50, id="goes")])
    )
    removal_df = make_messages_df(spark, [message("remove", {"id": "goes"}, 60)])
    stale_df = make_messages_df(
        spark,
        [
            message("update", vehicle(id, updated_at=at(40).isoformat()), 70)
            for id in ("stays", "goes")
        ],
    )
    for changes_df in (removal_df, stale_df, removal_df):
        table.apply_messages(changes_df)
    assert values(table.read(), "id", "as_of", "source") == [
        ("stays", at(50), "stored")
    ]
    assert table.table.changes.latest().count() == 0


def test_distance_load_handles_late_points_and_is_idempotent(spark, tmp_path):
    other_trip = [
        report(step, trip="other", **place(east_m=100 * step)) for step in (0, 1)
    ]
    loads = {
        1: [report(0), report(9_000), *other_trip],
        2: [report(4_000, **place(north_m=1_000))],
    }
    for load_no in (1, 2, 2, 1):
        distances.DistanceTable(spark, str(tmp_path), slice_seconds=600).load(
            positions(spark, loads[load_no]), load_no
        )
    upserts_df = distances.DistanceTable(
        spark, str(tmp_path), slice_seconds=600
    ).upserts()
    assert values(upserts_df, *upserts_df.columns) == [
        (1, "other", "insert", 2, 0.1),
        (1, "t1", "insert", 2, 0),
        (2, "t1", "update", 3, 2),
    ]


def test_distance_load_scans_input_once_and_leaves_nothing_cached(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    table = distances.DistanceTable(spark, str(tmp_path), slice_seconds=600)
    cached_before = get_cached_rdd_ids()
    for load_no in (1, 2):
        load_df = positions(spark, [report(load_no + 10 * step) for step in range(3)])
        table.load(load_df.mapInArrow(count_rows, load_df.schema), load_no)
        assert rows_read.value == 3 * load_no
    assert values(table.upserts(), "load_no", "n_points") == [(1, 3), (2, 6)]
    assert get_cached_rdd_ids() <= cached_before


def test_distance_load_skips_invalid_rows_duplicates_and_empty_loads(spark, tmp_path):
    start = report(0)
    end = report(20, **place(north_m=1_000))
    invalid_rows = [
        report(5, trip=None),
        report(6, latitude=None),
        report(7, longitude=float("nan")),
    ]
    null_updated_at_row = report(10, updated_at=None, **place(north_m=2_000))
    table = distances.DistanceTable(spark, str(tmp_path), slice_seconds=600)
    for load_no, rows in enumerate(
        [
            [],
            [start, start, end, report(trip="")],
            invalid_rows,
            [end, null_updated_at_row],
        ]
    ):
        table.load(positions(spark, rows), load_no)
    assert values(table.upserts(), *table.upserts().columns) == [
        (1, "", "insert", 1, 0),
        (1, "t1", "insert", 2, 1),
        (3, "t1", "update", 3, 3),
    ]


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1, 1)])
def test_snapshot_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    snapshots = {1: ["a,1,1,5", "b,1,1,5"], 2: ["a,1,1,2"]}
    for snapshot_id in order:
        merged_df = tables.merge_point_files(
            point_lines(spark, {snapshot_id: snapshots[snapshot_id]}), str(tmp_path)
        )
    assert values(
        merged_df, "trip", "count", "first_snapshot", "last_snapshot", "is_current"
    ) == [("a", 2, 1, 2, True), ("b", 5, 1, 1, False)]


def test_downsampling_is_idempotent(spark):
    positions_df = positions(
        spark,
        [report(10 * n, id=f"v{n % 2}") for n in range(40)] + [report(999, id=None)],
    )
    downsampled_df = quality.downsample_history(positions_df, at(300))
    assert downsampled_df.count() == 21
    assert_same_rows(
        quality.downsample_history(downsampled_df, at(300)), downsampled_df
    )
