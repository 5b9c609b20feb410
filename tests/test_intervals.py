"""Tests for integer sets stored as interval boundaries and the producer ledger built on them."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tests.building import (
    make_capture_file,
    make_capture_files_df,
    feed_lines,
    make_df,
    values,
)
from wayline.jobs import producer
from wayline.operators import intervals
from wayline.scratch import materialize
from wayline.sources.topics import FolderTopic


def _rows(spark, members):
    return make_df(
        spark, [{"key": key, "n": n} for key, n in members], "key string, n bigint"
    )


def _interval_boundaries(members: set) -> list[tuple]:
    starts = [(key, n, 1) for key, n in members if (key, n - 1) not in members]
    return sorted(
        starts + [(key, n + 1, -1) for key, n in members if (key, n + 1) not in members]
    )


def _sent(topic) -> list[int]:
    return sorted(
        json.loads(value)["data"] for (value,) in values(topic.read(), "msg_value")
    )


def test_interval_operations_match_python_sets(strained):
    rng = random.Random(5)
    universe = [
        (key, n)
        for key, bound in (("heavy", 400), ("", 20))
        for n in range(-bound, bound)
    ]
    a = {*rng.sample(universe, 300), *(("heavy", n) for n in range(-128, 192))}
    b = {*rng.sample(universe, 300), ("far", 2**62)}
    a_df, b_df = (
        materialize(
            intervals.from_positions(
                _rows(strained, [*members] * 2), "key", F.col("n")
            ),
            "set",
        )
        for members in (a, b)
    )
    assert values(a_df, "key", "position", "step") == _interval_boundaries(a)
    union_df = intervals.union(a_df, b_df, "key")
    assert values(union_df, "key", "position", "step") == _interval_boundaries(a | b)
    assert values(
        intervals.subtract_intervals(union_df, a_df, "key"), "key", "position", "step"
    ) == _interval_boundaries(b - a)
    outside_df = intervals.filter_outside_intervals(
        _rows(strained, universe * 2), a_df, "key", F.col("n")
    )
    assert values(outside_df, "key", "n") == sorted(
        member for member in universe * 2 if member not in a
    )


def test_line_ledger_tracks_gaps_and_lines_are_deferred_until_event_name_is_known(
    narrow, tmp_path
):
    topic = FolderTopic(narrow, f"{tmp_path}/topic")
    lines_df = feed_lines(
        narrow,
        c=["event: update", *(f"data: {n}" if n % 2 else "" for n in range(1, 2_000))],
    )
    producer.publish_lines(lines_df.where("line_no > 0"), topic, str(tmp_path))
    assert _sent(topic) == []
    for batch_df, expected_ranges in (
        (lines_df.where("line_no <> 501"), [(0, 500), (502, 1_999)]),
        (lines_df, [(0, 1_999)]),
    ):
        producer.publish_lines(batch_df, topic, str(tmp_path))
        assert (
            values(
                producer.open_line_ledger(narrow, str(tmp_path)).runs(), "first", "last"
            )
            == expected_ranges
        )
    assert _sent(topic) == list(range(1, 2_000, 2))


def test_file_ledger_merges_consecutive_files_and_late_file_fills_gap(narrow, tmp_path):
    topic = FolderTopic(narrow, f"{tmp_path}/topic")
    ledger = producer.open_file_ledger(narrow, str(tmp_path))
    files_df = make_capture_files_df(
        narrow,
        [
            make_capture_file(n, f"event: update\ndata: {n}\n\n".encode())
            for n in range(40)
        ],
    )
    for batch_df, n_ranges in ((files_df.where("segment <> 7"), 2), (files_df, 1)):
        producer.publish_files(batch_df, topic, str(tmp_path))
        assert ledger.runs().count() == n_ranges
    assert _sent(topic) == list(range(40))
