"""Test parsing of captured bytes into lines and messages. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.building import (
    at,
    make_capture_file,
    make_capture_files_df,
    feed_lines,
    collect_records,
    values,
)
from wayline.operators import capture
from wayline.operators.fleet import get_final_fleet_state


def test_splits_files_on_all_line_endings(spark):
    files = [
        make_capture_file(2, "data: é".encode()),
        make_capture_file(0, b"event: a\r\n\r\n \rdata: \xc3\n"),
        make_capture_file(1, b""),
        make_capture_file(0, b"\n\nEvent: b", capture_id="c2"),
    ]
    lines = capture.number_lines(make_capture_files_df(spark, files))
    assert values(lines, "capture_id", "line_no", "kind", "n_bytes", "line") == [
        ("c1", 0, "event", 8, "event: a"),
        ("c1", 2, "other", 1, " "),
        ("c1", 3, "bad_utf8", 7, None),
        ("c1", 4, "data", 8, "data: é"),
        ("c2", 2, "other", 8, "Event: b"),
    ]


def test_forward_fills_event_name_across_chunks_but_not_captures(strained):
    lines = feed_lines(
        strained, long=["event: update", *["data: {}", ""] * 200], other=["data: {}"]
    )
    event_counts = (
        capture.forward_fill_events(lines)
        .where("line = 'data: {}'")
        .groupBy("capture_id", "event")
        .count()
    )
    assert values(event_counts, "capture_id", "event", "count") == [
        ("long", "update", 200),
        ("other", None, 1),
    ]


LINE_CASES = {
    "data: 1": "no_event",
    ": hello": "no_event",
    "event:  up date ": "sets the name",
    'data:{"id": "a"}': None,
    "data:   [1, 2] ": None,
    "data: null": None,
    "data:": "bad_json",
    "data: 1 2": "bad_json",
    'data: {"id": ': "bad_json",
    "Data: {}": "not_data",
    "   ": "not_data",
}


def test_classifies_lines_as_event_name_message_or_reject(spark):
    validated_df = capture.validate_lines(
        capture.forward_fill_events(feed_lines(spark, c=[*LINE_CASES, ""]))
    )
    assert dict(values(validated_df, "line", "reason")) == {
        line: reason for line, reason in LINE_CASES.items() if "event:" not in line
    }

    messages = collect_records(
        capture.encode_messages(validated_df, "received_at", ["line_no"]), "msg_time"
    )
    assert [json.loads(row["msg_value"]) for row in messages] == [
        {"event": "up date", "data": data} for data in ({"id": "a"}, [1, 2], None)
    ]
    assert messages[0]["msg_key"] == str(int(at(3).timestamp())).encode()


@pytest.mark.parametrize("name", ["", 'say "hi"', "back\\slash\ttab 🚋"])
def test_encodes_any_event_name_as_valid_json(spark, name):
    validated_df = capture.validate_lines(
        capture.forward_fill_events(feed_lines(spark, c=[f"event: {name}", "data: {}"]))
    )
    (message,) = collect_records(
        capture.encode_messages(validated_df, "received_at", ["line_no"])
    )
    assert json.loads(message["msg_value"]) == {"event": name, "data": {}}


def test_cumulative_volume_counts_characters_and_bytes_separately(spark):
    volume = capture.compute_cumulative_volume(
        feed_lines(spark, c=["ab", "", "é🚋", " "])
    )
    assert values(volume, "line_no", "chars_received", "bytes_received") == [
        (0, 2, 2),
        (2, 4, 8),
        (3, 5, 9),
    ]


def test_snapshot_replaces_fleet_state_even_when_empty(spark):
    initial_lines = ["event: update", 'data: {"id": "old"}', "event: reset"]
    lines = feed_lines(
        spark,
        emptied=[*initial_lines, "data: []"],
        unreadable=[*initial_lines, "data: [", "data: 5"],
        replaced=[
            *initial_lines,
            'data: [{"id": "a"}, {"id": "b"}]',
            "event: remove",
            'data: {"id": "a"}',
        ],
    )
    assert values(get_final_fleet_state(lines), "capture_id", "id") == [
        ("replaced", "b"),
        ("unreadable", "old"),
    ]
