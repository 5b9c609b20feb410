"""Tests for parsing and serializing topic messages. The malformed messages are synthetic."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.building import (
    at,
    message,
    make_messages_df,
    deduplicate_reports,
    positions,
    raw_message,
    collect_records,
    report,
    report_key,
    values,
    vehicle,
)
from wayline.operators import documents
from wayline.operators.messages import (
    VEHICLE_COLUMNS,
    changes,
    serialize_positions,
    parse_envelopes,
    explode_messages,
    select_vehicles,
)
from wayline.operators.messages import positions as flatten
from wayline.plans.topic import positions_replay_messages

REJECTION_CASES = {
    None: "empty",
    b"": "empty",
    b'{"event": "update", "data": {"id": "\xff"}}': "bad_utf8",
    b'{"event": "update", "data": {': "bad_json",
    b'{"event": "update", "data": {}} trailing': "bad_json",
    b'{"event": "update", "data": {}},1': "bad_json",
    b'{"event": "update", "data": {}}]': "bad_json",
    b'{"event": "update", "data": {}}]}': "bad_json",
    b'{"event": "update", "data": {}},{}': "bad_json",
    b'{"event": "update", "data": {"links": "raw\ttab"}}': "bad_json",
    b'{"event": "update", "data": {"links": [1,]}}': "bad_json",
    b'{"event": "update", "data": {"speed": NaN}}': "bad_json",
    b"{'event': 'update', 'data': {}}": "bad_json",
    b'[{"event": "update", "data": {}}]': "bad_json",
    b"null": "bad_json",
    b" ": "bad_json",
    b"{}": "no_event",
    b'{"Event": "update", "data": {}}': "no_event",
    b'{"event": null, "data": {}}': "no_event",
    b'{"event": "update ", "data": {}}': "unknown_event",
    b'{"event": 5, "data": {}}': "unknown_event",
    b'{"event": "update"}': "bad_data",
    b'{"event": "update", "data": null}': "bad_data",
    b'{"event": "update", "data": "{}"}': "bad_data",
    b'{"event": "reset", "data": []}': None,
    b' {"data": {}, "event": "remove", "extra": [1]}\n': None,
}


def test_invalid_messages_get_expected_rejection_reason(spark):
    parsed_df = parse_envelopes(
        make_messages_df(spark, map(raw_message, REJECTION_CASES))
    )
    assert {
        row["msg_value"]: row["reason"]
        for row in collect_records(parsed_df.select("msg_value", "reason"))
    } == REJECTION_CASES


def test_each_change_appears_once_and_positions_exclude_removals(spark):
    messages_df = make_messages_df(
        spark,
        [
            message("reset", [vehicle("a"), "{}", None, vehicle("b"), {}]),
            message("update", vehicle("c")),
            message("update", [vehicle("d")]),
            message("remove", {"id": "e", "type": "vehicle"}),
            message("add", vehicle("f")),
        ],
    )
    reports = [
        ("reset", 0, "a"),
        ("reset", 3, "b"),
        ("reset", 4, None),
        ("update", 0, "c"),
        ("update", 0, "d"),
    ]
    assert values(flatten(messages_df), "event", "item_pos", "id") == reports
    assert values(changes(messages_df), "event", "item_pos", "id") == [
        ("remove", 0, "e"),
        *reports,
    ]
    assert values(select_vehicles(explode_messages(messages_df, ["add"])), "id") == [
        ("f",)
    ]


FIELD_CASES = [
    ("latitude", 47, 47.0),
    ("latitude", 4.73e-7, 4.73e-7),
    ("latitude", 47.123456789012345, 47.123456789012345),
    ("latitude", "47.3", None),
    ("latitude", "NaN", None),
    ("latitude", "", None),
    ("latitude", True, None),
    ("latitude", [47.3], None),
    ("current_stop_sequence", -3, -3),
    ("current_stop_sequence", 2.5, None),
    ("current_stop_sequence", 3.0, None),
    ("current_stop_sequence", "3", None),
    ("current_stop_sequence", 2**31, None),
    ("label", "", ""),
    ("label", 'say "é" 🚋\n', 'say "é" 🚋\n'),
    ("label", 17, "17"),
    ("label", False, "false"),
    ("label", {"a": [1, None]}, '{"a":[1,null]}'),
    ("label", None, None),
    ("updated_at", "2025-03-04T08:00:01.25Z", at(1.25)),
    ("updated_at", "2025-03-04T03:00:02-05:00", at(2)),
    ("updated_at", "2025-03-04", None),
    ("updated_at", "2025-02-30T08:00:00Z", None),
    ("updated_at", 1741075200, None),
]


@pytest.mark.parametrize("in_snapshot", [False, True])
def test_type_mismatch_nulls_only_the_affected_field(strained, in_snapshot):
    vehicles = [
        vehicle(speed=2, **{name: raw_value}) for name, raw_value, _ in FIELD_CASES
    ]
    messages_df = make_messages_df(
        strained,
        [message("reset", [item] if in_snapshot else item) for item in vehicles],
    )
    rows = collect_records(flatten(messages_df), "msg_offset")
    assert [row[name] for row, (name, _, _) in zip(rows, FIELD_CASES)] == [
        expected for _, _, expected in FIELD_CASES
    ]
    assert {(row["id"], row["speed"], row["trip"]) for row in rows} == {
        ("v1", 2.0, "t1")
    }


@pytest.mark.parametrize(
    "relationships",
    [None, 5, {"trip": None}, {"trip": {"data": []}}, {"Trip": {"data": {"id": "t"}}}],
)
def test_malformed_relationship_yields_null_key(spark, relationships):
    messages_df = make_messages_df(
        spark, [message("update", {**vehicle(), "relationships": relationships})]
    )
    assert values(flatten(messages_df), "id", "trip") == [("v1", None)]


def test_serialize_and_flatten_round_trips_stored_reports(strained):
    stored_rows = awkward.generate_tables()["vehicle_positions"]
    serialized_df = serialize_positions(positions(strained, stored_rows))
    origin = F.from_json("origin", "msg_partition int, msg_offset bigint")
    round_trip_df = flatten(
        serialized_df.withColumn("origin", origin).select("*", "origin.*")
    )

    def normalize_row(row: dict) -> tuple:
        field_values = (
            row.get(name)
            for name in (
                "msg_partition",
                "msg_offset",
                "item_pos",
                "msg_time",
                "event",
                *VEHICLE_COLUMNS,
            )
        )
        return tuple(
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in field_values
        )

    actual = list(map(normalize_row, collect_records(round_trip_df)))
    assert len(actual) == len(deduplicate_reports(stored_rows))
    assert set(actual) == set(map(normalize_row, stored_rows))


def test_replay_plan_round_trips_serialized_messages(spark, awkward_dir):
    rows_by_message = defaultdict(list)
    for row in sorted(
        deduplicate_reports(awkward.generate_tables()["vehicle_positions"]),
        key=report_key,
    ):
        rows_by_message[row["msg_partition"], row["msg_offset"]].append(row)
    expected = []
    for partition_offset, rows in rows_by_message.items():
        key = str(math.floor(rows[0]["msg_time"].timestamp()))
        expected.append(
            (
                *partition_offset,
                rows[0]["event"],
                key,
                len(rows),
                rows[0]["id"],
                rows[-1]["id"],
            )
        )
    actual_df = positions_replay_messages(spark, awkward_dir).drop(
        "msg_time", "msg_value"
    )
    assert values(actual_df, *actual_df.columns) == expected


def test_only_snapshots_and_multi_item_messages_serialize_as_arrays(spark):
    multi_item_rows = [
        report(msg_offset=-1, item_pos=item_pos, id=f"v{item_pos}")
        for item_pos in (10, 2)
    ]
    positions_df = positions(
        spark,
        [
            report(0),
            report(1, event="reset"),
            *(row | {"msg_time": at(2)} for row in multi_item_rows),
        ],
    )
    single, snapshot, pair = (
        json.loads(row["msg_value"])["data"]
        for row in collect_records(serialize_positions(positions_df), "msg_time")
    )
    assert single["id"] == "v1" and len(snapshot) == 1
    assert [item["id"] for item in pair] == ["v2", "v10"]


def test_document_ids_distinguish_null_from_empty_and_ignore_session_time_zone(
    spark, strained
):
    rows = [report(trip=trip) for trip in (None, "", "null")]

    def get_doc_ids(session) -> list[tuple]:
        return values(
            documents.with_doc_id(positions(session, rows), ["trip", "msg_time"]),
            "doc_id",
        )

    assert get_doc_ids(spark) == get_doc_ids(strained)
    assert len(set(get_doc_ids(spark))) == 3


def test_documents_conform_to_index_mapping(spark):
    positions_df = positions(
        spark, [report(0.0019, latitude=91.0, speed=math.nan, bearing=math.inf)] * 2
    )
    (document,) = collect_records(
        documents.to_conformed_position_documents(positions_df)
    )
    assert list(document) == ["doc_id", *documents.POSITION_MAPPING]
    assert (document["latitude"], document["timestamp"]) == (91.0, at(0.001))
    assert document["coordinates"] is document["speed"] is document["bearing"] is None
