"""Tests for the departure board and its learned timetable, using hand-computed expected values."""

from __future__ import annotations

from tests.building import (
    at,
    message,
    make_messages_df,
    positions,
    report,
    values,
    vehicle,
)
from wayline.operators import departures
from wayline.sources.indexes import FolderIndex
from wayline.streaming.board import BOARD_SORT_COLUMNS, DepartureBoard
from wayline.streaming.replay import deliver_batch


def _make_stopped_report(
    id: str, seconds: float, sequence: int, stop: str | None = None, **fields
) -> dict:
    stop_fields = {"current_stop_sequence": sequence, "stop": stop or f"s{sequence}"}
    return report(seconds, id=id, current_status="STOPPED", **stop_fields, **fields)


def test_successors_use_most_frequent_next_stop_and_lower_median_time(narrow):
    history = [
        *(
            _make_stopped_report("a", seconds, sequence)
            for seconds, sequence in [(0, 1), (20, 1), (50, 2), (80, 2), (90, 4)]
        ),
        *(
            _make_stopped_report("b", seconds, sequence)
            for seconds, sequence in [(0, 1), (70, 2), (99, 3), (120, 1), (125, 3)]
        ),
        report(30, id="b"),
        _make_stopped_report("c", 0, 2),
        _make_stopped_report("c", 7, 3, "S3"),
        _make_stopped_report("c", 9, 4, route="r2"),
    ]
    successors_df = departures.successors(positions(narrow, history * 2))
    assert values(successors_df, "stop", "next_stop", "micros", "n_hops") == [
        ("s1", "s2", 60e6, 2),
        ("s2", "S3", 7e6, 1),
    ]


def test_newer_stop_report_replaces_vehicle_rows_and_removal_deletes_them(
    narrow, tmp_path
):
    def make_stopped_update(id: str, seconds: int, sequence: int) -> dict:
        stop_fields = {"stop": f"s{sequence}", "current_stop_sequence": sequence}
        return message(
            "update", vehicle(id, current_status="STOPPED", **stop_fields), seconds
        )

    def make_board_rows(id: str, seconds: int, sequence: int) -> list[tuple]:
        return [
            (id, n, f"s{sequence + n}", at(seconds + 10 * n))
            for n in range(1, 8 - sequence)
        ]

    index = FolderIndex(narrow, f"{tmp_path}/index", BOARD_SORT_COLUMNS)
    history_df = positions(
        narrow,
        [_make_stopped_report("old", 10 * sequence, sequence) for sequence in range(8)],
    )
    batches = [
        (
            [
                make_stopped_update("a", 100, 0),
                make_stopped_update("b", 100, 5),
                make_stopped_update("c", 100, 7),
            ],
            make_board_rows("a", 100, 0) + make_board_rows("b", 100, 5),
        ),
        (
            [
                make_stopped_update("a", 130, 4),
                make_stopped_update("a", 110, 1),
                message("remove", {"id": "b"}, 100),
            ],
            make_board_rows("a", 130, 4),
        ),
        (
            [make_stopped_update("b", 101, 6), message("remove", {"id": "a"}, 129)],
            make_board_rows("a", 130, 4) + make_board_rows("b", 101, 6),
        ),
    ]
    for batch_id, (messages, expected) in enumerate(batches):
        job = DepartureBoard(
            narrow,
            str(tmp_path),
            index,
            history_df if batch_id == 0 else history_df.limit(0),
        )
        deliver_batch(
            job, make_messages_df(narrow, messages), f"{tmp_path}/inbox", batch_id
        )
        assert (
            values(index.read(), "id", "stops_ahead", "stop", "expected_at") == expected
        )
