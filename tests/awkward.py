"""A small synthetic test dataset that combines many edge cases.

The data is skewed: one vehicle on one trip has a third of the reports, and one row is duplicated
hundreds of times. It also has ties, nulls, NaN, pre-1970 timestamps, points at the poles and on
the antimeridian, and text that is deliberately truncated or invalid UTF-8.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import (
    START_TIME,
    make_arrow_table,
    at,
    make_capture_file,
    message,
    place,
    raw_message,
    report,
    vehicle,
)
from wayline import schemas

TABLE_SCHEMAS = {
    "vehicle_positions": schemas.POSITIONS_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "feed_files": schemas.CAPTURE_FILES_SCHEMA,
    "point_lines": schemas.POINT_LINES_SCHEMA,
}

# Seconds relative to `START_TIME`, chosen so that each shift spans midnight or the morning peak.
_SHIFT_START_SECONDS = (-8.2 * 3600, 15.8 * 3600, 23.8 * 3600)

_EDGE_CASE_VALUES = {
    "id": [None, "", "V1", "v1 ", "🚋", "￮"],
    "trip": [None, "", "T0", "a,b", "東"],
    "route": [None, "", "R0"],
    "stop": [None, "", "s>1"],
    "current_status": [None, "stopped", "STOPPED ", ""],
    "current_stop_sequence": [None, 0, -1],
    "latitude": [None, math.nan, 90.0, -90.0, 90.5, 0.0, -0.0, 47.35, math.inf],
    "longitude": [None, math.nan, 180.0, -180.0, 181.0, 0.0, -0.0, 148.488],
    "speed": [None, math.nan, -1.0, 255.0, 60.0, -0.0],
    "bearing": [None, math.nan, -math.inf],
    "updated_at": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        START_TIME,
    ],
}


def _generate_vehicle_reports(
    draw: random.Random, vehicle_id: str, route: int, start: float, n_reports: int
) -> Iterator[dict]:
    """Yield reports along a circular route with six stops: four approaching each stop, then two stopped at it."""
    seconds = start
    for step in range(n_reports):
        seconds += draw.choice([0, 7.25, 15, 15, 15, 23.000001]) + draw.choice(
            [0] * 60 + [105, 120, 300, 600]
        )
        section, progress = divmod(step, 6)
        angle = (section + min(progress + 1, 5) / 5) * math.pi / 3
        is_stopped = progress >= 4
        jitter = 0 if is_stopped and draw.random() < 0.7 else 3
        yield report(
            seconds,
            id=vehicle_id,
            trip=(
                "all-day"
                if vehicle_id == "hot"
                else f"t{route}-{vehicle_id}-{section // 6}"
            ),
            route=f"r{route}",
            stop=f"s{route * 5 + section % 6}",
            current_stop_sequence=section % 6 + 1,
            current_status=(
                "STOPPED" if is_stopped else "ARRIVING" if progress == 3 else "MOVING"
            ),
            speed=0.0 if is_stopped else draw.uniform(3, 14),
            bearing=float(step % 360),
            label=f"Tram {vehicle_id}",
            resource_type="vehicle",
            msg_partition=draw.choice([0, 0, 1, 2]),
            msg_time=at(
                seconds
                + draw.choice(
                    [0, 0.4, 1.5, 2, 2, 2] * 10 + [600, 600.000001, -601, 40_000]
                )
            ),
            **place(
                700 * math.sin(angle) + draw.gauss(0, jitter),
                700 * math.cos(angle) + 450 * route,
            ),
        )


def _generate_geo_edge_cases() -> Iterator[dict]:
    """Yield reports for vehicle pairs across the antimeridian, near a pole and at antipodes. One of each pair stops."""
    points = [
        (10.0, 179.9999),
        (10.0, -179.9999),
        (89.9999, 0.0),
        (89.9999, 180.0),
        (-12.5, 40.0),
        (12.5, -140.0),
    ]
    for i, (latitude, longitude) in enumerate(points):
        fields = {"latitude": latitude, "longitude": longitude, "trip": "far"}
        yield report(57_595 + 5 * (i % 2), id=f"far{i}", **fields)
        if i % 2 == 0:
            yield report(
                57_700, id=f"far{i}", current_status="STOPPED", stop=f"far{i}", **fields
            )


def _generate_reports(draw: random.Random, n_reports: int) -> list[dict]:
    fleet = [
        ("hot", 0, 3 * n_reports),
        *((f"v{i}", i % 2, n_reports) for i in range(6)),
    ]
    rows = [
        row
        for start in _SHIFT_START_SECONDS
        for vehicle_id, route, n in fleet
        for row in _generate_vehicle_reports(draw, vehicle_id, route, start, n)
    ]
    for row in rows:
        for name, choices in _EDGE_CASE_VALUES.items():
            if draw.random() < 0.012:
                row[name] = draw.choice(choices)
    return rows


def _with_offsets(rows: list[dict]) -> list[dict]:
    """Assign deterministic, non-contiguous message offsets."""
    return [row | {"msg_offset": 3 * i // 2} for i, row in enumerate(rows)]


def _generate_positions(draw: random.Random) -> list[dict]:
    rows = _with_offsets(
        [
            *_generate_reports(draw, 60),
            *_generate_geo_edge_cases(),
            report(0, **dict.fromkeys(_EDGE_CASE_VALUES)),
        ]
    )
    for i, original in enumerate(draw.sample(rows, 60)):
        key = {"msg_partition": 3, "msg_offset": i // 4, "item_pos": i % 4}
        rows.append(
            {**original, **key, "event": "reset", "msg_time": at(3_000 * (i // 4))}
        )
    rows += draw.sample(rows, 40) + [rows[25]] * 300
    draw.shuffle(rows)
    return rows


def _generate_payloads(
    draw: random.Random, n_reports: int
) -> Iterator[tuple[float, str, object]]:
    """Yield a (seconds, event name, data) tuple for each feed message."""
    recent_items = []
    for row in sorted(
        _generate_reports(draw, n_reports), key=lambda row: row["msg_time"]
    ):
        field_names = (*schemas.ATTRIBUTE_TYPES, "id", *schemas.RELATIONSHIPS)
        fields = {
            name: row[name]
            for name in field_names
            if not isinstance(row[name], float) or math.isfinite(row[name])
        }
        fields["updated_at"] = row["updated_at"] and row["updated_at"].isoformat()
        type_mismatches = [
            {"latitude": "47.3"},
            {"current_stop_sequence": 2.5},
            {"label": 17},
            {"updated_at": "noon"},
        ]
        item = vehicle(
            **{
                **fields,
                **draw.choice(
                    [{}] * 40 + type_mismatches + [{"doors": [1, 2]}, {"Speed": True}]
                ),
            }
        )
        recent_items = [*recent_items[-4:], item]
        normal_events = [("update", item)] * 50 + [
            ("reset", recent_items),
            ("remove", {"id": item["id"], "type": "vehicle"}),
        ] * 3
        edge_case_events = [
            ("reset", []),
            ("update", [item, 7, None, {}]),
            ("Update", item),
            ("ping", None),
            ("update", "text"),
        ]
        yield (row["msg_time"] - START_TIME).total_seconds(), *draw.choice(
            normal_events + edge_case_events
        )


def _generate_topic_messages(draw: random.Random) -> list[dict]:
    rows = [
        message(event, data, seconds, msg_partition=draw.choice([0, 0, 0, 1, 2]))
        for seconds, event, data in _generate_payloads(draw, 20)
    ]
    malformed_values = [
        None,
        b"",
        b"\xff\xfe{}",
        b'{"event": "update", "da',
        b"[1]",
        b"{}",
        b'{"event": "reset"}',
        b"{} {}",
    ]
    rows += [
        raw_message(value, 90 * i, msg_key=None)
        for i, value in enumerate(malformed_values)
    ]
    return draw.sample(_with_offsets(rows), len(rows))


def _generate_captures(draw: random.Random) -> dict[str, list[tuple[float, str]]]:
    captures = {"long": [(0.0, 'data: {"id": "before any name"}')], "short": [], "": []}
    for seconds, event, data in _generate_payloads(draw, 12):
        lines = captures[draw.choice(["long"] * 4 + ["short", ""])]
        space = draw.choice([" ", " ", "", "  "])
        if event != "update" or draw.random() < 0.3:
            lines.append((seconds, f"event:{space}{event}{space}"))
        lines += [
            (seconds, f"data:{space}{json.dumps(data, ensure_ascii=False)}"),
            (seconds, ""),
        ]
        if event != "update":
            lines.append((seconds, "event: update"))
        if draw.random() < 0.1:
            lines.append(
                (
                    seconds,
                    draw.choice(
                        [
                            ": keep-alive 🚋",
                            "  ",
                            "id: 7",
                            "Data: {}",
                            "data:",
                            'data: {"id',
                        ]
                    ),
                )
            )
    return captures


def _generate_feed_lines(draw: random.Random) -> list[dict]:
    return [
        {
            "capture_id": capture_id,
            "segment": line_no // 7,
            "line_no": line_no,
            "line": line,
            "received_at": at(seconds),
        }
        for capture_id, lines in _generate_captures(draw).items()
        for line_no, (seconds, line) in enumerate(lines)
    ]


def _generate_feed_files(draw: random.Random) -> list[dict]:
    """Generate small capture files that arrive out of order. Some are empty and some are missing."""
    rows = []
    for capture_id, lines in _generate_captures(draw).items():
        for segment, chunk in enumerate(itertools.batched(lines, 5)):
            line_ending = draw.choice([b"\n", b"\r\n", b"\r"])
            body = line_ending.join(
                [line.encode() for _, line in chunk]
                + draw.choice([[], [b""], [b"data: \xc3", b""]])
            )
            if draw.random() < 0.95:
                rows.append(
                    make_capture_file(
                        segment,
                        draw.choice([body] * 20 + [b""]),
                        capture_id,
                        draw.uniform(0, 900),
                    )
                )
    return rows


def _generate_point_lines(draw: random.Random) -> list[dict]:
    trips = ["all-day"] * 6 + [
        "t1",
        "t1 ",
        "T1",
        "007",
        '"a,b"',
        '"say \\"x\\""',
        "",
        '""',
    ]
    points = [
        f"{draw.choice(trips)},{-31.5 + draw.randrange(40) / 500},{47.3 + draw.randrange(3) / 500}"
        for _ in range(150)
    ]
    edge_case_lines = [
        "",
        "trip,longitude,latitude,count",
        "t1,NaN,47.3,1",
        "t1,-3.15E+01, 47.3 ,2,spare",
        "t1,181,47.3,x",
        "t1",
        ",,,",
    ]
    rows = []
    for snapshot_id in (3, 4, 9, 10):
        lines = [
            f"{point},{draw.randrange(1, 4)}" for point in draw.sample(points, 120)
        ] + edge_case_lines
        draw.shuffle(lines)
        rows += [
            {
                "snapshot_id": snapshot_id,
                "file_name": f"{snapshot_id}/part-{i % 2}",
                "line_no": i // 2,
                "line": line,
            }
            for i, line in enumerate(lines)
        ]
    return rows


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    builders = (
        _generate_positions,
        _generate_topic_messages,
        _generate_feed_lines,
        _generate_feed_files,
        _generate_point_lines,
    )
    return {name: build(draw) for name, build in zip(TABLE_SCHEMAS, builders)}


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
