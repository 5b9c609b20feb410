"""Boundary tests with hand-computed expected values. The crafted and malformed inputs are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.building import (
    at,
    feed_lines,
    make_messages_df,
    point_lines,
    positions,
    raw_message,
    report,
    values,
)
from wayline.functions.json_values import parse_iso_timestamp
from wayline.operators import capture, point_files, repair, transfers
from wayline.operators.messages import positions as topic_positions


def test_rejects_trailing_text_that_spoofs_json_sentinel(spark):
    suffixes = ('{"_is_seal":true}]', '{"_seal":"0"}]', '{"_seal":true}]')
    lines = feed_lines(
        spark,
        c=[
            "event: update",
            *(f'data: {{"id":"a"}},{suffix} junk' for suffix in suffixes),
        ],
    )
    assert (
        values(capture.validate_lines(capture.forward_fill_events(lines)), "reason")
        == [("bad_json",)] * 3
    )
    crafted_messages = [
        raw_message(f'{{"event":"update","data":{{"id":"a"}}}},{suffix}}}junk'.encode())
        for suffix in suffixes
    ]
    assert topic_positions(make_messages_df(spark, crafted_messages)).isEmpty()


def test_parses_iso_timestamp_variants(strained):
    expected_seconds = {
        "2025-03-04T08:00Z": 0,
        "20250304T080000Z": 0,
        "2025-03-04T08:00:00,5Z": 0.5,
        "2025-03-04T09+01": 0,
        "20250304T0931+0130": 60,
        "2025-03-04T08:00:07.25-00:00": 7.25,
    }
    texts = [*expected_seconds, "2025-03-04T08:00", "2025-03-04", "2025-13-04T08:00Z"]
    parsed_df = strained.createDataFrame(
        list(enumerate(texts)), "n int, text string"
    ).withColumn("time", parse_iso_timestamp("text"))
    assert [time for _, time in values(parsed_df, "n", "time")] == [
        *map(at, expected_seconds.values()),
        None,
        None,
        None,
    ]


def test_parses_first_four_fields_of_very_wide_line(spark):
    lines = point_lines(
        spark, {1: ["a,1,2,3" + ",x" * 21_000, '"b,\\"c",4,5,6' + "," * 30_000]}
    )
    points = point_files.parse_points(lines)
    assert values(points, "trip", "longitude", "latitude", "count") == [
        ("a", 1, 2, 3),
        ('b,"c', 4, 5, 6),
    ]


def test_fills_gaps_of_at_most_120_seconds(spark):
    invalid_fields = {"route": None, "trip": None, "latitude": 91.0}
    rows = [
        report(0, latitude=1.0),
        report(30, **invalid_fields),
        report(120, latitude=5.0, trip="t2"),
        report(130, **invalid_fields),
        report(240.001, latitude=5.0, trip="t2"),
        report(0, id="v2", latitude=2.0),
        report(0, id="v2", **invalid_fields),
        report(0, id="v2", latitude=3.0),
        report(0, id=None),
        report(1, id=None, **invalid_fields),
        report(2, id=None),
    ]
    filled_df = repair.fill_gaps(positions(spark, [*rows, rows[1]]))
    gap_rows_df = filled_df.where(
        F.col("msg_offset").isin([rows[i]["msg_offset"] for i in (1, 3, 6, 9)])
    )
    assert [
        row[1:]
        for row in values(
            gap_rows_df,
            "msg_offset",
            "route",
            "trip",
            "latitude",
            *repair.FILL_FLAG_COLUMNS,
        )
    ] == [
        ("r1", None, 2.0, True, False, True),
        (None, None, None, False, False, False),
        ("r1", "t1", 2.0, True, True, True),
        (None, None, None, False, False, False),
    ]


def test_transfer_waits_range_from_zero_to_one_hour_inclusive(spark):
    def make_stopped_reports(route, vehicle_id, *times):
        return [
            report(time, route=route, id=vehicle_id, stop="s", current_status="STOPPED")
            for time in times
        ]

    # Route b has a single stop visit, from 3,300 to 3,600 seconds.
    rows = (
        make_stopped_reports("b", "v0", 3_300, 3_600)
        + make_stopped_reports("a", "v1", 0, 3_600)
        + make_stopped_reports("a", "v2", -0.001, 3_600.001)
    )
    waits = transfers.compute_transfer_waits(positions(spark, rows))
    assert values(
        waits,
        "from_route",
        "n_arrivals",
        "n_connected",
        "median_seconds",
        "p90_seconds",
    ) == [("a", 4, 2, 0, 3_600), ("b", 1, 1, 300, 300)]
