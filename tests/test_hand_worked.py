"""Boundary-condition tests for plans, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import pytest

from tests.awkward import write_dataset
from tests.building import at, message, place, raw_message, report, values, vehicle
from wayline.plans import all_plans

PLANS = all_plans()
STOPPED_FIELDS = {"current_status": "STOPPED", "stop": "s", "current_stop_sequence": 1}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan_name, rows, *columns, table="vehicle_positions"):
        return values(
            PLANS[plan_name](spark, write_dataset(tmp_path, {table: rows})), *columns
        )

    return run_plan


def test_stop_visit_spans_300_second_gaps_and_null_trips(run):
    rows = [report(time, trip=None, **STOPPED_FIELDS) for time in (0, 300, 600.001)] + [
        report(601, **STOPPED_FIELDS)
    ]
    assert run(
        "stop_visits", [*rows, rows[0]], "visit_no", "dwell_seconds", "n_reports"
    ) == [(1, 300, 2), (2, 0, 1), (3, 0, 1)]


def test_arrival_requires_gap_over_600_seconds_and_bunching_headway_under_120(run):
    times_by_vehicle = {"v1": (0, 600, 1_200.5), "v2": (120,), "v3": (120,)}
    rows = [
        report(time, id=id, **STOPPED_FIELDS)
        for id, times in times_by_vehicle.items()
        for time in times
    ]
    assert run("stop_headways", rows, "n_headways", "max_seconds", "n_bunched") == [
        (3, 1_080.5, 1)
    ]


def test_status_duration_is_capped_at_60_seconds_and_split_at_hour_boundary(run):
    rows = [report(3_580), report(3_700, current_status=None), report(3_710)]
    assert run(
        "status_durations", rows, "hour_start", "current_status", "seconds", "share"
    ) == [
        (at(0), "MOVING", 20, 1),
        (at(3_600), None, 10, 0.2),
        (at(3_600), "MOVING", 40, 0.8),
    ]


def test_vehicle_becomes_inactive_at_exactly_120_seconds(run):
    rows = [
        report(time, id=id, route=None)
        for id, time in (("a", 0), ("b", 120), ("c", 239), ("a", 500), ("b", 500))
    ]
    assert run(
        "peak_vehicles", rows, "route", "peak_vehicles", "peak_time", "n_vehicles"
    ) == [(None, 2, at(239), 3)]


def test_daily_distance_includes_legs_up_to_5_km_and_300_seconds(run):
    samples = [
        (0, 0, "t"),
        (300, 5_000, "t"),
        (310, 10_010, "t"),
        (610.5, 11_010, "t"),
        (620, 12_010, None),
    ]
    rows = [
        report(time, trip=trip, **place(north_m=metres))
        for time, metres, trip in samples
    ]
    assert run(
        "vehicle_daily_distance", rows, "n_legs", "distance_km", "on_trip_km"
    ) == [(2, 6, 5)]


def test_gps_spike_requires_two_implausible_legs(run):
    # The maximum plausible distance in ten seconds is 700 metres.
    rows = [
        report(10 * n, **place(north_m=metres))
        for n, metres in enumerate((9_000, 0, 0, 699, 0, 0, 701, 0, 0))
    ]
    assert run("gps_spikes", rows, "report_time") == [(at(60),)]


def test_playback_interpolates_up_to_120_seconds_and_keeps_last_report_on_ties(run):
    samples = [(0, 9.0), (0, 1.0), (120, 3.0), (240.001, 5.0)]
    rows = [report(time, latitude=latitude) for time, latitude in samples]
    assert run("fleet_playback", rows, "frame_time", "latitude", "interpolated") == [
        (at(0), 1, False),
        (at(60), 2, True),
        (at(120), 3, False),
    ]


def test_run_summary_uses_first_and_last_non_null_stops(run):
    samples = [
        (0, 0, None),
        (900, 3_000, "a"),
        (1_200, 2_000, "b"),
        (1_800, 1_000, None),
    ]
    rows = [
        report(time, stop=stop, **place(north_m=metres))
        for time, metres, stop in samples
    ] + [report(trip="t2")]
    assert run(
        "trip_run_summary",
        rows,
        "trip",
        "first_stop",
        "last_stop",
        "distance_km",
        "straight_km",
        "mean_kmh",
    ) == [("t1", "a", "b", 5, 1, 10), ("t2", None, None, 0, 0, None)]


def test_report_dedup_keeps_first_delivery(run):
    duplicates = [
        report(5, updated_at=at(0), latitude=1.0),
        report(2, updated_at=at(0), latitude=None),
    ]
    rows = [
        *duplicates,
        duplicates[0],
        report(7, updated_at=None),
        report(7, updated_at=None),
    ]
    assert run("report_dedup", rows, "msg_time", "n_deliveries", "conflicting") == [
        (at(2), 2, True),
        (at(7), 1, False),
        (at(7), 1, False),
    ]


def test_assignment_history_creates_versions_for_null_and_resumed_trips(run):
    rows = [
        report(time, trip=trip)
        for time, trip in ((0, "t"), (5, None), (5, None), (5, "t"), (9_000, "t"))
    ]
    assert run(
        "vehicle_assignment_history",
        rows,
        "version_no",
        "trip",
        "valid_from",
        "valid_to",
        "n_reports",
    ) == [
        (1, "t", at(0), at(5), 1),
        (2, None, at(5), at(5), 2),
        (3, "t", at(5), None, 2),
    ]


def test_message_with_equal_timestamp_is_not_out_of_order(run):
    rows = [
        raw_message(b"", time, msg_offset=offset)
        for offset, time in ((3, 10), (4, 10), (7, 9.9985), (9, 11))
    ]
    rows[0]["msg_key"] = None
    columns = ("n_gaps", "n_missing", "n_behind", "max_behind_ms", "n_bad_keys")
    assert run("topic_offset_audit", rows, *columns, table="topic_messages") == [
        (2, 3, 1, 1, 1)
    ]


def test_feed_silence_requires_gap_over_30_seconds(run):
    lines = [
        (0, "event: a"),
        (30, ": ping"),
        (60.5, ""),
        (61, "event:  b "),
        (100, "data: 1"),
    ]
    rows = [
        {
            "capture_id": "c",
            "segment": n // 2,
            "line_no": n,
            "line": line,
            "received_at": at(time),
        }
        for n, (time, line) in enumerate(lines)
    ]
    assert run(
        "feed_silences", rows, "line_no", "seconds", "resumed_with", table="feed_lines"
    ) == [(2, 30.5, "b"), (4, 39, None)]


def test_hop_starts_at_last_stopped_report_and_uses_arrival_route(run):
    stop_events = [
        (0, "a", "r1"),
        (20, "a", "r1"),
        (50.5, "b", None),
        (60, "a", "r1"),
        (160, "b", None),
        (160, "a", "r1"),
    ]
    rows = [
        report(time, current_status="STOPPED", stop=stop, route=route)
        for time, stop, route in stop_events
    ]
    rows += [
        report(30, stop="c"),
        report(40, current_status="stopped", stop="c"),
        rows[2],
    ]
    columns = (
        "route",
        "from_stop",
        "n_hops",
        "min_seconds",
        "median_seconds",
        "p90_seconds",
    )
    assert run("stop_to_stop_times", rows, *columns) == [
        (None, "a", 2, 30.5, 30.5, 100),
        ("r1", "b", 2, 0, 0, 9.5),
    ]


def test_stop_location_is_lower_median_of_each_coordinate(run):
    samples = [
        (0.0, 0.0, "r1"),
        (0.0, 1.0, "r1"),
        (1.0, 0.0, "r2"),
        (2.0, 0.0, None),
        (90.5, 0.0, "r3"),
    ]
    rows = [
        report(latitude=lat, longitude=lon, route=route, **STOPPED_FIELDS)
        for lat, lon, route in samples
    ]
    assert run(
        "stop_locations",
        [*rows, rows[3]],
        "n_reports",
        "latitude",
        "longitude",
        "spread_m",
        "n_routes",
    ) == [(4, 0, 0, pytest.approx(222_389.85, abs=0.01), 2)]


def test_nearest_stop_is_within_300_metres_and_breaks_ties_by_stop_id(run):
    stops = [report(**{**STOPPED_FIELDS, "stop": stop}) for stop in ("a", "B")]
    stops.append(report(latitude=0.0, longitude=180.0, **STOPPED_FIELDS))
    query_points = [
        place(north_m=299.99),
        place(north_m=300.01),
        {"latitude": 0.0, "longitude": -179.999},
    ]
    rows = stops + [report(**point) for point in query_points]
    actual = run("nearest_stop", rows, "msg_offset", "nearest_stop", "distance_m")
    assert [(stop, metres and round(metres, 2)) for _, stop, metres in actual] == [
        ("B", 0),
        ("B", 0),
        ("s", 0),
        ("B", 299.99),
        (None, None),
        ("s", 111.19),
    ]


def test_stop_patterns_break_ties_lexicographically_and_compute_shares_before_top_three(
    run,
):
    stops_by_trip = {"t1": "ba", "t2": "ba", "t3": "c", "t4": "ab", "t5": "aa"}
    rows = [
        report(-n, trip=trip, stop=stop, current_stop_sequence=9 + n)
        for trip, stops in stops_by_trip.items()
        for n, stop in [*enumerate(stops)] * 2
    ]
    assert run("route_stop_patterns", rows, "place", "pattern", "n_runs", "share") == [
        (1, "b>a", 2, 0.4),
        (2, "a>a", 1, 0.2),
        (3, "a>b", 1, 0.2),
    ]


def test_tiles_include_antimeridian_and_equator_and_end_at_85_05_degrees(run):
    samples = [
        (0.0, 180.0, "a"),
        (0.0, 0.0, "a"),
        (85.05, -180.0, None),
        (85.051, 0.0, "b"),
    ]
    rows = [report(latitude=lat, longitude=lon, id=id) for lat, lon, id in samples]
    tiles = run(
        "map_tile_pyramid",
        [*rows, rows[0]],
        "zoom",
        "tile_x",
        "tile_y",
        "n_reports",
        "n_vehicles",
        "mean_lon",
    )
    assert tiles[:3] == [(0, 0, 0, 3, 1, 0), (1, 0, 0, 1, 0, -180), (1, 1, 1, 2, 1, 90)]
    assert tiles[-1] == (18, 2**18 - 1, 2**17, 1, 1, 180)


def test_speed_grid_keeps_speeds_0_to_60_and_has_null_ratio_for_zero_speed_cell(run):
    samples = [
        (0, 60.0),
        (3_599.999, 30.0),
        (3_600, 0.0),
        (3_601, 60.001),
        (3_602, -0.001),
        (3_603, float("nan")),
    ]
    rows = [report(time, speed=speed, latitude=0.0) for time, speed in samples] + [
        report(speed=0.0, latitude=-0.001)
    ]
    assert run(
        "speed_grid",
        [*rows, rows[0]],
        "cell_y",
        "hour_of_day",
        "n_reports",
        "mean_speed",
        "relative_speed",
    ) == [(-1, 8, 1, 0, None), (0, 8, 2, 45, 1.5), (0, 9, 1, 0, 0)]


def test_route_corridor_requires_three_runs_and_includes_adjacent_cells(run):
    cells = [
        ("t1", 0),
        ("t2", 0),
        ("t3", 0),
        ("t1", 1),
        ("t1", 2),
        ("t1", 2),
        ("t2", 2),
    ]
    rows = [report(trip=trip, latitude=(cell + 0.5) / 1000) for trip, cell in cells] + [
        report(route="seldom")
    ]
    assert run("off_route_reports", rows, "trip", "latitude") == [
        ("t1", 0.0025),
        ("t1", 0.0025),
        ("t2", 0.0025),
    ]


def test_spike_removal_is_single_pass_and_keeps_endpoints(run):
    paths = {
        "t1": (0, 0, 5_000, 200, 200),
        "t2": (9_000, 0, 0),
        "t3": (0, 700, 0),
        "t4": (0,),
    }
    rows = [
        report(10 * n, trip=trip, **place(north_m=metres))
        for trip, path in paths.items()
        for n, metres in enumerate(path)
    ]
    assert run(
        "despiked_trip_distances", rows, "trip", "n_spikes", "raw_km", "clean_km"
    ) == [("t1", 1, 9.8, 0.2), ("t2", 0, 9, 9), ("t3", 0, 1.4, 1.4), ("t4", 0, 0, 0)]


def test_rollup_attributes_legs_up_to_5_km_to_route_and_day_of_end_point(run):
    midnight = 16 * 3_600
    samples = [
        (0, 0, "r1"),
        (midnight - 1, 5_004, None),
        (midnight, 6_004, "r1"),
        (midnight + 1, 11_014, "r2"),
    ]
    rows = [
        report(time, route=route, **place(north_m=metres))
        for time, metres, route in samples
    ]
    assert run(
        "route_distance_rollup", rows, "grain", "route", "day", "distance_km", "n_trips"
    ) == [
        ("all", None, None, 6, 1),
        ("route", None, None, 5, 1),
        ("route", "r1", None, 1, 1),
        ("route_day", None, at(0).date(), 5, 1),
        ("route_day", "r1", at(midnight).date(), 1, 1),
    ]


def test_reset_reconciliation_matches_later_update_across_time_zones(run):
    noon = "2025-03-04T12:00:00Z"
    fleet = [vehicle("a", updated_at=noon)] * 2 + [
        vehicle("A", updated_at=noon),
        vehicle("a"),
        {},
    ]
    update = message("update", vehicle("a", updated_at="2025-03-04T13:00:00+01:00"), 9)
    rows = [
        message("reset", fleet),
        message("reset", [], 1),
        message("reset", None, 2),
        update,
    ]
    columns = ("msg_time", "n_reports", "n_unkeyed", "n_confirmed", "n_missed")
    assert run("reset_reconciliation", rows, *columns, table="topic_messages") == [
        (at(0), 5, 2, 2, 1),
        (at(1), 0, 0, 0, 0),
    ]


def test_field_census_distinguishes_null_from_missing_and_is_case_sensitive(run):
    payloads = [
        {"speed": 1},
        {"speed": None, "Speed": [1]},
        {"speed": 2.5},
        {},
        ["speed"],
    ]
    rows = [
        message("update", {"attributes": attributes}, time)
        for time, attributes in enumerate(payloads)
    ]
    rows.append(message("remove", {"attributes": {"speed": 1}}, 9))
    columns = ("field", "json_type", "n_reports", "first_seen", "last_seen", "is_known")
    assert run("message_field_census", rows, *columns, table="topic_messages") == [
        ("Speed", "array", 1, at(1), at(1), False),
        ("speed", "null", 1, at(1), at(1), True),
        ("speed", "number", 2, at(0), at(2), True),
    ]


def test_quality_allows_ten_minute_clock_skew_and_missing_point_is_not_out_of_range(
    run,
):
    rows = [report(updated_at=at(time)) for time in (600, 600.001, -600, -600.001)]
    rows += [
        report(latitude=float("nan"), longitude=181.0),
        report(latitude=90.0, longitude=-180.0),
    ]
    rows += [
        report(latitude=0.0, longitude=-0.0, id=""),
        report(latitude=90.001, trip=None, updated_at=None),
    ]
    defects = (
        "no_point",
        "out_of_range",
        "zero_point",
        "no_vehicle",
        "no_trip",
        "no_clock",
        "ahead",
        "late",
    )
    columns = ("n_rows", "n_repeats", "n_clean", *(f"n_{defect}" for defect in defects))
    assert run("position_quality", [*rows, rows[1], rows[1]], *columns) == [
        (8, 2, 3, *[1] * 8)
    ]


def test_removal_matches_reports_with_equal_timestamp_and_skips_invalid_coordinates(
    run,
):
    rows = [
        message("remove", [{"id": "a"}, {"id": "b"}, {"id": None}], 5),
        message(
            "reset",
            [
                vehicle("a", "first"),
                vehicle("a", "second"),
                vehicle("a", "lost", latitude=91),
            ],
            5,
        ),
        message("update", [vehicle("a", "later"), vehicle("b", "later")], 5.001),
    ]
    assert run(
        "removal_last_position", rows, "id", "last_seen", "trip", table="topic_messages"
    ) == [("a", at(5), "second"), ("b", None, None)]


def test_feed_latency_rounds_down_and_uses_discrete_percentiles(run):
    rows = [report(updated_at=at(-n)) for n in range(1, 21)] + [
        report(event="reset", updated_at=at(-99))
    ]
    rows += [
        report(3_600, updated_at=at(3_600.0005)),
        report(updated_at=None),
        rows[19],
    ]
    assert run(
        "feed_latency", rows, "hour_start", "n_reports", "p50_ms", "p95_ms", "max_ms"
    ) == [(at(0), 20, 10_000, 19_000, 20_000), (at(3_600), 1, -1, -1, -1)]
