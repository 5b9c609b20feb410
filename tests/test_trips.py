"""Tests for trip legs, distances and counts, using inputs small enough to verify by hand."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests import awkward
from tests.building import at, place, point_lines, positions, report, values
from tests.comparing import assert_same_rows
from wayline.operators import activity, point_files, trips


def test_legs_connect_consecutive_points_in_event_time_order(spark):
    late_report = report(10, msg_time=at(9_000), **place(north_m=1_000))
    positions_df = positions(
        spark,
        [
            report(30, **place(north_m=1_000)),
            report(20),
            report(0),
            late_report,
            late_report,
        ],
    )
    assert values(
        trips.trip_legs(positions_df), "leg_no", "leg_km", "cumulative_km"
    ) == [(1, 1, 1), (2, 1, 2), (3, 1, 3)]


def test_legs_are_rounded_before_they_are_summed(spark):
    rounded_down_rows = [
        report(n, trip="creeping", **place(north_m=4 * n)) for n in range(50)
    ]
    rounded_up_rows = [
        report(n, trip="walking", **place(north_m=6 * n)) for n in range(4)
    ]
    positions_df = positions(
        spark, [*rounded_down_rows, *rounded_up_rows, report(trip="lone")]
    )
    assert values(trips.trip_distances(positions_df), "trip", "total_distance_km") == [
        ("walking", 0.03)
    ]


def test_invalid_points_are_dropped_before_pairing(spark):
    invalid_rows = [report(5, latitude=value) for value in (None, math.nan, 90.1)] + [
        report(5, trip=None, latitude=0.0)
    ]
    positions_df = positions(
        spark, [report(0), *invalid_rows, report(9, **place(east_m=500))]
    )
    assert values(
        trips.trip_distances(positions_df), "n_points", "total_distance_km"
    ) == [(2, 0.5)]
    assert values(
        trips.trip_sizes(positions_df), "n_reports", "n_points", "n_legs"
    ) == [(5, 2, 1)]


def test_trip_points_filters_to_requested_trips(spark):
    positions_df = positions(spark, [report(trip=trip) for trip in ("a", "A", "b")])
    assert values(trips.trip_points(positions_df, trips=["a", "c"]).rows, "trip") == [
        ("a",)
    ]


def test_longest_trips_breaks_ties_by_name(spark):
    trip_lengths_m = {"b": 500, "a": 500, "c": 900, "d": 100}
    rows = [
        report(step, trip=trip, **place(north_m=step * metres))
        for trip, metres in trip_lengths_m.items()
        for step in (0, 1)
    ]
    assert values(
        trips.longest_trips(positions(spark, rows), n=3), "place", "trip"
    ) == [(1, "c"), (2, "a"), (3, "b")]


def test_totals_are_independent_of_row_order_and_partitioning(spark, strained):
    rows = awkward.generate_tables()["vehicle_positions"]
    shuffled_df = positions(
        strained, random.Random(3).sample(rows, len(rows))
    ).repartition(5)
    assert_same_rows(
        trips.trip_distances(shuffled_df), trips.trip_distances(positions(spark, rows))
    )


def test_each_report_falls_in_two_sliding_windows(spark):
    positions_df = positions(
        spark, [report(0), report(14.999999), report(15, current_status=None)]
    )
    assert values(
        activity.status_counts(positions_df),
        "current_status",
        "window_start",
        "window_end",
        "count",
    ) == [
        (None, at(0), at(30), 1),
        (None, at(15), at(45), 1),
        ("MOVING", at(-15), at(15), 2),
        ("MOVING", at(0), at(30), 2),
    ]


def test_window_closes_strictly_after_its_end(spark):
    counts_df = activity.status_counts(positions(spark, [report(0)]))
    latest_window_ends = {
        seconds: values(
            activity.latest_closed_window(counts_df, at(seconds)), "window_end"
        )
        for seconds in (15, 30, 900)
    }
    assert latest_window_ends == {15: [], 30: [(at(15),)], 900: [(at(30),)]}


def test_parse_points_nulls_only_malformed_fields(spark):
    lines = [
        '"a,\\"b\\"", -3.15E+01 ,47,2,spare',
        "t ,NaN,47,1.5",
        "t,1d,Infinity, 3 ",
        "t,181,47",
        '"",1,2,3',
        "",
        "007",
    ]
    parsed_df = point_files.parse_points(point_lines(spark, {1: lines}))
    assert [
        row[1:]
        for row in values(
            parsed_df, "line_no", "trip", "longitude", "latitude", "count", "usable"
        )
    ] == [
        ('a,"b"', -31.5, 47.0, 2, True),
        ("t ", None, 47.0, None, False),
        ("t", None, None, 3, False),
        ("t", 181.0, 47.0, None, False),
        (None, 1.0, 2.0, 3, False),
        ("007", None, None, None, False),
    ]


def test_each_snapshot_is_diffed_against_the_previous_one(spark):
    snapshots = {
        2: ["a,1,1,5", "b,1,1,5"],
        7: ["a,1.0,1,6", "a,1,1,4", "c,1,1,1"],
        8: ["a,1,1,2", "c,1,1,1"],
    }
    diff_df = point_files.diff_snapshots(point_lines(spark, snapshots)).where(
        F.col("longitude") == 1
    )
    assert values(
        diff_df, "snapshot_id", "trip", "change_kind", "old_count", "new_count"
    ) == [
        (7, "a", "rose", 5, 6),
        (7, "b", "dropped", 5, None),
        (7, "c", "added", None, 1),
        (8, "a", "fell", 6, 2),
    ]
