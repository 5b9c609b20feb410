"""Check map layers that cannot be expressed in SQL against brute-force results or a ground-truth path."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.building import (
    BASE_LOCATION,
    at,
    great_circle_km,
    is_located,
    deduplicate_reports,
    path_place,
    place,
    positions,
    collect_records,
    report,
    report_key,
    values,
)
from tests.comparing import assert_same_rows
from wayline.functions import polylines
from wayline.operators import maps, proximity, shapes, simplify, smoothing

STORED_POSITIONS = awkward.generate_tables()["vehicle_positions"]
LOCATED_POSITIONS = [
    row for row in deduplicate_reports(STORED_POSITIONS) if is_located(row)
]


def _distance_to_segment_m(point: tuple, a: tuple, b: tuple) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = (
        ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (a[0] + fraction * dx, a[1] + fraction * dy))


def _douglas_peucker(points: list[tuple], first: int, last: int) -> set[int]:
    distances = {
        i: round(_distance_to_segment_m(points[i], points[first], points[last]), 3)
        for i in range(first + 1, last)
    }
    farthest = max(distances, key=distances.get, default=None)
    if farthest is None or distances[farthest] <= 25:
        return {first, last}
    return _douglas_peucker(points, first, farthest) | _douglas_peucker(
        points, farthest, last
    )


@pytest.mark.parametrize("task_points", [500_000, 120])
def test_simplification_matches_recursive_douglas_peucker(strained, task_points):
    paths, expected = defaultdict(list), []
    for row in sorted(LOCATED_POSITIONS, key=path_place):
        if row["id"] is not None and row["trip"] is not None:
            paths[row["id"], row["trip"]].append(row)
    for key, path in paths.items():
        east_scale = math.cos(math.radians(path[0]["latitude"]))
        projected = [
            (row["longitude"] * 111_195 * east_scale, row["latitude"] * 111_195)
            for row in path
        ]
        retained_indices = _douglas_peucker(projected, 0, len(path) - 1)
        expected += [
            (*key, i + 1, path[i]["latitude"], path[i]["longitude"])
            for i in retained_indices
        ]

    simplified_df = simplify.simplify_trajectories(
        positions(strained, STORED_POSITIONS), task_points=task_points
    )
    assert values(
        simplified_df, "id", "trip", "point_no", "latitude", "longitude"
    ) == sorted(expected)


def _generate_laps(n_points: int, shape: str) -> list[tuple]:
    """Generate a path that Douglas-Peucker splits unevenly: a shuttle, or laps that repeat, shrink, grow or jitter."""
    rng = random.Random(n_points)

    def make_point(n: int) -> tuple:
        if shape == "shuttle":
            return 100.0 * abs(n % 8 - 4), 0.0
        radius = {
            "repeating": 400,
            "shrinking": 900 - n,
            "growing": 300 + n,
            "jittering": rng.gauss(400, 9),
        }[shape]
        return radius * math.cos(n % 7 * 2 * math.pi / 7), radius * math.sin(
            n % 7 * 2 * math.pi / 7
        )

    return [make_point(n) for n in range(n_points)]


LAP_SHAPES = ["repeating", "shrinking", "growing", "jittering", "shuttle"]


@pytest.mark.parametrize("shape", LAP_SHAPES)
@pytest.mark.parametrize("block_points", [1, 3, 16])
def test_block_hulls_find_same_farthest_points_as_brute_force(shape, block_points):
    points = _generate_laps(500, shape)
    line = polylines.Polyline(*np.array(points).T, block_points)
    keep_mask = line.thin(np.array([0, 130]), np.array([129, 499]), 25_000)
    assert set(np.flatnonzero(keep_mask)) == _douglas_peucker(
        points, 0, 129
    ) | _douglas_peucker(points, 130, 499)


def test_laps_exceeding_task_size_are_simplified_exactly_in_few_passes(
    strained, monkeypatch
):
    rows, expected = [], []
    for shape in LAP_SHAPES:
        path = [
            report(n, trip=shape, **place(*point))
            for n, point in enumerate(_generate_laps(420, shape))
        ]
        east_scale = math.cos(math.radians(path[0]["latitude"]))
        projected = [
            (row["longitude"] * 111_195 * east_scale, row["latitude"] * 111_195)
            for row in path
        ]
        rows += path
        expected += [
            (shape, i + 1) for i in _douglas_peucker(projected, 0, len(path) - 1)
        ]

    split_calls, original_split = [], simplify._split
    monkeypatch.setattr(
        simplify, "_split", lambda *args: split_calls.append(1) or original_split(*args)
    )
    simplified_df = simplify.simplify_trajectories(
        positions(strained, rows), task_points=240
    )
    assert values(simplified_df, "trip", "point_no") == sorted(expected)
    assert len(split_calls) <= 4


def test_per_cell_sample_is_unbiased_and_deterministic(spark):
    sample_df = maps.sample_points_by_cell(positions(spark, STORED_POSITIONS))
    assert_same_rows(
        sample_df,
        maps.sample_points_by_cell(
            positions(spark, STORED_POSITIONS[::-1]).repartition(3)
        ),
    )

    keys_by_cell = defaultdict(list)
    for row in sorted(
        LOCATED_POSITIONS, key=lambda row: (row["msg_time"], *report_key(row))
    ):
        keys_by_cell[
            math.floor(row["latitude"] * 100), math.floor(row["longitude"] * 100)
        ].append(report_key(row))
    sampled_rows = collect_records(sample_df)
    assert len({report_key(row) for row in sampled_rows}) == len(sampled_rows)
    assert Counter((row["cell_y"], row["cell_x"]) for row in sampled_rows) == {
        cell: min(len(keys), 100) for cell, keys in keys_by_cell.items()
    }

    percentile_ranks = []
    for row in sampled_rows:
        keys = keys_by_cell[row["cell_y"], row["cell_x"]]
        assert row["weight"] == len(keys) / min(len(keys), 100)
        percentile_ranks.append((keys.index(report_key(row)) + 0.5) / len(keys))
    assert abs(sum(percentile_ranks) / len(percentile_ranks) - 0.5) <= 2 / math.sqrt(
        len(percentile_ranks)
    )


def test_encounters_are_unchanged_when_dense_cells_are_salted(spark):
    rng = random.Random(6)
    depot_rows = [
        report(
            rng.uniform(0, 60),
            id=f"d{n % 12}",
            **place(rng.uniform(0, 150), rng.uniform(0, 150)),
        )
        for n in range(150)
    ]
    parked_rows = [
        report(n / 10, id="parked", **place(north_m=5_000)) for n in range(100)
    ]
    positions_df = positions(
        spark,
        [*depot_rows, *parked_rows, report(20, id="passer", **place(north_m=5_040))],
    )
    assert_same_rows(
        proximity.vehicle_encounters(positions_df, lane_rows=7),
        proximity.vehicle_encounters(positions_df),
    )


def test_vehicle_with_frozen_timestamp_is_not_compared_with_itself(spark):
    stuck_df = spark.range(200_000).select(
        F.lit("stuck").alias("id"),
        *(F.lit(at(0)).alias(name) for name in ("msg_time", "updated_at")),
        (BASE_LOCATION["latitude"] + F.col("id") / 1e9).alias("latitude"),
        F.lit(BASE_LOCATION["longitude"]).alias("longitude"),
    )
    passing_df = positions(spark, [report(3, id="passer", **place(east_m=30))]).select(
        *stuck_df.columns
    )
    (actual,) = collect_records(
        proximity.vehicle_encounters(stuck_df.union(passing_df))
    )
    assert (actual["id_a"], actual["id_b"], actual["min_distance_m"]) == (
        "passer",
        "stuck",
        pytest.approx(30, abs=0.01),
    )


# Ground-truth road: 2 km north, then 1 km east, with a stop every 500 m.
_ROAD_LENGTH_M = 3_000


def _point_on_road(metres: float) -> tuple[float, float]:
    return min(metres, 2_000), max(metres - 2_000, 0)


def _make_noisy_position(rng: random.Random, metres: float) -> dict[str, float]:
    north, east = _point_on_road(metres)
    return place(north + rng.gauss(0, 5), east + rng.gauss(0, 5))


def _path_length_km(path: list[dict]) -> float:
    return sum(itertools.starmap(great_circle_km, itertools.pairwise(path)))


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_smoothing_reduces_error_against_ground_truth(request, session):
    rng = random.Random(7)
    progress_m = [0] * 60 + list(range(0, _ROAD_LENGTH_M, 50)) + [_ROAD_LENGTH_M] * 60
    reports = [
        report(15 * n, **_make_noisy_position(rng, metres))
        for n, metres in enumerate(progress_m)
    ]
    reports[80].update(place(east_m=9_000))
    edge_cases = [
        report(5, id=None),
        report(5, latitude=math.nan),
        reports[3],
        report(0, id="lone", latitude=90.0, longitude=180.0),
    ]
    smoothed = collect_records(
        smoothing.smooth_trajectories(
            positions(request.getfixturevalue(session), reports + edge_cases)
        ),
        "id",
        "report_time",
    )

    single_point, *path = smoothed
    assert (
        single_point["latitude"],
        single_point["longitude"],
        single_point["shift_m"],
    ) == (90, 180, 0)
    assert [n for n, row in enumerate(path) if row["is_spike"]] == [80]
    ground_truth = [place(*_point_on_road(metres)) for metres in progress_m]
    errors, raw_errors = (
        [1000 * great_circle_km(a, b) for a, b in zip(rows, ground_truth, strict=True)]
        for rows in (path, reports)
    )
    assert max(errors) < 25
    assert sum(errors) < 0.7 * (sum(raw_errors) - raw_errors[80])
    assert _path_length_km(path) - 3 < 0.4 * (
        _path_length_km(reports[:80] + reports[81:]) - 3
    )


def test_route_shapes_follow_road_in_both_directions(spark):
    rng, rows = random.Random(8), []
    for lap in range(24):
        is_reverse = lap % 2
        progress_m = [0, 0]
        for start in range(0, _ROAD_LENGTH_M, 500):
            progress_m += [
                *sorted(rng.uniform(start, start + 500) for _ in range(8)),
                start + 500,
            ]
        for n, metres in enumerate(progress_m):
            stop_sequence = math.ceil(metres / 500)
            location = _make_noisy_position(
                rng, _ROAD_LENGTH_M - metres if is_reverse else metres
            )
            if (
                lap == 0 and stop_sequence == 2 and metres % 500
            ) or rng.random() < 0.01:
                location = place(east_m=rng.uniform(800, 900))
            status = "MOVING" if metres % 500 else "STOPPED"
            stop = f"s{6 - stop_sequence if is_reverse else stop_sequence}"
            rows.append(
                report(
                    2_000 * lap + 15 * n,
                    trip=f"t{lap // 4}",
                    stop=stop,
                    current_stop_sequence=stop_sequence,
                    current_status=status,
                    **location,
                )
            )
    rows += [
        report(route=None),
        report(stop=None),
        report(route="lone", stop="s", current_stop_sequence=1),
        rows[0],
    ]

    lines = collect_records(
        shapes.infer_route_shapes(positions(spark, rows)), "first_stop"
    )
    assert [(line["route"], line["first_stop"], line["n_laps"]) for line in lines] == [
        ("r1", "s0", 12),
        ("r1", "s6", 12),
    ]
    road = [
        place(*_point_on_road(metres)) for metres in range(0, _ROAD_LENGTH_M + 1, 5)
    ]
    for line, (start, end) in zip(lines, [(road[0], road[-1]), (road[-1], road[0])]):
        vertices = [
            {"longitude": x, "latitude": y}
            for x, y in json.loads(line["geojson"])["coordinates"]
        ]
        assert (
            great_circle_km(vertices[0], start) < 0.02
            and great_circle_km(vertices[-1], end) < 0.02
        )
        assert (
            max(
                min(great_circle_km(vertex, point) for point in road)
                for vertex in vertices
            )
            < 0.02
        )
        assert line["length_km"] == pytest.approx(3, rel=0.03)


def test_route_shapes_include_rare_return_direction_and_rare_branch(spark):
    def make_lap(lap_no, stops):
        fields = {"trip": f"t{lap_no}", "current_status": "STOPPED"}
        return [
            report(
                1_000 * lap_no + n,
                stop=stop,
                current_stop_sequence=n + 3 * (stops[0] == "c"),
                **fields,
                **location,
            )
            for n, stop in enumerate(stops)
            for location in [place(north_m=500 * "abcxy".index(stop))]
        ]

    laps = [*["abc"] * 30, "cba", "abcxy"]
    rows = [row for lap_no, stops in enumerate(laps) for row in make_lap(lap_no, stops)]
    shapes_df = shapes.infer_route_shapes(positions(spark, rows))
    assert values(
        shapes_df,
        "direction",
        "variant",
        "first_stop",
        "n_laps",
        "n_vertices",
        "n_reports",
    ) == [(0, 0, "a", 31, 3, 93), (0, 1, "a", 31, 2, 2), (1, 0, "c", 1, 3, 3)]
