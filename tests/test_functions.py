"""Tests for the geospatial and time functions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df, great_circle_km, collect_records, values
from wayline.functions import geo, times
from wayline.operators.proximity import explode_nearby_cells, grid_cell_id

POINT_SCHEMA = "latitude double, longitude double"
POINT_PAIR_SCHEMA = f"{POINT_SCHEMA}, other struct<latitude: double, longitude: double>"

points = st.fixed_dictionaries(
    {"latitude": st.floats(-90, 90), "longitude": st.floats(-180, 180)}
)


@settings(max_examples=10, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(points, points), min_size=20, max_size=50))
@example(
    pairs=[
        (
            {"latitude": n / 7, "longitude": 40.0},
            {"latitude": -n / 7, "longitude": -140.0},
        )
        for n in range(600)
    ]
)
def test_distance_is_symmetric_bounded_and_matches_chord_formula(spark, pairs):
    df = make_df(spark, [{**a, "other": b} for a, b in pairs], POINT_PAIR_SCHEMA)
    reverse_km = geo.haversine_km(
        "latitude", "longitude", "other.latitude", "other.longitude"
    )
    for row in collect_records(
        df.withColumns({"there": geo.distance_to_km("other"), "back": reverse_km})
    ):
        assert row["there"] == pytest.approx(row["back"], abs=1e-3)
        assert row["there"] == pytest.approx(
            great_circle_km(row, row["other"]), abs=1e-3
        )
        assert 0 <= row["there"] <= 20_015.09


def test_distance_to_null_point_is_null(spark):
    df = make_df(
        spark, [{"latitude": 1.0, "longitude": 2.0, "other": None}], POINT_PAIR_SCHEMA
    )
    assert values(df.select(geo.distance_to_km("other").alias("km")), "km") == [(None,)]


def test_to_hundredths_rounds_binary_value_half_to_even(spark):
    df = make_df(
        spark, [{"km": km} for km in (0.004, 0.125, 0.375, 1.015)], "km double"
    )
    assert values(df.select(geo.to_hundredths("km").alias("n")), "n") == [
        (0,),
        (12,),
        (38,),
        (101,),
    ]


def test_geo_point_is_longitude_first_and_null_if_coordinate_is_missing(spark):
    df = make_df(
        spark,
        [{"latitude": 47.0, "longitude": -31.0}, {"latitude": 47.0}],
        POINT_SCHEMA,
    )
    assert values(df.select(geo.geo_point().alias("point")), "point") == [
        (None,),
        ([-31.0, 47.0],),
    ]


@pytest.mark.parametrize(
    ("longitude", "latitude", "is_inside"),
    [
        (1, 1, True),
        (2, 3, False),
        (2, 2, True),
        (0, 4, True),
        (2, 0, True),
        (3, 3, True),
        (5, 2, False),
        (math.nan, 1, False),
    ],
)
def test_concave_polygon_includes_boundary(spark, longitude, latitude, is_inside):
    in_concave_polygon = geo.in_polygon([(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)])
    df = make_df(spark, [{"latitude": latitude, "longitude": longitude}], POINT_SCHEMA)
    assert df.where(in_concave_polygon).count() == is_inside


def test_polygon_requires_at_least_three_vertices():
    with pytest.raises(ValueError, match="three"):
        geo.in_polygon([(0, 0), (1, 1)])


@pytest.mark.parametrize(
    ("latitude", "longitude"),
    [(47.3, -31.5), (0, 180), (-70, -180), (89.998, 10), (-90, 0)],
)
def test_nearby_cells_cover_all_points_within_radius(spark, latitude, longitude):
    centre = {"latitude": float(latitude), "longitude": float(longitude)}
    longitude_step = 9.0 if abs(latitude) > 89 else 0.0004
    candidates = (
        {
            "latitude": latitude + north * 0.00013,
            "longitude": (longitude + east * longitude_step + 180) % 360 - 180,
        }
        for north in range(-25, 26)
        for east in range(-20, 21)
    )
    nearby_points = [
        point
        for point in candidates
        if abs(point["latitude"]) <= 90 and great_circle_km(centre, point) <= 0.3
    ]
    nearby_cells = values(
        explode_nearby_cells(make_df(spark, [centre], POINT_SCHEMA), 300, cell_m=300),
        "cell",
    )
    point_cells = values(
        make_df(spark, nearby_points, POINT_SCHEMA).select(
            grid_cell_id(300).alias("cell")
        ),
        "cell",
    )
    assert nearby_points and set(point_cells) <= set(nearby_cells)
    assert len(set(nearby_cells)) == len(nearby_cells) <= 20


def test_time_functions_round_down_and_ignore_session_time_zone(strained):
    instant = datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)
    df = make_df(strained, [{"time": instant}], "time timestamp").select(
        times.utc_day("time").alias("day"),
        times.hour_of_day("time").alias("hour"),
        times.epoch_seconds_string("time").alias("key"),
        times.millis_between(F.timestamp_seconds(F.lit(0)), "time").alias("millis"),
        times.truncate_to_millis("time").alias("cut"),
    )
    truncated = instant.replace(microsecond=999_000)
    assert values(df, *df.columns) == [(date(1969, 12, 31), 23, "-1", -1, truncated)]
