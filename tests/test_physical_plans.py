"""Tests for physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from wayline.operators.ordered import MIN_CHUNK_ROWS_SETTING
from wayline.plans import all_plans

PLANS = all_plans()


@pytest.fixture
def explain(spark, tiny_dir, capsys):
    def get_physical_plan(name: str) -> str:
        PLANS[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def _count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "trip_distances",
        "trip_legs",
        "trip_run_summary",
        "stop_visits",
        "fleet_playback",
    ],
)
def test_deduplication_windows_and_aggregation_share_one_shuffle(explain, name):
    assert _count_operators("Exchange", explain(name)) == 1


@pytest.mark.parametrize(
    "name", ["trip_legs", "stop_visits", "fleet_playback", "trajectory_smoothing"]
)
def test_chained_window_steps_on_skewed_key_scan_source_once(
    spark, tiny_dir, capsys, name
):
    session = spark.newSession()
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "20")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    PLANS[name](session, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "carries" in plan
        and len(re.findall(r"Location: .*vehicle_positions", plan)) == 1
    )


def test_trip_distances_prunes_columns_and_pushes_down_filters(explain):
    plan = explain("trip_distances")
    assert re.search(
        r"PushedFilters: .*IsNotNull\(trip\).*GreaterThanOrEqual\(latitude", plan
    )
    assert "label" not in plan and "speed" not in plan


def test_area_search_pushes_down_bounding_box(explain):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(longitude,-31\.47",
        explain("map_area_search"),
    )


@pytest.mark.parametrize(
    "name", ["change_log", "status_window_counts", "point_file_scan"]
)
def test_text_is_parsed_once(explain, name):
    assert len(re.findall(r"parseJson|from_csv", explain(name))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "change_log",
        "capture_file_lines",
        "nearest_stop",
        "vehicle_encounters",
        "off_route_reports",
    ],
)
def test_no_python_udfs_keyless_joins_or_single_partition_shuffles(explain, name):
    assert not re.search(r"Python|Cartesian|NestedLoop|SinglePartition", explain(name))
