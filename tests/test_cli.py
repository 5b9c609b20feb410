"""End-to-end CLI tests, using local directories in place of the topic and indexes."""

from __future__ import annotations

import json

import pytest

from tests.building import BASE_LOCATION, at, make_df, message, place, values, vehicle
from wayline.cli import main
from wayline.schemas import MESSAGES_SCHEMA
from wayline.sources.indexes import FolderIndex
from wayline.sources.topics import FolderTopic
from wayline.streaming.paths import GeofenceWatcher, Zone
from wayline.streaming.vehicles import SessionTracker


def _make_update_event(seconds: int, north_m: int) -> str:
    return f"data: {json.dumps(vehicle(updated_at=at(seconds).isoformat(), **place(north_m)))}\n\n"


def test_end_to_end_from_capture_files_to_distances(spark, tmp_path):
    def run_cli(command: str) -> None:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])

    def read_index(name: str):
        return FolderIndex(spark, f"{tmp_path}/{name}").read()

    capture_dir = tmp_path / "captures" / "monday"
    capture_dir.mkdir(parents=True)
    (capture_dir / "2.sse").write_text("event: update\n" + _make_update_event(0, 0))
    (capture_dir / "10.sse").write_text(_make_update_event(15, 1_500))

    produce_cmd = "produce --captures ~/captures --topic ~/topic --work ~/producer"
    consume_cmd = "consume --topic ~/topic --position-index ~/positions --window-index ~/windows --work ~/consumer --once"
    run_cli(produce_cmd)
    run_cli(consume_cmd)
    assert values(read_index("positions"), "updated_at", "trip") == [
        (at(0), "t1"),
        (at(15), "t1"),
    ]

    sources = {
        "points": "~/consumer/visits/exports",
        "topic": "~/topic",
        "captures": "~/captures",
    }
    for source, path in sources.items():
        run_cli(
            f"distances --{source} {path} --index ~/by-{source} --work ~/{source}-job"
        )
        assert values(read_index(f"by-{source}"), "trip", "total_distance_km") == [
            ("t1", 1.5)
        ]

    run_cli("load --topic ~/topic --table ~/stored --load-id monday")
    run_cli("reindex --positions ~/stored/days --index ~/positions")
    run_cli("replay --positions ~/stored/days --topic ~/again --work ~/replay")
    assert (
        read_index("positions").count()
        == FolderTopic(spark, f"{tmp_path}/again").read().count()
        == 2
    )

    run_cli("redraw --table ~/stored --load-id monday --index ~/lines")
    assert values(read_index("lines"), "trip", "n_points") == [("t1", 2)]

    run_cli(
        "board --topic ~/topic --positions ~/stored/days --index ~/board --work ~/board-job --once"
    )
    assert read_index("board").count() == 0

    # The consumer resumes even though another job has written to its index since the last run.
    (capture_dir / "11.sse").write_text(_make_update_event(30, 1_600))
    run_cli(produce_cmd)
    run_cli("flush --topic ~/topic --work ~/producer")
    run_cli(consume_cmd)
    assert read_index("positions").count() == 3


def test_streaming_commands_consume_topic(spark, tmp_path):
    updates = [
        message("update", vehicle(**place(north_m)), seconds) | {"origin": str(seconds)}
        for seconds, north_m in ((0, 0), (15, 1_500))
    ]
    FolderTopic(spark, f"{tmp_path}/topic").send(
        make_df(spark, updates, f"{MESSAGES_SCHEMA}, origin string")
    )
    zone = Zone(**BASE_LOCATION, radius_m=100)
    args_by_command = {
        "measure": f"--index {tmp_path}/index",
        "geofence": f"--latitude {zone.latitude} --longitude {zone.longitude} --radius-m {zone.radius_m}",
        "sessions": "",
    }
    for command, extra_args in args_by_command.items():
        main(
            f"{command} --topic {tmp_path}/topic --work {tmp_path}/{command} --once {extra_args}".split()
        )
    assert values(
        FolderIndex(spark, f"{tmp_path}/index").read(), "trip", "total_distance_km"
    ) == [("t1", 1.5)]
    crossings_df = GeofenceWatcher(spark, f"{tmp_path}/geofence", zone).crossings.read()
    assert values(crossings_df, "report_time", "crossing") == [
        (at(0), "enter"),
        (at(15), "exit"),
    ]
    assert values(
        SessionTracker(spark, f"{tmp_path}/sessions").sessions.read(), "id", "n_reports"
    ) == [("v1", 2)]


def test_run_passes_cli_parameters_to_plan(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "longest_trips",
            "--data",
            tiny_dir,
            "--set",
            "n=3",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/top"), "place") == [(1,), (2,), (3,)]
    main(
        [
            "run",
            "latest_closed_window",
            "--data",
            tiny_dir,
            "--set",
            "as_of=2000-01-01",
            "--result",
            f"{tmp_path}/none",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
    with pytest.raises(SystemExit, match="It takes: n"):
        main(["run", "longest_trips", "--data", tiny_dir, "--set", "top=3"])


def test_prints_plans_and_mappings(capsys):
    main(["mapping", "positions"])
    assert (
        json.loads(capsys.readouterr().out)["mappings"]["properties"]["coordinates"][
            "type"
        ]
        == "geo_point"
    )
    main(["plans"])
    assert "trip_distances " in capsys.readouterr().out
