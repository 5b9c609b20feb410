"""Streaming plans for live tables and alerts. Each replays a full table with a mid-stream restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import DAY
from wayline.operators.reports import COORDINATES
from wayline.plans import sql_parts as sql
from wayline.scratch import new_scratch_path
from wayline.sources.dataset import vehicle_positions
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex
from wayline.streaming.board import BOARD_SORT_COLUMNS, DepartureBoard
from wayline.streaming.paths import (
    ArrivalMatcher,
    DistanceTracker,
    GeofenceWatcher,
    Zone,
)
from wayline.streaming.replay import replay_positions, replay_topic
from wayline.streaming.vehicles import (
    FleetTracker,
    ReportDeduplicator,
    SessionTracker,
    InactivityMonitor,
)
from wayline.streaming.windows import FinalStatusCounter, VehicleStatusCounter

# A replay delivers many hours of data at once, so its jobs partition their history by day.
REPLAY_SLICE_SECONDS = DAY

TOWN_CENTRE = Zone(latitude=47.292, longitude=-31.512, radius_m=600)


def stream_fleet_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of each vehicle's latest position, route, stop and trip."""
    tracker = FleetTracker(spark, out_dir or new_scratch_path(spark, "fleet-stream"))
    replay_topic(tracker, spark, data_dir, tracker.work_dir)
    return tracker.fleet.read()


STREAM_FLEET_STATE_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT id, report_time AS as_of, current_status, latitude, longitude, route, stop, trip,
       (SELECT max(msg_time) FROM changes
        WHERE event = 'remove' AND changes.id = latest.id AND changes.msg_time >= latest.report_time) AS removed_at
FROM (SELECT * FROM topic_reports WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.PATH_ORDER_DESC}) = 1) AS latest
"""


def stream_report_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate vehicle reports repeated by retries and snapshots."""
    job = ReportDeduplicator(
        spark, out_dir or new_scratch_path(spark, "dedup-stream"), REPLAY_SLICE_SECONDS
    )
    replay_topic(job, spark, data_dir, job.work_dir)
    return job.reports.read().select(
        "id", "updated_at", "msg_time", *COORDINATES, "trip"
    )


STREAM_REPORT_DEDUP_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT id, updated_at, msg_time, latitude, longitude, trip FROM topic_reports
WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY msg_time, {sql.REPORT_KEY}) = 1
"""


def stream_silent_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a vehicle sends no reports for two minutes and has not been removed."""
    monitor = InactivityMonitor(
        spark, out_dir or new_scratch_path(spark, "silence-stream")
    )
    replay_topic(monitor, spark, data_dir, monitor.work_dir)
    return monitor.alerts.read()


STREAM_SILENT_VEHICLES_SQL = f"""
WITH {sql.CHANGES_CTE},
heard AS (
    SELECT id, msg_time AS last_seen, lead(msg_time) OVER (PARTITION BY id ORDER BY msg_time) AS resumed_at
    FROM (SELECT DISTINCT id, msg_time FROM topic_reports WHERE id IS NOT NULL))
SELECT * FROM heard
WHERE coalesce({sql.seconds("last_seen", "resumed_at")} > 120, true)
  AND {sql.seconds("last_seen", "(SELECT max(msg_time) FROM topic_messages)")} > 120
  AND NOT EXISTS (SELECT 1 FROM changes WHERE event = 'remove' AND changes.id = heard.id
                  AND {sql.seconds("last_seen", "msg_time")} BETWEEN 0 AND 120)
"""


def stream_trip_distances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each trip's distance incrementally, including late-arriving positions."""
    out_dir = out_dir or new_scratch_path(spark, "distance-stream")
    index = FolderIndex(spark, f"{out_dir}/distance_index")
    replay_positions(
        DistanceTracker(spark, out_dir, index, REPLAY_SLICE_SECONDS),
        spark,
        data_dir,
        out_dir,
    )
    return index.read().drop(DOC_ID_COLUMN).where(F.col("total_distance_km") != 0)


STREAM_TRIP_DISTANCES_SQL = f"""
WITH {sql.REPORTS_CTE}, legs AS ({sql.legs(f"SELECT * FROM reports WHERE trip IS NOT NULL AND {sql.HAS_POINT}", "trip")})
SELECT trip, count(*) AS n_points, max(report_time) AS last_time, sum(leg) / 100 AS total_distance_km
FROM legs GROUP BY trip HAVING sum(leg) > 0
"""


def stream_final_status_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit the status counts for each event-time window once, when the window is finalised."""
    counter = FinalStatusCounter(
        spark, out_dir or new_scratch_path(spark, "final-window-stream")
    )
    replay_positions(counter, spark, data_dir, counter.work_dir)
    return counter.windows.read()


STREAM_FINAL_STATUS_COUNTS_SQL = f"""
WITH {sql.REPORTS_CTE}, credible AS (SELECT * FROM reports WHERE abs({sql.seconds("msg_time", "report_time")}) <= 600)
SELECT current_status, window_start, window_end, count(*) AS count FROM ({sql.explode_windows("credible", "report_time")})
WHERE {sql.seconds("window_end", "(SELECT max(msg_time) FROM reports)")} >= 600 GROUP BY ALL
"""


def stream_vehicle_status_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct vehicles by their latest status in each sliding window."""
    counter = VehicleStatusCounter(
        spark,
        out_dir or new_scratch_path(spark, "vehicle-window-stream"),
        REPLAY_SLICE_SECONDS,
    )
    replay_positions(counter, spark, data_dir, counter.work_dir)
    return counter.counts.read()


STREAM_VEHICLE_STATUS_COUNTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT current_status, window_start, window_end, count(*) AS n_vehicles FROM (
    SELECT * FROM ({sql.explode_windows("reports")}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, window_start ORDER BY {sql.PATH_ORDER_DESC}) = 1)
GROUP BY ALL
"""


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each vehicle's reports into sessions as they arrive."""
    tracker = SessionTracker(
        spark,
        out_dir or new_scratch_path(spark, "session-stream"),
        slice_seconds=REPLAY_SLICE_SECONDS,
    )
    replay_positions(tracker, spark, data_dir, tracker.work_dir)
    return tracker.sessions.read()


STREAM_VEHICLE_SESSIONS_SQL = f"""
WITH {sql.REPORTS_CTE},
paused AS (
    SELECT *, {sql.seconds("lag(msg_time) OVER (PARTITION BY id ORDER BY msg_time)", "msg_time")} > 600 AS after_pause
    FROM reports WHERE id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY msg_time) AS session FROM paused)
SELECT id, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS n_reports,
       count(DISTINCT trip) AS n_trips
FROM numbered GROUP BY id, session
"""


def stream_geofence_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zone: Zone = TOWN_CENTRE,
) -> DataFrame:
    """Emit an event each time a vehicle enters or exits a circular geofence."""
    out_dir = out_dir or new_scratch_path(spark, "geofence-stream")
    monitor = GeofenceWatcher(spark, out_dir, Zone(*zone), REPLAY_SLICE_SECONDS)
    replay_positions(monitor, spark, data_dir, monitor.work_dir)
    return monitor.crossings.read()


STREAM_GEOFENCE_EVENTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT {sql.REPORT_KEY}, id, trip, report_time, CASE WHEN is_inside THEN 'enter' ELSE 'exit' END AS crossing
FROM (SELECT *, 1000 * {sql.km("47.292e0", "(-31.512e0)")} <= 600 AS is_inside
      FROM reports WHERE id IS NOT NULL AND {sql.HAS_POINT})
QUALIFY is_inside <> lag(is_inside, 1, false) OVER (PARTITION BY id ORDER BY {sql.PATH_ORDER})
"""


def stream_arrival_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each ARRIVING report to the vehicle's next STOPPED report at that stop within two minutes, if any."""
    matcher = ArrivalMatcher(
        spark,
        out_dir or new_scratch_path(spark, "arrival-stream"),
        slice_seconds=REPLAY_SLICE_SECONDS,
    )
    replay_positions(matcher, spark, data_dir, matcher.work_dir)
    return matcher.matches.read()


STREAM_ARRIVAL_MATCHES_SQL = f"""
WITH {sql.REPORTS_CTE}, halts AS (SELECT id, stop, msg_time AS halted_at FROM reports WHERE current_status = 'STOPPED')
SELECT {sql.REPORT_KEY}, reports.id, reports.stop, msg_time AS arriving_at, min(halted_at) AS stopped_at,
       {sql.seconds("msg_time", "min(halted_at)")} AS wait_seconds
FROM reports LEFT JOIN halts ON halts.id = reports.id AND halts.stop = reports.stop
     AND halted_at > msg_time AND {sql.seconds("msg_time", "halted_at")} <= 120
WHERE current_status = 'ARRIVING' AND reports.id IS NOT NULL AND reports.stop IS NOT NULL
GROUP BY {sql.REPORT_KEY}, reports.id, reports.stop, msg_time
"""


def stream_departure_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ETAs for each vehicle's remaining stops, based on its last stop and historical travel times."""
    out_dir = out_dir or new_scratch_path(spark, "board-stream")
    index = FolderIndex(spark, f"{out_dir}/board_index", BOARD_SORT_COLUMNS)
    replay_topic(
        DepartureBoard(spark, out_dir, index, vehicle_positions(spark, data_dir)),
        spark,
        data_dir,
        out_dir,
    )
    return index.read().drop(DOC_ID_COLUMN)


STREAM_DEPARTURE_BOARD_SQL = f"""
WITH RECURSIVE {sql.SUCCESSORS_CTE}, {sql.CHANGES_CTE},
last_halts AS (
    SELECT id, {sql.PLATFORM_KEY}, report_time AS as_of FROM topic_reports WHERE {sql.IS_HALT}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.PATH_ORDER_DESC}) = 1),
board AS (
    SELECT id, 0 AS stops_ahead, {sql.PLATFORM_KEY}, as_of, epoch_us(as_of) AS expected FROM last_halts
    WHERE NOT EXISTS (SELECT 1 FROM changes WHERE event = 'remove' AND changes.id = last_halts.id AND msg_time >= as_of)
    UNION ALL
    SELECT id, stops_ahead + 1, route, next_stop, next_sequence, as_of, expected + micros
    FROM board JOIN successors USING ({sql.PLATFORM_KEY}))
SELECT * EXCLUDE (expected), make_timestamptz(expected) AS expected_at FROM board WHERE stops_ahead > 0
"""
