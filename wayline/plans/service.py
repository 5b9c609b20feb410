"""Plans for transit service analysis: activity over time, stop metrics and the stop network."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import MICROS_PER_SECOND
from wayline.operators import activity, departures, network, stops, transfers
from wayline.plans import sql_parts as sql
from wayline.sources.dataset import vehicle_positions

MORNING_PEAK = datetime(2025, 3, 5, 8, tzinfo=UTC)

_STOP_LOCATIONS_CTE = f"""{sql.REPORTS_CTE},
standing AS (SELECT * FROM reports WHERE current_status = 'STOPPED' AND stop IS NOT NULL AND {sql.HAS_POINT}),
places AS (
    SELECT stop, {sql.nearest_rank_percentile("latitude", 50)} AS stop_lat, {sql.nearest_rank_percentile("longitude", 50)} AS stop_lon
    FROM standing GROUP BY stop)"""


def latest_closed_window_by_route(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MORNING_PEAK
) -> DataFrame:
    """Return each route's status counts for its latest window that closed before `as_of`."""
    return activity.latest_closed_window_by_route(
        vehicle_positions(spark, data_dir), as_of
    )


LATEST_CLOSED_WINDOW_BY_ROUTE_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT route, current_status, window_start, window_end, count(*) AS count FROM ({sql.explode_windows("reports")})
WHERE window_end < TIMESTAMPTZ '2025-03-05 08:00:00+00' GROUP BY route, current_status, window_start, window_end
QUALIFY window_end = max(window_end) OVER (PARTITION BY route)
"""


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time vehicles spent in each status, per route and hour."""
    return activity.status_durations(vehicle_positions(spark, data_dir))


STATUS_DURATIONS_SQL = f"""
WITH {sql.REPORTS_CTE},
spans AS (
    SELECT route, current_status, epoch_us(report_time) AS since, {sql.slot("report_time", 3600)} AS first_hour,
           epoch_us(lead(report_time) OVER (PARTITION BY id ORDER BY {sql.PATH_ORDER})) AS next
    FROM reports WHERE id IS NOT NULL),
parts AS (
    SELECT *, least(next, since + 60000000, (hour + 1) * 3600000000) - greatest(since, hour * 3600000000) AS micros
    FROM (SELECT *, unnest([first_hour, first_hour + 1]) AS hour FROM spans WHERE next IS NOT NULL))
SELECT route, {sql.epoch_to_timestamp("hour * 3600")} AS hour_start, current_status, sum(micros) / 1e6 AS seconds,
       sum(micros) / sum(sum(micros)) OVER (PARTITION BY route, hour) AS share
FROM parts WHERE micros > 0 GROUP BY route, hour, current_status
"""


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently active vehicles per route and day."""
    return activity.peak_vehicles(vehicle_positions(spark, data_dir))


PEAK_VEHICLES_SQL = f"""
WITH {sql.REPORTS_CTE},
active AS (
    SELECT route, day, report_time,
           count(DISTINCT id) OVER (PARTITION BY route, day ORDER BY epoch_us(report_time)
                                    RANGE BETWEEN 119999999 PRECEDING AND CURRENT ROW) AS n_active, id
    FROM (SELECT *, {sql.day("report_time")} AS day FROM reports WHERE id IS NOT NULL))
SELECT route, day, max(n_active) AS peak_vehicles, first(report_time ORDER BY n_active DESC, report_time) AS peak_time,
       count(DISTINCT id) AS n_vehicles
FROM active GROUP BY ALL
"""


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group status reports into stop visits and compute their dwell times."""
    return stops.stop_visits(vehicle_positions(spark, data_dir))


STOP_VISITS_SQL = f"""
WITH {sql.REPORTS_CTE},
flagged AS (
    SELECT *, [current_status, stop, trip] IS DISTINCT FROM lag([current_status, stop, trip]) OVER path
              OR {sql.seconds("lag(report_time) OVER path", "report_time")} > 300 AS is_new
    FROM reports WHERE id IS NOT NULL AND stop IS NOT NULL AND current_status IS NOT NULL
    WINDOW path AS (PARTITION BY id ORDER BY {sql.PATH_ORDER})),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY {sql.PATH_ORDER}) AS visit_no
    FROM flagged WHERE current_status = 'STOPPED')
SELECT id, visit_no, first(route ORDER BY {sql.PATH_ORDER}) AS route, trip, stop, min(report_time) AS arrived,
       max(report_time) AS last_seen, {sql.seconds("arrived", "last_seen")} AS dwell_seconds, count(*) AS n_reports
FROM numbered GROUP BY id, visit_no, trip, stop
"""


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headways at each stop of a route, with bunching counts and mean wait time."""
    return stops.stop_headways(vehicle_positions(spark, data_dir))


STOP_HEADWAYS_SQL = f"""
WITH {sql.REPORTS_CTE},
arrivals AS (
    SELECT route, stop, current_stop_sequence, {sql.day("report_time")} AS day, report_time FROM reports
    WHERE current_status = 'STOPPED' AND id IS NOT NULL AND route IS NOT NULL AND stop IS NOT NULL
      AND current_stop_sequence IS NOT NULL
    WINDOW vehicle AS (PARTITION BY route, stop, current_stop_sequence, id ORDER BY report_time)
    QUALIFY coalesce({sql.seconds("lag(report_time) OVER vehicle", "report_time")} > 600, true)),
headways AS (
    SELECT *, {sql.seconds("lag(report_time) OVER platform", "report_time")} AS gap FROM arrivals
    WINDOW platform AS (PARTITION BY route, stop, current_stop_sequence, day ORDER BY report_time))
SELECT route, stop, current_stop_sequence, day, count(*) AS n_headways, avg(gap) AS mean_seconds,
       max(gap) AS max_seconds, count(*) FILTER (gap < 120) AS n_bunched,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait_seconds
FROM headways WHERE gap IS NOT NULL GROUP BY ALL
"""


def stop_to_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum, median and p90 travel times between consecutive stops, per route."""
    return stops.stop_to_stop_times(vehicle_positions(spark, data_dir))


STOP_TO_STOP_TIMES_SQL = f"""
WITH {sql.HOPS_CTE}
SELECT route, from_stop, to_stop, count(*) AS n_hops, min(micros) / 1e6 AS min_seconds,
       {sql.nearest_rank_percentile("micros", 50)} / 1e6 AS median_seconds, {sql.nearest_rank_percentile("micros", 90)} / 1e6 AS p90_seconds
FROM hops GROUP BY ALL
"""


def route_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's three most common stop sequences."""
    return stops.route_stop_patterns(vehicle_positions(spark, data_dir))


ROUTE_STOP_PATTERNS_SQL = """
WITH runs AS (
    SELECT route, string_agg(stop, '>' ORDER BY current_stop_sequence, stop) AS pattern
    FROM (SELECT DISTINCT route, trip, id, current_stop_sequence, stop FROM vehicle_positions)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY route, trip, id)
SELECT route, CAST(row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, pattern) AS INTEGER) AS place, pattern,
       count(*) AS n_runs, count(*) / sum(count(*)) OVER (PARTITION BY route) AS share
FROM runs GROUP BY route, pattern QUALIFY place <= 3
"""


def stop_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's location from the positions of vehicles stopped there."""
    return stops.stop_locations(vehicle_positions(spark, data_dir))


STOP_LOCATIONS_SQL = f"""
WITH {_STOP_LOCATIONS_CTE}
SELECT stop, count(*) AS n_reports, stop_lat AS latitude, stop_lon AS longitude, {sql.nearest_rank_percentile("metres", 90)} AS spread_m,
       count(DISTINCT route) AS n_routes
FROM (SELECT *, 1000 * {sql.km("stop_lat", "stop_lon")} AS metres FROM standing JOIN places USING (stop))
GROUP BY stop, stop_lat, stop_lon
"""


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's reported stop and the nearest stop within 300 metres, if any."""
    return stops.nearest_stop(vehicle_positions(spark, data_dir))


NEAREST_STOP_SQL = f"""
WITH {_STOP_LOCATIONS_CTE}, points AS (SELECT * FROM reports WHERE {sql.HAS_POINT}),
near AS (
    SELECT {sql.REPORT_KEY}, places.stop AS nearest_stop, 1000 * {sql.km("stop_lat", "stop_lon")} AS distance_m
    FROM points JOIN places ON latitude BETWEEN stop_lat - 0.003 AND stop_lat + 0.003 WHERE distance_m <= 300
    QUALIFY row_number() OVER (PARTITION BY {sql.REPORT_KEY} ORDER BY distance_m, nearest_stop) = 1)
SELECT {sql.REPORT_KEY}, stop, nearest_stop, distance_m FROM points LEFT JOIN near USING ({sql.REPORT_KEY})
"""


def stop_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stops, linked directly or by transfers, to reveal isolated routes."""
    return network.find_connected_stops(vehicle_positions(spark, data_dir))


STOP_NETWORK_GROUPS_SQL = f"""
WITH RECURSIVE {sql.HOPS_CTE},
links AS (SELECT DISTINCT * FROM (SELECT from_stop, to_stop FROM hops UNION ALL SELECT to_stop, from_stop FROM hops)),
reach(stop, other) AS (
    SELECT DISTINCT stop, stop FROM halts UNION SELECT stop, to_stop FROM reach JOIN links ON other = from_stop)
SELECT stop, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE from_stop = stop) AS n_neighbours
FROM reach GROUP BY stop
"""


def stop_travel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle travel time from the busiest stop to every reachable stop."""
    return network.compute_shortest_travel_times(vehicle_positions(spark, data_dir))


STOP_TRAVEL_REACH_SQL = f"""
WITH RECURSIVE {sql.HOPS_CTE},
links AS (SELECT from_stop, to_stop, {sql.nearest_rank_percentile("micros", 50)} // 1000 AS cost FROM hops GROUP BY ALL),
busiest AS (SELECT stop AS origin FROM halts GROUP BY stop ORDER BY count(*) DESC, stop LIMIT 1),
within(n_steps, stop, best) AS (
    SELECT 0, origin, [0, 0]::BIGINT[] FROM busiest
    UNION ALL
    SELECT n_steps + 1, to_stop, min([best[1] + cost, best[2] + 1]) FROM within JOIN links ON stop = from_stop
    WHERE n_steps < (SELECT count(DISTINCT to_stop) FROM links) GROUP BY n_steps, to_stop)
SELECT stop, origin, min(best)[1] AS travel_ms, min(best)[2] AS n_links FROM within, busiest GROUP BY stop, origin
"""


def standstill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stationary vehicle positions by coordinates alone to find locations such as stops and terminals."""
    return network.find_stationary_clusters(vehicle_positions(spark, data_dir))


STANDSTILL_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.REPORTS_CTE},
dense AS (
    SELECT CAST(floor(latitude * 5000) AS INTEGER) AS y, CAST(floor(longitude * 5000) AS INTEGER) AS x, count(*) AS n,
           sum(latitude) AS lats, sum(longitude) AS lons
    FROM reports WHERE speed = 0 AND {sql.HAS_POINT} GROUP BY ALL HAVING count(*) >= 5),
reach(y, x, other_y, other_x) AS (
    SELECT y, x, y, x FROM dense
    UNION SELECT reach.y, reach.x, dense.y, dense.x FROM reach
    JOIN dense ON abs(dense.y - other_y) <= 1 AND abs(dense.x - other_x) <= 1),
labels AS (SELECT y, x, min([other_y, other_x]) AS cluster FROM reach GROUP BY ALL)
SELECT cluster[1] AS cell_y, cluster[2] AS cell_x, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_reports,
       sum(lats) / sum(n) AS latitude, sum(lons) / sum(n) AS longitude
FROM dense JOIN labels USING (y, x) GROUP BY cluster
"""


def stop_transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wait times from each arrival at a stop to the next departure of every other route at that stop."""
    return transfers.compute_transfer_waits(vehicle_positions(spark, data_dir))


STOP_TRANSFER_WAITS_SQL = f"""
WITH {sql.REPORTS_CTE},
standing AS (
    SELECT DISTINCT id, route, stop, epoch_us(report_time) AS t FROM reports
    WHERE current_status = 'STOPPED' AND id IS NOT NULL AND route IS NOT NULL AND stop IS NOT NULL),
flanked AS (
    SELECT *, coalesce(t - lag(t) OVER w > 300e6, true) AS arrives, coalesce(lead(t) OVER w - t > 300e6, true) AS departs
    FROM standing WINDOW w AS (PARTITION BY id, route, stop ORDER BY t)),
waits AS (
    SELECT a.stop, a.route AS from_route, d.route AS to_route,
           min((d.t - a.t) / 1e6) FILTER (d.t - a.t BETWEEN 0 AND 3600e6) AS wait
    FROM flanked a JOIN flanked d ON a.stop = d.stop AND a.route <> d.route AND a.arrives AND d.departs
    GROUP BY a.stop, a.route, d.route, a.id, a.t)
SELECT stop, from_route, to_route, count(*) AS n_arrivals, count(wait) AS n_connected,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 9 + 9) // 10] AS p90_seconds
FROM waits GROUP BY ALL
"""


def platform_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each platform's most common successor and the median travel time to it, as the feed has no timetable."""
    successors = departures.successors(vehicle_positions(spark, data_dir))
    return successors.withColumn(
        "median_seconds", F.col("micros") / MICROS_PER_SECOND
    ).drop("micros")


PLATFORM_SUCCESSORS_SQL = f"""
WITH {sql.SUCCESSORS_CTE} SELECT * EXCLUDE (micros), micros / 1e6 AS median_seconds FROM successors
"""
