"""Plans that build the data for map layers, filters and playback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs.tables import PositionsTable
from wayline.jobs.trajectories import (
    TRAJECTORY_SORT_COLUMNS,
    index_trajectories,
    refresh_trajectories,
)
from wayline.operators import maps, proximity, shapes, simplify, smoothing
from wayline.operators.documents import from_trajectory_documents
from wayline.plans import sql_parts as sql
from wayline.scratch import new_scratch_path
from wayline.sources.dataset import topic_messages, vehicle_positions
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import FolderIndex

# Default search area: a concave polygon around the town centre, as (longitude, latitude) vertices.
SEARCH_POLYGON = (
    (-31.5203713, 47.2871931),
    (-31.4861377, 47.2893719),
    (-31.4789131, 47.3137913),
    (-31.4993171, 47.3011937),
    (-31.5171919, 47.3163177),
)
SEARCH_START = datetime(2025, 3, 3, 6, tzinfo=UTC)
SEARCH_END = datetime(2025, 3, 5, 12, tzinfo=UTC)

_SEARCH_EDGES = ", ".join(
    f"({x1}e0, {y1}e0, {x2}e0, {y2}e0)"
    for (x1, y1), (x2, y2) in pairwise((*SEARCH_POLYGON, SEARCH_POLYGON[0]))
)
_VEHICLE_POINTS_CTE = f"{sql.REPORTS_CTE}, points AS (SELECT * FROM reports WHERE id IS NOT NULL AND {sql.HAS_POINT})"


def trajectory_map_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index one trajectory per vehicle, trip and day as a GeoJSON LineString."""
    index = FolderIndex(spark, out_dir or new_scratch_path(spark, "trajectory-index"))
    index_trajectories(vehicle_positions(spark, data_dir), index)
    return from_trajectory_documents(index.read(), "geojson")


_TRAJECTORY_LINES_QUERY = f"""
SELECT id, trip, {sql.day("report_time")} AS day, count(*) AS n_points, min(report_time) AS start_time,
       max(report_time) AS end_time, min(longitude) AS min_lon, min(latitude) AS min_lat, max(longitude) AS max_lon,
       max(latitude) AS max_lat,
       CAST(json_object('type', 'LineString', 'coordinates', list([longitude, latitude] ORDER BY {sql.PATH_ORDER}))
            AS VARCHAR) AS geojson
FROM points GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
TRAJECTORY_MAP_LAYER_SQL = f"WITH {_VEHICLE_POINTS_CTE} {_TRAJECTORY_LINES_QUERY}"


def trajectory_layer_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index trajectories from the stored positions, load the topic, and rebuild only the affected trajectories."""
    out_dir = out_dir or new_scratch_path(spark, "trajectory-refresh")
    table = PositionsTable(spark, out_dir)
    index = FolderIndex(spark, f"{out_dir}/trajectory_index", TRAJECTORY_SORT_COLUMNS)
    table.insert(vehicle_positions(spark, data_dir), load_id="stored")
    index_trajectories(table.read(), index)
    table.load_messages(topic_messages(spark, data_dir), load_id="topic")
    refresh_trajectories(table.read(), "topic", index)
    return from_trajectory_documents(index.read(), "geojson")


TRAJECTORY_LAYER_REFRESH_SQL = f"""
WITH {sql.REPORTS_CTE}, {sql.CHANGES_CTE},
points AS (
    SELECT * FROM (
        SELECT id, trip, latitude, longitude, {sql.PATH_ORDER} FROM reports
        UNION ALL SELECT id, trip, latitude, longitude, {sql.PATH_ORDER}
        FROM topic_reports ANTI JOIN reports USING ({sql.REPORT_KEY}))
    WHERE id IS NOT NULL AND {sql.HAS_POINT})
{_TRAJECTORY_LINES_QUERY}"""


def trajectory_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trajectory with a 25-metre tolerance."""
    return simplify.simplify_trajectories(vehicle_positions(spark, data_dir))


def trajectory_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each vehicle's trajectory so that jitter and outliers don't inflate distances."""
    return smoothing.smooth_trajectories(vehicle_positions(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one representative shape per route and direction for the map's base layer."""
    return shapes.infer_route_shapes(vehicle_positions(spark, data_dir))


def map_tile_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the density layer: report and vehicle counts per web-map tile at every zoom level."""
    table = BatchFolder(spark, out_dir or new_scratch_path(spark, "tiles"))
    return table.replace(maps.build_tile_pyramid(vehicle_positions(spark, data_dir)))


MAP_TILE_PYRAMID_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT CAST(zoom AS INTEGER) AS zoom,
       CAST(least(floor((longitude + 180) / 360 * pow(2, zoom)), pow(2, zoom) - 1) AS INTEGER) AS tile_x,
       CAST(floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, zoom)) AS INTEGER) AS tile_y,
       count(*) AS n_reports, count(DISTINCT id) AS n_vehicles, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon
FROM (SELECT *, unnest(range(19)) AS zoom FROM reports WHERE abs(latitude) <= 85.05 AND {sql.HAS_POINT})
GROUP BY 1, 2, 3
"""


def map_area_search(
    spark: SparkSession,
    data_dir: str,
    *,
    polygon: Sequence[tuple[float, float]] = SEARCH_POLYGON,
    start: datetime = SEARCH_START,
    end: datetime = SEARCH_END,
) -> DataFrame:
    """Find the vehicles and trips inside `polygon` during the time range [start, end)."""
    return maps.search_area(vehicle_positions(spark, data_dir), polygon, start, end)


MAP_AREA_SEARCH_SQL = f"""
WITH {sql.REPORTS_CTE},
edges(x1, y1, x2, y2) AS (VALUES {_SEARCH_EDGES})
SELECT id, trip, count(*) AS n_reports, min(report_time) AS first_time, max(report_time) AS last_time,
       last(latitude ORDER BY {sql.PATH_ORDER}) AS latitude, last(longitude ORDER BY {sql.PATH_ORDER}) AS longitude
FROM reports
WHERE report_time >= TIMESTAMPTZ '2025-03-03 06:00:00+00' AND report_time < TIMESTAMPTZ '2025-03-05 12:00:00+00'
  AND {sql.HAS_POINT}
  AND (SELECT count(*) FROM edges WHERE (y1 > latitude) <> (y2 > latitude)
       AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)) % 2 = 1
GROUP BY id, trip
"""


def fleet_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vehicle positions to minute boundaries for playback."""
    return maps.build_playback_frames(vehicle_positions(spark, data_dir))


FLEET_PLAYBACK_SQL = f"""
WITH {_VEHICLE_POINTS_CTE},
fixes AS (
    SELECT id, trip, latitude, longitude, epoch_us(report_time) AS t, {sql.slot("report_time", 60)} AS minute
    FROM points
    QUALIFY row_number() OVER (PARTITION BY id, report_time ORDER BY {sql.PATH_ORDER_DESC}) = 1),
steps AS (
    SELECT *, lead(t) OVER path AS next_t, lead(latitude) OVER path AS next_lat, lead(longitude) OVER path AS next_lon
    FROM fixes WINDOW path AS (PARTITION BY id ORDER BY t))
SELECT id, make_timestamptz(t) AS frame_time, latitude, longitude, trip, false AS interpolated
FROM fixes WHERE t % 60000000 = 0
UNION ALL
SELECT id, make_timestamptz(frame), latitude + (next_lat - latitude) * ((frame - t) / (next_t - t)),
       longitude + (next_lon - longitude) * ((frame - t) / (next_t - t)), trip, true
FROM (SELECT *, unnest([minute + 1, minute + 2]) * 60000000 AS frame FROM steps)
WHERE frame < next_t AND next_t - t <= 120000000
"""


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion layer: mean speed of moving vehicles per grid cell and hour of the day."""
    return maps.speed_grid(vehicle_positions(spark, data_dir))


SPEED_GRID_SQL = f"""
WITH {sql.REPORTS_CTE},
moving AS (
    SELECT CAST(floor(latitude * 500) AS INTEGER) AS cell_y, CAST(floor(longitude * 500) AS INTEGER) AS cell_x,
           CAST(({sql.slot("report_time", 3600)} % 24 + 24) % 24 AS INTEGER) AS hour_of_day, speed,
           avg(speed) OVER (PARTITION BY cell_y, cell_x) AS cell_mean
    FROM reports WHERE current_status = 'MOVING' AND speed BETWEEN 0 AND 60 AND {sql.HAS_POINT})
SELECT cell_y, cell_x, hour_of_day, count(*) AS n_reports, avg(speed) AS mean_speed,
       avg(speed) / nullif(any_value(cell_mean), 0) AS relative_speed
FROM moving GROUP BY ALL
"""


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of positions per grid cell, limiting map points while preserving sparse areas."""
    return maps.sample_points_by_cell(vehicle_positions(spark, data_dir))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that were within 50 metres and 15 seconds of each other, per day."""
    return proximity.vehicle_encounters(vehicle_positions(spark, data_dir))


VEHICLE_ENCOUNTERS_SQL = f"""
WITH {_VEHICLE_POINTS_CTE},
fixes AS (SELECT id, report_time, latitude, longitude, {sql.slot("report_time", 15)} AS slot FROM points),
contacts AS (
    SELECT a.id AS id_a, b.id AS id_b, least(a.report_time, b.report_time) AS time,
           1000 * {sql.km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS metres
    FROM (SELECT *, unnest([slot - 1, slot, slot + 1]) AS near_slot FROM fixes) AS a
    JOIN fixes AS b ON b.slot = a.near_slot AND a.id < b.id
    WHERE abs({sql.seconds("a.report_time", "b.report_time")}) <= 15)
SELECT id_a, id_b, {sql.day("time")} AS day, min(time) AS first_time, max(time) AS last_time,
       min(metres) AS min_distance_m
FROM contacts WHERE metres <= 50 GROUP BY 1, 2, 3
"""


def off_route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect detours: positions outside the corridor used by other runs of the same route."""
    return maps.off_route_reports(vehicle_positions(spark, data_dir))


OFF_ROUTE_REPORTS_SQL = f"""
WITH {_VEHICLE_POINTS_CTE},
cells AS (
    SELECT *, floor(latitude * 1000) AS y, floor(longitude * 1000) AS x FROM points
    WHERE route IS NOT NULL AND trip IS NOT NULL),
used AS (SELECT route, y, x FROM cells GROUP BY ALL HAVING count(DISTINCT (id, trip)) >= 3)
SELECT {sql.REPORT_KEY}, route, id, trip, latitude, longitude FROM cells
WHERE route IN (SELECT route FROM used) AND NOT EXISTS (
    SELECT 1 FROM used WHERE used.route = cells.route AND abs(used.y - cells.y) <= 1 AND abs(used.x - cells.x) <= 1)
"""
