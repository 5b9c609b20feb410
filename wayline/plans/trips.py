"""Plans that compute paths and distances from the stored positions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import DAY
from wayline.jobs.distances import DistanceTable
from wayline.operators import activity, quality, trips
from wayline.operators.reports import COORDINATES, deduplicate_reports
from wayline.plans import sql_parts as sql
from wayline.scratch import new_scratch_path
from wayline.sources.dataset import vehicle_positions

LOAD_BOUNDARIES = (datetime(2025, 3, 4, tzinfo=UTC), datetime(2025, 3, 5, tzinfo=UTC))

_TRIP_POINTS_QUERY = f"SELECT * FROM reports WHERE trip IS NOT NULL AND {sql.HAS_POINT}"
_VEHICLE_POINTS_QUERY = (
    f"SELECT * FROM reports WHERE id IS NOT NULL AND {sql.HAS_POINT}"
)
_RUN_POINTS_QUERY = f"SELECT *, {sql.day('report_time')} AS day FROM ({_TRIP_POINTS_QUERY}) WHERE id IS NOT NULL"
_TRIP_LEGS_CTE = f"{sql.REPORTS_CTE}, legs AS ({sql.legs(_TRIP_POINTS_QUERY, 'trip')})"


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per trip and exact coordinate pair."""
    return activity.visit_counts(
        deduplicate_reports(vehicle_positions(spark, data_dir), "trip", *COORDINATES)
    )


VISIT_COUNTS_SQL = f"WITH {sql.REPORTS_CTE} SELECT trip, longitude, latitude, count(*) AS count FROM reports GROUP BY ALL"


def trip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's points, numbered in event-time order."""
    return trips.trip_paths(vehicle_positions(spark, data_dir))


TRIP_PATHS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT trip, row_number() OVER (PARTITION BY trip ORDER BY {sql.PATH_ORDER}) AS point_no, report_time, id,
       latitude, longitude
FROM ({_TRIP_POINTS_QUERY})
"""


def trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs between consecutive points of each trip, with cumulative distance."""
    return trips.trip_legs(vehicle_positions(spark, data_dir))


TRIP_LEGS_SQL = f"""
WITH {_TRIP_LEGS_CTE}
SELECT trip, row_number() OVER path AS leg_no, from_lat, from_lon, latitude AS to_lat, longitude AS to_lon,
       leg / 100 AS leg_km, sum(leg) OVER path / 100 AS cumulative_km
FROM legs WHERE leg IS NOT NULL WINDOW path AS (PARTITION BY trip ORDER BY {sql.PATH_ORDER})
"""


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres travelled per trip, excluding trips with zero distance."""
    return trips.trip_distances(vehicle_positions(spark, data_dir)).drop("n_points")


TRIP_DISTANCES_SQL = f"""
WITH {_TRIP_LEGS_CTE} SELECT trip, sum(leg) / 100 AS total_distance_km FROM legs GROUP BY trip HAVING sum(leg) > 0
"""


def trip_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, valid points, legs and vehicles per trip."""
    return trips.trip_sizes(vehicle_positions(spark, data_dir))


TRIP_SIZES_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT trip, count(*) AS n_reports, count(*) FILTER ({sql.HAS_POINT}) AS n_points, greatest(n_points - 1, 0) AS n_legs,
       count(DISTINCT (latitude, longitude)) FILTER ({sql.HAS_POINT}) AS n_distinct_points,
       count(DISTINCT id) AS n_vehicles
FROM reports WHERE trip IS NOT NULL GROUP BY trip
"""


def longest_trips(spark: SparkSession, data_dir: str, *, n: int = 50) -> DataFrame:
    """Return the top `n` trips by distance."""
    return trips.longest_trips(vehicle_positions(spark, data_dir), n)


LONGEST_TRIPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_distance_km DESC, trip) AS INTEGER) AS place, *
FROM ({TRIP_DISTANCES_SQL}) QUALIFY place <= 50
"""


def trip_distances_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Load positions in batches split at `boundaries` and return each batch's upserts to the distance table."""
    table = DistanceTable(
        spark, out_dir or new_scratch_path(spark, "distance-table"), slice_seconds=DAY
    )
    positions_df = vehicle_positions(spark, data_dir)
    for load_no, (start, end) in enumerate(
        zip([None, *boundaries], [*boundaries, None]), start=1
    ):
        batch_df = (
            positions_df
            if start is None
            else positions_df.where(F.col("msg_time") >= F.lit(start))
        )
        table.load(
            batch_df if end is None else batch_df.where(F.col("msg_time") < F.lit(end)),
            load_no,
        )
    return table.upserts()


TRIP_DISTANCES_INCREMENTAL_SQL = f"""
WITH {sql.REPORTS_CTE},
loaded AS (
    SELECT *, 1 + CAST(msg_time >= TIMESTAMPTZ '2025-03-04 00:00:00+00' AS INTEGER)
                + CAST(msg_time >= TIMESTAMPTZ '2025-03-05 00:00:00+00' AS INTEGER) AS own_load
    FROM ({_TRIP_POINTS_QUERY})),
legs AS ({sql.legs("SELECT *, CAST(unnest(range(own_load, 4)) AS INTEGER) AS load_no FROM loaded", "load_no, trip")})
SELECT load_no, trip, CASE WHEN min(own_load) = load_no THEN 'insert' ELSE 'update' END AS action,
       count(*) AS n_points, coalesce(sum(leg), 0) / 100 AS total_distance_km
FROM legs GROUP BY load_no, trip HAVING max(own_load) = load_no
"""


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and on-trip distance per vehicle and day."""
    return trips.vehicle_daily_distance(vehicle_positions(spark, data_dir))


VEHICLE_DAILY_DISTANCE_SQL = f"""
WITH {sql.REPORTS_CTE}, legs AS ({sql.legs(_VEHICLE_POINTS_QUERY, "id")})
SELECT id, {sql.day("report_time")} AS day, count(*) AS n_legs, sum(leg) / 100 AS distance_km,
       coalesce(sum(leg) FILTER (trip IS NOT NULL), 0) / 100 AS on_trip_km
FROM legs WHERE leg <= 500 AND {sql.seconds("from_time", "report_time")} <= 300 GROUP BY 1, 2
"""


def route_distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vehicle kilometres by route and day, with route subtotals and a grand total."""
    return trips.route_distance_rollup(vehicle_positions(spark, data_dir))


ROUTE_DISTANCE_ROLLUP_SQL = f"""
WITH {sql.REPORTS_CTE}, legs AS ({sql.legs(_RUN_POINTS_QUERY, "id, trip")})
SELECT CASE grouping(route, day) WHEN 0 THEN 'route_day' WHEN 1 THEN 'route' ELSE 'all' END AS grain, route, day,
       sum(leg) / 100 AS distance_km, count(DISTINCT trip) AS n_trips, count(DISTINCT id) AS n_vehicles
FROM legs WHERE leg <= 500 GROUP BY ROLLUP (route, day) HAVING count(*) > 0
"""


def trip_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip run: start and end times, first and last stops, distance and mean speed."""
    return trips.trip_run_summary(vehicle_positions(spark, data_dir))


TRIP_RUN_SUMMARY_SQL = f"""
WITH {sql.REPORTS_CTE}, legs AS ({sql.legs(_RUN_POINTS_QUERY, "trip, id, day")}),
runs AS (
    SELECT trip, id, day, count(*) AS n_points, min(report_time) AS start_time, max(report_time) AS end_time,
           first(stop ORDER BY {sql.PATH_ORDER}) FILTER (stop IS NOT NULL) AS first_stop,
           last(stop ORDER BY {sql.PATH_ORDER}) FILTER (stop IS NOT NULL) AS last_stop,
           coalesce(sum(leg), 0) / 100 AS distance_km,
           list(latitude ORDER BY {sql.PATH_ORDER}) AS lats, list(longitude ORDER BY {sql.PATH_ORDER}) AS lons
    FROM legs GROUP BY ALL)
SELECT * EXCLUDE (lats, lons),
       {sql.to_hundredths(sql.km("lats[1]", "lons[1]", "lats[-1]", "lons[-1]"))} / 100 AS straight_km,
       distance_km / nullif({sql.seconds("start_time", "end_time")} / 3600, 0) AS mean_kmh
FROM runs
"""


def _spike_flags_cte(points_query: str, partition_by: str) -> str:
    return f"""marked AS (
    SELECT *, coalesce(km_in > 0.1 + 0.06 * {sql.seconds("time_before", "report_time")}
                       AND km_out > 0.1 + 0.06 * {sql.seconds("report_time", "time_after")}, false) AS is_spike
    FROM (
        SELECT *, lag(report_time) OVER path AS time_before, lead(report_time) OVER path AS time_after,
               {sql.km("lag(latitude) OVER path", "lag(longitude) OVER path")} AS km_in,
               {sql.km("lead(latitude) OVER path", "lead(longitude) OVER path")} AS km_out
        FROM ({points_query}) WINDOW path AS (PARTITION BY {partition_by} ORDER BY {sql.PATH_ORDER})))"""


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS spikes: single points implausibly far from both the vehicle's previous and next points."""
    return quality.gps_spikes(vehicle_positions(spark, data_dir))


GPS_SPIKES_SQL = f"""
WITH {sql.REPORTS_CTE}, {_spike_flags_cte(_VEHICLE_POINTS_QUERY, "id")}
SELECT {sql.REPORT_KEY}, id, report_time, latitude, longitude, km_in, km_out FROM marked WHERE is_spike
"""


def despiked_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance per vehicle and trip before and after removing GPS spikes."""
    return quality.despiked_distances(vehicle_positions(spark, data_dir))


DESPIKED_TRIP_DISTANCES_SQL = f"""
WITH {sql.REPORTS_CTE}, {_spike_flags_cte(_RUN_POINTS_QUERY, "id, trip")},
raw AS (
    SELECT id, trip, count(*) FILTER (is_spike) AS n_spikes, coalesce(sum({sql.to_hundredths("km_in")}), 0) / 100 AS raw_km
    FROM marked GROUP BY ALL),
clean AS (
    SELECT id, trip, coalesce(sum(leg), 0) / 100 AS clean_km
    FROM ({sql.legs("SELECT * FROM marked WHERE NOT is_spike", "id, trip")}) GROUP BY ALL)
SELECT * FROM raw JOIN clean USING (id, trip)
"""
