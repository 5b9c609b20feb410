"""Plans that process the exported point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import distances, tables
from wayline.operators import activity, point_files
from wayline.operators.reports import COORDINATES, deduplicate_reports
from wayline.plans import sql_parts as sql
from wayline.scratch import new_scratch_path
from wayline.sources import dataset, files
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex


def point_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point files into typed rows and flag those that the distance job can use."""
    return point_files.parse_points(dataset.point_lines(spark, data_dir)).drop("line")


POINT_FILE_SCAN_SQL = f"""
WITH {sql.POINTS_CTE} SELECT *, coalesce(trip IS NOT NULL AND {sql.HAS_POINT}, false) AS usable FROM points
"""


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate point file records across repeated exports."""
    return point_files.distinct_points(point_file_scan(spark, data_dir))


DISTINCT_POINTS_SQL = f"""
WITH {sql.POINTS_CTE} SELECT trip, longitude, latitude, count, count(*) AS n_lines FROM points GROUP BY ALL
"""


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trip in the point files, with its snapshot count and first and last snapshot."""
    return point_files.distinct_trips(point_file_scan(spark, data_dir))


DISTINCT_TRIPS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT trip, count(DISTINCT snapshot_id) AS n_snapshots, min(snapshot_id) AS first_snapshot,
       max(snapshot_id) AS last_snapshot
FROM points GROUP BY trip
"""


def point_file_trip_distances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each trip's distance per point file snapshot and write it to the distance index."""
    out_dir = out_dir or new_scratch_path(spark, "point-distances")
    index = FolderIndex(spark, f"{out_dir}/distance_index")
    distances.distances_from_point_files(
        dataset.point_lines(spark, data_dir), index, out_dir
    )
    return index.read().drop(DOC_ID_COLUMN)


POINT_FILE_TRIP_DISTANCES_SQL = f"""
WITH {sql.POINTS_CTE},
legs AS ({sql.legs(
    f"SELECT * FROM points WHERE trip IS NOT NULL AND {sql.HAS_POINT}", "snapshot_id, trip", "file_name, line_no")})
SELECT snapshot_id, trip, sum(leg) / 100 AS total_distance_km FROM legs GROUP BY ALL HAVING sum(leg) > 0
"""


def point_snapshot_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact all snapshots into one table with the latest count for each trip and point."""
    return tables.merge_point_files(
        dataset.point_lines(spark, data_dir),
        out_dir or new_scratch_path(spark, "merged-points"),
    )


POINT_SNAPSHOT_COMPACTION_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT trip, longitude, latitude, first(count ORDER BY snapshot_id DESC, count DESC) AS count,
       min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
       max(snapshot_id) = (SELECT max(snapshot_id) FROM point_lines) AS is_current
FROM points WHERE points.count IS NOT NULL GROUP BY trip, longitude, latitude
"""


def point_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive snapshots, including counts lost in a restart."""
    return point_files.diff_snapshots(dataset.point_lines(spark, data_dir))


POINT_SNAPSHOT_CHANGES_SQL = f"""
WITH {sql.POINTS_CTE},
counts AS (SELECT snapshot_id, trip, longitude, latitude, max(count) AS n FROM points GROUP BY ALL),
snapshots AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS older
    FROM (SELECT DISTINCT snapshot_id FROM point_lines)),
compared AS (
    SELECT snapshots.snapshot_id, trip, longitude, latitude, max(n) FILTER (counts.snapshot_id = older) AS old_count,
           max(n) FILTER (counts.snapshot_id <> older) AS new_count
    FROM snapshots JOIN counts ON counts.snapshot_id IN (snapshots.snapshot_id, older)
    WHERE older IS NOT NULL GROUP BY ALL)
SELECT snapshot_id, trip, longitude, latitude,
       CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'dropped'
            WHEN new_count > old_count THEN 'rose' ELSE 'fell' END AS change_kind, old_count, new_count
FROM compared WHERE old_count IS DISTINCT FROM new_count
"""


def point_file_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the visit counts of the stored positions as point files and read them back.

    Empty trip IDs and NaN coordinates are read back as null.
    """
    reports = deduplicate_reports(
        dataset.vehicle_positions(spark, data_dir), "trip", *COORDINATES
    )
    exports = files.open_point_exports(
        spark, out_dir or new_scratch_path(spark, "point-export")
    )
    lines = files.read_point_lines(
        spark, exports.batch_path(exports.write(activity.visit_counts(reports)))
    )
    return point_files.parse_points(lines).select(
        *point_files.POINT_KEY, "count", "usable"
    )


POINT_FILE_EXPORT_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT nullif(trip, '') AS trip, CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude, count,
       coalesce(trip <> '' AND {sql.HAS_POINT}, false) AS usable
FROM (SELECT trip, longitude, latitude, count(*) AS count FROM reports GROUP BY ALL)
"""
