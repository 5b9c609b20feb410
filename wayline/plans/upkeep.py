"""Maintenance plans for the stored tables and indexes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.jobs.quarantine import quarantine_invalid_rows
from wayline.jobs.tables import FleetTable, PositionsTable
from wayline.operators import documents, fleet, quality, repair
from wayline.operators.reports import COORDINATES, with_report_time
from wayline.plans import sql_parts as sql
from wayline.schemas import REPORT_KEY
from wayline.scratch import new_scratch_path
from wayline.sources.dataset import topic_messages, vehicle_positions
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex

DOWNSAMPLE_CUTOFF = datetime(2025, 3, 5, tzinfo=UTC)


def position_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reindex the stored positions, deduplicated and conformed to the index mapping, with deterministic IDs."""
    index = FolderIndex(spark, out_dir or new_scratch_path(spark, "position-index"))
    index.write(
        documents.to_conformed_position_documents(vehicle_positions(spark, data_dir))
    )
    indexed_df = documents.split_coordinates(index.read())
    return indexed_df.select(
        DOC_ID_COLUMN, *REPORT_KEY, *indexed_df.drop(DOC_ID_COLUMN, *REPORT_KEY).columns
    )


POSITION_DOCUMENTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT sha256(CAST(to_json({{msg_partition: msg_partition, msg_offset: msg_offset, item_pos: item_pos}}) AS VARCHAR))
           AS doc_id,
       {sql.REPORT_KEY}, make_timestamptz({sql.floor_div("epoch_us(msg_time)", 1000)} * 1000) AS timestamp, event, id,
       resource_type AS type, CASE WHEN isfinite(bearing) THEN bearing END AS bearing, current_status,
       current_stop_sequence, label, CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       CASE WHEN {sql.HAS_POINT} THEN longitude END AS point_lon,
       CASE WHEN {sql.HAS_POINT} THEN latitude END AS point_lat,
       CASE WHEN isfinite(speed) THEN speed END AS speed,
       make_timestamptz({sql.floor_div("epoch_us(updated_at)", 1000)} * 1000) AS updated_at, route, stop, trip
FROM reports
"""


def positions_daily_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the stored positions by day, merge in the topic's new reports, and return daily counts."""
    table = PositionsTable(
        spark, out_dir or new_scratch_path(spark, "positions-by-day")
    )
    table.insert(vehicle_positions(spark, data_dir), load_id="stored")
    table.load_messages(topic_messages(spark, data_dir), load_id="topic")
    return table.day_totals(load_id="topic")


POSITIONS_DAILY_LOAD_SQL = f"""
WITH {sql.REPORTS_CTE}, {sql.CHANGES_CTE}
SELECT {sql.day("report_time")} AS day, count(*) AS n_rows, count(*) FILTER (is_new) AS n_new,
       count(DISTINCT id) AS n_vehicles
FROM (SELECT report_time, id, false AS is_new FROM reports
      UNION ALL SELECT report_time, id, true FROM topic_reports ANTI JOIN reports USING ({sql.REPORT_KEY}))
GROUP BY 1
"""


def fleet_state_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fleet state table from the stored positions, then apply the topic's changes to it."""
    table = FleetTable(spark, out_dir or new_scratch_path(spark, "fleet-table"))
    table.apply_positions(vehicle_positions(spark, data_dir))
    table.apply_messages(topic_messages(spark, data_dir))
    return table.read()


FLEET_STATE_MERGE_SQL = f"""
WITH {sql.REPORTS_CTE}, {sql.CHANGES_CTE},
both_sources AS (
    SELECT *, report_time AS as_of, 'stored' AS source, false AS is_removal FROM reports
    UNION ALL BY NAME
    SELECT *, CASE WHEN event = 'remove' THEN msg_time ELSE report_time END AS as_of, 'topic' AS source,
           event = 'remove' AS is_removal
    FROM changes)
SELECT id, as_of, source, label, current_status, latitude, longitude, route, stop, trip FROM both_sources
WHERE id IS NOT NULL
QUALIFY NOT is_removal AND row_number() OVER (
    PARTITION BY id ORDER BY as_of DESC, source DESC, msg_partition DESC, msg_offset DESC, item_pos DESC) = 1
"""


def report_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each report's first delivery, dropping duplicates caused by redeliveries and snapshots."""
    table = BatchFolder(spark, out_dir or new_scratch_path(spark, "first-deliveries"))
    return table.replace(
        quality.first_deliveries(vehicle_positions(spark, data_dir))
    ).select(
        *REPORT_KEY,
        "msg_time",
        "event",
        "id",
        "updated_at",
        *COORDINATES,
        "trip",
        "n_deliveries",
        "conflicting",
    )


REPORT_DEDUP_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT {sql.REPORT_KEY}, msg_time, event, id, updated_at, latitude, longitude, trip,
       count(*) OVER copies AS n_deliveries, count(DISTINCT (latitude, longitude)) OVER copies > 1 AS conflicting
FROM reports
WINDOW copies AS (PARTITION BY id, updated_at, CASE WHEN id IS NULL OR updated_at IS NULL THEN ({sql.REPORT_KEY}) END)
QUALIFY row_number() OVER (copies ORDER BY msg_time, {sql.REPORT_KEY}) = 1
"""


def vehicle_assignment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each vehicle's route and trip assignment history with validity intervals (SCD Type 2)."""
    table = BatchFolder(spark, out_dir or new_scratch_path(spark, "assignments"))
    return table.replace(
        fleet.build_assignment_history(vehicle_positions(spark, data_dir))
    )


VEHICLE_ASSIGNMENT_HISTORY_SQL = f"""
WITH {sql.REPORTS_CTE},
flagged AS (
    SELECT *, [route, trip] IS DISTINCT FROM lag([route, trip]) OVER path AS is_new
    FROM reports WHERE id IS NOT NULL WINDOW path AS (PARTITION BY id ORDER BY {sql.PATH_ORDER})),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY {sql.PATH_ORDER}) AS version_no FROM flagged)
SELECT id, version_no, route, trip, min(report_time) AS valid_from,
       lead(min(report_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_reports
FROM numbered GROUP BY id, version_no, route, trip
"""


def positions_downsample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = DOWNSAMPLE_CUTOFF,
) -> DataFrame:
    """Write the positions, downsampling those before `cutoff` to one point per vehicle, trip and minute."""
    table = BatchFolder(spark, out_dir or new_scratch_path(spark, "thinned-positions"))
    downsampled_df = table.replace(
        quality.downsample_history(vehicle_positions(spark, data_dir), cutoff)
    )
    return with_report_time(downsampled_df).select(
        *REPORT_KEY, "id", "trip", "report_time", *COORDINATES
    )


POSITIONS_DOWNSAMPLE_SQL = f"""
WITH {sql.REPORTS_CTE},
aged AS (SELECT *, msg_time < TIMESTAMPTZ '2025-03-05 00:00:00+00' AS is_old FROM reports)
SELECT {sql.REPORT_KEY}, id, trip, report_time, latitude, longitude FROM aged
WHERE NOT is_old OR (id IS NOT NULL AND {sql.HAS_POINT})
QUALIFY NOT is_old OR row_number() OVER (
    PARTITION BY is_old, id, trip, {sql.slot("report_time", 60)} ORDER BY {sql.PATH_ORDER_DESC}) = 1
"""


def position_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid positions, quarantine invalid ones, and count each defect per route and day."""
    flagged_df = quality.flag_defects(vehicle_positions(spark, data_dir))
    result = quarantine_invalid_rows(
        flagged_df,
        F.size("defects") > 0,
        out_dir or new_scratch_path(spark, "inspected-positions"),
    )
    return quality.count_defects(result.accepted.union(result.quarantined))


POSITION_QUALITY_SQL = f"""
WITH inspected AS (
    SELECT *, coalesce(isnan(latitude), true) OR coalesce(isnan(longitude), true) AS no_point,
           NOT no_point AND NOT ({sql.HAS_POINT}) AS out_of_range,
           coalesce(latitude = 0 AND longitude = 0, false) AS zero_point, coalesce(id, '') = '' AS no_vehicle,
           coalesce(trip, '') = '' AS no_trip, updated_at IS NULL AS no_clock,
           coalesce({sql.seconds("msg_time", "updated_at")} > 600, false) AS ahead,
           coalesce({sql.seconds("updated_at", "msg_time")} > 600, false) AS late
    FROM (SELECT *, count(*) AS n_copies FROM vehicle_positions GROUP BY ALL))
SELECT route, {sql.day("msg_time")} AS day, count(*) AS n_rows, CAST(sum(n_copies - 1) AS BIGINT) AS n_repeats,
       count(*) FILTER (no_point) AS n_no_point, count(*) FILTER (out_of_range) AS n_out_of_range,
       count(*) FILTER (zero_point) AS n_zero_point, count(*) FILTER (no_vehicle) AS n_no_vehicle,
       count(*) FILTER (no_trip) AS n_no_trip, count(*) FILTER (no_clock) AS n_no_clock,
       count(*) FILTER (ahead) AS n_ahead, count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT (no_point OR out_of_range OR zero_point OR no_vehicle OR no_trip OR no_clock
                             OR ahead OR late)) AS n_clean
FROM inspected GROUP BY 1, 2
"""


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the latency from vehicle timestamp to message time, per route and hour."""
    return quality.feed_latency(vehicle_positions(spark, data_dir))


FEED_LATENCY_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT route, {sql.epoch_to_timestamp(f"{sql.slot('msg_time', 3600)} * 3600")} AS hour_start, count(*) AS n_reports,
       {sql.nearest_rank_percentile("delay", 50)} AS p50_ms, {sql.nearest_rank_percentile("delay", 95)} AS p95_ms, max(delay) AS max_ms
FROM (SELECT *, {sql.floor_div("epoch_us(msg_time) - epoch_us(updated_at)", 1000)} AS delay FROM reports)
WHERE event = 'update' AND updated_at IS NOT NULL GROUP BY 1, 2
"""


def positions_gap_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the positions with missing routes, trips and coordinates imputed from neighbouring reports."""
    table = BatchFolder(spark, out_dir or new_scratch_path(spark, "repaired-positions"))
    filled_df = table.replace(repair.fill_gaps(vehicle_positions(spark, data_dir)))
    return filled_df.select(
        *REPORT_KEY,
        "id",
        "route",
        "trip",
        "latitude",
        "longitude",
        *repair.FILL_FLAG_COLUMNS,
    )


def _nearest_value_exprs(alias_prefix: str, value: str, condition: str) -> str:
    candidate_expr = f"CASE WHEN id IS NOT NULL AND {condition} THEN {{'t': epoch_us(report_time), 'v': {value}}} END"
    return f"""last_value({candidate_expr} IGNORE NULLS) OVER back AS {alias_prefix}0,
           first_value({candidate_expr} IGNORE NULLS) OVER ahead AS {alias_prefix}1"""


POSITIONS_GAP_FILL_SQL = f"""
WITH {sql.REPORTS_CTE},
flanked AS (
    SELECT *, coalesce({sql.HAS_POINT}, false) AS usable, {_nearest_value_exprs("r", "route", "route IS NOT NULL")},
           {_nearest_value_exprs("t", "trip", "trip IS NOT NULL")}, {_nearest_value_exprs("p", "[latitude, longitude]", sql.HAS_POINT)}
    FROM reports
    WINDOW back AS (PARTITION BY id ORDER BY {sql.PATH_ORDER} ROWS UNBOUNDED PRECEDING),
           ahead AS (PARTITION BY id ORDER BY {sql.PATH_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
judged AS (
    SELECT *, coalesce(route IS NULL AND r0.v = r1.v AND r1.t - r0.t <= 120e6, false) AS route_filled,
           coalesce(trip IS NULL AND t0.v = t1.v AND t1.t - t0.t <= 120e6, false) AS trip_filled,
           coalesce(NOT usable AND p1.t - p0.t <= 120e6, false) AS point_filled,
           coalesce((epoch_us(report_time) - p0.t) / nullif(p1.t - p0.t, 0), 0) AS share
    FROM flanked)
SELECT {sql.REPORT_KEY}, id, if(route_filled, r0.v, route) AS route, if(trip_filled, t0.v, trip) AS trip,
       CASE WHEN usable THEN latitude WHEN point_filled THEN p0.v[1] + share * (p1.v[1] - p0.v[1]) END AS latitude,
       CASE WHEN usable THEN longitude WHEN point_filled THEN p0.v[2] + share * (p1.v[2] - p0.v[2]) END AS longitude,
       route_filled, trip_filled, point_filled
FROM judged
"""
