"""Map layers and spatial filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.geo import MAX_TILE_LATITUDE, grid_cell, in_polygon, web_tile
from wayline.functions.times import (
    MINUTE,
    hour_of_day,
    micros_between,
    seconds_between,
    time_bucket_index,
    utc_day,
)
from wayline.operators.ordered import lead_struct
from wayline.operators.reports import (
    COORDINATES,
    deduplicate_reports,
    build_ordered_paths,
    filter_valid_positions,
    path_sort_key,
    with_report_time,
)
from wayline.schemas import MOVING, REPORT_KEY
from wayline.scratch import materialize

TRAJECTORY_KEY = ("id", "trip", "day")
CELL_KEY = ("cell_y", "cell_x")

# Maximum valid speed in metres per second. Higher values are sensor codes, not measurements.
MAX_SPEED = 60

# Zoom levels aggregated per shuffle when building the tile pyramid bottom-up.
_ZOOMS_PER_TIER = 5


def is_moving_at_valid_speed() -> Column:
    return (F.col("current_status") == MOVING) & F.col("speed").between(0, MAX_SPEED)


def format_vertices(points: Column) -> Column:
    """Format an array of structs with `longitude` and `latitude` as `[lon,lat],[lon,lat],...`."""
    pairs_json = F.to_json(
        F.transform(points, lambda p: F.array(p["longitude"], p["latitude"]))
    )
    return F.substr(pairs_json, F.lit(2), F.length(pairs_json) - 2)


def to_geojson_line_string(vertices: Column) -> Column:
    """Wrap the output of `format_vertices` in a GeoJSON LineString."""
    return F.concat(
        F.lit('{"type":"LineString","coordinates":['), vertices, F.lit("]}")
    )


def trajectories(positions: DataFrame) -> DataFrame:
    """Build a GeoJSON LineString and its extent for each vehicle, trip and day with at least two points.

    Very long trajectories are sorted and serialized in parallel chunks. Only the serialized text
    is shuffled to a single task, which is unavoidable because the result is a single value.
    """
    points = filter_valid_positions(positions, "id").withColumn(
        "day", utc_day("report_time")
    )
    paths = build_ordered_paths(points, TRAJECTORY_KEY, *COORDINATES)
    min_columns = {
        "start_time": "report_time",
        "min_lon": "longitude",
        "min_lat": "latitude",
    }
    max_columns = {
        "end_time": "report_time",
        "max_lon": "longitude",
        "max_lat": "latitude",
    }
    sorted_points = F.sort_array(
        F.collect_list(F.struct(path_sort_key().alias("place"), *COORDINATES))
    )
    chunks = paths.pieces.groupBy(*paths.piece_keys).agg(
        F.count("*").alias("n_points"),
        *(F.min(source).alias(name) for name, source in min_columns.items()),
        *(F.max(source).alias(name) for name, source in max_columns.items()),
        F.min(path_sort_key()).alias("place"),
        format_vertices(sorted_points).alias("vertices"),
    )
    chunk_vertices = F.sort_array(F.collect_list(F.struct("place", "vertices")))[
        "vertices"
    ]
    lines = chunks.groupBy(*TRAJECTORY_KEY).agg(
        F.sum("n_points").alias("n_points"),
        *(F.min(name).alias(name) for name in min_columns),
        *(F.max(name).alias(name) for name in max_columns),
        to_geojson_line_string(F.array_join(chunk_vertices, ",")).alias("geojson"),
    )
    extent = ("start_time", "end_time", "min_lon", "min_lat", "max_lon", "max_lat")
    return lines.where(F.col("n_points") >= 2).select(
        *TRAJECTORY_KEY, "n_points", *extent, "geojson"
    )


def _roll_up_tiles(tiles: DataFrame, levels: Column) -> DataFrame:
    """Map per-vehicle totals to the ancestor tile `levels` up, halving the tile indices at each level."""
    return tiles.withColumn("_up", levels).withColumns(
        {
            "zoom": F.col("zoom") - F.col("_up"),
            "tile_x": F.call_function("shiftright", F.col("tile_x"), F.col("_up")),
            "tile_y": F.call_function("shiftright", F.col("tile_y"), F.col("_up")),
        }
    )


def build_tile_pyramid(positions: DataFrame, max_zoom: int = 18) -> DataFrame:
    """Compute the report count, vehicle count and centroid of each non-empty tile from zoom 0 to `max_zoom`.

    Totals stay grouped by vehicle until the final aggregation, which keeps vehicle counts exact
    and spreads the single zoom 0 tile across many tasks. Coarser levels are rolled up from finer
    ones rather than recomputed from the reports.
    """
    tile_key = ["zoom", "tile_x", "tile_y"]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_reports", *COORDINATES)]
    in_bounds = filter_valid_positions(positions).where(
        F.abs("latitude") <= MAX_TILE_LATITUDE
    )
    tier_input = deduplicate_reports(in_bounds, "id", *COORDINATES).withColumns(
        {"zoom": F.lit(max_zoom), **web_tile(max_zoom), "n_reports": F.lit(1)}
    )
    tiers = []
    for zoom in range(max_zoom, -1, -_ZOOMS_PER_TIER):
        vehicle_totals = tier_input.groupBy(*tile_key, "id").agg(*sum_exprs)
        levels = F.lit(list(range(min(_ZOOMS_PER_TIER, zoom + 1))))
        tiers.append(_roll_up_tiles(vehicle_totals, F.explode(levels)))
        tier_input = _roll_up_tiles(vehicle_totals, F.lit(_ZOOMS_PER_TIER))
    return (
        reduce(DataFrame.unionByName, tiers)
        .groupBy(*tile_key)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.count_distinct("id").alias("n_vehicles"),
            (F.sum("latitude") / F.sum("n_reports")).alias("mean_lat"),
            (F.sum("longitude") / F.sum("n_reports")).alias("mean_lon"),
        )
    )


def search_area(
    positions: DataFrame,
    polygon: Sequence[tuple[float, float]],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return each vehicle and trip inside `polygon` during [`start`, `end`), with its last matching point."""
    in_range = (F.col("report_time") >= F.lit(start)) & (
        F.col("report_time") < F.lit(end)
    )
    matching_reports = with_report_time(positions).where(in_range & in_polygon(polygon))
    last_point = F.max_by(F.struct(*COORDINATES), path_sort_key())
    return (
        deduplicate_reports(matching_reports, "id", "trip", "report_time", *COORDINATES)
        .groupBy("id", "trip")
        .agg(
            F.count("*").alias("n_reports"),
            F.min("report_time").alias("first_time"),
            F.max("report_time").alias("last_time"),
            *(last_point[axis].alias(axis) for axis in COORDINATES),
        )
    )


def build_playback_frames(
    positions: DataFrame, frame_seconds: int = MINUTE, max_gap_seconds: int = 120
) -> DataFrame:
    """Resample each vehicle's position at every multiple of `frame_seconds` for playback.

    Positions are linearly interpolated between reports at most `max_gap_seconds` apart. No frames
    are emitted within longer gaps.
    """
    paths = build_ordered_paths(
        filter_valid_positions(positions, "id"), ["id"], *COORDINATES, "trip"
    )
    last_per_timestamp = paths.add(after=lead_struct("report_time")).where(
        ~F.col("after.report_time").eqNullSafe(F.col("report_time"))
    )
    segments = last_per_timestamp.add(to=lead_struct("report_time", *COORDINATES)).rows
    start = F.col("report_time")
    end = F.col("to.report_time")
    frame_time = F.col("frame_time")
    effective_end = F.when(
        seconds_between(start, end) <= max_gap_seconds, end
    ).otherwise(start)
    buckets = F.sequence(
        time_bucket_index(start, frame_seconds),
        time_bucket_index(effective_end, frame_seconds),
    )
    frames = (
        segments.withColumn("slot", F.explode(buckets))
        .withColumn("frame_time", F.timestamp_seconds(F.col("slot") * frame_seconds))
        .where((frame_time == start) | ((frame_time > start) & (frame_time < end)))
    )
    fraction = micros_between(start, frame_time) / micros_between(start, end)
    interpolated_coords = (
        F.when(frame_time == start, F.col(axis))
        .otherwise(F.col(axis) + (F.col(f"to.{axis}") - F.col(axis)) * fraction)
        .alias(axis)
        for axis in COORDINATES
    )
    return frames.select(
        "id",
        frame_time,
        *interpolated_coords,
        "trip",
        (frame_time != start).alias("interpolated"),
    )


def speed_grid(positions: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Compute the mean speed of moving vehicles per cell and hour of day, and its ratio to the cell mean."""
    moving = filter_valid_positions(
        positions.where(is_moving_at_valid_speed())
    ).withColumns(
        {**grid_cell(cells_per_degree), "hour_of_day": hour_of_day("report_time")}
    )
    hourly_totals = (
        deduplicate_reports(moving, *CELL_KEY, "hour_of_day", "speed")
        .groupBy(*CELL_KEY, "hour_of_day")
        .agg(F.count("*").alias("n_reports"), F.sum("speed").alias("total"))
    )
    cell_window = Window.partitionBy(*CELL_KEY)
    hourly_mean = F.col("total") / F.col("n_reports")
    cell_mean = F.sum("total").over(cell_window) / F.sum("n_reports").over(cell_window)
    return hourly_totals.withColumns(
        {
            "mean_speed": hourly_mean,
            "relative_speed": F.try_divide(hourly_mean, cell_mean),
        }
    ).drop("total")


def sample_points_by_cell(
    positions: DataFrame, per_cell: int = 100, cells_per_degree: int = 100
) -> DataFrame:
    """Sample up to `per_cell` reports from each cell, with a `weight` that restores the cell's density.

    Selecting the reports with the lowest key hashes makes the sample deterministic. Each task
    keeps only its top `per_cell` rows for each cell before the shuffle.
    """
    reports = deduplicate_reports(
        filter_valid_positions(positions), *COORDINATES
    ).withColumns(grid_cell(cells_per_degree))
    sample_window = Window.partitionBy(*CELL_KEY).orderBy(
        F.xxhash64(*REPORT_KEY), *REPORT_KEY
    )
    sampled = reports.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= per_cell
    )
    weights = reports.groupBy(*CELL_KEY).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_cell))).alias("weight")
    )
    return sampled.join(weights, list(CELL_KEY)).select(
        *REPORT_KEY, *CELL_KEY, *COORDINATES, "weight"
    )


def with_off_route_flag(
    points: DataFrame, cells_per_degree: int = 1_000, min_runs: int = 3
) -> DataFrame:
    """Add `is_off_route` to `points` with valid coordinates. It is null if the route has no corridor yet.

    A route's corridor consists of the cells visited by at least `min_runs` runs, plus their neighbours.
    """
    gridded_points = points.withColumns(grid_cell(cells_per_degree))
    route_cells = (
        gridded_points.groupBy("route", *CELL_KEY)
        .agg(F.count_distinct("id", "trip").alias("n_runs"))
        .where(F.col("n_runs") >= min_runs)
    )
    for axis in CELL_KEY:
        route_cells = route_cells.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    corridor = materialize(
        route_cells.select("route", *CELL_KEY).distinct(), "corridor"
    )
    routes = corridor.select("route").distinct()
    return (
        gridded_points.join(
            corridor.withColumn("is_inside", F.lit(True)), ["route", *CELL_KEY], "left"
        )
        .join(routes.withColumn("has_corridor", F.lit(True)), "route", "left")
        .select(
            *points.columns,
            F.when(F.col("has_corridor"), F.isnull("is_inside")).alias("is_off_route"),
        )
    )


def off_route_reports(positions: DataFrame) -> DataFrame:
    """Return the reports outside their route's corridor, which indicate detours."""
    run_key = ("route", "id", "trip")
    flagged = with_off_route_flag(
        filter_valid_positions(positions, *run_key).select(
            *REPORT_KEY, *run_key, *COORDINATES
        )
    )
    return deduplicate_reports(flagged.where("is_off_route"), *run_key, *COORDINATES)
