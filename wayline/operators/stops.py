"""Stop-level and stop-to-stop metrics. The feed only provides stop IDs, so everything else is inferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.columns import all_not_null
from wayline.functions.geo import haversine_km
from wayline.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_day,
)
from wayline.operators.activity import summarize_report_bursts
from wayline.operators.ordered import SkewAwareWindow, lag_struct, running_sum
from wayline.operators.percentiles import exact_percentiles, median_points
from wayline.operators.proximity import explode_nearby_cells, grid_cell_id
from wayline.operators.reports import (
    COORDINATES,
    deduplicate_reports,
    build_ordered_paths,
    filter_valid_positions,
    with_report_time,
)
from wayline.schemas import PATH_ORDER, REPORT_KEY, STOPPED
from wayline.scratch import materialize

PLATFORM_KEY = ("route", "stop", "current_stop_sequence")


def is_stopped() -> Column:
    return F.col("current_status") == STOPPED


def halts(positions: DataFrame) -> DataFrame:
    """Return reports with a stopped status and a non-null vehicle ID, trip and stop."""
    return with_report_time(
        positions.where(is_stopped() & all_not_null("id", "trip", "stop"))
    )


def build_stop_hops(positions: DataFrame) -> DataFrame:
    """Return one row per hop, from the last stopped report at one stop to the first at the next.

    The report key, `route` and `report_time` come from the departure report; `arrival_route`
    and `arrival_time` come from the arrival report.
    """
    with_previous = build_ordered_paths(
        halts(positions), ["id", "trip"], "stop", "route"
    ).add(departure=lag_struct(*PATH_ORDER, "stop", "route"))
    return with_previous.rows.where(F.col("stop") != F.col("departure.stop")).select(
        "id",
        "trip",
        *(f"departure.{name}" for name in (*REPORT_KEY, "route", "report_time")),
        F.col("departure.stop").alias("from_stop"),
        F.col("stop").alias("to_stop"),
        F.col("route").alias("arrival_route"),
        F.col("report_time").alias("arrival_time"),
        seconds_between("departure.report_time", "report_time").alias("seconds"),
    )


def stop_to_stop_times(positions: DataFrame) -> DataFrame:
    """Compute the minimum, median and p90 travel time between consecutive stops, per route."""
    hops = build_stop_hops(positions).withColumn("route", F.col("arrival_route"))
    percentiles = {"min_seconds": 0, "median_seconds": 50, "p90_seconds": 90}
    travel_times = exact_percentiles(
        hops, ["route", "from_stop", "to_stop"], "seconds", percentiles
    )
    return travel_times.withColumnRenamed("n", "n_hops")


def stop_visits(positions: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Sessionize stopped reports into one row per vehicle visit to a stop, with its dwell time."""
    reports = with_report_time(
        positions.where(all_not_null("id", "stop", "current_status"))
    )
    with_previous = build_ordered_paths(
        reports, ["id"], "route", "trip", "stop", is_stopped().alias("is_stopped")
    ).add(before=lag_struct("is_stopped", "trip", "stop", "report_time"))
    is_same_visit = (
        F.col("before.is_stopped")
        & (F.col("before.stop") == F.col("stop"))
        & F.col("before.trip").eqNullSafe(F.col("trip"))
        & (seconds_between("before.report_time", "report_time") <= max_gap_seconds)
    )
    visits = (
        with_previous.where(F.col("is_stopped"))
        .with_columns(arrives=~F.coalesce(is_same_visit, F.lit(False)))
        .add(visit_no=running_sum(F.col("arrives").cast("int")))
    )
    arrival_aggs = (
        F.max(F.when(F.col("arrives"), F.col(name))).alias(name)
        for name in ("route", "trip", "stop")
    )
    return visits.rows.groupBy("id", "visit_no").agg(
        *arrival_aggs,
        F.min("report_time").alias("arrived"),
        F.max("report_time").alias("last_seen"),
        seconds_between(F.min("report_time"), F.max("report_time")).alias(
            "dwell_seconds"
        ),
        F.count("*").alias("n_reports"),
    )


def stop_headways(
    positions: DataFrame, revisit_seconds: int = 600, bunched_seconds: int = 120
) -> DataFrame:
    """Compute headways (time between consecutive arrivals) and passenger wait per platform and day.

    A report counts as a new arrival if the vehicle has not stopped at the platform for over `revisit_seconds`.
    `mean_wait_seconds` is the expected wait for a passenger arriving at a random time.
    """
    stopped = with_report_time(
        positions.where(is_stopped() & all_not_null("id", *PLATFORM_KEY))
    )
    previous_burst_end = F.lag("last").over(
        Window.partitionBy(*PLATFORM_KEY, "id").orderBy("slot")
    )
    arrivals = (
        summarize_report_bursts(stopped, [*PLATFORM_KEY, "id"], revisit_seconds)
        .withColumn("away_seconds", seconds_between(previous_burst_end, "first"))
        .where(F.isnull("away_seconds") | (F.col("away_seconds") > revisit_seconds))
        .select(*PLATFORM_KEY, utc_day("first").alias("day"), "first", "id")
    )
    platform_day_key = [*PLATFORM_KEY, "day"]
    with_previous = SkewAwareWindow.of(
        materialize(arrivals, "arrivals"), platform_day_key, ["first", "id"]
    ).add(before=lag_struct("first"))
    headway_micros = micros_between("before.first", "first")
    headway_seconds = headway_micros / MICROS_PER_SECOND
    total_seconds = F.sum(headway_micros) / MICROS_PER_SECOND
    return (
        with_previous.rows.where(F.isnotnull("before"))
        .groupBy(*platform_day_key)
        .agg(
            F.count("*").alias("n_headways"),
            (total_seconds / F.count("*")).alias("mean_seconds"),
            F.max(headway_seconds).alias("max_seconds"),
            F.count_if(headway_seconds < bunched_seconds).alias("n_bunched"),
            F.try_divide(
                F.sum(headway_seconds * headway_seconds), 2 * total_seconds
            ).alias("mean_wait_seconds"),
        )
    )


def route_stop_patterns(positions: DataFrame, n_patterns: int = 3) -> DataFrame:
    """Return the most common stop sequences among each route's runs.

    Stops are deduplicated within a run, so the array size depends on the route length, not the report count.
    """
    run_key = ["route", "trip", "id"]
    stop_reports = positions.where(
        all_not_null(*run_key, "stop", "current_stop_sequence")
    )
    ordered_stops = F.sort_array(
        F.collect_set(F.struct("current_stop_sequence", "stop"))
    )
    patterns = (
        stop_reports.groupBy(*run_key)
        .agg(F.array_join(ordered_stops["stop"], ">").alias("pattern"))
        .groupBy("route", "pattern")
        .agg(F.count("*").alias("n_runs"))
    )
    totals = patterns.groupBy("route").agg(F.sum("n_runs").alias("n_all"))
    rank = F.row_number().over(
        Window.partitionBy("route").orderBy(F.desc("n_runs"), "pattern")
    )
    return (
        patterns.withColumn("place", rank)
        .where(F.col("place") <= n_patterns)
        .join(totals, "route")
        .select(
            "route",
            "place",
            "pattern",
            "n_runs",
            (F.col("n_runs") / F.col("n_all")).alias("share"),
        )
    )


def _count_stopped_points(positions: DataFrame) -> DataFrame:
    """Count deduplicated stopped reports per stop, route and exact coordinates."""
    group_cols = ["stop", "route", *COORDINATES]
    stopped = filter_valid_positions(positions.where(is_stopped()), "stop")
    return deduplicate_reports(stopped, *group_cols).groupBy(*group_cols).count()


def stop_locations(positions: DataFrame) -> DataFrame:
    """Estimate each stop's location as the median position of vehicles stopped there, with the p90 spread."""
    points = materialize(_count_stopped_points(positions), "standing-points")
    centres = materialize(
        median_points(points, ["stop"], weight="count"), "stop-centres"
    )
    centre_lookup = centres.select("stop", F.struct(*COORDINATES).alias("centre"))
    distance_m = 1000 * haversine_km(
        *COORDINATES, "centre.latitude", "centre.longitude"
    )
    distances = points.join(centre_lookup, "stop").withColumn("metres", distance_m)
    spreads = exact_percentiles(
        distances, ["stop"], "metres", {"spread_m": 90}, weight="count"
    )
    route_counts = points.groupBy("stop").agg(
        F.count_distinct("route").alias("n_routes")
    )
    return (
        centres.withColumnRenamed("n", "n_reports")
        .join(spreads.drop("n"), "stop")
        .join(route_counts, "stop")
    )


def nearest_stop(positions: DataFrame, radius_m: float = 300) -> DataFrame:
    """Find the nearest stop within `radius_m`, and its distance, for each report with a valid position.

    Each stop is exploded into the grid cells its radius overlaps, so a report is only compared with
    stops joined on its own cell. Of stops with identical coordinates, only the smallest stop ID is kept.
    """
    stop_points = (
        median_points(_count_stopped_points(positions), ["stop"], weight="count")
        .groupBy(*COORDINATES)
        .agg(F.min("stop").alias("nearest_stop"))
    )
    stop_cells = explode_nearby_cells(stop_points, radius_m, cell_m=radius_m).select(
        "cell", "nearest_stop", F.struct(*COORDINATES).alias("place")
    )
    reports = filter_valid_positions(positions).select(
        *REPORT_KEY, "stop", *COORDINATES, grid_cell_id(cell_m=radius_m).alias("cell")
    )
    distance_m = 1000 * haversine_km(*COORDINATES, "place.latitude", "place.longitude")
    candidates = reports.join(
        materialize(stop_cells, "stop-cells"), "cell", "left"
    ).withColumn("distance_m", distance_m)
    match = F.when(
        F.col("distance_m") <= radius_m, F.struct("distance_m", "nearest_stop")
    )
    return (
        candidates.groupBy(*REPORT_KEY, "stop")
        .agg(F.min(match).alias("match"))
        .select(*REPORT_KEY, "stop", "match.nearest_stop", "match.distance_m")
    )
