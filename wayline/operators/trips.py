"""Paths, legs and distances.

A leg connects two consecutive points of a path. Its length is rounded to 0.01 km before summing, so
GPS jitter from a stationary vehicle adds no distance. Lengths are stored as integer hundredths of a
km, so totals do not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.geo import (
    has_valid_coordinates,
    haversine_km,
    to_hundredths,
    distance_to_km,
)
from wayline.functions.times import HOUR, report_time, seconds_between, utc_day
from wayline.operators.ordered import (
    SkewAwareWindow,
    lag_struct,
    running_count,
    running_sum,
)
from wayline.operators.reports import (
    COORDINATES,
    deduplicate_reports,
    build_ordered_paths,
    filter_valid_positions,
    path_sort_key,
)

# Legs that exceed this distance or duration are treated as feed errors rather than travel.
MAX_LEG_KM = 5
MAX_LEG_SECONDS = 300


def with_legs(paths: SkewAwareWindow, *extra_cols: str) -> SkewAwareWindow:
    """Add `before`, the previous point with its `extra_cols`, and `leg`, the distance in hundredths of a km.

    Both are null on the first point of a path.
    """
    with_previous = paths.add(before=lag_struct(*COORDINATES, *extra_cols))
    return with_previous.with_columns(leg=to_hundredths(distance_to_km("before")))


def total_km(leg_col: Column | str = "leg") -> Column:
    """Return an aggregate expression for the total leg length in kilometres, or 0 if there are no legs."""
    return F.coalesce(F.sum(leg_col), F.lit(0)) / 100


def trip_points(
    positions: DataFrame, *columns: str, trips: Sequence[str] = ()
) -> SkewAwareWindow:
    """Build one ordered path per trip across all its vehicles and days, optionally filtered to `trips`."""
    points = filter_valid_positions(positions, "trip")
    if trips:
        points = points.where(F.col("trip").isin(*trips))
    return build_ordered_paths(points, ["trip"], *COORDINATES, *columns)


def path_distances(paths: SkewAwareWindow) -> DataFrame:
    """Return `n_points` and `total_distance_km` for each path with a non-zero distance."""
    return (
        with_legs(paths)
        .rows.groupBy(*paths.keys)
        .agg(F.count("*").alias("n_points"), total_km().alias("total_distance_km"))
        .where(F.col("total_distance_km") != 0)
    )


def trip_distances(positions: DataFrame) -> DataFrame:
    return path_distances(trip_points(positions))


def trip_paths(positions: DataFrame) -> DataFrame:
    """Return one row per point, numbered from 1 within its trip."""
    numbered = trip_points(positions, "id").add(point_no=running_count())
    return numbered.rows.select("trip", "point_no", "report_time", "id", *COORDINATES)


def trip_legs(positions: DataFrame) -> DataFrame:
    """Return one row per leg, with its endpoints, length and cumulative distance."""
    legs = with_legs(trip_points(positions)).where(F.isnotnull("before"))
    return legs.add(leg_no=running_count(), so_far=running_sum("leg")).rows.select(
        "trip",
        "leg_no",
        F.col("before.latitude").alias("from_lat"),
        F.col("before.longitude").alias("from_lon"),
        F.col("latitude").alias("to_lat"),
        F.col("longitude").alias("to_lon"),
        (F.col("leg") / 100).alias("leg_km"),
        (F.col("so_far") / 100).alias("cumulative_km"),
    )


def trip_sizes(positions: DataFrame) -> DataFrame:
    """Count reports, valid points, legs, distinct points and vehicles per trip."""
    point = F.when(has_valid_coordinates(), F.struct(*COORDINATES)).alias("point")
    reports = deduplicate_reports(
        positions.where(F.isnotnull("trip")), "trip", "id", point
    )
    return reports.groupBy("trip").agg(
        F.count("*").alias("n_reports"),
        F.count("point").alias("n_points"),
        F.greatest(F.count("point") - 1, F.lit(0)).alias("n_legs"),
        F.count_distinct("point").alias("n_distinct_points"),
        F.count_distinct("id").alias("n_vehicles"),
    )


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows, ranked from 1 in `place`. Only those rows reach the unpartitioned window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def longest_trips(positions: DataFrame, n: int = 50) -> DataFrame:
    distances = trip_distances(positions).drop("n_points")
    return top_n_rows(distances, n, F.desc("total_distance_km"), "trip")


def vehicle_daily_distance(positions: DataFrame) -> DataFrame:
    """Compute total and on-trip distance per vehicle and day, excluding position jumps and long gaps."""
    paths = build_ordered_paths(
        filter_valid_positions(positions, "id"), ["id"], *COORDINATES, "trip"
    )
    legs = with_legs(paths, "report_time").rows.where(
        (F.col("leg") <= MAX_LEG_KM * 100)
        & (seconds_between("before.report_time", "report_time") <= MAX_LEG_SECONDS)
    )
    return legs.groupBy("id", utc_day("report_time").alias("day")).agg(
        F.count("*").alias("n_legs"),
        total_km().alias("distance_km"),
        total_km(F.when(F.isnotnull("trip"), F.col("leg"))).alias("on_trip_km"),
    )


def route_day_rollup(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per `route` and `day`, per route, and overall; `grain` identifies the rollup level.

    Empty input produces no rows, not even the grand total.
    """
    level = F.grouping_id()
    grain = F.when(level == 0, "route_day").when(level == 1, "route").otherwise("all")
    totals = df.rollup("route", "day").agg(grain.alias("grain"), *aggregates)
    return totals.select("grain", *totals.drop("grain").columns)


def route_distance_rollup(positions: DataFrame) -> DataFrame:
    """Compute vehicle kilometres per route and day, per route, and network-wide, excluding position jumps."""
    paths = build_ordered_paths(
        filter_valid_positions(positions, "id", "trip"),
        ["id", "trip"],
        *COORDINATES,
        "route",
    )
    runs = (
        with_legs(paths)
        .rows.where(F.col("leg") <= MAX_LEG_KM * 100)
        .groupBy("id", "trip", "route", utc_day("report_time").alias("day"))
        .agg(F.sum("leg").alias("leg"))
    )
    return route_day_rollup(
        runs,
        total_km().alias("distance_km"),
        F.count_distinct("trip").alias("n_trips"),
        F.count_distinct("id").alias("n_vehicles"),
    )


def trip_run_summary(positions: DataFrame) -> DataFrame:
    """Summarize each run (trip, vehicle and day): time range, first and last stop, distance and mean speed."""
    run_key = ["trip", "id", "day"]
    points = filter_valid_positions(positions, "id", "trip").withColumn(
        "day", utc_day(report_time())
    )
    legs = with_legs(build_ordered_paths(points, run_key, *COORDINATES, "stop")).rows
    point = F.struct(*COORDINATES)
    stop_sort_key = F.when(F.isnotnull("stop"), path_sort_key())
    runs = legs.groupBy(*run_key).agg(
        F.count("*").alias("n_points"),
        F.min("report_time").alias("start_time"),
        F.max("report_time").alias("end_time"),
        F.min_by("stop", stop_sort_key).alias("first_stop"),
        F.max_by("stop", stop_sort_key).alias("last_stop"),
        total_km().alias("distance_km"),
        F.min_by(point, path_sort_key()).alias("start"),
        F.max_by(point, path_sort_key()).alias("end"),
    )
    straight_km = haversine_km(
        "start.latitude", "start.longitude", "end.latitude", "end.longitude"
    )
    duration_hours = seconds_between("start_time", "end_time") / HOUR
    return runs.withColumns(
        {
            "straight_km": to_hundredths(straight_km) / 100,
            "mean_kmh": F.try_divide("distance_km", duration_hours),
        }
    ).drop("start", "end")
