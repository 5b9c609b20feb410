"""Route shape inference from noisy vehicle trajectories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.geo import haversine_km, distance_to_km
from wayline.operators.maps import to_geojson_line_string, format_vertices
from wayline.operators.ordered import forward_fill, lag_struct
from wayline.operators.reports import (
    COORDINATES,
    build_ordered_paths,
    filter_valid_positions,
)
from wayline.operators.stops import is_stopped
from wayline.scratch import materialize

_STOP_SEQUENCE_COLUMN = "current_stop_sequence"
_LINE_KEY = ["route", "origin"]

# Minimum report count for a main-line section, as a fraction of the average section's count.
_MIN_SECTION_SHARE = 0.1


def infer_route_shapes(positions: DataFrame, spacing_m: float = 50) -> DataFrame:
    """Infer a GeoJSON LineString per route, direction and variant, with a vertex about every `spacing_m`.

    A lap is one pass along the route and ends when the stop sequence decreases. Directions are identified
    by the lap's first stop and numbered from 0 by descending `n_laps`. A section is the path leading to
    one stop. Within a section, reports are binned by distance to the stop and each bin's median becomes
    a vertex, which filters out jitter, spikes and occasional detours.

    Rare patterns are retained. Infrequently travelled sections form additional lines in their direction,
    with `variant` above 0, and laps that start mid-route form a separate direction. For a base map, filter
    on `variant` 0 and a high `lap_share` (the direction's fraction of the route's laps).
    """
    points = materialize(_with_lap_origin(positions), "laps")
    sections = materialize(_build_sections(points), "sections")

    distance_bin = F.round(1000 * distance_to_km("stop_place") / spacing_m)
    vertices = (
        points.join(sections, [*_LINE_KEY, _STOP_SEQUENCE_COLUMN, "stop"])
        .where(
            (distance_bin == 0)
            | (distance_bin * spacing_m < 1000 * F.col("length_km") - spacing_m / 2)
        )
        .groupBy(
            *_LINE_KEY,
            "variant",
            _STOP_SEQUENCE_COLUMN,
            (-distance_bin).alias("progress"),
        )
        .agg(
            F.count("*").alias("n_reports"),
            *(_approx_median(F.col(axis)).alias(axis) for axis in COORDINATES),
        )
    )
    # The collected list is bounded: one vertex per distance bin, regardless of the number of reports.
    line = F.sort_array(
        F.collect_list(F.struct(_STOP_SEQUENCE_COLUMN, "progress", *COORDINATES))
    )
    lines = vertices.groupBy(*_LINE_KEY, "variant").agg(
        line.alias("line"), F.sum("n_reports").alias("n_reports")
    )
    return (
        lines.where(F.size("line") >= 2)
        .join(_assign_directions(points), _LINE_KEY)
        .select(
            "route",
            "direction",
            "variant",
            F.col("origin.stop").alias("first_stop"),
            "n_laps",
            "lap_share",
            "n_reports",
            F.size("line").alias("n_vertices"),
            _length_km(F.col("line")).alias("length_km"),
            to_geojson_line_string(format_vertices(F.col("line"))).alias("geojson"),
        )
    )


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1_000)


def _with_lap_origin(positions: DataFrame) -> DataFrame:
    """Label each report with the `origin` (first stop) of its lap."""
    partition_keys = ["route", "id", "trip"]
    reports = filter_valid_positions(
        positions, *partition_keys, "stop", _STOP_SEQUENCE_COLUMN
    )
    with_previous = build_ordered_paths(
        reports,
        partition_keys,
        "stop",
        _STOP_SEQUENCE_COLUMN,
        *COORDINATES,
        is_stopped().alias("is_stopped"),
    ).add(before=lag_struct(_STOP_SEQUENCE_COLUMN))
    starts_lap = F.isnull("before") | (
        F.col(_STOP_SEQUENCE_COLUMN) < F.col(f"before.{_STOP_SEQUENCE_COLUMN}")
    )
    laps = with_previous.with_columns(starts_lap=starts_lap).add(
        origin=forward_fill(
            F.when(F.col("starts_lap"), F.struct(_STOP_SEQUENCE_COLUMN, "stop"))
        )
    )
    return laps.rows.select(
        *_LINE_KEY,
        "starts_lap",
        _STOP_SEQUENCE_COLUMN,
        "stop",
        *COORDINATES,
        "is_stopped",
    )


def _assign_directions(points: DataFrame) -> DataFrame:
    """Assign a zero-based `direction` to each route's origins, by descending lap count."""
    route_window = Window.partitionBy("route")
    origins = (
        points.where("starts_lap").groupBy(*_LINE_KEY).agg(F.count("*").alias("n_laps"))
    )
    return origins.withColumns(
        {
            "direction": F.row_number().over(
                route_window.orderBy(F.desc("n_laps"), "origin")
            )
            - 1,
            "lap_share": F.col("n_laps") / F.sum("n_laps").over(route_window),
        }
    )


def _build_sections(points: DataFrame) -> DataFrame:
    """Compute the `variant`, location and distance from the previous main-line stop per line, sequence and stop."""
    stop_coordinates = (
        F.coalesce(
            _approx_median(F.when(F.col("is_stopped"), F.col(axis))),
            _approx_median(F.col(axis)),
        ).alias(axis)
        for axis in COORDINATES
    )
    sections = points.groupBy(*_LINE_KEY, _STOP_SEQUENCE_COLUMN, "stop").agg(
        F.count("*").alias("n_reports"), F.struct(*stop_coordinates).alias("stop_place")
    )
    line_window = Window.partitionBy(*_LINE_KEY)
    rank_window = Window.partitionBy(*_LINE_KEY, _STOP_SEQUENCE_COLUMN).orderBy(
        F.desc("n_reports"), F.desc("stop")
    )
    ranked = sections.withColumns(
        {
            "rank": F.row_number().over(rank_window) - 1,
            "most": F.first("n_reports").over(rank_window),
        }
    )
    avg_reports = F.avg(F.when(F.col("rank") == 0, F.col("n_reports"))).over(
        line_window
    )
    variant = F.col("rank") + (F.col("most") < _MIN_SECTION_SHARE * avg_reports).cast(
        "int"
    )

    preceding_window = line_window.orderBy(
        F.col(_STOP_SEQUENCE_COLUMN).cast("bigint")
    ).rangeBetween(Window.unboundedPreceding, -1)
    previous_stop = F.last(
        F.when(F.col("variant") == 0, F.col("stop_place")), ignorenulls=True
    ).over(preceding_window)
    length_km = haversine_km(
        previous_stop["latitude"],
        previous_stop["longitude"],
        "stop_place.latitude",
        "stop_place.longitude",
    )
    return ranked.withColumn("variant", variant).select(
        *_LINE_KEY,
        "variant",
        _STOP_SEQUENCE_COLUMN,
        "stop",
        "stop_place",
        length_km.alias("length_km"),
    )


def _length_km(line: Column) -> Column:
    n_segments = F.size(line) - 1
    segment_lengths = F.zip_with(
        F.slice(line, 1, n_segments),
        F.slice(line, 2, n_segments),
        lambda a, b: haversine_km(
            a["latitude"], a["longitude"], b["latitude"], b["longitude"]
        ),
    )
    return F.aggregate(segment_lengths, F.lit(0.0), lambda acc, length: acc + length)
