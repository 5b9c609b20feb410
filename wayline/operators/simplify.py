"""Douglas-Peucker trajectory simplification, exact for paths of any length.

The algorithm splits a path segment at its farthest point and processes both parts independently.
Segments too long for one task are split with Spark aggregations until they fit. Short segments are
then simplified in NumPy, one Arrow batch at a time.

A looping path is repeatedly split close to one end. To handle this, splitting alternates with a peeling
step that applies all such splits at once, using the segment's two ends and the convex hull of its middle.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions import polylines
from wayline.functions.geo import METRES_PER_DEGREE
from wayline.operators.ordered import first_value, running_count
from wayline.operators.reports import (
    COORDINATES,
    build_ordered_paths,
    filter_valid_positions,
)
from wayline.scratch import materialize

_PATH = ["id", "trip"]

# A segment is keyed by the number of its first point. Adjacent segments share an endpoint.
_STRETCH = [*_PATH, "start_no"]
_POINT = ["point_no", *COORDINATES, "x", "y"]
_RESULT = [*_PATH, "point_no", *COORDINATES]

# Pickle the NumPy helpers by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(polylines)


def simplify_trajectories(
    positions: DataFrame, tolerance_m: float = 25, task_points: int = 500_000
) -> DataFrame:
    """Simplify each vehicle's trip to the points that keep it within `tolerance_m` of the full path.

    Distances are measured to the line segment, not the infinite line, and rounded to whole millimetres.
    Ties go to the earliest point. No task holds more than `task_points` points of one path.
    """
    reports = filter_valid_positions(positions, *_PATH)
    paths = build_ordered_paths(reports, _PATH, *COORDINATES).add(
        point_no=running_count(), first_latitude=first_value("latitude")
    )
    points = paths.rows.withColumns(
        {
            "x": F.col("longitude")
            * METRES_PER_DEGREE
            * F.cos(F.radians("first_latitude")),
            "y": F.col("latitude") * METRES_PER_DEGREE,
            "start_no": F.lit(1).cast("bigint"),
        }
    ).select(*_STRETCH, *_POINT)
    tolerance_mm = tolerance_m * 1000
    if reports.groupBy(*_PATH).count().where(F.col("count") > task_points).isEmpty():
        return _simplify_segments(points, tolerance_mm)
    return _simplify_long_paths(
        materialize(points, "stretches"), tolerance_mm, task_points
    )


def _distance_to_segment_mm(a: Column, b: Column) -> Column:
    """Return the distance from the row's point to the line segment between `a` and `b`."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    px, py = F.col("x") - a["x"], F.col("y") - a["y"]
    projection = F.coalesce(
        F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)
    )
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    offset_x = px - projection * dx
    offset_y = py - projection * dy
    return F.rint(F.sqrt(offset_x * offset_x + offset_y * offset_y) * 1000)


def _simplify_long_paths(
    points: DataFrame, tolerance_mm: float, task_points: int
) -> DataFrame:
    """Alternate splitting and peeling until no segment exceeds `task_points`, then simplify them all."""
    planar_point = F.struct("point_no", "x", "y")
    short_segments, retained_points = [], []
    for iteration in count():
        endpoints = materialize(
            points.groupBy(*_STRETCH)
            .agg(
                F.min(planar_point).alias("a"),
                F.max(planar_point).alias("b"),
                F.count("*").alias("n"),
            )
            .where(F.col("n") > max(task_points, 2)),
            "long-stretches",
        )
        short_segments.append(points.join(endpoints, _STRETCH, "left_anti"))
        if endpoints.isEmpty():
            break
        long_segments = points.join(endpoints, _STRETCH)
        if iteration % 2 == 0:
            points = _split(long_segments, tolerance_mm)
        else:
            simplified_ends = materialize(
                _simplify_segment_ends(long_segments, tolerance_mm, task_points),
                "peeled-ends",
            )
            retained_points.append(simplified_ends.select(*_RESULT))
            points = _get_remaining_points(long_segments, simplified_ends)
        points = materialize(points.select(*_STRETCH, *_POINT), "stretches")
    return reduce(
        DataFrame.unionByName,
        retained_points,
        _simplify_segments(reduce(DataFrame.unionByName, short_segments), tolerance_mm),
    )


def _split(long: DataFrame, tolerance_mm: float) -> DataFrame:
    """Split each segment at its farthest point, or keep only its endpoints if all points are within tolerance."""
    point_no = F.col("point_no")
    start_no = F.col("start_no")
    cut_no = F.col("cut_no")
    is_endpoint = (point_no == F.col("a.point_no")) | (point_no == F.col("b.point_no"))
    distance_mm = _distance_to_segment_mm(F.col("a"), F.col("b"))
    split_points = (
        long.where(~is_endpoint & (distance_mm > tolerance_mm))
        .groupBy(*_STRETCH)
        .agg(F.min_by(point_no, F.struct(-distance_mm, point_no)).alias("cut_no"))
    )
    segment_starts = F.array(
        F.when(F.coalesce(point_no <= cut_no, is_endpoint), start_no),
        F.when(point_no >= cut_no, cut_no),
    )
    return long.join(materialize(split_points, "cuts"), _STRETCH, "left").withColumn(
        "start_no", F.explode(F.array_compact(segment_starts))
    )


def _simplify_segment_ends(
    long: DataFrame, tolerance_mm: float, task_points: int
) -> DataFrame:
    """Simplify both ends of each segment, returning the retained points and the bounds of the remainder.

    Each end gets a third of `task_points`, as do the convex hull vertices of the middle. Segments with
    more hull vertices than that are skipped.
    """
    n_end = max(task_points // 3, 1)
    point_no = F.col("point_no")
    is_middle = point_no.between(
        F.col("a.point_no") + n_end, F.col("b.point_no") - n_end
    )

    def get_hull_vertices(block: pd.DataFrame) -> pd.DataFrame:
        return block.iloc[
            polylines.convex_hull_indices(block["x"].to_numpy(), block["y"].to_numpy())
        ]

    blocks = long.where(is_middle).select(
        *_STRETCH, "point_no", "x", "y", F.floor(point_no / n_end).alias("block")
    )
    hull_vertices = blocks.groupBy(*_STRETCH, "block").applyInPandas(
        get_hull_vertices, blocks.schema
    )
    hull_vertices = materialize(
        hull_vertices.groupBy(*_STRETCH, "x", "y").agg(
            F.min(point_no).alias("point_no")
        ),
        "corners",
    )
    eligible_segments = (
        hull_vertices.groupBy(*_STRETCH).count().where(F.col("count") <= n_end)
    )
    ends_and_hull = (
        long.where(~is_middle)
        .select(*_STRETCH, *_POINT)
        .unionByName(hull_vertices, allowMissingColumns=True)
    )

    def simplify_ends(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("point_no")
        point_numbers = segment["point_no"].to_numpy()
        line = polylines.Polyline(segment["x"].to_numpy(), segment["y"].to_numpy())
        keep_mask, first, last = line.peel(
            range(n_end, len(segment) - n_end), tolerance_mm
        )
        # To avoid duplicates, a shared endpoint is emitted only by the segment that ends there.
        keep_mask[0] &= point_numbers[0] == 1
        keep_mask[last] = False
        return segment[keep_mask].assign(
            rest_from=point_numbers[first], rest_to=point_numbers[last]
        )

    output_schema = ends_and_hull.withColumns(
        {"rest_from": point_no, "rest_to": point_no}
    ).schema
    return (
        ends_and_hull.join(eligible_segments, _STRETCH, "left_semi")
        .groupBy(*_STRETCH)
        .applyInPandas(simplify_ends, output_schema)
    )


def _get_remaining_points(long: DataFrame, simplified_ends: DataFrame) -> DataFrame:
    with_bounds = long.join(
        simplified_ends.select(*_STRETCH, "rest_from", "rest_to").distinct(),
        _STRETCH,
        "left",
    )
    is_remaining = F.coalesce(
        F.col("point_no").between(F.col("rest_from"), F.col("rest_to")), F.lit(True)
    )
    return with_bounds.where(is_remaining).withColumn(
        "start_no", F.coalesce("rest_from", "start_no")
    )


def _simplify_segments(points: DataFrame, tolerance_mm: float) -> DataFrame:
    @F.pandas_udf("array<int>")
    def get_retained_indices(xs: pd.Series, ys: pd.Series) -> pd.Series:
        sizes = xs.map(len).to_numpy()
        end_offsets = np.cumsum(sizes)
        line = polylines.Polyline(
            np.concatenate(xs.to_list()), np.concatenate(ys.to_list())
        )
        keep_mask = line.thin(end_offsets - sizes, end_offsets - 1, tolerance_mm)
        return pd.Series(
            [
                np.flatnonzero(segment_mask)
                for segment_mask in np.split(keep_mask, end_offsets[:-1])
            ]
        )

    segments = points.groupBy(*_STRETCH).agg(
        F.sort_array(F.collect_list(F.struct(*_POINT))).alias("points")
    )
    retained_points = segments.withColumn(
        "index", F.explode(get_retained_indices("points.x", "points.y"))
    )
    # To avoid duplicates, a shared endpoint is emitted only by the segment that ends there.
    return retained_points.where(
        (F.col("index") > 0) | (F.col("start_no") == 1)
    ).select(
        *_PATH,
        *(
            F.get("points", F.col("index"))[name].alias(name)
            for name in ("point_no", *COORDINATES)
        ),
    )
