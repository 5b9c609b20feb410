"""Compute trip distances incrementally from mergeable partial aggregates.

Each trip's path is split into time slices. A slice summary stores the distance within the slice and
its start and end points. The trip total also adds the legs between consecutive slices. A new point,
however late it arrives, changes only the summary of its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import haversine_km, to_hundredths
from wayline.functions.times import time_bucket_index
from wayline.operators.ordered import SkewAwareWindow, lag_struct
from wayline.operators.reports import (
    COORDINATES,
    build_ordered_paths,
    filter_valid_positions,
    path_sort_key,
)
from wayline.operators.trips import total_km, with_legs
from wayline.schemas import PATH_ORDER

SLICE_SUMMARY_SCHEMA = """
    trip string, slice bigint, n_points bigint, inner_legs bigint, last_time timestamp,
    start struct<latitude: double, longitude: double>, end struct<latitude: double, longitude: double>
"""


def assign_time_slices(positions: DataFrame, slice_seconds: int) -> DataFrame:
    """Return the valid trip points with their time `slice` index."""
    return filter_valid_positions(positions, "trip").select(
        "trip",
        time_bucket_index("report_time", slice_seconds).alias("slice"),
        *PATH_ORDER,
        *COORDINATES,
    )


def summarize_slices(points: DataFrame) -> DataFrame:
    """Aggregate `points` into one `SLICE_SUMMARY_SCHEMA` row per trip and slice. Requires all points of each slice."""
    point = F.struct(*COORDINATES)
    legs = with_legs(build_ordered_paths(points, ["trip", "slice"], *COORDINATES)).rows
    return legs.groupBy("trip", "slice").agg(
        F.count("*").alias("n_points"),
        F.coalesce(F.sum("leg"), F.lit(0)).alias("inner_legs"),
        F.max("report_time").alias("last_time"),
        F.min_by(point, path_sort_key()).alias("start"),
        F.max_by(point, path_sort_key()).alias("end"),
    )


def merge_slice_summaries(summaries: DataFrame) -> DataFrame:
    """Compute `n_points`, `last_time` and `total_distance_km` per trip. Requires all `summaries` of each trip."""
    slices = (
        SkewAwareWindow.of(summaries, ["trip"], ["slice"])
        .add(before=lag_struct("end"))
        .rows
    )
    inter_slice_distance = to_hundredths(
        haversine_km(
            "before.end.latitude",
            "before.end.longitude",
            "start.latitude",
            "start.longitude",
        )
    )
    return slices.groupBy("trip").agg(
        F.sum("n_points").alias("n_points"),
        F.max("last_time").alias("last_time"),
        total_km(
            F.col("inner_legs") + F.coalesce(inter_slice_distance, F.lit(0))
        ).alias("total_distance_km"),
    )
