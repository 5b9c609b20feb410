"""Sketch-based approximate aggregations, for when exact results would shuffle the whole table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import has_valid_coordinates
from wayline.functions.times import hour_of_day, report_time, utc_day
from wayline.operators.maps import is_moving_at_valid_speed
from wayline.operators.reports import COORDINATES
from wayline.operators.trips import route_day_rollup

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_DISTINCT_METRICS = ("vehicles", "trips", "points")

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

# Points are hash-partitioned across this many sketches so that no single task has to merge everything.
_N_POINT_SKETCHES = 32


def activity_sketches(positions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of `vehicles`, `trips` and `points` per route and day.

    Values are hashed first because the sketches ignore empty strings.
    """
    hashes = {
        "vehicles": F.when(F.isnotnull("id"), F.xxhash64("id")),
        "trips": F.when(F.isnotnull("trip"), F.xxhash64("trip")),
        "points": F.when(has_valid_coordinates(), F.xxhash64(*COORDINATES)),
    }
    return positions.groupBy("route", utc_day("msg_time").alias("day")).agg(
        *(
            F.hll_sketch_agg(hashes[name], _HLL_PRECISION).alias(name)
            for name in _DISTINCT_METRICS
        )
    )


def estimate_activity(
    sketches: DataFrame, days: tuple[date, date] | None = None
) -> DataFrame:
    """Estimate distinct counts per route and day, per route and overall by merging `activity_sketches`.

    `days` optionally restricts the input to an inclusive date range.
    """
    return route_day_rollup(
        sketches.where(F.col("day").between(*days)) if days else sketches,
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
            for name in _DISTINCT_METRICS
        ),
    )


def speed_percentiles(positions: DataFrame) -> DataFrame:
    """Compute the approximate median, 85th and 99th percentile speeds per route and hour of day."""
    percentiles = F.percentile_approx("speed", [0.5, 0.85, 0.99], _PERCENTILE_ACCURACY)
    return (
        positions.where(is_moving_at_valid_speed())
        .groupBy("route", hour_of_day(report_time()).alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_reports"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50", "p85", "p99"))
            ),
        )
    )


def find_frequent_points(positions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all exact points with at least `min_share` of reports, and none below half that.

    A single pass builds frequent-item sketches whose error is less than a quarter of `min_share`.
    Points with an estimated share of at least three quarters of `min_share` are returned.
    """
    # A sketch's error is at most 3.5 / capacity, as a fraction of its input size.
    capacity = round(16 / min_share)
    top_k = round(2 / min_share)
    # Adding zero normalizes -0.0 to 0.0, which would otherwise produce a different string key.
    point_key = F.concat_ws(",", *(F.col(axis) + 0.0 for axis in COORDINATES))
    top_items = F.call_function(
        "approx_top_k", F.col("point"), F.lit(top_k), F.lit(capacity)
    )
    sketches = (
        positions.where(has_valid_coordinates())
        .select(point_key.alias("point"))
        .groupBy(F.pmod(F.xxhash64("point"), F.lit(_N_POINT_SKETCHES)))
        .agg(top_items.alias("items"), F.count("*").alias("n_rows"))
    )
    merged = sketches.agg(
        F.flatten(F.collect_list("items")).alias("items"),
        F.sum("n_rows").alias("n_total"),
    )
    return (
        merged.select(F.inline("items"), "n_total")
        .where(F.col("count") >= 0.75 * min_share * F.col("n_total"))
        .select(
            F.substring_index("item", ",", 1).cast("double").alias("latitude"),
            F.substring_index("item", ",", -1).cast("double").alias("longitude"),
            F.col("count").alias("est_count"),
            "n_total",
        )
    )
