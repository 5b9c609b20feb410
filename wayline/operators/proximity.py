"""Proximity search using equi-joins on a spatial grid that handles the poles and the antimeridian.

The grid has latitude bands of equal height. Each band is divided into as many columns as fit
around it, so cells are roughly square everywhere and a polar band is a single cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import EARTH_RADIUS_KM, haversine_km
from wayline.functions.times import (
    add_seconds,
    seconds_between,
    time_bucket_index,
    utc_day,
)
from wayline.operators.reports import COORDINATES, filter_valid_positions
from wayline.scratch import materialize

# Pad the search radius so that rounding errors cannot drop a match on the boundary.
_SAFETY_FACTOR = 1.0001

_FIX_COLUMNS = ("id", "report_time", *COORDINATES)
_BUCKET_KEY = ["cell", "slot"]


def _degrees(metres: float) -> float:
    return math.degrees(metres / 1000 / EARTH_RADIUS_KM)


def _band(latitude: Column, cell_m: float) -> Column:
    return F.floor((latitude + 90) / _degrees(cell_m))


def _n_columns(band: Column, cell_m: float) -> Column:
    height = _degrees(cell_m)
    poleward_edge = F.greatest(
        F.abs(band * height - 90), F.abs((band + 1) * height - 90)
    )
    return F.greatest(F.floor(360 * F.cos(F.radians(poleward_edge)) / height), F.lit(1))


def _column(longitude: Column, n_columns: Column) -> Column:
    return F.floor((longitude + 180) / 360 * n_columns)


def _encode_cell_id(band: Column, column: Column, n_columns: Column) -> Column:
    return F.shiftleft(band, 32) + F.pmod(column, n_columns)


def grid_cell_id(cell_m: float) -> Column:
    """Return the ID of the grid cell containing the row's point, for cells about `cell_m` wide."""
    band = _band(F.col("latitude"), cell_m)
    n_columns = _n_columns(band, cell_m)
    return _encode_cell_id(band, _column(F.col("longitude"), n_columns), n_columns)


def explode_nearby_cells(
    points: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Explode each point into one row per `cell` that could contain a point within `radius_m` of it."""
    radius_deg = _degrees(radius_m) * _SAFETY_FACTOR
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    bands = F.sequence(
        _band(F.greatest(latitude - radius_deg, F.lit(-90.0)), cell_m),
        _band(F.least(latitude + radius_deg, F.lit(90.0)), cell_m),
    )
    longitude_delta = F.when(
        F.abs(latitude) + radius_deg * _SAFETY_FACTOR >= 90, 180.0
    ).otherwise(
        F.degrees(
            F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(latitude)))
        )
    )
    n_columns = F.col("_n_columns")
    west = _column(longitude - F.col("_east_reach"), n_columns)
    east = F.least(
        _column(longitude + F.col("_east_reach"), n_columns), west + n_columns - 1
    )
    return (
        points.withColumn("_east_reach", longitude_delta)
        .withColumn("_band", F.explode(bands))
        .withColumn("_n_columns", _n_columns(F.col("_band"), cell_m))
        .withColumn("_column", F.explode(F.sequence(west, east)))
        .select(
            *points.columns,
            _encode_cell_id(F.col("_band"), F.col("_column"), n_columns).alias("cell"),
        )
    )


def _find_skewed_buckets(bucketed_fixes: DataFrame, lane_rows: int) -> DataFrame:
    """Return the bucket, `owner` and salt count (`n_lanes`) of each group of fixes that needs salting.

    A vehicle with more than `lane_rows` fixes in a bucket forms its own group, with its ID as `owner`.
    The remaining vehicles share a group with a null `owner`.
    """
    skewed_buckets = materialize(
        bucketed_fixes.groupBy(*_BUCKET_KEY).count().where(F.col("count") > lane_rows),
        "crowded-buckets",
    )
    groups = (
        bucketed_fixes.join(skewed_buckets, _BUCKET_KEY, "left_semi")
        .groupBy(*_BUCKET_KEY, "id")
        .count()
        .groupBy(
            *_BUCKET_KEY, F.when(F.col("count") > lane_rows, F.col("id")).alias("owner")
        )
        .agg(F.ceil(F.sum("count") / lane_rows).alias("n_lanes"))
    )
    return materialize(groups.where(F.col("n_lanes") > 1), "crowds")


def _salted_bucket_join(
    bucketed_fixes: DataFrame, probes: DataFrame, lane_rows: int
) -> DataFrame:
    """Join each probe to every fix (`other`) from a different vehicle in the same bucket.

    Skewed buckets are salted into sub-buckets (`lane`) of about `lane_rows` fixes to spread them across
    tasks. A vehicle skips its own dedicated sub-buckets, so a stuck clock doesn't generate self-pairs.
    """
    skewed_groups = _find_skewed_buckets(bucketed_fixes, lane_rows)
    vehicle_groups = skewed_groups.where(F.isnotnull("owner"))
    shared_groups = skewed_groups.where(F.isnull("owner")).select(
        *_BUCKET_KEY, F.col("n_lanes").alias("n_shared")
    )
    n_shared_salts = F.coalesce("n_shared", F.lit(1))
    fix = F.struct(*_FIX_COLUMNS)

    salt = F.pmod(F.xxhash64(fix), F.coalesce("n_lanes", n_shared_salts))
    salted_fixes = (
        bucketed_fixes.join(
            vehicle_groups.withColumn("id", F.col("owner")),
            [*_BUCKET_KEY, "id"],
            "left",
        )
        .join(shared_groups, _BUCKET_KEY, "left")
        .select(
            *_BUCKET_KEY, F.xxhash64("owner", salt).alias("lane"), fix.alias("other")
        )
    )
    cross_vehicle_probes = probes.join(vehicle_groups, _BUCKET_KEY).where(
        F.col("owner") != F.col("id")
    )
    salted_probes = (
        probes.join(shared_groups, _BUCKET_KEY, "left")
        .select(*probes.columns, n_shared_salts.alias("n_lanes"))
        .unionByName(cross_vehicle_probes, allowMissingColumns=True)
        .withColumn("lane_no", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)))
        .select(*probes.columns, F.xxhash64("owner", "lane_no").alias("lane"))
    )
    return salted_probes.join(salted_fixes.hint("merge"), [*_BUCKET_KEY, "lane"]).where(
        F.col("id") != F.col("other.id")
    )


def vehicle_encounters(
    positions: DataFrame, radius_m: float = 50, seconds: int = 15, lane_rows: int = 200
) -> DataFrame:
    """Find pairs of vehicles that reported within `radius_m` and `seconds` of each other, per day.

    Each fix probes only forward in time, and only the few (cell, time slot) buckets within range.
    """
    cell_m, slot_seconds = 4 * radius_m, 2 * seconds
    fixes = materialize(
        filter_valid_positions(positions, "id").select(*_FIX_COLUMNS).distinct(),
        "fixes",
    )
    report_slot = time_bucket_index("report_time", slot_seconds)
    probe_slots = F.sequence(
        report_slot,
        time_bucket_index(add_seconds("report_time", seconds), slot_seconds),
    )
    bucketed_fixes = fixes.withColumns(
        {"cell": grid_cell_id(cell_m), "slot": report_slot}
    )
    probes = explode_nearby_cells(fixes, radius_m, cell_m).withColumn(
        "slot", F.explode(probe_slots)
    )

    distance_m = 1000 * haversine_km(*COORDINATES, "other.latitude", "other.longitude")
    encounters = (
        _salted_bucket_join(bucketed_fixes, probes, lane_rows)
        .where(seconds_between("report_time", "other.report_time").between(0, seconds))
        .where(distance_m <= radius_m)
    )
    return encounters.groupBy(
        F.least("id", "other.id").alias("id_a"),
        F.greatest("id", "other.id").alias("id_b"),
        utc_day("report_time").alias("day"),
    ).agg(
        F.min("report_time").alias("first_time"),
        F.max("report_time").alias("last_time"),
        F.min(distance_m).alias("min_distance_m"),
    )
