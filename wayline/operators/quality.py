"""Data quality checks (duplicates, invalid values, latency, GPS spikes) and downsampling for stored positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import all_not_null
from wayline.functions.geo import has_valid_coordinates, to_hundredths, distance_to_km
from wayline.functions.times import (
    HOUR,
    MINUTE,
    millis_between,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from wayline.operators.ordered import (
    SkewAwareWindow,
    lead_struct,
    forward_fill,
    lag_struct,
)
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.reports import (
    COORDINATES,
    deduplicate_reports,
    build_ordered_paths,
    filter_valid_positions,
    path_sort_key,
)
from wayline.operators.trips import total_km
from wayline.schemas import REPORT_KEY, UPDATE

# Maximum clock skew between a vehicle and the topic before the vehicle's timestamp is flagged.
CLOCK_TOLERANCE_SECONDS = 10 * MINUTE

# The maximum plausible distance between two fixes is tolerance + max speed * elapsed time.
SPIKE_TOLERANCE_KM = 0.1
MAX_SPEED_KM_PER_SECOND = 0.06


def first_deliveries(positions: DataFrame) -> DataFrame:
    """Return each report's first delivery, with `n_deliveries` and a `conflicting` coordinates flag.

    Deliveries are deduplicated on `id` and `updated_at`. A row missing either counts as a separate report.
    """
    fallback_key = F.when(
        ~all_not_null("id", "updated_at"), F.struct(*REPORT_KEY)
    ).alias("alone")
    point = F.struct(*COORDINATES)
    return (
        positions.distinct()
        .groupBy("id", "updated_at", fallback_key)
        .agg(
            F.min_by(
                F.struct(*positions.columns), F.struct("msg_time", *REPORT_KEY)
            ).alias("first"),
            F.count("*").alias("n_deliveries"),
            (F.min(point) != F.max(point)).alias("conflicting"),
        )
        .select("first.*", "n_deliveries", "conflicting")
    )


def _quality_checks() -> dict[str, Column]:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_point_missing = (
        ~all_not_null(latitude, longitude) | F.isnan(latitude) | F.isnan(longitude)
    )
    clock_skew = seconds_between("msg_time", "updated_at")
    return {
        "no_point": is_point_missing,
        "out_of_range": ~is_point_missing & ~has_valid_coordinates(),
        "zero_point": (latitude == 0) & (longitude == 0),
        "no_vehicle": F.isnull("id") | (F.col("id") == ""),
        "no_trip": F.isnull("trip") | (F.col("trip") == ""),
        "no_clock": F.isnull("updated_at"),
        "ahead": clock_skew > CLOCK_TOLERANCE_SECONDS,
        "late": clock_skew < -CLOCK_TOLERANCE_SECONDS,
    }


def flag_defects(positions: DataFrame) -> DataFrame:
    """Deduplicate rows, adding `n_copies` and a `defects` array naming the failed quality checks."""
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in _quality_checks().items())
    )
    return (
        positions.groupBy(*positions.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("defects", F.array_compact(failed_checks))
    )


def count_defects(flagged: DataFrame) -> DataFrame:
    """Count the rows with each defect, and those with none, per route and arrival day."""
    defect_counts = (
        F.count_if(F.array_contains("defects", name)).alias(f"n_{name}")
        for name in _quality_checks()
    )
    return flagged.groupBy("route", utc_day("msg_time").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
        *defect_counts,
        F.count_if(F.size("defects") == 0).alias("n_clean"),
    )


def feed_latency(positions: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from vehicle to topic timestamp, per route and hour."""
    delays = deduplicate_reports(
        positions.where((F.col("event") == UPDATE) & F.isnotnull("updated_at")),
        "route",
        time_bucket_start("msg_time", HOUR).alias("hour_start"),
        millis_between("updated_at", "msg_time").alias("delay_ms"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    latency = exact_percentiles(
        delays, ["route", "hour_start"], "delay_ms", percentiles
    )
    return latency.withColumnRenamed("n", "n_reports")


def downsample_history(positions: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample rows before `cutoff` to the last point per vehicle, trip and minute; deduplicate the rest."""
    is_recent = F.col("msg_time") >= F.lit(cutoff)
    downsampled = (
        filter_valid_positions(positions.where(~is_recent), "id")
        .groupBy("id", "trip", time_bucket_index("report_time", MINUTE))
        .agg(F.max_by(F.struct(*positions.columns), path_sort_key()).alias("last"))
        .select("last.*")
    )
    return positions.where(is_recent).distinct().unionByName(downsampled)


def flag_spikes(paths: SkewAwareWindow) -> SkewAwareWindow:
    """Add the neighbours `before` and `after`, the distances `km_in` and `km_out`, and `is_spike`.

    A spike is a fix that is implausibly far from both the previous and the next fix, given the elapsed time.
    """
    neighbour_columns = ("report_time", *COORDINATES)
    with_distances = paths.add(
        before=lag_struct(*neighbour_columns), after=lead_struct(*neighbour_columns)
    ).with_columns(km_in=distance_to_km("before"), km_out=distance_to_km("after"))

    def exceeds_max_speed(distance_col: str, start_col: str, end_col: str) -> Column:
        return F.col(
            distance_col
        ) > SPIKE_TOLERANCE_KM + MAX_SPEED_KM_PER_SECOND * seconds_between(
            start_col, end_col
        )

    is_jump_in = exceeds_max_speed("km_in", "before.report_time", "report_time")
    is_jump_out = exceeds_max_speed("km_out", "report_time", "after.report_time")
    return with_distances.with_columns(
        is_spike=F.coalesce(is_jump_in & is_jump_out, F.lit(False))
    )


def gps_spikes(positions: DataFrame) -> DataFrame:
    """Return the GPS spikes in each vehicle's path, ignoring trip boundaries."""
    flagged = flag_spikes(
        build_ordered_paths(
            filter_valid_positions(positions, "id"), ["id"], *COORDINATES
        )
    )
    return flagged.rows.where("is_spike").select(
        *REPORT_KEY, "id", "report_time", *COORDINATES, "km_in", "km_out"
    )


def despiked_distances(positions: DataFrame) -> DataFrame:
    """Compute the distance per vehicle and trip, with spikes (`raw_km`) and without (`clean_km`)."""
    flagged = flag_spikes(
        build_ordered_paths(
            filter_valid_positions(positions, "id", "trip"),
            ["id", "trip"],
            *COORDINATES,
        )
    )
    is_clean = ~F.col("is_spike")
    with_previous_clean = flagged.add(
        kept_before=forward_fill(
            F.when(is_clean, F.struct(*COORDINATES)), include_own=False
        )
    )
    return with_previous_clean.rows.groupBy("id", "trip").agg(
        F.count_if("is_spike").alias("n_spikes"),
        total_km(to_hundredths("km_in")).alias("raw_km"),
        total_km(F.when(is_clean, to_hundredths(distance_to_km("kept_before")))).alias(
            "clean_km"
        ),
    )
