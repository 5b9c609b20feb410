"""Trajectory smoothing: estimate each vehicle's true path from noisy GPS positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import METRES_PER_DEGREE, haversine_km
from wayline.functions.times import micros_between, seconds_between
from wayline.operators.ordered import SkewAwareWindow, lead_struct, lag_struct
from wayline.operators.quality import flag_spikes
from wayline.operators.reports import (
    COORDINATES,
    build_ordered_paths,
    filter_valid_positions,
)
from wayline.schemas import REPORT_KEY

# The best estimate from three equally noisy points on a line is their mean, which moves the
# middle point this fraction of the way towards the midpoint of the other two.
_SMOOTHING_FACTOR = 2 / 3

# Offsets up to this multiple of the noise level are treated as noise, and larger ones as real turns.
_NOISE_THRESHOLD_FACTOR = 4

_AXES = ("north", "east")


def smooth_trajectories(
    positions: DataFrame,
    noise_m: float = 5,
    max_gap_seconds: int = 120,
    n_passes: int = 2,
) -> DataFrame:
    """Return smoothed and raw coordinates for each report with a vehicle ID and a valid position.

    Spikes are first replaced by interpolating between their neighbours. Each of the `n_passes` then
    moves a point towards the position estimated from its neighbours, but only if `noise_m` of error
    per axis can explain the difference. This reduces jitter for stationary vehicles and on straight
    roads, while leaving corners and points next to a gap of over `max_gap_seconds` unchanged.
    """
    paths = build_ordered_paths(
        filter_valid_positions(positions, "id"), ["id"], *COORDINATES, "trip"
    ).with_columns(raw_latitude=F.col("latitude"), raw_longitude=F.col("longitude"))
    paths = _apply_offset(
        _with_offsets(flag_spikes(paths)), F.when(F.col("is_spike"), 1.0), "schedule"
    )
    neighbour_cols = ("report_time", *COORDINATES)
    for _ in range(n_passes):
        with_neighbours = paths.add(
            before=lag_struct(*neighbour_cols), after=lead_struct(*neighbour_cols)
        )
        paths = _apply_offset(
            _with_target_offset(_with_offsets(with_neighbours), noise_m),
            _smoothing_weight(max_gap_seconds),
            "target",
        )
    return paths.rows.select(
        *REPORT_KEY,
        "id",
        "trip",
        "report_time",
        *COORDINATES,
        "raw_latitude",
        "raw_longitude",
        (1000 * haversine_km("raw_latitude", "raw_longitude", *COORDINATES)).alias(
            "shift_m"
        ),
        "is_spike",
    )


def _wrap_longitude(degrees: Column) -> Column:
    return F.when(F.abs(degrees) <= 180, degrees).otherwise(
        F.pmod(degrees + 180, F.lit(360)) - 180
    )


def _with_offsets(paths: SkewAwareWindow) -> SkewAwareWindow:
    """Add three offsets from the current point, each as `<name>_north` and `<name>_east` in degrees.

    `before` and `after` point to the neighbours, and `schedule` to the time-interpolated position between them.
    """
    offsets = {}
    for neighbour in ("before", "after"):
        offsets[f"{neighbour}_north"] = F.col(f"{neighbour}.latitude") - F.col(
            "latitude"
        )
        offsets[f"{neighbour}_east"] = _wrap_longitude(
            F.col(f"{neighbour}.longitude") - F.col("longitude")
        )
    time_fraction = F.try_divide(
        micros_between("before.report_time", "report_time"),
        micros_between("before.report_time", "after.report_time"),
    )
    with_offsets = paths.with_columns(
        **offsets, progress=F.coalesce(time_fraction, F.lit(0.5))
    )
    return with_offsets.with_columns(
        **{f"schedule_{axis}": _interpolate_offset(axis, "progress") for axis in _AXES}
    )


def _interpolate_offset(axis: str, fraction_col: str) -> Column:
    before = F.col(f"before_{axis}")
    after = F.col(f"after_{axis}")
    return before + (after - before) * F.col(fraction_col)


def _dot_product(a: str, b: str) -> Column:
    """Return the dot product of two offsets, in squared degrees of latitude."""
    return F.col(f"{a}_north") * F.col(f"{b}_north") + F.col(f"{a}_east") * F.col(
        f"{b}_east"
    ) * F.col("east_scale")


def _with_target_offset(paths: SkewAwareWindow, noise_m: float) -> SkewAwareWindow:
    """Add the `target` offset to smooth towards.

    Prefer the time-interpolated position, then the projection onto the chord between the neighbours.
    The target is null if neither is within the noise threshold.
    """
    chord_cols = {
        f"chord_{axis}": F.col(f"after_{axis}") - F.col(f"before_{axis}")
        for axis in _AXES
    }
    threshold_sq = (_NOISE_THRESHOLD_FACTOR * noise_m / METRES_PER_DEGREE) ** 2
    projected = (
        paths.with_columns(
            **chord_cols, east_scale=(1 + F.cos(2 * F.radians("latitude"))) / 2
        )
        .with_columns(
            foot=F.try_divide(
                -_dot_product("before", "chord"), _dot_product("chord", "chord")
            )
        )
        .with_columns(
            **{f"across_{axis}": _interpolate_offset(axis, "foot") for axis in _AXES}
        )
        .with_columns(
            is_on_schedule=_dot_product("schedule", "schedule") <= threshold_sq,
            is_on_chord=F.col("foot").between(0, 1)
            & (_dot_product("across", "across") <= threshold_sq),
        )
    )
    target_cols = {
        f"target_{axis}": F.when(
            F.col("is_on_schedule"), F.col(f"schedule_{axis}")
        ).when(F.col("is_on_chord"), F.col(f"across_{axis}"))
        for axis in _AXES
    }
    return projected.with_columns(**target_cols)


def _smoothing_weight(max_gap_seconds: int) -> Column:
    longer_gap = F.greatest(
        seconds_between("before.report_time", "report_time"),
        seconds_between("report_time", "after.report_time"),
    )
    return F.when(longer_gap <= max_gap_seconds, _SMOOTHING_FACTOR)


def _apply_offset(
    paths: SkewAwareWindow, weight: Column, offset_name: str
) -> SkewAwareWindow:
    """Shift each point by `weight` times the named offset, leaving it unchanged if either is null."""
    deltas = {
        axis: F.coalesce(F.col("share") * F.col(f"{offset_name}_{axis}"), F.lit(0.0))
        for axis in _AXES
    }
    shifted = paths.with_columns(share=weight).with_columns(
        latitude=F.col("latitude") + deltas["north"],
        longitude=F.col("longitude") + deltas["east"],
    )
    return shifted.with_columns(longitude=_wrap_longitude(F.col("longitude")))
