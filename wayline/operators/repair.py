"""Imputation of missing values from the same vehicle's preceding and following reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import has_valid_coordinates
from wayline.functions.times import micros_between, seconds_between
from wayline.operators.ordered import SkewAwareWindow, forward_fill, backward_fill
from wayline.operators.reports import COORDINATES, with_report_time
from wayline.schemas import PATH_ORDER

FILL_FLAG_COLUMNS = ("route_filled", "trip_filled", "point_filled")


def fill_gaps(positions: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Deduplicate reports and fill missing values, flagging each fill in `FILL_FLAG_COLUMNS`.

    Values come from the nearest preceding and following reports that have them, which must be at most
    `within_seconds` apart. A route or trip is filled only if both reports match. Missing or out-of-range
    coordinates are linearly interpolated over time, or set to null if that is not possible. Reports
    without a vehicle ID are never filled.
    """
    has_valid_point = F.coalesce(has_valid_coordinates(), F.lit(False))
    has_value = {
        "route": F.isnotnull("route"),
        "trip": F.isnotnull("trip"),
        "point": has_valid_point,
    }
    fill_steps = {}
    for name, condition in has_value.items():
        value_columns = COORDINATES if name == "point" else [name]
        source = F.when(
            condition & F.isnotnull("id"), F.struct("report_time", *value_columns)
        )
        fill_steps |= {
            f"{name}_before": forward_fill(source),
            f"{name}_after": backward_fill(source),
        }
    with_neighbours = (
        SkewAwareWindow.of(
            with_report_time(positions), ["id"], PATH_ORDER, distinct=True
        )
        .add(**fill_steps)
        .rows
    )

    def should_fill(name: str) -> Column:
        is_short_gap = (
            seconds_between(f"{name}_before.report_time", f"{name}_after.report_time")
            <= within_seconds
        )
        values_match = (
            F.lit(True)
            if name == "point"
            else F.col(f"{name}_before.{name}") == F.col(f"{name}_after.{name}")
        )
        return ~has_value[name] & F.coalesce(is_short_gap & values_match, F.lit(False))

    elapsed = micros_between("point_before.report_time", "report_time")
    span = micros_between("point_before.report_time", "point_after.report_time")
    fraction = F.coalesce(F.try_divide(elapsed, span), F.lit(0.0))
    filled = {
        name: F.when(should_fill(name), F.col(f"{name}_before.{name}")).otherwise(
            F.col(name)
        )
        for name in ("route", "trip")
    }
    for axis in COORDINATES:
        start = F.col(f"point_before.{axis}")
        end = F.col(f"point_after.{axis}")
        filled[axis] = F.when(has_valid_point, F.col(axis)).when(
            should_fill("point"), start + fraction * (end - start)
        )
    return with_neighbours.select(
        *(filled.get(name, F.col(name)).alias(name) for name in positions.columns),
        *(
            should_fill(name).alias(flag_column)
            for name, flag_column in zip(has_value, FILL_FLAG_COLUMNS)
        ),
    )
