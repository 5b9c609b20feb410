"""Predict times at each vehicle's remaining stops from historical travel times.

A halt is a report from a vehicle stopped at a platform. A platform is identified by route, stop and
stop sequence. The feed has no timetable, so each platform's successor is inferred from history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import all_not_null
from wayline.functions.times import micros_between, report_time
from wayline.operators.fleet import is_removal
from wayline.operators.ordered import lead_struct
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.reports import build_ordered_paths, with_report_time
from wayline.schemas import REPORT_KEY, STOPPED

STOP_SEQUENCE = "current_stop_sequence"
PLATFORM_KEY = ("route", "stop", STOP_SEQUENCE)

# A jump links a platform to a later one on the same route, with the travel time between them.
JUMPS_SCHEMA = f"route string, stop string, {STOP_SEQUENCE} int, next_stop string, next_sequence int, micros bigint"

_DESTINATION = ("next_sequence", "next_stop")


def is_stopped_at_platform() -> Column:
    return (F.col("current_status") == STOPPED) & all_not_null("id", *PLATFORM_KEY)


def successors(positions: DataFrame) -> DataFrame:
    """Return each platform's most frequent successor as a `JUMPS_SCHEMA` row, plus its hop count `n_hops`.

    A departure is the last of a vehicle's consecutive halts at one platform. A hop is two consecutive departures on one
    route with increasing stop sequence. Ties go to the lowest sequence, then stop. Travel time is the lower median.
    """
    halts = build_ordered_paths(
        with_report_time(positions.where(is_stopped_at_platform())),
        ["id"],
        *PLATFORM_KEY,
    ).add(after=lead_struct(*PLATFORM_KEY))
    departures = halts.where(~F.col("after").eqNullSafe(F.struct(*PLATFORM_KEY)))
    departure_pairs = departures.add(
        next=lead_struct("report_time", *PLATFORM_KEY)
    ).rows
    hops = departure_pairs.where(
        (F.col("next.route") == F.col("route"))
        & (F.col(f"next.{STOP_SEQUENCE}") > F.col(STOP_SEQUENCE))
    ).select(
        *PLATFORM_KEY,
        F.col(f"next.{STOP_SEQUENCE}").alias("next_sequence"),
        F.col("next.stop").alias("next_stop"),
        micros_between("report_time", "next.report_time").alias("taken"),
    )
    candidates = exact_percentiles(
        hops, [*PLATFORM_KEY, *_DESTINATION], "taken", {"micros": 50}
    )
    jump = F.struct("next_stop", "next_sequence", "micros", F.col("n").alias("n_hops"))
    most_frequent = F.min_by(jump, F.struct(-F.col("n"), *_DESTINATION))
    return (
        candidates.groupBy(*PLATFORM_KEY)
        .agg(most_frequent.alias("jump"))
        .select(*PLATFORM_KEY, "jump.*")
    )


def double_jumps(jumps: DataFrame) -> DataFrame:
    """Self-join `jumps` to span twice as many stops. Sequences increase, so repeated doubling ends with no rows."""
    next_jumps = jumps.select(
        "route",
        F.col("stop").alias("next_stop"),
        F.col(STOP_SEQUENCE).alias("next_sequence"),
        F.struct(*_DESTINATION, "micros").alias("onward"),
    )
    total_micros = (F.col("micros") + F.col("onward.micros")).alias("micros")
    joined = jumps.join(next_jumps, ["route", *_DESTINATION])
    return joined.select(
        *PLATFORM_KEY, "onward.next_stop", "onward.next_sequence", total_micros
    )


def last_halts(changes: DataFrame) -> DataFrame:
    """Return each vehicle's last platform in path order, with its `as_of` time and an `is_in_service` flag.

    Supports batch and streaming input. A removal at or after the last halt marks the vehicle as out of service.
    """
    halt = F.struct(report_time().alias("as_of"), *REPORT_KEY, *PLATFORM_KEY)
    vehicles = (
        changes.where(
            F.when(is_removal(), all_not_null("id")).otherwise(is_stopped_at_platform())
        )
        .groupBy("id")
        .agg(
            F.max(F.when(~is_removal(), halt)).alias("halt"),
            F.max(F.when(is_removal(), F.col("msg_time"))).alias("removed_at"),
        )
    )
    is_in_service = F.isnotnull("halt") & (
        F.isnull("removed_at") | (F.col("removed_at") < F.col("halt.as_of"))
    )
    fields = (f"halt.{name}" for name in (*PLATFORM_KEY, "as_of"))
    return vehicles.select("id", *fields, is_in_service.alias("is_in_service"))


def board(vehicles: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Build the departure board: one row per upcoming platform for each in-service vehicle from `last_halts`.

    Uses binary lifting: `jump_tables[n]` holds the `JUMPS_SCHEMA` rows that span 2 ** n stops. From the highest
    level down, each existing row adds the row one jump ahead. This reaches each platform exactly once, with one
    join per level, and avoids an all-pairs join of a route's platforms.
    """
    predictions = vehicles.where("is_in_service").select(
        "id",
        F.lit(0).alias("stops_ahead"),
        *PLATFORM_KEY,
        "as_of",
        F.col("as_of").alias("expected_at"),
    )
    output_cols = predictions.columns
    stop_cols = ("stops_ahead", "stop", STOP_SEQUENCE, "expected_at")
    for level, jumps in reversed(list(enumerate(jump_tables))):
        arrival = F.timestamp_micros(F.unix_micros("expected_at") + F.col("micros"))
        next_values = (
            F.col("stops_ahead") + 2**level,
            F.col("next_stop"),
            F.col("next_sequence"),
            arrival,
        )
        next_row = F.when(
            F.isnotnull("micros"),
            F.struct(
                *(value.alias(name) for name, value in zip(stop_cols, next_values))
            ),
        )
        current_and_next = F.inline(
            F.array_compact(F.array(F.struct(*stop_cols), next_row))
        )
        predictions = predictions.join(jumps, list(PLATFORM_KEY), "left").select(
            "id", "route", "as_of", current_and_next
        )
    return predictions.where(F.col("stops_ahead") > 0).select(*output_cols)
