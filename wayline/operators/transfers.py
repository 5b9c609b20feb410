"""Passenger wait times for transfers between routes at the same stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import all_not_null
from wayline.functions.times import seconds_between
from wayline.operators.ordered import (
    SkewAwareWindow,
    lead_struct,
    backward_fill,
    lag_struct,
)
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.reports import with_report_time
from wayline.schemas import STOPPED
from wayline.scratch import materialize

_HALT_KEY = ("id", "route", "stop")
_TRANSFER_KEY = ("stop", "from_route", "to_route")


def _arrivals_and_departures(positions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return `n_arrivals` and a `departs` flag per stop, route and arrival or departure time."""
    stopped = with_report_time(
        positions.where(all_not_null(*_HALT_KEY) & (F.col("current_status") == STOPPED))
    )
    ordered = SkewAwareWindow.of(
        stopped.select(*_HALT_KEY, "report_time"),
        _HALT_KEY,
        ["report_time"],
        distinct=True,
    )
    with_neighbours = ordered.add(
        before=lag_struct("report_time"), after=lead_struct("report_time")
    ).rows
    is_arrival = F.coalesce(
        seconds_between("before.report_time", "report_time") > max_gap_seconds,
        F.lit(True),
    )
    is_departure = F.coalesce(
        seconds_between("report_time", "after.report_time") > max_gap_seconds,
        F.lit(True),
    )
    return (
        with_neighbours.where(is_arrival | is_departure)
        .groupBy("stop", "route", "report_time")
        .agg(
            F.count_if(is_arrival).alias("n_arrivals"),
            F.bool_or(is_departure).alias("departs"),
        )
    )


def compute_transfer_waits(
    positions: DataFrame, max_gap_seconds: int = 300, max_wait_seconds: int = 3600
) -> DataFrame:
    """Compute arrival counts, connection counts and wait percentiles per stop and ordered route pair.

    Each arrival is matched to the next departure of every other route at its stop. This as-of join
    uses a union and a backward fill to avoid generating every arrival-departure pair.
    """
    events = materialize(_arrivals_and_departures(positions, max_gap_seconds), "halts")
    routes = materialize(
        events.select("stop", F.col("route").alias("to_route")).distinct(),
        "routes-at-stops",
    )
    arrivals = (
        events.where("n_arrivals > 0")
        .join(routes, "stop")
        .where(F.col("route") != F.col("to_route"))
    )
    columns = ["stop", "to_route", "report_time", "is_departure", "route", "n_arrivals"]
    departures = events.where("departs").withColumns(
        {"to_route": F.col("route"), "is_departure": F.lit(True)}
    )
    # Arrivals sort first on ties, so they match a departure with the same timestamp.
    timeline = (
        arrivals.withColumn("is_departure", F.lit(False))
        .select(columns)
        .union(departures.select(columns))
    )
    with_next_departure = SkewAwareWindow.of(timeline, columns[:2], columns[2:5]).add(
        departure=backward_fill(F.when(F.col("is_departure"), F.col("report_time")))
    )
    wait_seconds = seconds_between("report_time", "departure")
    waits = with_next_departure.rows.where(~F.col("is_departure")).withColumns(
        {
            "from_route": F.col("route"),
            "wait": F.when(wait_seconds <= max_wait_seconds, wait_seconds),
        }
    )
    waits = materialize(waits.select(*_TRANSFER_KEY, "n_arrivals", "wait"), "waits")
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    wait_stats = exact_percentiles(
        waits.where(F.isnotnull("wait")),
        _TRANSFER_KEY,
        "wait",
        percentiles,
        "n_arrivals",
    )
    totals = waits.groupBy(*_TRANSFER_KEY).agg(F.sum("n_arrivals").alias("n_arrivals"))
    return totals.join(wait_stats, list(_TRANSFER_KEY), "left").select(
        *_TRANSFER_KEY,
        "n_arrivals",
        F.coalesce("n", F.lit(0)).alias("n_connected"),
        *percentiles,
    )
