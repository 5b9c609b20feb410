"""Report and vehicle counts, by location and over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from wayline.operators.joins import null_safe_join
from wayline.operators.ordered import SkewAwareWindow, lead_struct, running_sum
from wayline.operators.reports import (
    deduplicate_reports,
    build_ordered_paths,
    with_report_time,
)
from wayline.scratch import materialize

WINDOW_SIZE = "30 seconds"
WINDOW_SLIDE = "15 seconds"
WINDOW_BOUNDS = ("window_start", "window_end")

# A point in time: a timezone-aware datetime, or an expression such as `current_timestamp()`.
Clock = datetime | Column


def visit_counts(reports: DataFrame) -> DataFrame:
    """Count reports per trip and exact coordinates. Supports batch and streaming input."""
    return reports.groupBy("trip", "longitude", "latitude").count()


def assign_sliding_windows(
    df: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Emit each row once per sliding window containing its `msg_time`, with that window's bounds."""
    windowed = df.withColumn("window", F.window("msg_time", size, slide))
    return windowed.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def status_counts(
    reports: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Count reports per status and sliding window of `msg_time`. Supports batch and streaming input."""
    return (
        assign_sliding_windows(reports, size, slide)
        .groupBy("current_status", *WINDOW_BOUNDS)
        .count()
    )


def is_closed(as_of: Clock) -> Column:
    """Return whether the window ended strictly before `as_of`."""
    return F.col("window_end") < F.lit(as_of)


def latest_closed_window(counts: DataFrame, as_of: Clock) -> DataFrame:
    """Return the rows of the latest non-empty closed window."""
    closed = counts.where(is_closed(as_of))
    return closed.where(F.col("window_end") == closed.agg(F.max("window_end")).scalar())


def publications(counts: DataFrame, as_of: Clock, tick_seconds: int) -> DataFrame:
    """Return `counts` for windows closed at `as_of`, with the ticks at which each was the latest closed window.

    Ticks are multiples of `tick_seconds`. A window is the latest from the first tick after its end
    through the last tick at which the next non-empty window has not yet closed. If both windows close
    before the same tick, `n_ticks` is 0.
    """
    counts = materialize(counts.where(is_closed(as_of)), "closed-windows")
    window_ends = counts.select(F.lit(0).alias("feed"), "window_end")
    with_next = (
        SkewAwareWindow.of(window_ends, ["feed"], ["window_end"], distinct=True)
        .add(next=lead_struct("window_end"))
        .rows
    )
    first_tick_idx = time_bucket_index("window_end", tick_seconds) + 1
    last_tick_idx = time_bucket_index(
        F.least("next.window_end", F.lit(as_of)), tick_seconds
    )
    ticks = with_next.select(
        "window_end",
        F.timestamp_seconds(first_tick_idx * tick_seconds).alias("first_tick"),
        F.timestamp_seconds(last_tick_idx * tick_seconds).alias("last_tick"),
        (last_tick_idx - first_tick_idx + 1).alias("n_ticks"),
    )
    return counts.join(ticks, "window_end").select(
        *counts.columns, "first_tick", "last_tick", "n_ticks"
    )


def latest_closed_window_by_route(positions: DataFrame, as_of: Clock) -> DataFrame:
    """Return the status counts for each route's latest closed window, regardless of its age.

    The windows are found first, so that only the few rows inside them are shuffled and counted.
    """
    closed = assign_sliding_windows(
        positions.where(F.col("msg_time") < F.lit(as_of))
    ).where(is_closed(as_of))
    latest_windows = materialize(
        closed.groupBy("route").agg(F.max("window_end").alias("window_end")),
        "newest-windows",
    )
    window_reports = null_safe_join(
        closed, latest_windows, ["route", "window_end"], "left_semi"
    )
    group_cols = ["route", "current_status", *WINDOW_BOUNDS]
    return deduplicate_reports(window_reports, *group_cols).groupBy(*group_cols).count()


def status_durations(positions: DataFrame, max_hold_seconds: int = 60) -> DataFrame:
    """Return vehicle time per route, hour and status, and each status's share of the route's hourly total.

    A status lasts until the vehicle's next report, capped at `max_hold_seconds`, so the
    result doesn't depend on how often vehicles report.
    """
    reports = with_report_time(positions.where(F.isnotnull("id")))
    with_next = build_ordered_paths(reports, ["id"], "route", "current_status").add(
        after=lead_struct("report_time")
    )
    intervals = with_next.rows.where(
        F.col("after.report_time") > F.col("report_time")
    ).withColumn(
        "until",
        F.least("after.report_time", add_seconds("report_time", max_hold_seconds)),
    )
    hours = F.sequence(
        time_bucket_index("report_time", HOUR), time_bucket_index("until", HOUR)
    )
    micros_per_hour = HOUR * MICROS_PER_SECOND
    hour_start_micros = F.col("hour") * micros_per_hour
    overlap = F.least(
        F.unix_micros("until"), hour_start_micros + micros_per_hour
    ) - F.greatest(F.unix_micros("report_time"), hour_start_micros)
    totals = (
        intervals.withColumn("hour", F.explode(hours))
        .groupBy("route", "hour", "current_status")
        .agg(F.sum(overlap).alias("micros"))
        .where(F.col("micros") > 0)
    )
    route_hour_total = F.sum("micros").over(Window.partitionBy("route", "hour"))
    return totals.select(
        "route",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "current_status",
        (F.col("micros") / MICROS_PER_SECOND).alias("seconds"),
        (F.col("micros") / route_hour_total).alias("share"),
    )


def summarize_report_bursts(
    reports: DataFrame, keys: Sequence[str], bucket_seconds: int
) -> DataFrame:
    """Return the `first` and `last` report time per key and time bucket of `bucket_seconds`.

    Gaps of `bucket_seconds` or more can only occur between buckets, so gap detection can run on
    these pre-aggregated rows, which number at most a few hundred per key and day.
    """
    return reports.groupBy(
        *keys, time_bucket_start("report_time", bucket_seconds).alias("slot")
    ).agg(F.min("report_time").alias("first"), F.max("report_time").alias("last"))


def peak_vehicles(positions: DataFrame, active_seconds: int = 120) -> DataFrame:
    """Return the peak number of concurrently active vehicles per route and day, and when it was first reached.

    A report keeps its vehicle active for `active_seconds`. Each activity session emits +1 at
    its start and -1 at its end, and the running sum is the number of active vehicles.
    """
    group_cols = ["route", "day"]
    reports = with_report_time(positions.where(F.isnotnull("id"))).withColumn(
        "day", utc_day("report_time")
    )
    bursts = summarize_report_bursts(
        reports, [*group_cols, "id"], active_seconds
    ).withColumn("until", add_seconds("last", active_seconds))
    vehicle_day_window = Window.partitionBy(*group_cols, "id").orderBy("slot")
    with_neighbours = bursts.withColumns(
        {
            "was_until": F.lag("until").over(vehicle_day_window),
            "next": F.lead("first").over(vehicle_day_window),
        }
    )
    is_new_vehicle = F.isnull("was_until")
    is_session_start = is_new_vehicle | (F.col("first") > F.col("was_until"))
    is_session_end = F.isnull("next") | (F.col("next") > F.col("until"))

    def build_event(time_col: str, delta: int, is_first: Column) -> Column:
        return F.struct(
            F.col(time_col).alias("time"),
            F.lit(delta).alias("change"),
            is_first.alias("is_new"),
        )

    events = F.array(
        F.when(is_session_start, build_event("first", 1, is_new_vehicle)),
        F.when(is_session_end, build_event("until", -1, F.lit(False))),
    )
    changes = (
        with_neighbours.select(*group_cols, F.inline(events))
        .where(F.isnotnull("time"))
        .groupBy(*group_cols, "time")
        .agg(F.sum("change").alias("change"), F.count_if("is_new").alias("n_new"))
    )
    active_counts = SkewAwareWindow.of(
        materialize(changes, "activity"), group_cols, ["time"]
    ).add(active=running_sum("change"))
    return active_counts.rows.groupBy(*group_cols).agg(
        F.max("active").alias("peak_vehicles"),
        F.min_by("time", F.struct(-F.col("active"), "time")).alias("peak_time"),
        F.sum("n_new").alias("n_vehicles"),
    )
