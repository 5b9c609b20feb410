"""Detection of vehicle silences (reporting gaps) by sessionizing messages into activity intervals.

An interval runs from `first` to `last` with no gap longer than `seconds`, and covers either a vehicle's
reports or its removals. Merging intervals is order-independent and idempotent, so late and duplicate
messages need no special handling. Each key has at most one interval per `seconds` regardless of
message volume, which keeps the window partitions small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.times import add_seconds, seconds_between, time_bucket_index

INTERVAL_KEY = ("id", "is_removal")
INTERVAL_SCHEMA = "id string, is_removal boolean, first timestamp, last timestamp"


def build_slot_intervals(messages: DataFrame, seconds: int) -> DataFrame:
    """Aggregate `messages` into one interval per `id`, `is_removal` and `msg_time` slot of `seconds`."""
    slots = messages.groupBy(
        *INTERVAL_KEY, time_bucket_index("msg_time", seconds).alias("slot")
    )
    return slots.agg(
        F.min("msg_time").alias("first"), F.max("msg_time").alias("last")
    ).drop("slot")


def merge_intervals(intervals: DataFrame, seconds: int) -> DataFrame:
    """Merge `intervals` that overlap or are at most `seconds` apart."""
    window = Window.partitionBy(*INTERVAL_KEY).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_pause",
            F.coalesce(
                seconds_between(max_previous_end, "first") > seconds, F.lit(True)
            ),
        )
        .withColumn("stretch_no", F.count_if("follows_pause").over(window))
        .groupBy(*INTERVAL_KEY, "stretch_no")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("stretch_no")
    )


def is_interval_closed(watermark: Column, seconds: int) -> Column:
    """Return true if no message at or after `watermark` can extend the interval."""
    return add_seconds("last", seconds) < watermark


def find_silences(intervals: DataFrame, watermark: Column, seconds: int) -> DataFrame:
    """Return `id`, `last_seen` and `resumed_at` for closed report intervals with no removal within `seconds`.

    `intervals` must include all known intervals for its vehicles, and they may overlap.
    """
    descending_window = Window.partitionBy("id").orderBy(
        F.desc("last"), F.desc("is_removal")
    )
    later_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    with_next_events = merge_intervals(intervals, seconds).withColumns(
        {
            "removed_at": F.min(F.when(F.col("is_removal"), F.col("first"))).over(
                later_window
            ),
            "resumed_at": F.min(F.when(~F.col("is_removal"), F.col("first"))).over(
                later_window
            ),
        }
    )
    is_removed = F.coalesce(
        F.col("removed_at") <= add_seconds("last", seconds), F.lit(False)
    )
    silences = with_next_events.where(
        ~F.col("is_removal") & ~is_removed & is_interval_closed(watermark, seconds)
    )
    return silences.select("id", F.col("last").alias("last_seen"), "resumed_at")
