"""Publish the latest closed status window at each clock tick, independent of message arrival order and timing."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    seconds_between,
)
from wayline.operators import activity, messages
from wayline.operators.activity import Clock
from wayline.operators.documents import with_doc_id
from wayline.scratch import cached
from wayline.sources.folders import Journal
from wayline.sources.indexes import Index
from wayline.sources.windows import STATUS_WINDOW_KEY
from wayline.streaming.consumer import StatusCounter
from wayline.streaming.job import DEFAULT_SLICE_SECONDS

DEFAULT_TICK_SECONDS = 15


class PublishProgress(NamedTuple):
    """The last micro-batch and tick published to the index, and the time up to which the input was complete."""

    batch_id: int
    tick_micros: int
    complete_micros: int


@dataclass(frozen=True)
class Completeness:
    """Settings for deriving a topic's completeness watermark from its per-partition record timestamps.

    A partition's lag cannot be detected before its first message, so `n_partitions` declares the partition count
    (numbered from 0). Records may be out of order by up to `disorder_seconds` within a partition. A partition that
    lags the leading one by more than `patience_seconds` is considered idle and holds the watermark back no further.
    By default, lagging partitions are waited for indefinitely.
    """

    n_partitions: int = 0
    disorder_seconds: int = 0
    patience_seconds: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.n_partitions, self.disorder_seconds, self.patience_seconds or 0)
            < 0
        ):
            raise ValueError(
                "Neither the number of partitions nor a length of time can be negative."
            )

    def complete_until(self, max_times: Mapping[int, int]) -> int:
        """Return the time before which no more messages are expected, given per-partition maxima in microseconds."""
        times = [
            *max_times.values(),
            *(
                0
                for partition in range(self.n_partitions)
                if partition not in max_times
            ),
        ] or [0]
        watermark = min(times)
        if self.patience_seconds is not None:
            watermark = max(
                watermark, max(times) - self.patience_seconds * MICROS_PER_SECOND
            )
        return watermark - self.disorder_seconds * MICROS_PER_SECOND


class TickPublisher(StatusCounter):
    """A `StatusCounter` that publishes at every multiple of `tick_seconds` and records each window's publish ticks.

    Each document's `first_tick`, `last_tick` and `n_ticks` are computed as if every tick had seen all earlier
    messages. Ticks missed while the job was stopped or busy are backfilled. Late messages, from a backlog or a
    lagging partition, update the affected documents, and a window is deleted if it turns out never to have been
    the latest. A window is flagged `is_complete` once `completeness` expects no more messages for it. Messages
    that arrive after that are still counted.

    Two journals coordinate the aggregation and the timer. `counted` stores each micro-batch's changed periods
    and per-partition progress. `marks` stores the `PublishProgress` of each publish. A tick republishes only the
    periods that changed since the previous publish, so its cost does not grow with the age of the stream.
    """

    STATE = """
        current_status string, window_start timestamp, window_end timestamp, msg_partition int, grouping_id bigint,
        count bigint, last_offset bigint, last_time timestamp
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        index: Index,
        clock: Clock | None = None,
        tick_seconds: int = DEFAULT_TICK_SECONDS,
        period_seconds: int = DEFAULT_SLICE_SECONDS,
        completeness: Completeness = Completeness(),
    ) -> None:
        super().__init__(
            spark, work_dir, index, clock, "published_counts", period_seconds
        )
        self.tick_seconds = tick_seconds
        self.completeness = completeness
        self.counted = Journal(spark, f"{work_dir}/counted")
        self.marks = Journal(spark, f"{work_dir}/marks")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Compute window counts and partition progress in a single aggregation so that they stay consistent."""
        windowed = activity.assign_sliding_windows(
            messages.explode_messages(stream, columns=["current_status"])
        )
        return windowed.groupingSets(
            [STATUS_WINDOW_KEY, ["msg_partition"]], *STATUS_WINDOW_KEY, "msg_partition"
        ).agg(
            F.count_if("is_vehicle").alias("count"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_time").alias("last_time"),
        )

    def counts_of(self, state: DataFrame) -> DataFrame:
        return state.where(F.isnotnull("window_end") & (F.col("count") > 0)).select(
            *STATUS_WINDOW_KEY, "count"
        )

    def progress(self) -> DataFrame:
        """Return each partition's maximum processed offset and timestamp, and its lag behind the leading partition."""
        partitions = (
            self.state()
            .where(F.isnull("window_end"))
            .select("msg_partition", "last_offset", "last_time")
        )
        max_time = partitions.agg(F.max("last_time")).scalar()
        return partitions.withColumn(
            "seconds_behind", seconds_between("last_time", max_time)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as changes:
            periods = self.windows.add(self.counts_of(changes))
            times = changes.where(F.isnull("window_end")).select(
                "msg_partition", F.unix_micros("last_time")
            )
            max_times = {
                str(partition): micros for partition, micros in times.collect()
            }
        previous_max_times = (
            self.counted.read(batch_id - 1)["reached"] if batch_id else {}
        )
        self.counted.write(
            batch_id, {"periods": periods, "reached": previous_max_times | max_times}
        )

    def publish(self) -> None:
        """Update the index, then commit progress. A partial failure commits nothing, so the next tick retries it."""
        batch_id = self.counted.newest()
        entry_id = self.marks.newest()
        if batch_id < 0:
            return
        previous = (
            PublishProgress(**self.marks.read(entry_id)) if entry_id >= 0 else None
        )
        now = self.now()
        tick = now - now % (self.tick_seconds * MICROS_PER_SECOND)
        max_times = {
            int(partition): micros
            for partition, micros in self.counted.read(batch_id)["reached"].items()
        }
        watermark = self.completeness.complete_until(max_times)
        current = PublishProgress(
            batch_id, max(tick, previous.tick_micros) if previous else tick, watermark
        )
        if current != previous:
            periods = self.windows.periods
            stale_indices = (
                self._stale_places(periods, previous, current)
                if previous
                else set(range(len(periods)))
            )
            self._republish(periods, stale_indices, current)
            self.marks.write(entry_id + 1, current._asdict())

    def _stale_places(
        self, periods: list[int], previous: PublishProgress, current: PublishProgress
    ) -> set[int]:
        """Return the indices of the `periods` whose documents may differ between `previous` and `current`.

        A window remains the latest until the next one closes, so a change also affects the preceding period.
        """
        batch_ids = range(previous.batch_id + 1, current.batch_id + 1)
        spans = [
            (period, period)
            for batch_id in batch_ids
            for period in self.counted.read(batch_id)["periods"]
        ]
        for times in (
            (previous.tick_micros, current.tick_micros),
            (previous.complete_micros, current.complete_micros),
        ):
            if times[0] != times[1]:
                spans.append(sorted(map(self.windows.period_at, times)))
        index_ranges = (
            range(bisect_left(periods, low) - 1, bisect_right(periods, high))
            for low, high in spans
        )
        return set().union(*index_ranges) - {-1}

    def _republish(
        self, periods: list[int], stale_indices: set[int], progress: PublishProgress
    ) -> None:
        stale_periods = [periods[i] for i in stale_indices]
        counts = self.windows.read(
            {period for i in stale_indices for period in periods[i : i + 2]}
        )
        tick_time = timestamp_literal(progress.tick_micros)
        documents = (
            activity.publications(counts, tick_time, self.tick_seconds)
            .where(self.windows.period().isin(stale_periods))
            .withColumn(
                "is_complete",
                F.col("window_end") <= timestamp_literal(progress.complete_micros),
            )
        )
        self.index.apply(
            with_doc_id(documents, STATUS_WINDOW_KEY), is_removal=F.col("n_ticks") == 0
        )
