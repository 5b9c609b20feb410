"""Consumer jobs that derive position documents, visit counts and status windows from one topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.operators import activity, messages
from wayline.operators.activity import Clock
from wayline.operators.documents import to_live_position_documents, with_doc_id
from wayline.operators.point_files import POINT_KEY
from wayline.scratch import cached
from wayline.sources.files import (
    POINT_COUNTS_SCHEMA,
    open_point_exports,
    read_point_counts,
)
from wayline.sources.folders import BatchFolder, empty_dataframe
from wayline.sources.indexes import Index
from wayline.sources.windows import STATUS_COUNTS_SCHEMA, STATUS_WINDOW_KEY, WindowTable
from wayline.streaming.job import (
    DEFAULT_TRIGGER_INTERVAL,
    DEFAULT_SLICE_SECONDS,
    StreamJob,
    start_jobs,
)
from wayline.streaming.live_tables import LiveTableJob


class PositionIndexer(StreamJob):
    """Writes one document per report to `index`, and malformed messages to `quarantine`."""

    def __init__(self, spark: SparkSession, work_dir: str, index: Index) -> None:
        super().__init__(spark, work_dir)
        self.index = index
        self.quarantine = BatchFolder(spark, f"{work_dir}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.explode_messages(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as exploded_df:
            self.index.append(
                to_live_position_documents(messages.select_vehicles(exploded_df)),
                self.query_id(),
                batch_id,
            )
            self.quarantine.write(
                messages.select_rejected_messages(exploded_df), batch_id
            )


class VisitCounter(LiveTableJob):
    """Counts reports per trip and point, and periodically exports the full table as CSV.

    Each task writes its own state partition to a file, so exports need no shuffle, and a slow export
    does not block the aggregation. Each export is a folder under `exports`, numbered with the ID of the last
    micro-batch it includes. No new export is written until another micro-batch is committed.

    The table only grows, so a long-running job can limit full exports to one per `whole_every` micro-batches.
    Ticks in between write only the changed counts, in the same format, to a folder under `updates`. A point's
    current count is its maximum across the last full export and all later updates; see `exported`.
    """

    STATE = POINT_COUNTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        view: str = "visit_counts",
        whole_every: int = 1,
    ) -> None:
        super().__init__(spark, work_dir, view)
        self.whole_every = whole_every
        self.exports = open_point_exports(spark, f"{work_dir}/exports")
        self.updates = open_point_exports(spark, f"{work_dir}/updates")
        self._last_whole, *update_ids = self._current_exports()
        self._last_written = max(update_ids, default=self._last_whole)

    def transform(self, stream: DataFrame) -> DataFrame:
        return activity.visit_counts(messages.positions(stream, POINT_KEY))

    def tick(self) -> None:
        batch_id = self.commits.newest()
        if batch_id > self._last_written:
            self._export(batch_id)
        super().tick()

    def _export(self, batch_id: int) -> None:
        is_full_export_due = (
            self._last_whole < 0 or batch_id - self._last_whole >= self.whole_every
        )
        if is_full_export_due or not self.has_changes(self._last_written):
            self._last_whole = self.exports.write(self.state(batch_id), batch_id)
        else:
            self.updates.write(
                self.changes(self._last_written, batch_id).drop("batch_id"), batch_id
            )
        self._last_written = batch_id

    def _current_exports(self) -> list[int]:
        """Return the batch ID of the last full export (-1 if none), followed by the IDs of later updates."""
        # List updates first so that a concurrent write cannot leave a gap between the two listings.
        update_ids = self.updates.batches()
        full_export_id = max(self.exports.batches(), default=-1)
        return [
            full_export_id,
            *(batch_id for batch_id in update_ids if batch_id > full_export_id),
        ]

    def exported(self) -> DataFrame:
        """Return the counts as of the last tick, using only the exported CSV files."""
        full_export_id, *update_ids = self._current_exports()
        if full_export_id < 0:
            return empty_dataframe(self.spark, self.STATE)
        counts_df = read_point_counts(
            self.spark,
            [
                self.exports.batch_path(full_export_id),
                *map(self.updates.batch_path, update_ids),
            ],
        )
        return counts_df.groupBy(*POINT_KEY).agg(F.max("count").alias("count"))


class StatusCounter(LiveTableJob):
    """Counts reports per status in sliding windows. Late reports are never dropped.

    If `index` is set, the timer publishes the latest closed window as of `clock` (the current time by default),
    so windows are published even while the feed is idle. To support this, changed counts are written to `windows`
    in partitions of `period_seconds`, and each tick reads one. Do not change `period_seconds` between runs.
    """

    STATE = STATUS_COUNTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        index: Index | None = None,
        clock: Clock | None = None,
        view: str = "status_counts",
        period_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir, view)
        self.index = index
        self.clock = F.current_timestamp() if clock is None else clock
        self.windows = (
            None
            if index is None
            else WindowTable(spark, f"{work_dir}/windows", period_seconds)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return activity.status_counts(messages.positions(stream, ["current_status"]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.windows is None:
            return super().process(batch_df, batch_id)
        with cached(batch_df) as changes_df:
            self.windows.add(changes_df)

    def tick(self) -> None:
        if self.windows is not None:
            self.publish()
        super().tick()

    def now(self) -> int:
        """Return the clock time in epoch microseconds, or 0 if the clock is null (not yet started)."""
        return (
            self.spark.sql("VALUES (0)")
            .select(F.unix_micros(F.lit(self.clock)))
            .collect()[0][0]
            or 0
        )

    def publish(self) -> None:
        self.index.write(
            with_doc_id(self.windows.latest_closed(self.now()), STATUS_WINDOW_KEY)
        )

    def counts_of(self, state_df: DataFrame) -> DataFrame:
        return state_df

    def read(self) -> DataFrame:
        return self.counts_of(self.state()).withColumn(
            "is_closed", activity.is_closed(self.clock)
        )


@dataclass(frozen=True)
class ConsumerConfig:
    work_dir: str
    position_index: Index
    window_index: Index
    clock: Clock | None = None
    period_seconds: int = DEFAULT_SLICE_SECONDS
    whole_export_every: int = 1


class Consumer:
    """Runs all three consumer jobs from one configuration. Each runs independently with its own checkpoint."""

    def __init__(self, spark: SparkSession, config: ConsumerConfig) -> None:
        self.positions = PositionIndexer(
            spark, f"{config.work_dir}/positions", config.position_index
        )
        self.visits = VisitCounter(
            spark, f"{config.work_dir}/visits", whole_every=config.whole_export_every
        )
        self.statuses = StatusCounter(
            spark,
            f"{config.work_dir}/statuses",
            config.window_index,
            config.clock,
            period_seconds=config.period_seconds,
        )

    def start(
        self, stream: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start all jobs, or stop them all if one fails to start. Use `await_queries` to surface later failures."""
        return start_jobs([self.positions, self.visits, self.statuses], stream, every)
