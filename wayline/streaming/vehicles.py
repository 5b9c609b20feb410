"""Streaming jobs that maintain tables of vehicle positions, service sessions and inactivity alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.columns import floor_div, all_not_null
from wayline.functions.times import MICROS_PER_SECOND, time_bucket_index
from wayline.operators import fleet, messages, silences
from wayline.schemas import CHANGE_EVENTS, POSITIONS_SCHEMA, REPORT_KEY
from wayline.scratch import cached
from wayline.sources.folders import BatchFolder
from wayline.sources.history import SLICE_COLUMN, HistoryTable
from wayline.sources.keyed import KeyedTable
from wayline.streaming.job import DEFAULT_SLICE_SECONDS, StreamJob
from wayline.streaming.running import IS_NEW, RunningResultJob, deduplicate_rows
from wayline.streaming.running_state import BURST_SCHEMA, SESSION_SCHEMA, SessionMerger


class FleetTracker(StreamJob):
    """Maintains each vehicle's latest report in `fleet`. The state is one row per vehicle."""

    output_mode = "update"

    SCHEMA = """
        id string, as_of timestamp, current_status string, latitude double, longitude double,
        route string, stop string, trip string, removed_at timestamp
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(spark, work_dir)
        self.fleet = KeyedTable(spark, f"{work_dir}/fleet", ["id"], self.SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return fleet.build_live_fleet(
            messages.changes(stream, ["id", "updated_at", *fleet.VEHICLE_STATE_COLUMNS])
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.fleet.upsert(batch.where(F.isnotnull("as_of")), batch_id)


class ReportDeduplicator(StreamJob):
    """Appends each report to `reports` once, however late its duplicates arrive.

    The deduplication key is `id` and `updated_at`; reports missing either go to `unkeyed`. Previously seen
    keys are stored by `updated_at` time slice, so a batch checks only the slices that its reports fall in.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir)
        self.slice_seconds = slice_seconds
        self.seen = HistoryTable(spark, f"{work_dir}/seen", ["id", "updated_at"])
        self.reports = BatchFolder(spark, f"{work_dir}/reports", POSITIONS_SCHEMA)
        self.unkeyed = BatchFolder(spark, f"{work_dir}/unkeyed", POSITIONS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.positions(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = list(self.seen.keys)
        with cached(batch) as reports:
            keyed_reports = reports.where(all_not_null(*key_cols))
            batch_keys = keyed_reports.select(
                *key_cols,
                time_bucket_index("updated_at", self.slice_seconds).alias(SLICE_COLUMN),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            seen_keys = self.seen.matching(batch_keys).where(
                F.col("batch_id") < batch_id
            )
            earliest = F.min_by(
                F.struct(*reports.columns), F.struct("msg_time", *REPORT_KEY)
            )
            new_reports = (
                keyed_reports.groupBy(*key_cols)
                .agg(earliest.alias("first"))
                .join(seen_keys, key_cols, "left_anti")
            )
            self.reports.write(new_reports.select("first.*"), batch_id)
            self.unkeyed.write(reports.where(~all_not_null(*key_cols)), batch_id)
            self.seen.append(batch_keys.distinct())


class SessionTracker(RunningResultJob):
    """Maintains each vehicle's service sessions in `sessions`; a gap longer than `gap_seconds` ends a session.

    New reports are pre-aggregated into bursts: one per vehicle and time slot of `gap_seconds`, plus one for each
    trip that is new to the slot. Reports in the same slot always share a session, so a late report's burst is
    enough to extend or merge sessions.
    """

    SUMMARIES = f"id string, {BURST_SCHEMA}"
    SCHEMA = "id string, session_start timestamp, session_end timestamp, n_reports bigint, n_trips bigint"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        gap_seconds: int = 600,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir, ["id", "slot"])
        self.gap_seconds = gap_seconds
        self.slots_per_slice = max(1, slice_seconds // gap_seconds)
        self.sessions = KeyedTable(
            spark, f"{work_dir}/sessions", ["id", "session_start"], self.SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        slot = time_bucket_index("msg_time", self.gap_seconds)
        reports = stream.where(F.isnotnull("id")).select(
            "id", "trip", "msg_time", *REPORT_KEY
        )
        return reports.withColumns(
            {"slot": slot, SLICE_COLUMN: floor_div(slot, self.slots_per_slice)}
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        time_micros = F.unix_micros("msg_time")
        by_trip = (
            deduplicate_rows(df)
            .groupBy("id", "slot", "trip")
            .agg(
                F.min(time_micros).alias("start"),
                F.max(time_micros).alias("end"),
                F.count_if(IS_NEW).alias("n_reports"),
                F.bool_and(IS_NEW).alias(IS_NEW),
            )
        )
        return (
            by_trip.where(F.col("n_reports") > 0)
            .groupBy("id", "slot", F.when(F.col(IS_NEW), F.col("trip")).alias("trip"))
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.sum("n_reports").alias("n_reports"),
            )
            .select("id", "start", "end", "n_reports", "trip")
        )

    def stitch(self, summaries: DataFrame) -> DataFrame:
        merger = SessionMerger(self.gap_seconds * MICROS_PER_SECOND)
        schema = f"id string, {SESSION_SCHEMA}, is_void boolean"
        return summaries.groupBy("id").transformWithState(
            merger, schema, "Append", "None"
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        bounds = (
            F.timestamp_micros(name).alias(f"session_{name}")
            for name in ("start", "end")
        )
        n_reports = F.when(~F.col("is_void"), F.col("n_reports")).alias("n_reports")
        self.sessions.upsert(
            changes.select("id", *bounds, n_reports, "n_trips"),
            batch_id,
            F.isnull("n_reports"),
        )


class InactivityMonitor(StreamJob):
    """Records an alert in `alerts` whenever a vehicle that has not been removed sends no reports for `seconds`.

    Time advances with the topic's message timestamps, so an alert fires without another message from its vehicle.
    A late report that fills the gap retracts the alert.

    A vehicle that keeps reporting only extends its activity interval in `recent`, which has about one row per
    vehicle in service. Its history in `ended` is read only when an interval starts or ends.
    """

    SCHEMA = "id string, last_seen timestamp, resumed_at timestamp"

    def __init__(self, spark: SparkSession, work_dir: str, seconds: int = 120) -> None:
        super().__init__(spark, work_dir)
        self.seconds = seconds
        self.recent = BatchFolder(spark, f"{work_dir}/recent", silences.INTERVAL_SCHEMA)
        self.ended = KeyedTable(
            spark,
            f"{work_dir}/ended",
            [*silences.INTERVAL_KEY, "first", "last"],
            silences.INTERVAL_SCHEMA,
        )
        self.alerts = KeyedTable(
            spark, f"{work_dir}/alerts", ["id", "last_seen"], self.SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Messages without a vehicle ID form their own intervals, which only advance stream time.
        return messages.explode_messages(stream, CHANGE_EVENTS, ["id"]).select(
            "id",
            (F.isnotnull("id") & fleet.is_removal()).alias("is_removal"),
            "msg_time",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.recent.latest(before=batch_id)
        open_intervals = previous.where(
            ~silences.is_interval_closed(self._clock(previous), self.seconds)
        )
        combined_intervals = open_intervals.unionByName(
            silences.build_slot_intervals(batch, self.seconds)
        )
        self.recent.write(
            silences.merge_intervals(combined_intervals, self.seconds), batch_id
        )

        recent = self.recent.read([batch_id])
        stream_time = self._clock(recent)
        vehicle_intervals = recent.where(F.isnotnull("id"))
        self.ended.upsert(
            vehicle_intervals.where(
                silences.is_interval_closed(stream_time, self.seconds)
            ),
            batch_id,
        )
        new_intervals = vehicle_intervals.join(
            open_intervals, [*silences.INTERVAL_KEY, "first"], "left_anti"
        )
        changed_ids = (
            self.ended.changes.read([batch_id])
            .select("id")
            .union(new_intervals.select("id"))
        )
        with cached(changed_ids.distinct()) as vehicle_ids:
            past_intervals = self.ended.read(among=vehicle_ids, before=batch_id)
            intervals = vehicle_intervals.join(
                vehicle_ids, "id", "left_semi"
            ).unionByName(past_intervals)
            self.alerts.synchronize(
                silences.find_silences(intervals, stream_time, self.seconds),
                batch_id,
                among=vehicle_ids,
            )

    @staticmethod
    def _clock(intervals: DataFrame) -> Column:
        return intervals.agg(F.max("last")).scalar()
