"""Batch producer that publishes feed captures or historical positions to the topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.jobs.quarantine import quarantine_invalid_rows, append_new_rows
from wayline.operators import capture, intervals
from wayline.operators.messages import serialize_positions
from wayline.schemas import column_names
from wayline.sources.folders import BatchFolder
from wayline.sources.topics import Topic, sort_by_origin, send_new_messages

# Schema of a message's `origin` for each type of source.
LINE_ORIGIN_SCHEMA = "capture_id string, line_no bigint"
FILE_LINE_ORIGIN_SCHEMA = (
    "capture_id string, segment int, file_name string, file_line int"
)
REPLAY_ORIGIN_SCHEMA = "msg_partition int, msg_offset bigint"

# Lines are numbered across a capture's files by reserving this many positions per segment.
_LINES_PER_SEGMENT = 2**31


class SendLedger:
    """Tracks the rows sent to a topic, so the topic is only checked for duplicates after an interrupted send.

    A row is identified by the first column of its `origin` and an integer `position`. The ledger stores these
    positions as an interval set (see `wayline.operators.intervals`), so its size grows with the number of gaps
    rather than the number of messages. Each run writes the resulting set to `begun` as a write-ahead log, sends
    the messages, and then commits that batch in `finished`.
    """

    def __init__(
        self, spark: SparkSession, path: str, origin: str, position: Column
    ) -> None:
        self.origin = origin
        self.key = column_names(origin)[0]
        self.position = position
        self.begun = BatchFolder(
            spark,
            f"{path}/begun",
            f"{origin.partition(',')[0]}, {intervals.BOUNDARIES_SCHEMA}",
        )
        self.finished = BatchFolder(spark, f"{path}/finished")
        self.made_up_for = BatchFolder(spark, f"{path}/made_up_for")

    def positions_of(self, df: DataFrame) -> DataFrame:
        return intervals.from_positions(df, self.key, self.position)

    def runs(self) -> DataFrame:
        """Return the `first` and `last` position of each contiguous processed range."""
        return intervals.runs(self.begun.read(self.finished.batches()[-1:]), self.key)

    def send(
        self,
        df: DataFrame,
        processed_intervals: DataFrame,
        encode: Callable[[DataFrame], DataFrame],
        topic: Topic,
    ) -> None:
        """Send the rows of `df` that no earlier run has sent, using `encode` to build and sort the messages.

        `processed_intervals` covers the positions in `df`, plus any between them that will never produce a message.
        """
        committed_batches = self.finished.batches()
        sent_intervals = self.begun.read(committed_batches[-1:])
        needs_dedup = self._has_doubts(sent_intervals, committed_batches)
        if committed_batches:
            df = intervals.filter_outside_intervals(
                df, sent_intervals, self.key, self.position
            )
            processed_intervals = intervals.union(
                sent_intervals, processed_intervals, self.key
            )
        batch_id = self.begun.write(processed_intervals)
        if needs_dedup:
            send_new_messages(topic, encode(df), self.origin)
        else:
            topic.send(encode(df))
        self.finished.mark(batch_id)

    def _has_doubts(
        self, sent_intervals: DataFrame, committed_batches: list[int]
    ) -> bool:
        """Return True if an interrupted send has positions that no committed send covers."""
        for batch_id in sorted(
            set(self.begun.batches())
            - {*committed_batches, *self.made_up_for.batches()}
        ):
            if (
                not intervals.union(
                    sent_intervals, self.begun.read([batch_id]), self.key
                )
                .exceptAll(sent_intervals)
                .isEmpty()
            ):
                return True
            self.made_up_for.mark(batch_id)
        return False


def open_line_ledger(spark: SparkSession, work_dir: str) -> SendLedger:
    """Open the ledger of line numbers processed by `publish_lines`."""
    return SendLedger(
        spark, f"{work_dir}/sent_lines", LINE_ORIGIN_SCHEMA, F.col("line_no")
    )


def _segment_start() -> Column:
    return F.col("segment").cast("bigint") * _LINES_PER_SEGMENT


def open_file_ledger(spark: SparkSession, work_dir: str) -> SendLedger:
    """Open the ledger of positions processed by `publish_files`. Consecutive segments form one contiguous range."""
    return SendLedger(
        spark,
        f"{work_dir}/sent_files",
        FILE_LINE_ORIGIN_SCHEMA,
        _segment_start() + F.col("file_line"),
    )


def _publish(
    event_lines: DataFrame,
    input_intervals: DataFrame,
    time_col: str,
    ledger: SendLedger,
    topic: Topic,
    work_dir: str,
) -> None:
    def encode(lines: DataFrame) -> DataFrame:
        origin_cols = column_names(ledger.origin)
        return capture.encode_messages(
            lines.sortWithinPartitions(*origin_cols), time_col, origin_cols
        )

    validated = quarantine_invalid_rows(
        capture.validate_lines(event_lines),
        F.isnotnull("reason"),
        f"{work_dir}/lines",
        time_col,
    )
    # Leave lines without an event name unprocessed: a late-arriving earlier line may still supply one.
    pending_intervals = ledger.positions_of(
        validated.quarantined.where(F.col("reason") == "no_event")
    )
    ledger.send(
        validated.accepted,
        intervals.subtract_intervals(input_intervals, pending_intervals, ledger.key),
        encode,
        topic,
    )


def publish_lines(lines: DataFrame, topic: Topic, work_dir: str) -> None:
    """Publish the messages in captured `lines`, skipping those already published with this `work_dir`.

    Rejected lines are quarantined with their reasons in `<work_dir>/lines`, and the totals received
    per capture are written to `<work_dir>/volume`.
    """
    ledger = open_line_ledger(lines.sparkSession, work_dir)
    _publish(
        capture.forward_fill_events(lines),
        ledger.positions_of(lines),
        "received_at",
        ledger,
        topic,
        work_dir,
    )
    BatchFolder(lines.sparkSession, f"{work_dir}/volume").write(
        capture.compute_capture_totals(lines)
    )


def publish_files(files: DataFrame, topic: Topic, work_dir: str) -> None:
    """Publish landed files like `publish_lines`, using each file's landing time as the message timestamp.

    A segment must be complete when it lands, because it is sent only once. Files that do not match the segment
    naming pattern are recorded in `stray_files`.
    """
    append_new_rows(capture.stray_files(files), f"{work_dir}/stray_files")
    segments = capture.filter_capture_segments(files)
    ledger = open_file_ledger(files.sparkSession, work_dir)
    input_intervals = intervals.from_ranges(
        segments, ledger.key, _segment_start(), _segment_start() + _LINES_PER_SEGMENT
    )
    _publish(
        capture.parse_files_with_events(segments),
        input_intervals,
        "landed_at",
        ledger,
        topic,
        work_dir,
    )


def replay_positions(positions: DataFrame, topic: Topic, work_dir: str) -> None:
    """Republish stored positions as their original messages, sending each once as long as `work_dir` is retained."""

    def encode(unsent: DataFrame) -> DataFrame:
        return sort_by_origin(serialize_positions(unsent), REPLAY_ORIGIN_SCHEMA)

    ledger = SendLedger(
        positions.sparkSession,
        f"{work_dir}/sent_offsets",
        REPLAY_ORIGIN_SCHEMA,
        F.col("msg_offset"),
    )
    ledger.send(positions, ledger.positions_of(positions), encode, topic)
