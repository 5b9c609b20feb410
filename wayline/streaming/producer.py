"""Streaming producer for capture files that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.jobs.producer import FILE_LINE_ORIGIN_SCHEMA
from wayline.operators import capture
from wayline.operators.capture import FILE_KEY
from wayline.operators.ordered import SkewAwareWindow, forward_fill, running_count
from wayline.schemas import column_names
from wayline.scratch import cached
from wayline.sources.folders import BatchFolder
from wayline.sources.keyed import KeyedTable
from wayline.sources.topics import Topic, send_new_messages
from wayline.streaming.job import StreamJob

_SEGMENTS_SCHEMA = "capture_id string, segment int, last_name string"
_LINES_SCHEMA = (
    f"{FILE_LINE_ORIGIN_SCHEMA}, landed_at timestamp, line string, event string"
)


def resolve_inherited_names(segments_df: DataFrame) -> DataFrame:
    """Return the inherited event name and an `is_certain` flag for each landed segment.

    The flag is true when no segment is missing between this one and the one that set the name, or
    the start of the capture if none did.
    """
    segment_window = SkewAwareWindow.of(segments_df, ["capture_id"], ["segment"]).add(
        n_landed=running_count()
    )
    n_missing = F.col("segment") + 1 - F.col("n_landed")
    name_source = F.when(
        F.isnotnull("last_name"), F.struct("last_name", n_missing.alias("n_missing"))
    )
    return segment_window.add(
        setter=forward_fill(name_source, include_own=False)
    ).rows.select(
        *FILE_KEY,
        F.col("setter.last_name").alias("inherited_name"),
        (n_missing == F.coalesce("setter.n_missing", F.lit(0))).alias("is_certain"),
    )


class CapturePublisher(StreamJob):
    """Publishes each line as soon as its event name is resolved.

    Only lines before a file's first event line can depend on a missing file. They are buffered in
    `waiting` until that file arrives or `flush` is called. Rejected lines are written to `rejects`
    with a reason, and files that do not match the segment naming pattern to `stray_files`.
    """

    def __init__(self, spark: SparkSession, work_dir: str, topic: Topic) -> None:
        super().__init__(spark, work_dir)
        self.topic = topic
        self.segments = KeyedTable(
            spark, f"{work_dir}/segments", FILE_KEY, _SEGMENTS_SCHEMA
        )
        self.waiting = BatchFolder(spark, f"{work_dir}/waiting", _LINES_SCHEMA)
        self.rejects = BatchFolder(
            spark, f"{work_dir}/rejects", f"{_LINES_SCHEMA}, reason string"
        )
        self.stray_files = BatchFolder(spark, f"{work_dir}/stray_files")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches use even versions, reserving the odd version after each for a flush.
        version = 2 * batch_id
        is_retry = self.segments.changes.has(version)
        with cached(batch_df) as landed_df:
            self.stray_files.write(capture.stray_files(landed_df), version)
            files_df = capture.filter_capture_segments(landed_df)
            self.segments.upsert(
                capture.file_summaries(files_df).drop("n_lines"), version
            )
            pending_df = self.waiting.latest(before=version)
            new_lines_df = capture.fill_events_within_files(
                capture.split_files_into_lines(files_df)
            ).select(*pending_df.columns)
            capture_ids_df = files_df.select("capture_id").union(
                pending_df.select("capture_id")
            )
            with cached(
                self._name(pending_df.union(new_lines_df), capture_ids_df, version)
            ) as lines_df:
                self._publish(lines_df.where("is_certain"), version, is_retry)
                self.waiting.write(
                    lines_df.where(~F.col("is_certain")).select(*pending_df.columns),
                    version,
                )

    def flush(self) -> None:
        """Publish all pending lines, treating missing files as empty. The stream must be stopped.

        If this fails, retry it before resuming the stream.
        """
        next_segments_version = self.segments.changes.next_number()
        version = self.waiting.next_number()
        if next_segments_version > version:
            raise RuntimeError(
                "The last micro-batch is unfinished; resume the stream before a flush."
            )
        pending_df = self.waiting.latest()
        if not pending_df.isEmpty():
            self._publish(
                self._name(pending_df, pending_df.select("capture_id"), version),
                version,
                may_be_repeat=True,
            )
            self.waiting.write(pending_df.limit(0), version)

    def _name(
        self, lines_df: DataFrame, capture_ids_df: DataFrame, version: int
    ) -> DataFrame:
        """Add the `inherited_name` and `is_certain` columns to the lines of the given captures."""
        names_df = resolve_inherited_names(
            self.segments.read(among=capture_ids_df.distinct(), before=version + 1)
        )
        return lines_df.join(names_df, list(FILE_KEY)).withColumn(
            "is_certain", F.isnotnull("event") | F.col("is_certain")
        )

    def _publish(self, lines_df: DataFrame, version: int, may_be_repeat: bool) -> None:
        """Publish valid lines and record rejected ones. Only a possible retry deduplicates against the topic."""
        resolved_df = lines_df.withColumn(
            "event", F.coalesce("event", "inherited_name")
        ).select(*column_names(_LINES_SCHEMA))
        with cached(capture.validate_lines(resolved_df)) as validated_df:
            key_columns = column_names(FILE_LINE_ORIGIN_SCHEMA)
            messages_df = capture.encode_messages(
                validated_df.sortWithinPartitions(*key_columns),
                "landed_at",
                key_columns,
            )
            if may_be_repeat:
                send_new_messages(self.topic, messages_df, FILE_LINE_ORIGIN_SCHEMA)
            else:
                self.topic.send(messages_df)
            self.rejects.write(capture.filter_rejected_lines(validated_df), version)
