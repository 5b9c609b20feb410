"""Incrementally update the map's trajectory lines as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    hour_of_day,
    time_bucket_index,
)
from wayline.operators.documents import with_doc_id
from wayline.operators.maps import TRAJECTORY_KEY
from wayline.operators.messages import positions
from wayline.operators.reports import COORDINATES, filter_valid_positions
from wayline.schemas import REPORT_KEY
from wayline.scratch import cached
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import Index
from wayline.streaming.job import StreamJob
from wayline.streaming.line_state import (
    BUNDLES_SCHEMA,
    CHUNKS_SCHEMA,
    LINES_SCHEMA,
    ChunkBuilder,
    LineAssembler,
    bundled,
)


class TrajectoryIndexer(StreamJob):
    """Maintains lines in `index` for each vehicle, trip and day, split at gaps longer than `max_gap_seconds`.

    Consecutive reports at the same location collapse into one vertex, and a line needs at least two. Lines are
    built in Spark's state store (see `wayline.streaming.line_state`), which has enough state to apply any point,
    however late. Each trigger therefore upserts changed lines and deletes superseded ones without reading a table
    or the index.

    State grows without bound unless `settle_seconds` is set. Once an earlier batch has seen a point with a record
    time `settle_seconds` past the end of a day, that day's lines are final and its state is evicted. Later reports
    for that day go to `overdue` instead of the index. Set this before the first run and do not change it afterwards.
    """

    OVERDUE = """
        id string, trip string, report_time timestamp, longitude double, latitude double,
        msg_partition int, msg_offset bigint, item_pos int
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        index: Index,
        max_gap_seconds: int = 300,
        settle_seconds: int | None = None,
    ) -> None:
        if settle_seconds is not None and settle_seconds < 0:
            raise ValueError("A day cannot settle before it has ended.")
        super().__init__(spark, work_dir)
        self.index = index
        self.max_gap_seconds = max_gap_seconds
        self.settle_seconds = settle_seconds
        self.overdue = BatchFolder(spark, f"{work_dir}/overdue", self.OVERDUE)

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = filter_valid_positions(
            positions(stream, ["id", "trip", "updated_at", *COORDINATES]), "id"
        )
        time_mode, settle_millis = "None", None
        if self.settle_seconds is not None:
            # `msg_time` is not selected below, so the watermark drives the timers without Spark dropping late rows.
            reports = reports.withWatermark("msg_time", "0 seconds")
            time_mode = "EventTime"
            settle_millis = 1_000 * self.settle_seconds
        points = reports.select(
            "id",
            "trip",
            time_bucket_index("report_time", DAY).cast("int").alias("day"),
            hour_of_day("report_time").alias("slice"),
            F.unix_micros("report_time").alias("time"),
            *REPORT_KEY,
            "longitude",
            "latitude",
        )
        # Bundle points map-side; the chunk builder's shuffle then co-locates each slice's bundles.
        bundles = points.mapInArrow(bundled, BUNDLES_SCHEMA)
        max_gap_micros = self.max_gap_seconds * MICROS_PER_SECOND
        builder = ChunkBuilder(settle_millis, max_gap_micros)
        assembler = LineAssembler(max_gap_micros, settle_millis)
        chunks = bundles.groupBy(*TRAJECTORY_KEY, "slice").transformWithState(
            builder, CHUNKS_SCHEMA, "Append", time_mode
        )
        return chunks.groupBy(*TRAJECTORY_KEY).transformWithState(
            assembler, LINES_SCHEMA, "Append", time_mode
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.settle_seconds is None:
            return self._draw(batch)
        with cached(batch) as changes:
            self._draw(changes.where(F.isnull("overdue_report")))
            self._set_aside(changes.where(F.isnotnull("overdue_report")), batch_id)

    def _set_aside(self, late_points: DataFrame, batch_id: int) -> None:
        vertex = F.col("coordinates")[0]
        report_key = F.col("overdue_report")
        reports = late_points.select(
            "id",
            "trip",
            F.timestamp_micros("start_time").alias("report_time"),
            vertex[0].alias("longitude"),
            vertex[1].alias("latitude"),
            report_key[0].cast("int").alias("msg_partition"),
            report_key[1].alias("msg_offset"),
            report_key[2].cast("int").alias("item_pos"),
        )
        if not reports.isEmpty():
            self.overdue.write(reports, batch_id)

    def _draw(self, batch: DataFrame) -> None:
        last_vertex = F.try_element_at("coordinates", F.lit(-1))
        lines = batch.select(
            "id",
            "trip",
            F.date_from_unix_date("day").alias("day"),
            *(
                F.timestamp_micros(name).alias(name)
                for name in ("start_time", "end_time")
            ),
            F.size("coordinates").cast("bigint").alias("n_vertices"),
            last_vertex[0].alias("last_lon"),
            last_vertex[1].alias("last_lat"),
            F.struct(F.lit("LineString").alias("type"), "coordinates").alias("shape"),
        )
        self.index.apply(
            with_doc_id(lines, ["id", "trip", "start_time"]),
            is_removal=F.col("n_vertices") == 0,
        )
