"""Trip distance jobs for each stage of the feed. A run also deletes trips that no longer show any movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.jobs.producer import FILE_LINE_ORIGIN_SCHEMA, publish_files
from wayline.jobs.quarantine import quarantine_invalid_rows, quarantine_invalid_messages
from wayline.operators import incremental_distances as incremental
from wayline.operators.documents import with_doc_id
from wayline.operators.ordered import SkewAwareWindow
from wayline.operators.point_files import parse_points
from wayline.operators.reports import COORDINATES, filter_valid_positions
from wayline.operators.trips import path_distances, trip_distances
from wayline.scratch import Materializer, caching, uncached
from wayline.sources.history import HistoryTable
from wayline.sources.indexes import Index
from wayline.sources.keyed import KeyedTable
from wayline.sources.topics import ORIGIN_COLUMN, FolderTopic


def distances_from_point_files(lines: DataFrame, index: Index, work_dir: str) -> None:
    """Compute the distance of each trip in each snapshot of the point files.

    The files have no timestamps, so a trip's points are ordered by file name and line number.
    Lines without a valid trip and point are quarantined in `points`. Only the documents of the
    input snapshots are replaced.
    """
    is_usable = F.col("usable")
    parsed = parse_points(lines).withColumn("line", F.when(~is_usable, F.col("line")))
    points = quarantine_invalid_rows(
        parsed, ~is_usable, f"{work_dir}/points", "snapshot_id"
    ).accepted
    key_cols = ["snapshot_id", "trip"]
    order_cols = ["file_name", "line_no"]
    window = SkewAwareWindow.of(
        points.select(*key_cols, *order_cols, *COORDINATES), key_cols, order_cols
    )
    index.replace(
        with_doc_id(path_distances(window).drop("n_points"), key_cols),
        lines.select("snapshot_id").distinct(),
    )


def distances_from_messages(messages: DataFrame, index: Index, work_dir: str) -> None:
    """Compute trip distances in event-time order. Positions and rejected messages are stored in `positions`."""
    positions = quarantine_invalid_messages(messages, f"{work_dir}/positions").accepted
    index.replace(with_doc_id(trip_distances(positions), ["trip"]))


def distances_from_captures(files: DataFrame, index: Index, work_dir: str) -> None:
    """Backfill every stage from capture files: `lines`, `topic`, `positions` and the distances.

    Ties on report time are broken by capture order rather than topic order.
    """
    topic = FolderTopic(files.sparkSession, f"{work_dir}/topic")
    publish_files(files, topic, work_dir)
    messages = topic.read().withColumn(
        ORIGIN_COLUMN, F.from_json(ORIGIN_COLUMN, FILE_LINE_ORIGIN_SCHEMA)
    )
    positions = quarantine_invalid_messages(
        messages, f"{work_dir}/positions", ORIGIN_COLUMN
    ).accepted
    order_cols = ["report_time", "capture_id", "segment", "file_line", "item_pos"]
    points = (
        filter_valid_positions(positions, "trip")
        .select("*", f"{ORIGIN_COLUMN}.*")
        .select("trip", *order_cols, *COORDINATES)
    )
    index.replace(
        with_doc_id(
            path_distances(SkewAwareWindow.of(points, ["trip"], order_cols)), ["trip"]
        )
    )


class IncrementalDistanceTracker:
    """Incrementally updates trip distances from numbered batches of positions, which may arrive out of order.

    A batch rereads only the time slices in which its trips received new points, so set
    `slice_seconds` close to the time span of one batch, and never change it afterwards.
    """

    def __init__(self, spark: SparkSession, path: str, slice_seconds: int) -> None:
        self.slice_seconds = slice_seconds
        self.points = HistoryTable(spark, f"{path}/points", ["trip"])
        self.slices = KeyedTable(
            spark, f"{path}/slices", ["trip", "slice"], incremental.SLICE_SUMMARY_SCHEMA
        )

    def add(
        self, positions: DataFrame, number: int, keep: Materializer = uncached
    ) -> DataFrame:
        """Add a batch and return the updated totals of the trips with a point in `positions`. Idempotent."""
        new_points = incremental.assign_time_slices(positions, self.slice_seconds)
        with caching() as cache_points:
            points = self.points.extend(new_points, cache_points)
            self.slices.upsert(incremental.summarize_slices(points), number)
        changed_trips = self.slices.changes.read([number]).select("trip")
        return incremental.merge_slice_summaries(
            keep(self.slices.read(among=changed_trips, before=number + 1))
        )


class DistanceTable:
    """A table of distances keyed by trip, updated incrementally with each load."""

    SCHEMA = "load_no int, trip string, action string, n_points bigint, total_distance_km double"

    def __init__(self, spark: SparkSession, path: str, slice_seconds: int) -> None:
        self.odometer = IncrementalDistanceTracker(spark, path, slice_seconds)
        self.totals = KeyedTable(spark, f"{path}/totals", ["trip"], self.SCHEMA)

    def load(self, positions: DataFrame, load_no: int) -> None:
        """Upsert the trips that have a point in this load. A load that already completed is skipped."""
        if self.totals.changes.has(load_no):
            return
        existing_trips = self.totals.read(before=load_no).select(
            "trip", F.lit("update").alias("action")
        )
        action = F.coalesce("action", F.lit("insert")).alias("action")
        with caching() as cache:
            totals = self.odometer.add(positions, load_no, cache).join(
                existing_trips, "trip", "left"
            )
            self.totals.upsert(
                totals.select(
                    F.lit(load_no).alias("load_no"),
                    "trip",
                    action,
                    "n_points",
                    "total_distance_km",
                ),
                load_no,
            )

    def upserts(self) -> DataFrame:
        """Return the rows upserted by every load."""
        return self.totals.changes.read().select(*self.totals.read().columns)
