"""Streaming jobs whose results depend on the order of a vehicle's reports and are corrected for late data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.columns import all_not_null
from wayline.functions.geo import EARTH_RADIUS_KM, haversine_km
from wayline.functions.times import add_seconds, seconds_between, time_bucket_index
from wayline.operators.documents import with_doc_id
from wayline.operators.incremental_distances import assign_time_slices, summarize_slices
from wayline.operators.ordered import SkewAwareWindow, backward_fill, lag_struct
from wayline.operators.reports import COORDINATES, filter_valid_positions, path_sort_key
from wayline.schemas import ARRIVING, PATH_ORDER, REPORT_KEY, STOPPED
from wayline.scratch import cached
from wayline.sources.history import SLICE_COLUMN, HistoryTable
from wayline.sources.indexes import Index
from wayline.sources.keyed import KeyedTable
from wayline.streaming.job import DEFAULT_SLICE_SECONDS, StreamJob
from wayline.streaming.running import (
    BATCH_ID,
    IS_NEW,
    RunningResultJob,
    deduplicate_rows,
)
from wayline.streaming.running_state import (
    SLICE_START_SCHEMA,
    POINT_SCHEMA,
    PATH_SEGMENT_SCHEMA,
    TRIP_TOTAL_SCHEMA,
    DistanceAccumulator,
    SliceCrossingDetector,
)

_REPORT_KEY_COLUMNS = "msg_partition int, msg_offset bigint, item_pos int"


class DistanceTracker(RunningResultJob):
    """Upserts the total distance into `index` for every trip that receives a new point.

    A point, however late, affects only the path segment of its own time slice and the two legs connecting it
    to adjacent slices. Rounding can reduce a total to 0 when a late point splits the trip's only leg, so
    zero-distance trips are also written. Readers that want only trips that moved must filter them out.
    """

    SUMMARIES = f"trip string, {SLICE_COLUMN} bigint, {PATH_SEGMENT_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        index: Index,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir, ["trip"])
        self.index = index
        self.slice_seconds = slice_seconds

    def transform(self, stream: DataFrame) -> DataFrame:
        return assign_time_slices(stream, self.slice_seconds)

    def summarize(self, points_df: DataFrame) -> DataFrame:
        endpoint_columns = (
            F.col(endpoint)[axis].alias(f"{endpoint}_{axis[:3]}")
            for endpoint in ("start", "end")
            for axis in COORDINATES
        )
        last_time = F.unix_micros("last_time").alias("last_time")
        return summarize_slices(points_df).select(
            "trip", SLICE_COLUMN, "n_points", "inner_legs", last_time, *endpoint_columns
        )

    def stitch(self, summaries_df: DataFrame) -> DataFrame:
        processor = DistanceAccumulator(EARTH_RADIUS_KM)
        return summaries_df.groupBy("trip").transformWithState(
            processor, f"trip string, {TRIP_TOTAL_SCHEMA}", "Append", "None"
        )

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        last_time = F.timestamp_micros("last_time")
        km = F.col("legs") / 100
        totals_df = changes_df.select(
            "trip",
            "n_points",
            last_time.alias("last_time"),
            km.alias("total_distance_km"),
        )
        self.index.write(with_doc_id(totals_df, ["trip"]))


class Zone(NamedTuple):
    """A circular geofence covering all points within `radius_m` of its centre."""

    latitude: float
    longitude: float
    radius_m: float


class GeofenceWatcher(RunningResultJob):
    """Maintains a `crossings` table of every point at which a vehicle entered or exited `zone`.

    A new point affects only its own result and that of the next point. Within a time slice, this needs no state.
    Only the first point of each slice goes through the state store, as it depends on how the previous slice ended.
    """

    SUMMARIES = (
        f"id string, {SLICE_COLUMN} bigint, {SLICE_START_SCHEMA}, is_crossing boolean"
    )
    SCHEMA = f"{_REPORT_KEY_COLUMNS}, id string, trip string, report_time timestamp, crossing string"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        zone: Zone,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir, ["id"])
        self.zone = zone
        self.slice_seconds = slice_seconds
        self.crossings = KeyedTable(
            spark, f"{work_dir}/crossings", ["id", *REPORT_KEY], self.SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        distance_m = 1000 * haversine_km(
            F.lit(self.zone.latitude), F.lit(self.zone.longitude), *COORDINATES
        )
        return filter_valid_positions(stream, "id").select(
            "id",
            time_bucket_index("report_time", self.slice_seconds).alias(SLICE_COLUMN),
            F.unix_micros("report_time").alias("report_time"),
            *REPORT_KEY,
            "trip",
            (distance_m <= self.zone.radius_m).alias("is_inside"),
        )

    def summarize(self, points_df: DataFrame) -> DataFrame:
        point_columns = [*PATH_ORDER, "trip", "is_inside"]
        endpoints_df = points_df.groupBy("id", SLICE_COLUMN).agg(
            F.min_by(F.struct(*point_columns), path_sort_key()).alias("first"),
            F.max_by("is_inside", path_sort_key()).alias("ends_inside"),
        )
        slice_starts_df = endpoints_df.select(
            "id", SLICE_COLUMN, "first.*", "ends_inside"
        )

        slice_window = SkewAwareWindow.of(
            deduplicate_rows(points_df), ["id", SLICE_COLUMN], PATH_ORDER
        ).add(before=lag_struct("is_inside", IS_NEW))
        is_crossing = F.col("is_inside") != F.col("before.is_inside")
        should_emit = F.when(F.col(IS_NEW), is_crossing).otherwise(
            F.col("before")[IS_NEW]
        )
        intra_slice_df = slice_window.rows.where(should_emit).select(
            "id", SLICE_COLUMN, *point_columns, is_crossing.alias("is_crossing")
        )
        return slice_starts_df.unionByName(intra_slice_df, allowMissingColumns=True)

    def stitch(self, summaries_df: DataFrame) -> DataFrame:
        is_slice_start = F.isnull("is_crossing")
        output_schema = f"id string, {POINT_SCHEMA}, is_crossing boolean"
        resolved_starts_df = (
            summaries_df.where(is_slice_start)
            .groupBy("id")
            .transformWithState(
                SliceCrossingDetector(), output_schema, "Append", "None"
            )
        )
        return summaries_df.where(~is_slice_start).unionByName(
            resolved_starts_df, allowMissingColumns=True
        )

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        crossing = F.when(
            F.col("is_crossing"), F.when(F.col("is_inside"), "enter").otherwise("exit")
        )
        changes_by_point = changes_df.groupBy(
            *REPORT_KEY,
            "id",
            "trip",
            F.timestamp_micros("report_time").alias("report_time"),
        )
        latest_df = changes_by_point.agg(
            F.max(F.struct(BATCH_ID, crossing.alias("crossing")))["crossing"].alias(
                "crossing"
            )
        )
        self.crossings.upsert(latest_df, batch_id, is_deletion=F.isnull("crossing"))


class ArrivalMatcher(StreamJob):
    """Maintains a `matches` table pairing each approach to a stop with the vehicle's next stop event there, if any.

    A stop event matches only if it occurs within `within_seconds` of the approach. Stop events are replicated
    to the earlier slices whose approaches they could match, so each slice can be processed independently.
    """

    SCHEMA = f"""
        {_REPORT_KEY_COLUMNS}, id string, stop string, arriving_at timestamp, stopped_at timestamp,
        wait_seconds double
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        within_seconds: int = 120,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir)
        self.within_seconds = within_seconds
        self.slice_seconds = slice_seconds
        self.history = HistoryTable(spark, f"{work_dir}/history", ["id", "stop"])
        self.matches = KeyedTable(spark, f"{work_dir}/matches", REPORT_KEY, self.SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        status = F.col("current_status")
        lookback_start = F.when(
            status == STOPPED, add_seconds("msg_time", -self.within_seconds)
        ).otherwise(F.col("msg_time"))
        slices = F.sequence(
            time_bucket_index(lookback_start, self.slice_seconds),
            time_bucket_index("msg_time", self.slice_seconds),
        )
        is_approach = (status == ARRIVING).alias("is_approach")
        return stream.where(
            all_not_null("id", "stop") & status.isin(ARRIVING, STOPPED)
        ).select(
            "id",
            "stop",
            F.explode(slices).alias(SLICE_COLUMN),
            "msg_time",
            is_approach,
            *REPORT_KEY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.history.extend(batch_df)) as reports_df:
            # Stop events sort first on timestamp ties, so an approach matches only strictly later ones.
            sort_columns = ["msg_time", "is_approach", *REPORT_KEY]
            stop_window = SkewAwareWindow.of(
                reports_df, ["id", "stop", SLICE_COLUMN], sort_columns, distinct=True
            ).add(halt=backward_fill(F.when(~F.col("is_approach"), F.col("msg_time"))))
            wait_seconds = seconds_between("msg_time", "halt")
            is_match = wait_seconds <= self.within_seconds
            matches_df = stop_window.rows.where("is_approach").select(
                *REPORT_KEY,
                "id",
                "stop",
                F.col("msg_time").alias("arriving_at"),
                F.when(is_match, F.col("halt")).alias("stopped_at"),
                F.when(is_match, wait_seconds).alias("wait_seconds"),
            )
            self.matches.upsert(matches_df, batch_id)
