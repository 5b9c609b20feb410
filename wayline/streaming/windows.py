"""Two other views of the status windows: final counts on the vehicles' clocks, and vehicle counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline import schemas
from wayline.functions.times import (
    add_seconds,
    report_time,
    seconds_between,
    time_bucket_index,
)
from wayline.operators.activity import (
    WINDOW_BOUNDS,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    assign_sliding_windows,
)
from wayline.operators.quality import CLOCK_TOLERANCE_SECONDS
from wayline.operators.reports import with_report_time
from wayline.schemas import PATH_ORDER, REPORT_KEY
from wayline.scratch import cached
from wayline.sources.folders import BatchFolder
from wayline.sources.history import SLICE_COLUMN, HistoryTable
from wayline.sources.keyed import KeyedTable
from wayline.sources.windows import STATUS_COUNTS_SCHEMA, STATUS_WINDOW_KEY
from wayline.streaming.job import DEFAULT_SLICE_SECONDS, StreamJob


class FinalStatusCounter(StreamJob):
    """Appends each report-time window once, when it is final, and then evicts its state.

    Positions must arrive in `msg_time` order. Reports with clock skew greater than `tolerance_seconds`
    are quarantined in `set_aside`, so a window is final `tolerance_seconds` after it ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir)
        self.tolerance_seconds = tolerance_seconds
        self.windows = BatchFolder(spark, f"{work_dir}/windows", STATUS_COUNTS_SCHEMA)
        self.set_aside = BatchFolder(
            spark, f"{work_dir}/set_aside", schemas.POSITIONS_SCHEMA
        )

    def _is_credible(self) -> Column:
        return (
            F.abs(seconds_between("msg_time", report_time())) <= self.tolerance_seconds
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # The watermark must track message time while the windows use report time. Each row therefore
        # emits an extra row at the maximum valid report time, and the watermark delay is twice the
        # tolerance. The extra rows are filtered out once they have advanced the watermark.
        max_valid_time = add_seconds("msg_time", self.tolerance_seconds)
        event_times = F.array_compact(
            F.array(F.when(self._is_credible(), report_time()), max_valid_time)
        )
        reports = (
            stream.withColumn("event_time", F.explode(event_times))
            .withWatermark("event_time", f"{2 * self.tolerance_seconds} seconds")
            .where(F.col("event_time") == report_time())
        )
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
        deduplicated = reports.groupBy(
            F.window("event_time", WINDOW_SLIDE), *REPORT_KEY, "current_status"
        ).count()
        counts = deduplicated.groupBy(
            F.window("window", WINDOW_SIZE, WINDOW_SLIDE), "current_status"
        ).count()
        return counts.select(
            "current_status",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "count",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.write(batch, batch_id)

    def launch(self, stream: DataFrame, every: str | None) -> list[StreamingQuery]:
        def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
            self.set_aside.write(batch.distinct(), batch_id)

        quarantine_query = self._start_query(
            "set-aside", stream.where(~self._is_credible()), quarantine_batch, every
        )
        return [*super().launch(stream, every), quarantine_query]


class VehicleStatusCounter(StreamJob):
    """Counts vehicles by their last status in each window, and corrects the counts for late rows."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir)
        self.slice_seconds = slice_seconds
        self.history = HistoryTable(spark, f"{work_dir}/history", ["window_start"])
        self.counts = KeyedTable(
            spark,
            f"{work_dir}/counts",
            STATUS_WINDOW_KEY,
            "current_status string, window_start timestamp, window_end timestamp, n_vehicles bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return assign_sliding_windows(
            with_report_time(stream.where(F.isnotnull("id")))
        ).select(
            *WINDOW_BOUNDS,
            time_bucket_index("window_start", self.slice_seconds).alias(SLICE_COLUMN),
            "id",
            F.struct(*PATH_ORDER, "current_status").alias("report"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as reports:
            counts = (
                self.history.extend(reports)
                .groupBy(*WINDOW_BOUNDS, "id")
                .agg(F.max("report")["current_status"].alias("current_status"))
                .groupBy(*STATUS_WINDOW_KEY)
                .agg(F.count("*").alias("n_vehicles"))
            )
            self.counts.synchronize(
                counts, batch_id, among=reports.select("window_start").distinct()
            )
