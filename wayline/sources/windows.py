"""Status counts partitioned by window end, so that readers scan only the periods they need."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    time_bucket_index,
)
from wayline.operators import activity
from wayline.sources.folders import empty_dataframe, list_numeric_suffixes

STATUS_COUNTS_SCHEMA = (
    "current_status string, window_start timestamp, window_end timestamp, count bigint"
)
STATUS_WINDOW_KEY = ("current_status", *activity.WINDOW_BOUNDS)

_PERIOD_COLUMN = "period"


class WindowTable:
    """A Parquet table of window counts, partitioned by window end into periods of `period_seconds`.

    Counts never decrease, so the maximum stored for a window is its current count. This makes it safe
    to retry a batch that was already fully or partially written.
    """

    def __init__(self, spark: SparkSession, path: str, period_seconds: int) -> None:
        self.spark = spark
        self.path = path
        self.period_seconds = period_seconds
        # Partitions are listed only once; the single writer keeps this list up to date.
        self.periods = list_numeric_suffixes(spark, f"{path}/{_PERIOD_COLUMN}=")

    def period(self) -> Column:
        return time_bucket_index("window_end", self.period_seconds)

    def period_at(self, micros: int) -> int:
        return micros // (self.period_seconds * MICROS_PER_SECOND)

    def add(self, counts_df: DataFrame) -> list[int]:
        """Append `counts_df` and return the affected periods. The input is evaluated twice."""
        output_df = counts_df.select(
            *STATUS_WINDOW_KEY, "count", self.period().alias(_PERIOD_COLUMN)
        )
        output_df.repartition(_PERIOD_COLUMN).write.partitionBy(_PERIOD_COLUMN).mode(
            "append"
        ).parquet(self.path)
        affected_periods = output_df.agg(F.collect_set(_PERIOD_COLUMN)).collect()[0][0]
        self.periods = sorted({*self.periods, *affected_periods})
        return affected_periods

    def read(self, periods: Collection[int]) -> DataFrame:
        """Return the current counts for windows ending in `periods`, which must be existing partitions."""
        if not periods:
            return empty_dataframe(self.spark, STATUS_COUNTS_SCHEMA)
        versions_df = self.spark.read.schema(STATUS_COUNTS_SCHEMA).parquet(
            *(f"{self.path}/{_PERIOD_COLUMN}={period}" for period in periods)
        )
        return versions_df.groupBy(*STATUS_WINDOW_KEY).agg(
            F.max("count").alias("count")
        )

    def latest_closed(self, micros: int) -> DataFrame:
        """Return the rows of the latest window that ended before `micros`, read from a single partition."""
        candidate_periods = self.periods[
            : bisect_right(self.periods, self.period_at(micros - 1))
        ]
        # Only the current period can consist entirely of open windows.
        if candidate_periods and candidate_periods[-1] == self.period_at(micros):
            if (
                self.read(candidate_periods[-1:])
                .where(activity.is_closed(timestamp_literal(micros)))
                .isEmpty()
            ):
                candidate_periods.pop()
        return activity.latest_closed_window(
            self.read(candidate_periods[-1:]), timestamp_literal(micros)
        )
