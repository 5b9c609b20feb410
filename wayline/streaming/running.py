"""Jobs that maintain a running result per vehicle or trip without rescanning its history on every trigger."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.scratch import caching
from wayline.sources.folders import BatchFolder
from wayline.sources.history import HistoryTable
from wayline.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob

IS_NEW = "is_new"
BATCH_ID = "batch_id"

# A micro-batch's summaries are only consistent as a whole, so they must not be split across triggers.
_UNLIMITED_FILES_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}

# The first query determines the batch cadence; the second polls frequently to keep latency low.
_STATE_TRIGGER_INTERVAL = "1 second"


class RunningResultJob(StreamJob):
    """Two chained streaming queries: the first pre-aggregates rows and the second maintains state.

    The first appends each micro-batch to `history` and aggregates the affected time slices with `summarize`.
    This runs as a batch operation, so a skewed key is spread over many tasks. The second streams `summaries`
    through `stitch`, which looks up each key's running result in Spark's state store, and passes the changes
    to `publish`. The cost therefore scales with the slices that received rows, regardless of the keys per trigger.
    """

    SUMMARIES: str

    def __init__(self, spark: SparkSession, work_dir: str, keys: Sequence[str]) -> None:
        super().__init__(spark, work_dir)
        self.history = HistoryTable(spark, f"{work_dir}/history", keys)
        self.summaries = BatchFolder(
            spark, f"{work_dir}/summaries", f"{self.SUMMARIES}, {BATCH_ID} bigint"
        )

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` into `SUMMARIES` rows. It holds whole slices, duplicates included, with an `is_new` flag."""

    @abstractmethod
    def stitch(self, summaries: DataFrame) -> DataFrame:
        """Merge a stream of summaries, each tagged with its source `batch_id`, into a stream of changed results."""

    @abstractmethod
    def publish(self, changes: DataFrame, batch_id: int) -> None: ...

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.summaries.has(batch_id):
            return
        batch_id_lit = F.lit(batch_id).cast("bigint")
        with caching() as cache:
            history_df = self.history.extend(
                batch.withColumn(BATCH_ID, batch_id_lit), cache
            )
            summaries = self.summarize(
                history_df.withColumn(IS_NEW, F.col(BATCH_ID) == batch_id_lit).drop(
                    BATCH_ID
                )
            )
            self.summaries.write(
                summaries.withColumn(BATCH_ID, batch_id_lit).hint("rebalance"), batch_id
            )

    def start(
        self, stream: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        queries = super().start(stream, every)
        try:
            return queries + _StatefulMergeJob(self).start(
                self.summaries.stream(**_UNLIMITED_FILES_OPTIONS),
                every and _STATE_TRIGGER_INTERVAL,
            )
        except BaseException:
            for query in queries:
                query.stop()
            raise


class _StatefulMergeJob(StreamJob):
    """The second, stateful query of a `RunningResultJob`."""

    def __init__(self, job: RunningResultJob) -> None:
        super().__init__(job.spark, f"{job.work_dir}/stitcher")
        self.job = job

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.job.stitch(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.job.publish(batch, batch_id)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate `df`. A row is flagged `is_new` only if it did not appear in an earlier micro-batch."""
    return df.groupBy(*df.drop(IS_NEW).columns).agg(F.bool_and(IS_NEW).alias(IS_NEW))
