"""Running aggregates that can be queried directly from Spark's state store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from wayline.sources.folders import PathSequenceTracker, empty_dataframe
from wayline.streaming.job import StreamJob

_RETAINED_BATCHES_CONF = "spark.sql.streaming.minBatchesToRetain"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class _BatchCommitListener(StreamingQueryListener):
    """Calls `action` after each micro-batch that `query` commits, until the query terminates."""

    def __init__(
        self, spark: SparkSession, query: StreamingQuery, action: Callable[[], None]
    ) -> None:
        self._queries = spark.streams
        self._run_id = query.runId
        self._action = action

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run_id:
            self._action()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._queries.removeListener(self)


class LiveTableJob(StreamJob):
    """A streaming aggregation whose current result can be queried as the temporary view `view`.

    The state store already holds one current row per key, partitioned by key and checkpointed to shared
    storage. The view reads it through Spark's state data source, so there is no second copy to maintain.
    Queries need no version merging or shuffle, and see only committed micro-batches. Another session
    can `read` the table by creating a job on the same `work_dir` without starting it.
    """

    output_mode = "update"
    has_timer = True

    # DDL schema of the state: the grouping columns of `transform`, followed by its aggregates.
    STATE: str

    def __init__(self, spark: SparkSession, work_dir: str, view: str) -> None:
        super().__init__(spark, work_dir)
        self.view = view
        self.commits = PathSequenceTracker(spark, f"{self.checkpoint_dir()}/commits/")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation, since Spark saves state only when the micro-batch is consumed.
        batch_df.write.format("noop").mode("append").save()

    def state(self, batch_id: int | None = None) -> DataFrame:
        """Return the state as of a recent micro-batch, defaulting to the last committed one."""
        batch_id = self.commits.newest() if batch_id is None else batch_id
        if batch_id < 0:
            return empty_dataframe(self.spark, self.STATE)
        return self._stored(batchId=batch_id)

    def changes(self, after: int, until: int) -> DataFrame:
        """Return the state rows written by micro-batches in the range (`after`, `until`], with their `batch_id`.

        Only the changelog is read, so the cost scales with the number of changes rather than the table size.
        """
        if until <= after:
            return empty_dataframe(self.spark, f"{self.STATE}, batch_id bigint")
        return self._stored(
            "batch_id",
            readChangeFeed=True,
            changeStartBatchId=after + 1,
            changeEndBatchId=until,
        )

    def has_changes(self, after: int) -> bool:
        """Return whether the store has a changelog and the changes since batch `after` are well within retention."""
        conf = self.spark.conf
        has_changelog = (
            "RocksDB" not in conf.get(_PROVIDER_CONF)
            or conf.get(_CHANGELOG_CONF) == "true"
        )
        return (
            has_changelog
            and self.commits.newest() - after
            <= int(conf.get(_RETAINED_BATCHES_CONF)) // 2
        )

    def _stored(self, *extra_columns: str, **options: int) -> DataFrame:
        state_df = (
            self.spark.read.format("statestore")
            .options(**options)
            .load(self.checkpoint_dir())
        )
        # Spark names stored aggregates after their functions, so names can collide. Casting renames them by position.
        schema = StructType.fromDDL(self.STATE)
        n_keys = len(state_df.schema["key"].dataType)
        renamed_structs = {
            "key": state_df.key.cast(schema[:n_keys]),
            "value": state_df.value.cast(schema[n_keys:]),
        }
        return state_df.withColumns(renamed_structs).select(
            "key.*", "value.*", *extra_columns
        )

    def read(self) -> DataFrame:
        return self.state()

    def refresh_view(self) -> None:
        self.read().createOrReplaceTempView(self.view)

    def tick(self) -> None:
        self.refresh_view()

    def launch(self, stream: DataFrame, every: str | None) -> list[StreamingQuery]:
        if every is None:
            return super().launch(stream, every)
        self.refresh_view()
        queries = super().launch(stream, every)
        self.spark.streams.addListener(
            _BatchCommitListener(self.spark, queries[0], self.refresh_view)
        )
        return queries
