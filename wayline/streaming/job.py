"""Shared lifecycle for streaming jobs: startup, checkpoint recovery and failure propagation."""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayline.session import apply_defaults
from wayline.sources.numbered import is_rate_limited_source

DEFAULT_TRIGGER_INTERVAL = "15 seconds"

# Default length of the time slices that jobs use to partition their history.
DEFAULT_SLICE_SECONDS = 600


class Startable(Protocol):
    def start(
        self, stream: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]: ...


class StreamJob(ABC):
    """Base class that pairs a streaming plan (`transform`) with a micro-batch handler (`process`).

    The checkpoint and the job's tables are stored under `work_dir`, which must be on shared
    storage. After a failure, Spark replays the last micro-batch with the same batch ID. Since
    `process` writes the job's own tables under that ID, no data is lost or duplicated.
    """

    output_mode = "append"
    has_timer = False

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.spark = apply_defaults(spark)
        self.work_dir = work_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def tick(self) -> None:
        """Run periodic work. Called at every interval if `has_timer` is set, even when idle, and at end of input."""

    def start(
        self, stream: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the job or resume it from its checkpoint; see `start_jobs`."""
        return start_jobs([self], stream, every)

    def launch(self, stream: DataFrame, every: str | None) -> list[StreamingQuery]:
        """Start the queries that read `stream`."""
        return [
            self._start_query(
                "main", self.transform(stream), self.process, every, self.output_mode
            )
        ]

    def launch_timer(self, every: str) -> StreamingQuery:
        rate_stream = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        return self._start_query("timer", rate_stream, lambda *_: self.tick(), every)

    def checkpoint_dir(self, name: str = "main") -> str:
        return f"{self.work_dir}/checkpoints/{name}"

    def query_id(self) -> str:
        """Return the query ID, which is stable for the lifetime of the checkpoint. Only valid inside `process`."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def _start_query(
        self,
        name: str,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        every: str | None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            stream.writeStream.queryName(
                f"{type(self).__name__}-{name}-{zlib.crc32(self.work_dir.encode()):08x}"
            )
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint_dir(name))
            .trigger(**trigger)
            .foreachBatch(batch_handler)
            .start()
        )


def start_jobs(
    jobs: Sequence[StreamJob], stream: DataFrame, every: str | None
) -> list[StreamingQuery]:
    """Start `jobs` and return their queries. If any job fails to start, stop those already started.

    Pass the result to `await_queries` to surface later failures. With `every=None`, block until the jobs
    have processed all available input and run `tick` once.
    """
    queries: list[StreamingQuery] = []
    should_drain = every is None and is_rate_limited_source(stream)
    try:
        for job in jobs:
            queries += job.launch(stream, "0 seconds" if should_drain else every)
        if every is not None:
            queries.extend(job.launch_timer(every) for job in jobs if job.has_timer)
            return queries
        for query in queries if should_drain else ():
            query.processAllAvailable()
            query.stop()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    await_queries(queries)
    for job in jobs:
        job.tick()
    return queries


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all `queries` terminate. On the first failure, stop the other queries and raise the error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
