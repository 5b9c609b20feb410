"""Replay a stored table through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.columns import evaluate_once
from wayline.schemas import MESSAGE_KEY
from wayline.sources import dataset
from wayline.sources.folders import Journal
from wayline.streaming.job import Startable, await_queries

_DELIVERY = "delivery"


def split_by_time(df: DataFrame, time_col: str, n_parts: int) -> list[DataFrame]:
    """Split `df` into consecutive, equal-width ranges of `time_col`."""
    min_time, max_time = df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    if min_time is None:
        return [df]
    bounds = [
        F.timestamp_micros(F.lit(min_time + (max_time + 1 - min_time) * i // n_parts))
        for i in range(n_parts + 1)
    ]
    return [
        df.where((F.col(time_col) >= start) & (F.col(time_col) < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def deliver_batch(
    job: Startable, df: DataFrame, inbox_dir: str, delivery_id: int
) -> None:
    """Run `job` on `df` as a single micro-batch, unless it has already been processed.

    The data is read in place, not copied. The stream carries one small marker record per delivery, joined to `df`.
    """
    spark = df.sparkSession
    markers = Journal(df.sparkSession, inbox_dir)
    if markers.has(delivery_id + 1):
        return
    markers.write(delivery_id, {_DELIVERY: delivery_id})
    marker_stream = spark.readStream.schema(f"{_DELIVERY} int").json(inbox_dir)
    tagged_df = df.withColumn(_DELIVERY, evaluate_once(F.lit(delivery_id)))
    await_queries(
        job.start(
            F.broadcast(marker_stream).join(tagged_df, _DELIVERY).drop(_DELIVERY),
            every=None,
        )
    )


def deliver_batches(
    job: Startable, batches: Iterable[DataFrame], inbox_dir: str
) -> None:
    """Resume `job` from its checkpoint and process `batches` in order.

    After an interruption, calling this again with the same arguments continues where it left off.
    """
    for delivery_id, df in enumerate(batches):
        deliver_batch(job, df, inbox_dir, delivery_id)


def replay(
    job: Startable, df: DataFrame, time_col: str, inbox_dir: str, n_batches: int = 2
) -> None:
    """Stream `df` through `job` in `time_col` order, restarting the job between batches."""
    deliver_batches(job, split_by_time(df, time_col, n_batches), inbox_dir)


def replay_topic(
    job: Startable,
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    n_batches: int = 2,
) -> None:
    """Replay a dataset's topic messages through `job`."""
    messages = dataset.topic_messages(spark, data_dir, for_parsing=False)
    batches = split_by_time(messages, "msg_time", n_batches)
    repartitioned = (
        dataset.ensure_parallelism(batch, *MESSAGE_KEY, share=1 / n_batches)
        for batch in batches
    )
    deliver_batches(job, repartitioned, f"{work_dir}/inbox")


def replay_positions(
    job: Startable, spark: SparkSession, data_dir: str, work_dir: str
) -> None:
    """Replay a dataset's stored positions through `job`."""
    replay(
        job, dataset.vehicle_positions(spark, data_dir), "msg_time", f"{work_dir}/inbox"
    )
