"""Plans for the consumer's outputs. Each replays the full topic with a restart partway through."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import HOUR, add_seconds
from wayline.operators import activity
from wayline.operators.documents import split_coordinates, from_trajectory_documents
from wayline.plans import sql_parts as sql
from wayline.plans.live import REPLAY_SLICE_SECONDS
from wayline.plans.topic import LATEST_CLOSED_WINDOW_SQL, STATUS_WINDOW_COUNTS_SQL
from wayline.scratch import new_scratch_path
from wayline.sources import dataset
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex
from wayline.streaming.consumer import (
    Consumer,
    ConsumerConfig,
    PositionIndexer,
    StatusCounter,
    VisitCounter,
)
from wayline.streaming.publisher import (
    DEFAULT_TICK_SECONDS,
    Completeness,
    TickPublisher,
)
from wayline.streaming.replay import deliver_batches, replay_topic
from wayline.streaming.trajectories import TrajectoryIndexer

# How long the publisher's clock keeps running after the topic's last message.
EXTRA_RUN_SECONDS = 120


def stream_positions_to_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the topic into typed position documents, and return the index contents."""
    out_dir = out_dir or new_scratch_path(spark, "position-stream")
    index = FolderIndex(spark, f"{out_dir}/position_index")
    replay_topic(PositionIndexer(spark, out_dir, index), spark, data_dir, out_dir)
    return split_coordinates(index.read().drop(DOC_ID_COLUMN))


STREAM_POSITIONS_TO_INDEX_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT msg_time AS timestamp, event, id, resource_type AS type, bearing, current_status, current_stop_sequence, label,
       latitude, longitude, CASE WHEN latitude IS NOT NULL THEN longitude END AS point_lon,
       CASE WHEN longitude IS NOT NULL THEN latitude END AS point_lat, speed, updated_at, route, stop, trip,
       {sql.REPORT_KEY}
FROM topic_reports
"""


def stream_visit_counts_to_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count reports per trip and point, export CSV snapshots, and return the final counts."""
    out_dir = out_dir or new_scratch_path(spark, "visit-stream")
    counter = VisitCounter(spark, out_dir)
    replay_topic(counter, spark, data_dir, out_dir)
    return counter.read()


STREAM_VISIT_COUNTS_TO_CSV_SQL = f"""
WITH {sql.CHANGES_CTE} SELECT trip, longitude, latitude, count(*) AS count FROM topic_reports GROUP BY ALL
"""


def stream_visit_count_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export visit counts as a full snapshot plus incremental updates, and return the counts read back from them."""
    out_dir = out_dir or new_scratch_path(spark, "visit-stream")
    n_batches = 3
    counter = VisitCounter(spark, out_dir, whole_every=n_batches)
    replay_topic(counter, spark, data_dir, out_dir, n_batches)
    return counter.exported()


STREAM_VISIT_COUNT_UPDATES_SQL = STREAM_VISIT_COUNTS_TO_CSV_SQL


def stream_status_window_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of report counts per status and sliding window, and return it."""
    out_dir = out_dir or new_scratch_path(spark, "status-stream")
    counter = StatusCounter(
        spark, out_dir, clock=dataset.latest_message_time(spark, data_dir)
    )
    replay_topic(counter, spark, data_dir, out_dir)
    return counter.read()


STREAM_STATUS_WINDOW_COUNTS_SQL = f"""
SELECT *, window_end < (SELECT max(msg_time) FROM topic_messages) AS is_closed FROM ({STATUS_WINDOW_COUNTS_SQL})
"""


def stream_latest_window_to_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest closed window after each batch, and return the last one published."""
    out_dir = out_dir or new_scratch_path(spark, "window-stream")
    index = FolderIndex(spark, f"{out_dir}/window_index")
    clock = dataset.latest_message_time(spark, data_dir)
    counter = StatusCounter(
        spark, out_dir, index, clock, period_seconds=REPLAY_SLICE_SECONDS
    )
    replay_topic(counter, spark, data_dir, out_dir)
    return activity.latest_closed_window(index.read().drop(DOC_ID_COLUMN), clock)


STREAM_LATEST_WINDOW_TO_INDEX_SQL = LATEST_CLOSED_WINDOW_SQL


def _publish_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    tick_seconds: int,
    run_on_seconds: int,
    completeness: Completeness = Completeness(),
) -> TickPublisher:
    """Run a publisher with its clock `run_on_seconds` past the last message, delivering even partitions before odd."""
    clock = add_seconds(dataset.latest_message_time(spark, data_dir), run_on_seconds)
    index = FolderIndex(spark, f"{out_dir}/window_index")
    publisher = TickPublisher(
        spark, out_dir, index, clock, tick_seconds, REPLAY_SLICE_SECONDS, completeness
    )
    messages = dataset.topic_messages(spark, data_dir)
    is_even_partition = F.col("msg_partition") % 2 == 0
    deliver_batches(
        publisher,
        [messages.where(is_even_partition), messages.where(~is_even_partition)],
        f"{out_dir}/inbox",
    )
    return publisher


def stream_clock_publications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tick_seconds: int = DEFAULT_TICK_SECONDS,
    run_on_seconds: int = EXTRA_RUN_SECONDS,
) -> DataFrame:
    """Publish the latest closed window at every tick of the topic's clock, and return the publication times."""
    out_dir = out_dir or new_scratch_path(spark, "tick-stream")
    publisher = _publish_backlog(spark, data_dir, out_dir, tick_seconds, run_on_seconds)
    return publisher.index.read().drop(DOC_ID_COLUMN, "is_complete")


STREAM_CLOCK_PUBLICATIONS_SQL = f"""
WITH counts AS ({STATUS_WINDOW_COUNTS_SQL}),
span AS (SELECT {sql.slot("min(msg_time)", 15)} AS low, {sql.slot("max(msg_time)", 15)} + 8 AS high FROM topic_messages),
ticks AS (SELECT {sql.epoch_to_timestamp("n * 15")} AS tick FROM (SELECT unnest(range(low, high + 1)) AS n FROM span)),
published AS (SELECT * FROM ticks ASOF JOIN (SELECT DISTINCT window_end FROM counts) ON tick > window_end)
SELECT current_status, window_start, window_end, count, min(tick) AS first_tick, max(tick) AS last_tick,
       count(*) AS n_ticks
FROM counts JOIN published USING (window_end) GROUP BY ALL
"""


def stream_window_completeness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_out_of_order_seconds: int = 60,
    max_lag_seconds: int = 600,
) -> DataFrame:
    """Flag which published windows are complete and which may get late data from lagging or out-of-order partitions."""
    out_dir = out_dir or new_scratch_path(spark, "tick-stream")
    completeness = Completeness(
        disorder_seconds=max_out_of_order_seconds, patience_seconds=max_lag_seconds
    )
    publisher = _publish_backlog(
        spark, data_dir, out_dir, DEFAULT_TICK_SECONDS, EXTRA_RUN_SECONDS, completeness
    )
    windows = publisher.index.read().groupBy(
        *activity.WINDOW_BOUNDS, "first_tick", "is_complete"
    )
    return windows.agg(F.sum("count").alias("n_reports"))


STREAM_WINDOW_COMPLETENESS_SQL = f"""
WITH reached AS (SELECT epoch_us(max(msg_time)) AS micros FROM topic_messages GROUP BY msg_partition),
complete AS (SELECT greatest(min(micros), max(micros) - 600 * 1000000) - 60 * 1000000 AS micros FROM reached)
SELECT window_start, window_end, first_tick, epoch_us(window_end) <= micros AS is_complete,
       sum(count)::BIGINT AS n_reports
FROM ({STREAM_CLOCK_PUBLICATIONS_SQL}), complete GROUP BY ALL
"""


def stream_partition_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the publisher's last processed offset, latest message time and lag for each topic partition."""
    out_dir = out_dir or new_scratch_path(spark, "tick-stream")
    return _publish_backlog(
        spark, data_dir, out_dir, DEFAULT_TICK_SECONDS, run_on_seconds=0
    ).progress()


STREAM_PARTITION_PROGRESS_SQL = f"""
SELECT msg_partition, max(msg_offset) AS last_offset, max(msg_time) AS last_time,
       {sql.seconds("max(msg_time)", "(SELECT max(msg_time) FROM topic_messages)")} AS seconds_behind
FROM topic_messages GROUP BY msg_partition
"""


def stream_trajectories_to_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index trajectories incrementally, splitting at gaps of over five minutes, and return the index contents."""
    out_dir = out_dir or new_scratch_path(spark, "trajectory-stream")
    index = FolderIndex(spark, f"{out_dir}/trajectory_index")
    replay_topic(TrajectoryIndexer(spark, out_dir, index), spark, data_dir, out_dir)
    return from_trajectory_documents(index.read(), "shape")


STREAM_TRAJECTORIES_TO_INDEX_SQL = f"""
WITH {sql.CHANGES_CTE},
points AS (
    SELECT *, coalesce(updated_at, msg_time) AS report_time, {sql.day("coalesce(updated_at, msg_time)")} AS day
    FROM topic_reports WHERE id IS NOT NULL AND {sql.HAS_POINT}),
paired AS (
    SELECT *, coalesce({sql.seconds("from_time", "report_time")} > 300, true) AS starts
    FROM ({sql.legs("SELECT * FROM points", "id, trip, day")})),
marked AS (
    SELECT *, starts OR latitude <> from_lat OR longitude <> from_lon AS is_vertex,
           sum(starts::INTEGER) OVER (PARTITION BY id, trip, day ORDER BY {sql.PATH_ORDER}) AS piece
    FROM paired),
lines AS (
    SELECT id, trip, day, min(report_time) AS start_time, max(report_time) AS end_time,
           list([longitude, latitude] ORDER BY {sql.PATH_ORDER}) FILTER (is_vertex) AS vertices
    FROM marked GROUP BY id, trip, day, piece)
SELECT * EXCLUDE (vertices), len(vertices) AS n_vertices, vertices[-1][1] AS last_lon, vertices[-1][2] AS last_lat,
       CAST(json_object('type', 'LineString', 'coordinates', vertices) AS VARCHAR) AS shape
FROM lines WHERE len(vertices) >= 2
"""


def stream_overdue_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_lateness_seconds: int = HOUR,
) -> DataFrame:
    """Index trajectories, and return the late reports that arrived after their day was finalized."""
    out_dir = out_dir or new_scratch_path(spark, "trajectory-stream")
    index = FolderIndex(spark, f"{out_dir}/trajectory_index")
    indexer = TrajectoryIndexer(
        spark, out_dir, index, settle_seconds=allowed_lateness_seconds
    )
    replay_topic(indexer, spark, data_dir, out_dir)
    return indexer.overdue.read()


# The replay splits the topic's time range into two batches. The first decides which days are final for the second.
STREAM_OVERDUE_REPORTS_SQL = f"""
WITH {sql.CHANGES_CTE},
span AS (SELECT epoch_us(min(msg_time)) AS low, epoch_us(max(msg_time)) + 1 AS high FROM topic_messages),
points AS (
    SELECT *, coalesce(updated_at, msg_time) AS report_time, epoch_us(msg_time) < low + (high - low) // 2 AS is_early
    FROM topic_reports, span WHERE id IS NOT NULL AND {sql.HAS_POINT})
SELECT id, trip, report_time, longitude, latitude, {sql.REPORT_KEY}
FROM points
WHERE NOT is_early AND ({sql.slot("report_time", 86_400)} + 1) * 86400000 + 3600000
                       <= (SELECT max(epoch_us(msg_time)) // 1000 FROM points WHERE is_early)
"""


def stream_consumer_fanout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the consumer with all three outputs, and count the rows and reports stored in each."""
    out_dir = out_dir or new_scratch_path(spark, "consumer")
    position_index = FolderIndex(spark, f"{out_dir}/position_index")
    window_index = FolderIndex(spark, f"{out_dir}/window_index")
    clock = dataset.latest_message_time(spark, data_dir)
    consumer = Consumer(
        spark,
        ConsumerConfig(
            out_dir, position_index, window_index, clock, REPLAY_SLICE_SECONDS
        ),
    )
    replay_topic(consumer, spark, data_dir, out_dir)

    def summarize_output(
        output_name: str, df: DataFrame, reports_per_row: Column
    ) -> DataFrame:
        n_reports = F.coalesce(F.sum(reports_per_row), F.lit(0))
        return df.agg(
            F.lit(output_name).alias("output"),
            F.count("*").alias("n_rows"),
            n_reports.alias("n_reports"),
        )

    summaries = (
        summarize_output("positions", position_index.read(), F.lit(1)),
        summarize_output("visit_counts", consumer.visits.read(), F.col("count")),
        summarize_output("status_windows", consumer.statuses.read(), F.col("count")),
    )
    return reduce(DataFrame.union, summaries)


STREAM_CONSUMER_FANOUT_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT 'positions' AS output, count(*) AS n_rows, count(*) AS n_reports FROM topic_reports
UNION ALL SELECT 'visit_counts', count(DISTINCT (trip, longitude, latitude)), count(*) FROM topic_reports
UNION ALL SELECT 'status_windows', count(DISTINCT (current_status, window_start)), count(*)
FROM ({sql.explode_windows("topic_reports")})
"""
