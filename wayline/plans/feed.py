"""Plans that process raw feed captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.json_values import (
    ANY_OBJECT_SCHEMA,
    get_json_value,
    get_json_string,
    with_parsed_json,
)
from wayline.jobs import distances, producer
from wayline.operators import capture, fleet
from wayline.operators.messages import decode_message_value
from wayline.plans import sql_parts as sql
from wayline.scratch import new_scratch_path
from wayline.sources import dataset
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex
from wayline.sources.topics import ORIGIN_COLUMN, FolderTopic
from wayline.streaming.consumer import VisitCounter
from wayline.streaming.producer import CapturePublisher
from wayline.streaming.replay import replay

_EVENT_LINES_CTE = f"named AS ({sql.parse_event_lines('feed_lines', 'line_no')})"
_FILE_EVENT_LINES_CTE = f"{sql.FILE_LINES_CTE}, named AS ({sql.parse_event_lines('file_lines', 'segment, file_line')})"
_VEHICLE_ID_EXPR = "CASE WHEN json_type(data, '$.id') = 'VARCHAR' THEN data ->> '$.id' END AS vehicle_id"


def _read_published_messages(topic: FolderTopic, origin_schema: str) -> DataFrame:
    """Read and decode the messages on `topic`, including each message's source line metadata."""
    return with_parsed_json(topic.read(), "json", decode_message_value()).withColumns(
        {
            ORIGIN_COLUMN: F.from_json(ORIGIN_COLUMN, origin_schema),
            "msg_key": F.col("msg_key").cast("string"),
            "msg_value": decode_message_value(),
            "event": get_json_string("json", "$.event"),
            "vehicle_id": get_json_string("json", "$.data.id"),
            "n_elements": F.array_size(
                get_json_value("json", "$.data", f"array<{ANY_OBJECT_SCHEMA}>")
            ),
        }
    )


def feed_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the captured feed lines as keyed JSON messages and return the published messages."""
    out_dir = out_dir or new_scratch_path(spark, "feed-to-topic")
    topic = FolderTopic(spark, f"{out_dir}/topic")
    producer.publish_lines(dataset.feed_lines(spark, data_dir), topic, out_dir)
    return _read_published_messages(topic, producer.LINE_ORIGIN_SCHEMA).select(
        f"{ORIGIN_COLUMN}.*",
        "msg_time",
        "msg_key",
        "msg_value",
        "event",
        "vehicle_id",
        "n_elements",
    )


FEED_TO_TOPIC_SQL = f"""
WITH {_EVENT_LINES_CTE}
SELECT capture_id, line_no, received_at AS msg_time, CAST({sql.slot("received_at", 1)} AS VARCHAR) AS msg_key,
       '{{"event":' || CAST(to_json(event) AS VARCHAR) || ',"data":' || trim(line[6:], ' ') || '}}' AS msg_value,
       event, {_VEHICLE_ID_EXPR},
       CAST(CASE WHEN json_type(data) = 'ARRAY' THEN json_array_length(data) END AS INTEGER) AS n_elements
FROM named WHERE event IS NOT NULL AND data IS NOT NULL
"""


def feed_ledger_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feed and return the contiguous line ranges that the producer has processed.

    Gaps between a capture's ranges are lines that never arrived or still lack an event name.
    """
    out_dir = out_dir or new_scratch_path(spark, "feed-to-topic")
    producer.publish_lines(
        dataset.feed_lines(spark, data_dir),
        FolderTopic(spark, f"{out_dir}/topic"),
        out_dir,
    )
    return (
        producer.open_line_ledger(spark, out_dir)
        .runs()
        .toDF("capture_id", "first_line", "last_line")
    )


FEED_LEDGER_RUNS_SQL = f"""
WITH {_EVENT_LINES_CTE}
SELECT capture_id, min(line_no) AS first_line, max(line_no) AS last_line FROM (
    SELECT capture_id, line_no, line_no - row_number() OVER (PARTITION BY capture_id ORDER BY line_no) AS run
    FROM named WHERE event IS NOT NULL OR line = '')
GROUP BY capture_id, run
"""


def stream_feed_to_visit_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the producer and consumer incrementally over growing captures and return report counts per trip and point."""
    out_dir = out_dir or new_scratch_path(spark, "feed-to-counts")
    lines = dataset.feed_lines(spark, data_dir)
    topic = FolderTopic(spark, f"{out_dir}/topic")
    counter = VisitCounter(spark, f"{out_dir}/consumer")
    split_line_no = (lines.agg(F.max("line_no")).first()[0] or 0) // 2
    for captured_lines in (lines.where(F.col("line_no") <= split_line_no), lines):
        producer.publish_lines(captured_lines, topic, f"{out_dir}/producer")
        counter.start(topic.stream(), every=None)
    return counter.read()


STREAM_FEED_TO_VISIT_COUNTS_SQL = f"""
WITH {_EVENT_LINES_CTE}
SELECT trip, longitude, latitude, count(*) AS count
FROM ({sql.vehicles("SELECT event, data FROM named WHERE event IN ('reset', 'update')")}) GROUP BY ALL
"""


def stream_capture_files_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish capture files in arrival order and return the published messages."""
    out_dir = out_dir or new_scratch_path(spark, "capture-stream")
    topic = FolderTopic(spark, f"{out_dir}/topic")
    publisher = CapturePublisher(spark, out_dir, topic)
    replay(
        publisher, dataset.feed_files(spark, data_dir), "landed_at", f"{out_dir}/inbox"
    )
    publisher.flush()
    return _read_published_messages(topic, producer.FILE_LINE_ORIGIN_SCHEMA).select(
        f"{ORIGIN_COLUMN}.file_name",
        f"{ORIGIN_COLUMN}.file_line",
        "event",
        "msg_key",
        "vehicle_id",
    )


STREAM_CAPTURE_FILES_TO_TOPIC_SQL = f"""
WITH {_FILE_EVENT_LINES_CTE}
SELECT file_name, file_line, event, CAST({sql.slot("landed_at", 1)} AS VARCHAR) AS msg_key, {_VEHICLE_ID_EXPR}
FROM named WHERE event IS NOT NULL AND data IS NOT NULL
"""


def capture_files_to_trip_distances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an end-to-end backfill from landed capture files to trip distances in kilometres."""
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    index = FolderIndex(spark, f"{out_dir}/distance_index")
    distances.distances_from_captures(
        dataset.feed_files(spark, data_dir), index, out_dir
    )
    return index.read().drop(DOC_ID_COLUMN)


CAPTURE_FILES_TO_TRIP_DISTANCES_SQL = f"""
WITH {_FILE_EVENT_LINES_CTE},
reports AS ({sql.vehicles("SELECT * FROM named WHERE event IN ('reset', 'update')")}),
legs AS ({sql.legs(
    f"SELECT *, coalesce(updated_at, landed_at) AS report_time FROM reports WHERE trip IS NOT NULL AND {sql.HAS_POINT}",
    "trip", "report_time, capture_id, segment, file_line, item_pos")})
SELECT trip, count(*) AS n_points, sum(leg) / 100 AS total_distance_km FROM legs GROUP BY trip HAVING sum(leg) > 0
"""


def capture_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed capture files into numbered, classified lines of text."""
    lines = capture.number_lines(dataset.feed_files(spark, data_dir))
    return lines.select("capture_id", "line_no", "segment", "kind", "n_bytes", "line")


CAPTURE_FILE_LINES_SQL = f"""
WITH {sql.FILE_LINES_CTE}
SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY segment, file_line) - 1 AS line_no, segment,
       CASE WHEN line IS NULL THEN 'bad_utf8' WHEN starts_with(line, 'event:') THEN 'event'
            WHEN starts_with(line, 'data:') THEN 'data' ELSE 'other' END AS kind,
       CAST(n_bytes AS INTEGER) AS n_bytes, line
FROM file_lines QUALIFY n_bytes > 0
"""


def capture_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the feed lines that the producer skips, with a rejection reason for each."""
    lines = dataset.feed_lines(spark, data_dir).select("capture_id", "line_no", "line")
    rejected_lines = capture.filter_rejected_lines(
        capture.validate_lines(capture.forward_fill_events(lines))
    )
    quarantine = BatchFolder(
        spark, out_dir or new_scratch_path(spark, "capture-rejects")
    )
    return quarantine.replace(
        rejected_lines.select("capture_id", "line_no", "reason", "event", "line")
    )


CAPTURE_REJECTS_SQL = f"""
WITH {_EVENT_LINES_CTE}
SELECT capture_id, line_no,
       CASE WHEN event IS NULL THEN 'no_event' WHEN NOT starts_with(line, 'data:') THEN 'not_data'
            ELSE 'bad_json' END AS reason, event, line
FROM named WHERE line <> '' AND NOT starts_with(line, 'event:') AND (event IS NULL OR data IS NULL)
"""


def capture_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of characters and bytes received on each connection."""
    return capture.compute_cumulative_volume(dataset.feed_lines(spark, data_dir))


CAPTURE_VOLUME_SQL = """
SELECT capture_id, line_no, CAST(sum(length(line)) OVER so_far AS BIGINT) AS chars_received,
       CAST(sum(strlen(line)) OVER so_far AS BIGINT) AS bytes_received
FROM feed_lines WHERE line <> '' WINDOW so_far AS (PARTITION BY capture_id ORDER BY line_no)
"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 30 seconds in each connection's feed, with the first event after each gap."""
    return capture.silences(dataset.feed_lines(spark, data_dir))


FEED_SILENCES_SQL = f"""
SELECT capture_id, line_no, lag(received_at) OVER capture AS silent_from, received_at AS silent_to,
       {sql.seconds("silent_from", "silent_to")} AS seconds,
       last_value(CASE WHEN starts_with(line, 'event:') THEN trim(line[7:], ' ') END IGNORE NULLS)
           OVER (PARTITION BY capture_id ORDER BY line_no DESC) AS resumed_with
FROM feed_lines WINDOW capture AS (PARTITION BY capture_id ORDER BY line_no) QUALIFY seconds > 30
"""


def capture_fleet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each connection's events as a change log and return its final fleet state."""
    return fleet.get_final_fleet_state(dataset.feed_lines(spark, data_dir))


CAPTURE_FLEET_STATE_SQL = f"""
WITH {_EVENT_LINES_CTE},
changes AS ({sql.vehicles("SELECT * FROM named WHERE event IN ('reset', 'update', 'remove')")}),
latest AS (
    SELECT * FROM changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY capture_id, id ORDER BY line_no DESC, item_pos DESC) = 1)
SELECT capture_id, id, line_no, event, current_status, latitude, longitude, trip FROM latest
WHERE event <> 'remove' AND NOT EXISTS (
    SELECT 1 FROM named WHERE named.capture_id = latest.capture_id AND named.line_no > latest.line_no
    AND named.event = 'reset' AND json_type(named.data) IN ('OBJECT', 'ARRAY'))
"""
